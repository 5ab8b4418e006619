"""The road network: its roads, and ways over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.operators.graph import connected_components
from roadstat.operators.routes import nearest_goals
from roadstat.sources.raw import RawTables

MOTORWAYS = ["PM", "TM"]


def road_shortest_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shortest way by road from every junction to the motorway network.

    Sections without a length above 0, or with an end that is no known junction, can't be
    used.  Junctions at either end of a motorway section are entries to the network."""
    raw = RawTables(spark, source_dir)
    junctions = raw.table("road_junctions").select(F.col("junction_id").alias("node"), "latitude", "longitude")
    sections = raw.table("road_sections").where("length_m > 0").select(
        F.col("start_junction_id").alias("src"), F.col("end_junction_id").alias("dst"), F.col("length_m").alias("length"), "road_category"
    )
    known = junctions.select("node")
    for end in ("src", "dst"):
        sections = sections.join(known.withColumnRenamed("node", end), end, "left_semi")
    sections = sections.checkpoint(eager=True)
    entries = sections.where(F.col("road_category").isin(MOTORWAYS)).select(F.explode(F.array("src", "dst")).alias("node"))
    return nearest_goals(junctions, sections, entries).select(
        F.col("node").alias("junction_id"), F.col("distance").alias("distance_m"),
        F.col("goal").alias("entry_junction_id"), F.col("next").alias("next_junction_id"),
    )


def road_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every physical road with its length, apart from others of the same name.

    A road is made of sections of one name that touch each other, in a chain or at a
    crossing.  Its id is its lowest section."""
    sections = RawTables(spark, source_dir).table("road_sections").select(
        "section_id", "road_name", "length_m", F.array("start_junction_id", "end_junction_id").alias("ends")
    )
    ends = sections.select("section_id", "road_name", F.explode("ends").alias("junction")).where("junction is not null").distinct()
    ends = ends.checkpoint(eager=True)
    # All sections of a name at a junction are tied to the lowest of them, so no pairs are listed.
    lowest = ends.groupBy("road_name", "junction").agg(F.min("section_id").alias("dst"))
    ties = ends.join(lowest, ["road_name", "junction"]).select(F.col("section_id").alias("src"), "dst")
    roads = connected_components(sections.select(F.col("section_id").alias("node")), ties).select(
        F.col("node").alias("section_id"), F.col("component").alias("road_id")
    )
    junctions = ends.join(roads, "section_id").select("road_id", "junction").distinct().groupBy("road_id").agg(
        F.count(F.lit(1)).alias("junctions")
    )
    found = sections.join(roads, "section_id").groupBy("road_id", "road_name").agg(
        F.count(F.lit(1)).alias("sections"), F.sum("length_m").alias("length_m")
    ).checkpoint(eager=True)
    namesakes = found.groupBy("road_name").agg(F.count(F.lit(1)).alias("same_name_roads"))
    return found.join(junctions, "road_id", "left").join(namesakes, "road_name").select(
        "road_id", "road_name", "sections", F.coalesce("junctions", F.lit(0)).alias("junctions"), "length_m", "same_name_roads"
    )
