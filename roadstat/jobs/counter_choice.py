"""Which count points to keep."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.operators.cover import few_servers
from roadstat.operators.nearest import places_within
from roadstat.sources.raw import RawTables

REACH_KM = 10.0


def smallest_counter_set(spark: SparkSession, source_dir: str, reach_km: float = REACH_KM) -> DataFrame:
    """Few count points to keep, so that each has a kept one of its road category near it.

    Points of one category at the same position can stand for each other, so the choice is
    among positions, and the lowest id at a chosen one is kept."""
    category = F.struct("road_category", F.when(F.col("road_category").isNull(), F.col("count_point_id")))
    points = RawTables(spark, source_dir).count_points.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ).select("count_point_id", "road_category", category.alias("kind"), "latitude", "longitude")
    place = ["kind", "latitude", "longitude"]
    places = points.groupBy(*place).agg(F.min("count_point_id").alias("id"), F.count(F.lit(1)).alias("here")).checkpoint(eager=True)
    near = places_within(places, reach_km).checkpoint(eager=True)
    kept = few_servers(near.select(F.col("id").alias("server"), F.col("other_id").alias("served"))).checkpoint(eager=True)
    size = places.select(F.col("id").alias("other_id"), "here")
    can_serve = near.join(size, "other_id").groupBy("id").agg(F.sum("here").alias("can_serve"))
    nearest = near.join(kept.withColumnRenamed("server", "other_id"), "other_id", "left_semi").groupBy("id").agg(
        F.min(F.struct("distance_km", "other_id")).alias("by")
    )
    served = places.join(can_serve, "id").join(nearest, "id").select(*place, "can_serve", "by")
    return points.join(served, place).select(
        "count_point_id", "road_category", (F.col("count_point_id") == F.col("by.other_id")).alias("kept"),
        F.col("by.other_id").alias("served_by"), F.col("by.distance_km").alias("distance_km"), "can_serve",
    )
