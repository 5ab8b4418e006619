"""The road network seen by the count points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.operators.graph import connected_components
from roadstat.sources.raw import RawTables


def road_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group roads into connected networks.

    Each count point links its road with the roads at the start and end of
    its counted link; road names are compared exactly."""
    points = RawTables(spark, source_dir).count_points
    ends = ["start_junction_road_name", "end_junction_road_name"]
    edges = points.select(F.col("road_name").alias("src"), F.col(ends[0]).alias("dst")).unionByName(
        points.select(F.col("road_name").alias("src"), F.col(ends[1]).alias("dst"))
    ).where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = (
        points.select(F.col("road_name").alias("node"))
        .unionByName(points.select(F.col(ends[0]).alias("node")))
        .unionByName(points.select(F.col(ends[1]).alias("node")))
        .where(F.col("node").isNotNull())
    )
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("nodes"))
    return labels.join(sizes, "component").select("node", "component", "nodes")


# Reference SQL (DuckDB, raw tables as views): reachability by recursion.
ROAD_NETWORK_COMPONENTS_SQL = """
WITH RECURSIVE
e AS (
  SELECT road_name AS a, start_junction_road_name AS b FROM count_points WHERE start_junction_road_name IS NOT NULL
  UNION SELECT road_name, end_junction_road_name FROM count_points WHERE end_junction_road_name IS NOT NULL
),
ee AS (SELECT a, b FROM e UNION SELECT b, a FROM e),
nodes AS (
  SELECT road_name AS n FROM count_points WHERE road_name IS NOT NULL
  UNION SELECT start_junction_road_name FROM count_points WHERE start_junction_road_name IS NOT NULL
  UNION SELECT end_junction_road_name FROM count_points WHERE end_junction_road_name IS NOT NULL
),
reach(n, m) AS (
  SELECT n, n FROM nodes
  UNION SELECT r.n, ee.b FROM reach r JOIN ee ON r.m = ee.a
),
comp AS (SELECT n AS node, min(m) AS component FROM reach GROUP BY n)
SELECT node, component, count(*) OVER (PARTITION BY component) AS nodes FROM comp"""
