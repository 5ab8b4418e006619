"""Approximate answers in one pass or with bounded memory.

- distinct count points per region and month: HyperLogLog++ sketches,
  merged per group (``approx_count_distinct``);
- hourly-flow quantiles: Greenwald-Khanna summaries (``percentile_approx``),
  whose answers are observed values within a rank error of ``n / accuracy``;
- heavy-hitter roads: exact sums per road, which can spill;
- sampled region totals: a seeded one-percent Bernoulli sample scaled up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.jobs.analyses import current_counts, current_known
from roadstat.jobs.sql_common import CURRENT_COUNTS_CTE, DIM_REGIONS_CTE, TYPED_COUNTS_CTE, with_ctes
from roadstat.operators.sketches import seeded_fraction
from roadstat.schemas import COUNT_KEY
from roadstat.sources.raw import RawTables

AMV = "all_motor_vehicles"


def approx_distinct_count_points_by_region_month(
    spark: SparkSession, source_dir: str, relative_error: float = 0.01
) -> DataFrame:
    """Approximate distinct count points per region and month."""
    cur = current_known(RawTables(spark, source_dir))
    return cur.groupBy("region_name", F.year("count_date").alias("year"), F.month("count_date").alias("month")).agg(
        F.approx_count_distinct("count_point_id", relative_error).cast("double").alias("approx_count_points")
    )


def approx_flow_quantiles_by_road_category(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of hourly motor traffic."""
    cur = current_counts(RawTables(spark, source_dir)).where(F.col(AMV).isNotNull())
    out = cur.groupBy("road_category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(AMV, [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return out.select("road_category", "n", *[F.col("_p")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def approx_top_roads_heavy_hitters(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Roads carrying at least ``share`` of all counted motor traffic.

    One sum per road, combined before the shuffle and spilled where there are very
    many roads, is exact and needs no more memory than a sketch would."""
    roads = current_counts(RawTables(spark, source_dir)).groupBy("road_name").agg(
        F.sum(AMV).cast("double").alias("estimated_total")
    ).checkpoint(eager=True)
    everything = roads.agg(F.sum("estimated_total")).first()[0] or 0.0
    return roads.where(F.col("estimated_total") >= everything * share)


def sampled_region_totals(spark: SparkSession, source_dir: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """Region motor traffic estimated from a seeded Bernoulli sample.

    Every current row enters the sample independently with probability
    ``fraction``, decided by a hash of the seed and the row's natural key, so
    the sample repeats for a fixed seed on any cluster layout."""
    cur = current_known(RawTables(spark, source_dir))
    sample = cur.where(seeded_fraction(seed, *[F.col(c) for c in COUNT_KEY]) < fraction)
    return sample.groupBy("region_name").agg(
        F.count(F.lit(1)).alias("sampled_rows"), (F.sum(AMV) / fraction).cast("double").alias("estimated_total")
    )


# Reference SQL (DuckDB, raw tables as views) for the exact parts: the set of
# groups and their sizes.
APPROX_DISTINCT_GROUPS_SQL = with_ctes(TYPED_COUNTS_CTE, CURRENT_COUNTS_CTE, DIM_REGIONS_CTE) + """
SELECT d.region_name, year(c.count_date) AS year, month(c.count_date) AS month,
       CAST(count(DISTINCT c.count_point_id) AS DOUBLE) AS exact_count_points
FROM current_counts c JOIN dim_regions d USING (local_authority_ons_code) GROUP BY ALL"""
