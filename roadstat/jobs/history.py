"""What was known when: totals after every month of loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.jobs.analyses import AMV
from roadstat.jobs.sql_common import TYPED_COUNTS_CTE, with_ctes
from roadstat.operators.current import latest_counts
from roadstat.operators.ingest import accepted, type_counts
from roadstat.schemas import COUNT_KEY
from roadstat.sources.raw import RawTables


def totals_as_known(accepted_rows: DataFrame) -> DataFrame:
    """Motor totals of each count month as they stood after each month of loading.

    Only the latest delivery of a counted hour within a load month can change the
    total.  What it adds to the version before it is summed per load month, and a
    running sum over the load months gives the totals."""
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    versions = latest_counts(accepted_rows, F.trunc(utc_day, "month").alias("known_from"))
    # One row for each month in which the hour was delivered.
    key = Window.partitionBy(*COUNT_KEY).orderBy("known_from")
    motor = F.coalesce(F.col(AMV), F.lit(0))
    changes = versions.select(
        F.year("count_date").alias("year"),
        F.month("count_date").alias("month"),
        "known_from",
        F.when(F.row_number().over(key) == 1, 1).otherwise(0).alias("_rows"),
        (motor - F.lag(motor, 1, 0).over(key)).alias("_motor"),
    )
    loads = changes.groupBy("year", "month", "known_from").agg(F.sum("_rows").alias("_rows"), F.sum("_motor").alias("change"))
    month = Window.partitionBy("year", "month").orderBy("known_from")
    return loads.select(
        "year",
        "month",
        "known_from",
        F.sum("_rows").over(month).alias("counted_rows"),
        F.sum("change").over(month).alias("motor_total"),
        F.when(F.row_number().over(month) > 1, F.col("change")).alias("change"),
    )


def monthly_totals_as_known(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each count month's motor traffic as known after every month of loading."""
    return totals_as_known(accepted(type_counts(RawTables(spark, source_dir).counts)))


# Reference SQL (DuckDB, raw tables as views): the current counts are chosen anew
# for every load month.
MONTHLY_TOTALS_AS_KNOWN_SQL = with_ctes(TYPED_COUNTS_CTE) + """,
loaded AS (
  SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS load_month,
         year(count_date) AS year, month(count_date) AS month
  FROM typed_counts WHERE reject_reason IS NULL
),
states AS (
  SELECT m.year, m.month, m.load_month AS known_from, l.all_motor_vehicles
  FROM (SELECT DISTINCT year, month, load_month FROM loaded) m
  JOIN loaded l ON l.year = m.year AND l.month = m.month AND l.load_month <= m.load_month
  QUALIFY row_number() OVER (
    PARTITION BY m.load_month, l.count_point_id, l.count_date, l.hour, l.direction_of_travel
    ORDER BY l.loaded_at DESC, l.source_file DESC, l.local_authority_ons_code DESC, l.road_name DESC,
             l.road_category DESC, l.road_type DESC, l.pedal_cycles DESC, l.two_wheeled_motor_vehicles DESC,
             l.cars_and_taxis DESC, l.buses_and_coaches DESC, l.lgvs DESC, l.all_hgvs DESC, l.all_motor_vehicles DESC) = 1
),
totals AS (
  SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, known_from, count(*) AS counted_rows,
         CAST(coalesce(sum(all_motor_vehicles), 0) AS BIGINT) AS motor_total
  FROM states GROUP BY ALL
)
SELECT *, motor_total - lag(motor_total) OVER (PARTITION BY year, month ORDER BY known_from) AS change FROM totals"""
