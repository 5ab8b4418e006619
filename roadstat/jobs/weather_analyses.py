"""Analyses of weather reporting and of traffic under each condition.

Ordered work per authority (spells of one condition, silences between
reports) goes through the bucketed helpers of ``operators.ordered``, so an
authority with most of the reports is still spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.jobs.analyses import current_known
from roadstat.jobs.sql_common import (
    CURRENT_COUNTS_CTE,
    DIM_REGIONS_CTE,
    MATCHED_COUNTS_CTE,
    PARSED_REPORTS_CTE,
    TYPED_COUNTS_CTE,
    WEATHER_PERIODS_CTE,
    with_ctes,
)
from roadstat.operators import dimensions as D
from roadstat.operators import weather as WX
from roadstat.operators.ingest import type_counts
from roadstat.operators.joins import bounded_broadcast
from roadstat.operators.ordered import add_neighbours, runs
from roadstat.operators.sequences import recurring_patterns
from roadstat.plans.warehouse import accepted_known_counts, weather_dimension
from roadstat.schemas import AUTHORITY, NO_VALUE
from roadstat.sources.raw import RawTables


def _regions(raw: RawTables) -> DataFrame:
    return bounded_broadcast(D.dim_regions(raw.authorities, raw.regions))


def _month_bucket(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def _days_between(a: Column, b: Column) -> Column:
    """Exact days from ``a`` to ``b`` (zone-free timestamps) as a decimal."""
    def seconds_of_day(t: Column) -> Column:
        return F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)

    return F.datediff(b.cast("date"), a.cast("date")) + (seconds_of_day(b) - seconds_of_day(a)) / 86400.0


def weather_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of consecutive weather periods with one condition, per authority."""
    raw = RawTables(spark, source_dir)
    periods = weather_dimension(raw.weather_lines, _regions(raw), "interval")
    ts = F.col("reported_at")
    numbered = runs(periods, ["region_auth_id"], [ts], _month_bucket(ts), "condition", run_name="_spell")
    return numbered.groupBy("region_auth_id", "_spell").agg(
        F.min("reported_at").alias("first_reported_at"),
        F.max("condition").alias("condition"),
        F.min("from_date").alias("spell_start"),
        F.max("to_date").alias("spell_end"),
        F.count(F.lit(1)).alias("periods"),
    ).drop("_spell")


def weather_sequence_patterns(spark: SparkSession, source_dir: str, share: float = 0.1) -> DataFrame:
    """Orders of weather conditions that recur in at least ``share`` of the authorities.

    Spellings that differ in case or outer spaces are one condition, and a condition that
    stays counts once."""
    raw = RawTables(spark, source_dir)
    periods = weather_dimension(raw.weather_lines, _regions(raw), "interval")
    name = F.lower(F.trim(F.coalesce("condition", F.lit(NO_VALUE))))
    ts = F.col("reported_at")
    numbered = runs(
        periods.select("region_auth_id", "reported_at", name.alias("name")), ["region_auth_id"], [ts], _month_bucket(ts), "name"
    )
    steps = numbered.groupBy(F.col("region_auth_id").alias("sequence"), F.col("run_no").alias("position")).agg(
        F.max("name").alias("value")
    ).checkpoint(eager=True)
    authorities = steps.select("sequence").distinct().count()
    return recurring_patterns(steps, math.ceil(round(authorities * share, 9))).select(
        "pattern", "length", F.col("sequences").alias("authorities"), "occurrences"
    )


def weather_report_gaps(spark: SparkSession, source_dir: str, min_days: float = 30.0) -> DataFrame:
    """Silences of more than ``min_days`` between an authority's reports."""
    raw = RawTables(spark, source_dir)
    known = WX.known_reports(WX.parse_reports(raw.weather_lines), _regions(raw))
    times = known.select(AUTHORITY, "reported_at").distinct()
    ts = F.col("reported_at")
    linked = add_neighbours(times, [AUTHORITY], [ts], _month_bucket(ts), ["reported_at"])
    gaps = linked.where(F.col("next_reported_at").isNotNull()).select(
        AUTHORITY,
        F.col("reported_at").alias("gap_start"),
        F.col("next_reported_at").alias("gap_end"),
        _days_between(ts, F.col("next_reported_at")).alias("gap_days"),
    )
    return gaps.where(F.col("gap_days") > min_days)


def _matched_counts(raw: RawTables) -> DataFrame:
    regions = _regions(raw)
    periods = weather_dimension(raw.weather_lines, regions, "interval")
    counts = accepted_known_counts(type_counts(raw.counts), regions)
    return WX.attach_weather(counts.select("region_auth_id", "count_date", "count_ts"), periods)


def weather_coverage_by_authority_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of accepted counts that found a weather period, per month."""
    matched = _matched_counts(RawTables(spark, source_dir))
    out = matched.groupBy("region_auth_id", F.year("count_ts").alias("year"), F.month("count_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("count_rows"), F.count("weather_id").alias("matched_rows")
    )
    return out.withColumn("coverage", F.col("matched_rows") / F.col("count_rows"))


def weather_impact_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average motor traffic per counted hour under each condition, relative
    to the region's average under any reported weather."""
    raw = RawTables(spark, source_dir)
    periods = weather_dimension(raw.weather_lines, _regions(raw), "interval")
    cur = current_known(raw).where(F.col("all_motor_vehicles").isNotNull())
    matched = WX.attach_weather(
        cur.select("region_name", "region_auth_id", "count_date", "count_ts", "all_motor_vehicles"), periods
    ).where(F.col("weather_id").isNotNull())
    label = F.coalesce(F.col("condition"), F.lit(NO_VALUE))
    grouped = matched.groupBy("region_name", label.alias("condition")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("all_motor_vehicles").alias("_sum")
    )
    region = Window.partitionBy("region_name")
    region_mean = F.sum("_sum").over(region) / F.sum("rows").over(region)
    mean = F.col("_sum") / F.col("rows")
    return grouped.select(
        "region_name",
        "condition",
        "rows",
        mean.alias("mean_per_hour"),
        F.when(region_mean != 0, mean / region_mean).alias("index"),
    )


def condition_mix_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each condition was in force per region and year, by periods."""
    raw = RawTables(spark, source_dir)
    regions = _regions(raw)
    periods = weather_dimension(raw.weather_lines, regions, "interval").join(
        regions.select("region_auth_id", "region_name"), on="region_auth_id", how="inner"
    )
    counted = periods.groupBy(
        "region_name",
        F.year("reported_at").alias("year"),
        F.coalesce(F.col("condition"), F.lit(NO_VALUE)).alias("condition"),
    ).agg(F.count(F.lit(1)).alias("periods"))
    return counted.withColumn(
        "share", F.col("periods") / F.sum("periods").over(Window.partitionBy("region_name", "year"))
    )


# Reference SQL (DuckDB, raw tables as views) for the analyses above.
_PERIODS = with_ctes(DIM_REGIONS_CTE, PARSED_REPORTS_CTE, WEATHER_PERIODS_CTE)

WEATHER_SPELLS_SQL = _PERIODS + """,
flagged AS (
  SELECT *, CASE WHEN lag(reported_at) OVER w IS NOT NULL
                  AND lag(condition) OVER w IS NOT DISTINCT FROM condition THEN 0 ELSE 1 END AS starts
  FROM dim_weather WINDOW w AS (PARTITION BY region_auth_id ORDER BY reported_at)
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY region_auth_id ORDER BY reported_at) AS spell FROM flagged
)
SELECT region_auth_id, min(reported_at) AS first_reported_at, max(condition) AS condition,
       min(from_date) AS spell_start, max(to_date) AS spell_end, count(*) AS periods
FROM numbered GROUP BY region_auth_id, spell"""
WEATHER_REPORT_GAPS_SQL = _PERIODS + """,
times AS (SELECT DISTINCT local_authority_ons_code, reported_at FROM known_reports),
linked AS (SELECT *, lead(reported_at) OVER (PARTITION BY local_authority_ons_code ORDER BY reported_at) AS nxt FROM times)
SELECT local_authority_ons_code, reported_at AS gap_start, nxt AS gap_end,
       (epoch_us(nxt) - epoch_us(reported_at)) / 86400000000.0 AS gap_days
FROM linked WHERE nxt IS NOT NULL AND (epoch_us(nxt) - epoch_us(reported_at)) / 86400000000.0 > 30"""
WEATHER_COVERAGE_BY_AUTHORITY_MONTH_SQL = with_ctes(
    TYPED_COUNTS_CTE, DIM_REGIONS_CTE, PARSED_REPORTS_CTE, WEATHER_PERIODS_CTE, MATCHED_COUNTS_CTE
) + """
SELECT *, matched_rows / count_rows AS coverage FROM (
  SELECT region_auth_id, year(count_ts) AS year, month(count_ts) AS month,
         count(*) AS count_rows, count(weather_id) AS matched_rows
  FROM matched_counts GROUP BY ALL)"""
WEATHER_IMPACT_INDEX_SQL = with_ctes(
    TYPED_COUNTS_CTE, CURRENT_COUNTS_CTE, DIM_REGIONS_CTE, PARSED_REPORTS_CTE, WEATHER_PERIODS_CTE
) + """,
m AS (
  SELECT d.region_name, coalesce(w.condition, 'No value') AS condition, c.all_motor_vehicles
  FROM current_counts c JOIN dim_regions d USING (local_authority_ons_code)
  JOIN dim_weather w ON d.region_auth_id = w.region_auth_id AND w.from_date <= c.count_ts
   AND (c.count_ts < w.to_date OR c.count_ts = w.reported_at)
  WHERE c.all_motor_vehicles IS NOT NULL
),
g AS (SELECT region_name, condition, count(*) AS rows, sum(all_motor_vehicles) AS s FROM m GROUP BY ALL)
SELECT region_name, condition, rows, s / rows AS mean_per_hour,
       CASE WHEN sum(s) OVER r / sum(rows) OVER r <> 0 THEN (s / rows) / (sum(s) OVER r / sum(rows) OVER r) END AS index
FROM g WINDOW r AS (PARTITION BY region_name)"""
CONDITION_MIX_BY_REGION_YEAR_SQL = _PERIODS + """
SELECT *, periods / sum(periods) OVER (PARTITION BY region_name, year) AS share FROM (
  SELECT d.region_name, year(w.reported_at) AS year, coalesce(w.condition, 'No value') AS condition, count(*) AS periods
  FROM dim_weather w JOIN dim_regions d USING (region_auth_id) GROUP BY ALL)"""
