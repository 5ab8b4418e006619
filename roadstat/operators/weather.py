"""Weather reports: parsing, hourly collapse, validity periods and matching.

Reports arrive as free text, several a day per authority at irregular times.
They become validity periods per authority: a report is in force from the
midpoint with the previous report to the midpoint with the next one.  A count
takes the period of its own authority that contains its time.

Two rules are provided:

- ``interval`` (default): reports are first collapsed to one per authority and
  clock hour (most frequent condition, earliest time); bounds are exact
  midpoints; a count matches the one period of its authority that contains
  it.  Totals are conserved: every count is kept once.
- ``end_hour``: the original rule.  One period per report, bounds rounded to
  midnight of a whole-day midpoint, and a count matched to every report from
  any authority whose ``to_date`` falls in the count's date and hour.  It can
  repeat counts and is kept for comparison only.

Neighbouring reports are found per authority with the bucketed window in
``ordered.add_neighbours`` (monthly buckets), so an authority holding most
reports does not put them all in one task.  Matching explodes each period into
the days it touches and equi-joins on (authority, day), so a count is only
compared with the few periods of its own day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstat.functions import weather_text as W
from roadstat.operators.ordered import add_neighbours
from roadstat.schemas import AUTHORITY


def parse_reports(lines: DataFrame) -> DataFrame:
    """One row per text line: code, date text, time text, condition, time."""
    value = F.col("value")
    parsed = lines.select(
        W.authority_code(value).alias(AUTHORITY),
        W.date_text(value).alias("date_text"),
        W.time_text(value).alias("time_text"),
        W.condition(value).alias("condition"),
    )
    return parsed.withColumn(
        "reported_at", W.report_timestamp(F.col("date_text"), F.col("time_text"))
    )


def known_reports(parsed: DataFrame, dim_regions: DataFrame) -> DataFrame:
    """Reports with a valid time from an authority the warehouse knows.

    Pass ``dim_regions`` through ``joins.bounded_broadcast`` to join it
    without a shuffle of the reports."""
    authorities = dim_regions.select(AUTHORITY, "region_auth_id")
    return parsed.where(F.col("reported_at").isNotNull()).join(authorities, on=AUTHORITY, how="inner")


def _hour_start(ts: Column) -> Column:
    return F.try_make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def _month_bucket(ts: Column) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def weather_id(ts: Column, region_auth_id: Column) -> Column:
    """``yyyyMMddHH`` of the report time followed by the authority id."""
    return F.format_string(
        "%04d%02d%02d%02d%d", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), region_auth_id
    )


def dominant_condition(known: DataFrame) -> DataFrame:
    """One row per authority and clock hour: the most frequent non-null
    condition (ties to the lowest by code point), the number of lines and the
    earliest report time.  Aggregates combine map-side."""
    return known.groupBy(AUTHORITY, "region_auth_id", _hour_start(F.col("reported_at")).alias("hour_start")).agg(
        F.mode("condition", deterministic=True).alias("condition"),
        F.count(F.lit(1)).alias("report_count"),
        F.min("reported_at").alias("first_reported_at"),
    )


def _midpoint(a: Column, b: Column) -> Column:
    return a + (b - a) / 2


def dim_weather(known: DataFrame) -> DataFrame:
    """Non-overlapping validity periods, one per authority and clock hour."""
    hours = dominant_condition(known).select(
        "region_auth_id", "condition", F.col("first_reported_at").alias("reported_at")
    )
    ts = F.col("reported_at")
    linked = add_neighbours(
        hours, ["region_auth_id"], [ts], _month_bucket(ts), ["reported_at"]
    )
    prev, nxt = F.col("prev_reported_at"), F.col("next_reported_at")
    return linked.select(
        weather_id(ts, F.col("region_auth_id")).alias("weather_id"),
        "condition",
        F.when(prev.isNull(), ts).otherwise(_midpoint(prev, ts)).alias("from_date"),
        F.when(nxt.isNull(), ts).otherwise(_midpoint(ts, nxt)).alias("to_date"),
        "region_auth_id",
        "reported_at",
    )


def _day_midpoint(earlier: Column, later: Column) -> Column:
    """Midnight of the earlier date plus half the whole days to the later."""
    start = earlier.cast("date")
    days = F.datediff(later.cast("date"), start)
    return F.date_add(start, F.floor(days / 2).cast("int")).cast("timestamp_ntz")


def dim_weather_end_hour(known: DataFrame) -> DataFrame:
    """One period per report line with day-granular midpoint bounds."""
    ts = F.col("reported_at")
    linked = add_neighbours(
        known.select("region_auth_id", "condition", "reported_at"),
        ["region_auth_id"],
        [ts, F.col("condition")],
        _month_bucket(ts),
        ["reported_at"],
    )
    prev, nxt = F.col("prev_reported_at"), F.col("next_reported_at")
    return linked.select(
        weather_id(ts, F.col("region_auth_id")).alias("weather_id"),
        "condition",
        F.when(prev.isNull(), ts).otherwise(_day_midpoint(prev, ts)).alias("from_date"),
        F.when(nxt.isNull(), ts).otherwise(_day_midpoint(ts, nxt)).alias("to_date"),
    )


def periods_by_day(periods: DataFrame) -> DataFrame:
    """Each period once for every calendar day it touches, as ``count_date``."""
    days = F.sequence(F.col("from_date").cast("date"), F.col("to_date").cast("date"))
    return periods.select(
        "region_auth_id",
        F.explode(days).alias("count_date"),
        "weather_id",
        "condition",
        F.col("from_date").alias("_from"),
        F.col("to_date").alias("_to"),
        F.col("reported_at").alias("_reported_at"),
    )


def attach_weather(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``weather_id`` and ``condition`` of the containing period.

    ``counts`` needs ``region_auth_id``, ``count_date`` and ``count_ts``.  A
    count matches the period of its authority with ``from_date <= count_ts``
    and either ``count_ts < to_date`` or ``count_ts = reported_at``; periods
    are contiguous and disjoint, so at most one matches and every count row is
    kept exactly once.
    """
    # The exploded periods grow with the weather data and their size is only
    # known after the explode, so they are never broadcast: a shuffle on
    # (authority, day) joins them, and the fact's aggregation reuses it.
    by_day = periods_by_day(periods).hint("shuffle_merge")
    c, p = counts.alias("c"), by_day.alias("p")
    ts = F.col("c.count_ts")
    condition = (
        (F.col("c.region_auth_id") == F.col("p.region_auth_id"))
        & (F.col("c.count_date") == F.col("p.count_date"))
        & (F.col("p._from") <= ts)
        & ((ts < F.col("p._to")) | (ts == F.col("p._reported_at")))
    )
    return c.join(p, on=condition, how="left").select(
        "c.*", F.col("p.weather_id").alias("weather_id"), F.col("p.condition").alias("condition")
    )


def end_hour_weights(periods: DataFrame) -> DataFrame:
    """Original-rule periods as (date, hour of to_date, weather_id, weight).

    ``weight`` is the number of reports carrying that weather_id whose
    ``to_date`` falls in that date and hour: under the original rule a count
    is repeated once per such report."""
    return periods.groupBy(
        F.col("to_date").cast("date").alias("_w_date"),
        F.hour("to_date").alias("_w_hour"),
        "weather_id",
    ).agg(F.count(F.lit(1)).alias("_weight"))


def match_end_hour(counts: DataFrame, periods: DataFrame, measures: list[str]) -> DataFrame:
    """The original rule: pair each count with every report from any
    authority whose ``to_date`` has the count's date and hour of day.

    ``counts`` should already be summed per fact key, so the join emits one
    row per fact row; a key matching k reports with one weather_id carries
    its sums k times (``measures`` are multiplied by the weight), and a key
    with no report is kept once with a null weather_id."""
    weights = end_hour_weights(periods)
    c = counts.withColumn("_c_date", F.col("count_ts").cast("date")).withColumn("_c_hour", F.hour("count_ts"))
    joined = c.join(
        weights, on=(c["_c_date"] == weights["_w_date"]) & (c["_c_hour"] == weights["_w_hour"]), how="left"
    )
    weight = F.coalesce(F.col("_weight"), F.lit(1))
    return joined.withColumns({m: F.col(m) * weight for m in measures}).drop(
        "_c_date", "_c_hour", "_w_date", "_w_hour", "_weight"
    )
