"""The weather seen closest to each counted hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.jobs.analyses import CURRENT_COUNTS_WITH, current_counts
from roadstat.jobs.sql_common import PARSED_REPORTS_CTE
from roadstat.operators import dimensions as D
from roadstat.operators import weather as WX
from roadstat.operators.joins import bounded_broadcast
from roadstat.operators.nearest import places_within
from roadstat.schemas import AUTHORITY
from roadstat.sources.raw import RawTables

MOST_HOURS, MOST_KM = 3, 100.0
# Bits of an offer's order that hold its seconds apart, twice, and the number of its place.
_APART_BITS, _NUMBER_BITS = 16, 24


def _hour_number(ts: Column) -> Column:
    """Whole hours from 1970 to a time."""
    return F.unix_date(ts.cast("date")).cast("bigint") * 24 + F.hour(ts)


def _time(unit: str, since_1970: Column) -> Column:
    return F.timestamp_add(unit, since_1970, F.lit("1970-01-01").cast("timestamp_ntz"))


def best_by_hour(reports: DataFrame) -> DataFrame:
    """The report of each place that is best for every hour within ``MOST_HOURS``.

    ``reports`` has ``other_id`` and ``second``, the time in seconds from 1970.  ``apart`` is
    twice the seconds between report and hour, plus one if the report is later: of two
    reports equally far in time the earlier one is better."""
    own_hour = F.floor(F.col("second") / 3600)
    around = reports.select("other_id", "second", F.explode(F.sequence(own_hour - MOST_HOURS, own_hour + MOST_HOURS)).alias("hour"))
    later = F.col("second") - F.col("hour") * 3600
    return around.where(F.abs(later) <= MOST_HOURS * 3600).groupBy("other_id", "hour").agg(
        F.min(F.abs(later) * 2 + (later > 0).cast("int")).alias("apart")
    )


def nearest_weather_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every counted hour with the weather reported nearest to it at about that time.

    Reports of authorities within ``MOST_KM`` and ``MOST_HOURS`` count; the nearest place
    comes first, then the nearest time.  Counts stand at whole hours, so each authority
    needs only its best report for every hour.  These meet the counts of the same hour: at
    most as many as there are authorities, however many reports come in.  One number says
    how good an offer is, so the best is found without storing or sorting the offers."""
    raw = RawTables(spark, source_dir)
    known = bounded_broadcast(D.dim_regions(raw.authorities, raw.regions)).select(AUTHORITY)
    placed = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    # One row for each authority, numbered by code point.
    places = raw.count_points.where(placed).join(known, AUTHORITY).groupBy(F.col(AUTHORITY).alias("code")).agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude")
    ).select("*", F.row_number().over(Window.orderBy("code")).alias("id"), F.lit(0).alias("kind")).checkpoint(eager=True)
    nearness = F.rank().over(Window.partitionBy("id").orderBy("distance_km")).cast("bigint")
    near = bounded_broadcast(places_within(places, MOST_KM).withColumn("nearness", nearness).checkpoint(eager=True))
    codes = bounded_broadcast(places.select("id", "code"))

    hours = current_counts(raw).join(codes, F.col(AUTHORITY) == F.col("code")).groupBy(
        "id", _hour_number(F.col("count_ts")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("counts"))
    seconds = _hour_number(F.col("reported_at")) * 3600 + F.minute("reported_at") * 60 + F.second("reported_at")
    reports = WX.parse_reports(raw.weather_lines).where("reported_at is not null and condition is not null").join(
        codes, F.col(AUTHORITY) == F.col("code")
    ).groupBy(F.col("id").alias("other_id"), seconds.alias("second")).agg(F.min("condition").alias("condition")).checkpoint(eager=True)

    offers = best_by_hour(reports)
    order = F.shiftleft(F.shiftleft("nearness", _APART_BITS) + F.col("apart"), _NUMBER_BITS) + F.col("other_id")
    best = hours.join(offers, "hour", "left").join(near, ["id", "other_id"], "left").groupBy("id", "hour", "counts").agg(F.min(order).alias("best"))

    apart = F.shiftright("best", _NUMBER_BITS) % (1 << _APART_BITS)
    second = F.col("hour") * 3600 + F.when(apart % 2 == 1, 1).otherwise(-1) * F.floor(apart / 2)
    chosen = best.select("id", "hour", "counts", (F.col("best") % (1 << _NUMBER_BITS)).cast("int").alias("other_id"), second.alias("second"))
    others = codes.select(F.col("id").alias("other_id"), F.col("code").alias("reporting_code"))
    return chosen.join(reports, ["other_id", "second"], "left").join(near, ["id", "other_id"], "left").join(
        others, "other_id", "left"
    ).join(codes, "id").select(
        F.col("code").alias(AUTHORITY),
        _time("HOUR", F.col("hour")).alias("count_ts"),
        "counts",
        "reporting_code",
        F.when(F.col("other_id").isNotNull(), _time("SECOND", F.col("second"))).alias("reported_at"),
        "condition",
        "distance_km",
    )


# Reference SQL (DuckDB, raw tables as views): every hour with every report near it, then the nearest.
NEAREST_WEATHER_REPORT_SQL = CURRENT_COUNTS_WITH + "," + PARSED_REPORTS_CTE + """,
places AS (
  SELECT local_authority_ons_code AS code, radians(avg(latitude)) AS lat, radians(avg(longitude)) AS lon
  FROM count_points SEMI JOIN dim_regions USING (local_authority_ons_code)
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
),
near AS (
  SELECT a.code, b.code AS other, CASE WHEN a.code = b.code THEN 0 ELSE
         2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) END AS km
  FROM places a CROSS JOIN places b
),
hours AS (
  SELECT local_authority_ons_code AS code, count_ts, count(*) AS counts FROM current_counts
  WHERE local_authority_ons_code IN (SELECT code FROM places) GROUP BY ALL
),
best AS (
  SELECT h.code, h.count_ts, n.other, r.reported_at, r.condition, n.km
  FROM hours h JOIN near n ON n.code = h.code AND n.km <= 100
  JOIN parsed_reports r ON r.local_authority_ons_code = n.other AND r.condition IS NOT NULL
    AND r.reported_at BETWEEN h.count_ts - INTERVAL 3 HOUR AND h.count_ts + INTERVAL 3 HOUR
  QUALIFY row_number() OVER (PARTITION BY h.code, h.count_ts
    ORDER BY n.km, abs(date_diff('second', h.count_ts, r.reported_at)), r.reported_at, n.other, r.condition) = 1
)
SELECT h.code AS local_authority_ons_code, h.count_ts, h.counts, b.other AS reporting_code, b.reported_at, b.condition, b.km AS distance_km
FROM hours h LEFT JOIN best b USING (code, count_ts)"""
