"""Traffic over whole days, years and neighbourhoods from partial counts.

Most count days cover the daytime only, and most count points are counted in a
few years.  These jobs fill both gaps from the points that were counted longer,
then compare each point with its neighbours to find counters that read wrongly.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.jobs.analyses import AMV, CURRENT_COUNTS_WITH, current_counts
from roadstat.operators.nearest import nearest_places
from roadstat.operators.ordered import medians
from roadstat.sources.raw import RawTables

HOURS = range(24)


def _hour_shares() -> list[Column]:
    """Mean share of a full day's traffic in each hour."""
    return [F.avg(F.col(f"_h{h}") / F.col("counted_motor")).alias(f"_s{h}") for h in HOURS]


def whole_days(current: DataFrame, count_points: DataFrame) -> DataFrame:
    """Motor traffic of every count day, scaled up to 24 hours.

    A day's counted hours are taken to hold the share of traffic that they have on
    days counted in full on the same road category, or on any road where the
    category has no full day."""
    counts = current.where(F.col(AMV).isNotNull())
    days = counts.groupBy("count_point_id", "count_date").agg(
        F.bit_count(F.bit_or(F.expr("shiftleft(1, hour)"))).cast("int").alias("counted_hours"),
        F.try_sum(AMV).alias("counted_motor"),
        *[F.try_sum(F.when(F.col("hour") == h, F.col(AMV))).alias(f"_h{h}") for h in HOURS],
    )
    categories = count_points.select("count_point_id", "road_category")
    days = days.join(categories, "count_point_id").checkpoint(eager=True)
    full = days.where((F.col("counted_hours") == 24) & (F.col("counted_motor") > 0))
    by_category = full.groupBy(F.col("road_category").alias("_category")).agg(*_hour_shares())
    # One row of 24 numbers.
    anywhere = full.agg(*_hour_shares()).first()
    shared = days.join(by_category, F.col("road_category").eqNullSafe(F.col("_category")), "left")
    share = reduce(add, [
        F.when(F.col(f"_h{h}").isNotNull(), F.coalesce(F.col(f"_s{h}"), F.lit(anywhere[h]).cast("double"))).otherwise(0.0)
        for h in HOURS
    ])
    return shared.withColumn("counted_share", share).select(
        "count_point_id",
        "count_date",
        "counted_hours",
        "counted_motor",
        "counted_share",
        F.when(F.col("counted_share") > 0, F.col("counted_motor") / F.col("counted_share")).alias("whole_day_motor"),
    )


def whole_day_traffic_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic over all 24 hours of every count day."""
    raw = RawTables(spark, source_dir)
    return whole_days(current_counts(raw), raw.count_points)


def yearly_traffic(days: DataFrame, count_points: DataFrame) -> DataFrame:
    """Daily traffic of every count point in every year since its first count.

    Years without a count carry the last count forward by the median growth that
    points of the same road category had from year to year."""
    flows = days.where("whole_day_motor is not null").groupBy("count_point_id", F.year("count_date").alias("year")).agg(
        F.avg("whole_day_motor").alias("flow")
    )
    flows = flows.join(count_points.select("count_point_id", "road_category"), "count_point_id").checkpoint(eager=True)
    last_year = flows.agg(F.max("year")).first()[0]
    # A point has one row for each counted year.
    point = Window.partitionBy("count_point_id").orderBy("year")
    linked = flows.withColumns({
        "_before": F.lag(F.struct("year", "flow")).over(point),
        "_next_year": F.lead("year").over(point),
    })
    ratio = F.when(
        (F.col("_before.year") == F.col("year") - 1) & (F.col("_before.flow") > 0) & (F.col("flow") > 0),
        F.col("flow") / F.col("_before.flow"),
    )
    growth = medians(linked.select("road_category", "year", ratio.alias("_ratio")), ["road_category", "year"], "_ratio", "growth")
    # One short map from year to growth for each road category.
    growth = growth.groupBy(F.col("road_category").alias("_category")).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "growth"))).alias("_growth")
    )
    until = F.coalesce(F.col("_next_year") - 1, F.lit(last_year))
    years = linked.join(growth, F.col("road_category").eqNullSafe(F.col("_category")), "left").select(
        "count_point_id", "flow", "_growth", F.col("year").alias("_counted"), F.explode(F.sequence("year", until)).alias("year")
    )
    grown = F.aggregate(
        F.sequence(F.col("_counted") + 1, F.col("year")),
        F.col("flow"),
        lambda flow, year: flow * F.coalesce(F.col("_growth")[year], F.lit(1.0)),
    )
    return years.select(
        "count_point_id",
        "year",
        F.when(F.col("year") == F.col("_counted"), F.col("flow")).otherwise(grown).alias("daily_motor"),
        (F.col("year") - F.col("_counted")).alias("years_since_count"),
    )


def annual_traffic_every_point(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily traffic for every count point and year, uncounted years included."""
    return yearly_traffic(whole_day_traffic_estimates(spark, source_dir), RawTables(spark, source_dir).count_points)


def neighbour_traffic_check(spark: SparkSession, source_dir: str, neighbours: int = 5) -> DataFrame:
    """Each count point's daily traffic against its nearest points on like roads."""
    flows = whole_day_traffic_estimates(spark, source_dir).groupBy("count_point_id").agg(
        F.avg("whole_day_motor").alias("daily_motor")
    )
    placed = RawTables(spark, source_dir).count_points.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    )
    points = placed.select("count_point_id", "road_category", "latitude", "longitude").join(
        flows.where("daily_motor is not null"), "count_point_id"
    ).checkpoint(eager=True)
    near = nearest_places(points, "count_point_id", "road_category", neighbours)
    theirs = points.select(F.col("count_point_id").alias("neighbour_id"), F.col("daily_motor").alias("_motor"))
    # At most ``neighbours`` values for each point.
    groups = near.join(theirs, "neighbour_id").groupBy("count_point_id").agg(
        F.count(F.lit(1)).cast("int").alias("neighbours"),
        F.max("distance_km").alias("farthest_km"),
        F.median("_motor").alias("neighbour_motor"),
    )
    return points.join(groups, "count_point_id", "left").select(
        "count_point_id",
        "daily_motor",
        F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
        "farthest_km",
        "neighbour_motor",
        F.when(F.col("neighbour_motor") != 0, F.col("daily_motor") / F.col("neighbour_motor")).alias("ratio"),
    )


# Reference SQL (DuckDB, raw tables as views) for the jobs above.
_WHOLE_DAYS = CURRENT_COUNTS_WITH + """,
point_hours AS (
  SELECT c.count_point_id, c.count_date, c.hour, p.road_category, sum(c.all_motor_vehicles) AS motor
  FROM current_counts c JOIN count_points p USING (count_point_id)
  WHERE c.all_motor_vehicles IS NOT NULL GROUP BY ALL
),
point_days AS (
  SELECT count_point_id, count_date, road_category, count(*) AS hours, sum(motor) AS motor FROM point_hours GROUP BY ALL
),
day_shares AS (
  SELECT h.road_category, h.hour, h.motor / d.motor AS share
  FROM point_hours h JOIN point_days d USING (count_point_id, count_date) WHERE d.hours = 24 AND d.motor > 0
),
hour_shares AS (
  SELECT c.road_category, a.hour, coalesce(s.share, a.share) AS share
  FROM (SELECT DISTINCT road_category FROM count_points) c
  CROSS JOIN (SELECT hour, avg(share) AS share FROM day_shares GROUP BY ALL) a
  LEFT JOIN (SELECT road_category, hour, avg(share) AS share FROM day_shares GROUP BY ALL) s
    ON s.road_category = c.road_category AND s.hour = a.hour
),
whole_days AS (
  SELECT *, CASE WHEN counted_share > 0 THEN counted_motor / counted_share END AS whole_day_motor FROM (
    SELECT h.count_point_id, h.count_date, CAST(count(*) AS INTEGER) AS counted_hours,
           CAST(sum(h.motor) AS BIGINT) AS counted_motor, sum(s.share) AS counted_share
    FROM point_hours h LEFT JOIN hour_shares s USING (road_category, hour) GROUP BY ALL)
)
"""
WHOLE_DAY_TRAFFIC_ESTIMATES_SQL = _WHOLE_DAYS + "SELECT * FROM whole_days"
ANNUAL_TRAFFIC_EVERY_POINT_SQL = _WHOLE_DAYS.replace("WITH ", "WITH RECURSIVE ", 1) + """,
flow AS (
  SELECT d.count_point_id, p.road_category, CAST(year(d.count_date) AS INTEGER) AS year, avg(d.whole_day_motor) AS flow
  FROM whole_days d JOIN count_points p USING (count_point_id) WHERE d.whole_day_motor IS NOT NULL GROUP BY ALL
),
growth AS (
  SELECT b.road_category, b.year, median(b.flow / a.flow) AS growth
  FROM flow a JOIN flow b ON a.count_point_id = b.count_point_id AND b.year = a.year + 1
  WHERE a.flow > 0 AND b.flow > 0 GROUP BY ALL
),
carried AS (
  SELECT count_point_id, road_category, min(year) AS year, arg_min(flow, year) AS daily_motor, 0 AS years_since_count
  FROM flow GROUP BY ALL
  UNION ALL
  SELECT c.count_point_id, c.road_category, c.year + 1, coalesce(f.flow, c.daily_motor * coalesce(g.growth, 1)),
         CASE WHEN f.flow IS NULL THEN c.years_since_count + 1 ELSE 0 END
  FROM carried c LEFT JOIN flow f ON f.count_point_id = c.count_point_id AND f.year = c.year + 1
  LEFT JOIN growth g ON g.road_category = c.road_category AND g.year = c.year + 1
  WHERE c.year < (SELECT max(year) FROM flow)
)
SELECT count_point_id, year, daily_motor, years_since_count FROM carried"""
NEIGHBOUR_TRAFFIC_CHECK_SQL = _WHOLE_DAYS + """,
placed AS (
  SELECT p.count_point_id, p.road_category, radians(p.latitude) AS lat, radians(p.longitude) AS lon,
         avg(d.whole_day_motor) AS daily_motor
  FROM count_points p JOIN whole_days d USING (count_point_id)
  WHERE p.latitude BETWEEN -90 AND 90 AND p.longitude BETWEEN -180 AND 180 AND d.whole_day_motor IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT a.count_point_id, b.count_point_id AS other, b.daily_motor,
         2 * 6371 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2)
           + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) AS km
  FROM placed a JOIN placed b ON a.road_category = b.road_category AND a.count_point_id != b.count_point_id
),
near AS (
  SELECT count_point_id, count(*) AS neighbours, max(km) AS farthest_km, median(daily_motor) AS neighbour_motor
  FROM (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY count_point_id ORDER BY km, other) <= 5) GROUP BY ALL
)
SELECT p.count_point_id, p.daily_motor, CAST(coalesce(n.neighbours, 0) AS INTEGER) AS neighbours, n.farthest_km,
       n.neighbour_motor, CASE WHEN n.neighbour_motor != 0 THEN p.daily_motor / n.neighbour_motor END AS ratio
FROM placed p LEFT JOIN near n USING (count_point_id)"""
