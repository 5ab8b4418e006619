"""Traffic analyses over the current counts.

The current counts hold the latest delivery of every counted hour (see
``operators.current``).  Each analysis aggregates them first and does any
ordered work (ranks, running totals, neighbours) over the aggregated rows, so
windows run over days, months or members rather than over raw rows.  Rankings
inside large groups use the two-phase top-k of ``operators.ordered``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.jobs.sql_common import CURRENT_COUNTS_CTE, DIM_REGIONS_CTE, TYPED_COUNTS_CTE, with_ctes
from roadstat.operators import dimensions as D
from roadstat.operators.current import current_from_typed, latest_counts
from roadstat.operators.ingest import accepted, type_counts
from roadstat.operators.joins import bounded_broadcast
from roadstat.operators.ordered import top_k_per_group
from roadstat.plans.incremental import CURRENT, MERGED, WITHDRAWN, without_files
from roadstat.schemas import AUTHORITY, CLASS_MEASURES, CURRENT_COUNT_COLUMNS
from roadstat.sources.raw import RawTables
from roadstat.sources.store import TableChanges

AMV = "all_motor_vehicles"


def current_counts(raw: RawTables) -> DataFrame:
    """The current counts of all delivered files.

    Where ``upsert_latest_counts`` has stored them in the source folder, only files
    that came later are typed, and merged into what is stored."""
    stored = TableChanges(raw.spark, raw.folder)
    if not stored.has(CURRENT):
        return current_from_typed(type_counts(raw.counts))
    known = stored.read(CURRENT).select(*CURRENT_COUNT_COLUMNS)
    if without_files(raw.counts.select("source_file"), stored, MERGED, WITHDRAWN).isEmpty():
        return known
    later = accepted(type_counts(without_files(raw.counts, stored, MERGED, WITHDRAWN)))
    return latest_counts(known.unionByName(later.select(*CURRENT_COUNT_COLUMNS)))


def current_known(raw: RawTables) -> DataFrame:
    """Current counts of authorities the warehouse can place in a region."""
    regions = bounded_broadcast(D.dim_regions(raw.authorities, raw.regions)).select(
        AUTHORITY, "region_auth_id", "region_name", "local_authority_name"
    )
    return current_counts(raw).join(regions, on=AUTHORITY, how="inner")


def _year(c: str = "count_date"):
    return F.year(c).alias("year")


def _month(c: str = "count_date"):
    return F.month(c).alias("month")


def _ratio(num, den):
    return F.when(den != 0, num / den)


def mean_daily_flow(current: DataFrame) -> DataFrame:
    days = current.groupBy("count_point_id", _year(), "count_date").agg(
        F.coalesce(F.sum(AMV), F.lit(0)).alias("day_motor"),
        F.coalesce(F.sum("all_hgvs"), F.lit(0)).alias("day_hgvs"),
    )
    return days.groupBy("count_point_id", "year").agg(
        F.count(F.lit(1)).alias("count_days"),
        F.avg("day_motor").alias("mean_daily_motor_vehicles"),
        F.avg("day_hgvs").alias("mean_daily_hgvs"),
    )


def mean_daily_flow_by_point_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily motor and HGV traffic per count point and year."""
    return mean_daily_flow(current_counts(RawTables(spark, source_dir)))


def vehicle_km_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Annual motor vehicle-km per region from mean daily flow and link length."""
    raw = RawTables(spark, source_dir)
    flows = mean_daily_flow(current_counts(raw))
    regions = bounded_broadcast(D.dim_regions(raw.authorities, raw.regions)).select(AUTHORITY, "region_name")
    points = raw.count_points.where(F.col("link_length_km").isNotNull()).select(
        "count_point_id", AUTHORITY, "link_length_km"
    ).join(regions, on=AUTHORITY, how="inner")
    days_in_year = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    rows = flows.join(points, on="count_point_id", how="inner").withColumn(
        "vkm", F.col("mean_daily_motor_vehicles") * F.col("link_length_km") * days_in_year
    )
    return rows.groupBy("region_name", "year").agg(
        F.count(F.lit(1)).alias("count_points"), F.sum("vkm").alias("vehicle_km")
    )


def hourly_profile_by_road_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average motor vehicles per counted hour by road category and hour."""
    cur = current_counts(RawTables(spark, source_dir)).where(F.col(AMV).isNotNull())
    return cur.groupBy("road_category", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(AMV).alias("mean_motor_vehicles")
    )


def weekday_weekend_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average motor vehicles per counted hour on weekdays and weekends."""
    cur = current_counts(RawTables(spark, source_dir)).where(F.col(AMV).isNotNull())
    day_type = F.when(F.dayofweek("count_date").isin(1, 7), "weekend").otherwise("weekday")
    return cur.groupBy("road_category", day_type.alias("day_type"), "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(AMV).alias("mean_motor_vehicles")
    )


def peak_hour_by_authority(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hour of day with the most motor vehicles for each authority."""
    cur = current_known(RawTables(spark, source_dir))
    hours = cur.groupBy(AUTHORITY, "hour").agg(F.coalesce(F.sum(AMV), F.lit(0)).alias("total"))
    best = hours.groupBy(AUTHORITY).agg(F.max(F.struct("total", (-F.col("hour")).alias("neg_hour"))).alias("b"))
    return best.select(
        AUTHORITY, (-F.col("b.neg_hour")).cast("int").alias("peak_hour"), F.col("b.total").alias("peak_total")
    )


def peak_period_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each count day's traffic in the morning and evening peaks."""
    cur = current_counts(RawTables(spark, source_dir))

    def hours_sum(lo: int, hi: int, others: tuple[int, ...] = ()):
        in_range = F.col("hour").between(lo, hi) if not others else F.col("hour").isin(*others)
        return F.coalesce(F.sum(F.when(in_range, F.col(AMV))), F.lit(0))

    days = cur.groupBy("count_point_id", "count_date").agg(
        hours_sum(0, 0, (7, 8)).alias("am_peak"),
        hours_sum(0, 0, (16, 17)).alias("pm_peak"),
        hours_sum(7, 18).alias("day_total"),
    )
    return days.where(F.col("day_total") > 0).withColumn(
        "peak_share", (F.col("am_peak") + F.col("pm_peak")) / F.col("day_total")
    )


def directional_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """How unevenly traffic splits between the two directions of an hour."""
    cur = current_counts(RawTables(spark, source_dir)).where(F.col(AMV).isNotNull())
    hours = cur.groupBy("count_point_id", "count_date", "hour").agg(
        F.count(F.lit(1)).alias("directions"),
        F.sum(AMV).alias("total"),
        F.min(F.struct((-F.col(AMV)).alias("neg"), F.col("direction_of_travel").alias("d"))).alias("h"),
    )
    return hours.where(F.col("directions") == 2).select(
        "count_point_id",
        "count_date",
        "hour",
        "total",
        F.col("h.d").alias("heavier_direction"),
        _ratio(-F.col("h.neg"), F.col("total")).alias("heavier_share"),
    )


def hgv_share_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heavy goods vehicles as a share of motor traffic per region and month."""
    cur = current_known(RawTables(spark, source_dir)).where(
        F.col("all_hgvs").isNotNull() & F.col(AMV).isNotNull()
    )
    out = cur.groupBy("region_name", _year(), _month()).agg(
        F.sum("all_hgvs").alias("hgvs"), F.sum(AMV).alias("motor_vehicles")
    )
    return out.withColumn("hgv_share", _ratio(F.col("hgvs"), F.col("motor_vehicles")))


def bus_share_by_road_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buses and coaches as a share of motor traffic by road type and year."""
    cur = current_counts(RawTables(spark, source_dir)).where(
        F.col("buses_and_coaches").isNotNull() & F.col(AMV).isNotNull()
    )
    out = cur.groupBy("road_type", _year()).agg(
        F.sum("buses_and_coaches").alias("buses"), F.sum(AMV).alias("motor_vehicles")
    )
    return out.withColumn("bus_share", _ratio(F.col("buses"), F.col("motor_vehicles")))


def pedal_cycle_trend_by_region_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pedal cycles per region and year, in total and per counted hour."""
    cur = current_known(RawTables(spark, source_dir)).where(F.col("pedal_cycles").isNotNull())
    out = cur.groupBy("region_name", _year()).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("pedal_cycles").alias("pedal_cycles")
    )
    return out.withColumn("mean_per_hour", F.col("pedal_cycles") / F.col("rows"))


def top_count_points_by_region(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The count points with the most motor traffic in each region."""
    cur = current_known(RawTables(spark, source_dir))
    totals = cur.groupBy("region_name", "count_point_id").agg(
        F.coalesce(F.sum(AMV), F.lit(0)).alias("total")
    )
    ranked = top_k_per_group(
        totals, ["region_name"], [F.col("total").desc(), F.col("count_point_id").asc()], k, F.col("count_point_id")
    )
    return ranked.select("region_name", F.col("rank").cast("int").alias("rank"), "count_point_id", "total")


def busiest_roads_by_region(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The roads with the most counted motor traffic in each region."""
    cur = current_known(RawTables(spark, source_dir))
    totals = cur.groupBy("region_name", "road_name").agg(F.sum(AMV).alias("total"))
    ranked = top_k_per_group(
        totals,
        ["region_name"],
        [F.col("total").desc_nulls_last(), F.col("road_name").asc()],
        k,
        F.col("road_name"),
    )
    return ranked.select("region_name", F.col("rank").cast("int").alias("rank"), "road_name", "total")


def authority_rank_within_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of authorities within their region by yearly HGV counts."""
    cur = current_known(RawTables(spark, source_dir))
    totals = cur.groupBy("region_name", _year(), "region_auth_id", "local_authority_name").agg(
        F.coalesce(F.sum("all_hgvs"), F.lit(0)).alias("hgvs")
    )
    order = Window.partitionBy("region_name", "year").orderBy(F.col("hgvs").desc())
    return totals.withColumn("hgv_rank", F.dense_rank().over(order).cast("int")).select(
        "region_name", "year", "region_auth_id", "local_authority_name", "hgvs", "hgv_rank"
    )


def _mean_per_hour(raw: RawTables, *keys) -> DataFrame:
    cur = current_known(raw).where(F.col(AMV).isNotNull())
    return cur.groupBy("region_name", *keys).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(AMV).alias("mean_per_hour")
    )


def year_over_year_growth_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in average motor traffic per counted hour against the year before."""
    years = _mean_per_hour(RawTables(spark, source_dir), _year())
    order = Window.partitionBy("region_name").orderBy("year")
    prev = F.when(F.lag("year").over(order) == F.col("year") - 1, F.lag("mean_per_hour").over(order))
    out = years.withColumn("prev_mean_per_hour", prev)
    return out.withColumn(
        "growth",
        F.when(F.col("prev_mean_per_hour") != 0, F.col("mean_per_hour") / F.col("prev_mean_per_hour") - 1),
    )


def month_over_month_change_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change in average motor traffic per counted hour against the month before."""
    months = _mean_per_hour(RawTables(spark, source_dir), _year(), _month())
    index = F.col("year") * 12 + F.col("month")
    order = Window.partitionBy("region_name").orderBy(index)
    prev = F.when(F.lag(index).over(order) == index - 1, F.lag("mean_per_hour").over(order))
    out = months.withColumn("prev_mean_per_hour", prev)
    return out.withColumn("change", F.col("mean_per_hour") - F.col("prev_mean_per_hour"))


def rolling_7day_vehicles_by_authority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Motor vehicles in each authority over the seven days ending on each date."""
    cur = current_known(RawTables(spark, source_dir))
    days = cur.groupBy(AUTHORITY, "count_date").agg(F.sum(AMV).alias("day_sum"))
    window = Window.partitionBy(AUTHORITY).orderBy(F.unix_date("count_date")).rangeBetween(-6, 0)
    return days.select(
        AUTHORITY,
        "count_date",
        F.sum("day_sum").over(window).alias("vehicles_7d"),
        F.count(F.lit(1)).over(window).alias("count_days_7d"),
    )


def cumulative_vehicles_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total of counted motor vehicles per region through each year."""
    cur = current_known(RawTables(spark, source_dir))
    days = cur.groupBy("region_name", "count_date").agg(F.coalesce(F.sum(AMV), F.lit(0)).alias("day_total"))
    window = (
        Window.partitionBy("region_name", F.year("count_date"))
        .orderBy("count_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return days.withColumn("ytd_total", F.sum("day_total").over(window))


def seasonality_index_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average counted hour in each calendar month relative to the region's."""
    cur = current_known(RawTables(spark, source_dir)).where(F.col(AMV).isNotNull())
    months = cur.groupBy("region_name", _month()).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(AMV).alias("_sum")
    )
    region = Window.partitionBy("region_name")
    region_mean = F.sum("_sum").over(region) / F.sum("rows").over(region)
    return months.select(
        "region_name",
        "month",
        "rows",
        (F.col("_sum") / F.col("rows")).alias("mean_per_hour"),
        _ratio(F.col("_sum") / F.col("rows"), region_mean).alias("index"),
    )


def exact_percentiles(values: DataFrame, group: str, value: str, levels=(50, 90, 99)) -> DataFrame:
    """Nearest-rank percentiles per group: the value at position
    ceil(N/100 * n) of the ascending order.

    Values are first counted per (group, value), so the ordered window runs
    over distinct values only and a group holding most rows costs no more
    than one holding few."""
    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = counted.withColumn("_cum", F.sum("_c").over(running)).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(group))
    )
    picks = [
        F.min(F.when(F.col("_cum") * 100 >= F.col("_n") * level, F.col(value))).alias(f"p{level}")
        for level in levels
    ]
    return counted.groupBy(group).agg(F.max("_n").alias("n"), *picks)


def flow_percentiles_by_road_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of hourly motor traffic."""
    cur = current_counts(RawTables(spark, source_dir)).where(F.col(AMV).isNotNull())
    return exact_percentiles(cur, "road_category", AMV)


def _rounded_mean(total, count):
    """Mean of integers rounded half away from zero, in integer arithmetic."""
    size = F.call_function("div", 2 * F.abs(total) + count, 2 * count)
    return F.when(count > 0, F.when(total < 0, -size).otherwise(size))


def impute_missing_class_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill missing class counts from the same point, hour and direction."""
    cur = current_counts(RawTables(spark, source_dir))
    key = ["count_point_id", "hour", "direction_of_travel"]
    stats = cur.groupBy(*key).agg(
        *[F.sum(m).alias(f"_s_{m}") for m in CLASS_MEASURES],
        *[F.count(m).alias(f"_c_{m}") for m in CLASS_MEASURES],
    )
    joined = cur.join(stats, on=key, how="inner")
    filled = [
        F.coalesce(F.col(m), _rounded_mean(F.col(f"_s_{m}"), F.col(f"_c_{m}"))).alias(m) for m in CLASS_MEASURES
    ]
    imputed = sum(
        (F.when(F.col(m).isNull() & (F.col(f"_c_{m}") > 0), 1).otherwise(0) for m in CLASS_MEASURES), F.lit(0)
    )
    return joined.select(
        "count_point_id", "count_date", "hour", "direction_of_travel", *filled, imputed.cast("int").alias("imputed")
    )


def outlier_counts(spark: SparkSession, source_dir: str, min_rows: int = 5, threshold: float = 4.0) -> DataFrame:
    """Counted hours far from the usual level of their point, hour and direction."""
    cur = current_counts(RawTables(spark, source_dir)).where(F.col(AMV).isNotNull())
    key = ["count_point_id", "hour", "direction_of_travel"]
    stats = cur.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(AMV).alias("group_mean"),
        F.stddev_pop(AMV).alias("group_sd"),
    ).where((F.col("_n") >= min_rows) & (F.col("group_sd") > 0))
    joined = cur.join(stats, on=key, how="inner")
    deviation = F.col(AMV) - F.col("group_mean")
    return joined.where(F.abs(deviation) > threshold * F.col("group_sd")).select(
        "count_point_id",
        "count_date",
        "hour",
        "direction_of_travel",
        AMV,
        "group_mean",
        "group_sd",
        (deviation / F.col("group_sd")).alias("z"),
    )


def count_gaps_by_point(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count days at which a standard hour from 7 to 18 is missing."""
    cur = current_counts(RawTables(spark, source_dir))
    days = cur.groupBy("count_point_id", "count_date", "direction_of_travel").agg(
        F.collect_set("hour").alias("_hours")
    )
    missing = F.filter(F.sequence(F.lit(7), F.lit(18)), lambda h: ~F.array_contains(F.col("_hours"), h))
    return (
        days.select("count_point_id", "count_date", "direction_of_travel", missing.alias("missing_hours"))
        .withColumn("missing", F.size("missing_hours"))
        .where(F.col("missing") > 0)
    )


# Reference SQL (DuckDB, raw tables as views) for the analyses above.
CURRENT_COUNTS_WITH = with_ctes(TYPED_COUNTS_CTE, CURRENT_COUNTS_CTE, DIM_REGIONS_CTE) + """,
current_known AS (
  SELECT c.*, d.region_auth_id, d.region_name, d.local_authority_name
  FROM current_counts c JOIN dim_regions d USING (local_authority_ons_code)
),
daily AS (
  SELECT count_point_id, year(count_date) AS year, count_date,
         coalesce(sum(all_motor_vehicles), 0) AS day_motor, coalesce(sum(all_hgvs), 0) AS day_hgvs
  FROM current_counts GROUP BY ALL
),
flows AS (
  SELECT count_point_id, year, count(*) AS count_days,
         avg(day_motor) AS mean_daily_motor_vehicles, avg(day_hgvs) AS mean_daily_hgvs
  FROM daily GROUP BY ALL
)
"""

MEAN_DAILY_FLOW_BY_POINT_YEAR_SQL = CURRENT_COUNTS_WITH + "SELECT * FROM flows"
VEHICLE_KM_BY_REGION_YEAR_SQL = CURRENT_COUNTS_WITH + """
SELECT d.region_name, f.year, count(*) AS count_points,
       sum(f.mean_daily_motor_vehicles * p.link_length_km * dayofyear(make_date(f.year, 12, 31))) AS vehicle_km
FROM flows f JOIN count_points p USING (count_point_id)
JOIN dim_regions d ON p.local_authority_ons_code = d.local_authority_ons_code
WHERE p.link_length_km IS NOT NULL GROUP BY ALL"""
HOURLY_PROFILE_BY_ROAD_CATEGORY_SQL = CURRENT_COUNTS_WITH + """
SELECT road_category, hour, count(*) AS rows, avg(all_motor_vehicles) AS mean_motor_vehicles
FROM current_counts WHERE all_motor_vehicles IS NOT NULL GROUP BY ALL"""
WEEKDAY_WEEKEND_PROFILE_SQL = CURRENT_COUNTS_WITH + """
SELECT road_category, CASE WHEN isodow(count_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type, hour,
       count(*) AS rows, avg(all_motor_vehicles) AS mean_motor_vehicles
FROM current_counts WHERE all_motor_vehicles IS NOT NULL GROUP BY ALL"""
PEAK_HOUR_BY_AUTHORITY_SQL = CURRENT_COUNTS_WITH + """
SELECT local_authority_ons_code, peak_hour, peak_total FROM (
  SELECT local_authority_ons_code, hour AS peak_hour, total AS peak_total,
         row_number() OVER (PARTITION BY local_authority_ons_code ORDER BY total DESC, hour ASC) AS rn
  FROM (SELECT local_authority_ons_code, hour, coalesce(sum(all_motor_vehicles), 0) AS total
        FROM current_known GROUP BY ALL)
) WHERE rn = 1"""
PEAK_PERIOD_SHARE_SQL = CURRENT_COUNTS_WITH + """
SELECT *, (am_peak + pm_peak) / day_total AS peak_share FROM (
  SELECT count_point_id, count_date,
         CAST(coalesce(sum(all_motor_vehicles) FILTER (WHERE hour IN (7, 8)), 0) AS BIGINT) AS am_peak,
         CAST(coalesce(sum(all_motor_vehicles) FILTER (WHERE hour IN (16, 17)), 0) AS BIGINT) AS pm_peak,
         CAST(coalesce(sum(all_motor_vehicles) FILTER (WHERE hour BETWEEN 7 AND 18), 0) AS BIGINT) AS day_total
  FROM current_counts GROUP BY ALL
) WHERE day_total > 0"""
DIRECTIONAL_SPLIT_SQL = CURRENT_COUNTS_WITH + """
SELECT count_point_id, count_date, hour, total, direction_of_travel AS heavier_direction,
       CASE WHEN total <> 0 THEN all_motor_vehicles / total END AS heavier_share
FROM (
  SELECT *, CAST(sum(all_motor_vehicles) OVER w AS BIGINT) AS total, count(*) OVER w AS n,
         row_number() OVER (PARTITION BY count_point_id, count_date, hour
                            ORDER BY all_motor_vehicles DESC, direction_of_travel ASC) AS rn
  FROM current_counts WHERE all_motor_vehicles IS NOT NULL
  WINDOW w AS (PARTITION BY count_point_id, count_date, hour)
) WHERE n = 2 AND rn = 1"""
HGV_SHARE_BY_REGION_MONTH_SQL = CURRENT_COUNTS_WITH + """
SELECT *, CASE WHEN motor_vehicles <> 0 THEN hgvs / motor_vehicles END AS hgv_share FROM (
  SELECT region_name, year(count_date) AS year, month(count_date) AS month,
         CAST(sum(all_hgvs) AS BIGINT) AS hgvs, CAST(sum(all_motor_vehicles) AS BIGINT) AS motor_vehicles
  FROM current_known WHERE all_hgvs IS NOT NULL AND all_motor_vehicles IS NOT NULL GROUP BY ALL)"""
BUS_SHARE_BY_ROAD_TYPE_SQL = CURRENT_COUNTS_WITH + """
SELECT *, CASE WHEN motor_vehicles <> 0 THEN buses / motor_vehicles END AS bus_share FROM (
  SELECT road_type, year(count_date) AS year,
         CAST(sum(buses_and_coaches) AS BIGINT) AS buses, CAST(sum(all_motor_vehicles) AS BIGINT) AS motor_vehicles
  FROM current_counts WHERE buses_and_coaches IS NOT NULL AND all_motor_vehicles IS NOT NULL GROUP BY ALL)"""
PEDAL_CYCLE_TREND_BY_REGION_YEAR_SQL = CURRENT_COUNTS_WITH + """
SELECT *, pedal_cycles / rows AS mean_per_hour FROM (
  SELECT region_name, year(count_date) AS year, count(*) AS rows, CAST(sum(pedal_cycles) AS BIGINT) AS pedal_cycles
  FROM current_known WHERE pedal_cycles IS NOT NULL GROUP BY ALL)"""
TOP_COUNT_POINTS_BY_REGION_SQL = CURRENT_COUNTS_WITH + """
SELECT region_name, CAST(rank AS INTEGER) AS rank, count_point_id, total FROM (
  SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY total DESC, count_point_id ASC) AS rank
  FROM (SELECT region_name, count_point_id, CAST(coalesce(sum(all_motor_vehicles), 0) AS BIGINT) AS total
        FROM current_known GROUP BY ALL)
) WHERE rank <= 10"""
BUSIEST_ROADS_BY_REGION_SQL = CURRENT_COUNTS_WITH + """
SELECT region_name, CAST(rank AS INTEGER) AS rank, road_name, total FROM (
  SELECT *, row_number() OVER (PARTITION BY region_name ORDER BY total DESC NULLS LAST, road_name ASC) AS rank
  FROM (SELECT region_name, road_name, CAST(sum(all_motor_vehicles) AS BIGINT) AS total
        FROM current_known GROUP BY ALL)
) WHERE rank <= 5"""
AUTHORITY_RANK_WITHIN_REGION_SQL = CURRENT_COUNTS_WITH + """
SELECT *, CAST(dense_rank() OVER (PARTITION BY region_name, year ORDER BY hgvs DESC) AS INTEGER) AS hgv_rank FROM (
  SELECT region_name, year(count_date) AS year, region_auth_id, local_authority_name,
         CAST(coalesce(sum(all_hgvs), 0) AS BIGINT) AS hgvs
  FROM current_known GROUP BY ALL)"""
YEAR_OVER_YEAR_GROWTH_BY_REGION_SQL = CURRENT_COUNTS_WITH + """
SELECT a.region_name, a.year, a.rows, a.mean_per_hour, b.mean_per_hour AS prev_mean_per_hour,
       CASE WHEN b.mean_per_hour <> 0 THEN a.mean_per_hour / b.mean_per_hour - 1 END AS growth
FROM (SELECT region_name, year(count_date) AS year, count(*) AS rows, avg(all_motor_vehicles) AS mean_per_hour
      FROM current_known WHERE all_motor_vehicles IS NOT NULL GROUP BY ALL) a
LEFT JOIN (SELECT region_name, year(count_date) AS year, avg(all_motor_vehicles) AS mean_per_hour
      FROM current_known WHERE all_motor_vehicles IS NOT NULL GROUP BY ALL) b
  ON a.region_name = b.region_name AND b.year = a.year - 1"""
MONTH_OVER_MONTH_CHANGE_BY_REGION_SQL = CURRENT_COUNTS_WITH + """,
m AS (SELECT region_name, year(count_date) AS year, month(count_date) AS month, count(*) AS rows,
             avg(all_motor_vehicles) AS mean_per_hour
      FROM current_known WHERE all_motor_vehicles IS NOT NULL GROUP BY ALL)
SELECT a.region_name, a.year, a.month, a.rows, a.mean_per_hour, b.mean_per_hour AS prev_mean_per_hour,
       a.mean_per_hour - b.mean_per_hour AS change
FROM m a LEFT JOIN m b ON a.region_name = b.region_name AND b.year * 12 + b.month = a.year * 12 + a.month - 1"""
ROLLING_7DAY_VEHICLES_BY_AUTHORITY_SQL = CURRENT_COUNTS_WITH + """,
d AS (SELECT local_authority_ons_code, count_date, sum(all_motor_vehicles) AS s FROM current_known GROUP BY ALL)
SELECT a.local_authority_ons_code, a.count_date, CAST(sum(b.s) AS BIGINT) AS vehicles_7d, count(*) AS count_days_7d
FROM d a JOIN d b ON a.local_authority_ons_code = b.local_authority_ons_code
 AND b.count_date BETWEEN a.count_date - 6 AND a.count_date
GROUP BY a.local_authority_ons_code, a.count_date"""
CUMULATIVE_VEHICLES_YEAR_TO_DATE_SQL = CURRENT_COUNTS_WITH + """
SELECT region_name, count_date, day_total,
       CAST(sum(day_total) OVER (PARTITION BY region_name, year(count_date) ORDER BY count_date) AS BIGINT) AS ytd_total
FROM (SELECT region_name, count_date, CAST(coalesce(sum(all_motor_vehicles), 0) AS BIGINT) AS day_total
      FROM current_known GROUP BY ALL)"""
SEASONALITY_INDEX_BY_MONTH_SQL = CURRENT_COUNTS_WITH + """
SELECT region_name, month, rows, s / rows AS mean_per_hour,
       CASE WHEN sum(s) OVER r / sum(rows) OVER r <> 0 THEN (s / rows) / (sum(s) OVER r / sum(rows) OVER r) END AS index
FROM (SELECT region_name, month(count_date) AS month, count(*) AS rows, sum(all_motor_vehicles) AS s
      FROM current_known WHERE all_motor_vehicles IS NOT NULL GROUP BY ALL)
WINDOW r AS (PARTITION BY region_name)"""
FLOW_PERCENTILES_BY_ROAD_CATEGORY_SQL = CURRENT_COUNTS_WITH + """
SELECT road_category, count(*) AS n,
       list_sort(list(all_motor_vehicles))[CAST(ceil(count(*) * 50 / 100) AS BIGINT)] AS p50,
       list_sort(list(all_motor_vehicles))[CAST(ceil(count(*) * 90 / 100) AS BIGINT)] AS p90,
       list_sort(list(all_motor_vehicles))[CAST(ceil(count(*) * 99 / 100) AS BIGINT)] AS p99
FROM current_counts WHERE all_motor_vehicles IS NOT NULL GROUP BY road_category"""
IMPUTE_MISSING_CLASS_COUNTS_SQL = CURRENT_COUNTS_WITH + """,
s AS (SELECT count_point_id, hour, direction_of_travel,
        sum(pedal_cycles) AS s1, count(pedal_cycles) AS c1, sum(two_wheeled_motor_vehicles) AS s2, count(two_wheeled_motor_vehicles) AS c2,
        sum(cars_and_taxis) AS s3, count(cars_and_taxis) AS c3, sum(buses_and_coaches) AS s4, count(buses_and_coaches) AS c4,
        sum(lgvs) AS s5, count(lgvs) AS c5, sum(all_hgvs) AS s6, count(all_hgvs) AS c6
      FROM current_counts GROUP BY ALL)
SELECT c.count_point_id, c.count_date, c.hour, c.direction_of_travel,
  coalesce(c.pedal_cycles, CASE WHEN c1 > 0 THEN CAST(sign(s1) * ((2 * abs(s1) + c1) // (2 * c1)) AS BIGINT) END) AS pedal_cycles,
  coalesce(c.two_wheeled_motor_vehicles, CASE WHEN c2 > 0 THEN CAST(sign(s2) * ((2 * abs(s2) + c2) // (2 * c2)) AS BIGINT) END) AS two_wheeled_motor_vehicles,
  coalesce(c.cars_and_taxis, CASE WHEN c3 > 0 THEN CAST(sign(s3) * ((2 * abs(s3) + c3) // (2 * c3)) AS BIGINT) END) AS cars_and_taxis,
  coalesce(c.buses_and_coaches, CASE WHEN c4 > 0 THEN CAST(sign(s4) * ((2 * abs(s4) + c4) // (2 * c4)) AS BIGINT) END) AS buses_and_coaches,
  coalesce(c.lgvs, CASE WHEN c5 > 0 THEN CAST(sign(s5) * ((2 * abs(s5) + c5) // (2 * c5)) AS BIGINT) END) AS lgvs,
  coalesce(c.all_hgvs, CASE WHEN c6 > 0 THEN CAST(sign(s6) * ((2 * abs(s6) + c6) // (2 * c6)) AS BIGINT) END) AS all_hgvs,
  CAST((c.pedal_cycles IS NULL AND c1 > 0)::INT + (c.two_wheeled_motor_vehicles IS NULL AND c2 > 0)::INT
     + (c.cars_and_taxis IS NULL AND c3 > 0)::INT + (c.buses_and_coaches IS NULL AND c4 > 0)::INT
     + (c.lgvs IS NULL AND c5 > 0)::INT + (c.all_hgvs IS NULL AND c6 > 0)::INT AS INTEGER) AS imputed
FROM current_counts c JOIN s USING (count_point_id, hour, direction_of_travel)"""
OUTLIER_COUNTS_SQL = CURRENT_COUNTS_WITH + """,
s AS (SELECT count_point_id, hour, direction_of_travel, count(*) AS n,
             avg(all_motor_vehicles) AS group_mean, stddev_pop(all_motor_vehicles) AS group_sd
      FROM current_counts WHERE all_motor_vehicles IS NOT NULL GROUP BY ALL)
SELECT c.count_point_id, c.count_date, c.hour, c.direction_of_travel, c.all_motor_vehicles,
       s.group_mean, s.group_sd, (c.all_motor_vehicles - s.group_mean) / s.group_sd AS z
FROM current_counts c JOIN s USING (count_point_id, hour, direction_of_travel)
WHERE c.all_motor_vehicles IS NOT NULL AND s.n >= 5 AND s.group_sd > 0
  AND abs(c.all_motor_vehicles - s.group_mean) > 4 * s.group_sd"""
COUNT_GAPS_BY_POINT_SQL = CURRENT_COUNTS_WITH + """
SELECT * FROM (
  SELECT count_point_id, count_date, direction_of_travel,
         list_filter(range(7, 19), lambda x: NOT list_contains(list(hour), x)) AS missing_hours,
         CAST(len(list_filter(range(7, 19), lambda x: NOT list_contains(list(hour), x))) AS INTEGER) AS missing
  FROM current_counts GROUP BY ALL
) WHERE missing > 0"""
