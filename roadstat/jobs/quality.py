"""Data-quality audits of the raw deliveries, the lookups and the fact.

Each audit is one aggregation (or a few unioned ones) over the raw or typed
rows.  Duplicate and conflict finders group by the full row or the natural key
with map-side combining, so a group of many copies is reduced before the
shuffle.  Comparisons with lookups use a broadcast of the (checked, small)
geography dimension; comparisons with count points pre-aggregate the counts
before joining.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.functions import counts as C
from roadstat.jobs.sql_common import (
    CURRENT_COUNTS_CTE,
    DIM_REGIONS_CTE,
    PARSED_REPORTS_CTE,
    TYPED_COUNTS_CTE,
    WAREHOUSE_CTES,
    with_ctes,
)
from roadstat.operators import dimensions as D
from roadstat.operators.current import latest_counts
from roadstat.operators.ingest import accepted, type_counts
from roadstat.operators.joins import bounded_broadcast
from roadstat.functions import weather_text as WT
from roadstat.plans.warehouse import build_warehouse
from roadstat.schemas import AUTHORITY, COUNT_KEY, FACT_MEASURES, MEASURES, MISSPELT_AUTHORITY, MOTOR_CLASSES, RAW_COUNT_COLUMNS
from roadstat.sources.raw import RawTables


def _known_codes(raw: RawTables) -> DataFrame:
    regions = D.dim_regions(raw.authorities, raw.regions)
    return bounded_broadcast(regions.select(F.col(AUTHORITY).alias("_known"), F.lit(True).alias("_is_known")))


def count_rejects_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per delivered file, accepted or rejected for each reason."""
    raw = RawTables(spark, source_dir)
    typed = type_counts(raw.counts).join(_known_codes(raw), F.col(AUTHORITY) == F.col("_known"), "left")
    status = F.coalesce(
        F.col("reject_reason"),
        F.when(F.col("_is_known").isNull(), F.lit("unknown_authority")).otherwise(F.lit("accepted")),
    )
    return typed.groupBy("source_file", status.alias("status")).agg(F.count(F.lit(1)).alias("rows"))


def motor_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted rows whose supplied motor total differs from the class sum."""
    rows = accepted(type_counts(RawTables(spark, source_dir).counts))
    complete = rows.where(reduce(and_, [F.col(c).isNotNull() for c in MOTOR_CLASSES + ["all_motor_vehicles"]]))
    class_sum = sum((F.col(c) for c in MOTOR_CLASSES[1:]), F.col(MOTOR_CLASSES[0]))
    return (
        complete.withColumn("class_sum", class_sum)
        .where(F.col("all_motor_vehicles") != F.col("class_sum"))
        .select(
            "count_point_id",
            "count_date",
            "hour",
            "direction_of_travel",
            F.col("all_motor_vehicles").alias("supplied_total"),
            "class_sum",
            (F.col("all_motor_vehicles") - F.col("class_sum")).alias("difference"),
            "source_file",
            "loaded_at",
        )
    )


def duplicate_count_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows delivered more than once, identical in every column."""
    raw = RawTables(spark, source_dir).counts
    return (
        raw.groupBy(*RAW_COUNT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def conflicting_redeliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counted hours delivered with different values, and the current value."""
    rows = accepted(type_counts(RawTables(spark, source_dir).counts))
    # Most hours have one version, which two extremes show without a row for each distinct count.
    extremes = rows.groupBy(*COUNT_KEY).agg(
        F.min(F.struct(*MEASURES)).alias("_least"), F.max(F.struct(*MEASURES)).alias("_greatest")
    )
    conflicting = extremes.where(~F.col("_least").eqNullSafe(F.col("_greatest"))).select(*COUNT_KEY)
    rows = rows.join(conflicting, on=COUNT_KEY, how="left_semi").checkpoint(eager=True)
    stats = rows.groupBy(*COUNT_KEY).agg(
        F.count_distinct(F.struct(*MEASURES)).alias("versions"),
        F.count_distinct("loaded_at").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    current = latest_counts(rows).select(
        *COUNT_KEY, F.col("all_motor_vehicles").alias("current_motor")
    )
    return stats.join(current, on=COUNT_KEY, how="inner")


def late_arrivals_by_month(spark: SparkSession, source_dir: str, late_days: int = 365) -> DataFrame:
    """Rows per count month, and how many were loaded over a year later."""
    typed = type_counts(RawTables(spark, source_dir).counts).where(F.col("count_ts").isNotNull())
    lag_micros = F.unix_micros("loaded_at") - C.utc_epoch_micros(F.col("count_date"), F.col("hour"))
    late = F.when(lag_micros > F.lit(late_days * 86400 * 1_000_000), 1).otherwise(0)
    out = typed.groupBy(F.year("count_date").alias("year"), F.month("count_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(late).cast("bigint").alias("late_rows")
    )
    return out.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def unknown_authority_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authority codes in counts, count points or reports with no region."""
    raw = RawTables(spark, source_dir)
    sources = (
        raw.counts.select(F.lit("traffic_counts").alias("source"), F.col(MISSPELT_AUTHORITY).alias("code"))
        .unionByName(raw.count_points.select(F.lit("count_points").alias("source"), F.col(AUTHORITY).alias("code")))
        .unionByName(
            raw.weather_lines.select(
                F.lit("weather_reports").alias("source"), WT.authority_code(F.col("value")).alias("code")
            )
        )
    )
    codes = sources.where(F.col("code").isNotNull()).groupBy("source", "code").agg(F.count(F.lit(1)).alias("rows"))
    unknown = codes.join(_known_codes(raw), F.col("code") == F.col("_known"), "left_anti")
    in_lookup = bounded_broadcast(
        raw.authorities.select(F.col(AUTHORITY).alias("_code")).distinct()
    ).withColumn("in_lookup", F.lit(True))
    return unknown.join(in_lookup, F.col("code") == F.col("_code"), "left").select(
        "source", "code", "rows", F.coalesce(F.col("in_lookup"), F.lit(False)).alias("in_lookup")
    )


def lookup_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated, conflicting and dangling rows in the two lookups."""
    raw = RawTables(spark, source_dir)
    auth = raw.authorities.select(*D.AUTHORITY_COLUMNS)
    reg = raw.regions.select(*D.REGION_COLUMNS)
    auth_distinct, reg_distinct = auth.distinct(), reg.distinct()

    def finding(df: DataFrame, table: str, code: str, problem: str, rows) -> DataFrame:
        return df.select(
            F.lit(table).alias("table_name"),
            F.col(code).cast("string").alias("code"),
            F.lit(problem).alias("problem"),
            rows.cast("bigint").alias("rows"),
        )

    def repeated(df: DataFrame, table: str, code: str) -> DataFrame:
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        summed = copies.groupBy(code).agg(F.max("_n").alias("_n"))
        return finding(summed, table, code, "repeated_row", F.col("_n"))

    def conflicting(df: DataFrame, table: str, key: str) -> DataFrame:
        rows = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        return finding(rows, table, key, "conflicting_rows", F.col("_n"))

    missing = (
        auth_distinct.join(reg_distinct.select("region_ons_code"), "region_ons_code", "left_anti")
        .select(AUTHORITY)
        .distinct()
    )
    lonely = reg_distinct.select("region_ons_code").distinct().join(
        auth_distinct.select("region_ons_code"), "region_ons_code", "left_anti"
    )
    parts = [
        repeated(auth, "authorities", AUTHORITY),
        repeated(reg, "regions", "region_ons_code"),
        conflicting(auth_distinct, "authorities", "local_authority_id"),
        conflicting(auth_distinct, "authorities", AUTHORITY),
        conflicting(reg_distinct, "regions", "region_id"),
        conflicting(reg_distinct, "regions", "region_ons_code"),
        finding(missing, "authorities", AUTHORITY, "missing_region", F.lit(1)),
        finding(lonely, "regions", "region_ons_code", "region_without_authority", F.lit(1)),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("table_name", "code", "problem").agg(F.max("rows").alias("rows"))


FIELDS = ["road_name", "road_category", "road_type", "local_authority_ons_code"]


def count_point_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows whose road or authority differs from their count point's."""
    raw = RawTables(spark, source_dir)
    grouped = raw.counts.groupBy(
        "count_point_id", "road_name", "road_category", "road_type", F.col(MISSPELT_AUTHORITY).alias("_code")
    ).agg(F.count(F.lit(1)).alias("_rows"))
    points = raw.count_points.select(
        "count_point_id", *[F.col(c).alias(f"_p_{c}") for c in FIELDS], F.lit(True).alias("_found")
    )
    joined = grouped.join(points, on="count_point_id", how="left")
    observed = {"local_authority_ons_code": F.col("_code")}
    checks = [
        F.struct(
            F.lit(field).alias("field"),
            F.when(~observed.get(field, F.col(field)).eqNullSafe(F.col(f"_p_{field}")), F.col("_rows"))
            .otherwise(0)
            .alias("n"),
        )
        for field in FIELDS
    ]
    per_field = joined.where(F.col("_found").isNotNull()).select(
        "count_point_id", F.explode(F.array(*checks)).alias("c")
    ).groupBy("count_point_id", F.col("c.field").alias("field")).agg(F.sum("c.n").alias("mismatched_rows"))
    absent = joined.where(F.col("_found").isNull()).groupBy("count_point_id").agg(
        F.lit("count_point_id").alias("field"), F.sum("_rows").alias("mismatched_rows")
    )
    return per_field.where(F.col("mismatched_rows") > 0).unionByName(absent)


class ReconciliationError(AssertionError):
    """The fact does not hold exactly the accepted source traffic."""


def reconcile_fact_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source and fact totals per measure; fails when any differs."""
    raw = RawTables(spark, source_dir)
    wh = build_warehouse(raw)
    source = type_counts(raw.counts).join(
        wh.dim_regions.select(AUTHORITY), on=AUTHORITY, how="left_semi"
    ).where(F.col("reject_reason").isNull())
    fact_column = dict((src, name) for name, src in FACT_MEASURES)

    def long(df: DataFrame, column_of, side: str) -> DataFrame:
        totals = df.agg(*[F.sum(column_of(m)).alias(m) for m in MEASURES])
        return totals.select(
            F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("total")) for m in MEASURES])).alias("t")
        ).select("t.measure", F.col("t.total").alias(side))

    both = long(source, lambda m: m, "source_total").join(
        long(wh.fact, lambda m: fact_column[m], "fact_total"), on="measure", how="inner"
    )
    result = both.select(
        "measure",
        "source_total",
        "fact_total",
        (F.coalesce(F.col("fact_total"), F.lit(0)) - F.coalesce(F.col("source_total"), F.lit(0))).alias("difference"),
    ).checkpoint(eager=True)
    off = result.where(F.col("difference") != 0).collect()
    if off:
        raise ReconciliationError(f"fact totals differ from source totals: {off}")
    return result


def weather_parse_failures_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather lines by the first reason they cannot become a period, or 'ok'."""
    raw = RawTables(spark, source_dir)
    value = F.col("value")
    parsed = raw.weather_lines.select(
        WT.is_blank(value).alias("_blank"),
        WT.authority_code(value).alias("_code"),
        WT.date_text(value).alias("_date"),
        WT.time_text(value).alias("_time"),
        WT.condition(value).alias("_condition"),
    )
    joined = parsed.join(_known_codes(raw), F.col("_code") == F.col("_known"), "left")
    status = (
        F.when(F.col("_blank"), "blank")
        .when(F.col("_code").isNull(), "no_authority")
        .when(~WT.valid_date(F.col("_date")), "bad_date")
        .when(~WT.valid_time(F.col("_time")), "bad_time")
        .when(F.col("_is_known").isNull(), "unknown_authority")
        .when(F.col("_condition").isNull(), "no_condition")
        .otherwise("ok")
    )
    return joined.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("lines"))


def count_freshness_by_authority(spark: SparkSession, source_dir: str) -> DataFrame:
    """How current each authority's counts are.

    Per authority code in the counts: the region (null when the warehouse
    cannot place it), the delivered files and accepted rows, the first and
    last counted dates and the last load time."""
    raw = RawTables(spark, source_dir)
    typed = type_counts(raw.counts).where(F.col(AUTHORITY).isNotNull())
    accepted_row = F.col("reject_reason").isNull()
    stats = typed.groupBy(AUTHORITY).agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.when(accepted_row, 1)).alias("accepted_rows"),
        F.min(F.when(accepted_row, F.col("count_date"))).alias("first_count_date"),
        F.max(F.when(accepted_row, F.col("count_date"))).alias("last_count_date"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    regions = bounded_broadcast(D.dim_regions(raw.authorities, raw.regions)).select(AUTHORITY, "region_name")
    return stats.join(regions, on=AUTHORITY, how="left").select(
        AUTHORITY, "region_name", "files", "accepted_rows", "first_count_date", "last_count_date", "last_loaded_at"
    )


# Reference SQL (DuckDB, raw tables as views) for the audits above.
_TYPED = with_ctes(TYPED_COUNTS_CTE, DIM_REGIONS_CTE)

COUNT_REJECTS_SUMMARY_SQL = _TYPED + """
SELECT source_file,
       coalesce(reject_reason, CASE WHEN d.local_authority_ons_code IS NULL THEN 'unknown_authority' ELSE 'accepted' END) AS status,
       count(*) AS rows
FROM typed_counts t LEFT JOIN dim_regions d ON t.local_authority_ons_code = d.local_authority_ons_code
GROUP BY ALL"""
MOTOR_TOTAL_MISMATCH_SQL = _TYPED + """
SELECT count_point_id, count_date, hour, direction_of_travel, all_motor_vehicles AS supplied_total,
       two_wheeled_motor_vehicles + cars_and_taxis + buses_and_coaches + lgvs + all_hgvs AS class_sum,
       all_motor_vehicles - (two_wheeled_motor_vehicles + cars_and_taxis + buses_and_coaches + lgvs + all_hgvs) AS difference,
       source_file, loaded_at
FROM typed_counts
WHERE reject_reason IS NULL AND two_wheeled_motor_vehicles IS NOT NULL AND cars_and_taxis IS NOT NULL
  AND buses_and_coaches IS NOT NULL AND lgvs IS NOT NULL AND all_hgvs IS NOT NULL AND all_motor_vehicles IS NOT NULL
  AND all_motor_vehicles <> two_wheeled_motor_vehicles + cars_and_taxis + buses_and_coaches + lgvs + all_hgvs"""
DUPLICATE_COUNT_ROWS_SQL = """
SELECT *, count(*) AS copies FROM traffic_counts GROUP BY ALL HAVING count(*) > 1"""
CONFLICTING_REDELIVERIES_SQL = with_ctes(TYPED_COUNTS_CTE, CURRENT_COUNTS_CTE) + """
SELECT s.count_point_id, s.count_date, s.hour, s.direction_of_travel, s.versions, s.deliveries,
       s.first_loaded_at, s.last_loaded_at, c.all_motor_vehicles AS current_motor
FROM (
  SELECT count_point_id, count_date, hour, direction_of_travel,
         count(DISTINCT {'a': pedal_cycles, 'b': two_wheeled_motor_vehicles, 'c': cars_and_taxis,
                         'd': buses_and_coaches, 'e': lgvs, 'f': all_hgvs, 'g': all_motor_vehicles}) AS versions,
         count(DISTINCT loaded_at) AS deliveries, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM typed_counts WHERE reject_reason IS NULL GROUP BY ALL
) s JOIN current_counts c USING (count_point_id, count_date, hour, direction_of_travel)
WHERE s.versions >= 2"""
LATE_ARRIVALS_BY_MONTH_SQL = _TYPED + """
SELECT *, late_rows / rows AS late_share FROM (
  SELECT year(count_date) AS year, month(count_date) AS month, count(*) AS rows,
         CAST(sum(CASE WHEN epoch_us(loaded_at) - epoch_us(count_ts) > CAST(365 AS BIGINT) * 86400 * 1000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
  FROM typed_counts WHERE count_ts IS NOT NULL GROUP BY ALL)"""
UNKNOWN_AUTHORITY_AUDIT_SQL = with_ctes(DIM_REGIONS_CTE, PARSED_REPORTS_CTE) + """,
codes AS (
  SELECT 'traffic_counts' AS source, local_authoirty_ons_code AS code FROM traffic_counts
  UNION ALL SELECT 'count_points', local_authority_ons_code FROM count_points
  UNION ALL SELECT 'weather_reports', local_authority_ons_code FROM parsed_reports
)
SELECT source, code, count(*) AS rows,
       code IN (SELECT local_authority_ons_code FROM authorities) AS in_lookup
FROM codes WHERE code IS NOT NULL AND code NOT IN (SELECT local_authority_ons_code FROM dim_regions)
GROUP BY source, code"""
LOOKUP_INTEGRITY_CHECK_SQL = """
WITH a AS (SELECT local_authority_id, local_authority_name, local_authority_ons_code, region_ons_code FROM authorities),
r AS (SELECT region_id, region_name, region_ons_code FROM regions),
ad AS (SELECT DISTINCT * FROM a), rd AS (SELECT DISTINCT * FROM r),
findings AS (
  SELECT 'authorities' AS table_name, local_authority_ons_code AS code, 'repeated_row' AS problem, count(*) AS rows
  FROM a GROUP BY local_authority_id, local_authority_name, local_authority_ons_code, region_ons_code HAVING count(*) > 1
  UNION ALL
  SELECT 'regions', region_ons_code, 'repeated_row', count(*) FROM r GROUP BY region_id, region_name, region_ons_code HAVING count(*) > 1
  UNION ALL
  SELECT 'authorities', CAST(local_authority_id AS VARCHAR), 'conflicting_rows', count(*) FROM ad GROUP BY local_authority_id HAVING count(*) > 1
  UNION ALL
  SELECT 'authorities', local_authority_ons_code, 'conflicting_rows', count(*) FROM ad GROUP BY local_authority_ons_code HAVING count(*) > 1
  UNION ALL
  SELECT 'regions', CAST(region_id AS VARCHAR), 'conflicting_rows', count(*) FROM rd GROUP BY region_id HAVING count(*) > 1
  UNION ALL
  SELECT 'regions', region_ons_code, 'conflicting_rows', count(*) FROM rd GROUP BY region_ons_code HAVING count(*) > 1
  UNION ALL
  SELECT DISTINCT 'authorities', local_authority_ons_code, 'missing_region', 1 FROM ad
  WHERE region_ons_code NOT IN (SELECT region_ons_code FROM rd)
  UNION ALL
  SELECT DISTINCT 'regions', region_ons_code, 'region_without_authority', 1 FROM rd
  WHERE region_ons_code NOT IN (SELECT region_ons_code FROM ad)
)
SELECT table_name, code, problem, CAST(max(rows) AS BIGINT) AS rows FROM findings GROUP BY ALL"""
COUNT_POINT_CONSISTENCY_SQL = """
WITH c AS (SELECT t.count_point_id, t.road_name, t.road_category, t.road_type, t.local_authoirty_ons_code AS code,
                  p.count_point_id IS NOT NULL AS found,
                  p.road_name AS p_name, p.road_category AS p_cat, p.road_type AS p_type, p.local_authority_ons_code AS p_code
           FROM traffic_counts t LEFT JOIN count_points p USING (count_point_id)),
f AS (
  SELECT count_point_id, 'road_name' AS field, road_name IS DISTINCT FROM p_name AS bad FROM c WHERE found
  UNION ALL SELECT count_point_id, 'road_category', road_category IS DISTINCT FROM p_cat FROM c WHERE found
  UNION ALL SELECT count_point_id, 'road_type', road_type IS DISTINCT FROM p_type FROM c WHERE found
  UNION ALL SELECT count_point_id, 'local_authority_ons_code', code IS DISTINCT FROM p_code FROM c WHERE found
  UNION ALL SELECT count_point_id, 'count_point_id', true FROM c WHERE NOT found
)
SELECT count_point_id, field, count(*) AS mismatched_rows FROM f WHERE bad GROUP BY ALL"""
RECONCILE_FACT_TOTALS_SQL = with_ctes(*WAREHOUSE_CTES) + """,
src AS (SELECT * FROM source_counts),
pairs AS (
  SELECT 'pedal_cycles' AS measure, (SELECT sum(pedal_cycles) FROM src) AS s, (SELECT sum(sum_pedal_cycles) FROM fact) AS f
  UNION ALL SELECT 'two_wheeled_motor_vehicles', (SELECT sum(two_wheeled_motor_vehicles) FROM src), (SELECT sum(sum_two_wheeled_motor_vehicles) FROM fact)
  UNION ALL SELECT 'cars_and_taxis', (SELECT sum(cars_and_taxis) FROM src), (SELECT sum(sum_cars_and_taxis) FROM fact)
  UNION ALL SELECT 'buses_and_coaches', (SELECT sum(buses_and_coaches) FROM src), (SELECT sum(sum_buses_and_coaches) FROM fact)
  UNION ALL SELECT 'lgvs', (SELECT sum(lgvs) FROM src), (SELECT sum(sum_lgvs) FROM fact)
  UNION ALL SELECT 'all_hgvs', (SELECT sum(all_hgvs) FROM src), (SELECT sum(sum_hgvs) FROM fact)
  UNION ALL SELECT 'all_motor_vehicles', (SELECT sum(all_motor_vehicles) FROM src), (SELECT sum(sum_all_motor_vehicles) FROM fact)
)
SELECT measure, CAST(s AS BIGINT) AS source_total, CAST(f AS BIGINT) AS fact_total,
       CAST(coalesce(f, 0) - coalesce(s, 0) AS BIGINT) AS difference FROM pairs"""
WEATHER_PARSE_FAILURES_SUMMARY_SQL = with_ctes(DIM_REGIONS_CTE, PARSED_REPORTS_CTE) + """
SELECT status, count(*) AS lines FROM (
  SELECT CASE
    WHEN regexp_full_match(f.value, '\\s*') THEN 'blank'
    WHEN f.local_authority_ons_code IS NULL THEN 'no_authority'
    WHEN f.date_text IS NULL OR NOT regexp_full_match(f.date_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
         OR try_strptime(f.date_text, '%d/%m/%Y') IS NULL THEN 'bad_date'
    WHEN f.time_text IS NULL OR NOT regexp_full_match(f.time_text, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN 'bad_time'
    WHEN f.local_authority_ons_code NOT IN (SELECT local_authority_ons_code FROM dim_regions) THEN 'unknown_authority'
    WHEN f.condition IS NULL THEN 'no_condition'
    ELSE 'ok' END AS status
  FROM report_fields f
) GROUP BY status"""
COUNT_FRESHNESS_BY_AUTHORITY_SQL = _TYPED + """
SELECT t.local_authority_ons_code, d.region_name, count(DISTINCT t.source_file) AS files,
       count(*) FILTER (WHERE t.reject_reason IS NULL) AS accepted_rows,
       min(t.count_date) FILTER (WHERE t.reject_reason IS NULL) AS first_count_date,
       max(t.count_date) FILTER (WHERE t.reject_reason IS NULL) AS last_count_date,
       max(t.loaded_at) AS last_loaded_at
FROM typed_counts t LEFT JOIN dim_regions d USING (local_authority_ons_code)
WHERE t.local_authority_ons_code IS NOT NULL
GROUP BY t.local_authority_ons_code, d.region_name"""
