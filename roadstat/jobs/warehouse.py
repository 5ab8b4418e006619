"""Jobs that ingest raw inputs and build the warehouse tables.

Every job takes a session and the folder holding the raw tables; jobs that
store tables take a ``target`` folder and otherwise write under a new folder
in the shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.config import scratch_path
from roadstat.jobs.sql_common import (
    CURRENT_COUNTS_CTE,
    DIM_REGIONS_CTE,
    END_HOUR_CTE,
    MATCHED_COUNTS_CTE,
    MEMBER_DIMS_CTE,
    PARSED_REPORTS_CTE,
    TYPED_COUNTS_CTE,
    WAREHOUSE_CTES,
    WEATHER_PERIODS_CTE,
    with_ctes,
)
from roadstat.operators import dimensions as D
from roadstat.operators import weather as WX
from roadstat.operators.ingest import rejected, type_counts
from roadstat.operators.joins import bounded_broadcast
from roadstat.plans import warehouse as P
from roadstat.schemas import AUTHORITY, CURRENT_COUNT_COLUMNS
from roadstat.sources.raw import RawTables
from roadstat.sources.store import TableChanges, read_table, write_table


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or scratch_path(spark, name)


def ingest_counts(spark: SparkSession, source_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed count rows, each accepted or rejected with one reason.

    Rejected rows are also written, with their reason, to the ``quarantine``
    table (replaced on each run)."""
    raw = RawTables(spark, source_dir)
    typed = type_counts(raw.counts)
    write_table(rejected(typed), _target(spark, quarantine, "quarantine"))
    return typed


def parse_weather_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Authority code, date text, time text, condition and time of each line."""
    return WX.parse_reports(RawTables(spark, source_dir).weather_lines)


def _stored(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    write_table(df, path)
    return read_table(spark, path)


def build_dim_regions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The geography dimension, one row per authority with its region."""
    raw = RawTables(spark, source_dir)
    path = f"{_target(spark, target, 'warehouse')}/dim_regions"
    return _stored(spark, D.dim_regions(raw.authorities, raw.regions).orderBy("region_auth_id"), path)


def build_dim_road(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Ids for every road category and type pair in the counts."""
    typed = type_counts(RawTables(spark, source_dir).counts)
    return _stored(spark, D.dim_road(typed), f"{_target(spark, target, 'warehouse')}/dim_road")


def build_dim_directions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Ids for every direction code in the counts, case kept."""
    typed = type_counts(RawTables(spark, source_dir).counts)
    return _stored(spark, D.dim_directions(typed), f"{_target(spark, target, 'warehouse')}/dim_directions")


def build_dim_time(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Every counted hour with its calendar parts and hour key."""
    typed = type_counts(RawTables(spark, source_dir).counts)
    return _stored(spark, D.dim_time(typed), f"{_target(spark, target, 'warehouse')}/dim_time")


def _regions(raw: RawTables) -> DataFrame:
    return bounded_broadcast(D.dim_regions(raw.authorities, raw.regions))


def build_dim_weather(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Weather validity periods, one per authority and clock hour."""
    raw = RawTables(spark, source_dir)
    periods = P.weather_dimension(raw.weather_lines, _regions(raw), "interval")
    return _stored(spark, periods, f"{_target(spark, target, 'warehouse')}/dim_weather")


def build_dim_weather_end_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weather periods under the original rule: one per report line."""
    raw = RawTables(spark, source_dir)
    return P.weather_dimension(raw.weather_lines, _regions(raw), "end_hour")


def rebuild_warehouse(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild all six tables; one row per stored table with its row count."""
    return P.rebuild_warehouse(RawTables(spark, source_dir), _target(spark, target, "warehouse"))


def build_fact(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """The fact table, built against dimensions stored in the same run."""
    folder = _target(spark, target, "warehouse")
    P.rebuild_warehouse(RawTables(spark, source_dir), folder)
    return read_table(spark, f"{folder}/fact")


def build_fact_end_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact under the original weather rule (counts may repeat)."""
    return P.build_warehouse(RawTables(spark, source_dir), rule="end_hour").fact


def match_weather_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each accepted count of a known authority with its weather period."""
    raw = RawTables(spark, source_dir)
    regions = _regions(raw)
    periods = P.weather_dimension(raw.weather_lines, regions, "interval")
    counts = P.accepted_known_counts(type_counts(raw.counts), regions)
    return WX.attach_weather(
        counts.select("count_point_id", "count_ts", "count_date", "direction_of_travel", "region_auth_id"),
        periods,
    ).select("count_point_id", "count_ts", "direction_of_travel", "region_auth_id", "weather_id", "condition")


def dominant_condition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent condition per authority and clock hour."""
    raw = RawTables(spark, source_dir)
    known = WX.known_reports(WX.parse_reports(raw.weather_lines), _regions(raw))
    return WX.dominant_condition(known).select(
        AUTHORITY, "hour_start", "condition", "report_count", "first_reported_at"
    )


# Reference SQL (DuckDB, raw tables as views) for the jobs above.
INGEST_COUNTS_SQL = with_ctes(TYPED_COUNTS_CTE) + "\nSELECT * FROM typed_counts"
PARSE_WEATHER_REPORTS_SQL = (
    with_ctes(DIM_REGIONS_CTE, PARSED_REPORTS_CTE)
    + "\nSELECT local_authority_ons_code, date_text, time_text, condition, reported_at FROM parsed_reports"
)
BUILD_DIM_REGIONS_SQL = with_ctes(DIM_REGIONS_CTE) + "\nSELECT * FROM dim_regions"
BUILD_DIM_ROAD_SQL = with_ctes(TYPED_COUNTS_CTE, MEMBER_DIMS_CTE) + "\nSELECT * FROM dim_road"
BUILD_DIM_DIRECTIONS_SQL = with_ctes(TYPED_COUNTS_CTE, MEMBER_DIMS_CTE) + "\nSELECT * FROM dim_directions"
BUILD_DIM_TIME_SQL = with_ctes(TYPED_COUNTS_CTE, MEMBER_DIMS_CTE) + "\nSELECT * FROM dim_time"
BUILD_DIM_WEATHER_SQL = (
    with_ctes(DIM_REGIONS_CTE, PARSED_REPORTS_CTE, WEATHER_PERIODS_CTE) + "\nSELECT * FROM dim_weather"
)
BUILD_DIM_WEATHER_END_HOUR_SQL = (
    with_ctes(TYPED_COUNTS_CTE, DIM_REGIONS_CTE, PARSED_REPORTS_CTE, WEATHER_PERIODS_CTE,
              MATCHED_COUNTS_CTE, MEMBER_DIMS_CTE, END_HOUR_CTE)
    + "\nSELECT * FROM dim_weather_end_hour"
)
BUILD_FACT_SQL = with_ctes(*WAREHOUSE_CTES) + "\nSELECT * FROM fact"
BUILD_FACT_END_HOUR_SQL = with_ctes(*WAREHOUSE_CTES, END_HOUR_CTE) + "\nSELECT * FROM fact_end_hour"
REBUILD_WAREHOUSE_SQL = with_ctes(*WAREHOUSE_CTES) + """
SELECT 'dim_regions' AS table_name, count(*) AS row_count FROM dim_regions
UNION ALL SELECT 'dim_weather', count(*) FROM dim_weather
UNION ALL SELECT 'dim_road', count(*) FROM dim_road
UNION ALL SELECT 'dim_directions', count(*) FROM dim_directions
UNION ALL SELECT 'dim_time', count(*) FROM dim_time
UNION ALL SELECT 'fact', count(*) FROM fact"""
MATCH_WEATHER_INTERVAL_SQL = (
    with_ctes(TYPED_COUNTS_CTE, DIM_REGIONS_CTE, PARSED_REPORTS_CTE, WEATHER_PERIODS_CTE, MATCHED_COUNTS_CTE)
    + "\nSELECT count_point_id, count_ts, direction_of_travel, region_auth_id, weather_id, condition FROM matched_counts"
)
DOMINANT_CONDITION_SQL = (
    with_ctes(DIM_REGIONS_CTE, PARSED_REPORTS_CTE, WEATHER_PERIODS_CTE)
    + "\nSELECT local_authority_ons_code, hour_start, condition, report_count, first_reported_at FROM dominant"
)
INCREMENTAL_FACT_LOAD_SQL = BUILD_FACT_SQL
WITHDRAW_COUNT_FILE_SQL = (
    with_ctes(TYPED_COUNTS_CTE, DIM_REGIONS_CTE, PARSED_REPORTS_CTE, WEATHER_PERIODS_CTE, MATCHED_COUNTS_CTE)
    + """,
last_file AS (SELECT source_file FROM traffic_counts ORDER BY loaded_at DESC, source_file DESC LIMIT 1),
marked AS (SELECT *, source_file = (SELECT source_file FROM last_file) AS own FROM matched_counts)
SELECT region_auth_id, road_category, road_type, weather_id, direction_of_travel, timestamp_id,
       count(*) FILTER (own) AS rows_withdrawn, count(*) FILTER (NOT own) AS rows_left,
       CAST(sum(all_motor_vehicles) AS BIGINT) AS motor_before,
       CAST(sum(all_motor_vehicles) FILTER (NOT own) AS BIGINT) AS motor_after
FROM marked GROUP BY ALL HAVING count(*) FILTER (own) > 0"""
)
UPSERT_LATEST_COUNTS_SQL = (
    with_ctes(TYPED_COUNTS_CTE, CURRENT_COUNTS_CTE)
    + "\nSELECT " + ", ".join(CURRENT_COUNT_COLUMNS) + " FROM current_counts"
)


def upsert_latest_counts(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Merge all count deliveries into the stored current-counts table."""
    from roadstat.plans.incremental import WITHDRAWN, merge_current_counts, read_current_counts, without_files

    target = _target(spark, target, "warehouse")
    counts = without_files(RawTables(spark, source_dir).counts, TableChanges(spark, target), WITHDRAWN)
    merge_current_counts(type_counts(counts), target)
    return read_current_counts(spark, target)


def incremental_fact_load(
    spark: SparkSession, source_dir: str, target: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Load count files not yet loaded into the warehouse at ``target``.

    Returns the stored fact, which always equals a full build over the files
    loaded so far."""
    from roadstat.plans.incremental import load_new_files

    return load_new_files(RawTables(spark, source_dir), _target(spark, target, "warehouse"), max_files)


def withdraw_count_file(
    spark: SparkSession, source_dir: str, target: str | None = None, source_file: str | None = None
) -> DataFrame:
    """Take a count file out of the warehouse at ``target``, after loading what is new.

    Without ``source_file`` the file loaded last goes.  Returns every fact row that
    the file had fed, with its motor traffic before and after."""
    from roadstat.plans.withdrawal import withdraw_file

    target = _target(spark, target, "warehouse")
    incremental_fact_load(spark, source_dir, target)
    upsert_latest_counts(spark, source_dir, target)
    if source_file is None:
        last = RawTables(spark, source_dir).counts.agg(F.max(F.struct("loaded_at", "source_file")).alias("f")).first()["f"]
        source_file = last["source_file"] if last else ""
    return withdraw_file(spark, target, source_file)
