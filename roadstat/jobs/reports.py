"""Report jobs: cross-tabs, trends, roll-ups and exports over the warehouse.

Each job builds the warehouse lazily from the raw tables in ``source_dir``
(nothing is stored unless the job says so) and returns the report.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.config import scratch_path
from roadstat.jobs.sql_common import END_HOUR_CTE, WAREHOUSE_CTES, with_ctes
from roadstat.plans import reports as R
from roadstat.plans.warehouse import Warehouse, build_warehouse, load_warehouse, rebuild_warehouse
from roadstat.sources.raw import DeliveredFiles, RawTables
from roadstat.sources.store import read_table, write_table


def _warehouse(spark: SparkSession, source_dir: str, rule: str = "interval") -> Warehouse:
    return build_warehouse(RawTables(spark, source_dir), rule=rule)


def _stored_fact(warehouse: Warehouse) -> Warehouse:
    """The same warehouse with its fact built once, for jobs with several reports."""
    return replace(warehouse, fact=warehouse.fact.checkpoint(eager=True))


def vehicles_by_weather(spark: SparkSession, source_dir: str, month: str | None = None) -> DataFrame:
    """All vehicles by month and region, one column per weather condition."""
    return R.vehicles_by_weather(_warehouse(spark, source_dir), month)


def vehicles_by_weather_end_hour(spark: SparkSession, source_dir: str, month: str | None = None) -> DataFrame:
    """The weather cross-tab under the original weather rule."""
    return R.vehicles_by_weather(
        _warehouse(spark, source_dir, "end_hour"), month, view="vehicles_by_weather_end_hour"
    )


def trucks_by_road(spark: SparkSession, source_dir: str, month: str | None = None) -> DataFrame:
    """Heavy goods vehicles by month and region, one column per road category."""
    return R.trucks_by_road(_warehouse(spark, source_dir), month)


def vehicles_by_direction(spark: SparkSession, source_dir: str, hour: int | str | None = None) -> DataFrame:
    """All vehicles by hour of day and region, one column per direction."""
    return R.vehicles_by_direction(_warehouse(spark, source_dir), hour)


def _default_region(wh: Warehouse) -> str:
    """The first region name by code point that has an authority."""
    first = wh.dim_regions.agg(F.min("region_name").alias("name")).collect()[0]["name"]
    if first is None:
        raise ValueError("no region has an authority")
    return first


def motor_trend_by_weather(
    spark: SparkSession, source_dir: str, region_name: str | None = None, grain: str = "month"
) -> DataFrame:
    """Motor vehicles per month or day for one region, by weather condition.

    Without ``region_name`` the first region by name is reported."""
    wh = _warehouse(spark, source_dir)
    return R.motor_trend_by_weather(wh, _default_region(wh) if region_name is None else region_name, grain)


def truck_trend_by_road_type(
    spark: SparkSession, source_dir: str, region_name: str | None = None, grain: str = "month"
) -> DataFrame:
    """Heavy goods vehicles per month or day for one region, by road type."""
    wh = _warehouse(spark, source_dir)
    return R.truck_trend_by_road_type(wh, _default_region(wh) if region_name is None else region_name, grain)


def report_series_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chart series of the three cross-tabs."""
    return R.report_series_totals(_stored_fact(_warehouse(spark, source_dir)))


def report_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first hundred rows of the weather cross-tab in calendar order."""
    return R.report_preview(_warehouse(spark, source_dir))


def vehicles_rollup_region_authority(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-vehicle totals per authority, per region and overall."""
    return R.vehicles_rollup_region_authority(_warehouse(spark, source_dir))


def vehicles_cube_region_category_direction(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-vehicle totals over every subset of region, category and direction."""
    return R.vehicles_cube_region_category_direction(_warehouse(spark, source_dir))


def case_folded_direction_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-vehicle totals per region and case-folded direction."""
    return R.case_folded_direction_totals(_warehouse(spark, source_dir))


def condition_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    """All vehicles by weather condition and hour of day."""
    return R.condition_hour_heatmap(_warehouse(spark, source_dir))


def export_reports_by_month(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the weather and road reports one folder per month."""
    return R.export_reports_by_month(_stored_fact(_warehouse(spark, source_dir)), target or scratch_path(spark, "exports"))


def load_delivered_files(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Build the warehouse from the files as delivered and return its fact with labels.

    ``folder`` holds ``traffic_counts``, ``authorities`` and ``regions`` as folders of
    CSV files and ``weather_reports`` as a folder of text files."""
    target = target or scratch_path(spark, "warehouse")
    rebuild_warehouse(DeliveredFiles(spark, folder), target)
    return R.labelled_fact(load_warehouse(spark, target))


def weather_condition_normalised(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Vehicles by month, region and condition, spellings of one condition grouped.

    The conditions with their groups are stored as ``dim_condition`` under
    ``target`` for other reports."""
    wh = _warehouse(spark, source_dir)
    path = f"{target or scratch_path(spark, 'warehouse')}/dim_condition"
    write_table(R.condition_groups(wh), path)
    return R.vehicles_by_condition_group(wh, read_table(spark, path))


# Reference SQL (DuckDB, raw tables as views) for the reports above.

_WAREHOUSE = with_ctes(*WAREHOUSE_CTES) + """,
fact_rows AS (
  SELECT f.*, d.region_name, d.local_authority_name, r.road_category, r.road_type, t.direction_of_travel,
         CAST(f.month_key // 100 AS INTEGER) AS year, CAST(f.month_key % 100 AS INTEGER) AS month,
         CAST(substr(CAST(f.timestamp_id AS VARCHAR), 7, 2) AS INTEGER) AS day,
         CAST(CASE WHEN length(CAST(f.timestamp_id AS VARCHAR)) = 9 THEN f.timestamp_id % 10
                   ELSE f.timestamp_id % 100 END AS INTEGER) AS hour
  FROM fact f JOIN dim_regions d USING (region_auth_id) JOIN dim_road r USING (road_id)
  JOIN dim_directions t USING (direction_id)
),
weather_rows AS (
  SELECT f.*, coalesce(w.condition, 'No value') AS condition
  FROM fact_rows f JOIN dim_weather w USING (weather_id)
)
"""

VEHICLES_ROLLUP_REGION_AUTHORITY_SQL = _WAREHOUSE + """
SELECT CAST(CASE grouping(region_name, region_auth_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       region_name, region_auth_id,
       CASE WHEN grouping(region_name, region_auth_id) = 0 THEN max(local_authority_name) END AS local_authority_name,
       CAST(sum(sum_all_vehicles) AS BIGINT) AS total_vehicles
FROM fact_rows GROUP BY ROLLUP (region_name, region_auth_id)"""
VEHICLES_CUBE_REGION_CATEGORY_DIRECTION_SQL = _WAREHOUSE + """
SELECT CAST(grouping(region_name, road_category, direction_of_travel) AS INTEGER) AS grouping_id,
       region_name, road_category, direction_of_travel, CAST(sum(sum_all_vehicles) AS BIGINT) AS total_vehicles
FROM fact_rows GROUP BY CUBE (region_name, road_category, direction_of_travel)"""
CASE_FOLDED_DIRECTION_TOTALS_SQL = _WAREHOUSE + """
SELECT region_name, upper(trim(direction_of_travel)) AS direction, CAST(sum(sum_all_vehicles) AS BIGINT) AS total_vehicles
FROM fact_rows GROUP BY ALL"""
CONDITION_HOUR_HEATMAP_SQL = _WAREHOUSE + """
SELECT condition, hour, count(*) AS fact_rows, CAST(coalesce(sum(sum_all_vehicles), 0) AS BIGINT) AS total_vehicles
FROM weather_rows GROUP BY ALL"""
LOAD_DELIVERED_FILES_SQL = _WAREHOUSE + """
SELECT f.region_auth_id, f.region_name, f.local_authority_name, f.road_category, f.road_type, f.weather_id, w.condition,
       f.direction_of_travel, f.timestamp_id, f.sum_pedal_cycles, f.sum_two_wheeled_motor_vehicles, f.sum_cars_and_taxis,
       f.sum_buses_and_coaches, f.sum_lgvs, f.sum_hgvs, f.sum_all_motor_vehicles, f.sum_all_vehicles
FROM fact_rows f LEFT JOIN dim_weather w USING (weather_id)"""
WEATHER_CONDITION_NORMALISED_SQL = _WAREHOUSE + """
SELECT *, CAST(sum(total_vehicles) OVER (PARTITION BY year, month, region_name, condition_group) AS BIGINT) AS group_vehicles
FROM (SELECT year, month, region_name, lower(trim(condition, ' ')) AS condition_group, condition,
             CAST(coalesce(sum(sum_all_vehicles), 0) AS BIGINT) AS total_vehicles
      FROM weather_rows GROUP BY ALL)"""

# Cells of the cross-tabs in long form: one row per row key and column value
# with data, before zero filling and column naming.
VEHICLES_BY_WEATHER_CELLS_SQL = _WAREHOUSE + """
SELECT year || '-' || month AS particular_month, region_name, condition AS value,
       CAST(coalesce(sum(sum_all_vehicles), 0) AS BIGINT) AS cell
FROM weather_rows GROUP BY ALL"""
TRUCKS_BY_ROAD_CELLS_SQL = _WAREHOUSE + """
SELECT year || '-' || month AS particular_month, region_name, road_category AS value,
       CAST(coalesce(sum(sum_hgvs), 0) AS BIGINT) AS cell
FROM fact_rows GROUP BY ALL"""
VEHICLES_BY_DIRECTION_CELLS_SQL = _WAREHOUSE + """
SELECT hour, region_name, direction_of_travel AS value, CAST(coalesce(sum(sum_all_vehicles), 0) AS BIGINT) AS cell
FROM fact_rows GROUP BY ALL"""
VEHICLES_BY_WEATHER_END_HOUR_CELLS_SQL = with_ctes(*WAREHOUSE_CTES, END_HOUR_CTE) + """
SELECT (f.month_key // 100) || '-' || (f.month_key % 100) AS particular_month, d.region_name,
       coalesce(w.condition, 'No value') AS value, CAST(coalesce(sum(f.sum_all_vehicles), 0) AS BIGINT) AS cell
FROM fact_end_hour f JOIN dim_weather_end_hour w USING (weather_id) JOIN dim_regions d USING (region_auth_id)
GROUP BY ALL"""
MOTOR_TREND_CELLS_SQL = _WAREHOUSE + """
SELECT region_name, year, month, day, condition AS value, CAST(coalesce(sum(sum_all_motor_vehicles), 0) AS BIGINT) AS cell
FROM weather_rows GROUP BY ALL"""
TRUCK_TREND_CELLS_SQL = _WAREHOUSE + """
SELECT region_name, year, month, day, road_type AS value, CAST(coalesce(sum(sum_hgvs), 0) AS BIGINT) AS cell
FROM fact_rows GROUP BY ALL"""
