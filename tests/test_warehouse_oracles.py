"""Warehouse jobs against their reference SQL, on clean and on dirty tables."""

from __future__ import annotations

import pytest

from roadstat.jobs import warehouse as J
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder

CASES = [
    ("ingest_counts", J.ingest_counts, J.INGEST_COUNTS_SQL),
    ("parse_weather_reports", J.parse_weather_reports, J.PARSE_WEATHER_REPORTS_SQL),
    ("build_dim_regions", J.build_dim_regions, J.BUILD_DIM_REGIONS_SQL),
    ("build_dim_road", J.build_dim_road, J.BUILD_DIM_ROAD_SQL),
    ("build_dim_directions", J.build_dim_directions, J.BUILD_DIM_DIRECTIONS_SQL),
    ("build_dim_time", J.build_dim_time, J.BUILD_DIM_TIME_SQL),
    ("build_dim_weather", J.build_dim_weather, J.BUILD_DIM_WEATHER_SQL),
    ("build_dim_weather_end_hour", J.build_dim_weather_end_hour, J.BUILD_DIM_WEATHER_END_HOUR_SQL),
    ("build_fact", J.build_fact, J.BUILD_FACT_SQL),
    ("build_fact_end_hour", J.build_fact_end_hour, J.BUILD_FACT_END_HOUR_SQL),
    ("rebuild_warehouse", J.rebuild_warehouse, J.REBUILD_WAREHOUSE_SQL),
    ("match_weather_interval", J.match_weather_interval, J.MATCH_WEATHER_INTERVAL_SQL),
    ("dominant_condition", J.dominant_condition, J.DOMINANT_CONDITION_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    path = table_folder(folder)
    assert_same_rows(job(spark, path), duck_views(path), sql, f"{name}@{folder}")
