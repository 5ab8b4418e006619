"""Weather analyses against their reference SQL."""

from __future__ import annotations

import pytest

from roadstat.jobs import weather_analyses as WA
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder

NAMES = [
    "weather_spells",
    "weather_report_gaps",
    "weather_coverage_by_authority_month",
    "weather_impact_index",
    "condition_mix_by_region_year",
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_weather_analysis_matches_reference_sql(spark, folder, name):
    path = table_folder(folder)
    job = getattr(WA, name)
    sql = getattr(WA, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, path), duck_views(path), sql, f"{name}@{folder}")
