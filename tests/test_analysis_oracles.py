"""Current-count analyses against their reference SQL."""

from __future__ import annotations

import pytest

from roadstat.jobs import analyses as A
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder

NAMES = [
    "mean_daily_flow_by_point_year",
    "vehicle_km_by_region_year",
    "hourly_profile_by_road_category",
    "weekday_weekend_profile",
    "peak_hour_by_authority",
    "peak_period_share",
    "directional_split",
    "hgv_share_by_region_month",
    "bus_share_by_road_type",
    "pedal_cycle_trend_by_region_year",
    "top_count_points_by_region",
    "busiest_roads_by_region",
    "authority_rank_within_region",
    "year_over_year_growth_by_region",
    "month_over_month_change_by_region",
    "rolling_7day_vehicles_by_authority",
    "cumulative_vehicles_year_to_date",
    "seasonality_index_by_month",
    "flow_percentiles_by_road_category",
    "impute_missing_class_counts",
    "outlier_counts",
    "count_gaps_by_point",
]


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", NAMES)
def test_analysis_matches_reference_sql(spark, folder, name):
    path = table_folder(folder)
    job = getattr(A, name)
    sql = getattr(A, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, path), duck_views(path), sql, f"{name}@{folder}")
