"""Physical plans: no pair explosions, pruned scans, partition filters."""

from __future__ import annotations

import contextlib
import io
import os
from dataclasses import replace

import pytest

from roadstat.jobs import analyses as A
from roadstat.jobs import quality as Q
from roadstat.jobs import reports as JR
from roadstat.jobs.warehouse import upsert_latest_counts
from roadstat.plans import warehouse as P
from roadstat.plans.warehouse import build_warehouse, load_warehouse, rebuild_warehouse
from roadstat.sources.raw import RawTables
from tests.conftest import table_folder


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, table_folder("odd"))


def test_fact_plan_has_no_pairs_or_python(raw):
    plan = plan_of(build_warehouse(raw).fact)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "Join LeftOuter" in plan or "LeftOuter" in plan


def test_audit_scan_reads_only_needed_columns(spark, raw):
    # Current counts break delivery ties on every column, so this uses an
    # audit over typed rows, which needs the key parts and the file only.
    plan = plan_of(Q.count_rejects_summary(spark, table_folder("odd")))
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "hour" in line][0]
    for unused in ("road_name", "lgvs", "cars_and_taxis", "buses_and_coaches", "loaded_at"):
        assert unused not in read_schema


def test_analyses_read_stored_current_counts_by_column(spark, scratch):
    source = table_folder("odd")
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), os.path.join(scratch, name))
    expected = A.hourly_profile_by_road_category(spark, scratch).collect()
    upsert_latest_counts(spark, source, target=scratch)
    found = A.hourly_profile_by_road_category(spark, scratch)
    assert sorted(found.collect()) == sorted(expected)
    read = next(line for line in plan_of(found).splitlines() if line.startswith("ReadSchema"))
    assert "all_motor_vehicles" in read and "source_file" not in read and "lgvs" not in read


def test_days_are_summed_where_current_counts_are_chosen(raw):
    days = A.current_counts(raw).groupBy("count_point_id", "count_date").count()
    assert plan_of(days).count("- Exchange (") == 1


@pytest.mark.parametrize("report", [
    "motor_trend_by_weather",
    "truck_trend_by_road_type",
    "trucks_by_road",
    "case_folded_direction_totals",
    "condition_hour_heatmap",
    "report_preview",
    "weather_condition_normalised",
    "vehicles_by_weather",
    "vehicles_cube_region_category_direction",
    "vehicles_rollup_region_authority",
    "vehicles_by_direction",
])
def test_reports_sum_counts_in_bounded_parts(spark, monkeypatch, report):
    dealt, usual = [], P.in_bounded_parts
    monkeypatch.setattr(P, "in_bounded_parts", lambda df, *keys: dealt.append(keys) or usual(df, *keys))
    getattr(JR, report)(spark, table_folder("sf0.001"))
    assert dealt == [("region_auth_id", "count_date")]
