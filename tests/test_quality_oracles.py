"""Data-quality audits against their reference SQL."""

from __future__ import annotations

import pytest

from roadstat.jobs import quality as Q
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder

NAMES = [
    "count_rejects_summary",
    "motor_total_mismatch",
    "duplicate_count_rows",
    "conflicting_redeliveries",
    "late_arrivals_by_month",
    "unknown_authority_audit",
    "lookup_integrity_check",
    "count_point_consistency",
    "reconcile_fact_totals",
    "weather_parse_failures_summary",
    "count_freshness_by_authority",
]


@pytest.mark.parametrize("name", NAMES)
def test_audit_matches_reference_sql(spark, name):
    path = table_folder("odd")
    job = getattr(Q, name)
    sql = getattr(Q, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, path), duck_views(path), sql, f"{name}@odd")
