"""Cross-tab reports against long-form reference cells, and report rules."""

from __future__ import annotations

import os

import pytest

from roadstat.functions.naming import pivot_names
from roadstat.jobs import reports as JR
from roadstat.plans.warehouse import build_warehouse
from roadstat.sources.raw import RawTables
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder


@pytest.fixture(scope="module")
def odd():
    return table_folder("odd")


@pytest.fixture(scope="module")
def wh(spark, odd):
    return build_warehouse(RawTables(spark, odd))


def test_pivot_names_suffix_case_collisions():
    names = [n for _, n in pivot_names(["N", "S", "E", "W", "C", "J", "n", "s", "e", "w"])]
    assert names == ["C", "E", "J", "N", "S", "W", "e_2", "n_2", "s_2", "w_2"]
    assert [n for _, n in pivot_names(["rain", "Rain", "RAIN"])] == ["RAIN", "Rain_2", "rain_3"]


def _expected_wide(con, sql, keys, keep=None):
    cells = con.execute(sql).fetchall()
    names = pivot_names({c[len(keys)] for c in cells})
    rows = {}
    for c in cells:
        key = tuple(c[: len(keys)])
        if keep is None or keep(key):
            rows.setdefault(key, {})[c[len(keys)]] = c[len(keys) + 1]
    columns = list(keys) + [n for _, n in names]
    return columns, {k: tuple(list(k) + [v.get(value, 0) for value, _ in names]) for k, v in rows.items()}


def _check_wide(df, con, sql, keys, keep=None):
    columns, expected = _expected_wide(con, sql, keys, keep)
    assert df.columns == columns
    got = {tuple(r[k] for k in keys): tuple(r) for r in df.collect()}
    assert got == expected


def test_rollup_cube_fold_heatmap(spark, odd):
    con = duck_views(odd)
    for job, sql in (
        (JR.vehicles_rollup_region_authority, JR.VEHICLES_ROLLUP_REGION_AUTHORITY_SQL),
        (JR.vehicles_cube_region_category_direction, JR.VEHICLES_CUBE_REGION_CATEGORY_DIRECTION_SQL),
        (JR.case_folded_direction_totals, JR.CASE_FOLDED_DIRECTION_TOTALS_SQL),
        (JR.condition_hour_heatmap, JR.CONDITION_HOUR_HEATMAP_SQL),
        (JR.weather_condition_normalised, JR.WEATHER_CONDITION_NORMALISED_SQL),
    ):
        assert_same_rows(job(spark, odd), con, sql, job.__name__)
