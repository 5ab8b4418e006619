"""Sketches within their error bounds; models against brute-force fits."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from roadstat.jobs import analyses as A
from roadstat.jobs import estimates as E
from roadstat.jobs import network as N
from roadstat.jobs.sql_common import (
    CURRENT_COUNTS_CTE,
    DIM_REGIONS_CTE,
    TYPED_COUNTS_CTE,
    with_ctes,
)
from roadstat.operators.graph import connected_components
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder

CURRENT = with_ctes(TYPED_COUNTS_CTE, CURRENT_COUNTS_CTE, DIM_REGIONS_CTE)


@pytest.fixture(scope="module")
def odd():
    return table_folder("odd")


def _pdf(df):
    return pd.DataFrame([r.asDict() for r in df.collect()])


def test_approx_distinct_within_five_percent(spark, odd):
    got = _pdf(E.approx_distinct_count_points_by_region_month(spark, odd))
    exact = duck_views(odd).execute(E.APPROX_DISTINCT_GROUPS_SQL).df()
    both = got.merge(exact, on=["region_name", "year", "month"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    assert ((both["approx_count_points"] - both["exact_count_points"]).abs() <= 0.05 * both["exact_count_points"]).all()


def test_approx_quantiles_within_one_percent_of_rank(spark, odd):
    got = _pdf(E.approx_flow_quantiles_by_road_category(spark, odd)).set_index("road_category", drop=False)
    rows = duck_views(odd).execute(
        CURRENT + "SELECT road_category, all_motor_vehicles AS v FROM current_counts WHERE all_motor_vehicles IS NOT NULL"
    ).df()
    for cat, group in rows.groupby("road_category", dropna=False):
        values = np.sort(group["v"].to_numpy())
        n = len(values)
        row = got[got["road_category"].isna()].iloc[0] if pd.isna(cat) else got.loc[cat]
        assert row["n"] == n
        for level, name in ((50, "p50"), (90, "p90"), (99, "p99")):
            target = math.ceil(level * n / 100)
            slack = math.ceil(0.01 * n)
            lo, hi = max(target - slack, 1), min(target + slack, n)
            assert values[lo - 1] <= row[name] <= values[hi - 1]
            assert row[name] in set(values)


def test_heavy_hitters_meet_their_guarantees(spark, odd):
    got = _pdf(E.approx_top_roads_heavy_hitters(spark, odd))
    totals = duck_views(odd).execute(
        CURRENT + "SELECT road_name, sum(all_motor_vehicles)::DOUBLE AS t FROM current_counts GROUP BY road_name"
    ).df()
    g = totals["t"].sum()
    heavy = set(totals.loc[totals["t"] >= 0.01 * g, "road_name"])
    light = set(totals.loc[totals["t"] < 0.005 * g, "road_name"])
    returned = set(got["road_name"]) if len(got) else set()
    assert heavy <= returned
    assert not (returned & light)
    truth = totals.set_index("road_name")["t"]
    for _, r in got.iterrows():
        assert abs(r["estimated_total"] - truth[r["road_name"]]) <= 0.005 * g


def test_sample_is_repeatable_and_near_one_percent(spark, odd):
    first = _pdf(E.sampled_region_totals(spark, odd, seed=7)).sort_values("region_name").reset_index(drop=True)
    again = _pdf(E.sampled_region_totals(spark, odd, seed=7)).sort_values("region_name").reset_index(drop=True)
    pd.testing.assert_frame_equal(first, again)
    population = A.current_known(__import__("roadstat.sources.raw", fromlist=["RawTables"]).RawTables(spark, odd)).count()
    sampled = first["sampled_rows"].sum()
    sd = math.sqrt(population * 0.01 * 0.99)
    assert abs(sampled - 0.01 * population) <= 5 * sd


def test_road_components_match_reachability_sql(spark, odd):
    assert_same_rows(N.road_network_components(spark, odd), duck_views(odd), N.ROAD_NETWORK_COMPONENTS_SQL, "roads")


def test_components_of_a_made_up_graph(spark):
    # Made up for the test: a long chain, a separate pair, a lone node, a repeated link.
    chain = [(f"R{i:03d}", f"R{i + 1:03d}") for i in range(40)]
    edges = spark.createDataFrame(chain + [("X", "Y"), ("Y", "X"), ("R005", "R004")], "src string, dst string")
    nodes = spark.createDataFrame([(n,) for e in chain for n in e] + [("X",), ("Y",), ("Z",)], "node string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got["R040"] == "R000" and got["Y"] == "X" and got["Z"] == "Z"
    assert len(got) == 44
