"""Traffic filled in over days, years and neighbourhoods, and totals as once known."""

from __future__ import annotations

import random
import statistics

import pytest

from roadstat.jobs import history, whole_days
from roadstat.operators.nearest import nearest_places
from roadstat.operators.ordered import medians
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder

CASES = [
    (whole_days, "whole_day_traffic_estimates"),
    (whole_days, "annual_traffic_every_point"),
    (whole_days, "neighbour_traffic_check"),
    (history, "monthly_totals_as_known"),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, folder, module, name):
    path = table_folder(folder)
    assert_same_rows(getattr(module, name)(spark, path), duck_views(path), getattr(module, f"{name.upper()}_SQL"), name)


def test_medians_of_large_small_and_repeated_groups(spark):
    rng = random.Random(5)
    groups = {
        "large": [rng.random() for _ in range(5001)],
        "copies": [1.0] * 4000 + [2.0] * 4000,
        "two": [1.0, 4.0],
        "one": [3.0],
        None: [7.0, 8.0, 9.0],
    }
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in [*values, None]], "k string, v double")
    # A low accuracy makes groups of this size use the bracket.
    for accuracy in (10_000, 100):
        found = {r["k"]: r["median"] for r in medians(rows, ["k"], "v", accuracy=accuracy).collect()}
        assert found == {k: statistics.median(v) for k, v in groups.items()}


def test_neighbours_across_the_date_line_and_in_one_place(spark):
    rows = [(1, "A", 0.0, 179.99), (2, "A", 0.0, -179.99), (3, "A", 0.0, 100.0)]
    rows += [(n, "B", 50.0, 1.0) for n in range(10, 18)] + [(20, "C", 1.0, 1.0), (21, None, 1.0, 1.0)]
    points = spark.createDataFrame(rows, "id int, kind string, latitude double, longitude double")
    near = {}
    for r in nearest_places(points, "id", "kind", 2).orderBy("id", "distance_km", "neighbour_id").collect():
        near.setdefault(r["id"], []).append(r["neighbour_id"])
    assert near[1] == [2, 3] and near[2] == [1, 3] and near[3] == [1, 2]
    assert near[10] == [11, 12] and near[11] == [10, 12] and near[17] == [10, 11]
    assert 20 not in near and 21 not in near
