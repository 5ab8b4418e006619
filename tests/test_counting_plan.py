"""Counting plans against every possible plan."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from roadstat.jobs.counting_plan import best_allocation, counting_plan
from tests.conftest import table_folder


def test_plans_equal_a_search_of_all():
    rng = np.random.default_rng(5)
    for _ in range(400):
        groups = int(rng.integers(1, 5))
        points, spreads = rng.integers(1, 7, groups).tolist(), rng.integers(0, 4, groups).astype(float).tolist()
        budget = int(rng.integers(groups, 3 * groups + 2))

        def worth(plan):
            error = sum((n * s) ** 2 * (1 / k - 1 / n) for n, s, k in zip(points, spreads, plan))
            return round(error, 9), sum(plan), [-k for k in plan]

        plans = [p for p in itertools.product(*(range(1, n + 1) for n in points)) if sum(p) <= budget]
        assert best_allocation(points, spreads, budget) == list(min(plans, key=worth)), (points, spreads, budget)


def test_large_groups_share_by_spread():
    planned = best_allocation([10**7, 10**7, 50], [1.0, 3.0, 0.0], 10**6)
    assert sum(planned) == 10**6 and planned[2] == 1 and planned[1] == pytest.approx(3 * planned[0], rel=1e-4)


def test_plan_for_a_table(spark):
    rows = counting_plan(spark, table_folder("sf0.001")).collect()
    assert sum(r["planned"] for r in rows) <= max(-(-sum(r["points"] for r in rows) // 5), 2 * len(rows))
    assert all(1 <= r["planned"] <= r["points"] and (r["error_now"] is None) == (r["counted"] == 0) for r in rows)
