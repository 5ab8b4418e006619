"""Level shifts and forecasts that add up, against direct searches and solves."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest

from roadstat.jobs import trends as T
from roadstat.jobs.whole_days import whole_day_traffic_estimates
from roadstat.operators.reconcile import reconciled
from roadstat.operators.segments import best_cuts
from tests.conftest import table_folder


def every_division(values, min_size, penalty):
    """Cuts of least cost among all divisions."""
    n, best = len(values), []
    for k in range(n // min_size):
        for cuts in itertools.combinations(range(1, n), k):
            runs = [values[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            if min(map(len, runs)) >= min_size or not cuts:
                cost = sum(((r - r.mean()) ** 2).sum() + penalty for r in runs)
                best.append((round(cost, 7), len(runs), list(cuts)))
    return min(best)[2] if best else []


@pytest.mark.parametrize("seed", range(60))
def test_cuts_equal_a_search_of_every_division(seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 3, rng.integers(0, 13)) * (0.3 if seed % 2 else 1.0)
    min_size, penalty = int(rng.integers(1, 4)), [0.1, 0.5, 1.0][seed % 3]
    assert best_cuts(values, min_size, penalty) == every_division(values, min_size, penalty)


def test_shifts_of_points_with_known_levels(spark):
    start = dt.date(2010, 1, 1)
    rows = [(1, start + dt.timedelta(days=7 * k), 100.0 if k < 6 else 300.0) for k in range(13)]
    rows += [(2, start + dt.timedelta(days=k), 50.0) for k in range(20)] + [(3, start, 10.0)]
    # Misreadings and days without traffic count for nothing.
    rows += [(1, start - dt.timedelta(days=k), v) for k, v in ((1, 0.0), (2, None), (3, 5e6))]
    found = T.level_shifts(spark.createDataFrame(rows, "count_point_id long, count_date date, whole_day_motor double")).collect()
    assert [r["count_point_id"] for r in found] == [1]
    shift = found[0]
    assert (shift["shift_date"], shift["days_before"], shift["days_after"]) == (start + dt.timedelta(days=42), 6, 7)
    assert (shift["level_before"], shift["level_after"], shift["ratio"]) == pytest.approx((100, 300, 3))


def test_shifts_over_a_whole_table(spark):
    folder = table_folder("sf0.001")
    series: dict[int, list] = {}
    for r in whole_day_traffic_estimates(spark, folder).where("whole_day_motor > 0 and whole_day_motor <= 1e6").collect():
        series.setdefault(r["count_point_id"], []).append((r["count_date"], np.log(r["whole_day_motor"])))
    expected = {(p, sorted(days)[cut][0]) for p, days in series.items() for cut in best_cuts(np.array([v for _, v in sorted(days)]), 5, 0.1)}
    assert {(r["count_point_id"], r["shift_date"]) for r in T.traffic_level_shifts(spark, folder).collect()} == expected


def direct_solve(points, above):
    """Least squares over the lowest units; ``above`` lists members and base of each sum."""
    rows, target = [np.eye(len(points))[k] / np.sqrt(b) for k, b in enumerate(points)], [np.sqrt(b) for b in points]
    for members, base in above:
        rows.append(np.isin(np.arange(len(points)), members) / np.sqrt(base))
        target.append(np.sqrt(base))
    return np.linalg.lstsq(np.array(rows), np.array(target), rcond=None)[0]


def test_reconciled_values_equal_a_direct_solve(spark):
    rng = np.random.default_rng(6)
    tree = [(p % 2, p % 5 * 10 + p % 2, p) for p in range(23)]
    levels, members = [], []
    for depth in (1, 2, 3):
        units = sorted({t[:depth] for t in tree})
        base = rng.uniform(5, 90, len(units)).tolist()
        columns = ", ".join(f"u{k} int" for k in range(depth))
        levels.append(spark.createDataFrame([(*u, b) for u, b in zip(units, base)], f"{columns}, base double"))
        members.append([([p for p, t in enumerate(sorted(tree)) if t[:depth] == u], b) for u, b in zip(units, base)])
    expected = direct_solve([b for _, b in members[2]], members[0] + members[1])
    for level, own in zip(reconciled(levels, ["u0", "u1", "u2"]), members):
        found = [r["forecast"] for r in level.orderBy(*level.columns[:-2]).collect()]
        assert found == pytest.approx([expected[m].sum() for m, _ in own])


def test_forecasts_add_up_over_a_whole_table(spark):
    rows = T.reconciled_flow_forecasts(spark, table_folder("sf0.001")).collect()
    totals = {level: sum(r["forecast"] for r in rows if r["level"] == level) for level in ("point", "authority", "region")}
    assert totals["point"] == pytest.approx(totals["authority"]) == pytest.approx(totals["region"])
    assert all(r["forecast"] > 0 for r in rows if r["level"] == "region") and len({r["year"] for r in rows}) == 1
