"""Tables fitted to published totals."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from roadstat.jobs import published as P
from roadstat.jobs.whole_days import annual_traffic_every_point
from tests.conftest import table_folder


def test_fitted_table_keeps_odds_ratios_and_zero_cells():
    rng = np.random.default_rng(1)
    seed = rng.uniform(1, 1e6, (5, 4)) ** 2
    seed[2, 1] = 0
    rows = rng.uniform(1, 100, 5)
    columns = rng.uniform(1, 100, 4)
    columns *= rows.sum() / columns.sum()
    table = P.fitted_table(seed, rows, columns)
    assert table.sum(1) == pytest.approx(rows) and table.sum(0) == pytest.approx(columns) and table[2, 1] == 0
    # Factors of rows and columns cancel out in such ratios.
    for t in (table, seed):
        t[:] = np.where(t > 0, t, 1)
    odds = lambda t: t[3:, 2:] * t[0, 0] / (t[3:, :1] * t[:1, 2:])
    assert odds(table) == pytest.approx(odds(seed))


def test_the_total_published_last_holds(spark):
    first, last = dt.date(2011, 5, 1), dt.date(2012, 5, 1)
    rows = [
        (1, 2010, 1, None, 10, last), (2, 2010, 1, None, 99, first), (3, 2010, 1, None, 11, last), (4, 2010, None, "PA", 5, first),
        (5, 2010, 2, "PA", 7, last), (6, 2010, 3, None, 0, last), (7, 2011, 1, None, 8, last), (8, 2010, None, None, 8, last),
    ]
    table = spark.createDataFrame(rows, "total_id long, year int, region_id long, road_category string, vehicle_km long, published_on date")
    assert {tuple(r) for r in P.current_totals(table).collect()} == {(2010, 1, None, 11), (2010, None, "PA", 5)}


def test_a_whole_table_meets_every_total(spark):
    folder = table_folder("sf0.001")
    rows = P.balanced_traffic_table(spark, folder).collect()
    totals = P.current_totals(spark.read.parquet(os.path.join(folder, "published_traffic.parquet"))).collect()
    years = {r["year"] for r in rows}
    assert years == {t["year"] for t in totals} and all(r["seed"] >= 1 for r in rows)
    for t in totals:
        if t["region_id"] is not None:
            own = [r["vehicle_km"] for r in rows if (r["year"], r["region_id"]) == (t["year"], t["region_id"])]
            assert sum(own) == pytest.approx(t["total"])
    points = {r["count_point_id"]: r for r in spark.read.parquet(os.path.join(folder, "count_points.parquet")).collect()}
    flow = annual_traffic_every_point(spark, folder).where("daily_motor between 0 and 1000000").collect()
    by_category = {}
    for r in flow:
        key = (r["year"], points[r["count_point_id"]]["road_category"])
        by_category[key] = by_category.get(key, 0) + r["daily_motor"]
    for (year, category), total in by_category.items():
        cells = [r["seed"] - 1 for r in rows if (r["year"], r["road_category"]) == (year, category)]
        assert sum(cells) <= total * (1 + 1e-9)
