"""Map tiles against a plain recursive division."""

from __future__ import annotations

import os
import statistics

import numpy as np
import pytest

from roadstat.jobs.map_tiles import traffic_map_tiles
from roadstat.jobs.whole_days import whole_day_traffic_estimates
from roadstat.operators.tiles import assign_tiles
from tests.conftest import table_folder


def divide(places, most, name="r", south=-90.0, west=-180.0, north=90.0, east=180.0):
    """Tile name and bounds of each place: ``places`` are (id, latitude, longitude)."""
    if len(places) <= most or len({p[1:] for p in places}) == 1 or len(name) == 41:
        return {p[0]: (name, len(name) - 1, south, west, north, east) for p in places}
    y, x, out = (south + north) / 2, (west + east) / 2, {}
    for digit in range(4):
        up, right = digit // 2, digit % 2
        part = [p for p in places if (p[1] >= y) == up and (p[2] >= x) == right]
        if part:
            out |= divide(part, most, f"{name}{digit}", y if up else south, x if right else west, north if up else y, east if right else x)
    return out


def test_tiles_equal_a_recursive_division(spark):
    rng = np.random.default_rng(4)
    places = [(float(a), float(b)) for a, b in zip(rng.normal(52, 3, 300).clip(-90, 90), rng.normal(-1, 4, 300))]
    # On dividing lines, at the edges of the map, just beside a line, at one place, and nearly at one.
    places += [(0.0, 0.0), (45.0, 90.0), (90.0, 180.0), (-90.0, -180.0), (-1e-20, -1e-20), (90.0, -180.0)]
    places += [(51.5, -0.1)] * 9 + [(10.0 + k * 1e-13, 10.0) for k in range(6)]
    rows = [(k, *p) for k, p in enumerate(places)]
    found = assign_tiles(spark.createDataFrame(rows, "id long, latitude double, longitude double"), most=4).collect()
    assert {r["id"]: tuple(r)[3:] for r in found} == divide(rows, 4) and len(found) == len(rows)


def test_traffic_of_the_tiles_of_a_table(spark):
    folder = table_folder("sf0.001")
    points = [(r["count_point_id"], r["latitude"], r["longitude"]) for r in spark.read.parquet(os.path.join(folder, "count_points.parquet")).collect()]
    flows: dict[int, list[float]] = {}
    for r in whole_day_traffic_estimates(spark, folder).where("whole_day_motor is not null").collect():
        flows.setdefault(r["count_point_id"], []).append(r["whole_day_motor"])
    tiles: dict[tuple, list] = {}
    for point, tile in divide([p for p in points if -90 <= p[1] <= 90 and -180 <= p[2] <= 180], 20).items():
        tiles.setdefault(tile, []).append(statistics.mean(flows[point]) if point in flows else None)
    rows = traffic_map_tiles(spark, folder, most_points=20).collect()
    assert {tuple(r)[:6] for r in rows} == set(tiles)
    for r in rows:
        own = tiles[tuple(r)[:6]]
        counted = [v for v in own if v is not None]
        assert (r["points"], r["counted_points"]) == (len(own), len(counted))
        assert r["median_daily_motor"] == (pytest.approx(statistics.median(counted)) if counted else None)
