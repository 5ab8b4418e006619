"""Chosen count points against searches of every choice."""

from __future__ import annotations

import itertools
import math
import os

import numpy as np
import pytest

from roadstat.jobs.counter_choice import smallest_counter_set
from roadstat.operators.cover import few_servers
from tests.conftest import table_folder


def km(a, b):
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def needed(kept, serves):
    """Whether no member can be left out, and everyone is served."""
    everyone = set().union(*serves.values())
    cover = lambda some: set().union(*(serves[k] for k in some)) == everyone
    return cover(kept) and not any(cover(kept - {k}) for k in kept)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_few_servers_keep_to_the_bound(spark, seed):
    rng = np.random.default_rng(seed)
    places = rng.uniform(0, 4, (14, 2))
    serves = {a: {b for b in range(14) if np.abs(places[a] - places[b]).max() <= 1} for a in range(14)}
    rows = [(a, b) for a, own in serves.items() for b in own]
    kept = {r[0] for r in few_servers(spark.createDataFrame(rows, "server long, served long")).collect()}
    least = next(n for n in range(1, 15) if any(set().union(*(serves[k] for k in c)) == set(range(14)) for c in itertools.combinations(range(14), n)))
    assert needed(kept, serves) and len(kept) <= (1 + math.log(max(map(len, serves.values())))) * least


def test_every_point_of_a_table_is_served(spark):
    folder = table_folder("odd")
    points = {r["count_point_id"]: r for r in spark.read.parquet(os.path.join(folder, "count_points.parquet")).collect()}
    places = {k: (r["latitude"], r["longitude"]) for k, r in points.items() if -90 <= r["latitude"] <= 90 and -180 <= r["longitude"] <= 180}
    serves = {a: {b for b in places if points[a]["road_category"] == points[b]["road_category"] and km(places[a], places[b]) <= 10} | {a} for a in places}
    rows = smallest_counter_set(spark, folder).collect()
    kept = {r["count_point_id"] for r in rows if r["kept"]}
    assert len(rows) == len(places) and needed(kept, serves)
    for r in rows:
        distance, by = min((km(places[r["count_point_id"]], places[k]), k) for k in kept if r["count_point_id"] in serves[k])
        assert (r["served_by"], r["can_serve"]) == (by, len(serves[r["count_point_id"]])) and r["distance_km"] == pytest.approx(distance, abs=1e-6)
