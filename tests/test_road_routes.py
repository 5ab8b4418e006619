"""Shortest ways over roads against a plain search of the whole graph."""

from __future__ import annotations

import os

import numpy as np
import pytest

from roadstat.jobs.road_routes import road_inventory, road_shortest_routes
from roadstat.operators.routes import nearest_goals
from tests.conftest import table_folder


def plain_search(nodes, links, goals):
    """Relax every link until nothing changes."""
    best = {n: (0, n, None) if n in goals else None for n in nodes}
    ways = [(a, b, w) for a, b, w in links] + [(b, a, w) for a, b, w in links]
    changed = True
    while changed:
        changed = False
        for a, b, w in ways:
            if best[b] and a not in goals:
                offer = (best[b][0] + w, best[b][1])
                if best[a] is None or offer < best[a][:2]:
                    best[a], changed = (*offer, b), True
    for a, found in best.items():
        if found and a not in goals:
            following = [b for s, b, w in ways if s == a and best[b] and (best[b][0] + w, best[b][1]) == found[:2]]
            best[a] = (*found[:2], min(following))
    return {n: found or (None, None, None) for n, found in best.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_ways_over_many_blocks_equal_a_plain_search(spark, seed):
    rng = np.random.default_rng(seed)
    nodes = [(int(n), float(x), float(y)) for n, (x, y) in enumerate(rng.uniform(40, 60, (80, 2)))]
    # Few lengths make many ways equally long; loops and repeated links occur.
    links = [(int(a), int(b), int(w)) for a, b, w in zip(*rng.integers(0, 75, (2, 130)), rng.integers(1, 4, 130))]
    goals = {3, 40, 41, 79}
    found = nearest_goals(
        spark.createDataFrame(nodes, "node long, latitude double, longitude double"),
        spark.createDataFrame(links, "src long, dst long, length long"),
        spark.createDataFrame([(g,) for g in goals], "node long"),
        block_nodes=12,
    )
    assert {r["node"]: (r["distance"], r["goal"], r["next"]) for r in found.collect()} == plain_search([n for n, _, _ in nodes], links, goals)


def test_every_junction_of_a_table(spark):
    folder = table_folder("odd")
    junctions, sections = (spark.read.parquet(os.path.join(folder, f"road_{n}.parquet")).collect() for n in ("junctions", "sections"))
    nodes = {r["junction_id"] for r in junctions}
    usable = [r for r in sections if (r["length_m"] or 0) > 0 and {r["start_junction_id"], r["end_junction_id"]} <= nodes]
    goals = {r[end] for r in usable if r["road_category"] in ("PM", "TM") for end in ("start_junction_id", "end_junction_id")}
    links = [(r["start_junction_id"], r["end_junction_id"], r["length_m"]) for r in usable]
    found = road_shortest_routes(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == plain_search(nodes, links, goals) and len(found) == len(nodes)


def test_roads_of_a_table(spark):
    folder = table_folder("odd")
    sections = {r["section_id"]: r for r in spark.read.parquet(os.path.join(folder, "road_sections.parquet")).collect()}
    ends = {k: {r["start_junction_id"], r["end_junction_id"]} - {None} for k, r in sections.items()}
    road = {k: k for k in sections}
    changed = True
    while changed:
        changed = False
        for a in sections:
            for b in sections:
                if road[a] > road[b] and sections[a]["road_name"] == sections[b]["road_name"] and ends[a] & ends[b]:
                    road[a], changed = road[b], True
    members: dict[int, list[int]] = {}
    for section, own in road.items():
        members.setdefault(own, []).append(section)
    names = [sections[k]["road_name"] for k in members]
    expected = set()
    for own, parts in members.items():
        lengths = [sections[k]["length_m"] for k in parts if sections[k]["length_m"] is not None]
        name = sections[own]["road_name"]
        expected.add((own, name, len(parts), len(set().union(*(ends[k] for k in parts))), sum(lengths) if lengths else None, names.count(name)))
    assert {tuple(r) for r in road_inventory(spark, folder).collect()} == expected
