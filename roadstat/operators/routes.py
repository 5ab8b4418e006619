"""Shortest ways from every node of a large weighted graph to the nearest goal.

Nodes are dealt into blocks of neighbours on the map.  Each round finds the shortest
ways inside all blocks that have news, then passes what changed over the links between
blocks.  A way so takes one round for each block border that it crosses, not one for
each link, and rounds touch only blocks that something new has reached.
"""

from __future__ import annotations

import heapq
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstat.sources.store import written

BLOCK_NODES = 20_000
# Bits of each coordinate in a place's position along a curve that keeps neighbours together.
CURVE_BITS = 24


def curve_position(latitude: Column, longitude: Column) -> Column:
    """Both coordinates in one number, their bits in turn, so that near numbers are near places."""

    def spread(value: Column, low: float, high: float) -> Column:
        share = F.least(F.greatest((value - low) / (high - low), F.lit(0.0)), F.lit(1.0))
        bits = F.coalesce(F.floor(share * ((1 << CURVE_BITS) - 1)), F.lit(0)).cast("bigint")
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return F.shiftleft(spread(latitude, -90, 90), 1).bitwiseOR(spread(longitude, -180, 180))


def _blocks(nodes: DataFrame, block_nodes: int) -> DataFrame:
    """``(node, block)``: blocks of about ``block_nodes`` nodes near each other."""
    count = nodes.count()
    placed = nodes.select("node", curve_position(F.col("latitude"), F.col("longitude")).alias("at"))
    ranged = placed.repartitionByRange(max(1, -(-count // block_nodes)), "at", "node")
    # Written once, since the numbers depend on how the ranges were cut.
    return ranged.select("node", F.spark_partition_id().alias("block")).transform(written)


def settle_block(links: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """Carry offers on inside one block; returns the nodes that got a better way.

    ``links`` has ``src``, ``dst`` and ``length``.  ``known`` has each node's best
    ``distance`` and ``goal`` so far (null without one), and better ones offered to it."""
    best = {n: (int(d), int(g)) for n, d, g in zip(known["node"], known["distance"], known["goal"]) if not pd.isna(d)}
    offers = known[known["offered"].notna()]
    heap = [(int(d), int(g), int(n)) for d, g, n in zip(offers["offered"], offers["offered_goal"], offers["node"])]
    heapq.heapify(heap)
    links = links.sort_values("src", kind="stable")
    sources = links["src"].to_numpy()
    to, length = links["dst"].tolist(), links["length"].tolist()
    changed: dict[int, tuple[int, int]] = {}
    while heap:
        distance, goal, node = heapq.heappop(heap)
        if node in best and best[node] <= (distance, goal):
            continue
        best[node] = changed[node] = (distance, goal)
        for k in range(np.searchsorted(sources, node), np.searchsorted(sources, node, side="right")):
            onward = (distance + length[k], goal)
            if to[k] not in best or onward < best[to[k]]:
                heapq.heappush(heap, (*onward, to[k]))
    return pd.DataFrame([(n, d, g) for n, (d, g) in changed.items()], columns=["node", "distance", "goal"]).astype("int64")


def nearest_goals(nodes: DataFrame, links: DataFrame, goals: DataFrame, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """``(node, distance, goal, next)`` for every node.

    ``nodes`` has ``node``, ``latitude`` and ``longitude``; ``links`` has ``src``, ``dst``
    and a whole ``length`` above 0, and is open both ways; ``goals`` has ``node``.
    ``distance`` is the least length of a way to any goal, ``goal`` the lowest one at that
    distance, and ``next`` the lowest next node on such a way to it.  All are null for
    nodes without a way, and ``next`` is null at a goal."""
    blocks = _blocks(nodes, block_nodes)
    both = links.select("src", "dst", "length").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "length"))
    shortest = both.where("src != dst").groupBy("src", "dst").agg(F.min("length").alias("length"))
    ends = [blocks.select(F.col("node").alias(end), F.col("block").alias(f"{end}_block")) for end in ("src", "dst")]
    ways = reduce(lambda df, own: df.join(own, own.columns[0]), ends, shortest).transform(written)
    inside = ways.where("src_block = dst_block").select(F.col("src_block").alias("block"), "src", "dst", "length")
    across = ways.where("src_block != dst_block").select("src", "dst", "length")
    state = blocks.select("node", "block", F.lit(None).cast("bigint").alias("distance"), F.lit(None).cast("bigint").alias("goal"))
    offers = goals.select("node").distinct().select("node", F.struct(F.lit(0).cast("bigint").alias("distance"), F.col("node").alias("goal")).alias("offer"))

    def settle(links: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        return settle_block(links, known)

    while True:
        known = state.join(offers, "node", "left").select(
            "node", "block", "distance", "goal", F.col("offer.distance").alias("offered"), F.col("offer.goal").alias("offered_goal")
        )
        better = F.col("offered").isNotNull() & (
            F.col("distance").isNull() | (F.struct("offered", "offered_goal") < F.struct("distance", "goal"))
        )
        known = known.withColumns({c: F.when(better, F.col(c)) for c in ("offered", "offered_goal")}).transform(written)
        reached = known.where("offered is not null").select("block").distinct()
        if reached.isEmpty():
            break
        reached = reached.transform(written)
        here = inside.join(reached, "block", "left_semi").groupBy("block")
        changed = here.cogroup(known.join(reached, "block", "left_semi").groupBy("block")).applyInPandas(
            settle, "node bigint, distance bigint, goal bigint"
        ).transform(written)
        new = changed.select("node", F.struct("distance", "goal").alias("new"))
        state = state.join(new, "node", "left").select(
            "node", "block", *[F.coalesce(f"new.{c}", c).alias(c) for c in ("distance", "goal")]
        ).transform(written)
        onward = F.struct((F.col("distance") + F.col("length")).alias("distance"), "goal")
        offers = changed.join(across, changed["node"] == across["src"]).groupBy(F.col("dst").alias("node")).agg(F.min(onward).alias("offer"))
    other = state.select(F.col("node").alias("dst"), F.col("distance").alias("rest"), F.col("goal").alias("_goal"))
    steps = ways.join(state.withColumnRenamed("node", "src"), "src").join(other, "dst").where(
        (F.col("rest") + F.col("length") == F.col("distance")) & (F.col("_goal") == F.col("goal"))
    )
    following = steps.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("next"))
    return state.join(following, "node", "left").select("node", "distance", "goal", "next")
