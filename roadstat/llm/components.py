"""Connected components of links held as a DataFrame.

Alternating large-star and small-star steps: every node hands its smallest
neighbour to its larger neighbours, then to its smaller ones.  The links of a
component turn into a star around its smallest node in about log(nodes)
rounds.  Minima are combined before each shuffle and joined back, so the
neighbours of a hub are never gathered in one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstat.llm.common import stored


def _point_to_smallest(links: DataFrame, key: str, other: str) -> DataFrame:
    """``links`` with ``low``: the smallest ``other`` of each ``key``."""
    lowest = links.groupBy(F.col(key).alias("_key")).agg(F.min(other).alias("low"))
    return links.join(lowest, links[key] == lowest["_key"]).drop("_key")


def connected_components(links: DataFrame, left: str, right: str, max_rounds: int = 100) -> DataFrame:
    """``(node, root)`` for every node of a link to another node.

    ``root`` is the smallest node of the component.  Links of a node to itself
    and links with a null end are ignored, repeated links count once.
    """
    pairs = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    ).select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    star, seen = stored(pairs.distinct()), None
    for _ in range(max_rounds):
        state = star.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            return star.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                star.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        seen = state
        ends = star.select(F.col("high").alias("a"), F.col("low").alias("b"))
        both = ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _point_to_smallest(both, "a", "b").where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")
        ).distinct()
        small = _point_to_smallest(large, "a", "b")
        star = stored(
            small.select(F.col("b").alias("high"), "low")
            .unionByName(small.select(F.col("a").alias("high"), "low"))
            .where(F.col("high") != F.col("low"))
            .distinct()
        )
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
