"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: every node starts labelled with
itself; each round a node takes the smallest label among itself and its
neighbours, then the label of its label.  Labels only decrease and stay
inside the component, so when a round changes nothing each node carries the
smallest node of its component.  Pointer jumping makes long chains converge
in about log(diameter) rounds instead of diameter rounds.  Each round's
labels are checkpointed to the shared folder to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """``(node, component)`` for ``nodes`` (column ``node``) and undirected
    ``edges`` (columns ``src``, ``dst``); ``component`` is the smallest node
    of the component by code point."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True)
    labels = nodes.select("node").distinct().select("node", F.col("node").alias("label")).checkpoint(eager=True)
    for _ in range(max_rounds):
        spread = both.join(labels, both["src"] == labels["node"]).select(both["dst"].alias("node"), labels["label"])
        lowest = labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label"))
        parent = lowest.select(F.col("node").alias("_p"), F.col("label").alias("_pl"))
        jumped = lowest.join(parent, lowest["label"] == parent["_p"], "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("_pl"), F.col("label"))).alias("label")
        ).checkpoint(eager=True)
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), "node").where(F.col("label") != F.col("_old"))
        done = changed.isEmpty()
        labels = jumped
        if done:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
