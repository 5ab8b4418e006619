"""Orders of values that recur in many sequences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstat.operators.joins import bounded_broadcast
from roadstat.sources.store import written

ARROW = " > "


def recurring_patterns(steps: DataFrame, least: int) -> DataFrame:
    """Runs of two or more neighbouring values that occur in at least ``least`` sequences.

    ``steps`` has ``sequence``, ``position`` (0, 1, 2, ... without gaps) and ``value``.
    Returns ``pattern`` (values with ' > ' between), ``length``, ``sequences`` and
    ``occurrences``, which may overlap.

    Patterns grow by one value in each round.  One can only recur if what is left without
    its first and without its last value does, so a place goes on only where both do."""
    places = steps.select("sequence", "position", F.col("value").alias("last"), F.col("value").alias("pattern")).transform(written)
    found, length = [], 1
    while True:
        length += 1
        following = places.select("sequence", (F.col("position") - 1).alias("position"), F.col("last").alias("_next"))
        longer = places.join(following, ["sequence", "position"]).select(
            "sequence", "position", F.col("_next").alias("last"), F.concat("pattern", F.lit(ARROW), "_next").alias("pattern")
        ).transform(written)
        counted = longer.groupBy("pattern", "sequence").agg(F.count(F.lit(1)).alias("n")).groupBy("pattern").agg(
            F.count(F.lit(1)).alias("sequences"), F.sum("n").alias("occurrences")
        ).where(F.col("sequences") >= least).withColumn("length", F.lit(length)).transform(written)
        found.append(counted)
        if counted.isEmpty():
            return reduce(DataFrame.unionByName, found).select("pattern", "length", "sequences", "occurrences")
        places = longer.join(bounded_broadcast(counted.select("pattern")), "pattern", "left_semi").transform(written)
