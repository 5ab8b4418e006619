"""Forecasts over a hierarchy, adjusted so that every unit is the sum of its parts.

The adjusted values have the least sum of ``(value - base)² / base`` over all units.
At that least sum, the relative changes of a lowest unit and of all units above it add
up to zero.  For a tree this can be solved level by level: one pass upwards combines
the bases of the parts of each unit, and one pass downwards deals out the changes.
Each pass is one aggregation or join for each level, whatever the number of units.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reconciled(bases: list[DataFrame], path: list[str]) -> list[DataFrame]:
    """Add ``forecast`` to each level of a hierarchy, the highest first.

    ``path`` names the ids of the levels from the highest down.  Level ``k`` has one row
    for each unit with the ids down to its own (``path[: k + 1]``) and a ``base`` above 0.
    Every unit but the lowest needs parts on the level below."""
    depth = len(path)
    # Upwards: how strongly a unit follows a change from above, given its parts.
    firm = [bases[-1].withColumn("firm", F.col("base"))]
    for k in range(depth - 2, -1, -1):
        parts = firm[0].groupBy(*path[: k + 1]).agg(F.sum("firm").alias("parts"))
        joined = bases[k].join(parts, path[: k + 1])
        both = F.col("parts") * F.col("base") / (F.col("parts") + F.col("base"))
        firm.insert(0, joined.withColumn("firm", both).drop("parts").checkpoint(eager=True))
    # Downwards: 1 less the relative changes of all units above.
    out: list[DataFrame] = []
    above = None
    for k, level in enumerate(firm):
        units = level.withColumn("left", F.lit(1.0)) if above is None else level.join(above, path[:k])
        solved = units.withColumn("forecast", F.col("firm") * (F.col("left") + (depth - 1 - k)))
        above = solved.select(*path[: k + 1], (F.col("left") + 1 - F.col("forecast") / F.col("base")).alias("left"))
        out.append(solved.select(*path[: k + 1], "base", "forecast"))
    return out
