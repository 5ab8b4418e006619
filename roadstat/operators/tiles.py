"""Map tiles that are small where places are dense.

The first tile is the whole map, and tiles with too many places are cut into four.  A
place's way down to the deepest level is written as one text of digits, a digit for each
cut, so a tile is a beginning of that text.  Counting beginnings finds which tiles are
cut; a few levels are counted at once, and only places in tiles that are still too full
go on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstat.sources.store import written

DEEPEST = 40
LEVELS_AT_ONCE = 6


def _cell(value: Column, low: float, span: float) -> Column:
    """Number of the deepest cell that holds a coordinate; one on a line counts upwards."""
    cells = 1 << DEEPEST
    near = F.floor((value - low) / span * cells).cast("bigint")

    def edge(cell: Column) -> Column:
        return low + span * cell / cells

    exact = F.when(value < edge(near), near - 1).when(value >= edge(near + 1), near + 1).otherwise(near)
    return F.least(exact, F.lit(cells - 1))


def assign_tiles(places: DataFrame, most: int = 50) -> DataFrame:
    """``places`` with ``tile``, ``level`` and the tile's bounds in degrees.

    ``places`` has ``latitude`` (-90 to 90) and ``longitude`` (-180 to 180).  A tile with
    more than ``most`` places is cut, unless they all coincide or it is at the deepest
    level.  Names begin with ``r``; each cut adds 0 for south-west, 1 for south-east, 2 for
    north-west or 3 for north-east.  A place on a dividing line lies north or east of it."""
    cells = places.withColumns({"_y": _cell(F.col("latitude"), -90.0, 180.0), "_x": _cell(F.col("longitude"), -180.0, 360.0)})
    digits = F.expr(
        f"array_join(transform(sequence(1, {DEEPEST}), l -> cast("
        f"2 * (shiftright(_y, {DEEPEST} - l) & 1) + (shiftright(_x, {DEEPEST} - l) & 1) as string)), '')"
    )
    left = cells.withColumn("_way", digits).transform(written)
    done = left.limit(0).withColumn("level", F.lit(0))
    start = 0
    while not left.isEmpty():
        levels = F.explode(F.sequence(F.lit(start), F.lit(min(start + LEVELS_AT_ONCE - 1, DEEPEST)))).alias("level")
        begun = left.select("latitude", "longitude", "_way", levels).withColumn("_tile", F.expr("substring(_way, 1, level)"))
        full = begun.groupBy("level", "_tile").agg(
            F.count(F.lit(1)).alias("n"), *[f(c).alias(f"{f.__name__}_{c}") for c in ("latitude", "longitude") for f in (F.min, F.max)]
        )
        apart = (F.col("min_latitude") != F.col("max_latitude")) | (F.col("min_longitude") != F.col("max_longitude"))
        whole = full.where(~((F.col("n") > most) & apart & (F.col("level") < DEEPEST))).select("level", "_tile")
        # The first tile on a place's way that isn't cut is its own.
        ended = begun.join(whole, ["level", "_tile"]).groupBy("_way").agg(F.min("level").alias("level"))
        reached = left.join(ended, "_way", "left").transform(written)
        done = done.unionByName(reached.where("level is not null").select(*done.columns))
        left = reached.where("level is null").drop("level")
        start += LEVELS_AT_ONCE
    size, rest = F.pow(F.lit(2.0), "level"), F.lit(DEEPEST) - F.col("level")
    row, column = (F.call_function("shiftright", F.col(c), rest) for c in ("_y", "_x"))
    return done.select(
        *places.columns, F.concat(F.lit("r"), F.expr("substring(_way, 1, level)")).alias("tile"), "level",
        (180 * row / size - 90).alias("south"), (360 * column / size - 180).alias("west"),
        (180 * (row + 1) / size - 90).alias("north"), (360 * (column + 1) / size - 180).alias("east"),
    )
