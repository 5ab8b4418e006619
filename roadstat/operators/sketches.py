"""Seeded sampling that repeats on any cluster layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_fraction(seed: int, *keys: Column) -> Column:
    """A number in [0, 1) from a hash of the seed and the row's keys.

    Rows with distinct keys get independent-looking values, and the same seed
    always gives the same value whatever the partitioning."""
    bits = F.xxhash64(F.lit(seed), *keys).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)
