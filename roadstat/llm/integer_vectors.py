"""Vectors as integers, so that distances, sums and means are exact.

A component ``x`` becomes ``floor(scale * x)``.  Whatever partitions or executors
a table falls on, the results are the same to the last digit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTIAL_SUMS = "member int, size bigint, totals array<bigint>"


def is_finite(column: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(column, number), F.lit(False))


def integer_rows(vectors: pa.Array, dims: int, scale: int, limit: int) -> np.ndarray:
    """One row of integers for each vector of ``dims`` finite components.  Those
    beyond ``limit`` are set to it, which keeps squared distances within 64 bits."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)
    return np.clip(np.floor(scale * values), -limit, limit).astype(np.int64)


class PartialSums:
    """Sizes and componentwise sums of numbered groups over one partition."""

    def __init__(self, groups: int, dims: int):
        self.sizes, self.totals = np.zeros(groups, np.int64), np.zeros((groups, dims), np.int64)

    def add(self, members: np.ndarray, rows: np.ndarray) -> None:
        self.sizes += np.bincount(members, minlength=len(self.sizes))
        np.add.at(self.totals, members, rows)

    def batch(self) -> pa.RecordBatch:
        used = np.flatnonzero(self.sizes)
        totals = pa.array(self.totals[used].tolist(), pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int32)), pa.array(self.sizes[used]), totals], ["member", "size", "totals"]
        )


def floor_means(partial: DataFrame) -> dict[int, list[int]]:
    """The componentwise ``floor(sum / size)`` of each group that has members.

    What comes to the driver is one number for each group and component."""
    parts = partial.select("member", "size", F.posexplode("totals").alias("at", "total"))
    sums = parts.groupBy("member", "at").agg(
        F.sum("size").alias("size"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total")
    )
    means: dict[int, list[int]] = {}
    for row in sorted(sums.collect(), key=lambda r: (r["member"], r["at"])):
        means.setdefault(row["member"], []).append(int(row["total"]) // row["size"])
    return means
