"""Shards of nearly equal size that never part copies of a text.

Texts are ordered by the slice that their hash falls in, and a slice is never
cut.  The smallest capacity with which the ordered slices fill the given number
of shards is found by binary search; each guess is checked by filling shards
greedily.  A slice larger than a fair share, as a text with very many copies
makes, gets a shard of its own, and the others share the rest.

Only the sums of a fixed number of slices reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.llm.common import read_table, stored

SHARDS = 24
SLICES = 1 << 16
# Rows of a slice that are ranked together, at least.
RANKED_ROWS = 256


def text_slice(text: Column) -> Column:
    """The slice of a text; null counts as empty."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(SLICES)).cast("int")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and 8 bytes for its frame."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 8


def fill_shards(sums: np.ndarray, shards: int, capacity: int) -> np.ndarray | None:
    """Ends of shards filled greedily up to ``capacity``; None if they don't
    suffice.  ``sums`` are running totals of the ordered sizes, from 0."""
    ends, end = np.zeros(shards, np.int64), 0
    for k in range(shards):
        end = ends[k] = np.searchsorted(sums, sums[end] + capacity, side="right") - 1
    return ends if end == len(sums) - 1 else None


def _cut(sizes: np.ndarray, shards: int, capacity: int) -> np.ndarray:
    """Ends of shards within ``capacity``, each as near an equal share of what is
    left as the later shards allow."""
    sums = np.concatenate(([0], np.cumsum(sizes)))
    # Filled from the far end, the later shards show where each one has to end at least.
    least = len(sizes) - fill_shards(sums[-1] - sums[::-1], shards, capacity)[::-1]
    least = np.concatenate((least[1:], [len(sizes)]))
    ends, end = np.zeros(shards, np.int64), 0
    for k in range(shards):
        fair = sums[end] + (sums[-1] - sums[end]) / (shards - k)
        near = np.searchsorted(sums, fair)
        near -= near > end + 1 and fair - sums[near - 1] < sums[near] - fair
        most = np.searchsorted(sums, sums[end] + capacity, side="right") - 1
        end = ends[k] = min(max(near, least[k]), most)
    return ends


def cut_evenly(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each of the ordered ``sizes``, so that the largest shard is
    as small as it can be."""
    shard = np.zeros(len(sizes), np.int64)
    alone, rest = 0, np.arange(len(sizes))
    while alone < shards - 1 and len(rest) and sizes[rest].max() * (shards - alone) > sizes[rest].sum():
        largest = rest[np.argmax(sizes[rest])]
        shard[largest], alone, rest = alone, alone + 1, rest[rest != largest]
    if not len(rest):
        return shard
    sums = np.concatenate(([0], np.cumsum(sizes[rest])))
    low, high = int(sizes[rest].max()), int(sums[-1])
    while low < high:
        middle = (low + high) // 2
        if fill_shards(sums, shards - alone, middle) is None:
            low = middle + 1
        else:
            high = middle
    shard[rest] = alone + np.searchsorted(_cut(sizes[rest], shards - alone, low), np.arange(len(rest)), side="right")
    return shard


def _slices(sized: DataFrame, shards: int) -> dict[str, np.ndarray]:
    """Rows and shard of each slice that holds any."""
    found = sized.groupBy("slice").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).toPandas().sort_values("slice")
    sizes = found["bytes"].to_numpy(np.int64)
    return {"slice": found["slice"].to_numpy(), "rows": found["rows"].to_numpy(np.int64), "shard": cut_evenly(sizes, shards)}


def assign_shards(docs: DataFrame, shards: int = SHARDS, text_column: str = "text") -> DataFrame:
    """``docs`` with ``shard``, from 0.

    Equal texts share a shard, null and empty ones too.  Rows stay as they are;
    a column named ``shard`` is replaced.  With fewer slices than shards, the
    last shards stay empty.
    """
    slices = _slices(docs.select(text_slice(docs[text_column]).alias("slice"), text_bytes(docs[text_column]).alias("size")), shards)
    placed = _table(docs.sparkSession, slices, ["slice", "shard"])
    kept = [c for c in docs.columns if c != "shard"]
    return docs.withColumn("_slice", text_slice(docs[text_column])).join(
        F.broadcast(placed), F.col("_slice") == placed["slice"]
    ).select(*[docs[c] for c in kept], placed["shard"])


def _table(spark: SparkSession, columns: dict[str, np.ndarray], names: list[str]) -> DataFrame:
    """A table of at most a few numbers for each slice."""
    rows = list(zip(*[columns[n].tolist() for n in names]))
    return spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == 'start' else 'int'}" for n in names))


def number_shards(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` for every document; slots count
    the rows of a shard from 0 without a gap, copies of a text side by side.

    Slices with many rows are ranked in parts, by a hash of the id, and every
    part starts where the ones before it end.
    """
    text = docs[text_column]
    rows = stored(docs.select(
        docs[id_column].alias("id"), text_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        text_slice(text).alias("slice"), F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_key"),
    ))
    slices = _slices(rows, shards)
    most = max(RANKED_ROWS, 2 * int(slices["rows"].sum()) // SLICES)
    slices["parts"] = -(-slices["rows"] // most)
    placed = _table(docs.sparkSession, slices, ["slice", "shard", "parts"])
    dealt = rows.join(F.broadcast(placed), "slice").withColumn(
        "part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    ).drop("parts")
    # As many parts as twice the slices at most, however many rows there are.
    parts = dealt.groupBy("shard", "slice", "part").count().toPandas().sort_values(["shard", "slice", "part"])
    before = parts.groupby("shard")["count"].cumsum() - parts["count"]
    starts = _table(docs.sparkSession, {
        "slice": parts["slice"].to_numpy(), "part": parts["part"].to_numpy(), "start": before.to_numpy()
    }, ["slice", "part", "start"])
    within = Window.partitionBy("slice", "part").orderBy("text_key", "id")
    return dealt.withColumn("rank", F.row_number().over(within) - 1).join(F.broadcast(starts), ["slice", "part"]).select(
        "id", "size", "text_crc32", "shard", (F.col("start") + F.col("rank")).alias("slot")
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of every document, by nearly equal bytes."""
    numbered = number_shards(read_table(spark, source_dir, "documents"))
    return numbered.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
