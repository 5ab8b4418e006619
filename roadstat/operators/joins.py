"""Join helpers that check sizes: of sides to broadcast, and of the parts of large ones."""

from __future__ import annotations

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup-sized sides of up to so many bytes are broadcast; larger ones are
# joined with a shuffle (sort-merge), and adaptive execution may still switch
# to a broadcast at run time when the measured size turns out small.
BROADCAST_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when the rows of ``df`` take at most ``max_bytes``, else ``df``.

    Rows are measured as text plus 8 bytes for each column.  Measuring runs one
    job; use it on lookups and stored dimensions, which are cheap to read."""
    text = F.octet_length(F.to_json(F.struct(*[df[c] for c in df.columns])))
    size = df.agg(F.sum(text + 8 * len(df.columns))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


# Rows that one task sorts and sums at most, unless a single key has more.
PART_ROWS = 500_000


def bounded_parts(spark: SparkSession, rows: int) -> int:
    """How many parts to deal ``rows`` out to: few for few, and none above ``PART_ROWS``."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(-(-rows // PART_ROWS), min(usual, -(-rows // (PART_ROWS // 10))), 1)


PIECE = "_piece"


def dealt_by(df: DataFrame, column: str, sizes: dict, *within: str) -> DataFrame:
    """``df`` dealt out by a column that partitions the table it is to be stored in.

    ``sizes`` says how many rows each value of the column has.  The values are laid end to end,
    each with its rows in the order of a hash of the columns ``within``, and cut into parts of
    about the same size, which ``PIECE`` numbers.  So rows move once, and each task holds a few
    partitions of the table, or large pieces of them, and never more rows than it can sort in
    little memory."""
    spark, total = df.sparkSession, max(sum(sizes.values()), 1)
    parts = bounded_parts(spark, total)
    schema = T.StructType([
        T.StructField("_value", df.schema[column].dataType),
        T.StructField("_size", T.LongType()),
        T.StructField("_start", T.LongType()),
    ])
    starts = list(accumulate(sizes.values(), initial=0))[:-1]
    places = spark.createDataFrame(pa.table([list(sizes), list(sizes.values()), starts], schema.names), schema)
    place = F.coalesce(F.col("_start") + F.pmod(F.xxhash64(*within), F.col("_size")), F.lit(0))
    placed = df.join(F.broadcast(places), F.col(column).eqNullSafe(F.col("_value")), "left")
    piece = F.floor(place * parts / total).cast("int").alias(PIECE)
    return placed.select(*df.columns, piece).repartitionById(parts, F.col(PIECE))


def in_bounded_parts(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` into parts that don't grow with it.

    Spark sizes parts by their compressed bytes.  Count rows compress so well that such
    parts hold millions of them, and sorting and summing these takes gigabytes in one
    task.  Counting the rows runs one job; use it where few columns decide which rows
    there are."""
    return df.repartition(bounded_parts(df.sparkSession, df.count()), *keys)
