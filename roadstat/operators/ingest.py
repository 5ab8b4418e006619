"""Typing raw count rows and sorting them into accepted and rejected rows.

Typing is a single projection of built-in expressions over the raw columns:
it is narrow (no shuffle), runs inside generated code, and keeps every input
row, repeats included.  A row is rejected for the first missing key part;
null or malformed measures never reject a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstat.functions import counts as C
from roadstat.schemas import AUTHORITY, MEASURES, MISSPELT_AUTHORITY, TYPED_COUNT_COLUMNS


def type_counts(raw: DataFrame) -> DataFrame:
    """Typed count rows with ``reject_reason`` (null when accepted)."""
    date = C.count_date(F.col("count_date"))
    hour = C.count_hour(F.col("hour"))
    typed = raw.select(
        "count_point_id",
        date.alias("count_date"),
        hour.alias("hour"),
        F.col(MISSPELT_AUTHORITY).alias(AUTHORITY),
        "road_name",
        "road_category",
        "road_type",
        "direction_of_travel",
        *[C.measure(F.col(m)).alias(m) for m in MEASURES],
        "source_file",
        "loaded_at",
    )
    return typed.select(
        *[
            C.count_timestamp(F.col("count_date"), F.col("hour")).alias("count_ts")
            if c == "count_ts"
            else F.col(c)
            for c in TYPED_COUNT_COLUMNS
        ],
        C.reject_reason(
            F.col("count_date"),
            F.col("hour"),
            F.col(AUTHORITY),
            F.col("road_category"),
            F.col("direction_of_travel"),
        ).alias("reject_reason"),
    )


def accepted(typed: DataFrame) -> DataFrame:
    """Rows that pass every key check."""
    return typed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(typed: DataFrame) -> DataFrame:
    """Quarantined rows with their reason."""
    return typed.where(F.col("reject_reason").isNotNull())
