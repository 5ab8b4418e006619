"""Current counts: one row per counted hour, the latest delivery winning.

Count days are sometimes delivered again in a later file with revised values.
The current version of a natural key (count point, date, hour, direction) is
the row with the greatest ``loaded_at``; ties go to the greatest
``source_file`` and then the greatest remaining values in column order.

The choice is an aggregation, ``max(struct(order..., values...))`` grouped by
the key.  Nearly every hour is delivered once, so combining rows before the
shuffle would sort all of them and leave as many.  Whole tables are dealt out
first instead, in parts that don't grow, and sorted only there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstat.operators.joins import PIECE, dealt_by, in_bounded_parts
from roadstat.schemas import COUNT_KEY, CURRENT_COUNT_COLUMNS

# Columns that decide which delivery wins, in priority order.
WINNER_ORDER = ["loaded_at", "source_file"]


def _value_columns() -> list[str]:
    return [c for c in CURRENT_COUNT_COLUMNS if c not in COUNT_KEY and c not in WINNER_ORDER]


def latest_counts(accepted_rows: DataFrame, *within: Column) -> DataFrame:
    """Current counts from accepted typed rows (any extra columns are dropped).

    With ``within``, named columns such as the month of loading, the latest
    delivery is chosen for each of their values, which become further columns."""
    values = WINNER_ORDER + _value_columns()
    winner = F.max(F.struct(*[F.col(c) for c in values])).alias("winner")
    latest = accepted_rows.groupBy(*COUNT_KEY, *within).agg(winner)
    added = [c for c in latest.columns if c not in (*COUNT_KEY, "winner")]
    return latest.select(
        *[F.col(c) if c in COUNT_KEY else F.col(f"winner.{c}").alias(c) for c in CURRENT_COUNT_COLUMNS], *added
    )


def latest_by_month(accepted_rows: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """Current counts with their ``month_key``, ready to be stored by month.

    ``sizes`` says how many rows each month has.  The rows are dealt out by month, and large
    months by key too, before the latest are chosen."""
    dealt = dealt_by(accepted_rows, "month_key", sizes, *COUNT_KEY)
    return latest_counts(dealt, F.col("month_key"), F.col(PIECE)).drop(PIECE)


def current_from_typed(typed: DataFrame) -> DataFrame:
    """Current counts from typed rows, rejected rows included in the input.

    An accepted flag leads the winner's ordering, so a key's accepted rows
    always beat its rejected ones, and keys with only rejected rows are
    dropped after the aggregation.  Filtering an aggregate's result keeps
    the optimizer from copying the typing expressions into a filter below
    the projection, so each row is typed once.

    The hours of a count day stay together, so summing days moves nothing."""
    values = WINNER_ORDER + _value_columns()
    accepted = F.col("reject_reason").isNull().alias("_accepted")
    winner = F.max(F.struct(accepted, *[F.col(c) for c in values])).alias("winner")
    return (
        in_bounded_parts(typed, "count_point_id", "count_date").groupBy(*COUNT_KEY)
        .agg(winner)
        .where(F.col("winner._accepted"))
        .select(*[F.col(c) if c in COUNT_KEY else F.col(f"winner.{c}").alias(c) for c in CURRENT_COUNT_COLUMNS])
    )
