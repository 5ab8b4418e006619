"""Ordered operations that stay balanced when one key holds most rows.

A window partitioned by a single key sends that key's rows to one task.  When
one authority or region may hold a third of all rows, that task becomes the
whole job.  The helpers here split such keys into time buckets or hash
buckets, do the ordered work inside each bucket, and stitch bucket edges
together with a second, tiny window over per-bucket summaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"
_FIRST = "_first"
_LAST = "_last"


def add_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    carry: Sequence[str],
    prefix_prev: str = "prev_",
    prefix_next: str = "next_",
) -> DataFrame:
    """Add the previous and next row's ``carry`` columns within each key.

    Rows are ordered ascending, nulls first, by ``order`` within ``keys``
    (plain columns; the order must decide between rows whose ``carry``
    values differ); ``bucket`` must be a
    non-decreasing function of that order (for example the month of a
    timestamp).  Neighbours inside a bucket come from a window over
    ``keys + bucket``; the first and last rows of a bucket take their
    neighbours from the adjacent non-empty buckets.  The result equals
    ``lag``/``lead`` over ``partitionBy(keys).orderBy(order)``.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # The rows feed two branches (in-bucket neighbours and bucket edges);
    # materialising them once keeps the work upstream from running twice.
    staged = df.withColumn(_BUCKET, bucket).checkpoint(eager=True)
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*order_cols)
    row = F.struct(*[F.col(c) for c in carry])
    staged = staged.withColumn("_prev", F.lag(row).over(inner)).withColumn(
        "_next", F.lead(row).over(inner)
    )

    # First and last row of every bucket, ordered the same way.
    sort_key = F.struct(*order_cols)
    edges = staged.groupBy(*keys, _BUCKET).agg(
        F.min_by(row, sort_key).alias(_FIRST), F.max_by(row, sort_key).alias(_LAST)
    )
    across = Window.partitionBy(*keys).orderBy(_BUCKET)
    edges = edges.select(
        *keys,
        _BUCKET,
        F.lag(_LAST).over(across).alias("_bucket_prev"),
        F.lead(_FIRST).over(across).alias("_bucket_next"),
    )
    joined = staged.join(edges, on=[*keys, _BUCKET], how="inner")
    prev_row = F.coalesce(F.col("_prev"), F.col("_bucket_prev"))
    next_row = F.coalesce(F.col("_next"), F.col("_bucket_next"))
    out = joined
    for c in carry:
        out = out.withColumn(f"{prefix_prev}{c}", prev_row[c]).withColumn(
            f"{prefix_next}{c}", next_row[c]
        )
    return out.drop("_prev", "_next", "_bucket_prev", "_bucket_next", _BUCKET)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread: Column,
    spread_buckets: int = 64,
    rank_name: str = "rank",
) -> DataFrame:
    """The first ``k`` rows per ``group`` under ``order``, ranked 1..k.

    Each group is first cut into ``spread_buckets`` hash buckets of
    ``spread``; the top ``k`` of every bucket are kept, and the final ranking
    runs over at most ``k * spread_buckets`` candidates per group.  The result
    equals a single ``row_number`` window over the whole group, because every
    global top-k row is in its bucket's top k.
    """
    group = list(group)
    bucket = F.pmod(F.xxhash64(spread), F.lit(spread_buckets))
    local = Window.partitionBy(*group, bucket).orderBy(*order)
    candidates = df.withColumn("_local_rank", F.row_number().over(local)).where(
        F.col("_local_rank") <= k
    )
    final = Window.partitionBy(*group).orderBy(*order)
    return (
        candidates.withColumn(rank_name, F.row_number().over(final))
        .where(F.col(rank_name) <= k)
        .drop("_local_rank")
    )


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: str,
    run_name: str = "run_no",
) -> DataFrame:
    """Number maximal runs of equal ``value`` (null equal to null) per key.

    A run starts where a row has no previous row or ``value`` differs from the
    previous row's.  Run numbers are a running count of starts: counted inside
    each bucket, then offset by the starts of all earlier buckets of the same
    key (a small window over per-bucket totals), so no task sorts a whole key.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    staged = df.withColumn("_exists", F.lit(True))
    staged = add_neighbours(staged, keys, order, bucket, [value, "_exists"], prefix_prev="_p_", prefix_next="_n_")
    staged = staged.withColumn(
        "_start",
        F.when(
            F.col("_p__exists").isNotNull() & F.col(f"_p_{value}").eqNullSafe(F.col(value)), 0
        ).otherwise(1),
    ).withColumn(_BUCKET, bucket)
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    staged = staged.withColumn("_local_runs", F.sum("_start").over(inner))
    totals = staged.groupBy(*keys, _BUCKET).agg(F.sum("_start").alias("_bucket_starts"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys, _BUCKET, F.coalesce(F.sum("_bucket_starts").over(before), F.lit(0)).alias("_offset")
    )
    helper = ["_exists", "_start", "_local_runs", "_offset", _BUCKET] + [
        f"{p}{c}" for p in ("_p_", "_n_") for c in (value, "_exists")
    ]
    return (
        staged.join(totals, on=[*keys, _BUCKET], how="inner")
        .withColumn(run_name, (F.col("_offset") + F.col("_local_runs")).cast("bigint"))
        .drop(*helper)
    )


def medians(df: DataFrame, keys: Sequence[str], value: str, name: str = "median", accuracy: int = 10_000) -> DataFrame:
    """Exact median of the non-null ``value`` per ``keys``, the mean of the middle
    two for an even number of rows.

    Approximate percentiles, right to one row in ``accuracy``, first bracket the
    middle of each group.  Only the rows inside the bracket, a few in
    ``accuracy``, are then sorted, after counting those below it."""
    keys = list(keys)
    v = F.col(value)
    rows = df.where(v.isNotNull()).select(*keys, value)
    slack = 2 / accuracy
    bracket = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(v, [0.5 - slack, 0.5 + slack], accuracy).alias("_p"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    )
    # In a group of few rows the two neighbours of the middle may lie outside.
    few = F.col("_n") <= accuracy
    bracket = bracket.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        "_n",
        F.when(few, F.col("_min")).otherwise(F.col("_p")[0]).alias("_low"),
        F.when(few, F.col("_max")).otherwise(F.col("_p")[1]).alias("_high"),
    )
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
    # Equal values count as one, so a value that fills a group is one row.
    counted = rows.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows")).join(bracket, same)
    below = counted.where(v < F.col("_low")).groupBy(*keys).agg(F.sum("_rows").alias("_below"))
    below = below.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_below")
    inside = counted.where(v.between(F.col("_low"), F.col("_high")))
    inside = inside.join(below, reduce(and_, [F.col(k).eqNullSafe(F.col(f"_b_{k}")) for k in keys]), "left")
    so_far = F.sum("_rows").over(Window.partitionBy(*keys).orderBy(value)) + F.coalesce("_below", F.lit(0))
    ranked = inside.withColumn("_last", so_far).withColumn("_first", F.col("_last") - F.col("_rows") + 1)

    def at(position: Column) -> Column:
        return F.max(F.when(position.between(F.col("_first"), F.col("_last")), v))

    lower, upper = F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1
    return ranked.groupBy(*keys).agg(((at(lower) + at(upper)) / 2).alias(name))
