"""Rows are dealt out in parts that no task finds too large."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadstat.operators import joins
from roadstat.operators.joins import PIECE, dealt_by
from roadstat.plans.incremental import value_sizes


def test_parts_of_uneven_values_are_equally_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "PART_ROWS", 1_000)
    # Sixty small months, a large one and rows without a month; every key comes twice.
    month = F.when(F.col("id") < 12_000, F.col("id") % 60).when(F.col("id") < 19_000, 99).cast("int")
    rows = spark.range(20_000).select("id", month.alias("month_key"))
    rows = rows.unionByName(rows)
    dealt = dealt_by(rows, "month_key", value_sizes(rows, "month_key"), "id").withColumn("task", F.spark_partition_id())
    assert dealt.count() == 40_000 and dealt.exceptAll(dealt.distinct()).count() == 20_000
    tasks = dealt.groupBy("task").agg(F.count("*").alias("n"), F.count_distinct("month_key").alias("months")).collect()
    assert max(t["n"] for t in tasks) < 1_300 and max(t["months"] for t in tasks) <= 5
    assert dealt.select("id", "task").distinct().count() == 20_000


@pytest.mark.parametrize("sizes", [{}, {None: 2}, {dt.date(2020, 1, 1): 1, None: 1}])
def test_no_row_is_lost_whatever_the_sizes_say(spark, sizes):
    rows = spark.createDataFrame([(1, dt.date(2020, 1, 1)), (2, None)], "id int, day date")
    dealt = dealt_by(rows, "day", sizes, "id")
    assert sorted(r["id"] for r in dealt.collect()) == [1, 2]
    grouped = dealt.groupBy("id", "day", PIECE).count()
    assert grouped.count() == 2 and grouped._jdf.queryExecution().executedPlan().toString().count("Exchange") < 3
