"""How many count points to count next year."""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.jobs.trends import MOST_DAILY
from roadstat.jobs.whole_days import annual_traffic_every_point
from roadstat.operators import dimensions as D
from roadstat.operators.joins import bounded_broadcast
from roadstat.schemas import AUTHORITY
from roadstat.sources.raw import RawTables


def best_allocation(points: list[int], spreads: list[float], budget: int) -> list[int]:
    """How many points of each group to count so that squared errors are least in all.

    Every group gets one; ``budget`` is at least their number.  One more point helps less
    the more there are, so the points that help most are taken until the budget is spent or
    none helps.  Of equally helpful ones the first group's comes first."""
    weight, most = (np.array(points, float) * np.array(spreads, float)) ** 2, np.array(points)

    def helping_more(limit: float) -> np.ndarray:
        """Points of each group if only those count that help more than ``limit``."""
        counts = np.ceil((np.sqrt(1 + 4 * weight / limit) - 1) / 2)
        return np.clip(counts, 1, most).astype(np.int64)

    # Halving finds how much a point must help; the last few are then taken one by one.
    low, high = 0.0, float(weight.max(initial=0.0)) + 1.0
    for _ in range(200):
        middle = (low + high) / 2
        if middle <= 0 or helping_more(middle).sum() <= budget:
            high = middle if middle > 0 else high
        else:
            low = middle
    planned = helping_more(high)
    # Rounding may have counted a point too many at the limit.
    planned = np.maximum(planned - 1, 1)
    gain = lambda k: weight[k] / (planned[k] * (planned[k] + 1.0))
    waiting = [(-gain(k), k) for k in range(len(points)) if planned[k] < most[k] and weight[k] > 0]
    heapq.heapify(waiting)
    left = budget - int(planned.sum())
    while waiting and left > 0:
        _, k = heapq.heappop(waiting)
        planned[k] += 1
        left -= 1
        if planned[k] < most[k]:
            heapq.heappush(waiting, (-gain(k), k))
    return planned.tolist()


def _error(points: Column, spread: Column, counted: Column) -> Column:
    return F.when(counted > 0, points * spread * F.sqrt(F.greatest(1 / counted - 1 / points, F.lit(0.0))))


def counting_plan(spark: SparkSession, source_dir: str, budget: int | None = None) -> DataFrame:
    """Points to count in each region and road category, for the surest traffic estimate.

    Without a ``budget`` a fifth of all points is counted, and at least two in each group."""
    raw = RawTables(spark, source_dir)
    regions = bounded_broadcast(D.dim_regions(raw.authorities, raw.regions)).select(AUTHORITY, "region_id")
    places = raw.count_points.select("count_point_id", "road_category", AUTHORITY).join(regions, AUTHORITY)
    yearly = annual_traffic_every_point(spark, source_dir).checkpoint(eager=True)
    last_year = yearly.agg(F.max("year")).first()[0]
    current = yearly.where((F.col("year") == last_year) & F.col("daily_motor").between(0, MOST_DAILY)).join(places, "count_point_id")
    # One row for each region and road category.
    groups = current.groupBy("region_id", "road_category").agg(
        F.count(F.lit(1)).alias("points"), F.count(F.when(F.col("years_since_count") == 0, 1)).alias("counted"),
        F.stddev_pop("daily_motor").alias("spread"),
    ).collect()
    groups.sort(key=lambda r: (r["region_id"], r["road_category"] is not None, r["road_category"]))
    budget = budget or max(math.ceil(sum(r["points"] for r in groups) / 5), 2 * len(groups))
    planned = best_allocation([r["points"] for r in groups], [r["spread"] for r in groups], budget)
    table = spark.createDataFrame(
        [(*r, n) for r, n in zip(groups, planned)],
        "region_id int, road_category string, points bigint, counted bigint, spread double, planned bigint",
    )
    size, spread = F.col("points"), F.col("spread")
    return table.select(
        "region_id", "road_category", "points", "counted", "spread", _error(size, spread, F.col("counted")).alias("error_now"),
        "planned", _error(size, spread, F.col("planned")).alias("error_planned"),
    )
