"""Counts brought into line with published totals."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.jobs.trends import MOST_DAILY
from roadstat.jobs.whole_days import annual_traffic_every_point
from roadstat.operators import dimensions as D
from roadstat.operators.joins import bounded_broadcast
from roadstat.schemas import AUTHORITY
from roadstat.sources.raw import RawTables

# How far sums may lie from their totals, as a share of these.
CLOSE = 1e-12
MOST_ROUNDS = 100_000


def fitted_table(seed: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The table ``seed * row factor * column factor`` with the given sums.

    Rows and columns are scaled to their totals in turn until both agree; ``seed`` is
    positive (a cell of 0 stays 0), and both totals have the same sum."""
    table = seed.astype(float)
    for _ in range(MOST_ROUNDS):
        table *= (rows / table.sum(1))[:, None]
        table *= columns / table.sum(0)
        if np.abs(table.sum(1) - rows).max() <= CLOSE * rows.max():
            return table
    raise ValueError("the table can't be fitted to its totals")


def current_totals(published: DataFrame) -> DataFrame:
    """The totals in force: for each year and region, or year and road category, the one
    published last; years without totals of both kinds are left out."""
    one = F.col("region_id").isNull() != F.col("road_category").isNull()
    latest = published.where((F.col("vehicle_km") > 0) & one).groupBy("year", "region_id", "road_category").agg(
        F.max(F.struct("published_on", "total_id", "vehicle_km"))["vehicle_km"].alias("total")
    )
    both = latest.groupBy("year").agg(F.count("region_id").alias("_r"), F.count("road_category").alias("_c")).where("_r > 0 and _c > 0")
    return latest.join(both.select("year"), "year", "left_semi")


def balanced_traffic_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly vehicle-kilometres of every region and road category.

    The counts say how traffic is spread, and the published totals how much there is.
    The job fails if the finished table misses any total."""
    raw = RawTables(spark, source_dir)
    totals = current_totals(raw.table("published_traffic")).checkpoint(eager=True)
    sums = totals.groupBy("year").agg(
        F.sum(F.when(F.col("region_id").isNotNull(), F.col("total"))).alias("_r"),
        F.sum(F.when(F.col("region_id").isNull(), F.col("total"))).alias("_c"),
    )
    regions = totals.where("region_id is not null").select("year", "region_id", F.col("total").cast("double").alias("region_total"))
    categories = totals.where("region_id is null").join(sums, "year").select(
        "year", "road_category", (F.col("total") * (F.col("_r") / F.col("_c"))).alias("category_total")
    )
    places = raw.count_points.select("count_point_id", "road_category", AUTHORITY).join(
        bounded_broadcast(D.dim_regions(raw.authorities, raw.regions)).select(AUTHORITY, F.col("region_id").cast("bigint").alias("region_id")), AUTHORITY
    )
    flows = annual_traffic_every_point(spark, source_dir).where(F.col("daily_motor").between(0, MOST_DAILY)).join(places, "count_point_id")
    counted = flows.groupBy("year", "region_id", "road_category").agg(F.sum("daily_motor").alias("_flow"))
    # A few cells for each year: every region with every category that has a total.
    cells = regions.join(categories, "year").join(counted, ["year", "region_id", "road_category"], "left")
    cells = cells.withColumn("seed", 1 + F.coalesce("_flow", F.lit(0.0))).drop("_flow")

    def fit(year: pd.DataFrame) -> pd.DataFrame:
        table = year.pivot(index="region_id", columns="road_category", values="seed")
        rows = year.groupby("region_id")["region_total"].first().loc[table.index].to_numpy()
        columns = year.groupby("road_category")["category_total"].first().loc[table.columns].to_numpy()
        fitted = pd.DataFrame(fitted_table(table.to_numpy(), rows, columns), table.index, table.columns)
        year["vehicle_km"] = [fitted.at[r, c] for r, c in zip(year["region_id"], year["road_category"])]
        return year

    schema = "year int, region_id bigint, road_category string, region_total double, category_total double, seed double, vehicle_km double"
    table = cells.groupBy("year").applyInPandas(fit, schema).checkpoint(eager=True)
    for side in (["year", "region_id", "region_total"], ["year", "road_category", "category_total"]):
        missed = table.groupBy(*side).agg(F.sum("vehicle_km").alias("km")).where(F.abs(F.col("km") - F.col(side[2])) > 1e-9 * F.col(side[2])).first()
        if missed:
            raise ValueError(f"the finished table misses a total: {missed.asDict()}")
    return table.select("year", "region_id", "road_category", "seed", "vehicle_km")
