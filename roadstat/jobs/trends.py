"""Lasting changes of traffic, and forecasts that add up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.jobs.whole_days import annual_traffic_every_point, whole_day_traffic_estimates
from roadstat.operators import dimensions as D
from roadstat.operators.joins import bounded_broadcast
from roadstat.operators.reconcile import reconciled
from roadstat.operators.segments import best_cuts
from roadstat.schemas import AUTHORITY
from roadstat.sources.raw import RawTables

# Daily traffic above this is a misreading.
MOST_DAILY = 1_000_000
FORECAST_YEARS = 5


def level_shifts(days: DataFrame, min_days: int = 5, penalty: float = 0.1) -> DataFrame:
    """Dates at which the traffic of a count point moved to a new lasting level.

    ``days`` has ``count_point_id``, ``count_date`` and ``whole_day_motor``.  The
    logarithms of a point's traffic are cut into runs of at least ``min_days`` count
    days, so that their squared differences from the means of their runs and
    ``penalty`` for each run are least in all."""
    used = days.where((F.col("whole_day_motor") > 0) & (F.col("whole_day_motor") <= MOST_DAILY))
    # A point has at most one value for each day of the calendar.
    series = used.groupBy("count_point_id").agg(
        F.sort_array(F.collect_list(F.struct("count_date", F.log("whole_day_motor").alias("v")))).alias("days")
    ).where(F.size("days") >= 2 * min_days)
    series = series.select("count_point_id", F.col("days.count_date").alias("dates"), F.col("days.v").alias("values"))

    def shifts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for point, dates, values in batch.itertuples(index=False):
                cuts = best_cuts(np.asarray(values), min_days, penalty)
                edges = [0, *cuts, len(values)]
                levels = [float(np.exp(np.mean(values[a:b]))) for a, b in zip(edges, edges[1:])]
                for k, cut in enumerate(cuts):
                    before, after = levels[k], levels[k + 1]
                    found.append((point, dates[cut], cut - edges[k], edges[k + 2] - cut, before, after, after / before))
            yield pd.DataFrame(found, columns=names)

    names = ["count_point_id", "shift_date", "days_before", "days_after", "level_before", "level_after", "ratio"]
    schema = "count_point_id bigint, shift_date date, days_before bigint, days_after bigint, " \
        "level_before double, level_after double, ratio double"
    return series.mapInPandas(shifts, schema)


def traffic_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """When the traffic of each count point changed for good, and by how much."""
    return level_shifts(whole_day_traffic_estimates(spark, source_dir))


def trend_forecast(flows: DataFrame, unit: list[str], last_year: int) -> DataFrame:
    """``base`` for each unit: its flow in the year after ``last_year`` by the line that
    fits the logarithms of its yearly flows best, or its only flow."""
    years = F.col("year") - last_year
    log = F.log("flow")
    stats = flows.groupBy(*unit).agg(
        F.avg(years).alias("x"), F.avg(log).alias("y"), F.var_pop(years).alias("xx"), F.covar_pop(years, log).alias("xy"),
        F.max("flow").alias("only"),
    )
    line = F.exp(F.col("y") + F.col("xy") / F.col("xx") * (1 - F.col("x")))
    return stats.select(*unit, F.when(F.col("xx") > 0, line).otherwise(F.col("only")).alias("base"))


def reconciled_flow_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next year's daily traffic of every count point, authority and region.

    Each is forecast from its own past first.  Then all forecasts are adjusted as little
    as possible, so that points add up to their authority and authorities to their region."""
    raw = RawTables(spark, source_dir)
    regions = bounded_broadcast(D.dim_regions(raw.authorities, raw.regions)).select(AUTHORITY, "region_auth_id", "region_id")
    places = raw.count_points.select("count_point_id", AUTHORITY).join(regions, AUTHORITY)
    yearly = annual_traffic_every_point(spark, source_dir).where(
        (F.col("daily_motor") > 0) & (F.col("daily_motor") <= MOST_DAILY)
    ).select("count_point_id", "year", F.col("daily_motor").alias("flow")).checkpoint(eager=True)
    last_year = yearly.agg(F.max("year")).first()[0] or 0
    current = yearly.where(F.col("year") == last_year).select("count_point_id")
    recent = yearly.where(F.col("year") > last_year - FORECAST_YEARS).join(current, "count_point_id", "left_semi")
    recent = recent.join(places, "count_point_id").checkpoint(eager=True)
    levels = {"region": "region_id", "authority": "region_auth_id", "point": "count_point_id"}
    path, bases = [], []
    for unit in levels.values():
        path.append(unit)
        sums = recent.groupBy(*path, "year").agg(F.sum("flow").alias("flow"))
        bases.append(trend_forecast(sums, list(path), last_year))
    out = [
        level.select(
            F.lit(name).alias("level"), F.col(unit).cast("bigint").alias("unit_id"), F.lit(last_year + 1).alias("year"), "base", "forecast"
        )
        for (name, unit), level in zip(levels.items(), reconciled(bases, list(levels.values())))
    ]
    return out[0].unionByName(out[1]).unionByName(out[2])
