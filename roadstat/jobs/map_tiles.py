"""Traffic on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.jobs.whole_days import whole_day_traffic_estimates
from roadstat.operators.ordered import medians
from roadstat.operators.tiles import assign_tiles
from roadstat.sources.raw import RawTables


def traffic_map_tiles(spark: SparkSession, source_dir: str, most_points: int = 50) -> DataFrame:
    """Map tiles that are small where count points are dense, each with its traffic."""
    flows = whole_day_traffic_estimates(spark, source_dir).groupBy("count_point_id").agg(F.avg("whole_day_motor").alias("daily_motor"))
    placed = RawTables(spark, source_dir).count_points.where(
        F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ).select("count_point_id", "latitude", "longitude")
    points = assign_tiles(placed, most_points).join(flows, "count_point_id", "left").checkpoint(eager=True)
    tile = ["tile", "level", "south", "west", "north", "east"]
    counted = points.groupBy(*tile).agg(F.count(F.lit(1)).alias("points"), F.count("daily_motor").alias("counted_points"))
    return counted.join(medians(points, ["tile"], "daily_motor", "median_daily_motor"), "tile", "left").select(
        *tile, "points", "counted_points", "median_daily_motor"
    )
