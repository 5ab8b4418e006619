"""Taking a wrongly delivered count file back out of a loaded warehouse.

The months that the file had fed are built anew from the staged rows of the other
files, and the dimensions from all of them.  The file is recorded as withdrawn in the
same step that puts the new tables in place, so a withdrawal that stops part-way has
changed nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.operators import dimensions as D
from roadstat.operators import weather as WX
from roadstat.operators.current import latest_by_month
from roadstat.operators.ingest import accepted
from roadstat.operators.joins import bounded_broadcast
from roadstat.plans import incremental as I
from roadstat.plans import warehouse as P
from roadstat.sources.store import TableChanges


def _fed_by(loaded: DataFrame, own, dims: P.Warehouse, weather: DataFrame) -> DataFrame:
    """Fact rows that a file had fed, with their motor traffic with and without it."""
    counts = P.accepted_known_counts(loaded.drop("month_key"), dims.dim_regions)
    fed = WX.attach_weather(counts, weather)
    motor = F.col("all_motor_vehicles")
    return fed.groupBy(
        "region_auth_id", "road_category", "road_type", "weather_id", "direction_of_travel", "timestamp_id"
    ).agg(
        F.count(F.when(own, 1)).alias("rows_withdrawn"),
        F.count(F.when(~own, 1)).alias("rows_left"),
        F.try_sum(motor).alias("motor_before"),
        F.try_sum(F.when(~own, motor)).alias("motor_after"),
    ).where("rows_withdrawn > 0").checkpoint(eager=True)


def withdraw_file(spark: SparkSession, target: str, source_file: str) -> DataFrame:
    """Withdraw a count file from the warehouse that ``load_new_files`` keeps at
    ``target``, and return every fact row that it had fed, before and after.

    A file that was never loaded, or is withdrawn already, gives no rows and changes
    nothing.  Later loads pass over withdrawn files."""
    own = F.col("source_file") == source_file
    with TableChanges(spark, target) as tables:
        dims = P.load_warehouse(spark, target)
        files = bounded_broadcast(I.recorded_files(tables))
        loaded = tables.read(I.STAGED).join(files, "source_file", "left_semi")
        months = I.months_of(loaded.where(own))
        weather = I.periods_in(dims.dim_weather, months)
        report = _fed_by(I.in_months(loaded, months), own, dims, weather)
        if not months:
            return report
        rows = loaded.where(~own)
        touched = I.in_months(rows, months)
        road, directions, times = D.member_dimensions(rows)
        road = bounded_broadcast(tables.write("dim_road", road))
        directions = bounded_broadcast(tables.write("dim_directions", directions))
        times = tables.write("dim_time", times)
        moved = I.ids_moved(dims.dim_road, road, ["road_category", "road_type"], "road_id") or I.ids_moved(
            dims.dim_directions, directions, ["direction_of_travel"], "direction_id"
        )
        counts = P.accepted_known_counts((rows if moved else touched).drop("month_key"), dims.dim_regions)
        fact = P.fact_table(counts, dims.dim_weather if moved else weather, road, directions)
        if moved:
            tables.write("fact", fact, "month_key", P.FACT_SPREAD)
        else:
            tables.replace_partitions("fact", fact, months, "month_key", P.FACT_SPREAD)
        if tables.has(I.CURRENT):
            left = accepted(touched)
            tables.replace_partitions(I.CURRENT, latest_by_month(left, I.month_sizes(left)), months, "month_key", dealt=True)
        P.store_members(tables, P.Warehouse(dims.dim_regions, dims.dim_weather, road, directions, times, None))
        tables.append(I.WITHDRAWN, spark.createDataFrame([(source_file,)], "source_file string"))
    return report
