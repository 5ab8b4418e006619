"""The star-schema warehouse: five dimensions and one fact table.

``build_warehouse`` defines all six tables lazily from the raw inputs.
``rebuild_warehouse`` writes them (dimensions first, then the fact, which is
re-derived from the stored dimensions).  Readers see the earlier warehouse until
all six are written.

Fact plan, in order:

1. type the counts and keep accepted rows (narrow projection, pruned scan);
2. attach ``region_auth_id`` with a broadcast of the geography dimension,
   whose size is checked first (it is a lookup of a few hundred rows);
3. attach weather: a shuffle on (authority, day) joins each count with the
   periods touching its day; every count row is kept once.  The rows are counted
   first, so that no task gets more than it can sort and sum in little memory;
4. sum the measures per key combination.  The grouping keys include the
   join keys (authority, day), so the aggregation reuses the join's
   partitioning instead of shuffling again;
5. map natural road and direction values to their ids with two small joins
   over the already aggregated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.functions import counts as C
from roadstat.operators import dimensions as D
from roadstat.operators import weather as WX
from roadstat.operators.ingest import accepted, type_counts
from roadstat.operators.joins import bounded_broadcast, in_bounded_parts
from roadstat.schemas import AUTHORITY, FACT_COLUMNS, FACT_MEASURES, NO_VALUE, WAREHOUSE_TABLES
from roadstat.sources.raw import RawTables
from roadstat.sources.store import TableChanges

WEATHER_RULES = ("interval", "end_hour")
# Columns that split one month of the stored fact over several write tasks.
FACT_SPREAD = ["region_auth_id", "timestamp_id"]
MEMBERS = "report_members"


@dataclass
class Warehouse:
    dim_regions: DataFrame
    dim_weather: DataFrame
    dim_road: DataFrame
    dim_directions: DataFrame
    dim_time: DataFrame
    fact: DataFrame
    # What each month of a stored fact can show as report columns.
    members: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in WAREHOUSE_TABLES}


def _check_rule(rule: str) -> None:
    if rule not in WEATHER_RULES:
        raise ValueError(f"weather rule must be one of {WEATHER_RULES}, not {rule!r}")


def known_counts(typed: DataFrame, dim_regions: DataFrame) -> DataFrame:
    """Typed count rows of known authorities, accepted or not, with their
    region_auth_id and hour key."""
    regions = dim_regions.select(AUTHORITY, "region_auth_id")
    return typed.join(regions, on=AUTHORITY, how="inner").withColumn(
        "timestamp_id", C.hour_key(F.col("count_date"), F.col("hour"))
    )


def accepted_known_counts(typed: DataFrame, dim_regions: DataFrame) -> DataFrame:
    """Accepted count rows of known authorities, with their region_auth_id
    and hour key."""
    return accepted(known_counts(typed, dim_regions))


def weather_dimension(lines: DataFrame, dim_regions: DataFrame, rule: str = "interval") -> DataFrame:
    _check_rule(rule)
    known = WX.known_reports(WX.parse_reports(lines), dim_regions)
    return WX.dim_weather(known) if rule == "interval" else WX.dim_weather_end_hour(known)


def fact_table(
    counts: DataFrame,
    dim_weather: DataFrame,
    dim_road: DataFrame,
    dim_directions: DataFrame,
    rule: str = "interval",
) -> DataFrame:
    """Sum the eight measures per (authority, road, weather, direction, hour).

    ``counts`` are rows of known authorities from ``known_counts`` (with
    ``reject_reason``) or ``accepted_known_counts``.  Every reject reason is a
    null in a grouping key (hour key, category or direction), so a group never
    mixes accepted and rejected rows; groups without accepted rows are dropped
    after aggregating.  A sum that does not fit a bigint is null.  Filtering the aggregate, rather than the typed rows,
    keeps the optimizer from evaluating the typing expressions twice.
    """
    _check_rule(rule)
    reason = F.col("reject_reason") if "reject_reason" in counts.columns else F.lit(None).cast("string")
    rows = counts.withColumn("_accepted", F.when(reason.isNull(), 1)).select(
        "_accepted",
        "region_auth_id",
        "count_date",
        "count_ts",
        "timestamp_id",
        "road_category",
        "road_type",
        "direction_of_travel",
        *[src for _, src in FACT_MEASURES],
    )
    keys = ["region_auth_id", "count_date", "timestamp_id", "road_category", "road_type", "direction_of_travel"]
    sums = [F.try_sum(src).alias(name) for name, src in FACT_MEASURES] + [F.count("_accepted").alias("_accepted")]
    if rule == "interval":
        matched = WX.attach_weather(in_bounded_parts(rows, "region_auth_id", "count_date"), dim_weather)
        summed = matched.groupBy(*keys, "weather_id").agg(*sums).where(F.col("_accepted") > 0)
    else:
        # Sum per key first; the original rule then repeats whole keys, never
        # individual rows, so the join emits exactly the fact's rows.
        per_key = rows.groupBy(*keys, "count_ts").agg(*sums).where(F.col("_accepted") > 0)
        summed = WX.match_end_hour(per_key, dim_weather, [name for name, _ in FACT_MEASURES]).drop("count_ts")
    road = dim_road.select(
        F.col("road_category").alias("_cat"), F.col("road_type").alias("_type"), "road_id"
    )
    keyed = summed.join(
        road,
        on=(summed["road_category"].eqNullSafe(road["_cat"]))
        & (summed["road_type"].eqNullSafe(road["_type"])),
        how="inner",
    ).join(dim_directions, on="direction_of_travel", how="inner")
    return keyed.select(
        *FACT_COLUMNS[:5],
        *[name for name, _ in FACT_MEASURES],
        F.try_add("sum_all_motor_vehicles", "sum_pedal_cycles").alias("sum_all_vehicles"),
        C.month_key(F.col("count_date")).alias("month_key"),
    ).select(*FACT_COLUMNS)


def build_warehouse(raw: RawTables, rule: str = "interval", check_lookups: bool = True) -> Warehouse:
    """All six tables, defined lazily over the raw inputs."""
    typed = type_counts(raw.counts)
    regions = bounded_broadcast(D.dim_regions(raw.authorities, raw.regions, check=check_lookups))
    weather = weather_dimension(raw.weather_lines, regions, rule)
    road, directions, hours = D.member_dimensions(typed)
    road, directions = bounded_broadcast(road), bounded_broadcast(directions)
    fact = fact_table(known_counts(typed, regions), weather, road, directions, rule)
    return Warehouse(regions, weather, road, directions, hours, fact)


def load_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Stored tables under ``folder`` (one sub-folder per table)."""
    stored = TableChanges(spark, folder)
    tables = {name: stored.read(name) for name in WAREHOUSE_TABLES}
    if stored.has(MEMBERS):
        tables["members"] = stored.read(MEMBERS)
    tables["dim_regions"] = bounded_broadcast(tables["dim_regions"])
    return Warehouse(**tables)


def _write_dimensions(raw: RawTables, tables: TableChanges, rule: str) -> Warehouse:
    typed = type_counts(raw.counts)
    # Stored in authority order for people browsing it; no reader relies on it.
    geography = D.dim_regions(raw.authorities, raw.regions, check=True).orderBy("region_auth_id")
    regions = bounded_broadcast(tables.write("dim_regions", geography))
    weather = tables.write("dim_weather", weather_dimension(raw.weather_lines, regions, rule))
    road, directions, hours = D.member_dimensions(typed)
    return Warehouse(
        dim_regions=regions,
        dim_weather=weather,
        dim_road=bounded_broadcast(tables.write("dim_road", road)),
        dim_directions=bounded_broadcast(tables.write("dim_directions", directions)),
        dim_time=tables.write("dim_time", hours),
        fact=None,
    )


def write_dimensions(raw: RawTables, target: str, rule: str = "interval") -> Warehouse:
    """Write the five dimensions under ``target`` and return them as stored.

    The geography dimension is checked for conflicting lookup rows and, being
    a lookup of a few hundred rows, comes back size-checked for broadcasting,
    as do the road and direction dimensions.  The returned fact is ``None``.
    """
    with TableChanges(raw.spark, target) as tables:
        return _write_dimensions(raw, tables, rule)


def store_members(tables: TableChanges, dims: Warehouse, months: list[int] | None = None) -> None:
    """Store the weather conditions and road categories that each month of the
    stored fact holds, for all months or anew for some.

    A report on one month takes its columns from this small table instead of
    joining every month."""
    fact, kept = tables.read("fact"), None
    if months is not None and tables.has(MEMBERS):
        # Rejected rows have no month, and isin() with a null would match nothing.
        months = [m for m in months if m is not None]
        fact, kept = fact.where(F.col("month_key").isin(months)), tables.read(MEMBERS).where(~F.col("month_key").isin(months))
    conditions = dims.dim_weather.select("weather_id", F.coalesce("condition", F.lit(NO_VALUE)).alias("value"))
    found = [
        fact.select("month_key", key).distinct().join(values, key).select("month_key", F.lit(column).alias("column"), "value")
        for key, column, values in (
            ("weather_id", "condition", conditions),
            ("road_id", "road_category", dims.dim_road.select("road_id", F.col("road_category").alias("value"))),
        )
    ]
    members = found[0].unionByName(found[1]).distinct()
    tables.write(MEMBERS, members if kept is None else members.unionByName(kept))


def rebuild_warehouse(raw: RawTables, target: str, rule: str = "interval") -> DataFrame:
    """Write all six tables under ``target``, replacing earlier content at the end.

    The dimensions are written first; the fact is then built against the
    stored dimensions (small, so their sizes are known before they are
    broadcast) and stored partitioned by ``month_key``.  Returns
    ``(table_name, row_count)`` of what was stored.
    """
    with TableChanges(raw.spark, target) as tables:
        dims = _write_dimensions(raw, tables, rule)
        counts = known_counts(type_counts(raw.counts), dims.dim_regions)
        tables.write("fact", fact_table(counts, dims.dim_weather, dims.dim_road, dims.dim_directions, rule), "month_key", FACT_SPREAD)
        store_members(tables, dims)
    return table_row_counts(load_warehouse(raw.spark, target))


def table_row_counts(warehouse: Warehouse) -> DataFrame:
    """``(table_name, row_count)`` for the six tables, as one Spark job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in warehouse.tables().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
