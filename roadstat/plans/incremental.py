"""Incremental loads: merging deliveries and loading new count files.

The fact and the current counts are partitioned by ``month_key`` (year * 100 + month of
the count date), and a load writes new versions of only the months its new rows touch.
The set of touched months is bounded by the calendar (twelve per year of data), so
it is collected to prune the stored partitions.

``load_new_files`` keeps a ledger of loaded count files.  A run adds their typed rows
to those of earlier files, rebuilds the fact months that they or changed weather
reports touch (all months if a dimension id had to move or a lookup changed), and
writes the dimensions and the ledger.  All of this counts at once, at the end of the
run.  A run that stops before leaves the warehouse as it was, and the next one takes
the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.functions import counts as C
from roadstat.operators import dimensions as D
from roadstat.operators.current import latest_by_month
from roadstat.operators.ingest import accepted, type_counts
from roadstat.operators.joins import bounded_broadcast
from roadstat.plans import warehouse as P
from roadstat.schemas import CURRENT_COUNT_COLUMNS
from roadstat.sources.raw import RawTables
from roadstat.sources.store import TableChanges

CURRENT = "current_counts"
# Files whose rows the current counts hold.
MERGED = "_merged_files"

# Further tables of an incrementally loaded warehouse.
LEDGER = "_loaded_files"
STAGED = "_staged_counts"
WITHDRAWN = "_withdrawn_files"


def months_of(df: DataFrame) -> list[int | None]:
    return [r["month_key"] for r in df.select("month_key").distinct().collect()]


def value_sizes(df: DataFrame, column: str) -> dict[int | None, int]:
    """How many rows each value of a partition column has."""
    return {r[0]: r[1] for r in df.groupBy(column).count().collect()}


def month_sizes(df: DataFrame) -> dict[int | None, int]:
    return value_sizes(df, "month_key")


def in_months(df: DataFrame, months: list[int | None]) -> DataFrame:
    known = [m for m in months if m is not None]
    keep = F.col("month_key").isin(known) if known else F.lit(False)
    if None in months:
        keep = keep | F.col("month_key").isNull()
    return df.where(keep)


def with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month_key", C.month_key(F.col("count_date")))


def without_files(rows: DataFrame, tables: TableChanges, *lists: str) -> DataFrame:
    """Rows of files that none of some stored lists of files names."""
    for name in lists:
        if tables.has(name):
            rows = rows.join(bounded_broadcast(tables.read(name).select("source_file")), "source_file", "left_anti")
    return rows


def merge_current_counts(incoming: DataFrame, target: str) -> None:
    """Merge typed count rows into the current-counts table of the folder ``target``.

    Accepted rows only; per natural key the latest delivery wins (see
    ``operators.current``).  Merging the same rows again changes nothing, and
    an older delivery never replaces a newer one.
    """
    files = incoming.select("source_file").distinct()
    rows = accepted(incoming) if "reject_reason" in incoming.columns else incoming
    rows = with_month(rows.select(*CURRENT_COUNT_COLUMNS))
    with TableChanges(incoming.sparkSession, target) as tables:
        sizes = month_sizes(rows)
        months = list(sizes)
        if tables.has(CURRENT):
            stored = in_months(tables.read(CURRENT), months)
            rows, kept = stored.unionByName(rows), month_sizes(stored)
            sizes = {month: size + kept.get(month, 0) for month, size in sizes.items()}
        tables.replace_partitions(CURRENT, latest_by_month(rows, sizes), months, "month_key", dealt=True)
        tables.append(MERGED, without_files(files, tables, MERGED))


def read_current_counts(spark: SparkSession, target: str) -> DataFrame:
    """The stored current counts of the folder ``target``."""
    return TableChanges(spark, target).read(CURRENT).select(*CURRENT_COUNT_COLUMNS)


def recorded_files(tables: TableChanges) -> DataFrame:
    """Files that a warehouse holds: loaded and not withdrawn."""
    return without_files(tables.read(LEDGER), tables, WITHDRAWN)


def ids_moved(old: DataFrame, new: DataFrame, keys: list[str], id_col: str) -> bool:
    """True when a member of ``old`` has a different id in ``new``."""
    renamed = old.select(*[F.col(k).alias(f"_old_{k}") for k in keys], F.col(id_col).alias("_old_id"))
    cond = None
    for k in keys:
        part = renamed[f"_old_{k}"].eqNullSafe(new[k])
        cond = part if cond is None else cond & part
    return not renamed.join(new, cond, "inner").where(F.col("_old_id") != F.col(id_col)).isEmpty()


def _differ(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that only one of two tables holds."""
    new = new.select(*old.columns)
    return old.exceptAll(new).unionByName(new.exceptAll(old))


def changed_months(old: DataFrame, new: DataFrame) -> list[int]:
    """Months that a changed weather period touches."""
    first = F.trunc(F.col("from_date").cast("date"), "month")
    months = F.sequence(first, F.col("to_date").cast("date"), F.expr("interval 1 month"))
    return months_of(_differ(old, new).select(F.explode(months).alias("d")).select(C.month_key(F.col("d")).alias("month_key")))


def periods_in(weather: DataFrame, months: list[int | None]) -> DataFrame:
    """Weather periods that reach into some months."""
    first, last = (C.month_key(F.col(c).cast("date")) for c in ("from_date", "to_date"))
    known = F.array(*[F.lit(m) for m in months if m is not None]).cast("array<int>")
    return weather.where(F.exists(known, lambda month: month.between(first, last)))


def load_new_files(raw: RawTables, target: str, max_files: int | None = None) -> DataFrame:
    """Load count files not yet in the ledger; return the stored fact.

    After any sequence of runs, stopped or not, the stored fact equals a full
    build over exactly the rows of the recorded files, with the weather reports
    and lookups of the last run.
    """
    spark = raw.spark
    with TableChanges(spark, target) as tables:
        files = without_files(raw.counts.select("source_file").where("source_file is not null").distinct(), tables, LEDGER)
        if max_files is not None:
            files = files.orderBy("source_file").limit(max_files)
        files = bounded_broadcast(files.checkpoint(eager=True))
        loaded = tables.has("fact")
        regions = bounded_broadcast(D.dim_regions(raw.authorities, raw.regions, check=True))
        weather = P.weather_dimension(raw.weather_lines, regions, "interval").checkpoint(eager=True)
        moved_lookups, touched = False, []
        if loaded:
            moved_lookups = not _differ(tables.read("dim_regions"), regions).isEmpty()
            touched = changed_months(tables.read("dim_weather"), weather)
            if files.isEmpty() and not moved_lookups and not touched:
                return tables.read("fact")

        # 1. Add the typed rows of the new files, and record these as loaded.  Rows stay in
        #    the order of delivery: files come month by month, so each month still lies
        #    close together, and nothing has to be moved or sorted.
        staged = tables.append(STAGED, with_month(type_counts(raw.counts.join(files, "source_file", "left_semi"))))
        new_rows = staged.join(files, "source_file", "left_semi")
        touched = list({*touched, *months_of(new_rows)})
        tables.append(LEDGER, files)
        rows = staged.join(bounded_broadcast(recorded_files(tables)), "source_file", "left_semi")

        # 2. Dimensions over the loaded rows: stored members plus the new ones.
        road_members, dir_members = new_rows.select("road_category", "road_type"), new_rows.select("direction_of_travel")
        times = D.dim_time(new_rows)
        if loaded:
            old_road, old_dirs = tables.read("dim_road"), tables.read("dim_directions")
            road_members = old_road.select("road_category", "road_type").unionByName(road_members)
            dir_members = old_dirs.select("direction_of_travel").unionByName(dir_members)
            times = tables.read("dim_time").unionByName(times).distinct()
        tables.write("dim_regions", regions)
        weather = tables.write("dim_weather", weather)
        road = bounded_broadcast(tables.write("dim_road", D.dim_road(road_members)))
        dirs = bounded_broadcast(tables.write("dim_directions", D.dim_directions(dir_members)))
        times = tables.write("dim_time", times)
        moved = loaded and (
            ids_moved(old_road, road, ["road_category", "road_type"], "road_id")
            or ids_moved(old_dirs, dirs, ["direction_of_travel"], "direction_id")
        )

        # 3. Rebuild the fact months that new rows or changed weather touch, or all
        #    of them if ids or lookups changed.
        everything = moved or moved_lookups or not loaded
        scope = (rows if everything else in_months(rows, touched)).drop("month_key")
        fact = P.fact_table(P.accepted_known_counts(scope, regions), weather, road, dirs)
        if everything:
            tables.write("fact", fact, "month_key", P.FACT_SPREAD)
        else:
            tables.replace_partitions("fact", fact, touched, "month_key", P.FACT_SPREAD)
        P.store_members(tables, P.Warehouse(regions, weather, road, dirs, times, None), None if everything else touched)
        return tables.read("fact")
