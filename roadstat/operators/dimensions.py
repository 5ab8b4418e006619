"""Dimension builders: geography, road, direction and time.

Dimension members come from distinct values (aggregations that combine
map-side).  Ids are numbered over the sorted member set, so they depend only
on which members exist, never on row order or partitioning.  The numbering
window runs over the distinct members only, which are few by construction
(road categories and types, direction codes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstat.functions import counts as C


class LookupConflict(ValueError):
    """Raised when one authority or region has two different lookup rows."""


AUTHORITY_COLUMNS = ["local_authority_id", "local_authority_name", "local_authority_ons_code", "region_ons_code"]
REGION_COLUMNS = ["region_id", "region_name", "region_ons_code"]


def lookup_conflicts(authorities: DataFrame, regions: DataFrame) -> DataFrame:
    """Ids and codes that still have two different rows after exact repeats
    are removed: ``(table_name, key_name, key, rows)``."""
    auth = authorities.select(*AUTHORITY_COLUMNS).distinct()
    reg = regions.select(*REGION_COLUMNS).distinct()

    def conflicts(df: DataFrame, table: str, key: str) -> DataFrame:
        return (
            df.groupBy(key)
            .count()
            .where(F.col("count") > 1)
            .select(
                F.lit(table).alias("table_name"),
                F.lit(key).alias("key_name"),
                F.col(key).cast("string").alias("key"),
                F.col("count").alias("rows"),
            )
        )

    return (
        conflicts(auth, "authorities", "local_authority_id")
        .unionByName(conflicts(auth, "authorities", "local_authority_ons_code"))
        .unionByName(conflicts(reg, "regions", "region_ons_code"))
    )


def check_lookups(authorities: DataFrame, regions: DataFrame) -> None:
    """Fail when the lookups disagree with themselves.

    Lookups are reference tables of a few hundred rows; the check reads them
    once and returns at most a handful of conflicting keys.
    """
    found = lookup_conflicts(authorities, regions).limit(20).collect()
    if found:
        detail = ", ".join(f"{r.table_name}.{r.key_name}={r.key!r}" for r in found)
        raise LookupConflict(f"conflicting lookup rows: {detail}")


def dim_regions(authorities: DataFrame, regions: DataFrame, check: bool = True) -> DataFrame:
    """One row per authority whose region code names a region.

    Exact repeated rows count once; codes are matched exactly.  With
    ``check`` the lookups are first verified to have no conflicting rows.
    """
    if check:
        check_lookups(authorities, regions)
    auth = authorities.select(*AUTHORITY_COLUMNS).distinct()
    reg = regions.select(*REGION_COLUMNS).distinct()
    return auth.join(reg, on="region_ons_code", how="inner").select(
        F.col("local_authority_id").cast("int").alias("region_auth_id"),
        F.col("region_id").cast("int").alias("region_id"),
        "region_name",
        "local_authority_name",
        "local_authority_ons_code",
    )


def dim_road(typed_counts: DataFrame) -> DataFrame:
    """Every (road_category, road_type) pair, numbered from 0 in code-point
    order with nulls first."""
    pairs = typed_counts.select("road_category", "road_type").distinct()
    order = Window.orderBy(F.col("road_category").asc_nulls_first(), F.col("road_type").asc_nulls_first())
    return pairs.select(
        "road_category", "road_type", (F.row_number().over(order) - 1).cast("int").alias("road_id")
    )


def dim_directions(typed_counts: DataFrame) -> DataFrame:
    """Every direction code, case kept, numbered from 1 with null first."""
    members = typed_counts.select("direction_of_travel").distinct()
    order = Window.orderBy(F.col("direction_of_travel").asc_nulls_first())
    return members.select(
        "direction_of_travel", F.row_number().over(order).cast("int").alias("direction_id")
    )


def dim_time(typed_counts: DataFrame) -> DataFrame:
    """Every counted hour with its calendar parts and hour key.

    Rows with a null date or hour contribute one all-null member.
    """
    both = F.col("count_date").isNotNull() & F.col("hour").isNotNull()
    date = F.when(both, F.col("count_date"))
    hour = F.when(both, F.col("hour"))
    hours = typed_counts.select(date.alias("d"), hour.alias("h")).distinct()
    return hours.select(
        C.hour_key(F.col("d"), F.col("h")).alias("timestamp_id"),
        F.year("d").alias("year"),
        F.month("d").alias("month"),
        F.dayofmonth("d").alias("day"),
        F.col("h").alias("hour"),
    )


# grouping_id of each member set in ``member_sets``: a bit is set for every
# column left out, the first column being the highest bit.
_MEMBER_COLUMNS = ["road_category", "road_type", "direction_of_travel", "_d", "_h"]
ROAD_SET, DIRECTION_SET, HOUR_SET = 0b00111, 0b11011, 0b11100


def member_sets(typed_counts: DataFrame) -> DataFrame:
    """Road pairs, direction codes and counted hours in one pass.

    A single grouping-sets aggregation finds the members of all three
    dimensions with one scan of the counts and map-side combining; the
    result is as small as the dimensions themselves and is checkpointed so
    the three dimensions are cut from it without rescanning the counts."""
    both = F.col("count_date").isNotNull() & F.col("hour").isNotNull()
    rows = typed_counts.select(
        "road_category",
        "road_type",
        "direction_of_travel",
        F.when(both, F.col("count_date")).alias("_d"),
        F.when(both, F.col("hour")).alias("_h"),
    )
    sets = [["road_category", "road_type"], ["direction_of_travel"], ["_d", "_h"]]
    return rows.groupingSets(sets, *_MEMBER_COLUMNS).agg(F.grouping_id().alias("_set")).checkpoint(eager=True)


def member_dimensions(typed_counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(dim_road, dim_directions, dim_time) from one pass over the counts."""
    members = member_sets(typed_counts)
    road = dim_road(members.where(F.col("_set") == ROAD_SET))
    directions = dim_directions(members.where(F.col("_set") == DIRECTION_SET))
    hours = members.where(F.col("_set") == HOUR_SET).select(
        F.col("_d").alias("count_date"), F.col("_h").alias("hour")
    )
    return road, directions, dim_time(hours)
