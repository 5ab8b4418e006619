"""Exact nearest neighbours on the globe without comparing all pairs.

Places are put into cubes laid over the unit sphere.  A place looks at its own cube
and those around it, which hold everything within one cube's width.  Places that
find enough neighbours within that width are done; the others look again in cubes
eight times as wide.  A place still looking has few others near it, so a wide cube
holds few of them, and the pairs compared grow with the places, not their square.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstat.operators.ordered import top_k_per_group

EARTH_KM = 6371
# Cube widths in radii, from about 400 m up to the whole sphere.
WIDTHS = [2 / 8**n for n in range(5, -1, -1)]
_PLACE = ["_kind", "_lat", "_lon"]


def _cube(width: float) -> list[Column]:
    lat, lon = F.radians("_lat"), F.radians("_lon")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [F.floor(axis / width) for axis in axes]


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance between two positions in degrees on a sphere."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_places(points: DataFrame, key: str, kind: str, k: int) -> DataFrame:
    """The ``k`` nearest other points of the same ``kind``, ties to the lower ``key``.

    ``points`` has unique keys with ``latitude`` and ``longitude``.  Returns ``key``,
    ``neighbour_id`` and ``distance_km``: fewer rows where a kind has fewer points,
    and none for points without a kind."""
    named = points.where(F.col(kind).isNotNull()).select(
        F.col(key).alias("_id"), F.col(kind).alias("_kind"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon")
    )
    # Points in one place share their neighbours, and no one needs more than k + 1 of them.
    others = top_k_per_group(named, _PLACE, [F.col("_id")], k + 1, F.col("_id")).select(
        F.col("_id").alias("neighbour_id"), *_PLACE
    ).checkpoint(eager=True)
    waiting = named.select(*_PLACE).distinct()
    found = []
    for width in WIDTHS:
        around = [F.explode(F.sequence(c - 1, c + 1)) for c in _cube(width)]
        looking = waiting
        for axis, cells in zip("xyz", around):
            looking = looking.withColumn(f"_{axis}", cells)
        there = others.select(
            "neighbour_id", "_kind", F.col("_lat").alias("_lat2"), F.col("_lon").alias("_lon2"),
            *[c.alias(f"_{axis}") for axis, c in zip("xyz", _cube(width))],
        )
        distance = great_circle_km(F.col("_lat"), F.col("_lon"), F.col("_lat2"), F.col("_lon2"))
        pairs = looking.join(there, ["_kind", "_x", "_y", "_z"]).select(*_PLACE, "neighbour_id", distance.alias("distance_km"))
        order = [F.col("distance_km"), F.col("neighbour_id")]
        best = top_k_per_group(pairs, _PLACE, order, k + 1, F.col("neighbour_id")).checkpoint(eager=True)
        if width == WIDTHS[-1]:
            found.append(best)
            break
        done = best.groupBy(*_PLACE).agg(F.count(F.lit(1)).alias("_n"), F.max("distance_km").alias("_far")).where(
            (F.col("_n") == k + 1) & (F.col("_far") <= width * EARTH_KM)
        )
        found.append(best.join(done, _PLACE, "left_semi"))
        waiting = waiting.join(done, _PLACE, "left_anti").checkpoint(eager=True)
        if waiting.isEmpty():
            break
    near = named.join(reduce(DataFrame.unionByName, found), _PLACE).where(F.col("_id") != F.col("neighbour_id"))
    nth = F.row_number().over(Window.partitionBy("_id").orderBy("distance_km", "neighbour_id"))
    return near.withColumn("_nth", nth).where(F.col("_nth") <= k).select(F.col("_id").alias(key), "neighbour_id", "distance_km")


def places_within(places: DataFrame, km: float) -> DataFrame:
    """``(id, other_id, distance_km)`` for places of one ``kind`` at most ``km`` apart, in
    both directions and with each place itself.

    ``places`` has ``id``, ``kind``, ``latitude`` and ``longitude``.  Only places in
    neighbouring cubes as wide as the distance are compared."""
    named = places.select("id", F.col("kind").alias("_kind"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    # A little wider, so that rounding loses no pair.
    cube = _cube(km / EARTH_KM * (1 + 1e-9))
    looking = named
    for axis, cells in zip("xyz", [F.explode(F.sequence(c - 1, c + 1)) for c in cube]):
        looking = looking.withColumn(f"_{axis}", cells)
    there = named.select(
        F.col("id").alias("other_id"), "_kind", F.col("_lat").alias("_lat2"), F.col("_lon").alias("_lon2"),
        *[c.alias(f"_{axis}") for axis, c in zip("xyz", cube)],
    )
    distance = great_circle_km(F.col("_lat"), F.col("_lon"), F.col("_lat2"), F.col("_lon2"))
    near = looking.join(there, ["_kind", "_x", "_y", "_z"]).select("id", "other_id", distance.alias("distance_km"))
    return near.where(F.col("distance_km") <= km)
