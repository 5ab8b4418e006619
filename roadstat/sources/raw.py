"""Readers for the raw inputs: count rows, lookups and weather text.

The raw tables are read from a folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``).  Count files delivered as CSV are bound by
header name, never by position, and a load whose files disagree on their
header fails instead of mixing columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstat.schemas import AUTHORITY, MISSPELT_AUTHORITY, RAW_COUNT_COLUMNS

TABLES = ("traffic_counts", "count_points", "authorities", "regions", "weather_reports")


@dataclass(frozen=True)
class RawTables:
    """The raw tables in one folder, read lazily as Parquet."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def check_count_headers(self) -> None:
        """Fail when count files of one folder disagree on their authority column."""
        files = self.spark.read.option("mergeSchema", True).parquet(f"{self.folder.rstrip('/')}/traffic_counts.parquet")
        if {MISSPELT_AUTHORITY, AUTHORITY} <= set(files.columns):
            raise ValueError("count files disagree on the name of their authority column")

    @cached_property
    def counts(self) -> DataFrame:
        """Raw count rows; their headers are checked when they are first asked for."""
        self.check_count_headers()
        return canonical_counts(self.table("traffic_counts"))

    @property
    def count_points(self) -> DataFrame:
        return self.table("count_points")

    @property
    def authorities(self) -> DataFrame:
        return self.table("authorities")

    @property
    def regions(self) -> DataFrame:
        return self.table("regions")

    @property
    def weather_lines(self) -> DataFrame:
        return self.table("weather_reports").select("value")


@dataclass(frozen=True)
class DeliveredFiles(RawTables):
    """The raw tables as first delivered: ``<folder>/<name>/`` holds CSV files
    with headers, or text files of weather reports."""

    def table(self, name: str) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/{name}"
        if name == "weather_reports":
            return read_weather_text(self.spark, path)
        if name == "traffic_counts":
            return read_count_csv(self.spark, path)
        return read_lookup_csv(self.spark, path, ["local_authority_id", "region_id", "count_point_id"])

    def check_count_headers(self) -> None:
        """Reading CSV files checks every header against the first."""


def canonical_counts(counts: DataFrame) -> DataFrame:
    """Raw count columns by name, with the authority column under its source
    (misspelt) name whichever spelling the files used."""
    columns = set(counts.columns)
    if MISSPELT_AUTHORITY not in columns:
        if AUTHORITY not in columns:
            raise ValueError("count rows carry no authority column")
        counts = counts.withColumnRenamed(AUTHORITY, MISSPELT_AUTHORITY)
    missing = [c for c in RAW_COUNT_COLUMNS if c not in counts.columns]
    if missing:
        raise ValueError(f"count rows lack columns {missing}")
    return counts.select(*RAW_COUNT_COLUMNS)


# Stands for null while reading: a text that no file holds.  Without it an empty
# text in quotes would be read as null, like a value that is left out.
_NULL = "\x00"


def _values_span_lines(spark: SparkSession, paths: list[str]) -> bool:
    """True when a value of some CSV file may hold a line break: a line with an opened
    quote, or a carriage return inside a line."""
    line = F.col("value")
    opened = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    inner_return = F.instr(line, "\r").between(1, F.length(line) - 1)
    return not spark.read.option("lineSep", "\n").text(paths).where(opened | inner_return).isEmpty()


def _csv(spark: SparkSession, whole_files: bool = True) -> DataFrameReader:
    """A reader for CSV with headers that keeps every value exactly: quotes doubled
    inside quotes, commas, line breaks and outer spaces.

    Only ``whole_files``, each read by one task, can have line breaks inside values."""
    exact = {"header": True, "quote": '"', "escape": '"', "multiLine": whole_files, "nullValue": _NULL, "emptyValue": ""}
    return spark.read.options(**exact, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def read_count_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Count CSV files with headers, every column read as text.

    The first file's header names the columns; every other file must carry the
    same header in the same order (``enforceSchema=False`` makes Spark check
    each file's header against it), otherwise the read fails.  Columns are then
    bound by name, so the column order of the files does not matter.  Files
    that do not say their name and load time take them from the file system.
    Many tasks share a large file, unless values hold line breaks.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    header = _csv(spark).csv(paths[0]).columns
    schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
    frame = _csv(spark, _values_span_lines(spark, paths)).option("enforceSchema", False).schema(schema).csv(paths)
    if MISSPELT_AUTHORITY not in header and AUTHORITY in header:
        frame = frame.withColumnRenamed(AUTHORITY, MISSPELT_AUTHORITY)
    from_file = {"source_file": F.col("_metadata.file_name"), "loaded_at": F.col("_metadata.file_modification_time")}
    frame = frame.select("*", *[source.alias(c) for c, source in from_file.items() if c not in header])
    typed = [
        F.col(c).try_cast("bigint").alias(c) if c == "count_point_id"
        else F.col(c).try_cast("timestamp").alias(c) if c == "loaded_at"
        else F.col(c)
        for c in RAW_COUNT_COLUMNS
        if c in frame.columns
    ]
    return frame.select(*typed)


def read_lookup_csv(spark: SparkSession, paths: str | list[str], int_columns: list[str]) -> DataFrame:
    """A lookup CSV with a header; named integer columns are typed."""
    frame = _csv(spark).csv(paths)
    return frame.select(
        *[F.col(c).try_cast("bigint").alias(c) if c in int_columns else F.col(c) for c in frame.columns]
    )


def read_weather_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the weather report text files, column ``value``."""
    return spark.read.text(paths)
