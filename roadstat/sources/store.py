"""Writing and reading stored tables.

The tables of one folder change together.  Each write goes to new files, and one small
file, ``tables.json``, says which files make up every table.  It is replaced last, in
one step.  So a run that stops at any point leaves all tables as they were, and queries
that have begun keep reading the files that they began with.

Files that are no longer part of a table stay until someone removes them;
``unused_folders`` lists them.

``overwrite_partitions`` is for plain Parquet folders instead, whose partitions are
replaced where they are: exports, and what a stream writes for one of its batches.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstat.config import scratch_path

TABLES_FILE = "tables.json"
RUN = "run"
# Rows in one file of a table without partitions, so that many tasks can share reading it.
FILE_ROWS = 500_000


def clustered(df: DataFrame, partition_by: list[str], spread: list[str] | None = None) -> DataFrame:
    """Rows brought together by the table's partition columns.

    Each write task then holds whole partitions, so a table partitioned by
    month gets a file or few per month instead of one from every task.
    Adaptive execution splits partitions that turn out large and reads the input
    once.  Where it is off, as inside streams, ranges of ``spread`` split them."""
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", *partition_by)
    return df.repartitionByRange(*partition_by, *(spread or []))


def _path(spark: SparkSession, path: str):
    """A path in whatever file system it names, and that file system."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(hadoop), system


def _tables(spark: SparkSession, folder: str) -> dict[str, dict]:
    """What ``tables.json`` of a folder says; nothing where there is none."""
    path, system = _path(spark, f"{folder}/{TABLES_FILE}")
    if not system.exists(path):
        return {}
    stream = system.open(path)
    try:
        return json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


class TableChanges:
    """New versions of tables in one folder, which readers see all at once.

    Used as a context: what was written counts from the end of a block that raises
    nothing.  Inside the block, ``read`` already gives the new versions."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.tables = _tables(spark, self.folder)

    def __enter__(self) -> TableChanges:
        return self

    def __exit__(self, error: type | None, *_) -> None:
        if error is not None:
            return
        new, system = _path(self.spark, f"{self.folder}/{TABLES_FILE}.{uuid.uuid4().hex[:12]}")
        out = system.create(new, True)
        out.write(bytearray(json.dumps(self.tables, indent=1, sort_keys=True).encode()))
        out.close()
        fs = self.spark._jvm.org.apache.hadoop.fs
        replace = self.spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
        replace[0] = fs.Options.Rename.OVERWRITE
        files = fs.FileContext.getFileContext(new.toUri(), self.spark._jsc.hadoopConfiguration())
        files.rename(new, _path(self.spark, f"{self.folder}/{TABLES_FILE}")[0], replace)

    def has(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        table = self.tables[name]
        schema, root = T.StructType.fromJson(table["schema"]), f"{self.folder}/{name}"
        paths = [f"{root}/{part}{RUN}={run}" for part, runs in sorted(table["parts"].items()) for run in runs]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", root).format(table["format"]).load(paths).select(*schema.names)

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, spread: list[str] | None, fmt: str, dealt: bool = False
    ) -> dict[str, list[str]]:
        """Write rows to new files; returns which partitions they fill."""
        run, root = uuid.uuid4().hex[:12], f"{self.folder}/{name}"
        if partition_by is None:
            df.write.format(fmt).option("maxRecordsPerFile", FILE_ROWS).save(f"{root}/{RUN}={run}")
            return {"": [run]}
        rows = (df if dealt else clustered(df, [partition_by], spread)).withColumn(RUN, F.lit(run))
        rows.write.format(fmt).mode("append").partitionBy(partition_by, RUN).save(root)
        path, system = _path(self.spark, f"{root}/*/{RUN}={run}")
        return {f"{found.getPath().getParent().getName()}/": [run] for found in system.globStatus(path) or []}

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None, spread: list[str] | None = None, fmt: str = "parquet",
        dealt: bool = False,
    ) -> DataFrame:
        """Replace a whole table, and read it back."""
        columns = df.columns if partition_by is None else [c for c in df.columns if c != partition_by] + [partition_by]
        parts = self._write(name, df, partition_by, spread, fmt, dealt)
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.select(*columns).schema])
        self.tables[name] = {"format": fmt, "partition_by": partition_by, "schema": schema.jsonValue(), "parts": parts}
        return self.read(name)

    def replace_partitions(
        self, name: str, df: DataFrame, values: list, partition_by: str, spread: list[str] | None = None, dealt: bool = False
    ) -> DataFrame:
        """Replace the partitions with the given values by the rows of ``df``, which has
        no others; partitions left without rows go.  Rows that are ``dealt`` out by
        partition already are written where they are."""
        if not self.has(name):
            return self.write(name, df, partition_by, spread, dealt=dealt)
        table = self.tables[name]
        parts = self._write(name, df, partition_by, spread, table["format"], dealt)
        old = {f"{partition_by}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}/" for v in values}
        kept = {part: runs for part, runs in table["parts"].items() if part not in old}
        self.tables[name] = table | {"parts": kept | parts}
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows where they are to a table, which is made if there is none.

        A table that is stored by partition stays so."""
        if not self.has(name):
            return self.write(name, df)
        table = self.tables[name]
        parts = dict(table["parts"])
        for part, runs in self._write(name, df, table["partition_by"], None, table["format"]).items():
            parts[part] = parts.get(part, []) + runs
        self.tables[name] = table | {"parts": parts}
        return self.read(name)


def written(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, for steps that build on each
    other in many rounds.

    A checkpoint would cut the lineage too, but it keeps the size that Spark had guessed.
    Guesses multiply with every join, and after some thirty rounds no longer fit in memory;
    files have the size that they have."""
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None, spread: list[str] | None = None, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` (its folder and name) with ``df``."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    with TableChanges(df.sparkSession, folder) as tables:
        tables.write(name, df, partition_by, spread, fmt)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``: as last written by this module, else as plain files."""
    folder, name = path.rstrip("/").rsplit("/", 1)
    tables = TableChanges(spark, folder)
    return tables.read(name) if tables.has(name) else spark.read.format(fmt).load(path)


def find_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or ``None`` where there is no readable one.

    Its folders are listed once, which takes long where a table has many partitions."""
    try:
        return read_table(spark, path, fmt)
    except AnalysisException:
        return None


def table_exists(spark: SparkSession, path: str, fmt: str = "parquet") -> bool:
    """True when ``path`` holds a readable table."""
    return find_table(spark, path, fmt) is not None


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", spread: list[str] | None = None, dealt: bool = False
) -> None:
    """Replace only the partitions of plain files at ``path`` that ``df`` has rows for.

    Rows that are ``dealt`` out by partition already are written where they are."""
    (
        (df if dealt else clustered(df, partition_by, spread))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .save(path)
    )


def unused_folders(spark: SparkSession, folder: str) -> list[str]:
    """Folders of earlier versions and of stopped runs, which no table needs any more.

    Remove them only when no query that began before the last change still runs."""
    found = []
    for name, table in _tables(spark, folder).items():
        used = {f"{part}{RUN}={run}" for part, runs in table["parts"].items() for run in runs}
        depth = "*/" if table["partition_by"] else ""
        path, system = _path(spark, f"{folder}/{name}/{depth}{RUN}=*")
        for version in system.globStatus(path) or []:
            own = version.getPath()
            part = f"{own.getParent().getName()}/" if depth else ""
            if part + own.getName() not in used:
                found.append(own.toString())
    return sorted(found)
