"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from roadstat.config import recommended_settings

RAW_TABLES = ("traffic_counts", "count_points", "authorities", "regions", "weather_reports")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    """A table folder under the test data root: 'sf0.01', 'odd', ..."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("roadstat-tests")
    for key, value in recommended_settings(shuffle_partitions=8).items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roadstat-test-"))
    yield session
    session.stop()


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="roadstat-run-")
