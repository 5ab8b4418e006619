"""A withdrawn count file leaves the warehouse as if it had never been loaded."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from roadstat.jobs import warehouse as J
from roadstat.plans import withdrawal
from roadstat.sources import store
from roadstat.sources.store import read_table
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder

TABLES = {
    "dim_road": J.BUILD_DIM_ROAD_SQL,
    "dim_directions": J.BUILD_DIM_DIRECTIONS_SQL,
    "dim_time": J.BUILD_DIM_TIME_SQL,
    "fact": J.BUILD_FACT_SQL,
}


def _assert_without(spark, source, target, files):
    con = duck_views(source)
    names = ", ".join(f"'{f}'" for f in files)
    con.execute(f"CREATE OR REPLACE VIEW traffic_counts AS SELECT * FROM read_parquet('{source}/traffic_counts.parquet') "
                f"WHERE source_file NOT IN ({names})")
    for name, sql in TABLES.items():
        assert_same_rows(read_table(spark, f"{target}/{name}"), con, sql, name)
    current = read_table(spark, f"{target}/current_counts").drop("month_key")
    assert_same_rows(current, con, J.UPSERT_LATEST_COUNTS_SQL, "current counts")


def test_withdrawn_files_leave_no_trace_and_stay_out(spark, scratch):
    source = table_folder("odd")
    counts = spark.read.parquet(os.path.join(source, "traffic_counts.parquet"))
    report = J.withdraw_count_file(spark, source, scratch)
    assert_same_rows(report, duck_views(source), J.WITHDRAW_COUNT_FILE_SQL, "report")
    last = counts.agg(F.max(F.struct("loaded_at", "source_file"))).first()[0]["source_file"]
    _assert_without(spark, source, scratch, [last])
    # Again, and for a file that never came: nothing changes.
    for name in (last, "no such file"):
        assert withdrawal.withdraw_file(spark, scratch, name).isEmpty()

    # Another one goes; a load afterwards brings neither back.
    first = counts.agg(F.min("source_file")).first()[0]
    withdrawal.withdraw_file(spark, scratch, first)
    J.incremental_fact_load(spark, source, scratch)
    _assert_without(spark, source, scratch, [last, first])


def test_a_warehouse_whose_only_file_is_withdrawn_is_empty_and_loads_again(spark, scratch):
    source, folder, target = table_folder("odd"), os.path.join(scratch, "source"), os.path.join(scratch, "warehouse")
    os.makedirs(folder)
    counts = f"read_parquet('{source}/traffic_counts.parquet')"
    first, second = [f for (f,) in duckdb.sql(f"SELECT DISTINCT source_file FROM {counts} ORDER BY 1 LIMIT 2").fetchall()]
    for name in ("authorities", "regions", "weather_reports"):
        os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")

    def deliver(*files):
        names = ", ".join(f"'{f}'" for f in files)
        duckdb.execute(f"COPY (SELECT * FROM {counts} WHERE source_file IN ({names})) TO '{folder}/traffic_counts.parquet'")

    deliver(first)
    assert J.withdraw_count_file(spark, folder, target).count() > 0
    for name in ("fact", "current_counts", "dim_road"):
        assert read_table(spark, f"{target}/{name}").count() == 0
    deliver(first, second)
    assert J.incremental_fact_load(spark, folder, target).count() > 0
    J.upsert_latest_counts(spark, folder, target)
    _assert_without(spark, folder, target, [first])


def test_loading_stages_counts_without_moving_them(spark, scratch, monkeypatch):
    moved, usual = [], store.clustered
    monkeypatch.setattr(store, "clustered", lambda df, *how: moved.append(df.columns) or usual(df, *how))
    J.incremental_fact_load(spark, table_folder("odd"), scratch)
    assert moved and not any("source_file" in columns for columns in moved)


def test_a_table_stored_by_month_stays_so_when_rows_are_added(spark, scratch):
    with store.TableChanges(spark, scratch) as tables:
        tables.write("counts", spark.createDataFrame([(1, 201001), (2, None)], "id int, month_key int"), "month_key")
        added = tables.append("counts", spark.createDataFrame([(3, 201001)], "id int, month_key int"))
        assert len(tables.tables["counts"]["parts"]) == 2
    assert sorted(r["id"] for r in added.collect()) == [1, 2, 3]
