"""Stored merges and incremental loads equal full builds, across reruns and stops."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from roadstat.jobs import warehouse as J
from roadstat.jobs.analyses import current_counts
from roadstat.operators.current import latest_by_month
from roadstat.operators.ingest import accepted, type_counts
from roadstat.plans.incremental import LEDGER, load_new_files, merge_current_counts, month_sizes, read_current_counts, with_month
from roadstat.plans.warehouse import load_warehouse
from roadstat.plans.withdrawal import withdraw_file
from roadstat.schemas import RAW_COUNTS_SCHEMA
from roadstat.sources.raw import RawTables
from roadstat.sources.store import TableChanges, read_table, unused_folders
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder
from tests.test_rules import LOADED, count_row, write_tables


def test_upsert_in_two_merges_and_again_equals_reference(spark, scratch):
    path = table_folder("odd")
    raw = RawTables(spark, path)
    typed = type_counts(raw.counts)
    # Newer deliveries first, then the older ones: older rows must not win.
    cutoff = typed.agg(F.percentile_approx("loaded_at", 0.5)).collect()[0][0]
    merge_current_counts(typed.where(F.col("loaded_at") >= F.lit(cutoff)), scratch)
    merge_current_counts(typed.where(F.col("loaded_at") < F.lit(cutoff)), scratch)
    merge_current_counts(typed, scratch)
    assert_same_rows(read_current_counts(spark, scratch), duck_views(path), J.UPSERT_LATEST_COUNTS_SQL, "upsert")


def test_upsert_job_matches_reference(spark, scratch):
    path = table_folder("odd")
    df = J.upsert_latest_counts(spark, path, target=scratch)
    assert_same_rows(df, duck_views(path), J.UPSERT_LATEST_COUNTS_SQL, "upsert job")


def test_incremental_runs_equal_full_build(spark, scratch):
    path = table_folder("odd")
    raw = RawTables(spark, path)
    files = raw.counts.select("source_file").distinct().count()
    for _ in range(4):
        load_new_files(raw, scratch, max_files=files // 3 + 1)
    assert read_table(spark, f"{scratch}/{LEDGER}").count() == files
    assert_same_rows(read_table(spark, f"{scratch}/fact"), duck_views(path), J.BUILD_FACT_SQL, "incremental")


class Stop(Exception):
    """Stands for whatever ends a run."""


def _stop_at_write(monkeypatch, number):
    """From now on the write with this number (from 0) fails after it has written."""
    write, left = TableChanges._write, [number]

    def stopping(self, *args):
        parts = write(self, *args)
        left[0] -= 1
        if left[0] < 0:
            raise Stop
        return parts

    monkeypatch.setattr(TableChanges, "_write", stopping)


def _contents(spark, folder):
    return {name: sorted(map(str, df.collect())) for name, df in load_warehouse(spark, folder).tables().items()}


def test_runs_stopped_at_any_write_change_nothing(spark, scratch, monkeypatch):
    hours = [count_row("A1", "2010-05-01", str(h), "1") for h in (8, 9)]
    later = [(*count_row("A2", "2010-06-01", "8", "5", category="TM")[:-2], "later.csv", LOADED)]
    lines = ["Observation logged in district of A1 on 01/05/2010 at 08:30 the post reported: Rain"]
    first, both = (write_tables(spark, os.path.join(scratch, n), rows, lines) for n, rows in (("first", hours), ("both", hours + later)))
    target, full = os.path.join(scratch, "warehouse"), os.path.join(scratch, "full")
    steps = [
        lambda: J.rebuild_warehouse(spark, both.folder, full),
        lambda: load_new_files(first, target),
        lambda: load_new_files(both, target),
        lambda: withdraw_file(spark, target, "later.csv"),
    ]
    after = []
    for step, folder in zip(steps, (full, target, target, target)):
        for number in itertools.count():
            before = _contents(spark, folder) if TableChanges(spark, folder).has("fact") else None
            with monkeypatch.context() as patch:
                _stop_at_write(patch, number)
                try:
                    step()
                    break
                except Stop:
                    assert (_contents(spark, folder) if TableChanges(spark, folder).has("fact") else None) == before
        assert number > 5
        after.append(_contents(spark, folder))
    rebuilt, alone, loaded, withdrawn = after
    assert loaded == rebuilt and withdrawn == alone != loaded
    assert unused_folders(spark, target)


def test_analyses_see_files_that_came_after_the_current_counts_were_stored(spark, scratch):
    first = write_tables(spark, scratch, [count_row("A1", "2010-05-01", "8", "1")], [])
    J.upsert_latest_counts(spark, first.folder, first.folder)
    # A revised count of the same hour, and another hour.
    new = [(*count_row("A1", "2010-05-01", h, "7")[:-2], "new.csv", LOADED + dt.timedelta(days=9)) for h in ("8", "9")]
    spark.createDataFrame(new, RAW_COUNTS_SCHEMA).write.mode("append").parquet(f"{scratch}/traffic_counts.parquet")
    assert sorted(r["all_motor_vehicles"] for r in current_counts(RawTables(spark, first.folder)).collect()) == [7, 7]


def _folder_of_links(source, target):
    """A folder of the same tables, of which single ones can then be replaced."""
    os.makedirs(target)
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), os.path.join(target, name))
    return target


def test_changed_weather_and_lookups_reach_months_loaded_before(spark, scratch):
    source = table_folder("odd")
    early, late = (_folder_of_links(source, os.path.join(scratch, n)) for n in ("early", "late"))
    lines, lookup = (spark.read.parquet(os.path.join(source, f"{n}.parquet")) for n in ("weather_reports", "authorities"))
    for folder, name in ((early, "weather_reports"), (late, "authorities")):
        os.unlink(os.path.join(folder, f"{name}.parquet"))
    lines.where("hash(value) % 4 != 0").write.parquet(os.path.join(early, "weather_reports.parquet"))
    target = os.path.join(scratch, "warehouse")
    load_new_files(RawTables(spark, early), target)
    same = load_new_files(RawTables(spark, source), target)
    assert_same_rows(same, duck_views(source), J.BUILD_FACT_SQL, "after more weather reports")
    rows_before = same.count()

    # Made up: the authorities of one region are no longer known.
    lookup.where("region_ons_code != 'RG01'").write.parquet(os.path.join(late, "authorities.parquet"))
    changed = load_new_files(RawTables(spark, late), target)
    full = J.build_fact(spark, late, os.path.join(scratch, "full"))
    assert changed.count() == full.count() < rows_before
    assert changed.exceptAll(full.select(*changed.columns)).isEmpty()


def test_current_counts_are_chosen_where_their_month_is_stored(spark):
    typed = with_month(accepted(type_counts(RawTables(spark, table_folder("sf0.001")).counts)))
    sizes = month_sizes(typed)
    latest = latest_by_month(typed, sizes)
    places = latest.select("month_key", F.spark_partition_id().alias("part")).distinct()
    assert places.count() == len(sizes)
