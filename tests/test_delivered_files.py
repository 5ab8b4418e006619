"""Tables read as first delivered, and rules for values at their limits."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from roadstat.functions.naming import pivot_names
from roadstat.jobs import warehouse as J
from roadstat.operators.models import two_regressor_fit
from roadstat.plans import warehouse as P
from roadstat.schemas import RAW_COUNT_COLUMNS
from roadstat.sources.raw import DeliveredFiles, RawTables, read_count_csv
from roadstat.sources.store import read_table
from tests.compare import assert_same_rows
from tests.conftest import duck_views, table_folder


def test_rebuild_from_csv_and_text_equals_the_one_from_parquet(spark, scratch):
    source, folder = table_folder("sf0.001"), os.path.join(scratch, "delivered")
    for name in ("traffic_counts", "authorities", "regions", "weather_reports"):
        os.makedirs(os.path.join(folder, name))
        table = f"SELECT * FROM read_parquet('{source}/{name}.parquet')"
        if name == "weather_reports":
            lines = duckdb.sql(table).fetchall()
            with open(os.path.join(folder, name, "reports.txt"), "w", encoding="utf-8", newline="") as out:
                out.writelines(f"{line or ''}\n" for (line,) in lines)
        else:
            duckdb.execute(f"COPY ({table}) TO '{folder}/{name}/part.csv' (HEADER)")
    P.rebuild_warehouse(DeliveredFiles(spark, folder), os.path.join(scratch, "warehouse"))
    fact = read_table(spark, os.path.join(scratch, "warehouse", "fact"))
    assert_same_rows(fact, duck_views(source), J.BUILD_FACT_SQL, "fact from delivered files")


def test_csv_files_without_name_and_load_time_take_them_from_the_file(spark, scratch):
    os.makedirs(os.path.join(scratch, "traffic_counts"))
    source = os.path.join(table_folder("sf0.001"), "traffic_counts.parquet")
    path = os.path.join(scratch, "traffic_counts", "march.csv")
    duckdb.execute(f"COPY (SELECT * EXCLUDE (source_file, loaded_at) FROM read_parquet('{source}') LIMIT 9) TO '{path}' (HEADER)")
    rows = DeliveredFiles(spark, scratch).counts.collect()
    assert {r["source_file"] for r in rows} == {"march.csv"} and all(r["loaded_at"] for r in rows) and len(rows) == 9


def test_ingest_fails_when_files_spell_the_authority_column_differently(spark, scratch):
    counts = spark.read.parquet(os.path.join(table_folder("sf0.001"), "traffic_counts.parquet")).limit(20)
    path = os.path.join(scratch, "traffic_counts.parquet")
    counts.write.parquet(path)
    counts.withColumnRenamed("local_authoirty_ons_code", "local_authority_ons_code").write.mode("append").parquet(path)
    for job in (J.ingest_counts, J.build_dim_road, J.upsert_latest_counts):
        with pytest.raises(ValueError, match="disagree"):
            job(spark, scratch)


def test_small_dimensions_are_broadcast_without_automatic_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = P.build_warehouse(RawTables(spark, table_folder("sf0.001"))).fact
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    merges = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert merges and not any("road_category" in m or "direction_of_travel" in m for m in merges)


def _fit(x1, x2, y):
    cov = np.cov(np.stack([x1, x2, y]), bias=True)
    return two_regressor_fit(pd.Series({
        "n": len(y), "m1": x1.mean(), "m2": x2.mean(), "my": y.mean(), "v11": cov[0, 0], "v22": cov[1, 1],
        "v12": cov[0, 1], "c1y": cov[0, 2], "c2y": cov[1, 2],
    }))


def test_fit_with_regressors_of_very_different_spread():
    rng = np.random.default_rng(1)
    x1, x2 = rng.integers(0, 500, 10_000).astype(float), rng.integers(0, 90, 10_000).astype(float)
    # Made up: one impossible count.
    x1[7] = 2e9
    y = 30 + 0.2 * x2 + rng.normal(size=10_000)
    expected = np.linalg.lstsq(np.column_stack([np.ones(10_000), x1 / 1e9, x2]), y, rcond=None)[0] / [1, 1e9, 1]
    assert np.allclose(_fit(x1, x2, y), expected, rtol=1e-4, atol=1e-9)
    x2 = 2 * np.minimum(x1, 500)
    least = np.linalg.pinv(np.column_stack([np.ones(10_000), x2 / 2, x2])) @ y
    assert np.allclose(_fit(x2 / 2, x2, y), least, rtol=1e-5, atol=1e-8)


def test_column_names_stay_unique_next_to_values_that_look_numbered():
    names = [name for _, name in pivot_names(["Rain", "rain", "rain_2"])]
    assert len({n.lower() for n in names}) == 3


def test_csv_values_arrive_exactly(spark, scratch):
    names = ['a,b', 'say "hi"', "two\nlines", "two\r\nlines", "  spaces  ", "Ærø", "", None, '"', "\\", "tail\\"]
    rows = spark.createDataFrame([(i, n, f"LA{i}", "RG") for i, n in enumerate(names)], "local_authority_id long, "
                                 "local_authority_name string, local_authority_ons_code string, region_ons_code string")
    table = rows.toPandas()
    os.makedirs(os.path.join(scratch, "authorities"))
    with open(os.path.join(scratch, "authorities", "a.csv"), "w", encoding="utf-8", newline="") as out:
        out.write(",".join(table.columns) + "\n")
        for i, name, code, region in table.itertuples(index=False):
            quoted = "" if name is None else '"' + name.replace('"', '""') + '"'
            out.write(f"{i},{quoted},{code},{region}\n")
    found = DeliveredFiles(spark, scratch).authorities.orderBy("local_authority_id").collect()
    assert [r["local_authority_name"] for r in found] == names


@pytest.mark.parametrize("value, shared", [("A1", True), ('"A1\nnorth"', False), ('"A1\rnorth"', False)])
def test_many_tasks_read_a_large_csv_file_unless_values_hold_line_breaks(spark, scratch, value, shared):
    # Rows made up for the test.
    header = ",".join(RAW_COUNT_COLUMNS)
    row = ",".join(["7", "2010-05-04", "8", "LA1", value, *["x"] * (len(RAW_COUNT_COLUMNS) - 5)])
    path = os.path.join(scratch, "counts.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("\n".join([header, *[row] * 2000]) + "\n")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        counts = read_count_csv(spark, path)
        assert counts.where("count_point_id = 7 and all_motor_vehicles = 'x'").count() == 2000
        assert [r[0] for r in counts.select("road_name").distinct().collect()] == [value.strip('"')]
        assert (counts.rdd.getNumPartitions() > 1) == shared
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
