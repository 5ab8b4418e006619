"""Warehouse rules on small tables built here, with known answers."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadstat.functions import weather_text as WT
from roadstat.operators import dimensions as D
from roadstat.operators.ingest import type_counts
from roadstat.plans.warehouse import build_warehouse, load_warehouse, rebuild_warehouse
from roadstat.schemas import RAW_COUNTS_SCHEMA
from roadstat.sources.raw import RawTables, read_count_csv
from tests.conftest import table_folder

LOADED = dt.datetime(2007, 1, 1, 12, 0, 0)


def count_row(code, date, hour, motor, pedal="0", direction="N", category="PA", road_type="Major", point=1, hgvs="0"):
    return (
        point, date, hour, code, "A1", category, road_type, direction,
        pedal, "0", motor, "0", "0", hgvs, motor, "file_1.csv", LOADED,
    )


def report_line(code, date, time, condition):
    # Made up for the test: report sentences in the delivered format.
    return f"Observation logged in district of {code} on {date} at {time} the post reported: {condition}"


def write_tables(spark, folder, counts, lines, authorities=None, regions=None):
    authorities = authorities or [(1, "Northtown", "A1", "R1"), (2, "Southtown", "A2", "R2"), (3, "Lost", "A3", "R9")]
    regions = regions or [(1, "North", "R1"), (2, "South", "R2")]
    spark.createDataFrame(counts, RAW_COUNTS_SCHEMA).write.mode("overwrite").parquet(f"{folder}/traffic_counts.parquet")
    spark.createDataFrame([(v,) for v in lines], "value string").write.mode("overwrite").parquet(
        f"{folder}/weather_reports.parquet"
    )
    spark.createDataFrame(
        authorities, "local_authority_id bigint, local_authority_name string, local_authority_ons_code string, region_ons_code string"
    ).write.mode("overwrite").parquet(f"{folder}/authorities.parquet")
    spark.createDataFrame(regions, "region_id bigint, region_name string, region_ons_code string").write.mode(
        "overwrite"
    ).parquet(f"{folder}/regions.parquet")
    return RawTables(spark, folder)


@pytest.fixture
def worked(spark, scratch):
    lines = [
        report_line("A1", "03/04/2006", "08:10", "Fine"),
        report_line("A1", "07/04/2006", "12:30", "Rain"),
        report_line("A2", "04/04/2006", "09:00", "Fog"),
        report_line("A2", "06/04/2006", "17:20", "Snow"),
    ]
    counts = [
        count_row("A1", "2006-04-05", "0", "10"),
        count_row("A1", "2006-04-05", "11", "20"),
        count_row("A2", "2006-04-07", "12", "40"),
        count_row("A2", "2006-04-04", "9", "80"),
        count_row("A3", "2006-04-05", "7", "1000"),
    ]
    return write_tables(spark, scratch, counts, lines)


def _report(df):
    return {r["region_name"]: {c: r[c] for c in df.columns[2:]} for r in df.collect()}


def test_hour_collapse_ties_midpoints_and_single_reports(spark, scratch):
    lines = [
        report_line("A1", "01/05/2010", "10:05", "Rain"),
        report_line("A1", "01/05/2010", "10:20", "Rain"),
        report_line("A1", "01/05/2010", "10:40", "Fine"),
        report_line("A1", "01/05/2010", "14:05", "Rain"),
        report_line("A1", "01/05/2010", "14:30", "Fine"),
        report_line("A2", "02/05/2010", "06:00", "Clear"),
    ]
    counts = [
        # 12:05 is the exact midpoint of 10:05 and 14:05: it takes the later report.
        count_row("A1", "2010-05-01", "12", "1"),
        count_row("A2", "2010-05-02", "6", "2"),
        count_row("A2", "2010-05-02", "7", "3"),
    ]
    raw = write_tables(spark, scratch, counts, lines)
    wh = build_warehouse(raw)
    conditions = {r.weather_id: r.condition for r in wh.dim_weather.collect()}
    assert conditions == {"20100501101": "Rain", "20100501141": "Fine", "20100502062": "Clear"}
    mid = [r for r in wh.dim_weather.collect() if r.weather_id == "20100501141"][0]
    assert mid.from_date == dt.datetime(2010, 5, 1, 12, 5)
    matched = {(r.sum_all_vehicles, r.weather_id) for r in wh.fact.collect()}
    # The 12:00 count is before the midpoint, so it keeps the earlier report;
    # a lone report matches only a count at its own instant.
    assert matched == {(1, "20100501101"), (2, "20100502062"), (3, None)}


def test_parsing_keeps_fields_apart(spark):
    # Made up for the test: a condition with anchor words, a missing clause, junk.
    lines = [
        report_line("LA0001", "03/04/2006", "08:10", "Ice on the road at dawn"),
        "Observation logged in district of LA0002 on 31/02/2013 at 24:15",
        "   ",
        "#### gauge offline ####",
        report_line("LA0003", "7/5/2013", "7:5", "Rain\r"),
    ]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    from roadstat.operators.weather import parse_reports

    rows = parse_reports(df).collect()
    assert tuple(rows[0])[:4] == ("LA0001", "03/04/2006", "08:10", "Ice on the road at dawn")
    assert rows[0].reported_at == dt.datetime(2006, 4, 3, 8, 10)
    assert rows[1].condition is None and rows[1].reported_at is None and rows[1].date_text == "31/02/2013"
    assert tuple(rows[2]) == (None, None, None, None, None)
    assert tuple(rows[3]) == (None, None, None, None, None)
    assert rows[4].condition == "Rain" and rows[4].reported_at is None
    checks = df.select(WT.is_blank(F.col("value")).alias("b")).collect()
    assert [r.b for r in checks] == [False, False, True, False, False]


def test_typing_rules_and_session_time_zone(spark):
    counts = [
        count_row("A1", "2020-03-29", "1", "5"),
        count_row("A1", "2020-03-29 00:00:00", "07", "5"),
        count_row("A1", "2020-03-29", " 7", "5"),
        count_row("A1", "2011-02-30", "7", "5"),
        count_row("A1", "31/12/2009", "7", "5"),
        count_row("A1", "2020-03-29", "24", "5"),
        count_row("A1", "2020-03-29", "8", "12.5"),
        count_row(None, "2020-03-29", "8", "n/a"),
    ]
    raw = spark.createDataFrame(counts, RAW_COUNTS_SCHEMA)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = type_counts(raw).collect()
        keys = D.dim_time(type_counts(raw)).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert rows[0].count_ts == dt.datetime(2020, 3, 29, 1, 0) and rows[0].reject_reason is None
    assert rows[1].hour == 7 and rows[2].hour == 7 and rows[1].count_date == dt.date(2020, 3, 29)
    assert [r.reject_reason for r in rows[3:6]] == ["bad_date", "bad_date", "bad_hour"]
    assert rows[6].cars_and_taxis is None and rows[6].reject_reason is None
    assert rows[7].reject_reason == "no_authority"
    assert {k.timestamp_id for k in keys} >= {202003291, 202003297}
    assert None in {k.timestamp_id for k in keys}


def test_sums_do_not_wrap_and_null_pedal_cycles_stay_null(spark, scratch):
    counts = [
        count_row("A1", "2010-05-01", "8", "2000000000", pedal=None, point=1),
        count_row("A1", "2010-05-01", "8", "2000000000", pedal="x", point=2),
    ]
    wh = build_warehouse(write_tables(spark, scratch, counts, []))
    row = wh.fact.collect()[0]
    assert row.sum_all_motor_vehicles == 4_000_000_000
    assert row.sum_pedal_cycles is None and row.sum_all_vehicles is None


def test_dimension_ids_ignore_partitioning(spark):
    counts = [count_row("A1", "2010-05-01", str(h), "1", direction=d, category=c, road_type=t)
              for h, d, c, t in [(7, "n", "PA", "Major"), (8, "N", "PA", "Minor"), (9, "E", "MB", "Minor"), (10, None, None, "Major")]]
    raw = spark.createDataFrame(counts, RAW_COUNTS_SCHEMA)
    one = type_counts(raw.coalesce(1))
    many = type_counts(raw.repartition(16))
    assert sorted(D.dim_road(one).collect(), key=repr) == sorted(D.dim_road(many).collect(), key=repr)
    road = {(r.road_category, r.road_type): r.road_id for r in D.dim_road(many).collect()}
    assert road == {(None, "Major"): 0, ("MB", "Minor"): 1, ("PA", "Major"): 2, ("PA", "Minor"): 3}
    dirs = {r.direction_of_travel: r.direction_id for r in D.dim_directions(many).collect()}
    assert dirs == {None: 1, "E": 2, "N": 3, "n": 4}


def test_repeated_lookup_rows_count_once_and_conflicts_fail(spark, scratch):
    authorities = [(1, "Northtown", "A1", "R1"), (1, "Northtown", "A1", "R1"), (2, "Southtown", "A2", "R2")]
    regions = [(1, "North", "R1"), (1, "North", "R1"), (2, "South", "R2")]
    raw = write_tables(spark, scratch, [count_row("A1", "2010-05-01", "8", "1")], [], authorities, regions)
    assert D.dim_regions(raw.authorities, raw.regions).count() == 2
    bad = write_tables(
        spark, os.path.join(scratch, "bad"), [count_row("A1", "2010-05-01", "8", "1")], [],
        [(1, "Northtown", "A1", "R1"), (1, "Other name", "A1", "R1")], regions,
    )
    with pytest.raises(D.LookupConflict):
        D.dim_regions(bad.authorities, bad.regions)


def test_rebuild_from_fewer_months_leaves_nothing_behind(spark, scratch):
    target = os.path.join(scratch, "warehouse")
    full = write_tables(spark, os.path.join(scratch, "full"), [
        count_row("A1", "2010-05-01", "8", "1"), count_row("A1", "2010-06-01", "8", "2")], [])
    rebuild_warehouse(full, target).collect()
    assert load_warehouse(spark, target).fact.count() == 2
    fewer = write_tables(spark, os.path.join(scratch, "fewer"), [count_row("A1", "2010-05-01", "8", "1")], [])
    counts = {r.table_name: r.row_count for r in rebuild_warehouse(fewer, target).collect()}
    assert counts["fact"] == 1
    assert [r.month_key for r in load_warehouse(spark, target).fact.collect()] == [201005]


def test_csv_binds_by_header_and_rejects_mixed_headers(spark, scratch):
    header = "count_point_id,count_date,hour,local_authority_ons_code,road_name,road_category,road_type,direction_of_travel,pedal_cycles,two_wheeled_motor_vehicles,cars_and_taxis,buses_and_coaches,lgvs,all_hgvs,all_motor_vehicles,source_file,loaded_at"
    row = "7,2010-05-01,8,A1,A1,PA,Major,N,1,2,3,4,5,6,20,f.csv,2011-01-01 00:00:00"
    good = os.path.join(scratch, "good.csv")
    with open(good, "w") as f:
        f.write(header + "\n" + row + "\n")
    df = read_count_csv(spark, good)
    typed = type_counts(df).collect()[0]
    assert typed.local_authority_ons_code == "A1" and typed.all_motor_vehicles == 20 and typed.reject_reason is None
    cols = header.split(",")
    swapped = os.path.join(scratch, "swapped.csv")
    with open(swapped, "w") as f:
        f.write(",".join([cols[1], cols[0]] + cols[2:]) + "\n" + ",".join(["2010-05-01", "7"] + row.split(",")[2:]) + "\n")
    with pytest.raises(Exception):
        read_count_csv(spark, [good, swapped]).collect()


def test_fact_ignores_input_layout_and_rebuild_repeats(spark, scratch):
    source = RawTables(spark, table_folder("odd"))
    spread = os.path.join(scratch, "spread")
    # The same rows, shuffled into sixteen files.
    for name in ("traffic_counts", "weather_reports", "authorities", "regions", "count_points"):
        source.table(name).repartition(16).write.mode("overwrite").parquet(f"{spread}/{name}.parquet")
    first = os.path.join(scratch, "first")
    rebuild_warehouse(source, first).collect()
    again = rebuild_warehouse(RawTables(spark, spread), os.path.join(scratch, "again")).collect()
    for table in ("fact", "dim_road", "dim_directions", "dim_weather", "dim_time", "dim_regions"):
        a = load_warehouse(spark, first).tables()[table]
        b = load_warehouse(spark, os.path.join(scratch, "again")).tables()[table]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, table
    assert {r.table_name for r in again} == {"fact", "dim_road", "dim_directions", "dim_weather", "dim_time", "dim_regions"}
