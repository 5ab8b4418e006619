"""Counts with their weather, kept right while both arrive.

Counts and weather reports come as one stream, so each batch may hold either or both.
A batch stores its own rows beside those of earlier batches.  Then it matches anew the
months in which counts arrived or weather periods moved: a late report changes the
bounds of the periods on both sides of it, and the counts there follow.  Nothing is
ever too late, and the order of arrival doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstat.operators import weather as WX
from roadstat.operators.current import latest_counts
from roadstat.operators.ingest import accepted, type_counts
from roadstat.plans.incremental import changed_months, in_months, months_of, with_month
from roadstat.schemas import AUTHORITY
from roadstat.sources.store import TableChanges, overwrite_partitions, read_table, table_exists
from roadstat.streaming.counts import BATCH, STREAM, _start, _stream_id

MATCH_COLUMNS = ["count_point_id", "count_ts", "direction_of_travel", "region_auth_id", "all_motor_vehicles", "weather_id", "condition"]
MATCHES, PERIODS = "matches", "periods"


def match_stream(
    counts: DataFrame, lines: DataFrame, dim_regions: DataFrame, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``matches`` and ``periods`` under ``folder`` right for all that has arrived.

    ``counts`` is a stream of raw count rows, ``lines`` one of report text.  A batch is read
    from its files for each step: whole rows kept in memory are many times as large."""
    both = counts.select(F.struct("*").alias("count")).unionByName(lines.select(F.col("value").alias("line")), allowMissingColumns=True)
    authorities = dim_regions.select(AUTHORITY, "region_auth_id")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        own = {STREAM: F.lit(_stream_id(spark, checkpoint)), BATCH: F.lit(batch_id)}
        rows = with_month(latest_counts(accepted(type_counts(batch.where("count is not null").select("count.*")))))
        reports = WX.known_reports(WX.parse_reports(batch.where("line is not null").select(F.col("line").alias("value"))), dim_regions)
        months = months_of(rows)
        overwrite_partitions(rows.withColumns(own), f"{folder}/_counts", ["month_key", STREAM, BATCH], spread=["count_point_id", "count_date"])
        overwrite_partitions(reports.withColumns(own), f"{folder}/_reports", [STREAM, BATCH], spread=["region_auth_id", "reported_at"])
        with TableChanges(spark, folder) as tables:
            known = read_table(spark, f"{folder}/_reports") if table_exists(spark, f"{folder}/_reports") else reports
            periods = WX.dim_weather(known).checkpoint(eager=True)
            old = tables.read(PERIODS) if tables.has(PERIODS) else periods.limit(0)
            months = list({*months, *changed_months(old, periods)})
            if not months and tables.has(MATCHES):
                return
            tables.write(PERIODS, periods)
            stored = read_table(spark, f"{folder}/_counts") if table_exists(spark, f"{folder}/_counts") else rows
            current = latest_counts(in_months(stored, months)).join(authorities, AUTHORITY)
            matched = with_month(WX.attach_weather(current, periods)).select(*MATCH_COLUMNS, "month_key")
            tables.replace_partitions(MATCHES, matched, months, "month_key", ["region_auth_id", "count_ts"])

    return _start(both.writeStream.foreachBatch(merge_batch), checkpoint, available_now)


def read_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every current count of a known authority with its weather so far."""
    return read_table(spark, f"{folder}/{MATCHES}").select(*MATCH_COLUMNS)
