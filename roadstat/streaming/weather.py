"""Streaming job over arriving weather report lines.

The latest condition per authority is a streaming aggregation: Spark keeps
one state row per authority across micro-batches (checkpointed), and the
aggregate is ``min(struct(-time, condition is null, condition))``, which
picks the latest report time and, among lines at that time, the lowest
non-null condition.  A late line older than the kept one cannot win.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstat.operators import weather as WX
from roadstat.schemas import AUTHORITY
from roadstat.sources.store import write_table


def report_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1000) -> DataFrame:
    reader = spark.readStream.schema("value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _epoch_micros(ts: Column) -> Column:
    """Zone-free microseconds of a timestamp without time zone."""
    seconds = F.unix_date(ts.cast("date")).cast("bigint") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return seconds * 1_000_000


def latest_condition_stream(
    lines: DataFrame, dim_regions: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the latest reported condition of every known authority."""
    known = WX.known_reports(WX.parse_reports(lines), dim_regions)
    pick = F.min(
        F.struct(
            (-_epoch_micros(F.col("reported_at"))).alias("neg_time"),
            F.col("condition").isNull().alias("no_condition"),
            F.col("condition").alias("condition"),
            F.col("reported_at").alias("reported_at"),
        )
    ).alias("latest")
    latest = known.groupBy(AUTHORITY).agg(pick).select(
        AUTHORITY, F.col("latest.reported_at").alias("reported_at"), F.col("latest.condition").alias("condition")
    )

    def replace_table(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, path)

    writer = latest.writeStream.outputMode("complete").foreachBatch(replace_table).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
