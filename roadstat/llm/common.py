"""Reading tables and small helpers shared by the text operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.config import shared_dir

# Scripts written without spaces: Thai, Lao, Burmese, Khmer, kana, Chinese characters.
SPACELESS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
SPACELESS_LETTER = re.compile(f"[{SPACELESS}]")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there,
    so that later steps neither repeat its work nor depend on one executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def within_size(chosen: DataFrame, key: str, limit: int) -> DataFrame:
    """Rows of each ``key``, shortest texts (``chars``) first, until these have
    ``limit`` characters together; always at least one row."""
    before = Window.partitionBy(key).orderBy("chars", "id").rowsBetween(Window.unboundedPreceding, -1)
    return chosen.withColumn("before", F.coalesce(F.sum("chars").over(before), F.lit(0))).where(F.col("before") < limit).drop("before")


def crc32_of_id(column: str = "doc_id") -> Column:
    """CRC-32 of an id written as decimal text; splits rows into stable folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))


def fold_is(column: str, folds: int, fold: int) -> Column:
    """Whether an id falls in one of ``folds`` stable folds; null ids never do."""
    return F.coalesce(F.pmod(crc32_of_id(column), F.lit(folds)) == fold, F.lit(False))
