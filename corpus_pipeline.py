"""From raw documents to the shards of a training corpus.

Five stages follow each other, each on all that the one before it kept: toxic
documents go, one document of each group of near-duplicates stays, documents
that hold benchmark items go, sources are mixed to their target weights, and the
mix is put into shards of nearly equal size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstat.config import scratch_path
from roadstat.llm.common import read_table
from roadstat.llm.decontamination import without_leaks
from roadstat.llm.mixing import mixed_documents
from roadstat.llm.near_duplicates import keep_one_per_group
from roadstat.llm.sharding import assign_shards
from roadstat.llm.toxicity import without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the tagger, trained on the labelled ones, doesn't call toxic."""
    return without_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked."""
    return keep_one_per_group(docs, shingle_words=4, max_bits=4)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the shard that each belongs to."""
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared
    folder and read again by the next stage."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
