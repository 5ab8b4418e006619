"""License notices in documents, by diagonal voting.

Every run of three words of a text is hashed and joined to the places where
license wordings have the same run.  A match votes for its diagonal: the place
in the text where the wording would begin.  A diagonal with all of a wording's
votes is a word-for-word copy.  Votes of neighbouring diagonals are put
together, which bridges added and missing words, and a span counts when it has
enough of the wording.

All of it is joins and aggregations of built-in expressions; texts are never
shuffled, only the matches are.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.llm.common import read_table

RUN_WORDS = 3
# Diagonals this near to each other belong to one copy with added or missing words.
NEIGHBOUR_DIAGONALS = 2
# Share of a wording's runs that a changed copy keeps.
MIN_SHARE = 0.6
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that count only word for word.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
GPL = "gnu general public license"
CC_OPENING = (
    "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this "
    "{} public license public license to the extent this public license may be interpreted as a contract you are granted "
    "the licensed rights in consideration of your acceptance of these terms and conditions"
)
CC_BY, CC_BY_NC = "creative commons attribution 4 0 international", "creative commons attribution noncommercial 4 0 international"


def full_text(name: str) -> str:
    """The words of a whole license."""
    text = (files("roadstat.llm") / "licenses" / f"{name}.txt").read_text("utf-8")
    return re.sub(SEPARATORS, " ", text.lower()).strip()


# Wordings that count with changes too.  Words in third place must stand as they
# are, since they tell a license from others with nearly the same wording.
WORDINGS = (
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by", "this work is licensed under a creative commons attribution license"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "use of this source code is governed by a bsd style license", "a bsd style license"),
    ("bsd", "licensed under the bsd license", "under the bsd license"),
    ("bsd", "licensed under the bsd 2 clause license", "bsd 2 clause license"),
    ("bsd", "licensed under the bsd 3 clause license", "bsd 3 clause license"),
    ("cc-by-nc", f"this work is licensed under a {CC_BY_NC} license", "creative commons attribution noncommercial 4"),
    ("gpl", f"under the terms of the {GPL}", GPL),
    ("gpl", f"under the terms of version 2 of the {GPL}", GPL),
    ("gpl", f"licensed under the {GPL}", f"under the {GPL}"),
    ("mit", "under the terms of the mit license", "the mit license"),
    # Whole licenses; those of Creative Commons by the paragraph that opens them.
    ("apache-2", full_text("apache-2")),
    ("bsd", full_text("bsd-3")),
    ("cc-by", CC_OPENING.format(CC_BY), CC_BY),
    ("cc-by-nc", CC_OPENING.format(CC_BY_NC), CC_BY_NC),
    # The Lesser license names itself otherwise here.
    ("gpl", full_text("gpl-2"), "terms of this general public license"),
    # The Affero license has another heading here.
    ("gpl", full_text("gpl-3"), "13 use with"),
    ("mit", full_text("mit")),
)


def _runs(spark: SparkSession, phrases: Sequence[tuple[str, str]], wordings: Sequence[tuple[str, ...]]) -> DataFrame:
    """One row for each run of words of each wording, with its place."""
    rows = []
    for number, (exact, (label, wording, *fixed)) in enumerate([(True, p) for p in phrases] + [(False, w) for w in wordings]):
        words, kept = wording.split(), "".join(fixed).split()
        places = range(len(words) - RUN_WORDS + 1)
        start = next((k for k in range(len(words)) if words[k : k + len(kept)] == kept), 0)
        must = range(start, start + max(len(kept) - RUN_WORDS + 1, 0))
        rows += [(number, exact, label, len(places), len(must), k, k in must, *words[k : k + RUN_WORDS]) for k in places]
    frame = spark.createDataFrame(
        rows, "wording int, exact boolean, label string, runs int, musts int, place int, must boolean, t0 string, t1 string, t2 string"
    )
    return frame.withColumn("run", F.xxhash64("t0", "t1", "t2"))


def scan_licenses(docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES,
                  wordings: Sequence[tuple[str, ...]] = WORDINGS, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """``(id, n_words, n_base, first_word, last_word, base_labels, labels, score)``,
    one row per row of ``docs``.

    ``n_base`` counts the places of word-for-word phrases, ``first_word`` and
    ``last_word`` are the first and last place by word from 0, null without any.
    ``labels`` adds the wordings found with changes, and ``score`` is the largest
    share of a phrase or wording found.  Null texts count as empty: no words, no
    labels, score 0.  Repeated rows and ids each get the result of their text.
    """
    # Lower-casing letters outside A-Z as well cannot make a word of these wordings.
    lowered = F.lower(F.coalesce(docs[text_column], F.lit("")))
    rows = docs.select(docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("text_key"), lowered.alias("text"))
    split = rows.select("id", "text_key", F.split("text", SEPARATORS).alias("w"))
    # A separator at the start of the text leaves an empty word in front.
    lead = F.when(F.get("w", F.lit(0)) == "", 1).otherwise(0)
    following = [F.slice("w", k, F.greatest(F.size("w"), F.lit(1))) for k in range(1, RUN_WORDS + 1)]
    runs = split.select("id", "text_key", lead.alias("lead"), F.posexplode(F.arrays_zip(*[
        f.alias(f"w{k}") for k, f in enumerate(following)
    ]))).select("id", "text_key", (F.col("pos") - F.col("lead")).alias("at"), "col.*").toDF("id", "text_key", "at", "w0", "w1", "w2")
    known = F.broadcast(_runs(docs.sparkSession, phrases, wordings))
    same = (F.xxhash64("w0", "w1", "w2") == known["run"]) & (F.col("w0") == F.col("t0")) & (F.col("w1") == F.col("t1")) & (F.col("w2") == F.col("t2"))
    copy = ["id", "text_key", "wording", "exact", "label", "runs", "musts"]
    # Matched places are kept as bits, 64 places to a row.
    bit = F.expr("shiftleft(1L, place % 64)")
    votes = runs.join(known, same).groupBy(
        *copy, (F.col("at") - F.col("place")).alias("diagonal"), F.expr("place div 64").alias("part")
    ).agg(F.bit_or(bit).alias("places"), F.bit_or(F.when(F.col("must"), bit).otherwise(F.lit(0))).alias("must_places"))

    wording = Window.partitionBy("id", "text_key", "wording").orderBy("diagonal")
    reach = F.when(F.col("exact"), 0).otherwise(NEIGHBOUR_DIAGONALS)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(wording) > reach, F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(wording)).groupBy(
        *copy, "span", "part"
    ).agg(
        F.min("diagonal").alias("start"), F.bit_or("places").alias("places"), F.bit_or("must_places").alias("must_places")
    ).groupBy(*copy, "span").agg(
        F.min("start").alias("start"), (F.sum(F.bit_count("places")) / F.col("runs")).alias("share"),
        F.sum(F.bit_count("must_places")).alias("must_found"),
    ).where(F.when(F.col("exact"), F.col("share") == 1).otherwise(
        (F.col("share") >= MIN_SHARE) & (F.col("must_found") == F.col("musts"))
    ))
    base = lambda column: F.when(F.col("exact"), F.col(column))
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    found = spans.groupBy("id", "text_key").agg(
        F.count(base("start")).alias("n_base"), F.min(base("start")).cast("long").alias("first_word"),
        F.max(base("start")).cast("long").alias("last_word"), joined(base("label")).alias("base_labels"),
        joined("label").alias("labels"), F.max("share").alias("score"),
    ).withColumnsRenamed({"id": "_id", "text_key": "_text_key"})
    counted = rows.select("id", "text_key", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
    return counted.join(
        found, counted["id"].eqNullSafe(found["_id"]) & (counted["text_key"] == found["_text_key"]), "left"
    ).select(
        "id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices of every document, to keep texts by their terms."""
    return scan_licenses(read_table(spark, source_dir, "documents")).withColumnRenamed("id", "doc_id")
