"""The language of a text, by a string kernel.

Two texts are alike when they share many short byte sequences; how often each
occurs does not matter, and lengths of 1 to 4 bytes count together.  A sample of
labelled texts gives landmarks (Nyström), which turn the kernel into a few
numbers for each text, and kernel ridge regression learns one language against
the rest.  Landmarks and regression fold into one matrix with a column for each
language, so a batch of texts is scored by a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.llm.common import fold_is, read_table, within_size

UNDETERMINED = "und"
LONGEST_SEQUENCE = 4
# Byte sequences are told apart by a hash of so many bits.
HASH_BITS = 15
# Bounds of the labelled sample, for each language: texts, and characters for each
# of them on average, longer texts being taken last; and landmarks in all.
SAMPLE_TEXTS = 400
SAMPLE_TEXT_CHARS = 20_000
LANDMARKS = 300
RIDGE = 1e-3
# Texts in one matrix product.
BATCH_TEXTS = 256


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def sequences_present(texts: list[str]) -> np.ndarray:
    """One row for each text: which byte sequences its whole lower-cased text
    holds, scaled to length 1."""
    present = np.zeros((len(texts), 1 << HASH_BITS), np.float32)
    for row, text in zip(present, texts):
        data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        code = np.zeros(len(data) + 1, np.uint32)
        for length in range(1, LONGEST_SEQUENCE + 1):
            code = code[:-1] * np.uint32(257) + data[length - 1 :] + np.uint32(1)
            if not len(code):
                break
            row[(code * np.uint32(2654435761)) >> np.uint32(32 - HASH_BITS)] = 1
    return present / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its share of all languages' scores."""
        known = [k for k, t in enumerate(texts) if has_letter(t)] if self.languages else []
        found, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if known:
            outputs = np.clip(sequences_present([texts[k] for k in known]) @ self.weights, 1e-6, None)
            best = outputs.argmax(1)
            score[known] = outputs.max(1) / outputs.sum(1)
            for k, language in zip(known, best):
                found[k] = self.languages[language]
        return found, score


def train_languages(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression on Nyström features."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << HASH_BITS, 0), np.float32))
    present = sequences_present(texts)
    # Texts come in languages' turn, so evenly spread landmarks cover all of them.
    chosen = np.unique(np.linspace(0, len(texts) - 1, min(LANDMARKS, len(texts))).astype(int))
    landmarks = present[chosen]
    value, vector = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    kept = value > 1e-6 * value.max()
    root = vector[:, kept] / np.sqrt(value[kept])
    features = (present @ landmarks.T).astype(float) @ root
    target = (np.array(labels)[:, None] == np.array(languages)).astype(float)
    # Each language weighs the same, however many texts it has.
    weight = (1 / target.sum(0))[target.argmax(1)][:, None]
    gram = features.T @ (weight * features) + RIDGE * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (weight * target))
    return LanguageModel(languages, (landmarks.T @ (root @ solved)).astype(np.float32))


def learn_languages(docs: DataFrame, usable: Column | None = None, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang") -> LanguageModel:
    """Train on at most ``SAMPLE_TEXTS`` texts of each language, those with the
    smallest id hashes among texts of up to ``SAMPLE_TEXT_CHARS`` characters.
    Where these are too few, longer texts follow, shortest first, until the
    language has as many characters as it may have in all.

    ``usable`` restricts the documents.  Rows without id, language or text are
    passed over; with nothing left, every text is undetermined.
    """
    rows = docs.where(usable) if usable is not None else docs
    texts = rows.select(
        F.col(id_column).alias("id"), F.col(language_column).alias("language"), F.col(text_column).alias("text")
    ).withColumn("chars", F.length("text")).where("chars > 0")
    ids = texts.select("id", "language", "chars").where("id is not null and language is not null").distinct().withColumn("hash", F.xxhash64("id")).withColumn(
        "part", F.pmod("hash", F.lit(64))
    )
    # The first of each part, then the first of these: one language may hold most rows.
    for part in (["language", "part"], ["language"]):
        order = Window.partitionBy(*part).orderBy(F.greatest("chars", F.lit(SAMPLE_TEXT_CHARS)), "hash", "id", "chars")
        ids = ids.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= SAMPLE_TEXTS)
    chosen = within_size(ids.select("id", "language", "chars"), "language", SAMPLE_TEXTS * SAMPLE_TEXT_CHARS)
    sample = texts.join(F.broadcast(chosen), ["id", "language", "chars"]).distinct().collect()
    sample = sorted((r for r in sample if has_letter(r["text"])), key=lambda r: (r["language"], r["id"], r["text"]))
    return train_languages([r["text"] for r in sample], [r["language"] for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score`` (0 to 1).

    Null texts and texts without a letter are ``und`` with score 0.  Rows are
    scored one by one; columns named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    rows, at = docs.select(*[docs[c] for c in kept]), kept.index(text_column)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                found, score = shared.value.predict(batch.column(at).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(found, pa.string()), pa.array(score)], [*kept, "lang_pred", "lang_score"]
                )

    return rows.mapInArrow(scored, f"{schema}, lang_pred string, lang_score double")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone.  A quarter
    of the ids is held out of training, to measure accuracy on."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold_is("doc_id", 4, 2)
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs, usable=~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
