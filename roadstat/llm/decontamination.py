"""Training documents that hold test items of a benchmark, whole or edited.

First the items' word n-grams are counted in all documents.  Of every few
neighbouring n-grams of an item the rarest becomes a seed, so each stretch of
each item has one, however often the item itself was copied.  Where a document
holds a seed, the words around it are aligned with the item (Smith-Waterman),
which bridges replaced, added and missing words.  Short items are looked for as
they are, word for word.

Documents are only scanned, never shuffled: what is sent to every task comes
from the benchmark alone, in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.common import SPACELESS, SPACELESS_LETTER, read_table

WORD = re.compile(r"\w+")
# Vowel signs and tone marks belong to the letter before them.
SIGNS = "\u0e31\u0e34-\u0e3a\u0e47-\u0e4e\u0eb1\u0eb4-\u0ebc\u0ec8-\u0ece\u102b-\u103e\u17b4-\u17d3\u3099\u309a"
WORD_OR_LETTER = re.compile(rf"[^\W{SPACELESS}]+|(?!\W)[{SPACELESS}][{SIGNS}]*")
SEED_WORDS = 3
# One seed is taken from every so many neighbouring n-grams.
SEED_EVERY = 3
# Edited copies of shorter items cannot be told from chance, so these count only
# word for word.  A letter of a script without spaces says about half as much as a word.
MIN_ITEM_WORDS = 8
# Items of fewer words, such as "yes" or "New York", don't cost a document its place in
# the training text: too many documents hold them by chance.
REMOVING_ITEM_WORDS = 3
# Share of an item's words that must align, less one for each edit.
MIN_SIMILARITY = 0.5
# Benchmark text that one scan of the documents looks for.
BLOCK_CHARS = 4_000_000
# Texts and alignments handled at a time.
TEXTS, ALIGNMENTS = 500, 4096


def split_words(text: str) -> list[str]:
    """Lower-cased words; each letter of a script without spaces is one."""
    text = text.lower()
    return (WORD if text.isascii() or not SPACELESS_LETTER.search(text) else WORD_OR_LETTER).findall(text)


def has_words(words: list[str], least: int) -> bool:
    """Whether there are so many words; letters of a script without spaces count half."""
    return sum(0.5 if SPACELESS_LETTER.match(w) else 1 for w in words[: 2 * least]) >= least


def is_short(words: list[str]) -> bool:
    return not has_words(words, MIN_ITEM_WORDS)


class Items:
    """Benchmark items as word numbers, with the codes of their n-grams.

    ``number`` gives the place of each long item in ``ids``; ``short`` holds the
    short items by their number of words.
    """

    def __init__(self, ids: list, texts: list[str]):
        split = [split_words(t) for t in texts]
        self.ids = [i for i, w in zip(ids, split) if w]
        split = [w for w in split if w]
        self.vocabulary = {w: n for n, w in enumerate(dict.fromkeys(w for item in split for w in item))}
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = {}
        self.number = []
        for k, item in enumerate(split):
            if is_short(item):
                same = self.short.setdefault(len(item), {})
                same.setdefault(tuple(self.vocabulary[w] for w in item), []).append(k)
            else:
                self.number.append(k)
        self.short_codes = {n: np.unique(self.sequence_codes(np.array(list(same)).ravel(), n)[::n]) for n, same in self.short.items()}
        words = [split[k] for k in self.number]
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.words = np.full((len(words), self.lengths.max(initial=1)), -3, np.int64)
        for k, item in enumerate(words):
            self.words[k, : len(item)] = [self.vocabulary[w] for w in item]
        grams = [self.codes(self.words[k, :n]) for k, n in enumerate(self.lengths)]
        self.gram_item = np.repeat(np.arange(len(words)), self.lengths - SEED_WORDS + 1)
        self.gram_place = np.concatenate([np.arange(len(g)) for g in grams] or [np.zeros(0, np.int64)])
        self.gram = np.concatenate(grams or [np.zeros(0, np.int64)])
        self.distinct = np.unique(self.gram)

    def codes(self, words: np.ndarray) -> np.ndarray:
        """One number for each n-gram, -1 where a word is in no item."""
        count = max(len(words) - SEED_WORDS + 1, 0)
        code, known = np.zeros(count, np.int64), np.ones(count, bool)
        for k in range(SEED_WORDS):
            part = words[k : k + count]
            code, known = code * len(self.vocabulary) + part, known & (part >= 0)
        return np.where(known, code, -1)

    @staticmethod
    def sequence_codes(words: np.ndarray, length: int) -> np.ndarray:
        """A hash of every ``length`` words that follow each other."""
        count = max(len(words) - length + 1, 0)
        code = np.zeros(count, np.uint64)
        for k in range(length):
            code = (code + words[k : k + count].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(32)
        return code

    def find_short(self, words: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """``(text, item, last word)`` of the first place of each short item in each text."""
        for length, codes in self.short_codes.items():
            code = self.sequence_codes(words, length)
            place = np.flatnonzero((codes[np.minimum(np.searchsorted(codes, code), len(codes) - 1)] == code) & (words[: len(code)] >= 0))
            text = np.searchsorted(starts, place, side="right") - 1
            # The first place of each sequence in each text.
            first = np.unique(np.stack([text.astype(np.uint64), code[place]], axis=1), axis=0, return_index=True)[1] if len(place) else []
            for k in first:
                for item in self.short[length].get(tuple(words[place[k] : place[k] + length].tolist()), ()):
                    yield int(text[k]), item, int(place[k] + length - 1 - starts[text[k]])

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Word numbers of all texts, -1 for other words and after each text,
        and where each text starts (one more start than texts)."""
        number, parts = self.vocabulary.get, []
        for text in texts:
            found = split_words(text or "")
            parts.append(np.fromiter((number(w, -1) for w in found), np.int64, len(found)))
            parts.append(np.array([-1]))
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)).reshape(-1, 2).sum(1)
        return np.concatenate(parts), np.concatenate(([0], np.cumsum(lengths)))

    def choose_seeds(self, counts: np.ndarray) -> None:
        """Keep the rarest of every ``SEED_EVERY`` neighbouring n-grams of each
        item; ``counts`` belong to ``distinct``."""
        often = counts[np.searchsorted(self.distinct, self.gram)]
        group = self.gram_item * (self.words.shape[1] + 1) + self.gram_place // SEED_EVERY
        order = np.lexsort((self.gram_place, often, group))
        first = order[np.concatenate(([True], np.diff(group[order]) > 0))] if len(order) else order
        first = first[np.argsort(self.gram[first], kind="stable")]
        self.seed, self.seed_item, self.seed_place = self.gram[first], self.gram_item[first], self.gram_place[first]


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of each row of ``items`` with the same row of
    ``passages``, and the column of the passage where it ends.  A matching word
    counts 1, a replaced, added or missing one -1."""
    column = np.arange(passages.shape[1], dtype=np.int32)
    row = np.zeros(passages.shape, np.int32)
    best, end = np.zeros(len(items), np.int32), np.zeros(len(items), np.int64)
    for k in range(items.shape[1]):
        diagonal = np.zeros_like(row)
        diagonal[:, 1:] = row[:, :-1]
        row = np.maximum(np.maximum(diagonal + np.where(passages == items[:, k : k + 1], 1, -1), row - 1), 0)
        row = np.maximum.accumulate(row + column, axis=1) - column
        top = row.argmax(1)
        high = row[np.arange(len(row)), top]
        end = np.where(high > best, top, end)
        best = np.maximum(best, high)
    return best, end


def _leaks(items: Items, texts: list[str | None], min_similarity: float) -> list[list[dict]]:
    """For each text the items found in it, each with its best place."""
    found: list[dict] = [{} for _ in texts]
    words, starts = items.read(texts)
    codes = items.codes(words)
    low, high = np.searchsorted(items.seed, codes), np.searchsorted(items.seed, codes, side="right")
    hit = np.flatnonzero((codes >= 0) & (high > low))
    times = (high - low)[hit]
    place = np.repeat(hit, times)
    seed = np.repeat(low[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    item = items.seed_item[seed]
    slack = np.maximum(4, items.lengths // 4)
    # Places where the item would start are taken together in steps of the slack.
    step = (place - items.seed_place[seed]) // slack[item]
    text = np.searchsorted(starts, place, side="right") - 1
    places = np.unique(np.stack([text, item, step], axis=1), axis=0) if len(item) else np.zeros((0, 3), np.int64)
    for at in range(0, len(places), ALIGNMENTS):
        text, item, step = places[at : at + ALIGNMENTS].T
        begin = (step - 1) * slack[item]
        width = int((items.lengths[item] + 3 * slack[item]).max())
        index = begin[:, None] + np.arange(width)
        inside = (index >= starts[text][:, None]) & (index < starts[text + 1][:, None])
        passage = np.where(inside, words[np.clip(index, 0, len(words) - 1)], -2)
        best, end = align(items.words[item][:, : items.lengths[item].max()], passage)
        similarity = best / items.lengths[item]
        for k in np.flatnonzero(similarity >= min_similarity):
            number = items.number[item[k]]
            leak = {"item_id": items.ids[number], "similarity": float(similarity[k]),
                    "last_word": int(begin[k] + end[k] - starts[text[k]])}
            known = found[text[k]].get(number)
            if known is None or leak["similarity"] > known["similarity"]:
                found[text[k]][number] = leak
    for k, number, last in items.find_short(words, starts):
        found[k][number] = {"item_id": items.ids[number], "similarity": 1.0, "last_word": last}
    return [[x[k] for k in sorted(x)] for x in found]


def _seeded_items(docs: DataFrame, ids: list, texts: list[str]) -> Items:
    """Items whose seeds are chosen by n-gram counts over all texts of ``docs``."""
    items = Items(ids, texts)
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        total = np.zeros(len(own.distinct), np.int64)
        for batch in batches:
            for start in range(0, len(batch), TEXTS):
                codes = own.codes(own.read(batch.column(0).slice(start, TEXTS).to_pylist())[0])
                codes = codes[codes >= 0]
                at = np.searchsorted(own.distinct, codes)
                at = at[own.distinct[np.minimum(at, len(total) - 1)] == codes] if len(total) else at[:0]
                total += np.bincount(at, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "uses"])

    counts = np.zeros(len(items.distinct), np.int64)
    # One row for each n-gram of the block at most.
    for row in docs.select("text").mapInArrow(counted, "gram long, uses long").groupBy("gram").agg(
        F.sum("uses").alias("uses")
    ).collect():
        counts[row["gram"]] = row["uses"]
    items.choose_seeds(counts)
    return items


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text", min_similarity: float = MIN_SIMILARITY,
               least_words: int = 1) -> DataFrame:
    """``docs`` with ``leaks``: item, similarity and last word of the best place
    for every benchmark item that the whole text holds, ordered as the items.

    Null and empty texts hold none.  Items of fewer than ``least_words`` words are passed
    over; those of fewer than ``MIN_ITEM_WORDS`` words, even of one, are found
    word for word only.  Repeated items are reported each.
    Repeated documents stay repeated; a column named ``leaks`` is replaced.
    Without items, or without documents, no leaks are found.
    """
    kept = [c for c in docs.columns if c != "leaks"]
    rows, at = docs.select(*[docs[c] for c in kept]), kept.index(text_column)
    items = benchmark.select(benchmark[item_column].alias("item_id"), benchmark[item_text_column].alias("text")).where(
        F.col("text").isNotNull()
    )
    kind = items.schema["item_id"].dataType.simpleString()
    leak = f"array<struct<item_id:{kind},similarity:double,last_word:long>>"
    found = rows.withColumn("leaks", F.array().cast(leak))
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        part = [r for r in part if has_words(split_words(r["text"]), least_words)]
        part.sort(key=lambda r: (r["item_id"] is None, r["item_id"], r["text"]))
        seeded = _seeded_items(docs.select(docs[text_column].alias("text")), [r[0] for r in part], [r[1] for r in part])
        if seeded.ids:
            found = _scan(found, seeded, at, min_similarity)
    return found


def _scan(docs: DataFrame, items: Items, at: int, min_similarity: float) -> DataFrame:
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), TEXTS):
                batch = whole.slice(start, TEXTS)
                before = batch.column(batch.num_columns - 1)
                new = _leaks(shared.value, batch.column(at).to_pylist(), min_similarity)
                both = [a + b for a, b in zip(before.to_pylist(), new)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.array(both, before.type)], batch.schema.names
                )

    return docs.mapInArrow(scanned, schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY,
                  least_words: int = REMOVING_ITEM_WORDS) -> DataFrame:
    """The documents that hold no benchmark item of ``least_words`` words or more, with
    their own columns."""
    found = find_leaks(docs, benchmark, min_similarity=min_similarity, least_words=least_words)
    return found.where(F.size("leaks") == 0).select(*[F.col(f"`{c}`") for c in docs.columns])


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, so that the
    documents can be kept out of training."""
    docs, benchmark = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    found = find_leaks(docs.select("doc_id", "text"), benchmark)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select(
        "doc_id", "leak.item_id", "leak.similarity", "leak.last_word"
    )
