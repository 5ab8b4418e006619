"""Toxic documents and the words that make them so, by a linear-chain CRF.

Every word of a text is tagged clean or toxic.  A word's score adds the learned
weights of its spelling features, neighbouring tags are coupled, and the
forward-backward pass gives each word's chance of being toxic given its whole
text.  These chances add up to a document score, calibrated on labelled
documents, and words that are more likely toxic than not are reported by offset.

Labels exist for documents only, so words are labelled first: in a toxic
document, a word is toxic if one of its features is far more frequent in toxic
documents than in clean ones.  Frequencies count distinct pairs of a word and
the word before it, so many copies of one document weigh no more than one.

In scripts written without spaces each letter is a word, spelt with the letters
that follow it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.common import SPACELESS, SPACELESS_LETTER, fold_is, read_table, stored, within_size

WORD = re.compile(r"[^\W\d_]+")
# A word, or a letter of a script without spaces with up to three more behind it.
WORD_OR_LETTER = re.compile(rf"[^\W\d_{SPACELESS}]+|(?=([{SPACELESS}]{{1,4}}))[{SPACELESS}]")
THRESHOLD = 0.7

# Bounds of the labelled sample that the tagger learns from: documents, and
# characters for each of them on average.  Longer texts are taken last.
SAMPLE_DOCUMENTS_PER_LABEL = 2_000
SAMPLE_TEXT_CHARS = 20_000

# When a feature marks words as toxic: distinct uses, and how many times more frequent.
MIN_USES = 10
MIN_RATIO = 20.0
TRAINING_STEPS = 60
CACHED_WORDS = 1_000_000
# Words whose chances are worked out together in training, which bounds the memory it takes.
BLOCK_WORDS = 200_000


# Spelling features: the whole word (0) and its beginnings of so many letters; two
# letters say enough in scripts without spaces only.
FEATURE_LENGTHS = (0, 2, 3, 4, 5, 6, 7, 8)


def split_words(text: str) -> list[str]:
    if text.isascii() or not SPACELESS_LETTER.search(text):
        return WORD.findall(text)
    return [m.group(1) or m.group() for m in WORD_OR_LETTER.finditer(text)]


def word_places(text: str) -> list[tuple[int, int]]:
    """Start and end of each word that ``split_words`` gives."""
    pattern = WORD if text.isascii() or not SPACELESS_LETTER.search(text) else WORD_OR_LETTER
    return [m.span() for m in pattern.finditer(text)]


def word_feature(word: str, length: int) -> str | None:
    """A feature of a lower-cased word; None if the word is too short for it."""
    if not length:
        return f"{word}$"
    if length == 2 and not SPACELESS_LETTER.match(word):
        return None
    return word[:length] if len(word) >= length else None


@dataclass
class Tagger:
    """Learned weights: of word features, of the four tag transitions
    (clean-clean, clean-toxic, toxic-clean, toxic-toxic), and of the document
    score.  Without weights every document gets ``share``."""

    words: dict[str, float]
    moves: np.ndarray
    document: np.ndarray | None
    share: float


class _WordScores(dict):
    """Scores by word, computed when first asked for."""

    def __init__(self, weights: dict[str, float], bias: float):
        super().__init__()
        self.weights, self.bias = weights, bias

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        get, lowered = self.weights.get, word.lower()
        score = self[word] = self.bias + sum(get(word_feature(lowered, n), 0.0) for n in FEATURE_LENGTHS)
        return score


def tag_chances(scores: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each word to be toxic, and summed chances of the four moves.

    ``scores`` holds the texts one after another, ``lengths`` their words.  All
    texts advance together, one word at a step; a text is carried as the odds
    of toxic against clean, forwards and backwards.
    """
    if not len(scores):
        return np.zeros(0), np.zeros(4)
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(lengths.max()), side="right")
    m00, m01, m10, m11 = np.exp(moves)
    own = np.exp(np.clip(scores, -30, 30))
    ahead, behind = np.empty_like(own), np.ones_like(own)
    odds = own[first[: active[0]]]
    ahead[first[: active[0]]] = odds
    for step in range(1, len(active)):
        at, odds = first[: active[step]] + step, odds[: active[step]]
        odds = own[at] * (m01 + m11 * odds) / (m00 + m10 * odds)
        ahead[at] = odds
    for step in range(len(active) - 2, -1, -1):
        at = first[: active[step + 1]] + step
        later = own[at + 1] * behind[at + 1]
        behind[at] = (m10 + m11 * later) / (m00 + m01 * later)
    both = ahead * behind
    inner = np.ones(len(own), bool)
    inner[np.cumsum(lengths)[lengths > 0] - 1] = False
    here = np.flatnonzero(inner)
    later = own[here + 1] * behind[here + 1]
    parts = np.stack([np.full(len(here), m00), m01 * later, m10 * ahead[here], m11 * ahead[here] * later])
    return both / (1 + both), (parts / parts.sum(0)).sum(1) if len(here) else np.zeros(4)


def _text_blocks(lengths: np.ndarray) -> list[tuple[slice, slice]]:
    """Texts in runs of about ``BLOCK_WORDS`` words: which texts, and which words."""
    ends = np.cumsum(lengths)
    first = np.flatnonzero(np.diff((ends - lengths) // BLOCK_WORDS, prepend=-1))
    return [(slice(a, b), slice(ends[a] - lengths[a], ends[b - 1])) for a, b in zip(first, [*first[1:], len(lengths)])]


def _document_features(chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    text = np.repeat(np.arange(len(lengths)), lengths)
    expected = np.bincount(text, chances, len(lengths))
    highest = np.zeros(len(lengths))
    np.maximum.at(highest, text, chances)
    return np.stack([
        np.ones(len(lengths)), np.log1p(expected), np.log(1e-4 + expected / np.maximum(lengths, 1)) + 9,
        np.log1p(lengths), highest,
    ], axis=1)


def _fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weighted logistic regression with a small ridge, by Newton steps."""
    beta, ridge = np.zeros(x.shape[1]), 1e-3 * np.eye(x.shape[1]) * weight.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weight * (y - p)) - ridge @ beta)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def train_tagger(texts: list[str], toxic: list[int], share: float) -> Tagger:
    """Learn from whole texts and their labels; ``share`` is the share of toxic
    documents among all labelled ones."""
    # Texts of like length advance together, so the longest come first.
    known = dict(sorted(zip(texts, toxic), key=lambda known: -len(known[0])))
    labels = np.fromiter(known.values(), np.int64, len(known))
    if not len(labels) or labels.min() == labels.max():
        return Tagger({}, np.zeros(4), None, share)
    # Words are kept as numbers: the sample's words take far less room than its texts would as lists.
    vocabulary: dict[str, int] = {}
    parts = []
    for text in known:
        found = split_words(text.lower())
        parts.append(np.fromiter((vocabulary.setdefault(w, len(vocabulary)) for w in found), np.int32, len(found)))
    lengths, ids = np.fromiter(map(len, parts), np.int64, len(parts)), np.concatenate(parts)
    toxic_text = np.repeat(labels, lengths) == 1
    pair = np.concatenate(([0], ids[:-1].astype(np.int64))) * len(vocabulary) + ids
    clean, bad = (
        np.bincount(np.unique(pair[toxic_text == label]) % len(vocabulary), minlength=len(vocabulary)) for label in (False, True)
    )
    del pair
    # In proportion to all word uses, with one clean use added for features clean texts lack.
    scale = (clean.sum() + 1) / (bad.sum() + 1)
    features: list[str] = []
    rows, columns = [], []
    marked = np.zeros(len(vocabulary), bool)
    for length in FEATURE_LENGTHS:
        own: dict[str, int] = {}
        number = np.fromiter(
            (own.setdefault(f, len(own)) if (f := word_feature(w, length)) else -1 for w in vocabulary), np.int64, len(vocabulary)
        )
        words = np.flatnonzero(number >= 0)
        clean_uses, bad_uses = (np.bincount(number[words], uses[words], len(own)) for uses in (clean, bad))
        marked[words] |= ((bad_uses >= MIN_USES) & (bad_uses * scale >= MIN_RATIO * (clean_uses + 1)))[number[words]]
        kept = clean_uses + bad_uses >= MIN_USES
        column = len(features) + np.cumsum(kept) - 1
        features += [f for f, k in own.items() if kept[k]]
        words = words[kept[number[words]]]
        rows.append(words)
        columns.append(column[number[words]])
    row, column = np.concatenate(rows), np.concatenate(columns)
    target = (marked[ids] & toxic_text).astype(float)
    seen = np.bincount(ids, target, len(vocabulary))
    inner = np.ones(len(ids), bool)
    inner[np.cumsum(lengths)[lengths > 0] - 1] = False
    here = np.flatnonzero(inner)
    moved = np.bincount((2 * target[here] + target[here + 1]).astype(int), minlength=4)
    del target, inner, here, toxic_text
    blocks = _text_blocks(lengths)

    # The last three moves and the bias follow the feature weights in one vector; Adam climbs the likelihood.
    size = len(features)
    theta = np.zeros(size + 4)
    theta[-1] = -4.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, TRAINING_STEPS + 1):
        by_word = theta[-1] + np.bincount(row, theta[column], len(vocabulary))
        moves = np.concatenate(([0.0], theta[size : size + 3]))
        excess, expected = seen.copy(), np.zeros(4)
        for some, own in blocks:
            chances, between = tag_chances(by_word[ids[own]], lengths[some], moves)
            excess -= np.bincount(ids[own], chances, len(vocabulary))
            expected += between
        slope = np.concatenate([np.bincount(column, excess[row], size), (moved - expected)[1:], [excess.sum()]]) - 0.1 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    by_word = theta[-1] + np.bincount(row, theta[column], len(vocabulary))
    moves = np.concatenate(([0.0], theta[size : size + 3]))
    chances = np.concatenate([tag_chances(by_word[ids[own]], lengths[some], moves)[0] for some, own in blocks])
    weight = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean()))
    document = _fit_logistic(_document_features(chances, lengths), labels, weight)
    weights = {f: float(w) for f, w in zip(features, theta) if abs(w) > 1e-3}
    return Tagger(weights | {"": float(theta[-1])}, moves, document, share)


def learn_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic",
                   per_label: int = SAMPLE_DOCUMENTS_PER_LABEL) -> Tagger:
    """Train on at most ``per_label`` labelled documents of each kind, those
    with the smallest id hashes among texts of up to ``SAMPLE_TEXT_CHARS``
    characters.  Where these are too few, longer texts follow, shortest first,
    until the sample has as many characters as it may have in all.

    ``usable`` restricts the labelled ids.  Null labels, ids without a document
    and empty texts are passed over; an id labelled both ways counts as toxic.
    """
    known = labels.select(labels[id_column].alias("id"), labels[label_column].cast("int").alias("toxic"), *(
        [usable.alias("usable")] if usable is not None else [F.lit(True).alias("usable")]
    )).where("usable and id is not null and toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).withColumn("chars", F.length("text")).where("chars > 0")
    sized = stored(texts.select("id", "chars").join(known, "id").distinct())
    order = [F.greatest("chars", F.lit(SAMPLE_TEXT_CHARS)), F.xxhash64("id"), "id", "chars"]
    clean, toxic = (sized.where(F.col("toxic") == y).orderBy(*order).limit(per_label) for y in (0, 1))
    chosen = within_size(clean.unionByName(toxic), "toxic", per_label * SAMPLE_TEXT_CHARS)
    rows = texts.join(F.broadcast(chosen), ["id", "chars"]).select("id", "text", "toxic").distinct().collect()
    rows.sort(key=lambda r: (r["id"], r["text"]))
    return train_tagger([r["text"] for r in rows], [r["toxic"] for r in rows], share)


def score_toxicity(docs: DataFrame, tagger: Tagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_spans``: start and end of
    each offending word in characters of the text.

    Null and empty texts have no words, so they get the score of a clean text
    without words and no spans.  Rows are scored one by one: repeated rows stay
    repeated, and columns named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("toxicity", "toxic_spans")]
    rows = docs.select(*[docs[c] for c in kept])
    at = kept.index(text_column)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = _WordScores(model.words, model.words.get("", 0.0))
        for whole in batches:
            # Few texts at a time keep the word lists of long ones out of memory.
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                texts = [t or "" for t in batch.column(at).to_pylist()]
                lengths, scores = np.zeros(len(texts), np.int64), []
                for k, text in enumerate(texts):
                    found = split_words(text)
                    lengths[k] = len(found)
                    scores.append(np.fromiter(map(known.__getitem__, found), float, len(found)))
                spans: list[list[dict]] = [[] for _ in texts]
                if model.document is None:
                    score = np.full(len(texts), model.share)
                else:
                    chances, _ = tag_chances(np.concatenate(scores), lengths, model.moves)
                    score = 1 / (1 + np.exp(-np.clip(_document_features(chances, lengths) @ model.document, -30, 30)))
                    ends = np.cumsum(lengths)
                    likely = np.flatnonzero(chances > 0.5)
                    for k in np.unique(np.searchsorted(ends, likely, side="right")):
                        places = word_places(texts[k])
                        own = likely[(likely >= ends[k] - lengths[k]) & (likely < ends[k])] - (ends[k] - lengths[k])
                        spans[k] = [{"start": places[w][0], "end": places[w][1]} for w in own]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(score), pa.array(spans, span)], [*kept, "toxicity", "toxic_spans"]
                )

    return rows.mapInArrow(scored, f"{schema}, toxicity double, toxic_spans array<struct<start:int,end:int>>")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with their own columns;
    every label may be learned from."""
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.where(F.col("toxicity") < threshold).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document.  A third of the ids is held out of training,
    so that accuracy can be measured on documents the tagger has not seen."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    tagger = learn_toxicity(docs, labels, usable=~fold_is("doc_id", 3, 1))
    scored = score_toxicity(docs.select("doc_id", "text"), tagger)
    return scored.select(
        "doc_id", fold_is("doc_id", 3, 1).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"), "toxic_spans",
    )
