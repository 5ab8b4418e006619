"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Usual spellings are found by rule.  Spellings that rules miss, such as ``ann (at)
mail.example``, phone numbers without a country code or cards written with dots, are
found by a semi-Markov conditional random field.  It scores whole spans of up to
``MAX_WORDS`` words and marks by their shape, check digits and surroundings, and
chooses the boundaries and kinds of all spans of a stretch of text together.  What a
rule has found is certain, so the choice is made around it.

No table says where personal data is.  The field learns from what the rules find in
a sample of the texts, as it stands and rewritten in other spellings, and from
stretches of digits and marks in which the rules find nothing, such as dates.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.common import read_table
from roadstat.operators.ordered import top_k_per_group

KINDS = ("email", "ip", "card", "phone")

# The longest span that the field considers, in words and marks.
MAX_WORDS = 18
# How much likelier than plain text a span must be: its score is a logarithm of odds.
MARGIN = 2.0

# Bounds of the training sample: distinct texts that hold digits or an at sign, those
# with the smallest hashes, and stretches of each kind (or none) taken from them.
SAMPLE_TEXTS = 20_000
SAMPLE_STRETCHES = 1_000
CONTEXT = 40
TRAINING_STEPS = 100
MIN_USES = 5

# Usual spellings.  All but the e-mail address lie within a stretch of digits and marks.
DIGITS = re.compile("[0-9]")
STRETCH = re.compile("[+(]{0,2}[0-9][0-9 \u00a0+().\\[\\]{}/\u2010-\u2013-]*")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Other ways to write an e-mail address: a spaced or spelt-out sign, with a domain after it.
SIGN = re.compile(r"@|[(\[{] ?at ?[)\]}]", re.IGNORECASE)
BEFORE_SIGN = re.compile(r"[\w.%+-]+ ?$")
AFTER_SIGN = re.compile(r" ?[\w-]{1,63}(?:(?:\.| ?[(\[{] ?dot ?[)\]}] ?)[\w-]{1,63}){1,6}", re.IGNORECASE)

# Spellings that the field learns from: what a rule found, with a pattern replaced.
REWRITES = {
    "email": [("@", " (at) "), ("@", "[at]"), (r"@(.*)\.", r" (at) \1 (dot) "), (r"@(.*)\.", r"[at]\1[dot]")],
    "ip": [(r"\.", "[.]"), (r"\.", "(.)")],
    "card": [(r"([0-9]{4})[ -]?(?=[0-9])", r"\1."), (r"([0-9]{4})[ -]?(?=[0-9])", r"\1/"), (r"([0-9]{4})[ -]?(?=[0-9])", "\\1\u00a0")],
    "phone": [(r"^\+[0-9]+[ .-]*", ""), (r"^\+", "00"), (r"^\+[0-9]+[ .-]*\(?([0-9]+)\)?[ .-]*", r"\1/"), (r"[ ().-]+", ".")],
}

# Numbers that are no personal data: dates, times, sums, periods, books and papers.  9 stands for any digit.
PLAIN_NUMBERS = (
    "9999-99-99", "99/99/9999", "99.99.9999", "9999-99-99 99", "99.99.9999 99.99", "9999-9999", "9999/9999", "9999 9999 9999",
    "999 999 999", "99 999 999", "9.999.999", "9.999.999.999", "9999999", "999999999", "10.9999/999.9999", "978-9-99-999999-9",
    "978 9 9999 9999 9", "99-999-999/9999", "(9999-9999) 999", "9999-99-99 9999-99-99",
)
FILLED_NUMBERS = 40

Span = tuple[int, int, int]  # start, number of the kind, end


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(v * 2 - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def rule_spans(text: str) -> list[Span]:
    """What the rules find, by start and kind.  Spans of one kind never overlap.

    The time taken grows with the length of the text, whatever it holds."""
    found: list[Span] = []
    end = sign = 0
    at = text.find("@")
    while at >= 0:
        # Between two signs every character is looked at once in each direction.
        domain = DOMAIN.match(text, at + 1) if at >= end else None
        if domain:
            before = text[max(end, sign) : at]
            start = at - (len(before) - len(before.rstrip(LOCAL_LETTERS)))
            if start < at:
                found.append((start, 0, end := domain.end()))
        sign = at + 1
        at = text.find("@", sign)
    for stretch in STRETCH.finditer(text):
        first, last = stretch.span()
        if last - first < 7:
            continue
        for m in IP.finditer(text, first, last):
            # Long parts are out of range whatever their digits.
            if all(len(p.lstrip("0")) < 4 and int(p[-9:]) < 256 for p in m.group().split(".")):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text, first, last):
            digits = re.sub("[^0-9]", "", m.group()) if m.end() - m.start() < 40 else ""
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text, first, last):
            if 9 <= len(DIGITS.findall(m.group())) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def stretches(text: str, spans: list[Span]) -> list[tuple[int, int]]:
    """Parts of a text that could hold personal data: ranges around ``spans``, signs
    of an address and digits.  They don't overlap."""
    found = [(start, end) for start, _, end in spans]
    last = 0
    for sign in SIGN.finditer(text):
        before, after = BEFORE_SIGN.search(text[max(last, sign.start() - 64) : sign.start()]), AFTER_SIGN.match(text, sign.end())
        spaced = sign.group() == "@" and " " in text[sign.start() - 1 : sign.end() + 1]
        if before and after and not spaced:
            found.append((sign.start() - len(before.group()), after.end()))
        last = sign.end()
    for m in STRETCH.finditer(text):
        if m.end() - m.start() >= 7:
            found.append(m.span())
    merged: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if merged and start < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


WORD_OR_MARK = re.compile(r"\w+|[^\w\s]")
NINES = str.maketrans("012345678", "999999999")


def pieces(text: str, start: int, end: int, certain: list[Span]) -> list[tuple[int, int, int]]:
    """Words and marks of a stretch as start, end and -1; a certain span is one piece
    with the number of its kind."""
    out: list[tuple[int, int, int]] = []
    for s, kind, e in certain:
        if s >= start:
            out += [(*m.span(), -1) for m in WORD_OR_MARK.finditer(text, start, s)]
            out.append((s, e, kind))
        elif e > start:
            # Overlaps the span before it.
            out[-1] = (out[-1][0], max(e, out[-1][1]), out[-1][2])
        start = max(start, e)
    return out + [(*m.span(), -1) for m in WORD_OR_MARK.finditer(text, start, end)]


def _edge(text: str, at: int) -> str:
    """What stands at one place outside a span: a letter, digit, space or mark."""
    if not 0 <= at < len(text):
        return "end"
    c = text[at]
    return "digit" if c.isdigit() else "letter" if c.isalpha() or c == "_" else "space" if c.isspace() else c


def span_traits(text: str, start: int, end: int) -> tuple[str, ...]:
    """All that the field looks at in a span: shape, check, what stands on either
    side, and the word before."""
    span = text[start:end]
    shape = re.sub(r"[^\W\d_]+", "a", span.translate(NINES))
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    checks = "@" * bool(SIGN.search(span)) + "card" * (12 <= len(digits) <= 19 and passes_luhn(digits))
    checks += "ip" * (len(groups) == 4 and all(len(g) < 4 and int(g) < 256 for g in groups) and span.count(".") == 3)
    before = re.search(r"(\w+)\W*$", text[max(0, start - CONTEXT) : start])
    word = before.group(1).lower() if before and not before.group(1).isdigit() else ""
    return shape, checks, _edge(text, start - 1), _edge(text, end), word


def traits_to_features(traits: tuple[str, ...]) -> list[str]:
    shape, checks, before, after, word = traits
    marks = "".join(sorted(set(re.sub(r"[\w\s]", "", shape))))
    groups = "-".join(str(len(g)) for g in re.findall("9+", shape)) if "@" not in checks else ""
    return [
        "any", f"shape {shape}", f"checks {checks}", f"marks {marks}", f"checks {checks} marks {marks}", f"digits {shape.count('9')}",
        f"groups {groups}", f"before {before}", f"after {after}", f"word {word}",
    ]


def candidates(text: str, parts: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Runs of pieces (first, and one past the last) that could be a span.

    They hold 7 to 19 digits in at most 8 numbers, four numbers with dots between, or a
    sign of an address, begin and end with a word, and split none."""
    for i, (start, _, fixed) in enumerate(parts):
        opens = text[start].isalnum() or (text[start] in "+(" and text[start + 1 : start + 2].isdigit())
        if fixed >= 0 or not opens or _edge(text, start - 1) in ("letter", "digit"):
            continue
        digits = numbers = dots = 0
        for j in range(i, min(i + MAX_WORDS, len(parts))):
            s, e, kind = parts[j]
            if kind >= 0:
                break
            word = text[s].isalnum()
            own = len(DIGITS.findall(text, s, e)) if word else 0
            digits, numbers, dots = digits + own, numbers + (own > 0), dots + (text[s] == ".")
            sign = SIGN.search(text, start, e)
            if not sign and (digits > 19 or numbers > 8):
                break
            if word and _edge(text, e) not in ("letter", "digit") and (digits >= 7 or (dots >= 3 and digits >= 4) or sign):
                yield i, j + 1


@dataclass
class SpanField:
    """Learned weights: by feature one for each kind, and by neighbouring labels
    (plain text first, then the kinds)."""

    weights: dict[str, np.ndarray]
    moves: np.ndarray


class _Scores(dict):
    """Scores of each kind by the traits of a span, computed when first asked for."""

    def __init__(self, weights: dict[str, np.ndarray]):
        super().__init__()
        self.weights = weights

    def __missing__(self, traits: tuple[str, ...]) -> list[float]:
        if len(self) >= 200_000:
            self.clear()
        own = [self.weights[f] for f in traits_to_features(traits) if f in self.weights]
        scores = np.sum(own, axis=0) - MARGIN if own else np.full(len(KINDS), -MARGIN)
        # An address has a sign, an IP address four parts, and a card number its check digit.
        possible = [mark in traits[1] for mark in ("@", "ip", "card")]
        scores[:3][~np.array(possible)] = -np.inf
        self[traits] = scores.tolist()
        return self[traits]


def best_spans(text: str, parts: list[tuple[int, int, int]], scores: _Scores, moves: list[list[float]]) -> list[Span]:
    """The likeliest spans among the pieces of a stretch, certain ones left out.

    The best way to label the pieces up to each place is kept for every last label;
    a span of up to ``MAX_WORDS`` pieces, a certain span or a plain piece extends it."""
    ending: dict[int, list[tuple[int, list[float]]]] = {}
    for i, j in candidates(text, parts):
        ending.setdefault(j, []).append((i, scores[span_traits(text, parts[i][0], parts[j - 1][1])]))
    if not ending:
        return []
    labels = range(len(KINDS) + 1)
    # For each place and last label: the score, and from where and which label it came.
    best = [[(0.0 if label == 0 else -np.inf, 0, 0) for label in labels]]
    for place, (_, _, fixed) in enumerate(parts, 1):
        here = [(-np.inf, 0, 0)] * len(labels)
        steps = [(place - 1, fixed + 1, 0.0)]
        steps += [(i, kind, score) for i, own in ending.get(place, ()) for kind, score in enumerate(own, 1)]
        for start, label, score in steps:
            total, old = max((best[start][old][0] + moves[old][label], -old) for old in labels)
            if total + score > here[label][0]:
                here[label] = (total + score, start, -old)
        best.append(here)
    place, label, found = len(parts), max(labels, key=lambda x: best[-1][x][0]), []
    while place:
        _, start, old = best[place][label]
        if label and parts[start][2] < 0:
            found.append((parts[start][0], label - 1, parts[place - 1][1]))
        place, label = start, old
    return found


def find_spans(text: str, scores: _Scores, moves: list[list[float]]) -> list[tuple[int, int, int, bool]]:
    """All spans of a text as start, kind, end and whether a rule found them."""
    certain = rule_spans(text)
    found = [(*span, True) for span in certain]
    at = 0
    for start, end in stretches(text, certain):
        own = []
        while at < len(certain) and certain[at][0] < end:
            own.append(certain[at])
            at += 1
        found += [(*span, False) for span in best_spans(text, pieces(text, start, end, own), scores, moves)]
    return sorted(found)


@dataclass
class Lattice:
    """Candidate spans of training stretches: the stretch, first piece, piece after the
    last and features of each, the lengths of stretches, and the true label of each
    candidate (0 for none)."""

    stretch: np.ndarray
    start: np.ndarray
    end: np.ndarray
    lengths: np.ndarray
    truth: np.ndarray


def label_chances(lattice: Lattice, scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each candidate to be a span of each kind, and expected counts of
    neighbouring labels, over all ways to label each stretch (forward-backward)."""
    weight, step = np.exp(np.clip(scores, -15, 15)), np.exp(moves)
    count, longest = len(lattice.lengths), int(lattice.lengths.max())
    every = np.arange(count)
    ahead, behind = np.zeros((2, count, longest + 1, len(moves)))
    ahead[:, 0, 0] = 1
    behind[every, lattice.lengths] = 1
    by_end = [np.flatnonzero(lattice.end == p) for p in range(longest + 1)]
    by_start = [np.flatnonzero(lattice.start == p) for p in range(longest + 1)]
    for p in range(1, longest + 1):
        ahead[:, p, 0] = ahead[:, p - 1] @ step[:, 0]
        own = by_end[p]
        np.add.at(ahead[:, p, 1:], lattice.stretch[own], (ahead[lattice.stretch[own], lattice.start[own]] @ step[:, 1:]) * weight[own])
    for p in range(longest - 1, -1, -1):
        inside = lattice.lengths > p
        behind[inside, p] = behind[inside, p + 1, :1] * step[:, 0]
        own = by_start[p]
        later = (weight[own] * behind[lattice.stretch[own], lattice.end[own], 1:]) @ step[:, 1:].T
        np.add.at(behind[:, p], lattice.stretch[own], later)
    total = ahead[every, lattice.lengths].sum(1)
    before = ahead[lattice.stretch, lattice.start] / total[lattice.stretch, None]
    after = weight * behind[lattice.stretch, lattice.end, 1:]
    expected = np.zeros_like(moves)
    expected[:, 1:] = (before.T @ after) * step[:, 1:]
    inside = np.arange(longest) < lattice.lengths[:, None]
    plain = (ahead[:, :-1] / total[:, None, None])[inside].T @ behind[:, 1:, 0][inside]
    expected[:, 0] = plain * step[:, 0]
    return (before @ step[:, 1:]) * after, expected


def train_field(examples: list[tuple[str, int, int, list[Span]]]) -> SpanField:
    """Learn from stretches (a text, and where the stretch starts and ends in it) with
    their true spans.  Stretches whose spans split a word are passed over.  Without
    examples of any span nothing is learned."""
    features: dict[str, int] = {}
    rows, columns, spans, lengths = [], [], [], []
    seen = np.zeros((len(KINDS) + 1,) * 2)
    for text, first, last, true in examples:
        parts = pieces(text, first, last, [])
        if not 0 < len(parts) <= 2 * MAX_WORDS:
            continue
        own = {(parts[i][0], parts[j - 1][1]): (i, j) for i, j in candidates(text, parts)}
        if not all((s, e) in own for s, _, e in true):
            continue
        truth = {own[s, e]: kind + 1 for s, kind, e in true}
        for (s, e), (i, j) in own.items():
            for f in traits_to_features(span_traits(text, s, e)):
                rows.append(len(spans))
                columns.append(features.setdefault(f, len(features)))
            spans.append((len(lengths), i, j, truth.get((i, j), 0)))
        place = before = 0
        for (i, j), label in [*sorted(truth.items()), ((len(parts), 0), 0)]:
            for _ in range(i - place):
                seen[before, 0] += 1
                before = 0
            if label:
                seen[before, label] += 1
                place, before = j, label
        lengths.append(len(parts))
    moves = np.zeros_like(seen)
    if not spans or not seen[:, 1:].any():
        return SpanField({}, moves)
    lattice = Lattice(*np.array(spans).T[:3], np.array(lengths), np.array(spans)[:, 3])
    # Rare features would only tell the examples apart.
    uses = np.bincount(columns)
    kept = np.cumsum(uses >= MIN_USES) - 1
    features = {f: kept[k] for f, k in features.items() if uses[k] >= MIN_USES}
    row, column = (np.array(x)[uses[columns] >= MIN_USES] for x in (rows, kept[columns]))
    target = (lattice.truth[:, None] == np.arange(1, len(KINDS) + 1)).astype(float)
    # Adam climbs the likelihood with a small penalty on large weights.
    size = len(features) * len(KINDS)
    theta = np.zeros(size + moves.size)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for turn in range(1, TRAINING_STEPS + 1):
        weights, moves = theta[:size].reshape(-1, len(KINDS)), theta[size:].reshape(moves.shape)
        scores = np.stack([np.bincount(row, w[column], len(spans)) for w in weights.T], axis=1)
        chances, expected = label_chances(lattice, scores, moves)
        excess = target - chances
        slope = np.stack([np.bincount(column, e[row], len(features)) for e in excess.T], axis=1)
        slope = np.concatenate([slope.ravel(), (seen - expected).ravel()]) - 0.1 * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    weights = theta[:size].reshape(-1, len(KINDS))
    return SpanField({f: weights[k] for f, k in features.items()}, theta[size:].reshape(moves.shape))


def _plain_examples() -> list[tuple[str, int, int, list[Span]]]:
    """Stretches without personal data, with digits drawn in a fixed order."""
    draw = random.Random(1)
    filled = [re.sub("9", lambda _: str(draw.randrange(10)), form) for form in PLAIN_NUMBERS for _ in range(FILLED_NUMBERS)]
    return [(f" {number}{draw.choice(' ,.;')}", 1, len(number) + 1, []) for number in filled if not rule_spans(number)]


def _examples(text: str) -> Iterator[tuple[str, str, list[int]]]:
    """Stretches to learn from, with a little text around.

    Each has the kind of its span (or none), the text, and numbers: where the stretch
    starts and ends, then start, kind and end of the span."""
    certain = rule_spans(text)
    for start, end in stretches(text, certain):
        own = [s for s in certain if start <= s[0] < end]
        if len(own) > 1 or end - start > 4 * CONTEXT:
            continue
        first = max(0, start - CONTEXT)
        before, after = text[first:start], text[end : end + CONTEXT]
        numbers = [start - first, end - first]
        if not own:
            yield "none", before + text[start:end] + after, numbers
        for s, k, e in own:
            yield KINDS[k], before + text[start:end] + after, [*numbers, s - first, k, e - first]
            for pattern, new in REWRITES[KINDS[k]]:
                span = re.sub(pattern, new, text[s:e])
                changed = text[first:s] + span + text[e:end] + after
                true = (s - first, k, s - first + len(span))
                around = next(r for r in stretches(changed, [true]) if r[0] <= true[0] < r[1])
                yield KINDS[k], changed, [*around, *true]


def learn_personal_data(docs: DataFrame, text_column: str = "text") -> SpanField:
    """Train the field on what the rules find in a sample of the texts.

    The sample has at most ``SAMPLE_TEXTS`` distinct texts and ``SAMPLE_STRETCHES``
    stretches of each kind; which ones depends on hashes of their text only."""
    texts = docs.select(docs[text_column].alias("text")).where(F.col("text").rlike("[0-9]{3}|@"))
    own = F.xxhash64("text")
    last = texts.select(own.alias("h")).distinct().orderBy("h").limit(SAMPLE_TEXTS).agg(F.max("h")).first()[0]
    if last is None:
        return train_field([])

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                found = list(_examples(text.as_py()))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.string(), pa.list_(pa.int32())))],
                        ["kind", "stretch", "places"],
                    )

    rows = texts.where(own <= last).mapInArrow(examples, "kind string, stretch string, places array<int>").distinct()
    order = [F.xxhash64("stretch"), F.col("stretch"), F.col("places")]
    chosen = top_k_per_group(rows, ["kind"], order, SAMPLE_STRETCHES, F.col("stretch")).collect()
    chosen.sort(key=lambda r: (r["kind"], r["rank"]))
    found = [(r["stretch"], *r["places"][:2], [tuple(r["places"][2:])] if r["kind"] != "none" else []) for r in chosen]
    return train_field(found + _plain_examples())


def find_personal_data(docs: DataFrame, field: SpanField, text_column: str = "text", mask: bool = False) -> DataFrame:
    """``docs`` with ``personal_data``: kind, start and end (in characters) of each span
    in every whole text, and whether a rule found it.

    With ``mask`` each span of the text is replaced by its kind in brackets; the places
    are still those of the text before.  Null and empty texts have no spans and stay as
    they are.  Rows are scanned one by one: repeated rows stay repeated, and a column
    named like the new one is replaced.  The time taken grows with the length of a text,
    and stretches of text never get longer than they are, so very long texts are safe.
    """
    rows = docs.select(*[docs[c] for c in docs.columns if c.lower() != "personal_data"])
    at = rows.columns.index(text_column)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, moves = _Scores(shared.value.weights), shared.value.moves.tolist()
        for whole in batches:
            # Few texts at a time keep long ones out of memory.
            for first in range(0, len(whole), 500):
                batch = whole.slice(first, 500)
                texts = batch.column(at).to_pylist()
                spans = [find_spans(t, scores, moves) if t else [] for t in texts]
                columns = list(batch.columns)
                if mask:
                    columns[at] = pa.array([masked(t, s) for t, s in zip(texts, spans)], columns[at].type)
                found = [[{"kind": KINDS[k], "start": s, "end": e, "by_rule": sure} for s, k, e, sure in own] for own in spans]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, kind)], [*batch.schema.names, "personal_data"])

    added = "personal_data array<struct<kind:string,start:int,end:int,by_rule:boolean>>"
    return rows.mapInArrow(scanned, f"{schema}, {added}")


def masked(text: str | None, spans: list[tuple[int, int, int, bool]]) -> str | None:
    """A text with its spans replaced by their kinds; of overlapping ones the first."""
    out, at = [], 0
    for start, kind, end, _ in spans:
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind]}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if spans else text


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: how often the rules found each kind, a digest of
    where, and all spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_personal_data(docs)).select("doc_id", "personal_data")
    spans = F.col("personal_data")
    sure = F.filter(spans, lambda s: s["by_rule"])

    def of(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def joined(these: Column) -> Column:
        return F.array_join(F.transform(these, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[of(kind) for kind in KINDS],
        F.sha2(joined(sure), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
    )
