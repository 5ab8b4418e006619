"""Personal data: the rules, the span field and whole tables.

All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pytest

from roadstat.llm import personal_data as P

from ..conftest import table_folder
from .rows import documents, prose

PLAIN_RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    """The rules as plain patterns over the whole text."""
    found = []
    for kind, (name, pattern) in enumerate(PLAIN_RULES.items()):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in re.sub("[^0-9]", "", m.group())]
            doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
            if (
                name == "email"
                or (name == "ip" and all(int(p) <= 255 for p in m.group().split(".")))
                or (name == "card" and 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0)
                or (name == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_rules_find_what_plain_patterns_find():
    draw = random.Random(3)
    parts = ["a", "Z9", "@", ".", "-", "%", "+", " ", "(", ")", "0", "7", "12", "255", "256", "4111", "+1 ", "é", "x@y.z", "\n", "1.2.3.4", "٣"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 25)))
        assert P.rule_spans(text) == plain_spans(text), text


@pytest.mark.parametrize("part", ["a", "1", "a@", "a@b.c ", " @b.c", "1.", "1 ", "+1", "+1 ((", "(at) ", "a (at) b.c ", "12345678 "])
def test_time_follows_the_length_of_a_text(part):
    scores = P._Scores({})
    began = time.process_time()
    P.find_spans(part * (300_000 // len(part)), scores, np.zeros((5, 5)).tolist())
    assert time.process_time() - began < 20


def labelled_ways(parts, spans):
    """Every way to cover the pieces with plain pieces and spans of any kind."""
    if parts == 0:
        return [[]]
    ways = [[*way, (parts - 1, parts, 0)] for way in labelled_ways(parts - 1, spans)]
    for i, j in spans:
        if j == parts:
            ways += [[*way, (i, j, kind)] for way in labelled_ways(i, spans) for kind in range(1, 5)]
    return ways


def test_chances_and_best_spans_equal_a_search_of_all_ways():
    rng = np.random.default_rng(4)
    moves = rng.normal(size=(5, 5))
    texts = ["1234 567 8901 (234)", "12345678", "no"]
    parts = [P.pieces(t, 0, len(t), []) for t in texts]
    spans = [list(P.candidates(t, p)) for t, p in zip(texts, parts)]
    assert len(spans[0]) > 3 and not spans[2]
    rows = np.array([(k, i, j) for k, own in enumerate(spans) for i, j in own])
    scores = rng.normal(size=(len(rows), 4))
    lattice = P.Lattice(*rows.T, np.array([len(p) for p in parts]), np.zeros(len(rows), int))
    chances, expected = P.label_chances(lattice, scores, moves)
    true, true_moves = np.zeros_like(chances), np.zeros_like(moves)
    for k, text in enumerate(texts):
        at = {(i, j): n for n, (own, i, j) in enumerate(rows.tolist()) if own == k}
        found, weights = [], []
        for way in labelled_ways(len(parts[k]), spans[k]):
            score = sum(moves[a, b] for a, b in itertools.pairwise([0, *[label for _, _, label in way]]))
            weights.append(np.exp(score + sum(scores[at[i, j], label - 1] for i, j, label in way if label)))
            found.append(way)
        for way, weight in zip(found, np.array(weights) / sum(weights)):
            for i, j, label in way:
                if label:
                    true[at[i, j], label - 1] += weight
            for a, b in itertools.pairwise([0, *[label for _, _, label in way]]):
                true_moves[a, b] += weight
        fixed = {P.span_traits(text, parts[k][i][0], parts[k][j - 1][1]): scores[n].tolist() for (i, j), n in at.items()}
        best = found[int(np.argmax(weights))]
        expected_spans = [(parts[k][i][0], label - 1, parts[k][j - 1][1]) for i, j, label in best if label]
        assert sorted(P.best_spans(text, parts[k], fixed, moves.tolist())) == expected_spans
    assert np.allclose(chances, true) and np.allclose(expected, true_moves)


def card(draw):
    digits = "".join(str(draw.randrange(10)) for _ in range(15))
    return next(digits + str(d) for d in range(10) if P.passes_luhn(digits + str(d)))


@pytest.fixture(scope="module")
def field(spark):
    """Learned from texts with usual spellings only."""
    draw = random.Random(8)
    rows = []
    for k in range(240):
        number = [
            f"+1 ({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}", card(draw), f"ann{k}@mail.example.org",
            ".".join(str(draw.randrange(1, 255)) for _ in range(4)), str(draw.randrange(10**15, 10**16)),
        ][k % 5]
        rows.append((k, f"{prose(k, 20)} is {number}{draw.choice([',', ' by'])} {prose(k + 1, 20)}", None, None))
    return P.learn_personal_data(documents(spark, rows))


def test_spellings_that_no_rule_finds(field):
    scores, moves, draw = P._Scores(field.weights), field.moves.tolist(), random.Random(9)
    hidden, missed = 0, []
    for _ in range(100):
        number = card(draw)
        for kind, span in [
            ("phone", f"({draw.randrange(200, 999)}) 555-{draw.randrange(1000, 9999)}"), ("card", ".".join(re.findall("....", number))),
            ("email", f"bob{draw.randrange(99)} (at) mail.example.org"), ("ip", "[.]".join(str(draw.randrange(1, 255)) for _ in range(4))),
        ]:
            text = f"then he wrote {span} to them"
            hidden += 1
            found = [(text[s:e], P.KINDS[k]) for s, k, e, _ in P.find_spans(text, scores, moves)]
            missed += [(span, found)] * (found != [(span, kind)])
    assert len(missed) < 0.1 * hidden, missed
    for text in ["on 2021-07-30 at 12:30", "about 1 250 000 people", "from 1939-1945", "paper 10.1234/567.8901", "no. 4111111111111112"]:
        assert P.find_spans(text, scores, moves) == []


def test_odd_texts_and_columns(spark, field):
    texts = [None, "", " \n", "x" * 500_000 + " ann@mail.example.org", "ring +1 (222) 555-1234!", "ring +1 (222) 555-1234!"]
    table = documents(spark, [(k, t, None, None) for k, t in enumerate(texts)]).selectExpr("*", "1 as Personal_Data")
    rows = {r["doc_id"]: r for r in P.find_personal_data(table, field, mask=True).collect()}
    assert [len(rows[k]["personal_data"]) for k in range(6)] == [0, 0, 0, 1, 1, 1]
    assert [rows[k]["text"] for k in (0, 1, 2, 4)] == [None, "", " \n", "ring [phone]!"]
    assert rows[3]["text"].endswith("x [email]") and rows[3]["personal_data"][0]["start"] == 500_001
    empty = table.limit(0)
    assert P.find_personal_data(empty, P.learn_personal_data(empty)).count() == 0


def test_report_of_every_document(spark):
    folder = table_folder("odd")
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
    rows = P.document_personal_data(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r["doc_id"]])
        named = ",".join(f"{P.KINDS[k]}:{s}:{e}" for s, k, e in spans)
        assert r["base_sha256"] == hashlib.sha256(named.encode()).hexdigest()
        assert [r[f"n_{kind}"] for kind in P.KINDS] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert not spans or set(named.split(",")) <= set(r["spans"].split(","))
