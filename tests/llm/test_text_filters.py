"""Toxicity, benchmark leaks, languages, licenses and URLs."""

from __future__ import annotations

import itertools
import os
import re

import numpy as np
import pytest

from roadstat.llm import decontamination as D
from roadstat.llm import language as L
from roadstat.llm import license_scan as C
from roadstat.llm import toxicity as T
from roadstat.llm import url_filter as U

from ..conftest import table_folder
from .rows import documents, prose

ODD = [(1, None), (2, ""), (3, " \n!?"), (3, " \n!?"), (None, "plain words"), (4, "long " * 50_000)]


def test_tag_chances_equal_the_sum_over_all_taggings():
    rng = np.random.default_rng(2)
    lengths, scores, moves = np.array([3, 0, 1, 4]), rng.normal(size=8), rng.normal(size=4)
    chances, moved = T.tag_chances(scores, lengths, moves)
    expected, expected_moves, at = [], np.zeros(4), 0
    for length in lengths:
        total, own, steps = 0.0, np.zeros(length), np.zeros(4)
        for tags in itertools.product((0, 1), repeat=int(length)):
            pairs = [2 * a + b for a, b in zip(tags, tags[1:])]
            weight = np.exp(sum(scores[at + k] * t for k, t in enumerate(tags)) + sum(moves[p] for p in pairs))
            total, own = total + weight, own + weight * np.array(tags)
            for p in pairs:
                steps[p] += weight
        expected += list(own / total)
        expected_moves += steps / total
        at += length
    assert np.allclose(chances, expected) and np.allclose(moved, expected_moves)


def test_toxicity_of_documents_that_were_held_out(spark):
    folder = table_folder("sf0.01")
    found = T.document_toxicity(spark, folder)
    labelled = found.where("held_out").join(spark.read.parquet(os.path.join(folder, "labels.parquet")), "doc_id")
    rows = labelled.where("toxic is not null").select("toxic", "predicted").collect()
    toxic, clean = ([r["predicted"] for r in rows if r["toxic"] == y] for y in (1, 0))
    assert np.mean(toxic) > 0.8 and np.mean(clean) < 0.03


def test_toxicity_of_odd_rows(spark):
    # Made up: a word that only toxic documents of this test use.
    texts = [(k, re.sub(" (r|s|q)", r" scowl \1", prose(k, 60)) if k % 2 else prose(k, 60), k % 2) for k in range(100, 300)]
    docs = documents(spark, [(i, t, None, None) for i, t, _ in texts])
    labels = spark.createDataFrame([(i, y) for i, _, y in texts] + [(None, 1), (100, None)], "doc_id long, toxic int")
    tagger = T.learn_toxicity(docs, labels)
    odd = documents(spark, [(i, t, None, None) for i, t in [*ODD, (8, "what a scowl, a scowl and a scowl")]])
    rows = T.score_toxicity(odd, tagger).collect()
    assert len(rows) == len(ODD) + 1 and all(0 <= r["toxicity"] <= 1 for r in rows)
    spans = next(r["toxic_spans"] for r in rows if r["doc_id"] == 8)
    assert [(s["start"], s["end"]) for s in spans] == [(7, 12), (16, 21), (28, 33)]
    assert T.score_toxicity(odd.limit(0), tagger).count() == 0
    untrained = T.learn_toxicity(docs, labels.limit(0))
    assert {r["toxicity"] for r in T.score_toxicity(odd, untrained).collect()} == {0.0}


def test_long_texts_are_learned_from_where_short_ones_are_missing(spark):
    # Made up: books in which only toxic ones of this test use one word.
    books = [(k, re.sub(" (r|s|q)", r" scowl \1", prose(k, 4000)) if k % 2 else prose(k, 4000), k % 2) for k in range(1, 41)]
    assert min(len(t) for _, t, _ in books) > T.SAMPLE_TEXT_CHARS
    docs = documents(spark, [(i, t, "en" if i % 4 else "fr", None) for i, t, _ in books])
    labels = spark.createDataFrame([(i, y) for i, _, y in books], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["toxicity"] for r in T.score_toxicity(docs, T.learn_toxicity(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == bool(y) for i, _, y in books)
    assert L.learn_languages(docs).languages == ["en", "fr"]


def test_alignment_score_equals_the_full_table():
    rng = np.random.default_rng(3)
    items, passages = rng.integers(0, 4, (20, 7)), rng.integers(0, 4, (20, 15))
    best, _ = D.align(items, passages)
    for item, passage, found in zip(items, passages, best):
        table = np.zeros((8, 16), int)
        for i, j in itertools.product(range(1, 8), range(1, 16)):
            same = 1 if item[i - 1] == passage[j - 1] else -1
            table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert table.max() == found


def test_finds_whole_and_edited_items_only(spark):
    item, other = prose(50, 40), prose(51, 30)
    words = item.split()
    edited = " ".join([*words[:9], "inserted", *words[9:20], *words[21:33], "changed", *words[34:]])
    rows = [(1, f"{prose(60, 100)} {item.upper()}, {prose(61, 90)}"), (2, f"{prose(62, 5)} {edited}"), (3, prose(63, 500)),
            (4, f"{item} {prose(64, 10)} {other} {item}"), (5, " ".join(words[:12]) + prose(65, 60)), *[(i and i + 10, t) for i, t in ODD]]
    benchmark = spark.createDataFrame([(7, item), (8, other), (9, None), (10, "too short"), (None, "")], "item_id long, text string")
    docs = documents(spark, [(i, t, None, None) for i, t in rows])
    found = {r["doc_id"]: [x["item_id"] for x in r["leaks"]] for r in D.find_leaks(docs, benchmark).collect() if r["leaks"]}
    assert found == {1: [7], 2: [7], 4: [7, 8]}
    assert D.without_leaks(docs, benchmark).columns == docs.columns
    assert D.without_leaks(docs, benchmark).count() == len(rows) - 3
    assert D.without_leaks(docs, benchmark.limit(0)).count() == len(rows)
    assert D.find_leaks(docs.limit(0), benchmark).count() == 0


def test_finds_short_items_word_for_word(spark):
    # Invented questions and texts.
    items = [(1, "Who built the old mill?"), (2, "水はどこから来ますか。"), (3, "who built the OLD mill"), (4, "harbour"), (5, "?!"),
             (6, "河流从山谷向北流过七座古老的磨坊然后到达港口")]
    texts = [(1, f"{prose(1, 30)} who built the old, mill {prose(2, 9)}"), (2, "who built the very old mill"), (3, "問い:水はどこから来ますか?川から"),
             (4, "who built the old"), (5, "mill who built the old"), (6, "the harbour, the harbour"), (7, "harbours"),
             (8, "问题:河流从山谷向南流过七座古老的磨坊然后到达港口。"), (None, None)]
    docs = documents(spark, [(i, t, None, None) for i, t in texts])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r["doc_id"]: [(x["item_id"], x["last_word"]) for x in r["leaks"]] for r in D.find_leaks(docs, benchmark).collect() if r["leaks"]}
    assert found == {1: [(1, 34), (3, 34)], 3: [(2, 11)], 6: [(4, 1)], 8: [(6, 23)]}


def test_languages_of_documents_that_were_held_out(spark):
    folder = table_folder("sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    rows = L.document_languages(spark, folder).where("held_out").join(docs, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97


def test_languages_of_odd_rows(spark):
    model = L.train_languages(["the cat and the dog", "le chat et le chien"] * 3, ["en", "fr"] * 3)
    docs = documents(spark, [(i, t, None, None) for i, t in [*ODD, (9, "et le chien")]])
    found = [(r["doc_id"], r["lang_pred"], r["lang_score"]) for r in L.identify_languages(docs, model).collect()]
    assert [f[1] for f in found if f[0] in (1, 2, 3)] == ["und"] * 4 and ("fr" in [f[1] for f in found if f[0] == 9])
    assert all(0 <= f[2] <= 1 for f in found) and len(found) == len(ODD) + 1
    assert L.learn_languages(docs).languages == []
    assert model.predict(["½ ² ٣ _", "é"])[0][0] == "und" != model.predict(["½ é"])[0][0]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def phrase_places(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    places = [(k, label) for label, phrase in C.PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_license_phrases_equal_a_search_of_every_place(spark, folder):
    docs = spark.read.parquet(os.path.join(table_folder(folder), "documents.parquet"))
    found = sorted(repr(tuple(r[:6])) for r in C.scan_licenses(docs).collect())
    assert found == sorted(repr((r["doc_id"], *phrase_places(r["text"]))) for r in docs.collect())


def test_license_phrases_at_edges_repeats_and_changes(spark):
    texts = ["Under the MIT License", "..under the MIT-license; CC BY-NC 4.0 (cc by nc)", "under the mit é license", *[t for _, t in ODD],
             "under the mit license " * 3000, "Permission is granted, free of charge, to any person obtaining a copy of this fine software"]
    docs = documents(spark, [(k, t, None, None) for k, t in enumerate(texts)])
    rows = sorted(C.scan_licenses(docs.unionByName(docs.limit(1))).collect())
    assert [tuple(r[1:6]) for r in rows[1:]] == [phrase_places(t) for t in texts]
    assert rows[0] == rows[1] and rows[-1]["labels"] == "mit" and 0.6 <= rows[-1]["score"] < 1
    assert C.scan_licenses(docs.limit(0)).count() == 0


def test_usual_notices_and_whole_licenses(spark):
    notice = "you can redistribute it under the terms of the GNU {} Public License as published by the Free Software Foundation"
    gpl = C.full_text("gpl-3").split()
    texts = [
        (notice.format("General"), "gpl"), (notice.format("Lesser General"), ""), (notice.format("Affero General"), ""),
        ("Unlike the GNU General Public License, it asks for little.", ""),
        ("Use of this source code is governed by a BSD-style license", "bsd"),
        (" ".join(w for k, w in enumerate(gpl) if k % 50), "gpl"), (" ".join(gpl[:2000]), ""), (C.full_text("gpl-2"), "gpl"),
        (C.full_text("gpl-2").replace("general public", "lesser general public"), ""),
        (C.CC_OPENING.format(C.CC_BY), "cc-by"), (C.CC_OPENING.format(C.CC_BY_NC), "cc-by-nc"),
    ]
    docs = documents(spark, [(k, t, None, None) for k, (t, _) in enumerate(texts)])
    found = {r["id"]: r["labels"] for r in C.scan_licenses(docs).collect()}
    assert [found[k] for k in range(len(texts))] == [label for _, label in texts]
    # Every place of a long wording counts once.
    long = prose(5, 300)
    half = documents(spark, [(1, long, None, None), (2, " ".join(long.split()[:202]), None, None)])
    assert {r["id"]: r["score"] for r in C.scan_licenses(half, wordings=[("own", long)]).collect()} == {1: 1.0, 2: 200 / 298}


def test_urls_by_rule_and_by_learned_verdict(spark):
    urls = [
        ("https://A.Example.org/es/1?x=1", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/1", "example.org", "/en/1", "example.org/en/1", "block"),
        ("http://example.org/en/2#/es/", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org", "example.org", "", None, None),
        ("http://notexample.com/de/9", "notexample.com", "/de/9", "com/de/", "block"),
        ("no host here", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
        ("x://y.net/?q=://z.org/", "y.net", "/", None, None),
    ]
    more = [(f"http://site{k}.example.com/{'de' if k % 2 else 'fr'}/{k}", None, None, None, None) for k in range(60)]
    pages = spark.createDataFrame([(k, u[0], "x") for k, u in enumerate(urls + more)], "page_id long, url string, rule string")
    found = {r["page_id"]: r for r in U.judge_urls(pages).collect()}
    for k, (_, host, path, rule, verdict) in enumerate(urls):
        assert (found[k]["host"], found[k]["path"], found[k]["rule"]) == (host, path, rule)
        assert found[k]["verdict"] == verdict or verdict is None and found[k]["verdict"] in ("allow", "block")
    assert U.judge_urls(pages.limit(0)).count() == 0
    assert {r["verdict"] for r in U.judge_urls(pages.where("page_id in (3, 5, 6)")).collect()} == {"allow"}


def test_every_labelled_url_counts_for_its_path_part(spark):
    # More labelled URLs than the trees learn from; each part of a path has a few, all blocked or all allowed.
    sites = [(f"http://s{k}.com/{'de' if k % 2 else 'fr'}/x", None) for k in range(400)]
    rules = [("block", f"net/p{k}/") if k % 2 else ("allow", f"net/p{k}/") for k in range(40)]
    known = [(f"http://h{n}.net/p{k}/x", None) for k in range(40) for n in range(5)]
    asked = [(f"http://other.info/p{k}/x", "block" if k % 2 else "allow") for k in range(40)]
    pages = spark.createDataFrame(sites + known + asked, "url string, expected string")
    found = U.judge_urls(pages, [*U.RULES, *rules], sample_urls=60).where("expected is not null").collect()
    assert len(found) == 40 and all(r["rule"] is None and r["verdict"] == r["expected"] for r in found)


def test_lexical_features_decide_where_every_path_part_is_new(spark):
    # Made up: only blocked URLs hold a long number, and no two share a part of their path.
    rules = [(U.BLOCK, "evil.test/"), (U.ALLOW, "fine.test/")]
    known = [(f"https://evil.test/{prose(k, 1)}x{k}-{81726354 + k}/page", None) for k in range(500)]
    known += [(f"https://fine.test/{prose(k, 1)}y{k}-{prose(k + 1, 1)}/page", None) for k in range(500)]
    asked = [(f"https://some.test/{prose(k, 1)}z{k}-{91827364 + k}/page", U.BLOCK) for k in range(100)]
    asked += [(f"https://some.test/{prose(k, 1)}w{k}-{prose(k + 1, 1)}/page", U.ALLOW) for k in range(100)]
    pages = spark.createDataFrame(known + asked, "url string, expected string")
    found = U.judge_urls(pages, rules).where("expected is not null").collect()
    assert sum(r["verdict"] == r["expected"] for r in found) > 190


def test_toxic_terms_of_a_script_without_spaces(spark):
    # Made up: random letters, and two letters together that only toxic texts hold.
    letters, rng = [chr(0x4E00 + k) for k in range(400)], np.random.default_rng(3)
    texts = ["".join(rng.choice(letters, 60)) + "，" + "".join(rng.choice(letters, 40)) for _ in range(700)]
    texts = [t[:30] + "坏蛋" + t[30:] if k % 2 else t for k, t in enumerate(texts)]
    docs = documents(spark, [(k, t, None, None) for k, t in enumerate(texts)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(600)], "doc_id long, toxic int")
    found = T.score_toxicity(docs.where("doc_id >= 600"), T.learn_toxicity(docs, labels)).collect()
    assert sum((r["toxicity"] > 0.7) == bool(r["doc_id"] % 2) for r in found) > 95
    assert {"start": 30, "end": 31} in [s.asDict() for r in found for s in r["toxic_spans"] if r["doc_id"] == 601]


def test_items_of_a_word_or_two_remove_no_documents(spark):
    docs = documents(spark, [(1, "they said yes to it", None, None), (2, "who wrote the book then", None, None), (3, "no leak", None, None)])
    items = spark.createDataFrame([(1, "Yes"), (2, "wrote the book"), (3, None)], "item_id long, text string")
    assert {r["doc_id"] for r in D.without_leaks(docs, items).collect()} == {1, 3}
    assert {r["doc_id"] for r in D.without_leaks(docs, items, least_words=1).collect()} == {3}
