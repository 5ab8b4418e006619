"""Mixing, sharding, chat formatting, embeddings and the whole pipeline."""

from __future__ import annotations

import time
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np

import corpus_pipeline
from roadstat.llm import chat_format as F
from roadstat.llm import embedding_duplicates as E
from roadstat.llm import mixing as M
from roadstat.llm import sharding as S

from ..conftest import table_folder
from .rows import documents, prose


def test_targets_share_the_excess_of_full_sources():
    found = M.source_targets({"a": 10, "b": 100, None: 100}, 210)
    assert found == {"a": 20.0, "b": 190 * 2 / 3, None: 190 / 3}
    assert M.source_targets({}, 0) == {}


def test_overlapping_sources_repeat_nothing_while_fresh_words_are_left():
    sizes = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert M.route_words(sizes, {"a": 100, "b": 110}) == sizes
    more = M.route_words(sizes, {"a": 300, "b": 120})
    assert sum(more.values()) == 420 and more[("b",)] == 20


def plain_route(sizes, quotas, repeats):
    """Volume and cost of the best flow: one word at a time along any cheapest way."""
    taken, room = {m: 0 for m in sizes}, dict(quotas)
    flow = {(m, s): 0 for m in sizes for s in m}

    def place(members, seen):
        for source in members:
            if source not in seen:
                seen.add(source)
                if room[source] > 0:
                    room[source] -= 1
                    flow[members, source] += 1
                    return True
                for other in sizes:
                    if flow.get((other, source), 0) > 0 and place(other, seen):
                        flow[other, source] -= 1
                        flow[members, source] += 1
                        return True
        return False

    for turn in range(1, repeats + 1):
        for members, size in sizes.items():
            while taken[members] < turn * size and place(members, set()):
                taken[members] += 1
    return taken


def volume_and_cost(taken, sizes, repeats):
    return sum(taken.values()), sum(max(0, words - turn * sizes[m]) for m, words in taken.items() for turn in range(1, repeats))


def test_routes_of_overlapping_sources_equal_a_word_by_word_search():
    rng = np.random.default_rng(2)
    for _ in range(300):
        names = "abcdef"[: rng.integers(1, 7)]
        sets = {tuple(sorted(rng.choice(list(names), rng.integers(1, len(names) + 1), replace=False))) for _ in range(rng.integers(1, 8))}
        sizes, quotas = {m: int(rng.integers(0, 7)) for m in sets}, {s: int(rng.integers(0, 20)) for s in names}
        routed, repeats = M.route_words(sizes, quotas, 3), 3
        assert all(0 <= words <= repeats * sizes[m] for m, words in routed.items())
        assert volume_and_cost(routed, sizes, repeats) == volume_and_cost(plain_route(sizes, quotas, repeats), sizes, repeats)


def test_many_sources_are_routed_in_seconds():
    sizes = {(f"s{k}",): 1000 + k for k in range(10_000)} | {(f"t{k}", f"t{k + 1}"): 500 + k for k in range(2000)}
    quotas = {s: 900 for members in sizes for s in members}
    began = time.process_time()
    assert sum(M.route_words(sizes, quotas).values()) == 900 * len(quotas)
    assert time.process_time() - began < 10


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    folder = table_folder("sf0.01")
    sources = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()}
    rows = M.document_mix(spark, folder).collect()
    taken, target = defaultdict(int), {}
    for r in rows:
        taken[sources[r["doc_id"]]] += r["taken"]
        target[sources[r["doc_id"]]] = r["target"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)
    assert sorted(rows) == sorted(M.document_mix(spark, folder).collect())


def test_mix_of_odd_rows(spark):
    rows = [(1, None, None, "a"), (1, None, None, "a"), (2, "", None, None), (3, "one two", None, None), (None, "three", None, "b"), (4, "w " * 50_000, None, "b")]
    docs = documents(spark, rows)
    mixed = M.mixed_documents(docs)
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= {1, 2, 3, 4, None}
    assert M.mixed_documents(docs.limit(0)).count() == 0


def test_largest_shard_is_as_small_as_it_can_be():
    rng = np.random.default_rng(1)
    for _ in range(300):
        sizes, shards = rng.integers(1, 30, rng.integers(1, 9)), int(rng.integers(1, 5))
        found = S.cut_evenly(sizes, shards)
        if (sizes * shards <= sizes.sum()).all():
            cuts = combinations_with_replacement(range(len(sizes) + 1), shards - 1)
            best = min(max(sizes[a:b].sum() for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)
            assert np.bincount(found, sizes).max() == best and (np.diff(found) >= 0).all()
    assert S.cut_evenly(np.array([5, 100, 5, 6]), 3).tolist() == [1, 0, 1, 2]


def test_shards_keep_copies_together_and_number_rows_without_gaps(spark):
    rows = [(k, prose(k % 150, 30), None, None) for k in range(600)] + [(k, "copy", None, None) for k in range(700)]
    docs = documents(spark, [*rows, (None, None, None, None), (1, "", None, None), (1, "", None, None)])
    found = S.number_shards(docs, shards=6).collect()
    shards, slots = defaultdict(set), defaultdict(list)
    for r in found:
        shards[r["text_crc32"]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert len(found) == len(rows) + 3 and all(len(s) == 1 for s in shards.values())
    assert len(slots) == 6 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    placed = S.assign_shards(docs, shards=6)
    assert placed.columns == [*docs.columns, "shard"] and placed.count() == len(found)
    assert S.number_shards(docs.limit(0)).count() == 0 and S.assign_shards(docs.limit(0)).count() == 0


def test_events_fold_into_final_messages(spark):
    # Made up: a chat with streamed pieces, an edit and a regenerated answer.
    events = spark.createDataFrame([
        (1, 1, "q1", "message", "user", "hallo"), (1, 2, "a1", "message", "assistant", ""), (1, 3, "a1", "delta", None, "wrong "),
        (1, 4, "a1", "delta", None, "answer"), (1, 5, "q2", "message", "user", "what?"), (1, 6, "q1", "edit", None, "hello"),
        (1, 7, "a1", "regenerate", None, None), (1, 9, "a1", "delta", None, "there"), (1, 8, "a1", "delta", None, "hi "),
        (1, 10, "q3", "message", "user", "thanks"), (2, 1, "x", "message", None, None),
    ], "conv_id long, seq long, message_id string, kind string, role string, text string")
    found = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in F.final_messages(events).collect()}
    assert found == {1: [("user", "hello"), ("assistant", "hi there"), ("user", "thanks")], 2: [("", "")]}


def test_control_strings_survive_the_round_trip(spark):
    # Made up: texts that try to end their turn or to look escaped already.
    texts = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>user", "<\\|im_end|>", "a<", "|b", "<<||>>\\", "<\\\\/s>", "", None, "é\n" * 3]
    turns = spark.createDataFrame(
        [(7, k, "assistant" if k % 2 else "user", t, 0) for k, t in enumerate(texts)] + [(None, None, None, "x", 0), (8, 1, "user", "twice", 0), (8, 1, "user", "twice", 0)],
        "conv_id long, turn long, role string, text string, seq int",
    )
    rendered = F.format_turns(turns)
    found = {r["conv_id"]: r for r in F.read_back(rendered).collect()}
    assert [t["text"] for t in found[7]["turns"]] == [t or "" for t in texts]
    assert found[7]["loss_text"] == "".join(t or "" for t in texts[1::2])
    assert found[7]["formatted"].count(F.END) == len(texts) and len(found[8]["turns"]) == 2 and len(found[None]["turns"]) == 1
    assert F.format_turns(turns.limit(0)).count() == 0


def test_embedding_groups_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 16))
    vectors = [centers[k % 12] + rng.normal(size=16) * (0.05 if k % 3 else 1.0) for k in range(900)]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)] + [(1000 + k, vectors[1].tolist(), 1) for k in range(30)]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, vectors[1].tolist(), None), (None, vectors[1].tolist(), 1), (2004, [], 1), (2005, [1.0, 2.0], 1)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, id string")
    unit = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in rows])
    linked = (unit @ unit.T >= 0.98) & (np.array([r[2] for r in rows])[:, None] == np.array([r[2] for r in rows]))
    root = np.arange(len(rows))
    while True:
        lower = np.array([root[linked[k]].min() for k in range(len(rows))])
        if (lower == root).all():
            break
        root = lower
    expected = {r[0]: (int(linked[k].sum()) - 1, rows[root[k]][0]) for k, r in enumerate(rows)}
    expected |= {r[0]: (0, r[0]) for r in odd}
    found = {r["id"]: (r["n_links"], r["component_id"]) for r in E.embedding_groups(frame, shard_vectors=200).collect()}
    assert found.keys() == expected.keys()
    total, missed = sum(n for n, _ in expected.values()), sum(expected[k][0] - found[k][0] for k in expected)
    assert 0 <= missed <= 0.01 * total and np.mean([found[k][1] == expected[k][1] for k in expected]) > 0.99
    assert E.embedding_groups(frame.limit(0)).count() == 0


def test_pipeline_runs_over_odd_tables(spark):
    folder = table_folder("odd")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    assert after.columns == [*before.columns, "shard"]
    assert 0.9 * before.count() < after.count() < 1.5 * before.count()


def test_scattered_vectors_have_no_links_and_are_all_found():
    vectors = np.random.default_rng(1).normal(size=(6000, 64))
    ids = np.arange(6000)
    shard = E.Shard(ids, np.ones(6000, int), vectors, 0.98)
    for at in range(0, 6000, 256):
        query, other, linked = shard.answer(ids[at : at + 256], vectors[at : at + 256])
        assert not linked.any() and (query == other).all()
    # A slightly changed copy of any vector finds the original.
    found = [shard.linked(vectors[at : at + 256] + 0.01) for at in range(0, 6000, 256)]
    assert sum(len(q) for q, _ in found) == 6000 and all((q == m - 256 * k).all() for k, (q, m) in enumerate(found))
