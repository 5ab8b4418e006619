"""Near-duplicate groups against comparing every pair of fingerprints."""

from __future__ import annotations

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from roadstat.llm import near_duplicates as N
from roadstat.llm.components import connected_components

from .rows import documents, prose


def groups_by_pairs(keys, max_bits, first_bit=0):
    group = list(range(len(keys)))
    for i, a in enumerate(keys):
        for j in range(i):
            if bin(int(a) ^ int(keys[j])).count("1") <= max_bits and int(a) >> (64 - first_bit) == int(keys[j]) >> (64 - first_bit):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def plain_fingerprint(text):
    words = text.translate({c: c + 32 for c in range(65, 91)}).split()
    grams = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 6), st.integers(0, 8))
def test_trie_finds_the_groups_of_all_pairs(seed, flips, first_bit):
    rng = np.random.default_rng(seed)
    keys = rng.integers(0, 2**64, 3, dtype="u8")[rng.integers(0, 3, 60)]
    for _ in range(flips):
        keys = keys ^ (np.uint64(1) << rng.integers(0, 64, 60).astype("u8"))
    keys = np.unique(keys)
    assert N.trie_groups(keys, first_bit or 1, 4).tolist() == groups_by_pairs(keys, 4, first_bit or 1)


def test_fingerprint_follows_its_definition():
    for text in ("", " \t\n", "One", "a b c", "Ä a B c d", prose(1, 300), "same same same same same same"):
        assert N.fingerprint(text) == plain_fingerprint(text)
    assert N.fingerprint(None) == 0


def test_components_of_chains_and_stars(spark):
    chain = [(k, k + 1) for k in range(10, 40)]
    star = [(100, k) for k in range(101, 160)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (11, 10)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(links, "a", "b").collect()}
    assert found == {k: 10 for k in range(10, 41)} | {k: 100 for k in range(100, 160)}
    assert connected_components(links.where("a = 7"), "a", "b").count() == 0


def test_groups_copies_edits_and_odd_rows(spark):
    base = prose(3, 400)
    rows = [
        (5, base), (2, base), (9, base + " end"), (9, base + " end"), (11, prose(4, 400)), (None, base),
        (20, None), (21, ""), (None, prose(5, 400)), (30, "word " * 60_000),
    ]
    docs = documents(spark, [(i, t, None, None) for i, t in rows])
    found = [(r["id"], r["component_id"]) for r in N.near_duplicate_groups(docs).collect()]
    expected = [(5, 2), (2, 2), (9, 2), (9, 2), (11, 11), (None, 2), (20, 20), (21, 20), (None, None), (30, 30)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    kept = N.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([2, 11, 20, None, 30], key=str)
    assert N.near_duplicate_groups(docs.limit(0)).count() == 0


def test_large_subtrees_in_tiles_give_the_same_groups(spark):
    rng = np.random.default_rng(5)
    center = rng.integers(0, 2**64, 2, dtype="u8")
    keys = np.unique(center[rng.integers(0, 2, 400)] ^ (np.uint64(1) << rng.integers(0, 64, 400).astype("u8")) ^ (np.uint64(1) << rng.integers(0, 64, 400).astype("u8")))
    distinct = spark.createDataFrame([(int(k),) for k in keys.view(np.int64)], "fp long")
    links = N.fingerprint_links(distinct, subtree_rows=20).collect()
    where = {int(k): n for n, k in enumerate(keys.view(np.int64))}
    parent = np.arange(len(keys))
    N._merge(parent, np.array([where[r["a"]] for r in links]), np.array([where[r["b"]] for r in links]))
    assert parent.tolist() == groups_by_pairs(keys, 4)
