"""Near-duplicate documents by SimHash fingerprints and a binary trie join.

A text's fingerprint has a bit set where more than half of its word-shingle
hashes have it.  Two texts are linked when their fingerprints differ in at
most ``max_bits`` bits, and linked texts form groups.

Finding the links is a self-join of a binary trie.  The fingerprint is cut
into ``max_bits + 1`` blocks; a linked pair agrees on at least one of them.
So there is one trie per block, with that block's bits turned to the front:
only the node pairs on the diagonal below the block can hold pairs that the
other tries would miss, and each such subtree is an independent unit of work.
Inside, both nodes of a pair are descended together, differing bits add up,
and a pair is given up once they exceed ``max_bits``.

Links only matter for the groups they form.  Every task returns a spanning
forest of what it found and skips node pairs that already lie in one group,
so large sets of copies cost about as much as their size, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadstat.llm.common import read_table, shuffle_partitions, stored
from roadstat.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

# Fingerprints in one subtree of a trie; a larger subtree is dealt out in tiles.
SUBTREE_ROWS = 200_000
# Node pairs that are descended in one step, and texts' shingles hashed in one.
FRONTIER = 1 << 18
# Node pairs spanning at most this many fingerprint pairs are compared directly.
LEAF_PAIRS = 64


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a whole text.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    shingles are joined by single spaces and hashed with XXH64.  Fewer words
    than a shingle form one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    starts, ends = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), FRONTIER):
        spans = zip(starts[at : at + FRONTIER], ends[at : at + FRONTIER])
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(id, text_key, fp)``, one row per document: a hash that tells texts
    apart exactly and the fingerprint, both as signed longs."""
    rows = docs.select(
        docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("text_key"), docs[text_column].alias("text")
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))], ["id", "text_key", "fp"]
            )

    return rows.mapInArrow(hashed, f"id {rows.schema['id'].dataType.simpleString()}, text_key long, fp long")


def _merge(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Join the groups of ``left[k]`` and ``right[k]``; ``parent`` points every
    fingerprint straight at the first of its group, before and after."""
    while True:
        a, b = parent[left], parent[right]
        apart = a != b
        if not apart.any():
            return
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := parent[parent], parent):
            parent[:] = up


def trie_groups(keys: np.ndarray, first_bit: int, max_bits: int) -> np.ndarray:
    """For sorted distinct ``keys``, the index of the first key of each key's
    group.  Only pairs that agree on their first ``first_bit`` bits are joined.

    A node is a range of ``keys`` that share a prefix, a node pair is a row
    ``(low1, high1, low2, high2, differing bits)``.
    """
    parent = np.arange(len(keys))
    if len(keys) < 2:
        return parent
    prefix = keys >> np.uint64(64 - first_bit)
    edges = np.flatnonzero(np.concatenate(([True], prefix[1:] != prefix[:-1], [True])))
    roots = np.stack([edges[:-1], edges[1:], edges[:-1], edges[1:], np.zeros(len(edges) - 1, np.int64)], axis=1)
    waiting = [(first_bit, roots[at : at + FRONTIER]) for at in range(0, len(roots), FRONTIER)]
    runs = np.arange(len(keys))
    while waiting:
        bit, pairs = waiting.pop()
        low1, high1, low2, high2, _ = pairs.T
        one_group = (runs[low1] == runs[high1 - 1]) & (runs[low2] == runs[high2 - 1]) & (parent[low1] == parent[low2])
        pairs = pairs[~one_group]
        low1, high1, low2, high2, _ = pairs.T
        small = (high1 - low1) * (high2 - low2) <= LEAF_PAIRS
        if small.any():
            near = _near_pairs(keys, pairs[small], max_bits)
            if len(near[0]):
                _merge(parent, *near)
                runs = np.cumsum(np.concatenate(([False], parent[1:] != parent[:-1])))
        pairs = pairs[~small]
        if not len(pairs):
            continue
        low1, high1, low2, high2, spent = pairs.T
        same = low1 == low2
        cut1, cut2 = _cut(keys, low1, bit), _cut(keys, low2, bit)
        zero_zero = np.stack([low1, cut1, low2, cut2, spent], axis=1)
        one_one = np.stack([cut1, high1, cut2, high2, spent], axis=1)
        zero_one = np.stack([low1, cut1, cut2, high2, spent + 1], axis=1)
        one_zero = np.stack([cut1, high1, low2, cut2, spent + 1], axis=1)[~same]
        across = np.concatenate([zero_one, one_zero, zero_zero[~same], one_one[~same]])
        for step in (across, np.concatenate([zero_zero[same], one_one[same]])):
            step = step[(step[:, 0] < step[:, 1]) & (step[:, 2] < step[:, 3]) & (step[:, 4] <= max_bits)]
            waiting += [(bit + 1, step[at : at + FRONTIER]) for at in range(0, len(step), FRONTIER)]
    return parent


def _cut(keys: np.ndarray, low: np.ndarray, bit: int) -> np.ndarray:
    """Where the keys with the given bit set begin in the nodes that start at ``low``."""
    place = np.uint64(1 << (63 - bit))
    above = ~np.uint64((1 << (64 - bit)) - 1) if bit else np.uint64(0)
    return np.searchsorted(keys, (keys[low] & above) | place)


def _near_pairs(keys: np.ndarray, pairs: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    low1, high1, low2, high2, _ = pairs.T
    wide = high2 - low2
    count = (high1 - low1) * wide
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    wide = np.repeat(wide, count)
    left, right = np.repeat(low1, count) + within // wide, np.repeat(low2, count) + within % wide
    near = (left != right) & (np.bitwise_count(keys[left] ^ keys[right]) <= max_bits)
    return left[near], right[near]


def _turn(keys: np.ndarray, bits: int) -> np.ndarray:
    """Rotate 64-bit keys to the left."""
    return (keys << np.uint64(bits)) | (keys >> np.uint64(64 - bits)) if bits % 64 else keys


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links ``(a, b)`` that join exactly the fingerprints (column ``fp``,
    distinct) reachable over pairs differing in at most ``max_bits`` bits."""
    starts = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    widths = [b - a for a, b in zip(starts, starts[1:])]
    turned = distinct.select("fp", F.explode(F.array(*[
        F.struct(
            F.lit(k).alias("trie"),
            F.shiftrightunsigned("fp", 64 - starts[k + 1]).bitwiseAND((1 << widths[k]) - 1).alias("subtree"),
        ) for k in range(max_bits + 1)
    ])).alias("at")).select("fp", "at.trie", "at.subtree")
    # At most 2^13 subtrees a trie: the counts stay small however many documents there are.
    large = turned.groupBy("trie", "subtree").count().where(F.col("count") > subtree_rows).select(
        "trie", "subtree", F.ceil(F.col("count") / subtree_rows).cast("int").alias("parts")
    )
    part = F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int")
    other = F.sequence(F.lit(0), F.col("parts") - 1)
    tiles = F.transform(other, lambda o: F.least(part, o) * F.col("parts") + F.greatest(part, o))
    dealt = turned.join(F.broadcast(large), ["trie", "subtree"], "left").select(
        "fp", "trie", "subtree", F.explode(F.coalesce(tiles, F.array(F.lit(0)))).alias("tile")
    )

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        keys = table.column("fp").to_numpy().view(np.uint64)
        unit = table.column("trie").to_numpy().astype(np.int64) << 32 | table.column("tile").to_numpy()
        order = np.argsort(unit, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(unit[order])) + 1):
            trie = int(unit[members[0]] >> 32)
            sorted_keys = np.unique(_turn(keys[members], starts[trie]))
            parent = trie_groups(sorted_keys, widths[trie], max_bits)
            child = np.flatnonzero(parent != np.arange(len(parent)))
            back = _turn(sorted_keys, 64 - starts[trie]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(back[child]), pa.array(back[parent[child]])], ["a", "b"])

    parts = shuffle_partitions(distinct.sparkSession)
    return dealt.repartition(parts, "trie", "subtree", "tile").select("fp", "trie", "tile").mapInArrow(
        joined, "a long, b long"
    )


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(id, text_key, fp, component_id, kept)``, one row per row of ``docs``.

    ``component_id`` is the smallest id among the documents reachable over
    links, the document itself included; it is null only where the whole group
    has no id.  ``kept`` marks one id and text of each group (repeated rows
    share the mark).  Null and empty texts have fingerprint 0 and link like any
    other.  An empty table gives an empty result.  Other columns are not read.
    """
    rows = stored(fingerprints(docs, id_column, text_column, shingle_words))
    lead = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key")
    classes = stored(rows.groupBy("fp").agg(F.min(lead).alias("lead")))
    roots = connected_components(fingerprint_links(classes.select("fp"), max_bits), "a", "b")
    rooted = classes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "lead", F.coalesce("root", "fp").alias("root")
    )
    leads = rooted.groupBy("root").agg(F.min("lead").alias("first"))
    members = rooted.join(leads, "root").select("fp", "first")
    return rows.join(members, "fp").select(
        "id", "text_key", "fp", F.col("first.id").alias("component_id"), (lead == F.col("first")).alias("kept")
    )


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each group,
    the one with the smallest id, and one row where that row is repeated."""
    groups = near_duplicate_groups(docs, id_column, text_column, shingle_words, max_bits)
    id_key = F.xxhash64(F.col("id"), F.col("id").isNull())
    kept = groups.where("kept").select(id_key.alias("_id_key"), F.col("text_key").alias("_text_key")).distinct()
    keyed = docs.withColumns({
        "_id_key": F.xxhash64(docs[id_column], docs[id_column].isNull()), "_text_key": F.xxhash64(docs[text_column])
    })
    repeats = Window.partitionBy("_id_key", "_text_key").orderBy("_id_key", "_text_key")
    rows = keyed.join(kept, ["_id_key", "_text_key"]).withColumn("_repeat", F.row_number().over(repeats))
    return rows.where("_repeat = 1").select(*[F.col(f"`{c}`") for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, so that one of
    each group can be kept for training."""
    groups = near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
