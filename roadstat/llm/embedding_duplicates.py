"""Near-duplicate embeddings, found with small-world graphs.

Vectors of a label are dealt to shards of bounded size.  Each shard builds a
hierarchical navigable small-world graph of its vectors, and every vector of the
label queries every shard.  The search beam starts narrow and is widened until a
sample of queries, compared with all vectors of the shard, finds its links, each
query counting the same; a query whose beam is mostly linked is widened on its own,
up to the whole shard.  Vectors that no search reaches, not even their own, are
compared with every query.  Found pairs are verified in double precision, and linked
vectors form groups.

Equal vectors are put together before the search and count with their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.common import read_table, shuffle_partitions, stored
from roadstat.llm.components import connected_components

MIN_COSINE = 0.98
SHARD_VECTORS = 16_384
# Links of a vector in the upper layers; twice as many in the lowest.
DEGREE = 12
BUILD_BEAM = 48
FIRST_BEAM = 16
AUDITED_QUERIES = 512
MIN_RECALL = 0.99
# Queries searched side by side, and beam members expanded in one step.
BATCH, EXPANDED = 256, 4


class SmallWorld:
    """A layered graph over unit vectors, built and searched in batches."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float32)
        count = len(vectors)
        chance = np.random.default_rng(count).random(count)
        self.level = np.minimum((-np.log(chance) / np.log(DEGREE)).astype(int), 6)
        self.level[0] = self.level.max()
        self.links = [np.full((count, DEGREE * (2 if k == 0 else 1)), -1) for k in range(self.level[0] + 1)]
        start = 1
        while start < count:
            end = min(count, start + min(start, BATCH))
            self._insert(np.arange(start, end))
            start = end

    def _insert(self, new: np.ndarray) -> None:
        entry = np.zeros((len(new), 1), np.int64)
        for level in range(len(self.links) - 1, -1, -1):
            joins = self.level[new] >= level
            found = self._beam(self.vectors[new], entry, level, BUILD_BEAM if joins.any() else 1)[0]
            entry = found[:, :1] if level else entry
            if joins.any():
                here, rows = new[joins], found[joins]
                mates = np.broadcast_to(here, (len(here), len(here)))
                chosen = self._choose(here, np.concatenate([rows, np.where(mates == here[:, None], -1, mates)], axis=1), level)
                self.links[level][here] = chosen
                self._link_back(here, chosen, level)

    def _link_back(self, new: np.ndarray, chosen: np.ndarray, level: int) -> None:
        """Offer each new vector to the vectors that it links to."""
        source, target = np.repeat(new, chosen.shape[1])[chosen.ravel() >= 0], chosen[chosen >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        offers = np.full((len(nodes), count.max()), -1)
        offers[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(first, count)] = source
        for at in range(0, len(nodes), BATCH):
            part = nodes[at : at + BATCH]
            both = np.concatenate([self.links[level][part], offers[at : at + BATCH]], axis=1)
            self.links[level][part] = self._choose(part, both, level)

    def _choose(self, nodes: np.ndarray, candidates: np.ndarray, level: int) -> np.ndarray:
        """Links for ``nodes``: near candidates that are nearer to the node than to
        each other come first, so that links lead out of dense groups too."""
        candidates = np.sort(candidates, axis=1)
        candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
        near = np.einsum("bd,bcd->bc", self.vectors[nodes], self.vectors[candidates])
        near[candidates < 0] = -np.inf
        order = np.argsort(-near, axis=1)[:, : 2 * BUILD_BEAM]
        candidates, near = np.take_along_axis(candidates, order, 1), np.take_along_axis(near, order, 1)
        own = self.vectors[candidates]
        between = own @ own.transpose(0, 2, 1)
        chosen = np.zeros(candidates.shape, bool)
        for k in range(candidates.shape[1]):
            chosen[:, k] = (candidates[:, k] >= 0) & ~((between[:, k] > near[:, k : k + 1]) & chosen).any(1)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, : self.links[level].shape[1]]
        kept = np.take_along_axis(candidates, order, 1)
        return np.pad(kept, ((0, 0), (0, self.links[level].shape[1] - kept.shape[1])), constant_values=-1)

    def _beam(self, queries: np.ndarray, entry: np.ndarray, level: int, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors reached from ``entry``, nearest first."""
        count = len(queries)
        seen = np.zeros((count, len(self.vectors) + 1), bool)
        ids = np.full((count, beam), -1)
        near = np.full((count, beam), -np.inf, np.float32)
        waiting = np.zeros((count, beam), bool)
        ids[:, :1], waiting[:, 0] = entry, True
        near[:, 0] = np.einsum("bd,bd->b", queries, self.vectors[entry[:, 0]])
        seen[np.arange(count), entry[:, 0]] = True
        active = np.arange(count)
        while len(active):
            own_ids, own_near, own_waiting = ids[active], near[active], waiting[active]
            step = np.argsort(~own_waiting, axis=1, kind="stable")[:, :EXPANDED]
            expanded = np.where(np.take_along_axis(own_waiting, step, 1), np.take_along_axis(own_ids, step, 1), -1)
            np.put_along_axis(own_waiting, step, False, 1)
            fresh = np.where(expanded[:, :, None] >= 0, self.links[level][expanded], -1).reshape(len(active), -1)
            fresh.sort(axis=1)
            fresh[:, 1:][fresh[:, 1:] == fresh[:, :-1]] = -1
            fresh[seen[active[:, None], fresh]] = -1
            seen[active[:, None], fresh] = True
            seen[:, -1] = False
            reached = np.einsum("bd,bcd->bc", queries[active], self.vectors[fresh])
            reached[fresh < 0] = -np.inf
            all_near = np.concatenate([own_near, reached], axis=1)
            order = np.argsort(-all_near, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, order, 1)
            ids[active] = np.take_along_axis(np.concatenate([own_ids, fresh], axis=1), order, 1)
            waiting[active] = np.take_along_axis(np.concatenate([own_waiting, fresh >= 0], axis=1), order, 1)
            active = active[waiting[active].any(1)]
        return ids, near

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Approximately the ``beam`` nearest vectors of each query; all of them
        once the beam is a quarter of the graph."""
        queries = queries.astype(np.float32)
        if 4 * beam >= len(self.vectors):
            near = queries @ self.vectors.T
            return np.broadcast_to(np.arange(len(self.vectors)), near.shape), near
        entry = np.zeros((len(queries), 1), np.int64)
        for level in range(len(self.links) - 1, 0, -1):
            entry = self._beam(queries, entry, level, 1)[0]
        return self._beam(queries, entry, 0, beam)


class Shard:
    """The graph of one shard with the beam that its audit asked for."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, vectors: np.ndarray, min_cosine: float):
        self.ids, self.weights, self.vectors, self.min_cosine = ids, weights, vectors, min_cosine
        self.norms = np.sqrt((vectors * vectors).sum(1))
        self.graph = SmallWorld(vectors / self.norms[:, None])
        self.parent = np.arange(len(ids))
        self.beam = FIRST_BEAM
        self.unreached = np.zeros(0, np.int64)
        audited = np.random.default_rng(len(ids)).permutation(len(ids))[:AUDITED_QUERIES]
        # Links of each sampled vector to others, by comparing it with all.
        links = np.array([len(self._verified(vectors[q : q + 1], np.zeros(len(ids), int), np.arange(len(ids)))[0]) - 1 for q in audited])
        while (links > 0).any() and np.mean((self._links_of(audited) / np.maximum(links, 1))[links > 0]) < MIN_RECALL:
            self.beam *= 2
        own = np.arange(len(ids))
        self.unreached = own[~np.concatenate([self._found_itself(own[at : at + BATCH]) for at in range(0, len(ids), BATCH)])]

    def _links_of(self, members: np.ndarray) -> np.ndarray:
        """How many other vectors a search finds for each of some members."""
        counts = []
        for at in range(0, len(members), BATCH):
            part = members[at : at + BATCH]
            query, member = self.linked(self.vectors[part])
            counts.append(np.bincount(query[part[query] != member], minlength=len(part)))
        return np.concatenate(counts)

    def _found_itself(self, members: np.ndarray) -> np.ndarray:
        query, member = self.linked(self.vectors[members])
        return np.bincount(query[members[query] == member], minlength=len(members)) > 0

    def _verified(self, queries: np.ndarray, query: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs whose cosine in double precision reaches the limit."""
        kept = []
        for at in range(0, len(query), 1 << 16):
            q, m = queries[query[at : at + (1 << 16)]], member[at : at + (1 << 16)]
            kept.append((q * self.vectors[m]).sum(1) / (np.sqrt((q * q).sum(1)) * self.norms[m]) >= self.min_cosine)
        kept = np.concatenate(kept) if kept else np.zeros(0, bool)
        return query[kept], member[kept]

    def linked(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a query and a vector of the shard that are linked."""
        unit = queries / np.sqrt((queries * queries).sum(1))[:, None]
        pairs, left, beam = [], np.arange(len(queries)), self.beam
        while len(left):
            ids, near = self.graph.search(unit[left], beam)
            # Single precision may be off by a little on either side.
            close = (near >= self.min_cosine - 1e-5) & (ids >= 0)
            # A beam that is mostly linked may have missed links of a large group.
            full = (2 * close.sum(1) > near.shape[1]) & (near.shape[1] < len(self.ids))
            row, column = np.nonzero(close & ~full[:, None])
            pairs.append(self._verified(queries, left[row], ids[row, column]))
            left, beam = left[full], beam * 4
        if len(self.unreached):
            near = unit @ (self.vectors[self.unreached] / self.norms[self.unreached, None]).T
            row, column = np.nonzero(near >= self.min_cosine - 1e-5)
            pairs.append(self._verified(queries, row, self.unreached[column]))
        found = np.unique(np.concatenate([p[0] * len(self.ids) + p[1] for p in pairs]))
        return found // len(self.ids), found % len(self.ids)

    def answer(self, ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows ``(id, other, vectors linked)``: the number of others for each query, and
        links enough to join everything that is linked.

        A query links to one vector of each group that it touches, and so joins them into
        one.  All links so number at most the queries and the vectors of the shard."""
        query, member = self.linked(queries)
        others = self.ids[member] != ids[query]
        count = np.bincount(query[others], self.weights[member[others]], len(ids)).astype(np.int64)
        joined = []
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        for first, last in zip(starts, [*starts[1:], len(query)]):
            groups = np.unique(self.parent[member[first:last]])
            joined.append(np.stack([np.full(len(groups), ids[query[first]]), self.ids[groups]], axis=1))
            if len(groups) > 1:
                self.parent[np.isin(self.parent, groups)] = groups[0]
        links = np.concatenate(joined) if joined else np.zeros((0, 2), np.int64)
        return np.concatenate([ids, links[:, 0]]), np.concatenate([ids, links[:, 1]]), np.concatenate([count, np.zeros(len(links), np.int64)])


def _search_shards(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Batches are sorted by shard, members before queries: only one shard's
    members are held at a time, while queries pass by."""
    key, shard, members = None, None, []
    for batch in batches:
        labels, numbers, role = (batch.column(k).to_pylist() for k in range(3))
        ids, weights = batch.column(3).to_numpy(zero_copy_only=False), batch.column(4).to_numpy(zero_copy_only=False)
        runs = [0, *(k for k in range(1, len(batch)) if (labels[k], numbers[k], role[k]) != (labels[k - 1], numbers[k - 1], role[k - 1])), len(batch)]
        for start, end in zip(runs, runs[1:]):
            if start == end:
                continue
            vectors = batch.column(5).slice(start, end - start).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(end - start, -1)
            if (labels[start], numbers[start]) != key:
                key, shard, members = (labels[start], numbers[start]), None, []
            if role[start] == 0:
                members.append((ids[start:end], weights[start:end], vectors))
                continue
            if shard is None:
                shard = Shard(*(np.concatenate(part) for part in zip(*members)), min_cosine)
            for at in range(start, end, BATCH):
                stop = min(at + BATCH, end)
                found = shard.answer(ids[at:stop], vectors[at - start : stop - start])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["id", "other", "linked"])


def embedding_groups(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                     label_column: str = "label", min_cosine: float = MIN_COSINE,
                     shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """``(id, n_links, component_id)``, one row per row of ``vectors``.

    Rows are linked when labels and lengths are equal and the cosine reaches
    ``min_cosine``; ``n_links`` counts the other rows linked, repeated rows too,
    and ``component_id`` is the smallest id reachable.  Rows without a label,
    and vectors that are null, empty, zero or hold a null, infinite or undefined
    number, link with nothing.  Ids are whole numbers; a null id is kept, but
    links with nothing.  Other columns are not read.
    """
    rows = vectors.select(
        vectors[id_column].cast("long").alias("id"), vectors[label_column].alias("label"),
        vectors[vector_column].cast("array<double>").alias("vector"),
    )
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(
        F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    usable_rows = stored(rows.where(usable))
    distinct = stored(usable_rows.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count(F.lit(1)).alias("weight")))
    group = F.struct("label", F.size("vector").alias("length"))
    sizes = distinct.groupBy(group.alias("_group")).agg(F.ceil(F.count(F.lit(1)) / shard_vectors).cast("int").alias("shards"))
    sized = distinct.withColumn("group", group).join(sizes, F.col("group") == F.col("_group"))
    own = F.pmod(F.xxhash64("rep"), F.col("shards")).cast("int")
    places = F.concat(
        F.array(F.struct(own.alias("shard"), F.lit(0).alias("role"))),
        F.transform(F.sequence(F.lit(0), F.col("shards") - 1), lambda s: F.struct(s.alias("shard"), F.lit(1).alias("role"))),
    )
    dealt = sized.select(F.to_json("group").alias("group"), F.explode(places).alias("at"), "rep", "weight", "vector").select(
        "group", "at.shard", "at.role", "rep", "weight", "vector"
    )
    answers = stored(
        dealt.repartition(shuffle_partitions(vectors.sparkSession), "group", "shard")
        .sortWithinPartitions("group", "shard", "role", "rep")
        .mapInArrow(lambda batches: _search_shards(batches, min_cosine), "id long, other long, linked long")
    )
    counts = answers.groupBy(F.col("id").alias("rep")).agg(F.sum("linked").alias("others"))
    roots = connected_components(answers, "id", "other")
    found = distinct.join(counts, "rep").join(roots.withColumnRenamed("node", "rep"), "rep", "left").select(
        "label", "vector", (F.col("others") + F.col("weight") - 1).alias("n_links"), F.coalesce("root", "rep").alias("component_id")
    )
    return usable_rows.join(found, ["label", "vector"]).select("id", "n_links", "component_id").unionByName(
        rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    )


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every embedding; one vector of each group is kept."""
    groups = embedding_groups(read_table(spark, source_dir, "embeddings"))
    return groups.select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
