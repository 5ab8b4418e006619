"""Clusters of vectors around centroids, found through a vantage-point tree.

Each round builds a tree over the centroids and sends it to all executors.  A
node keeps one centroid and the range of distances from it to the centroids on
either side.  A vector opens the nodes in order of how near their centroids could
be, and stops when the next could only hold ones farther than the best so far.
Nodes that could hold one just as near are opened too, since equally near
centroids go to the smaller number.  All distances compared are exact integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstat.llm.common import read_table, stored
from roadstat.llm.integer_vectors import PARTIAL_SUMS, PartialSums, floor_means, integer_rows, is_finite

LEAF_CENTROIDS = 4
# Vectors that search together; each holds one number for every node of the tree.
SEARCH_ROWS = 4_096
FARTHEST = np.iinfo(np.int64).max


def _squared(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, one column for each centroid."""
    return np.stack([((points - c) ** 2).sum(1) for c in centroids], axis=1)


class CentroidTree:
    """A vantage-point tree over numbered centroids (rows of integers)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        # Numbers looked at in each node, then its sides: node, nearest and farthest centroid from the vantage point.
        self.members: list[np.ndarray] = []
        self.sides: list[list[tuple[int, float, float]]] = []
        self._grow(np.arange(len(centroids)))

    def _grow(self, numbers: np.ndarray) -> int:
        node = len(self.members)
        self.sides.append([])
        if len(numbers) <= LEAF_CENTROIDS:
            self.members.append(numbers)
            return node
        self.members.append(numbers[:1])
        others = numbers[1:]
        distance = np.sqrt(_squared(self.centroids[others], self.centroids[numbers[:1]])[:, 0])
        order = np.argsort(distance, kind="stable")
        for side in np.array_split(order, 2):
            # Ascending numbers, so that the first of equally near ones is the smallest.
            child = self._grow(np.sort(others[side]))
            self.sides[node].append((child, distance[side].min(), distance[side].max()))
        return node

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each point, and its squared distance."""
        parts = [self._search(points[i : i + SEARCH_ROWS]) for i in range(0, len(points), SEARCH_ROWS)]
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        number, best = np.full(len(points), len(self.centroids)), np.full(len(points), FARTHEST)
        # How near the centroids of each open node could be; infinite for nodes that aren't open.
        could = np.full((len(points), len(self.members)), np.inf)
        could[:, 0] = 0
        rows = np.arange(len(points))
        while len(rows):
            node = could[rows].argmin(1)
            # Nodes that could hold an equally near centroid count as well.
            going = could[rows, node] <= np.sqrt(best[rows].astype(float))
            rows, node = rows[going], node[going]
            could[rows, node] = np.inf
            for at in np.unique(node):
                here = rows[node == at]
                distances = _squared(points[here], self.centroids[self.members[at]])
                first = distances.argmin(1)
                found, own = distances[np.arange(len(here)), first], self.members[at][first]
                better = (found < best[here]) | ((found == best[here]) & (own < number[here]))
                best[here[better]], number[here[better]] = found[better], own[better]
                away = np.sqrt(distances[:, 0].astype(float))
                for child, near, far in self.sides[at]:
                    # A billionth less makes up for rounding.
                    could[here, child] = np.maximum(np.maximum(near - away, away - far) - 1e-9 * (far + away), 0)
        return number, best


def first_centroids(vectors: DataFrame, k: int, scale: int, seed: int, id_column: str, vector_column: str) -> np.ndarray:
    """The ``k`` vectors whose ids, behind the seed, have the smallest SHA-256."""
    mark = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_column).cast("string")), 256)
    chosen = vectors.select(mark.alias("mark"), F.col(vector_column).alias("v")).orderBy(F.asc_nulls_last("mark"), "v").limit(k)
    rows = [r["v"] for r in chosen.collect()]
    return np.floor(scale * np.array(rows, np.float64))


def cluster_vectors(
    vectors: DataFrame,
    k: int = 16,
    rounds: int = 3,
    dims: int = 64,
    scale: int = 64,
    seed: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``cluster`` and ``distance`` (squared, in integers of
    ``scale`` to 1), and the final centroids.

    Only vectors of exactly ``dims`` finite components are kept.  Centroids start as
    those whose seeded id hashes are smallest (null ids last), and move to the mean of
    their vectors, rounded down, in each round; one without vectors stays.  Repeated
    rows each count and stay.  With fewer than ``k`` vectors there are as many
    centroids; without any the result has no rows.  Columns named like the new ones are
    replaced.  Components are held within a range that keeps distances in 64 bits, about
    a billion divided by ``scale`` and the square root of ``dims``.
    """
    kept = vectors.where(is_finite(F.col(vector_column)) & (F.size(vector_column) == dims))
    kept = kept.select(*[vectors[c] for c in vectors.columns if c.lower() not in ("cluster", "distance")])
    limit = int((1 << 30) / dims**0.5)
    centroids = np.clip(first_centroids(kept, k, scale, seed, id_column, vector_column), -limit, limit).astype(np.int64)
    context = vectors.sparkSession.sparkContext
    only = kept.select(F.col(vector_column).alias("v"))
    for _ in range(rounds if len(centroids) else 0):
        shared = context.broadcast(CentroidTree(centroids))

        def sums(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            tree = shared.value
            partial = PartialSums(len(tree.centroids), dims)
            for batch in batches:
                points = integer_rows(batch.column(0), dims, scale, limit)
                partial.add(tree.nearest(points)[0], points)
            yield partial.batch()

        for number, mean in floor_means(only.mapInArrow(sums, PARTIAL_SUMS)).items():
            centroids[number] = mean
        shared.destroy()
    shared, at = context.broadcast(CentroidTree(centroids)), kept.columns.index(vector_column)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = shared.value.nearest(integer_rows(batch.column(at), dims, scale, limit))
            columns = [*batch.columns, pa.array(number.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cluster", "distance"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(assigned, f"{schema}, cluster int, distance bigint"), centroids


def embedding_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of every embedding, how far its vectors lie from their centroids
    in all, and a digest of its centroid.  Sums beyond 64 bits are null."""
    found, centroids = cluster_vectors(read_table(spark, source_dir, "embeddings").select("vec_id", "embedding"))
    rows = stored(found.select("vec_id", "cluster", "distance"))
    # One row for each centroid.
    inertia = {r[0]: r[1] for r in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    fitting = lambda total: int(total) if total < 1 << 63 else None
    digests = [
        (number, fitting(total), fitting(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[number])).encode()).hexdigest())
        for number, total in inertia.items()
    ]
    own = spark.createDataFrame(digests, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return rows.join(F.broadcast(own), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
