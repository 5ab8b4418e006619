"""Codes and clusters of vectors, against searches of every entry and centroid."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from roadstat.llm import centroid_clusters as C
from roadstat.llm import vector_codes as V

from ..conftest import table_folder

SCHEMA = "vec_id long, embedding array<float>, label int, Cluster string, code string"


def nearest(points, centres):
    """Every squared distance, in integers of any size; ties to the first."""
    distances = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, c)) for c in centres] for p in points]
    return [min(range(len(d)), key=d.__getitem__) for d in distances], [min(d) for d in distances]


def moved(points, own, centres):
    out = []
    for k, centre in enumerate(centres):
        members = [p for p, o in zip(points, own) if o == k]
        out.append([sum(int(p[i]) for p in members) // len(members) for i in range(len(centre))] if members else centre)
    return out


def integers(vector, scale):
    return [int(np.floor(scale * float(np.float32(x)))) for x in vector]


def odd_vectors(dims, rows=150):
    """Few distinct values, so that many distances are equal, and rows that can't be used."""
    rng = np.random.default_rng(5)
    found = [(k, [float(x) for x in rng.integers(-2, 3, dims) / 64], k % 3 or None) for k in range(rows)]
    found += [(k + 1000, found[3][1], None) for k in range(40)] + [(7000, found[5][1], 1)] * 3
    unusable = [None, [], [None] * dims, [float("nan")] * dims, [float("inf")] + [0.0] * (dims - 1), [0.5] * (dims - 1)]
    return found, [(9000 + k, v, 1) for k, v in enumerate(unusable)]


@pytest.mark.parametrize("count", [1, 5, 16, 70])
def test_tree_finds_the_nearest_centroid_of_every_point(count):
    rng = np.random.default_rng(count)
    centroids, points = rng.integers(-3, 4, (count, 5)), rng.integers(-4, 5, (500, 5))
    number, distance = C.CentroidTree(centroids).nearest(points)
    assert (list(number), list(distance)) == nearest(points, centroids)
    number, distance = V.nearest_entries(points, centroids)
    assert (list(number), list(distance)) == nearest(points, centroids)


def test_clusters_equal_a_search_of_every_centroid(spark):
    usable, unusable = odd_vectors(64)
    table = spark.createDataFrame([(*r, "own", None) for r in usable + unusable], SCHEMA)
    found, centroids = C.cluster_vectors(table, k=16, rounds=3)
    assert found.columns == ["vec_id", "embedding", "label", "code", "cluster", "distance"]
    points = [integers(v, 64) for _, v, _ in usable]
    order = sorted(range(len(usable)), key=lambda i: hashlib.sha256(f"1:{usable[i][0]}".encode()).hexdigest())
    centres = [points[i] for i in order[:16]]
    for _ in range(3):
        centres = moved(points, nearest(points, centres)[0], centres)
    assert centroids.tolist() == centres
    own, distance = nearest(points, centres)
    expected = sorted(zip([r[0] for r in usable], own, distance))
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in found.collect()) == expected


def test_codes_equal_a_search_of_every_entry(spark):
    usable, unusable = odd_vectors(16)
    table = spark.createDataFrame([(*r, "own", "old") for r in usable + unusable], SCHEMA)
    books = V.learn_codebooks(table, parts=4, entries=8, rounds=3, scale=100)
    points = [integers(v, 100) for _, v, _ in usable]
    codes, errors = [""] * len(points), [0] * len(points)
    for part in range(4):
        own = [p[4 * part : 4 * part + 4] for p in points]
        book = own[:8]
        for _ in range(3):
            book = moved(own, nearest(own, book)[0], book)
        assert books[part].tolist() == book
        for i, (entry, error) in enumerate(zip(*nearest(own, book))):
            codes[i], errors[i] = f"{codes[i]}{entry:02x}", errors[i] + error
    found = V.encode_vectors(table, books, scale=100).collect()
    assert sorted((r["vec_id"], r["code"], r["code_error"]) for r in found) == sorted(zip([r[0] for r in usable], codes, errors))
    row = found[0]
    near = V.decode(row["code"], books, scale=100)
    assert ((np.floor(100 * np.array(row["embedding"])) - 100 * near) ** 2).sum() == pytest.approx(row["code_error"])


def test_tables_without_vectors(spark):
    for rows in ([], [(1, None, None, None, None)]):
        table = spark.createDataFrame(rows, SCHEMA)
        found, centroids = C.cluster_vectors(table)
        assert found.count() == 0 and len(centroids) == 0
        assert V.encode_vectors(table, V.learn_codebooks(table)).count() == 0


def test_huge_components_are_held_in_range(spark):
    table = spark.createDataFrame([(k, [x] * 64, 1, None, None) for k, x in enumerate([3e38, -3e38, 0.0])], SCHEMA)
    found, _ = C.cluster_vectors(table, k=2)
    assert all(r["distance"] >= 0 for r in found.collect())
    assert all(r["code_error"] == 0 for r in V.encode_vectors(table, V.learn_codebooks(table)).collect())


def test_embedding_reports_cover_every_usable_vector(spark):
    folder = table_folder("odd")
    usable = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).where("embedding is not null").count()
    clusters = C.embedding_clusters(spark, folder).collect()
    assert len(clusters) == usable and sum(r["distance"] for r in clusters) == clusters[0]["inertia"]
    codes = V.embedding_codes(spark, folder).collect()
    assert len(codes) == usable and {len(r["code"]) for r in codes} == {16}
