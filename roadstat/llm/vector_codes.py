"""Short codes for vectors: each part is replaced by the nearest entry of a codebook.

The nearest entry is searched by component sums.  The squared gap between the sums
of a part and of an entry, divided by the number of components, is never more than
their squared distance.  So the search starts at the entries whose sums lie next to
the part's own, moves outwards, and ends once that quotient exceeds the best distance
found.  All of it is in integers, so no entry is missed by rounding.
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

# Above any gap between sums; its square fits 64 bits.
NO_ENTRY = 1 << 31


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for each point, ties to the lower index, and its
    squared distance."""
    dims = book.shape[1]
    order = np.argsort(book.sum(1), kind="stable")
    # An unreachable sum at either end spares checks of the bounds.
    sums = np.concatenate(([-NO_ENTRY * 2], book.sum(1)[order], [NO_ENTRY * 2]))
    own = points.sum(1)
    above = np.searchsorted(sums, own)
    below = above - 1
    index, best = np.full(len(points), len(book)), np.full(len(points), np.iinfo(np.int64).max // dims)
    rows = np.arange(len(points))
    while len(rows):
        up, down = sums[above[rows]] - own[rows], own[rows] - sums[below[rows]]
        gap, upward = np.minimum(np.minimum(up, down), NO_ENTRY), up <= down
        going = (gap < NO_ENTRY) & (gap**2 <= best[rows] * dims)
        rows, upward = rows[going], upward[going]
        entry = order[np.where(upward, above[rows], below[rows]) - 1]
        above[rows[upward]] += 1
        below[rows[~upward]] -= 1
        distance = ((points[rows] - book[entry]) ** 2).sum(1)
        better = (distance < best[rows]) | ((distance == best[rows]) & (entry < index[rows]))
        index[rows[better]], best[rows[better]] = entry[better], distance[better]
    return index, best


def _component_limit(width: int) -> int:
    """How large components may be for squared gaps of sums to fit 64 bits."""
    return (1 << 29) // width


def _nearest_parts(points: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the nearest entries, one column for each part, and the summed distances."""
    parts = points.reshape(len(points), len(books), -1)
    found = [nearest_entries(parts[:, p], books[p]) for p in range(len(books))]
    return np.stack([f[0] for f in found], axis=1), np.sum([f[1] for f in found], axis=0)


def usable_vectors(vectors: DataFrame, parts: int, id_column: str, vector_column: str) -> tuple[DataFrame, int]:
    """The vectors that can be coded, and their length.

    Their components are finite, and they are as long as the one with the smallest id
    among those that can be cut into ``parts`` equal parts."""
    size = F.size(vector_column)
    whole = vectors.where(is_finite(F.col(vector_column)) & (size > 0) & (size % parts == 0))
    first = whole.select(F.col(id_column).alias("id"), size.alias("dims")).orderBy(F.asc_nulls_last("id"), "dims").first()
    dims = first["dims"] if first else parts
    return whole.where(size == dims), dims


def learn_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> np.ndarray:
    """Codebooks as integers, by part, entry and position within the part.

    Each starts as that part of the vectors with the smallest ids (null ids last), one
    for each of at most 256 ``entries``.  In every round an entry moves to the mean of
    the parts nearest to it, rounded down; an entry without parts stays.  With fewer
    vectors there are as many entries, and without any there are none.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits, so a codebook has 1 to 256 entries")
    usable, dims = usable_vectors(vectors, parts, id_column, vector_column)
    width, limit = dims // parts, _component_limit(dims // parts)
    only = usable.select(F.col(id_column).alias("id"), F.col(vector_column).alias("v"))
    first = [r["v"] for r in only.orderBy(F.asc_nulls_last("id"), "v").limit(entries).collect()]
    start = np.clip(np.floor(scale * np.array(first, np.float64).reshape(len(first), dims)), -limit, limit).astype(np.int64)
    books = start.reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def sums(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            books = shared.value
            partial = PartialSums(books.shape[0] * books.shape[1], width)
            for batch in batches:
                points = integer_rows(batch.column(0), dims, scale, limit)
                index, _ = _nearest_parts(points, books)
                numbers = index + np.arange(parts) * books.shape[1]
                partial.add(numbers.ravel(), points.reshape(-1, width))
            yield partial.batch()

        books = books.copy()
        for number, mean in floor_means(only.select("v").mapInArrow(sums, PARTIAL_SUMS)).items():
            books[number // books.shape[1], number % books.shape[1]] = mean
        shared.destroy()
    return books


def encode_vectors(
    vectors: DataFrame, books: np.ndarray, scale: int = 4096, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """``vectors`` with ``code``, two hex digits for each part, and ``code_error``, the
    squared distance to what the code stands for in integers of ``scale`` to 1.

    Vectors that are null, hold null or non-finite components, or have another length
    than the codebooks are left out; without codebook entries all are.  Repeated rows
    stay repeated, and columns named like the new ones are replaced.  Components are held
    within about half a billion, divided by ``scale`` and the width of a part.
    """
    parts, width = len(books), books.shape[2]
    dims, limit = parts * width, _component_limit(width)
    usable = vectors.where(is_finite(F.col(vector_column)) & (F.size(vector_column) == (dims if books.shape[1] else -2)))
    usable = usable.select(*[vectors[c] for c in vectors.columns if c.lower() not in ("code", "code_error")])
    shared, at = vectors.sparkSession.sparkContext.broadcast(books), usable.columns.index(vector_column)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, error = _nearest_parts(integer_rows(batch.column(at), dims, scale, limit), shared.value)
            codes = pa.array([row.tobytes().hex() for row in index.astype(np.uint8)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, codes, pa.array(error)], [*batch.schema.names, "code", "code_error"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in usable.schema)
    return usable.mapInArrow(coded, f"{schema}, code string, code_error bigint")


def decode(code: str, books: np.ndarray, scale: int = 4096) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(code))]) / scale


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The code of every embedding, its error, the error of its label in all, and a
    digest of the codebooks.  Sums beyond 64 bits are null."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "label", "embedding")
    books = learn_codebooks(vectors)
    rows = stored(encode_vectors(vectors, books).select("vec_id", "label", "code", F.col("code_error").alias("error")))
    labels = rows.groupBy(F.col("label").alias("own")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
