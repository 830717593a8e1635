"""Compress integer vectors to one byte per part by codebooks learned from all of them.

Vectors are cut into equal parts, and each part is replaced by the nearest entry
of its position's codebook. The distinct parts of a batch, in lexicographic order,
are the leaves of a trie with one level per dimension. Going through it depth first,
the squared distances from a prefix to all entries are summed once and shared by
every part that begins with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Leaves whose distances are held at a time.
LEAVES = 4096
#: Largest component whose squared differences surely fit 64 bits when summed.
LARGEST = 1 << 28


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry and squared distance to it, for distinct parts in lexicographic order.

    Of equally near entries the first counts.
    """
    best, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
    for a in range(0, len(parts), LEAVES):
        leaves = parts[a:a + LEAVES]
        opens = np.ones(leaves.shape, bool)
        opens[1:] = np.logical_or.accumulate(leaves[1:] != leaves[:-1], axis=1)
        prefix, sums = np.zeros(len(leaves), np.int64), np.zeros((1, len(entries)), np.int64)
        for depth in range(parts.shape[1]):
            first = np.flatnonzero(opens[:, depth])
            sums = sums[prefix[first]] + (leaves[first, depth, None] - entries[:, depth]) ** 2
            prefix = np.cumsum(opens[:, depth]) - 1
        best[a:a + LEAVES] = sums.argmin(axis=1)
        distance[a:a + LEAVES] = sums[np.arange(len(leaves)), best[a:a + LEAVES]]
    return best, distance


def distinct_parts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct rows in lexicographic order, the place of each row among them, and how often each occurs."""
    order = np.lexsort(values.T[::-1])
    ordered = values[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.diff(np.flatnonzero(new), append=len(values))


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    flat, sizes = column.flatten().to_numpy(), np.diff(column.offsets.to_numpy())
    if (sizes != width).any():
        raise ValueError(f"all vectors must have {width} components, as the first ones have")
    if np.abs(flat).max(initial=0) > LARGEST:
        raise ValueError(f"scaled components must not exceed {LARGEST}")
    return flat.reshape(-1, width)


def _sum_parts(books: np.ndarray):
    count, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros(books.shape, np.int64), np.zeros((count, size), np.int64)
        for batch in batches:
            values = _vectors(batch.column(0), count * width)
            for p in range(count if len(values) else 0):
                parts, _, times = distinct_parts(values[:, p * width:(p + 1) * width])
                best, _ = nearest_entries(parts, books[p])
                np.add.at(totals[p], best, parts * times[:, None])
                np.add.at(members[p], best, times)
        at = np.indices(books.shape).reshape(3, -1)
        used = np.repeat(members.ravel(), width) > 0
        yield pa.record_batch([*(pa.array(a[used]) for a in (*at, totals.ravel(), np.repeat(members.ravel(), width)))],
                              names=["part", "entry", "position", "total", "members"])

    return run


def _encode(books: np.ndarray):
    count, _, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _vectors(batch.column(1), count * width)
            codes, error = np.zeros((len(values), count), np.uint8), np.zeros(len(values), np.int64)
            for p in range(count if len(values) else 0):
                parts, place, _ = distinct_parts(values[:, p * width:(p + 1) * width])
                best, distance = nearest_entries(parts, books[p])
                codes[:, p] = best[place]
                error += distance[place]
            yield pa.record_batch([batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                                  names=["rest", "code", "error"])

    return run


def whole_number_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 256) -> DataFrame:
    """Turn each component x of ``vector`` into floor(``scale`` * x).

    Rows whose vector is null or holds null or non-finite components are dropped.
    """
    x = F.col(vector).cast("array<double>")
    fine = F.forall(x, lambda e: F.coalesce(~F.isnan(e) & (F.abs(e) < float("inf")), F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & fine).withColumn(
        vector, F.transform(x, lambda e: F.floor(e * scale).cast("long")))


def learn_codebooks(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 16,
                    entries: int = 64, rounds: int = 2) -> np.ndarray:
    """Learn codebooks [part, entry, position] from whole-number vectors.

    They start as the parts of the ``entries`` rows with the smallest keys (null keys
    last, equal keys by vector). In each round every part of every row goes to its
    nearest entry, and each entry becomes the floor of its parts' mean; entries
    without parts stay. With fewer rows there are fewer entries, and without rows
    none. Tasks send only sums per entry. Vectors of unequal length, a length that
    ``parts`` does not divide, and components beyond ``LARGEST`` are errors.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte holds 1 to 256 entries")
    first = vectors.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    width, odd = divmod(len(first[0][0]) if first else 0, parts)
    if odd or any(len(row[0]) != width * parts for row in first):
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    books = np.array([row[0] for row in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if books.size else 0):
        sums = vectors.select(vector).mapInArrow(
            _sum_parts(books), "part long, entry long, position long, total long, members long")
        for row in sums.groupBy("part", "entry", "position").agg(F.sum("total"), F.sum("members")).collect():
            books[row[0], row[1], row[2]] = row[3] // row[4]
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Replace whole-number vectors by ``code``, one byte per part, and ``error``, the squared distance lost.

    Bytes are entry numbers from 0; of equally near entries the first is taken.
    All other columns pass through, except that ones named ``code`` or ``error`` are
    replaced. Repeated rows and null keys stay. Codebooks without entries give no rows.
    """
    rest = [c for c in vectors.columns if c not in (vector, "code", "error")]
    given = vectors.select(F.struct(*rest).alias("rest"), F.col(vector))
    row = given.drop(vector).schema.add("code", "binary").add("error", "long")
    if not books.size:
        return vectors.where("false").select(*rest, F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error"))
    return given.mapInArrow(_encode(books), row).select("rest.*", "code", "error")
