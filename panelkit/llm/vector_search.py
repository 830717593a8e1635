"""Exact inner-product search over bit slices of integer vectors.

A block of vectors is stored by attribute and bit: slice (d, b) holds bit b of
attribute d for every row, one bit per row. A query adds the slices, each shifted
by the bits of its own attribute, with bitmap arithmetic, so one machine word
scores 64 rows. The best rows are then read off from the highest bit of the sums
downward, and rows that tie at the boundary are settled by key.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one index block and queries of one query block.
INDEX_ROWS, QUERY_ROWS = 16384, 256


def _blocks(batch: pa.RecordBatch, rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and vectors in key order, split by vector length and number of rows."""
    keys, vectors = batch.column(0).to_numpy(), batch.column(1)
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy()
    ends = np.cumsum(sizes)
    for size in np.unique(sizes):
        own = np.flatnonzero(sizes == size)
        own = own[np.argsort(keys[own], kind="stable")]
        for a in range(0, len(own), rows):
            part = own[a:a + rows]
            yield keys[part], flat[(ends[part] - size)[:, None] + np.arange(size)]


def slice_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least value of each attribute, and slices [attribute, bit, word] of what lies above it."""
    least = values.min(axis=0)
    above = (values - least).T
    bits = max(1, int(above.max(initial=0)).bit_length())
    words = -(-values.shape[0] // 64)
    slices = np.zeros((values.shape[1], bits, words * 8), np.uint8)
    for b in range(bits):
        packed = np.packbits((above >> b & 1).astype(np.uint8), axis=1, bitorder="little")
        slices[:, b, :packed.shape[1]] = packed
    return least, slices.view(np.uint64)


def add_slices(slices: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Bits [level, word] of the sums of |query| times the slices; negative attributes count complemented."""
    levels: dict[int, list[np.ndarray]] = defaultdict(list)
    for sign, turned in ((1, slices), (-1, ~slices)):
        size = np.maximum(sign * query, 0)
        for k in range(int(size.max(initial=0)).bit_length()):
            used = np.flatnonzero(size >> k & 1)
            for b in range(slices.shape[1] if len(used) else 0):
                levels[b + k].append(turned[used, b])
    out, level = [], 0
    while levels and level <= max(levels):
        stack = np.concatenate(levels.pop(level, [np.zeros((1, slices.shape[2]), np.uint64)]))
        # Three bitmaps of one weight become one of that weight and one of twice the weight.
        while len(stack) > 1:
            third = -(-len(stack) // 3)
            stack = np.concatenate([stack, np.zeros((3 * third - len(stack), stack.shape[1]), np.uint64)])
            a, b, c = stack[:third], stack[third:2 * third], stack[2 * third:]
            either = a ^ b
            levels[level + 1].append((a & b) | (c & either))
            stack = either ^ c
        out.append(stack[0])
        level += 1
    return np.array(out) if out else np.zeros((1, slices.shape[2]), np.uint64)


def top_rows(sums: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the k largest sums among the allowed rows; of equal ones the first rows."""
    certain, open_rows = np.zeros_like(allowed), allowed.copy()
    left = k
    for bits in sums[::-1]:
        higher = open_rows & bits
        n = int(np.bitwise_count(higher).sum())
        if n >= left:
            open_rows = higher
        else:
            certain |= higher
            left -= n
            open_rows &= ~bits

    def rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))

    return np.concatenate([rows(certain), rows(open_rows)[:left]])


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, values in _blocks(batch, INDEX_ROWS):
            least, slices = slice_bits(values)
            yield pa.record_batch([pa.array([values.shape[1]], pa.int32()), pa.array([slices.shape[1]], pa.int32()),
                                   pa.array([keys.tobytes()]), pa.array([least.tobytes()]), pa.array([slices.tobytes()])],
                                  names=["width", "bits", "keys", "least", "slices"])


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, values in _blocks(batch, QUERY_ROWS):
            yield pa.record_batch([pa.array([values.shape[1]], pa.int32()), pa.array([keys.tobytes()]),
                                   pa.array([values.tobytes()])], names=["width", "query_keys", "queries"])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, least = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["least"], np.int64)
                slices = np.frombuffer(row["slices"], np.uint64).reshape(row["width"], row["bits"], -1)
                queries = np.frombuffer(row["queries"], np.int64).reshape(-1, row["width"])
                every = np.zeros(slices.shape[2] * 64, np.uint8)
                every[:len(keys)] = 1
                found: list[list[np.ndarray]] = [[], [], []]
                for key, query in zip(np.frombuffer(row["query_keys"], np.int64), queries):
                    allowed = every.copy()
                    allowed[:len(keys)][keys == key] = 0
                    sums = add_slices(slices, query)
                    best = top_rows(sums, np.packbits(allowed, bitorder="little").view(np.uint64), k)
                    bits = sums[:, best // 64] >> (best % 64).astype(np.uint64) & np.uint64(1)
                    total = (bits.astype(np.int64) << np.arange(len(sums))[:, None]).sum(axis=0)
                    # Take back what the shift to zero and the complements have added.
                    turned = np.minimum(query, 0).sum() * ((1 << row["bits"]) - 1)
                    for column, part in zip(found, (np.full(len(best), key), keys[best], total + turned + query @ least)):
                        column.append(part)
                yield pa.record_batch([pa.array(np.concatenate(c), pa.int64()) for c in found],
                                      names=["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: the ``k`` rows with the largest inner product for each query.

    Components become floor(``scale`` * x). Queries are the rows for which
    ``is_query`` holds; a row is never its own neighbour, nor is another row with
    its key. Equal scores rank by smaller key. Rows whose key or vector is null, or
    whose vector has null or non-finite components, take no part, and vectors are
    compared with those of their own length only. Rows that repeat a key count
    each. Blocks of queries meet blocks of the index, so no task needs either whole.
    """
    x = F.col("v")
    fine = F.forall(x, lambda e: F.coalesce(~F.isnan(e) & (F.abs(e) < float("inf")), F.lit(False)))
    clean = (vectors.select(F.col(key).cast("long").alias("key"), F.col(vector).cast("array<double>").alias("v"),
                            F.coalesce(is_query, F.lit(False)).alias("asks"))
             .where("key is not null and size(v) > 0").where(fine)
             .withColumn("v", F.transform("v", lambda e: F.floor(e * scale).cast("long"))))
    index = clean.select("key", "v").mapInArrow(
        _index, "width int, bits int, keys binary, least binary, slices binary").withColumn(
        "part", F.monotonically_increasing_id()).checkpoint()
    queries = clean.where("asks").select("key", "v").coalesce(8).mapInArrow(
        _query_blocks, "width int, query_keys binary, queries binary")
    # Every index block asks for all query blocks of its width; only blocks, never single rows, are repeated.
    wanted = index.select("part", "width").join(queries, "width")
    pairs = index.drop("width").join(wanted, "part").repartition(F.col("part"), F.xxhash64("query_keys"))
    found = pairs.select("width", "bits", "keys", "least", "slices", "query_keys", "queries").mapInArrow(
        _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
