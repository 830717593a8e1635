"""Words of text batches as 64-bit fingerprints, computed on the raw UTF-8 bytes.

A batch is handled in blocks of half a megabyte, so working memory follows the
block size and the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a block of texts; text ``i`` owns words ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def byte_table(lower: bool = False, letters_only: bool = False) -> np.ndarray:
    """Map every byte to itself or to a separator.

    Separators are the ASCII white space characters, and with ``letters_only``
    every ASCII character but letters and digits. ``lower`` folds A-Z.
    """
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    if letters_only:
        table[[b for b in range(128) if not chr(b).isalnum()]] = SPACE
    table[9:14] = SPACE
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, modulo 2 ** 64."""
    known = _POWERS.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n + 1, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of values[start:end] for every span; equal spans have equal fingerprints."""
    n = len(values)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.multiply(values, _powers(_BASE, n)[:n], out=sums[1:])
    np.cumsum(sums, out=sums)
    back = _powers(pow(_BASE, -1, 1 << 64), n)
    return mix((sums[ends] - sums[starts]) * back[starts])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``block_bytes`` each; a longer text gets a range of its own.

    After the last range, memory that Arrow keeps for reuse goes back to the system, as
    the worker process stays alive next to those of later tasks.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > block_bytes:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)
    pa.default_memory_pool().release_unused()


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and where each text begins; null texts are empty."""
    raw = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(raw.buffers()[1], dtype=np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = raw.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, table: np.ndarray) -> Words:
    """Split a block of texts at the separators of ``table`` and fingerprint each word."""
    data, offsets = flat_bytes(texts)
    data = table[data]
    inside = data != SPACE
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    bounds = np.searchsorted(starts, offsets)
    values = data.astype(np.uint64)
    values += np.uint64(1)
    return Words(span_hashes(values, starts, ends), bounds, starts, ends, data)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Every word position from which ``width`` words of the same text follow."""
    counts = np.diff(bounds)
    last = np.repeat(bounds[1:], counts)
    at = np.arange(bounds[0], bounds[-1])
    return at[at + width <= last]
