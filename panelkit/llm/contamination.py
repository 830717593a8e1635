"""Find benchmark passages in training text with a positional inverted index.

The index is split by document: every task indexes its own block of texts, with
one sorted list of word positions per term. A passage is looked up from its
rarest term outwards: the positions of that term, moved back by its place in
the passage, are the candidate starts, and each further term removes the
candidates that its own list does not contain at the right offset. With slack,
a term may stand up to that many words away, which gives proximity matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import byte_table, text_blocks, words_of

#: Benchmark items go to the tasks in blocks of about this many bytes of text.
ITEM_BLOCK_BYTES = 8 << 20
#: Every index part is searched for all passages, so parts are larger than other operators' blocks of text.
PART_BYTES = 2 << 20
_POSITION_BITS = 40


class Passages(NamedTuple):
    """Distinct passages as term numbers, padded with -1, and the items that hold each one."""

    terms: np.ndarray
    windows: np.ndarray
    item_of: np.ndarray
    window_of: np.ndarray


def passages_of(items: pa.Array, width: int) -> Passages:
    """Every run of ``width`` words of every item; a shorter item is one passage."""
    words = words_of(items, byte_table(lower=True, letters_only=True))
    terms, numbers = np.unique(words.hashes, return_inverse=True)
    rows, owners = [], []
    for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        if b - a >= width:
            rows.append(np.lib.stride_tricks.sliding_window_view(numbers[a:b], width))
        elif b > a:
            rows.append(np.concatenate([numbers[a:b], np.full(width - (b - a), -1)])[None])
        else:
            continue
        owners.append(np.full(len(rows[-1]), i))
    if not rows:
        return Passages(terms, np.zeros((0, width), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    windows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    links = np.unique(np.stack([which.ravel(), np.concatenate(owners)], axis=1), axis=0)
    return Passages(terms, windows, links[:, 1], links[:, 0])


def find_passages(postings: np.ndarray, sizes: np.ndarray, passages: Passages, slack: int = 0):
    """All places of the passages in one index part, as (passage, position of its first word).

    ``postings`` holds term << 40 | position in order, ``sizes`` the length of each
    term's list.
    """
    windows = passages.windows
    used = windows >= 0
    rarity = np.where(used, sizes[windows], np.iinfo(np.int64).max)
    order = np.argsort(rarity, axis=1, kind="stable")
    begins = np.concatenate([[0], np.cumsum(sizes)])
    # A passage with a term that this part lacks cannot occur here.
    alive = np.flatnonzero(rarity.min(axis=1, initial=1) > 0)
    rarest = order[alive, 0]
    term = windows[alive, rarest]
    counts = sizes[term]
    which = np.repeat(alive, counts)
    step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    mask = np.int64((1 << _POSITION_BITS) - 1)
    start = (postings[np.repeat(begins[term], counts) + step] & mask) - np.repeat(rarest, counts)
    which, start = which[start >= 0], start[start >= 0]
    for rank in range(1, windows.shape[1]):
        place = order[which, rank]
        asked = used[which, place]
        wanted = (windows[which, place] << _POSITION_BITS) | (start + place)
        low = np.searchsorted(postings, wanted - np.minimum(slack, start + place))
        found = postings[np.minimum(low, len(postings) - 1)]
        keep = ~asked | ((low < len(postings)) & (found <= wanted + slack))
        which, start = which[keep], start[keep]
    return which, start


def _part_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word fingerprints of an index part and where each text's words begin, read in smaller blocks of text."""
    parts = [words_of(texts[a:b], table)[:2] for a, b in text_blocks(texts)]
    return np.concatenate([h for h, _ in parts]), np.cumsum(np.concatenate([[0], *(np.diff(bounds) for _, bounds in parts)]))


def _search(passages, width: int, slack: int):
    table = byte_table(lower=True, letters_only=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, names = Passages(*passages.value[0]), passages.value[1]
        lengths = (known.windows >= 0).sum(axis=1)
        links = np.searchsorted(known.window_of, np.arange(len(known.windows) + 1))
        for batch in batches:
            rest, texts, earlier_spans, earlier_items = (
                batch.column(batch.schema.get_field_index(c)) for c in ("rest", "text", "spans", "items"))
            for a, b in text_blocks(texts, PART_BYTES):
                hashes, bounds = _part_words(texts[a:b], table)
                spans = [[(x["start"], x["end"]) for x in row] for row in earlier_spans[a:b].to_pylist()]
                items = [set(row) for row in earlier_items[a:b].to_pylist()]
                if len(known.terms) and len(hashes):
                    number = np.minimum(np.searchsorted(known.terms, hashes), len(known.terms) - 1)
                    at = np.flatnonzero(known.terms[number] == hashes)
                    # One unused position between texts keeps matches inside a text.
                    row = np.searchsorted(bounds, at, side="right") - 1
                    gap = width + slack + 1
                    postings = np.sort((number[at].astype(np.int64) << _POSITION_BITS) | (at + row * gap))
                    sizes = np.bincount(number[at], minlength=len(known.terms))
                    which, start = find_passages(postings, sizes, known, slack)
                    shifted = bounds[:-1] + np.arange(b - a) * gap
                    row = np.searchsorted(shifted, start, side="right") - 1
                    for w, s, r in zip(which.tolist(), (start - shifted[row]).tolist(), row.tolist()):
                        spans[r].append((s, s + int(lengths[w])))
                        items[r].update(names[i] for i in known.item_of[links[w]:links[w + 1]])
                merged = [_merge(x) for x in spans]
                yield pa.record_batch([
                    rest[a:b], texts[a:b],
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.array([[{"start": s, "end": e} for s, e in x] for x in merged],
                             pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array([sorted(x) for x in items], pa.list_(pa.string()))],
                    names=["rest", "text", "n_words", "spans", "items"])

    return run


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                       item_text: str = "text", width: int = 10, slack: int = 0) -> DataFrame:
    """Mark the words of ``docs`` that repeat ``width`` consecutive words of a benchmark item.

    Returns ``docs`` with ``n_words``, ``spans`` (merged hit ranges of word
    numbers, end exclusive) and ``items`` (sorted distinct keys, as strings, of
    the items found). Words are runs of letters, digits and non-ASCII characters,
    with A-Z folded. An item of fewer words is one passage; an item without
    words, a null one too, is never found. A null text has no words. ``slack``
    above 0 also accepts passages whose terms stand up to so many words from
    their place. Input columns named like the new ones are dropped.

    Items reach the tasks in blocks of bounded size, one pass over the texts for
    each block, so a benchmark of any size fits in memory.
    """
    made = ("n_words", "spans", "items")
    rest = [c for c in docs.columns if c != text and c not in made]
    found = docs.select(F.struct(*rest).alias("rest"), F.col(text).cast("string").alias("text"),
                        F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    row = found.schema
    names = items.select(F.col(item_key).cast("string").alias("name"), F.col(item_text).cast("string").alias("text")
                         ).where("name is not null and text is not null")
    blocks = (names.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BLOCK_BYTES + 1
    for block in range(blocks):
        part = names.where(F.pmod(F.xxhash64("name", "text"), F.lit(blocks)) == block).toArrow()
        # Broadcasts name classes instead of carrying them, so only plain values go in.
        known = (tuple(passages_of(part["text"].combine_chunks(), width)), part["name"].to_pylist())
        if block:
            found = found.checkpoint()
        found = found.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(known), width, slack), row)
    return found.select(*[F.col("text").alias(text) if c == text else F.col("rest")[c].alias(c)
                          for c in docs.columns if c not in made], *made)
