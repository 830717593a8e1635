"""Remove passages that occur more than once in a corpus.

Suffixes (positions from which a text goes on) are split over the cluster by
prefixes of growing length, as in a suffix tree built in parts. Suffixes that
are alone under a short prefix cannot repeat and leave early; the others are
split again by their full window. A node of the tree at that depth with two or
more suffixes below it is a repeat, and all its places are removed.

The short level tests one prefix for a run of neighbouring windows: of the
prefixes inside a window, the one with the smallest fingerprint. Equal windows
choose equal prefixes, so no repeat is lost. If all runs under a prefix read the
same, the whole run repeats and its windows need no test of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from panelkit.llm.words import Words, byte_table, span_hashes, text_blocks, window_starts, words_of

ROW_KEY = "_text_key"
#: A run is stored as its first window times this, plus its number of windows.
RUN_LIMIT = 1 << 16


class Runs(NamedTuple):
    """Neighbouring windows that choose the same prefix."""

    starts: np.ndarray
    sizes: np.ndarray
    prefixes: np.ndarray


def _runs(words: Words, window: int, short: int) -> Runs:
    starts = window_starts(words.bounds, window)
    if not len(starts):
        return Runs(starts, starts, np.zeros(0, np.uint64))
    at = np.arange(len(words.hashes) - short + 1)
    prefixes = span_hashes(words.hashes, at, at + short)
    choices = np.lib.stride_tricks.sliding_window_view(prefixes, window - short + 1)
    chosen = choices.argmin(axis=1)[starts] + starts
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    return Runs(starts[first], np.diff(np.append(first, len(starts))), prefixes[chosen[first]])


def _short_level(window: int, short: int):
    table = byte_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0).to_numpy(), batch.column(1)
            for a, b in text_blocks(texts):
                words = words_of(texts[a:b], table)
                runs = _runs(words, window, short)
                row = np.searchsorted(words.bounds, runs.starts, side="right") - 1
                whole = span_hashes(words.hashes, runs.starts, runs.starts + runs.sizes + window - 1)
                yield pa.record_batch([
                    pa.array(runs.prefixes.view(np.int64)), pa.array(whole.view(np.int64)), pa.array(keys[a:b][row]),
                    pa.array((runs.starts - words.bounds[row]) * RUN_LIMIT + runs.sizes)],
                    names=["prefix", "whole", ROW_KEY, "run"])

    return run


def _windows(bounds: np.ndarray, runs: pa.ListArray) -> np.ndarray:
    """Word numbers in the block of all windows of the given runs."""
    packed = runs.flatten().to_numpy()
    first = np.repeat(bounds[:-1], np.diff(runs.offsets.to_numpy())) + packed // RUN_LIMIT
    sizes = packed % RUN_LIMIT
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _full_level(window: int):
    table = byte_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, mixed = (batch.column(batch.schema.get_field_index(c)) for c in (ROW_KEY, "text", "mixed"))
            keys = keys.to_numpy()
            for a, b in text_blocks(texts):
                words = words_of(texts[a:b], table)
                starts = _windows(words.bounds, mixed[a:b])
                row = np.searchsorted(words.bounds, starts, side="right") - 1
                yield pa.record_batch([
                    pa.array(span_hashes(words.hashes, starts, starts + window).view(np.int64)),
                    pa.array(keys[a:b][row]), pa.array((starts - words.bounds[row]) * RUN_LIMIT + 1)],
                    names=["prefix", ROW_KEY, "run"])

    return run


def _cut(window: int):
    table = byte_table()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest, texts, whole, single = (batch.column(batch.schema.get_field_index(c))
                                          for c in ("rest", "text", "whole", "single"))
            for a, b in text_blocks(texts):
                words = words_of(texts[a:b], table)
                starts = np.concatenate([_windows(words.bounds, whole[a:b]), _windows(words.bounds, single[a:b])])
                edge = np.bincount(starts, minlength=len(words.hashes) + 1)
                edge -= np.bincount(starts + window, minlength=len(edge))
                hit = np.cumsum(edge[:-1]) > 0
                below = np.concatenate([[0], np.cumsum(hit)])
                gone = below[words.bounds[1:]] - below[words.bounds[:-1]]
                out = [_without(text, words, hit, first, last) if n else text for text, n, first, last in zip(
                    texts[a:b].to_pylist(), gone, words.bounds[:-1], words.bounds[1:])]
                yield pa.record_batch([rest[a:b], pa.array(out, pa.string()), pa.array(np.diff(words.bounds), pa.int64()),
                                       pa.array(gone, pa.int64())],
                                      names=["rest", "text", "total_words", "removed_words"])

    return run


def _without(text: str, words, hit: np.ndarray, first: int, last: int) -> str:
    """The text without the hit words; white space before each kept word stays."""
    raw = text.encode()
    shift = int(words.starts[first]) - (len(raw) - len(raw.lstrip(b" \t\n\r\x0b\x0c")))
    keep = ~hit[first:last]
    ends = words.ends[first:last] - shift
    begins = np.concatenate([[0], ends[:-1]])
    # Runs of kept words are cut out in one piece each.
    edges = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]])))
    return b"".join(raw[begins[a]:ends[b - 1]] for a, b in zip(edges[::2], edges[1::2])).decode()


def remove_repeated_spans(docs: DataFrame, text: str = "text", window: int = 35, short: int = 12) -> DataFrame:
    """Cut every word that lies in a run of ``window`` words occurring elsewhere in the corpus.

    Returns ``docs`` with its text column cut, and two more columns:
    ``total_words`` before the cut and ``removed_words``. Windows are judged on
    the input, so every copy of a passage goes, the first included. Words are
    runs of characters other than ASCII white space. A null text has no words
    and stays null; a text of fewer than ``window`` words is never changed; a row
    that occurs twice counts as two texts. Columns named ``total_words``,
    ``removed_words`` or ``_text_key`` in the input are dropped.
    """
    rest = [c for c in docs.columns if c not in (text, "total_words", "removed_words", ROW_KEY)]
    packed = docs.select(F.xxhash64(text, *rest).alias(ROW_KEY), F.struct(*rest).alias("rest"),
                         F.col(text).cast("string").alias("text"))
    runs = packed.select(ROW_KEY, "text").mapInArrow(_short_level(window, short),
                                                     f"prefix long, whole long, {ROW_KEY} long, run long")
    # Counts combine on the map side first. A prefix that a third of all texts share is then one row of the
    # smaller join side, and adaptive execution can split the larger side.
    shared = runs.groupBy("prefix").agg(F.count("*").alias("n"), (F.min("whole") == F.max("whole")).alias("alike")).where(
        "n > 1").select("prefix", "alike")
    places = runs.drop("whole").join(shared.hint("merge"), "prefix").groupBy(ROW_KEY).agg(
        F.collect_list(F.when(F.col("alike"), F.col("run"))).alias("whole"),
        F.collect_list(F.when(~F.col("alike"), F.col("run"))).alias("mixed")).checkpoint()
    windows = packed.join(places.select(ROW_KEY, "mixed").where("size(mixed) > 0").hint("merge"), ROW_KEY).mapInArrow(
        _full_level(window), f"prefix long, {ROW_KEY} long, run long")
    repeated = windows.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select("prefix")
    single = windows.join(repeated.hint("merge"), "prefix").groupBy(ROW_KEY).agg(F.collect_list("run").alias("single"))
    none = F.array().cast("array<bigint>")
    marked = packed.join(places.select(ROW_KEY, "whole").hint("merge"), ROW_KEY, "left").join(
        single.hint("merge"), ROW_KEY, "left").select(
        "rest", "text", F.coalesce("whole", none).alias("whole"), F.coalesce("single", none).alias("single"))
    fields = marked.select("rest", "text").schema.add("total_words", LongType()).add("removed_words", LongType())
    done = marked.mapInArrow(_cut(window), fields)
    kept = [F.col("text").alias(text) if c == text else F.col("rest")[c].alias(c)
            for c in docs.columns if c == text or c in rest]
    return done.select(*kept, "total_words", "removed_words")
