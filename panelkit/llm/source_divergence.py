"""Compare the vocabulary of every source with those of its language's other sources.

The term index holds one row per term with the sources that use it. For each source
its terms are looked up there, and what they add to the distance from every peer
is summed in one dense row of numbers, so no pair of postings ever becomes a row.
Terms that a source lacks still have a small share in it. A peer's distance
therefore starts as if neither source used any term, and is corrected for the terms that either uses.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.words import SPACE, byte_table, flat_bytes, text_blocks
from panelkit.session import shared_work_root

#: Bytes of text whose terms are counted together.
BLOCK_BYTES = 16 << 20
#: Uses of terms by sources that are looked up together.
BLOCK_POSTINGS = 1 << 20


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that hold it, by source within blocks of text.

    Every text ends with a space, so terms never run on into the next one.
    """
    table = byte_table(lower=True, letters_only=True)
    table[48:58] = SPACE
    for batch in batches:
        for a, b in text_blocks(batch.column(2), BLOCK_BYTES):
            lang, source = (batch.column(i)[a:b].dictionary_encode() for i in (0, 1))
            group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            data, offsets = flat_bytes(batch.column(2)[a:b])
            data = table[data]
            inside = data != SPACE
            edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=0, append=0))
            starts, ends = edges[::2], edges[1::2]
            terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
                None, pa.py_buffer(np.append(0, np.cumsum(ends - starts))), pa.py_buffer(data[inside])]).dictionary_encode()
            size = len(terms.dictionary)
            text = np.repeat(np.arange(b - a), np.diff(np.searchsorted(starts, offsets)))
            in_text, times = np.unique(text * size + terms.indices.to_numpy(), return_counts=True)
            keys, at = np.unique(group[in_text // max(size, 1)] * size + in_text % max(size, 1), return_inverse=True)
            group, term = keys // max(size, 1), keys % max(size, 1)
            yield pa.record_batch([
                lang.dictionary.take(pa.array(group // max(len(source.dictionary), 1))),
                source.dictionary.take(pa.array(group % max(len(source.dictionary), 1))),
                terms.dictionary.take(pa.array(term)).cast(pa.large_string()).cast(pa.string()),
                pa.array(np.bincount(at, times, len(keys)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(keys)))],
                names=["lang", "source", "term", "n", "docs"])


def share(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), exact for counts up to 10^15."""
    rest, below = np.broadcast_arrays(count + 2, total + 2 * terms)
    whole = 0
    for _ in range(3):
        rest = rest * 1000
        whole, rest = whole * 1000 + rest // below, rest % below
    return whole + 1


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _peer_rows(g: int, values: np.ndarray, mirrored: np.ndarray | None, lang: str, sources: pa.Array) -> pa.RecordBatch:
    """What the pairs (g, peer) gain, and if given what the pairs (peer, g) gain."""
    peers = np.delete(np.arange(len(sources)), g)
    one, other, value = np.full(len(peers), g), peers, values[peers]
    if mirrored is not None:
        one, other = np.append(one, peers), np.append(peers, one)
        value = np.append(value, mirrored[peers])
    return pa.record_batch([pa.array([lang] * len(one), pa.string()), sources.take(pa.array(one)),
                            pa.array(["pair"] * len(one), pa.string()), sources.take(pa.array(other)), pa.array(value)],
                           names=["lang", "source", "part", "item", "value"])


def _without_terms(languages: dict):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, g in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                names, totals, terms = languages[lang]
                none = share(0, totals, terms) if terms else np.zeros(len(names), np.int64)
                yield _peer_rows(g, distance(none[g], none) * terms if terms else none, None, lang, pa.array(names))

    return run


def _compare(languages: dict, top: int):
    def block(lang: str, terms: pa.Array, postings: pa.Array) -> Iterator[pa.RecordBatch]:
        names, totals, kept = languages[lang]
        sources, none = pa.array(names, pa.string()), share(0, totals, kept)
        bounds = postings.offsets.to_numpy() - postings.offsets[0].as_py()
        used, count = (postings.flatten().field(i) for i in (0, 1))
        peer, count = pc.index_in(used, sources).to_numpy(), count.to_numpy()
        term = np.repeat(np.arange(len(terms)), np.diff(bounds))
        p = share(count, totals[peer], kept)
        overall = share(np.add.reduceat(count, bounds[:-1]), totals.sum(), kept)
        place = np.empty(len(terms), np.int64)
        place[pc.sort_indices(terms.cast(pa.binary())).to_numpy()] = np.arange(len(terms))
        by_source = np.argsort(peer, kind="stable")
        edges = np.searchsorted(peer[by_source], np.arange(len(names) + 1))
        for g in np.flatnonzero(np.diff(edges)).tolist():
            own = by_source[edges[g]:edges[g + 1]]
            # Each own term's list of uses, one list after the other.
            first, sizes = bounds[term[own]], np.diff(bounds)[term[own]]
            at = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
            mine, theirs, who = np.repeat(p[own], sizes), p[at], peer[at]
            both = np.zeros(len(names), np.int64)
            np.add.at(both, who, distance(mine, theirs) - distance(mine, none[who]) - distance(none[g], theirs)
                      + distance(none[g], none[who]))
            levels, times = np.unique(p[own], return_counts=True)
            alone = sum((n * (distance(level, none) - distance(none[g], none)) for level, n in zip(levels, times)),
                        np.zeros(len(names), np.int64))
            yield _peer_rows(g, both + alone, alone, lang, sources)
            above = own[p[own] > overall[term[own]]]
            value = distance(p[above], overall[term[above]])
            best = np.lexsort((place[term[above]], -value))[:top]
            yield pa.record_batch([pa.array([lang] * len(best), pa.string()), pa.array([names[g]] * len(best), pa.string()),
                                   pa.array(["term"] * len(best), pa.string()), terms.take(pa.array(term[above[best]])),
                                   pa.array(value[best])], names=["lang", "source", "part", "item", "value"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                own = batch.filter(pc.equal(batch.column(0), lang))
                ends = np.cumsum(pc.list_value_length(own.column(2)).to_numpy())
                cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + BLOCK_POSTINGS, BLOCK_POSTINGS)))
                cuts = np.unique(np.append(cuts, (0, len(own))))
                for a, b in zip(cuts, cuts[1:]):
                    yield from block(lang, own.column(1)[a:b], own.column(2)[a:b])

    return run


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = 10, top: int = 10) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` for every source of every language.

    Terms are runs of letters, A-Z in lower case; a language keeps those that at least
    ``min_docs`` of its documents hold. A term's share in a source is
    1 + floor(10^9 * (count + 2) / (total + 2 * terms)), and the distance of two
    shares p and q is floor((p - q)^2 / (p + q)). Rows of part ``pair`` give each other
    source of the language and the distance summed over all its terms. Rows of part
    ``term`` give the ``top`` terms whose share most exceeds that in the language. Larger
    values rank first, equal ones by item.

    Null texts, languages and sources count as empty text. Sources without any term
    have ``pair`` rows alone, and an only source none of them. Repeated rows count each.
    The list of sources is sent to every task: the result has a row for each pair of
    them, so it is always far smaller than the result.
    """
    spark = docs.sparkSession
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                          for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    counts = named.withColumn("text", F.concat("text", F.lit(" "))).mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    index = (counts.repartition("lang", "term").groupBy("lang", "term", "source")
             .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
             .groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("uses"), F.sum("docs").alias("docs"))
             .where(F.col("docs") >= min_docs).drop("docs"))
    path = f"{shared_work_root(spark).rstrip('/')}/term-index-{uuid.uuid4().hex}"
    index.write.parquet(path)
    index = spark.read.schema(index.schema).parquet(path)

    totals = index.select("lang", F.inline("uses")).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    found = {(r["lang"], r["source"]): r["n"] for r in totals.collect()}
    terms = dict(index.groupBy("lang").count().collect())
    groups = sorted(tuple(r) for r in named.select("lang", "source").distinct().collect())
    languages = {}
    for name in dict.fromkeys(g[0] for g in groups):
        own = [s for other, s in groups if other == name]
        languages[name] = own, np.array([found.get((name, s), 0) for s in own], np.int64), terms.get(name, 0)
    numbered = spark.createDataFrame([(name, i) for name, (own, _, _) in languages.items() for i in range(len(own))],
                                     "lang string, number long")
    row = "lang string, source string, part string, item string, value long"
    found = numbered.mapInArrow(_without_terms(languages), row).union(
        index.select("lang", "term", "uses").mapInArrow(_compare(languages, top), row))
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))
