"""A hierarchical Pitman-Yor language model over words, trained and applied on Spark.

Every word that precedes another has a restaurant of its own, whose customers are the
words seen after it. Restaurants of words with the same ending, the last two bytes,
share a parent, whose customers are their tables. These parents tell apart function
words, inflections and languages, and share one parent for all words in turn.

Pairs are dealt out by their second word, so one task sees every restaurant in which
a word sits. Tasks seat customers on their own. Between Gibbs sweeps they agree on the
number of customers and tables of every restaurant: for endings a short vector, for
words a table that is summed by word and joined to the tasks that need it.

A word's probability after another is the share that the other's restaurant passes on
to its parent, times the probability there, times a gain if the pair was seen. In the
sum over a text the passed shares can be counted with the words they belong to, so
every token is looked up once. Words that make up a large share of the corpus are few
by definition and go to every task; only their rarer pairs travel, dealt out by pair.
All other words travel to the task that knows them. Both return as sums per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.words import byte_table, mix, text_blocks, words_of

ENDINGS = 512
#: A word's number holds its ending in the upper bits, so sorted numbers are grouped by ending.
ENDING_SHIFT = np.uint64(55)
#: A word or pair is common if it makes up at least this share of all tokens.
COMMON_SHARE = 1 / 65536
#: Text behind one share of the vocabulary.
SHARE_BYTES = 16 << 20
#: Sweeps that settle the table counts, and samples whose probabilities are averaged.
SWEEPS, SAMPLES = 3, 3
STRENGTH = 1.0
_ENDING_OF = mix(np.arange(65536, dtype=np.uint64)) % np.uint64(ENDINGS) << ENDING_SHIFT
END_OF_TEXT = np.uint64(0x9AE16A3B2F90404F) >> np.uint64(9) | _ENDING_OF[0]


class Totals(NamedTuple):
    """Figures of the whole model; arrays hold one entry per ending."""

    tokens: int
    words: int
    customers: np.ndarray
    tables: np.ndarray
    parent_tables: float
    discount: float
    ending_discount: float
    parent_discount: float

    def open_share(self) -> np.ndarray:
        """Probability that an ending's restaurant passes the next customer on to its parent."""
        return (STRENGTH + self.ending_discount * self.tables) / (STRENGTH + self.customers)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, previous word and text number of every token; each text closes with an end token."""
    words = words_of(texts, byte_table(lower=True))
    n = len(words.bounds) - 1
    code = words.data[words.ends - 1].astype(np.int64) << 8
    code += np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0)
    owner = np.repeat(np.arange(n), np.diff(words.bounds))
    # The end token of text i comes after its words, and stands before the first word of the next text.
    found = np.insert(words.hashes >> np.uint64(9) | _ENDING_OF[code], words.bounds[1:], END_OF_TEXT)
    return found, np.concatenate([[END_OF_TEXT], found[:-1]]), np.insert(owner, words.bounds[1:], np.arange(n))


def _batch_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = []
    for a, b in text_blocks(texts):
        words, contexts, owner = _tokens(texts[a:b])
        parts.append((words, contexts, owner + a))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return tuple(np.concatenate(p) for p in zip(*parts))


def _pairs(words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Fingerprint of every word with the word before it."""
    return mix(words ^ mix(contexts))


def _shares(numbers: np.ndarray, shares: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of the words or pairs that belong to each share, in order."""
    share = (numbers & np.uint64((1 << 40) - 1)) % np.uint64(shares)
    order = np.argsort(share.astype(np.uint16) if shares <= 65536 else share, kind="stable")
    found, at = np.unique(share[order], return_index=True)
    for s, places in zip(found.tolist(), np.split(order, at[1:])):
        yield s, places


def _count(shares: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, contexts, _ = _batch_tokens(batch.column(0))
            _, at, counts = np.unique(_pairs(words, contexts), return_index=True, return_counts=True)
            order = np.argsort(words[at])
            words, contexts, counts = words[at][order], contexts[at][order], counts[order].astype(np.uint32)
            rows = [(s, words[p].tobytes(), contexts[p].tobytes(), counts[p].tobytes()) for s, p in _shares(words, shares)]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["share", "words", "contexts", "counts"])

    return run


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(v for v in column.to_pylist() if v), kind)


def _merge(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (word, previous word) of one share of the vocabulary, in order, with summed counts."""
    words, contexts = _joined(table["words"], np.uint64), _joined(table["contexts"], np.uint64)
    order = np.lexsort((contexts, words))
    words, contexts = words[order], contexts[order]
    first = np.ones(len(words), bool)
    first[1:] = (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])
    at = np.flatnonzero(first)
    return words[at], contexts[at], np.add.reduceat(_joined(table["counts"], np.uint32)[order].astype(np.int64), at)


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Seat the customers of every dish anew and return their number of tables.

    ``pull`` is the parent's probability of the dish times the weight of new tables.
    The first customers sit down one by one. Later ones come in groups that grow with
    the crowd, as a new table is then rare and the chance hardly changes in a group.
    """
    tables = np.minimum(customers, 1).astype(float)
    seated, step = 1, 1
    active = np.flatnonzero(customers > seated)
    while len(active):
        n = np.minimum(customers[active] - seated, step)
        t, a = tables[active], pull[active]
        crowd = np.maximum(seated - discount * t, 0) + a
        if step == 1:
            new = rng.random(len(active)) < a / crowd
        else:
            new = np.minimum(rng.poisson(a * np.log1p(n / crowd)), n)
        tables[active] = t + new
        seated += step
        step = 1 if seated < 32 else seated // 16
        active = active[customers[active] > seated]
    return tables


class _Seating:
    """Seating of one share of the vocabulary under given totals."""

    def __init__(self, pairs: pa.Table, known: pa.Table | None, totals: Totals | None, seed: int):
        words, self.contexts, self.counts = _merge(pairs)
        endings = self.contexts >> ENDING_SHIFT
        first = np.ones(len(words), bool)
        first[1:] = (words[1:] != words[:-1]) | (endings[1:] != endings[:-1])
        # A dish is a word in the restaurant of an ending; its pairs stand together.
        self.first, self.dish = np.flatnonzero(first), np.cumsum(first) - 1
        self.endings = endings[self.first].astype(np.int64)
        self.words, self.word = np.unique(words[self.first], return_inverse=True)
        self.tables, self.dish_tables = np.ones(len(words)), np.ones(len(self.first))
        self.parent_tables = np.ones(len(self.words))
        if totals is None:
            return
        self.totals, self.rng = totals, np.random.default_rng([seed, pairs["share"][0].as_py()])
        known = known.filter(pc.invert(known["own"]))
        contexts = _joined(known["contexts"], np.uint64)
        order = np.argsort(contexts)
        at = order[np.searchsorted(contexts, self.contexts, sorter=order)]
        self.customers = _joined(known["customers"], np.int64)[at]
        self.weight = STRENGTH + totals.discount * _joined(known["tables"], np.int64)[at]
        self.ending_weight = (STRENGTH + totals.ending_discount * totals.tables)[self.endings]
        self.sweep_parents()

    def sweep_parents(self) -> None:
        totals = self.totals
        guests = np.bincount(self.word, self.dish_tables, len(self.words))
        weight, base = STRENGTH + totals.parent_discount * totals.parent_tables, 1 / (totals.words + 1)
        self.parent_tables = seat(guests.astype(np.int64), np.full(len(guests), weight * base),
                                  totals.parent_discount, self.rng)
        self.parent = (np.maximum(guests - totals.parent_discount * self.parent_tables, 0) + weight * base) / (
            STRENGTH + totals.tables.sum())
        pull = self.ending_weight * self.parent[self.word]
        guests = np.add.reduceat(self.tables, self.first)
        self.dish_tables = seat(guests.astype(np.int64), pull, totals.ending_discount, self.rng)
        self.chance = (np.maximum(guests - totals.ending_discount * self.dish_tables, 0) + pull) / (
            STRENGTH + totals.customers[self.endings])

    def sweep(self) -> None:
        self.tables = seat(self.counts, self.weight * self.chance[self.dish], self.totals.discount, self.rng)
        self.sweep_parents()

    def passed_on(self) -> np.ndarray:
        """Probability of every pair, divided by the share that its restaurant passes on."""
        return np.maximum(self.counts - self.totals.discount * self.tables, 0) / self.weight + self.chance[self.dish]


STATE = "share long, reader long, contexts binary, customers binary, tables binary, figures binary"
KNOWN = "share long, own boolean, contexts binary, customers binary, tables binary"


def _names(schema: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in schema.split(",")]


def _measure(totals: Totals | None, seed: int, shares: int):
    """Customers and tables of each restaurant, as far as one share of the vocabulary sits there.

    Those of words go to the share of that word, to be summed. ``figures`` has one row
    per ending, then the parent and the sum over all words.
    """
    def run(pairs: pa.Table, known: pa.Table | None = None) -> pa.Table:
        seating = _Seating(pairs, known, totals, seed)
        if totals is not None:
            seating.sweep()
            seating.sweep()
        guests = np.add.reduceat(seating.tables, seating.first)
        dishes = np.bincount(seating.word)

        def levels(ending: np.ndarray, parent: float, word: float) -> np.ndarray:
            return np.concatenate([np.bincount(seating.endings, ending, ENDINGS), [parent, word]])

        figures = np.stack([levels(guests, len(seating.words), seating.counts.sum()),
                            levels(seating.dish_tables, seating.parent_tables.sum(), 0),
                            levels(guests == 1, (dishes == 1).sum(), (seating.counts == 1).sum()),
                            levels(guests == 2, (dishes == 2).sum(), (seating.counts == 2).sum())])
        contexts, at = np.unique(seating.contexts, return_inverse=True)
        customers, tables = (np.bincount(at, v).astype(np.int64) for v in (seating.counts, seating.tables))
        reader = pairs["share"][0].as_py()
        rows = [(s, reader, contexts[p].tobytes(), customers[p].tobytes(), tables[p].tobytes(), None)
                for s, p in _shares(contexts, shares)] + [(None, reader, None, None, None, figures.tobytes())]
        return pa.table([pa.array(c, pa.int64() if i < 2 else pa.binary()) for i, c in enumerate(zip(*rows))],
                        names=_names(STATE))

    return run


def _add_up(table: pa.Table) -> pa.Table:
    """Sum customers and tables by word, and return the sums to every share that asked, and to the word's own."""
    contexts, at = np.unique(_joined(table["contexts"], np.uint64), return_inverse=True)
    sums = [np.bincount(at, _joined(table[c], np.int64)).astype(np.int64) for c in ("customers", "tables")]
    rows = [(table["share"][0].as_py(), True, contexts.tobytes(), *(v.tobytes() for v in sums))]
    start = 0
    for reader, asked in zip(table["reader"].to_pylist(), table["contexts"].to_pylist()):
        part = at[start:start + len(asked) // 8]
        start += len(part)
        rows.append((reader, False, asked, *(v[part].tobytes() for v in sums)))
    return pa.table([pa.array(c) for c in zip(*rows)], names=_names(KNOWN))


def _figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for value in batch.column(0).to_pylist():
            yield pa.record_batch([pa.array(np.arange(ENDINGS + 2)), *map(pa.array, np.frombuffer(value).reshape(4, -1))],
                                  names=["level", "customers", "tables", "once", "twice"])


def _totals(state: DataFrame) -> Totals:
    found = state.where("figures is not null").select("figures").mapInArrow(
        _figures, "level long, customers double, tables double, once double, twice double").groupBy("level").agg(
        *[F.sum(c).alias(c) for c in ("customers", "tables", "once", "twice")]).toPandas().set_index("level").reindex(
        range(ENDINGS + 2), fill_value=0.0)
    own, parent, word = found.iloc[:ENDINGS], found.iloc[ENDINGS], found.iloc[ENDINGS + 1]

    def discount(once: float, twice: float) -> float:
        return float(np.clip(once / (once + 2 * twice), 0.1, 0.95)) if once else 0.5

    return Totals(int(word["customers"]), int(parent["customers"]), own["customers"].to_numpy(), own["tables"].to_numpy(),
                  float(parent["tables"]), discount(word["once"], word["twice"]),
                  discount(own["once"].sum(), own["twice"].sum()), discount(parent["once"], parent["twice"]))


MODEL = ("share long, pairs binary, gains binary, words binary, seen binary, passes binary, parent binary, dishes binary, "
         "chances binary, common binary, common_seen binary, dense binary, common_pairs binary, common_gains binary")


def _average(totals: Totals, shares: int):
    """Probabilities of every pair, dish and word, averaged over seatings, as log10."""
    def run(pairs: pa.Table, known: pa.Table) -> pa.Table:
        seating = _Seating(pairs, known, totals, SWEEPS)
        seating.sweep()
        gains, chances, parent = 0, 0, 0
        for _ in range(SAMPLES):
            seating.sweep()
            gains, chances = gains + seating.passed_on() / SAMPLES, chances + seating.chance / SAMPLES
            parent = parent + seating.parent / SAMPLES
        gains = np.log10(gains / chances[seating.dish]).astype(np.float32)
        own = known.filter(known["own"])
        contexts, words = _joined(own["contexts"], np.uint64), seating.words
        # Every word is followed by another or by the end of its text, so all words have a restaurant.
        at = np.searchsorted(contexts, words)
        passes = np.log10((STRENGTH + totals.discount * _joined(own["tables"], np.int64)[at]) / (
            STRENGTH + _joined(own["customers"], np.int64)[at]))
        word = seating.word[seating.dish]
        seen = np.bincount(word, seating.counts, len(words)).astype(np.int64)
        is_common = seen >= COMMON_SHARE * totals.tokens
        common = np.flatnonzero(is_common)
        dense = parent[common, None] * totals.open_share()
        place = np.cumsum(is_common) - 1
        at = np.flatnonzero(is_common[seating.word])
        dense[place[seating.word[at]], seating.endings[at]] = chances[at]
        dense = np.log10(dense) + passes[common, None]
        fingerprints = _pairs(words[word], seating.contexts)
        everywhere = seating.counts >= COMMON_SHARE * totals.tokens
        row = {"share": pairs["share"][0].as_py(), "words": words, "seen": seen, "passes": passes, "parent": parent,
               "dishes": seating.word * ENDINGS + seating.endings, "chances": np.log10(chances).astype(np.float32),
               "common": words[common], "common_seen": seen[common], "dense": dense.astype(np.float32),
               "common_pairs": fingerprints[everywhere], "common_gains": gains[everywhere]}
        apart = is_common[word]
        rows = [row | {"pairs": fingerprints[~apart], "gains": gains[~apart]}]
        apart = np.flatnonzero(apart & ~everywhere)
        rows += [{"share": s, "pairs": fingerprints[apart[p]], "gains": gains[apart[p]]}
                 for s, p in _shares(fingerprints[apart], shares)]
        return pa.table({c: pa.array([r[c] if c == "share" else r[c].tobytes() if c in r else None for r in rows],
                                     pa.int64() if c == "share" else pa.binary()) for c in _names(MODEL)})

    return run


SCORED = "batch long, share long, keys {keys}, texts binary, known binary, base binary, model binary, words binary, contexts binary"


def _find(numbers: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted number among sorted ones, and whether it is there."""
    if not len(numbers):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(numbers, wanted), len(numbers) - 1)
    return at, numbers[at] == wanted


def _score_common(totals: Totals, common, shares: int, names: list[str]):
    """Score common words in place, and send other words and pairs to the share that knows them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, dense, known_pairs, gains = common.value
        number = TaskContext.get().partitionId() << 33
        rest = np.log10(totals.tokens + totals.words + 1)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            words, contexts, owner = _batch_tokens(batch.column(1))
            at, hit = _find(known, words)
            at, who = at[hit], owner[hit]
            base = np.bincount(who, np.log10(seen[at] + 1) - rest, n)
            model = np.bincount(who, dense[at, (contexts[hit] >> ENDING_SHIFT).astype(np.int64)], n)
            pairs = _pairs(words[hit], contexts[hit])
            at, done = _find(known_pairs, pairs)
            model += np.bincount(who[done], gains[at[done]], n)
            rows = [(number, number % shares, batch.column(0).to_pylist(), np.bincount(owner, minlength=n).tobytes(),
                     np.bincount(who, minlength=n).tobytes(), base.tobytes(), model.tobytes(), None, None)]
            pairs, who = pairs[~done], who[~done].astype(np.uint32)
            rows += [(number, s, None, who[p].tobytes(), None, None, None, None, pairs[p].tobytes())
                     for s, p in _shares(pairs, shares)]
            words, contexts, owner = words[~hit], contexts[~hit], owner[~hit].astype(np.uint32)
            rows += [(number, s, None, owner[p].tobytes(), None, None, None, words[p].tobytes(), contexts[p].tobytes())
                     for s, p in _shares(words, shares)]
            columns = list(zip(*rows))
            keys = pa.array(columns[2], pa.list_(batch.schema.field(0).type))
            yield pa.record_batch([keys if i == 2 else pa.array(c, pa.int64() if i < 2 else pa.binary())
                                   for i, c in enumerate(columns)], names=names)
            number += 1

    return run


def _score_rare(totals: Totals):
    """Turn the words and pairs sent to one share into sums per text; rows that hold whole batches pass through."""
    def run(sent: pa.Table, model: pa.Table) -> pa.Table:
        if not sent.num_rows:
            return sent
        rest, unseen = np.log10(totals.tokens + totals.words + 1), 1 / (totals.words + 1)
        parent_open = (STRENGTH + totals.parent_discount * totals.parent_tables) / (STRENGTH + totals.tables.sum())
        share_open = np.log10(totals.open_share())
        pairs, gains = _joined(model["pairs"], np.uint64), _joined(model["gains"], np.float32)
        order = np.argsort(pairs)
        pairs, gains = pairs[order], gains[order]
        words, seen = _joined(model["words"], np.uint64), _joined(model["seen"], np.int64)
        passes, parent = _joined(model["passes"], float), np.log10(_joined(model["parent"], float))
        dishes, chances = _joined(model["dishes"], np.int64), _joined(model["chances"], np.float32)
        out = sent.to_pylist()
        for row in out:
            if row["contexts"] is None:
                continue
            numbers = np.frombuffer(row["contexts"], np.uint64)
            score, counts, base = np.zeros(len(numbers)), np.zeros(len(numbers)), np.zeros(len(numbers))
            if row["words"] is not None:
                own, endings = np.frombuffer(row["words"], np.uint64), (numbers >> ENDING_SHIFT).astype(np.int64)
                score += np.log10(parent_open * unseen) + share_open[endings]
                at, hit = _find(words, own)
                at, where = at[hit], endings[hit]
                dish, there = _find(dishes, at * ENDINGS + where)
                score[hit] = parent[at] + share_open[where]
                score[np.flatnonzero(hit)[there]] = chances[dish[there]]
                score[hit] += passes[at]
                counts[hit] = seen[at]
                base, numbers = np.log10(counts + 1) - rest, _pairs(own, numbers)
            at, hit = _find(pairs, numbers)
            score[hit] += gains[at[hit]]
            texts, who = np.unique(np.frombuffer(row["texts"], np.uint32), return_inverse=True)
            row.update(texts=texts.tobytes(), known=np.bincount(who, counts > 0).tobytes(),
                       base=np.bincount(who, base).tobytes(), model=np.bincount(who, score).tobytes(), words=None,
                       contexts=None)
        return pa.Table.from_pylist(out, schema=sent.schema)

    return run


def _collect(table: pa.Table) -> pa.Table:
    """Add the sums of rare words to the texts of their batch."""
    rows = table.to_pylist()
    whole = next(r for r in rows if r["keys"] is not None)
    lengths = np.frombuffer(whole["texts"], np.int64)
    known, base, model = (np.frombuffer(whole[c], k).astype(float) for c, k in
                          (("known", np.int64), ("base", float), ("model", float)))
    for row in rows:
        if row["keys"] is None:
            at = np.frombuffer(row["texts"], np.uint32)
            for total, c in ((known, "known"), (base, "base"), (model, "model")):
                total[at] += np.frombuffer(row[c], float)
    key = table["keys"].type.value_type
    return pa.table({"key": pa.array(whole["keys"], key), "n_tokens": lengths, "n_known": known.astype(np.int64),
                     "base_score": base, "score": model})


def score_texts(docs: DataFrame, learn_from: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Train on the rows for which ``learn_from`` holds and score all rows.

    Returns ``key, n_tokens, n_known, train_tokens, base_score, score``. Tokens are runs
    of characters other than ASCII white space, with A-Z folded, and one end per text.
    ``score`` is the log10 probability of the text under the model; ``base_score`` that
    of single words with one added to every count. ``n_known`` counts the tokens
    seen in training. Null and empty texts consist of their end. Rows that repeat a
    key are scored each.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"),
                        F.coalesce(learn_from, F.lit(False)).alias("learn"))
    shares = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARE_BYTES + 1
    # Kept in place by share, so that between sweeps only the restaurants' totals move.
    places = max(shares, int(spark.conf.get("spark.sql.shuffle.partitions")))
    pairs = texts.where("learn").select("text").mapInArrow(
        _count(shares), "share long, words binary, contexts binary, counts binary").repartition(places, "share").persist(
        StorageLevel.DISK_ONLY)
    state = pairs.groupBy("share").applyInArrow(_first_measure(shares), STATE).checkpoint()
    for sweep in range(1, SWEEPS + 1):
        state = _with_totals(pairs, state).applyInArrow(_measure(_totals(state), sweep, shares), STATE).checkpoint()
    totals = _totals(state)
    model = _with_totals(pairs, state).applyInArrow(_average(totals, shares), MODEL).checkpoint()
    pairs.unpersist()
    # At most 1 / COMMON_SHARE words and as many pairs can be common.
    common = spark.sparkContext.broadcast(_common(model))
    schema = SCORED.format(keys=f"array<{texts.schema['key'].dataType.simpleString()}>")
    sent = texts.select("key", "text").mapInArrow(_score_common(totals, common, shares, _names(schema)), schema)
    scored = sent.groupBy("share").cogroup(model.select(_names(MODEL)[:9]).groupBy("share")).applyInArrow(
        _score_rare(totals), schema)
    done = scored.drop("words", "contexts").groupBy("batch").applyInArrow(
        _collect, f"key {texts.schema['key'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, "
                  "score double")
    return done.select(F.col("key").alias(key), "n_tokens", "n_known", F.lit(totals.tokens).cast("long").alias("train_tokens"),
                       "base_score", "score")


def _first_measure(shares: int):
    measure = _measure(None, 0, shares)

    def run(pairs: pa.Table) -> pa.Table:
        return measure(pairs)

    return run


def _with_totals(pairs: DataFrame, state: DataFrame):
    """Every share of the vocabulary with the totals of the restaurants in which its words sit."""
    known = state.where("share is not null").drop("figures").groupBy("share").applyInArrow(_add_up, KNOWN)
    return pairs.groupBy("share").cogroup(known.groupBy("share"))


def _common(model: DataFrame) -> tuple[np.ndarray, ...]:
    """Common words with counts and probabilities per ending, and common pairs with gains, in order."""
    rows = model.select(_names(MODEL)[9:]).where("octet_length(common) > 0 or octet_length(common_pairs) > 0").collect()
    words, seen, dense, pairs, gains = (np.frombuffer(b"".join(r[i] for r in rows), kind) for i, kind in enumerate(
        (np.uint64, np.int64, np.float32, np.uint64, np.float32)))
    order, pair_order = np.argsort(words), np.argsort(pairs)
    return words[order], seen[order], dense.reshape(-1, ENDINGS)[order], pairs[pair_order], gains[pair_order]
