"""Near-duplicate documents by SetSketch registers, confirmed on full word shingles.

A SetSketch register keeps the smallest of a document's hashed shingles on an
exponential scale, truncated to a fixed range. Registers of a union are the
maxima of the parts' registers, and two documents agree in a register about as
often as their sets overlap. Documents that agree in a whole band of registers
become candidates, a joint likelihood over all registers drops the hopeless
ones, and the rest are compared on their complete shingle sets.

Large families of similar texts fall into the same buckets though few of them may
be linked. There only neighbours are paired by bucket. Texts that this leaves in
different groups are paired by their rarest shingles, which misses no link.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.words import byte_table, mix, span_hashes, text_blocks, window_starts, words_of

#: 128 registers in bands of 4 miss a pair at similarity 0.75 in about 5 of a million cases.
REGISTERS, BAND = 128, 4
#: Ratio of neighbouring register values; near 1, registers collide like exact minima.
RATIO = 1.02
TOP_REGISTER = 0xFFFE
#: Within a bucket of up to this many texts every pair is compared.
SMALL_BUCKET = 12
#: In larger buckets each text first meets the bucket's first text and this many neighbours.
NEIGHBOURS = 3
#: Ratio of the largest to the smallest set in one class of sizes.
SIZE_STEP = 1.1
#: Shingle sets a task keeps while it compares pairs, as members of one group meet often.
CACHE_BYTES = 32 << 20
#: Numbers of 64 marks each that tell most unwanted texts before they are shuffled.
MARKS = 1 << 18


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle fingerprints of every text; a shorter text is one shingle."""
    words = words_of(texts, byte_table(lower=True))
    counts = np.diff(words.bounds)
    starts = window_starts(words.bounds, width)
    shingles = span_hashes(words.hashes, starts, starts + width)
    per_text = np.where(counts >= width, counts - width + 1, 0)
    ends = np.cumsum(per_text)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = span_hashes(words.hashes, words.bounds[short], words.bounds[short + 1])
    whole = dict(zip(short.tolist(), mix(whole + counts[short].astype(np.uint64))))
    return [np.array([whole[i]], np.uint64) if i in whole else np.unique(shingles[ends[i] - per_text[i]:ends[i]])
            for i in range(len(counts))]


def _registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers per set; all sets must hold something."""
    values = np.concatenate(sets)
    firsts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    seeds = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)
    least = np.empty((REGISTERS, len(sets)), np.uint64)
    scratch = np.empty_like(values)
    for i, seed in enumerate(seeds):
        np.multiply(values, seed, out=scratch)
        np.minimum.reduceat(scratch, firsts, out=least[i])
    # A uniform minimum u stands for the exponential -log(1 - u), whose scale sets the register.
    spread = -np.log1p(-(least.T.astype(np.float64) + 1.0) / 2.0 ** 64 * (1 - 1e-12))
    return np.clip(np.floor(1 - np.log(spread) / np.log(RATIO)), 0, TOP_REGISTER).astype(np.uint16)


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for a, b in text_blocks(texts):
                sets = _shingle_sets(texts[a:b], width)
                full = [i for i, s in enumerate(sets) if len(s)]
                registers, classes = [None] * len(sets), [None] * len(sets)
                if full:
                    for i, row in zip(full, _registers([sets[i] for i in full])):
                        registers[i] = row.tobytes()
                        # Sums over the set do not depend on its order; 128 bits tell sets apart.
                        sums = [int(sets[i].sum()), int(mix(sets[i]).sum())]
                        classes[i] = np.array(sums, np.uint64).tobytes()
                yield pa.record_batch([keys[a:b], pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array(classes, pa.binary()), pa.array(registers, pa.binary())],
                                      names=["key", "n_shingles", "class", "registers"])

    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every band of a sketch as one number; ``part`` is the band after it."""
    n = REGISTERS // BAND
    salt = mix(np.arange(n, dtype=np.uint64))
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint64).reshape(-1, n)
        bands = mix(rows ^ salt)
        yield pa.record_batch([pa.array(bands.ravel().view(np.int64)),
                               pa.array(np.roll(rows, -1, axis=1).ravel().view(np.int64)),
                               batch.column(0).take(pa.array(np.repeat(np.arange(len(rows)), n)))],
                              names=["band", "part", "class"])


def _neighbour_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair rows of one bucket that stand close together; rows arrive sorted by bucket."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        known = held.num_rows if held is not None else 0
        band, size = table["band"].to_numpy(), table["size"].to_numpy()
        left, right = [], []
        for lag in range(1, min(SMALL_BUCKET, len(band))):
            pairs = np.flatnonzero((band[lag:] == band[:-lag]) & ((size[lag:] <= SMALL_BUCKET) | (lag <= NEIGHBOURS)))
            pairs = pairs[pairs + lag >= known]
            left.append(pairs)
            right.append(pairs + lag)
        if left:
            classes = table["class"].combine_chunks()
            yield pa.record_batch([classes.take(pa.array(np.concatenate(left))),
                                   classes.take(pa.array(np.concatenate(right)))], names=["a", "b"])
        held = table.slice(max(0, len(band) - SMALL_BUCKET)).combine_chunks().to_batches()
        held = held[0] if held else None


def joint_similarity(above: np.ndarray, below: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity given how many registers of a are above and below those of b."""
    share = n_a / (n_a + n_b)
    grid = np.linspace(0, 1, 101)[:, None]
    grid = grid * np.minimum(share / (1 - share), (1 - share) / share)

    def chance(x):
        return -np.log1p(-np.clip(x, 0, 1) * (RATIO - 1) / RATIO) / np.log(RATIO)

    over = np.clip(chance(share - (1 - share) * grid), 1e-12, 1)
    under = np.clip(chance((1 - share) - share * grid), 1e-12, 1)
    same = np.clip(1 - over - under, 1e-12, 1)
    likelihood = above * np.log(over) + below * np.log(under) + (REGISTERS - above - below) * np.log(same)
    return np.take_along_axis(grid, likelihood.argmax(axis=0)[None], axis=0)[0]


def _likely(threshold: float):
    """Keep pairs whose estimate lies within five standard errors of the threshold, or above."""
    floor = threshold - 5 * np.sqrt(threshold * (1 - threshold) / REGISTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for c in ("registers_a", "registers_b"))
            near = joint_similarity((a > b).sum(axis=1), (a < b).sum(axis=1),
                                    batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy()) >= floor
            yield batch.select(["a", "b", "key_a", "key_b"]).filter(pa.array(near))

    return run


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    squeeze = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        yield pa.record_batch([batch.column(0), pa.array([squeeze((t or "").encode()) for t in batch.column(1).to_pylist()],
                                                         pa.binary())], names=["key", "body"])


def _confirm(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: OrderedDict[int, np.ndarray] = OrderedDict()
        held = [0]
        unpack = zstandard.ZstdDecompressor().decompress

        def shingles(key: int, body: bytes) -> np.ndarray:
            if key not in recent:
                found = _shingle_sets(pa.array([unpack(body)]).cast(pa.large_string()), width)[0]
                recent[key] = found
                held[0] += found.nbytes
                while held[0] > CACHE_BYTES and len(recent) > 1:
                    held[0] -= recent.popitem(last=False)[1].nbytes
            recent.move_to_end(key)
            return recent[key]

        for batch in batches:
            keep = []
            for key_a, key_b, body_a, body_b in zip(*(batch.column(c).to_pylist()
                                                      for c in ("key_a", "key_b", "body_a", "body_b"))):
                a, b = shingles(key_a, body_a), shingles(key_b, body_b)
                if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)):
                    keep.append(False)
                    continue
                both = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                          percent: int = 75) -> DataFrame:
    """Group documents linked by shingle similarity of at least ``percent`` / 100.

    Returns ``key, n_shingles, component_id, kept``, one row per input row.
    Shingles are ``width`` lower-cased words; a text with fewer words is one
    shingle. ``component_id`` is the smallest key reachable over links, and
    ``kept`` marks the rows that carry it. Texts without words, null ones too,
    have ``n_shingles`` 0 and a component of their own. Rows with equal shingle
    sets form one class and are compared once, so thousands of copies cost as
    much as one. Rows that repeat a key share its fate; a null key is a
    ``component_id`` only where its whole group has no other, and is never kept.
    """
    grouped = _grouped(_texts(docs, key, text), width, percent)
    own = F.col("key.id")
    return grouped.select(own.alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("least.id")).otherwise(
        own).alias("component_id")).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                         percent: int = 75) -> DataFrame:
    """Return ``docs`` with one row of each near-duplicate group, the one with the smallest key.

    Rows without words stay, as they are linked with nothing. Of fully equal rows
    one stays.
    """
    stays = _grouped(_texts(docs, key, text), width, percent).where(
        "n_shingles = 0 or key.text_key = least.text_key").select(
        F.col("key.text_key").alias("text_key"), (F.col("n_shingles") == 0).alias("bare")).distinct()
    # The rows travel as one value, so none of their columns can clash with those used here.
    found = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(key, text).alias("text_key")).join(stays, "text_key")
    copy = F.when(F.col("bare"), F.monotonically_increasing_id())
    return found.withColumn("copy", copy).dropDuplicates(["text_key", "copy"]).select("row.*")


def _texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.xxhash64(key, text).alias("text_key"), F.col(key).alias("id"),
                       F.col(text).cast("string").alias("text"))


def _grouped(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``key, n_shingles, least`` per text; ``least`` is the first text of its group, null without words."""
    keyed = texts.select(F.struct("id", "text_key").alias("key"), "text")
    row = f"key {keyed.schema['key'].dataType.simpleString()}, n_shingles long, class binary, registers binary"
    sketched = keyed.mapInArrow(_sketch(width), row).checkpoint()
    order = F.struct(F.col("key.id").isNull().alias("unnamed"), F.col("key.id").alias("id"),
                     F.col("key.text_key").alias("text_key"))
    classes = (sketched.where("n_shingles > 0").groupBy("class").agg(
        F.min(order).alias("least"), F.max("n_shingles").alias("n"), F.max("registers").alias("registers"))
        .withColumn("text_key", F.col("least.text_key")).checkpoint())
    roots = _roots(classes, texts, width, percent).withColumnRenamed("node", "class")
    groups = classes.join(roots, "class", "left").select("class", "least", F.coalesce("root", "class").alias("root"))
    least = groups.groupBy("root").agg(F.min("least").alias("least"))
    return sketched.select("key", "n_shingles", "class").join(
        groups.select("class", "root").join(least, "root").select("class", "least"), "class", "left")


def _roots(classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, root`` of every linked class of equal shingle sets.

    Neighbours join most texts of a large bucket into one group at once. Where a
    bucket still holds several groups, their texts are compared by rare shingles as
    well, so no link depends on which neighbours a text happened to meet.
    """
    bands = classes.select("class", "registers").mapInArrow(_bands, "band long, part long, class binary")
    buckets = bands.groupBy("band").agg(F.count("*").alias("size"), F.min("class").alias("first")).where("size > 1")
    members = bands.join(buckets.hint("merge"), "band").select(
        "band", "size", "class", "first", F.when(F.col("size") > SMALL_BUCKET, F.col("part")).alias("part")).checkpoint()
    near = (members.repartition("band", "part").sortWithinPartitions("band", "part", "class")
            .select("band", "size", "class").mapInArrow(_neighbour_pairs, "a binary, b binary"))
    large = members.where(F.col("size") > SMALL_BUCKET)
    first = large.select(F.col("first").alias("a"), F.col("class").alias("b"))
    roots = connected_components(_confirmed(near.union(first), classes, texts, width, percent))
    unsettled = _unsettled(large, roots).join(classes.select("class", "n", "text_key"), "class").checkpoint()
    if unsettled.isEmpty():
        return roots
    apart = _pairs_apart(_rare_shingles(unsettled, texts, width, percent)).checkpoint()
    # The groups found so far stand for their links.
    return connected_components(roots.toDF("a", "b").union(_confirmed(apart, classes, texts, width, percent)))


def _unsettled(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``class, root`` of the texts in buckets that hold several groups."""
    placed = members.select("band", "class").join(roots.withColumnRenamed("node", "class"), "class", "left").select(
        "band", "class", F.coalesce("root", "class").alias("root"))
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    return placed.join(split.select("band"), "band").select("class", "root").distinct()


def _chosen(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The texts with a wanted ``text_key``.

    Few texts are wanted as a rule, and whole texts are large. So each wanted key sets
    one of a fixed number of marks, which every task knows, and texts without a mark
    are left out before the join.
    """
    place, bit = F.expr(f"pmod(text_key, {MARKS})"), "cast(pmod(shiftright(text_key, 32), 64) as int)"
    marks = wanted.groupBy(place.alias("place")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("marks"))
    likely = texts.withColumn("place", place).join(F.broadcast(marks), "place").where(f"getbit(marks, {bit}) = 1")
    return likely.drop("place", "marks").join(wanted, "text_key")


def _exploded(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in text_blocks(batch.column(1)):
                sets = _shingle_sets(batch.column(1)[a:b], width)
                keys = batch.column(0)[a:b].take(pa.array(np.repeat(np.arange(b - a), [len(s) for s in sets])))
                yield pa.record_batch([keys, pa.array(np.concatenate(sets).view(np.int64))], names=["text_key", "shingle"])

    return run


def _rare_shingles(unsettled: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The shingles by which each text can meet those it may be linked with.

    Shingles are ordered by the number of texts that hold them. If two texts are
    linked, their first common shingle in this order has enough others after it in
    both. So a shingle with few others after it can only start the overlap with a
    small set: ``reach`` is the largest size. ``band`` stands for the shingle and the
    size classes of both texts. Shingles of one text alone are never common.
    """
    held = (_chosen(texts, unsettled.select("text_key")).select("text_key", "text")
            .mapInArrow(_exploded(width), "text_key long, shingle long").repartition("shingle").distinct())
    shared = held.withColumn("holders", F.count("*").over(Window.partitionBy("shingle"))).where("holders > 1")
    ordered = shared.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("shingles"))
    starts = unsettled.join(ordered, "text_key").select(
        "class", "root", "n", F.size("shingles").alias("shared"), F.posexplode("shingles").alias("place", "held")).select(
        "class", "root", "n", F.col("held.shingle").alias("shingle"),
        F.expr(f"(shared - place) * {100 + percent} div {percent} - n").alias("reach"))

    def size_class(size: str) -> Column:
        return F.floor(F.log(F.expr(size)) / float(np.log(SIZE_STEP)))

    least, most = f"(n * {percent} + 99) div 100", f"least(reach, n * 100 div {percent})"
    return starts.where(f"{most} >= {least}").withColumn("own", size_class("n")).withColumn(
        "other", F.explode(F.sequence(size_class(least), size_class(most)))).select(
        F.xxhash64("shingle", F.least("own", "other"), F.greatest("own", "other")).alias("band"), "class", "root", "n", "reach")


def _pairs_apart(placed: DataFrame) -> DataFrame:
    """Pairs of one band that lie in different groups; the band's largest group is not paired with itself."""
    placed = placed.repartition("band")
    largest = placed.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(
        F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    split = placed.join(largest.hint("merge"), "band")
    rest = split.where("root != largest").select("band", *(F.col(c).alias(f"{c}_b") for c in ("class", "root", "n", "reach")))
    return split.join(rest.hint("merge"), "band").where("root != root_b and n <= reach_b and n_b <= reach").select(
        F.col("class").alias("a"), F.col("class_b").alias("b")).distinct()


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of classes whose full shingle sets are similar enough."""
    pairs = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    def side(name: str) -> DataFrame:
        return classes.select(F.col("class").alias(name), F.col("n").alias(f"n_{name}"),
                              F.col("text_key").alias(f"key_{name}"), F.col("registers").alias(f"registers_{name}"))

    likely = pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(
        _likely(percent / 100), "a binary, b binary, key_a long, key_b long").checkpoint()
    wanted = likely.select(F.col("key_a").alias("text_key")).union(likely.select("key_b")).distinct()
    bodies = (_chosen(texts, wanted).select("text_key", "text").mapInArrow(_pack, "key long, body binary")
              .dropDuplicates(["key"]).checkpoint())

    def body(name: str) -> DataFrame:
        return bodies.select(F.col("key").alias(f"key_{name}"), F.col("body").alias(f"body_{name}"))

    return likely.join(body("a"), "key_a").join(body("b"), "key_b").mapInArrow(
        _confirm(width, percent), "a binary, b binary")
