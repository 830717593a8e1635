"""Toxicity from a weighted lexicon, matched by one automaton over folded text.

Folding turns look-alike letters of other scripts, digits and signs used as
letters into plain lower case. Terms are found with Aho-Corasick, must stand as
whole words, and do not count inside an exception phrase. The weights found,
taken for themselves and per word of text, become a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.calibration import Logistic, fit_logistic, labelled_sample
from panelkit.llm.words import text_blocks

#: Insults with a weight to start from; labelled text adds terms and replaces weights.
BASE_TERMS = {
    "idiot": 2.0, "idiots": 2.0, "idiotic": 1.5, "moron": 2.0, "morons": 2.0, "moronic": 1.5, "imbecile": 2.0,
    "stupid": 1.5, "dumbass": 2.5, "loser": 1.5, "losers": 1.5, "pathetic": 1.5, "worthless": 1.5, "disgusting": 1.5,
    "scum": 2.0, "scumbag": 2.5, "trash": 1.0, "clown": 1.0, "bastard": 2.5, "bitch": 2.5, "asshole": 3.0,
    "retard": 3.0, "retarded": 3.0, "degenerate": 1.5, "vermin": 1.5, "subhuman": 3.0,
}
#: Harmless phrases that hold a term.
EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish", "sore loser", "idiot proof", "empty the trash")

#: Digits and signs read as letters.
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones, capitals included.
LOOK_ALIKES = {
    "а": "a", "А": "a", "В": "b", "с": "c", "С": "c", "ԁ": "d", "е": "e", "Е": "e", "һ": "h", "Н": "h", "і": "i",
    "І": "i", "ј": "j", "Ј": "j", "К": "k", "к": "k", "М": "m", "м": "m", "о": "o", "О": "o", "р": "p", "Р": "p",
    "ѕ": "s", "Ѕ": "s", "Т": "t", "т": "t", "у": "y", "У": "y", "х": "x", "Х": "x",
    "α": "a", "Α": "a", "Β": "b", "ε": "e", "Ε": "e", "Η": "h", "ι": "i", "Ι": "i", "κ": "k", "Κ": "k", "Μ": "m",
    "ν": "v", "Ν": "n", "ο": "o", "Ο": "o", "ρ": "p", "Ρ": "p", "τ": "t", "Τ": "t", "υ": "u", "Υ": "y", "Χ": "x",
}
#: One character for one, so that places in folded and original text agree. Full-width forms follow ASCII by a fixed step.
FOLD = str.maketrans({
    **{chr(c): chr(c + 32) for c in range(65, 91)},
    **{chr(0xFEE0 + c): chr(c).lower() for c in range(0x21, 0x7F)},
    **SUBSTITUTIONS, **LOOK_ALIKES, "\n": " ", "\t": " ", "\r": " ",
})
#: A learned term must mark so many toxic texts, and be so much likelier in them.
LEAST_TEXTS, LEAST_ODDS = 3, 20.0
#: Standard errors by which the logarithm of its odds must exceed that of a word as likely in clean texts.
CERTAINTY = 3.0


class ToxicityModel(NamedTuple):
    terms: dict[str, float]
    exceptions: tuple[str, ...]
    curve: Logistic


class Matcher:
    """Finds terms and exception phrases in one pass."""

    def __init__(self, terms: dict[str, float], exceptions: tuple[str, ...]):
        self.automaton = ahocorasick.Automaton()
        for phrase in exceptions:
            self.automaton.add_word(phrase.translate(FOLD), (len(phrase), 0.0))
        for term, weight in terms.items():
            self.automaton.add_word(term.translate(FOLD), (len(term), weight))
        if len(self.automaton):
            self.automaton.make_automaton()

    def features(self, text: str) -> tuple[float, float]:
        """Weight of all terms found (on a log scale), and that weight per hundred words."""
        if not text or not len(self.automaton):
            return 0.0, 0.0
        found, cleared = [], []
        for end, (size, weight) in self.automaton.iter(text.translate(FOLD)):
            start = end - size + 1
            if (start and text[start - 1].isalnum()) or text[end + 1:end + 2].isalnum():
                continue
            (found if weight else cleared).append((start, end, weight))
        total = sum(w for a, b, w in found if not any(c <= a and b <= d for c, d, _ in cleared))
        return math.log1p(total), math.log1p(100 * total / (text.count(" ") + text.count("\n") + 1)) if total else 0.0


def learn_terms(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> dict[str, float]:
    """Weights of words that are far likelier in toxic texts, counted over all labelled texts.

    Copies of a text under other keys count once. A term is kept by evidence and not by
    its share of toxic texts, so more texts never hide a rare term.
    """
    texts = docs.where(F.col(text).isNotNull()).select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text")).withColumn("copy", F.xxhash64("text"))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
    # Copies are told apart by fingerprint first, so whole texts are shuffled once at most.
    chosen = texts.select("key", "copy").join(known, "key").groupBy("copy", "label").agg(F.min("key").alias("key"))
    marked = texts.join(chosen, ["key", "copy"]).select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for a, b in text_blocks(batch.column(1)):
                for value, body in zip(batch.column(0)[a:b].to_pylist(), batch.column(1)[a:b].to_pylist()):
                    seen[value].update({w.strip(".,;:!?%&#*$\"'()") for w in body.translate(FOLD).split()} | {""})
            for value, words in enumerate(seen):
                yield pa.record_batch([pa.array(list(words), pa.string()), pa.array([value] * len(words), pa.int32()),
                                       pa.array(list(words.values()), pa.int64())], names=["word", "label", "n"])

    counts = marked.mapInArrow(count, "word string, label int, n long").groupBy("word").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"),
        F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean")).checkpoint()
    totals = counts.where("word = ''").first()
    if totals is None or not totals["toxic"] or not totals["clean"]:
        return {}
    odds = (F.col("toxic") / totals["toxic"]) / ((F.col("clean") + 1) / (totals["clean"] + 1))
    error = F.sqrt(1 / F.col("toxic") - 1 / totals["toxic"] + 1 / (F.col("clean") + 1) - 1 / (totals["clean"] + 1))
    kept = counts.where((F.length("word") > 2) & (F.col("toxic") >= LEAST_TEXTS) & (odds >= LEAST_ODDS)
                        & (F.log(odds) > CERTAINTY * error)).select("word", F.log(odds).alias("weight"))
    return {row["word"]: row["weight"] for row in kept.collect()}


def train_toxicity_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                         label: str = "toxic", rows: int = 5000) -> ToxicityModel:
    """Learn term weights from all labelled texts, and the curve from up to ``rows`` texts of each label."""
    terms = {**BASE_TERMS, **learn_terms(docs, labels, key, text, label)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms, EXCEPTIONS)
        for batch in batches:
            found = np.array([matcher.features(t) for t in batch.column(1).to_pylist()]).reshape(-1, 2)
            yield pa.record_batch([batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                  names=["label", "weight", "density"])

    sample = labelled_sample(docs, labels, key, label, text, rows).mapInArrow(
        measure, "label int, weight double, density double").toPandas().sort_values(["weight", "density", "label"])
    return ToxicityModel(terms, EXCEPTIONS, fit_logistic(sample[["weight", "density"]].to_numpy(),
                                                         sample["label"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Return ``docs`` with one more column ``toxicity`` from 0 to 1; higher is more toxic.

    Whole texts are matched. Null and empty texts hold no term and get the lowest
    score. An input column named ``toxicity`` is replaced.
    """
    rest = [c for c in docs.columns if c not in (text, "toxicity")]
    # Broadcasts name classes instead of carrying them, so only plain values go in.
    shared = docs.sparkSession.sparkContext.broadcast((*model[:2], tuple(model.curve)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, exceptions, curve = *shared.value[:2], Logistic(*shared.value[2])
        matcher = Matcher(terms, exceptions)
        for batch in batches:
            for a, b in text_blocks(batch.column(1)):
                rest, texts = batch.column(0)[a:b], batch.column(1)[a:b]
                found = np.array([matcher.features(t or "") for t in texts.to_pylist()])
                yield pa.record_batch([rest, texts, pa.array(curve.probability(found))], names=["rest", "text", "toxicity"])

    packed = docs.select(F.struct(*rest).alias("rest"), F.col(text).cast("string").alias("text"))
    return packed.mapInArrow(score, packed.select("*").schema.add("toxicity", "double")).select(
        *[F.col("text").alias(text) if c == text else F.col("rest")[c].alias(c) for c in docs.columns if c != "toxicity"],
        "toxicity")
