"""Text quality from how well dictionaries of good and of bad text compress it.

A zstandard dictionary primes the compressor with typical strings. Text like the
good examples shrinks more with their dictionary than with the bad ones', and the
difference, taken per byte of text, becomes a probability through a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.calibration import Logistic, fit_logistic, labelled_sample

#: Texts are compressed in pieces of this size, so that the dictionary counts in long texts too.
PIECE_BYTES = 1024
#: Excerpts taken of each dictionary text, spread evenly over it.
EXCERPTS = 4
DICTIONARY_BYTES = 65536


class QualityModel(NamedTuple):
    bad: bytes
    good: bytes
    curve: Logistic


def _dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the joined samples where there are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:]


def _compressor(dictionary: bytes):
    data = zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None
    return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False, write_checksum=False,
                                    write_dict_id=False).compress


def compression_features(texts: list[bytes], bad: bytes, good: bytes) -> np.ndarray:
    """Per text: size difference per byte, and compressed size per byte under the better dictionary."""
    with_bad, with_good = _compressor(bad), _compressor(good)
    out = np.zeros((len(texts), 2))
    for i, text in enumerate(texts):
        pieces = [text[a:a + PIECE_BYTES] for a in range(0, len(text), PIECE_BYTES)] or [b""]
        a, b = sum(len(with_bad(p)) for p in pieces), sum(len(with_good(p)) for p in pieces)
        out[i] = (a - b) / (len(text) + 1), min(a, b) / (len(text) + 16)
    return out


def train_quality_model(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                        label: str = "quality", rows: int = 3000) -> QualityModel:
    """Fit dictionaries and curve on a bounded sample of labelled texts.

    Of each label, up to ``rows`` texts give excerpts for its dictionary and up to
    ``rows`` others set the curve. Labels other than 0 and 1 are ignored.
    """
    step = F.length("text") / EXCERPTS
    parts = labelled_sample(docs, labels, key, label, text, rows, 0, 2).select("label", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(EXCERPTS - 1)),
        lambda i: F.substring(F.col("text"), (i * step + 1).cast("int"), F.lit(PIECE_BYTES)))).alias("text"))
    samples: tuple[list[bytes], list[bytes]] = ([], [])
    for value, excerpt in sorted(zip(*parts.where("text != ''").toArrow().to_pydict().values())):
        samples[value].append(excerpt.encode())
    bad, good = _dictionary(samples[0]), _dictionary(samples[1])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = compression_features([t.encode() for t in batch.column(1).to_pylist()], bad, good)
            yield pa.record_batch([batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])],
                                  names=["label", "difference", "ratio"])

    held = labelled_sample(docs, labels, key, label, text, rows, 1, 2).mapInArrow(
        measure, "label int, difference double, ratio double").toPandas().sort_values(["difference", "ratio", "label"])
    return QualityModel(bad, good, fit_logistic(_shape(held[["difference", "ratio"]].to_numpy()), held["label"].to_numpy()))


def _shape(features: np.ndarray) -> np.ndarray:
    """Features of the curve: the difference, the ratio, and their squares and product."""
    d, r = features[:, 0], features[:, 1]
    return np.column_stack([d, r, d * d, r * r, d * r])


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Return ``docs`` with ``quality_score`` from 0 to 1 instead of the text; higher is better.

    Whole texts are scored. Null and empty texts get the score of an empty text.
    An input column named ``quality_score`` is dropped.
    """
    rest = [c for c in docs.columns if c not in (text, "quality_score")]
    # Broadcasts name classes instead of carrying them, so only plain values go in.
    shared = docs.sparkSession.sparkContext.broadcast((model.bad, model.good, tuple(model.curve)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bad, good, curve = *shared.value[:2], Logistic(*shared.value[2])
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(curve.probability(_shape(
                compression_features(texts, bad, good))))], names=["rest", "quality_score"])

    packed = docs.select(F.struct(*rest).alias("rest"), F.col(text).cast("string").alias("text"))
    return packed.mapInArrow(score, packed.drop("text").schema.add("quality_score", "double")).select(
        "rest.*", "quality_score")
