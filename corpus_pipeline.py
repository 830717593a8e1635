"""Prepare the documents of one folder for language-model training, stage by stage.

Toxic documents go, one document of each near-duplicate group stays, passages
that still repeat are cut, documents that quote a benchmark go, and the rest is
packed into training sequences. Every stage's result is stored as Parquet in the
session's shared folder before the next one reads it, so a lost executor costs
one stage at most.

Documents have the columns doc_id, text and n_chars; any others pass through, whatever
their names. Null and empty texts are neither toxic nor copies nor contaminated, and
are packed as documents of one token. Rows repeated as a whole count as copies if
they hold words. An empty table gives an empty result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.contamination import find_contamination
from panelkit.llm.near_duplicates import drop_near_duplicates
from panelkit.llm.packing import pack_documents
from panelkit.llm.queries import read_table, tokenizer_path
from panelkit.llm.repeated_spans import remove_repeated_spans
from panelkit.llm.toxicity import score_toxicity, train_toxicity_model
from panelkit.session import shared_work_root


def guarded(docs: DataFrame) -> DataFrame:
    """Key and text of the documents, with all other columns in one, so their names can't clash with an operator's."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Guarded rows with the columns of ``docs`` again."""
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col("others")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, learned from the folder's labels."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return restored(score_toxicity(guarded(docs), model).where("toxicity < 0.5"), docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere; documents left without words go."""
    cut = remove_repeated_spans(guarded(docs)).where("removed_words = 0 or removed_words < total_words")
    size = F.when(F.col("removed_words") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
    shortened = cut.withColumn("others", F.col("others").withField("n_chars", F.coalesce(size, F.col("others.n_chars"))))
    return restored(shortened, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = find_contamination(guarded(docs), read_table(spark, sf_dir, "benchmark"))
    return restored(found.where("size(items) = 0"), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens in training sequences of at most 4096."""
    return pack_documents(docs.select("doc_id", "text"), tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Rows that Spark hands to Python at once. A task holds them several times, and whole texts are large.
BATCH_ROWS = 1000


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed sequences."""
    folder = f"{shared_work_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    usual = spark.conf.get(BATCH_SETTING)
    # Zero or less stands for no limit.
    spark.conf.set(BATCH_SETTING, str(min(int(usual), BATCH_ROWS) if int(usual) > 0 else BATCH_ROWS))
    try:
        for number, (name, stage) in enumerate(STAGES):
            path = f"{folder}/{number}-{name}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, usual)
    return docs
