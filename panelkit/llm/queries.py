"""The corpus operators applied to the tables of one folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.contamination import find_contamination
from panelkit.llm.language_model import score_texts
from panelkit.llm.licences import find_licences
from panelkit.llm.near_duplicates import near_duplicate_groups
from panelkit.llm.packing import pack_documents
from panelkit.llm.page_text import extract_page_text
from panelkit.llm.piece_tokens import decode_pieces, encode_pieces
from panelkit.llm.quality import score_quality, train_quality_model
from panelkit.llm.repeated_spans import remove_repeated_spans
from panelkit.llm.source_divergence import source_divergence
from panelkit.llm.toxicity import score_toxicity, train_toxicity_model
from panelkit.llm.vector_codes import encode_vectors, learn_codebooks, whole_number_vectors
from panelkit.llm.vector_search import top_inner_products


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document and the one document of each group that stays."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words left of every document once passages that occur elsewhere are cut, with a digest of the rest."""
    cut = remove_repeated_spans(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", F.col("total_words").alias("n_words"), F.col("removed_words").alias("n_removed"),
                      F.sha2(kept, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 4096, one row per piece."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents").select("doc_id", "text"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of every document that repeat ten words of a benchmark item, and a digest of the items found."""
    found = find_contamination(read_table(spark, sf_dir, "documents").select("doc_id", "text"),
                               read_table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def learning_rows(labels: DataFrame) -> DataFrame:
    """Labels of the four fifths of documents that models may learn from."""
    return labels.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def held_out() -> Column:
    return (F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 0).alias("held_out")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, learning_rows(read_table(spark, sf_dir, "labels")))
    return score_quality(docs, model).select("doc_id", held_out(), F.col("quality_score").alias("score"),
                                             (F.col("quality_score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from the labelled documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = train_toxicity_model(docs, learning_rows(read_table(spark, sf_dir, "labels")))
    return score_toxicity(docs, model).select("doc_id", held_out(), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named in every document, and where the exact phrases stand."""
    found = find_licences(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    both = F.array_sort(F.array_union("phrase_labels", "notice_labels"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.get("places", F.lit(0)).cast("long").alias("first_word"),
                        F.get("places", F.size("places") - 1).cast("long").alias("last_word"),
                        F.concat_ws(",", "phrase_labels").alias("base_labels"), F.concat_ws(",", both).alias("labels"),
                        F.when(F.size("places") > 0, 1.0).otherwise(F.col("notice_share")).alias("score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest integer inner product for every fiftieth vector."""
    return top_inner_products(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def main_page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_page_text(read_table(spark, sf_dir, "pages").select("page_id", "url", "html")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths of them."""
    part = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 7
    scored = score_texts(read_table(spark, sf_dir, "documents").select("doc_id", "text"), part != 2)
    return scored.select("doc_id", (part == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector as 16 bytes of learned codebooks, what the bytes lose, and a digest of the codebooks."""
    vectors = whole_number_vectors(read_table(spark, sf_dir, "embeddings"))
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = encode_vectors(vectors, books).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def piece_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(read_table(spark, sf_dir, "documents").select("doc_id", "text"), model)
    listed = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return decode_pieces(listed, model).select("doc_id", "n_tokens", "ids_sha256",
                                               F.sha2("text", 256).alias("decoded_sha256"))


def source_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the vocabulary of every source lies from its peers, and the terms that set it apart."""
    return source_divergence(read_table(spark, sf_dir, "documents"))
