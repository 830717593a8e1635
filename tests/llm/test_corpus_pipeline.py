"""Every stage of the corpus pipeline on a small corpus with gaps, copies and awkward columns. All texts are made up."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Names that the operators use for columns of their own.
AWKWARD = ["toxicity", "items", "spans", "n_words", "total_words", "removed_words", "text_key", "copy", "row", "others", "class"]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


PASSAGE, QUESTION = prose("passage", 60), prose("question", 14)
TEXTS = {
    0: prose(0, 80), 1: prose(0, 80), 2: prose(2, 90) + " " + PASSAGE, 3: PASSAGE + " " + prose(3, 90),
    4: prose(4, 40) + " " + QUESTION + " " + prose("tail", 40), 5: None, 6: "", 7: "two words", 8: prose(8, 50) + " vileword " + prose(9, 9),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of a corpus in which one made-up word marks toxic texts."""
    root = tmp_path_factory.mktemp("corpus")
    taught = {1000 + i: prose(f"taught{i}", 30) + (" vileword" if i % 2 else "") for i in range(400)}
    rows = [(i, t, "xx", None, len(t or "")) for i, t in {**TEXTS, **taught}.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.union(docs.where("doc_id in (0, 5)")).withColumns({c: F.concat(F.lit(f"{c} of "), F.col("doc_id")) for c in AWKWARD}
                                                           ).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int("vileword" in t)) for i, t in taught.items()] + [(None, None, None)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q", QUESTION), ("none", None)], "item_id string, text string").write.parquet(
        f"{root}/benchmark.parquet")
    return str(root)


def own_rows(result):
    return sorted((r for r in result.collect() if r.doc_id < 1000), key=lambda r: r.doc_id)


@pytest.mark.parametrize("name, left", [
    ("toxicity", [0, 0, 1, 2, 3, 4, 5, 5, 6, 7]), ("near_duplicates", [0, 2, 3, 4, 5, 5, 6, 7, 8]),
    ("repeated_passages", [2, 3, 4, 5, 5, 6, 7, 8]), ("decontamination", [0, 0, 1, 2, 3, 5, 5, 6, 7, 8])])
def test_each_stage_drops_what_it_should_and_keeps_all_columns(spark, folder, name, left):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = own_rows(stage(spark, docs, folder))
    assert [r.doc_id for r in rows] == left
    for r in rows:
        assert list(r.asDict()) == docs.columns and all(r[c] == f"{c} of {r.doc_id}" for c in AWKWARD)
        if name != "repeated_passages":
            assert r.text == TEXTS[r.doc_id]
        elif r.doc_id in (2, 3):
            assert PASSAGE not in r.text and len(r.text.split()) == 90 and r.n_chars == len(r.text)
    assert stage(spark, docs.where("false"), folder).collect() == []


def test_whole_run_packs_every_document_that_stays(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect() if r.doc_id < 1000} == {0, 2, 3, 5, 6, 7}


def test_tasks_get_few_texts_at_once(spark, folder, monkeypatch):
    def sizes(session, docs, source):
        rows = session.range(5000, numPartitions=1)
        return rows.mapInArrow(lambda batches: (pa.record_batch({"id": [b.num_rows]}) for b in batches), "id long")

    usual = spark.conf.get(corpus_pipeline.BATCH_SETTING)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    assert [r.id for r in corpus_pipeline.run(spark, folder).collect()] == [1000] * 5
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING) == usual
