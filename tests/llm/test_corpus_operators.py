"""Corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelkit.llm import contamination, near_duplicates, packing, queries
from panelkit.llm.components import connected_components
from panelkit.llm.contamination import find_contamination
from panelkit.llm.language_model import score_texts
from panelkit.llm.licences import find_licences
from panelkit.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from panelkit.llm.packing import pack_documents
from panelkit.llm.page_text import extract_page_text
from panelkit.llm.quality import score_quality, train_quality_model
from panelkit.llm.repeated_spans import remove_repeated_spans
from panelkit.llm.toxicity import learn_terms, score_toxicity, train_toxicity_model
from panelkit.llm.vector_search import top_inner_products

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdeéo") for _ in range(rng.randint(2, 7))) for _ in range(n))


def odd_texts():
    """Copies, near copies, shared passages, repeated words, and texts without words."""
    rng = random.Random(5)
    base, passage = prose(rng, 400), prose(rng, 60)
    near = base.split()
    near[200] = "changed"
    texts = [base, base, " ".join(near), base.upper(), None, "", " \n\t ", "one two", "One  two", "x " * 300,
             prose(rng, 50) + "\n" + passage + " " + prose(rng, 40), passage, passage + " tail",
             prose(rng, 5000), "ünï " + prose(rng, 33), "a\x00b " * 3]
    return texts + [prose(rng, rng.randint(1, 120)) for _ in range(20)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", i) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, removed_words string, n int").repartition(3)


def empty(frame):
    return frame.where("false")


def test_repeated_spans_match_brute_force(docs):
    texts, seen = dict(enumerate(odd_texts())), {}
    for i, text in texts.items():
        w = words(text)
        for s in range(len(w) - 34):
            seen.setdefault(tuple(w[s:s + 35]), []).append((i, s))
    gone = {i: set() for i in texts}
    for places in seen.values():
        if len(places) > 1:
            for i, s in places:
                gone[i].update(range(s, s + 35))
    result = {r.doc_id: r for r in remove_repeated_spans(docs).collect()}
    assert len(result) == len(texts)
    for i, text in texts.items():
        w = words(text)
        assert (result[i].total_words, result[i].removed_words) == (len(w), len(gone[i]))
        assert words(result[i].text) == [x for k, x in enumerate(w) if k not in gone[i]]
        assert gone[i] or result[i].text == text
    assert remove_repeated_spans(empty(docs)).count() == 0


def test_near_duplicates_match_brute_force(docs):
    sets = {}
    for i, text in enumerate(odd_texts()):
        w = words((text or "").translate(FOLD))
        sets[i] = {tuple(w[s:s + 5]) for s in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in sets:
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    result = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in result.items()} == {
        i: (len(s), find(i), find(i) == i) for i, s in sets.items()}
    kept = drop_near_duplicates(docs.union(docs.where("doc_id = 0")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if find(i) == i)
    assert kept.columns == docs.columns
    assert near_duplicate_groups(empty(docs)).count() == 0


def test_near_duplicates_inside_a_family_of_similar_texts(spark):
    """Texts that share two thirds of their words fill large buckets, and only their revised copies are links."""
    rng = random.Random(11)
    frame = prose(rng, 240)
    texts = []
    for _ in range(150):
        own = prose(rng, 75).split()
        revised = own[:20] + prose(rng, 36).split() + own[56:]
        texts += [f"{frame} {' '.join(own)}", f"{frame} {' '.join(revised)}"]
    family = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [{tuple(w[s:s + 5]) for s in range(len(w) - 4)} for w in map(words, texts)]
    links = {(i, j) for j in range(len(sets)) for i in range(j) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])}
    assert links == {(i, i + 1) for i in range(0, len(sets), 2)}
    result = {r.doc_id: r.component_id for r in near_duplicate_groups(family).collect()}
    assert result == {i: i - i % 2 for i in range(len(sets))}


def test_few_pairs_are_compared_in_a_family_without_links(spark, monkeypatch):
    rng = random.Random(12)
    frame = prose(rng, 240)
    family = spark.createDataFrame([(i, f"{frame} {prose(rng, 75)}") for i in range(200)], "doc_id long, text string")
    compared = []

    def confirmed(pairs, *rest, confirm=near_duplicates._confirmed):
        compared.append(pairs.distinct().count())
        return confirm(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirmed)
    assert near_duplicate_groups(family).where("kept").count() == 200
    # The first call has the neighbours in every bucket, the second the texts still apart.
    assert len(compared) == 2 and compared[1] < 200


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}


def test_rounds_read_few_links_of_a_dense_group(spark, monkeypatch):
    links = spark.createDataFrame([(i, j) for i in range(60) for j in range(i)], "a long, b long")
    stored = []

    def checkpoint(frame, store=type(links).checkpoint):
        stored.append(store(frame))
        return stored[-1]

    monkeypatch.setattr(type(links), "checkpoint", checkpoint)
    assert {(r.node, r.root) for r in connected_components(links).collect()} == {(i, 0) for i in range(60)}
    joined = [frame for frame in stored if frame.columns == ["node", "other"]][-1]
    assert joined.count() == 2 * 59


def test_contamination_reads_texts_in_small_blocks():
    texts = [prose(random.Random(i), 900) for i in range(400)]
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    batch = pa.record_batch([pa.array([{"n": i} for i in range(400)]), pa.array(texts), pa.array([0] * 400),
                             pa.array([[]] * 400, spans), pa.array([[]] * 400, pa.list_(pa.string()))],
                            names=["rest", "text", "n_words", "spans", "items"])
    known = tuple(contamination.passages_of(batch.column(1)[:1], 10)), ["1"]
    search = contamination._search(SimpleNamespace(value=known), 10, 0)
    tracemalloc.start()
    found = [r for part in search([batch]) for r in part.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [r["n_words"] for r in found] == [900] * 400 and found[0]["items"] == ["1"]
    assert peak < 32 << 20


def test_contamination_finds_exact_and_loose_passages(spark):
    rng = random.Random(3)
    item = prose(rng, 30)
    items = spark.createDataFrame([(1, item), (10, "Short ITEM"), (2, None), (3, "?!")], "item_id int, text string")
    part = item.split()[5:17]
    texts = [" ".join(["Lead,", *part, "end"]), "a short-item here", None, "", " ".join(part[:9]),
             " ".join([*part[:6], "extra", *part[6:10]])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r.doc_id: (r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in find_contamination(rows, items).collect()}
    assert got == {0: (14, [(1, 13)], ["1"]), 1: (4, [(1, 3)], ["10"]), 2: (0, [], []), 3: (0, [], []),
                   4: (9, [], []), 5: (11, [], [])}
    loose = {r.doc_id: r["items"] for r in find_contamination(rows, items, slack=1).collect()}
    assert loose[5] == ["1"] and loose[4] == []
    assert find_contamination(rows, empty(items)).where("size(items) > 0").count() == 0


def test_packing_leaves_no_words_in_the_worker(monkeypatch):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    batch = pa.record_batch([pa.array([1]), pa.array(["some words to remember"])], names=["rest", "text"])
    path = queries.tokenizer_path()
    assert sum(out.num_rows for out in packing._pack(path, 2, 4096, 4096)(iter([batch]))) > 0
    assert len(packing.word_ids(path)) == 0


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    path = queries.tokenizer_path()
    encode = Tokenizer.from_file(path).encode
    pieces = pack_documents(docs, path, capacity=256).toPandas()
    for i, text in enumerate(odd_texts()):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 2]
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        total = int(sequence.length.sum())
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist()
        assert total == 256 or total & (total - 1) == 0 and total < 256
    assert pack_documents(empty(docs), path).count() == 0


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).round(2)
    vectors[50:80] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8)]
    found = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    whole = np.floor(256 * vectors).astype(int)
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_licences_are_found_in_place(spark):
    texts = ["Code under the MIT License; see under-the-MIT-license.", "This work is licensed under the GNU General Public "
             "License, version 3.", "The license of a mit apache version", None, "", "CC BY-NC, CC BY-NC"]
    got = {r.doc_id: r for r in find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert (got[0].n_words, got[0].places, got[0].phrase_labels) == (10, [1, 6], ["mit"])
    assert (got[1].places, got[1].notice_labels, got[1].notice_share) == ([], ["gpl-3"], 1.0)
    assert (got[5].places, got[5].phrase_labels) == ([0, 3], ["cc-by-nc"])
    assert all(not got[i].places and not got[i].notice_labels for i in (2, 3, 4))


def test_all_licences_of_a_text_with_long_notices_are_found(spark):
    """The text quotes many words that are rarer than those of the notice that the other texts have."""
    gpl = "GNU General Public License version 3"
    both = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            f"the following conditions are met. Parts are under the {gpl}.")
    rows = spark.createDataFrame(list(enumerate([both, *[f"Covered by the {gpl}."] * 5])), "doc_id int, text string")
    got = {r.doc_id: r.notice_labels for r in find_licences(rows).collect()}
    assert got == {0: ["bsd", "gpl-3"], **{i: ["gpl-3"] for i in range(1, 6)}}


def test_page_text_drops_frames_and_shared_lines(spark):
    article = ("<head><title>t</title></head><nav><a>Menu</a></nav><article><h1>Head</h1><p>One &amp; two<br>three<p>Next"
               "<script>var x='</p>'</script><div class='comments'><p>Nice!</p></div></article><footer>Foot")
    plain = "<div>Site line</div><p>{}</p><div>Bottom line</div>"
    rows = [("http://a.org/x/1", article), ("http://b.org/n/1", plain.format("First story")),
            ("http://b.org/n/2", plain.format("Second story")), ("http://c.org/", None), (None, ""),
            ("http://d.org/1", plain.format("Same")), ("http://d.org/2", plain.format("Same"))]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id int, url string, html string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = {r.page_id: r.text for r in extract_page_text(pages).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    same = "Site line\nSame\nBottom line"
    assert got == {0: "Head\nOne & two three\nNext", 1: "First story", 2: "Second story", 3: "", 4: "", 5: same, 6: same}


def test_page_text_does_not_depend_on_the_number_of_partitions(spark):
    pages = spark.createDataFrame([(i, f"http://a.org/n/{i:02}", f"<div>Site line</div><p>Story {i}</p>") for i in range(20)],
                                  "page_id int, url string, html string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for partitions in ("1", "7", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            got = {r.page_id: r.text for r in extract_page_text(pages).collect()}
            assert got == {i: f"Story {i}" for i in range(20)}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert extract_page_text(empty(pages)).count() == 0


def labelled(spark, make):
    """300 made-up texts; ``make(rng, label)`` writes one of either label."""
    rng = random.Random(9)
    rows = [(i, make(rng, i % 2), i % 2) for i in range(300)] + [(300, None, 1), (301, "", 0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    return frame.select("doc_id", "text"), frame.select("doc_id", "label")


def accuracy(scored, labels, column):
    both = scored.join(labels, "doc_id").where("doc_id % 5 = 0 and doc_id < 300").collect()
    assert all(0 <= r[column] <= 1 for r in both)
    return sum((r[column] >= 0.5) == bool(r.label) for r in both) / len(both)


def test_quality_on_held_out_texts(spark):
    docs, labels = labelled(spark, lambda rng, good: prose(rng, 80) if good else " ".join(
        w + "##" for w in prose(rng, 80).split()))
    model = train_quality_model(docs, labels.where("doc_id % 5 != 0"), label="label")
    scored = score_quality(docs, model)
    assert scored.count() == 302 and accuracy(scored, labels, "quality_score") > 0.95


def test_toxicity_on_held_out_texts(spark):
    docs, labels = labelled(spark, lambda rng, bad: prose(rng, 40) + (rng.choice([" 1d10t ", " stupіd ", " zorgling "]) if bad
                                                                      else " trash can ") + prose(rng, 40))
    model = train_toxicity_model(docs, labels.where("doc_id % 5 != 0"), label="label")
    assert "zorgling" in model.terms
    scored = score_toxicity(docs, model)
    assert scored.columns == ["doc_id", "text", "toxicity"] and accuracy(scored, labels, "toxicity") > 0.95


def test_rare_toxic_terms_are_learned_from_many_texts(spark):
    """The made-up insult marks 8 of 1000 toxic texts and none of 4000 clean ones."""
    rows = [(i, f"text {i}" + (" zorgling" if i < 8 else " plain"), int(i < 1000)) for i in range(5000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert list(learn_terms(frame.drop("toxic"), frame.drop("text"), "doc_id", "text", "toxic")) == ["zorgling"]


def test_language_model_counts_and_improves_on_single_words(spark):
    rng = random.Random(2)
    vocabulary = [[prose(rng, 1) + end for _ in range(60)] for end in ("um", "ar")]
    texts = [" ".join(rng.choice(vocabulary[i % 2]) for _ in range(80)) for i in range(200)] + [None, "", "New WORDS"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(rows, F.col("doc_id") % 7 != 2).collect()}
    counts = {}
    for i, text in enumerate(texts):
        if i % 7 != 2:
            for w in [*words((text or "").translate(FOLD)), None]:
                counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        own = [*words((text or "").translate(FOLD)), None]
        want = sum(np.log10((counts.get(w, 0) + 1) / (total + kinds + 1)) for w in own)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert got[i].base_score == pytest.approx(want)
    held = [got[i] for i in range(200) if i % 7 == 2]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_tells_apart_previous_words_with_one_ending(spark):
    rng = random.Random(4)
    follower = {f"{a}{b}ing": f"{b}{a}ed" for a in "bcdfg" for b in "klmnp"}
    texts = [" ".join(w for first in rng.choices(list(follower), k=40) for w in (first, follower[first])) for _ in range(200)]
    first = list(follower)
    wrong = " ".join(w for i in range(40) for w in (first[i % 25], follower[first[(i + 1) % 25]]))
    right = " ".join(w for i in range(40) for w in (first[i % 25], follower[first[i % 25]]))
    rows = spark.createDataFrame(list(enumerate([*texts, right, wrong])), "doc_id long, text string")
    got = {r.doc_id: r.score for r in score_texts(rows, F.col("doc_id") < 200).collect()}
    # Half of the words are certain after the word before them, and the others are one of 25.
    assert got[200] == pytest.approx(-40 * np.log10(25), abs=6)
    assert got[201] < got[200] - 40


def test_queries_cover_odd_tables(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    n = spark.read.parquet(f"{source}/documents.parquet").count()
    for query in (queries.repeated_passages, queries.contaminated_documents, queries.licence_notices):
        assert query(spark, source).count() == n
    digest = hashlib.sha256(b"").hexdigest()
    bare = queries.repeated_passages(spark, source).where("n_words = 0").collect()
    assert all(r.kept_sha256 == digest for r in bare)
    assert zlib.crc32(b"") == 0
