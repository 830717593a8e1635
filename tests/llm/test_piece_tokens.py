"""Token ids and decoded texts against the SentencePiece library. All texts are made up for the tests."""

import os
import random

import pytest

from panelkit.llm.piece_tokens import decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ALPHABETS = ["aeinrst  ", "ab", "abcdefghijklmnopqrstuvwxyz ", "0123456789 .,-=_/*", "éüß▁ \n\t日本語😀ab", "  the"]


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=MODEL)


def odd_texts():
    rng = random.Random(3)
    fixed = [None, "", " ", "▁a", "a▁▁b", "\0x", "<s> </s> <0x41> <unk>", "﻿x", "a" * 70_001,
             "the and " * 20_000, "é" * 300]
    gaps = [before + " " * n + after for n in (2, 14, 15, 16, 17, 31, 32, 33, 5000) for before in ("", "a")
            for after in ("", "the", "😀")]
    return fixed + gaps + ["".join(rng.choice(a) for _ in range(rng.randint(1, 200))) for a in ALPHABETS for _ in range(300)]


def test_ids_and_texts_equal_those_of_the_library(spark, library):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "n long, text string, ids string").repartition(3)
    encoded = encode_pieces(docs, MODEL)
    assert encoded.columns == ["n", "ids"]
    ids = dict(encoded.collect())
    back = dict(decode_pieces(encoded, MODEL).collect())
    for i, text in enumerate(texts):
        assert ids[i] == library.encode(text or ""), repr(text)[:200]
        assert back[i] == library.decode(ids[i])


def test_broken_and_missing_ids_decode_like_the_library(spark, library):
    lists = [[], [0], [1, 264], [2], [3 + 0xE2, 3 + 0x82], [3 + 0xFF, 264], [259, 259], [28705, 0, 28705]]
    rows = spark.createDataFrame([(i, x, "old") for i, x in enumerate([*lists, None])], "n int, ids array<int>, text string")
    texts = dict(decode_pieces(rows, MODEL).select("n", "text").collect())
    assert texts == {i: library.decode(x) for i, x in enumerate(lists)} | {len(lists): ""}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "n long, text string")
    assert decode_pieces(encode_pieces(docs, MODEL), MODEL).collect() == []
