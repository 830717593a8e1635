"""Find licence notices with a positional index of rare words, in built-in expressions only.

A notice can only stand in a text that has all words of its key phrase. In those
texts every notice is looked up by one word, the one of its key phrase that is
rarest in the corpus. Every hit gives an alignment, text position less notice
position, which counts once the key phrase stands exactly where the notice has it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Notice(NamedTuple):
    label: str
    words: str
    key_phrase: str


#: Opening words of common notices, in lower case and without punctuation.
NOTICES = (
    Notice("mit", "released under the mit license", "the mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                  "associated documentation files", "permission is hereby granted free of charge"),
    Notice("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance "
                       "with the license", "the apache license version 2"),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3",
           "gnu general public license version 3"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
           "the mozilla public license v 2 0"),
)
#: Exact phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _array(words: str) -> Column:
    return F.array(*[F.lit(w) for w in words.split()])


def _words(text: Column) -> Column:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    plain = F.trim(F.regexp_replace(F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER),
                                    _SEPARATORS, " "))
    return F.filter(F.split(plain, " "), lambda w: w != "")


def _places(words: Column, phrase: str) -> Column:
    """Word numbers, from 0, at which the phrase begins."""
    size = len(phrase.split())
    first = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(
        F.array().cast("array<int>"))
    return F.filter(first, lambda i: F.slice(words, i + 1, size) == _array(phrase))


def _key_at(notice: Notice) -> int:
    """Word number, from 0, at which the notice has its key phrase."""
    return len(notice.words[:notice.words.index(notice.key_phrase)].split())


def _postings(scanned: DataFrame, notices: tuple[Notice, ...]) -> DataFrame:
    """One row per notice: the word of its key phrase that the fewest texts have, and its place in the notice."""
    rows = [F.struct(F.lit(i).alias("notice"), F.lit(_key_at(n)).alias("key_at"), _array(n.key_phrase).alias("words"))
            for i, n in enumerate(notices)]
    places = scanned.sparkSession.range(1).select(F.explode(F.array(*rows)).alias("n")).select(
        "n.notice", "n.key_at", F.posexplode("n.words").alias("place", "word"))
    # One row per licence word, so this table is as small as the vocabulary.
    seen_in = scanned.select(F.explode("known").alias("word")).groupBy("word").agg(F.count("*").alias("seen_in"))
    rarest = F.min(F.struct("seen_in", "word", (F.col("key_at") + F.col("place")).alias("offset"))).alias("rarest")
    return places.join(F.broadcast(seen_in), "word").groupBy("notice").agg(rarest).select(
        "notice", "rarest.word", "rarest.offset")


def find_licences(docs: DataFrame, text: str = "text", notices: tuple[Notice, ...] = NOTICES,
                  phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Return ``docs`` without the text, with the licences that each text names.

    New columns: ``n_words``; ``places`` (word numbers of all exact phrases, in
    order); ``phrase_labels`` and ``notice_labels`` (sorted, distinct); and
    ``notice_share``, the largest part of a notice's words found in place, from 0 to 1.
    Whole texts are searched. Null and empty texts have no words and no labels.
    Input columns named like the new ones are dropped.
    """
    made = ("n_words", "places", "phrase_labels", "notice_labels", "notice_share")
    rest = [c for c in docs.columns if c != text and c not in made]
    keys = sorted({n.key_phrase for n in notices} | set(phrases))
    vocabulary = " ".join(sorted({w for n in notices for w in n.words.split()} | {w for k in keys for w in k.split()}))
    present = docs.select(F.struct(*rest).alias("rest"), _words(F.col(text)).alias("words")).select(
        "rest", "words", F.array_intersect("words", _array(vocabulary)).alias("known"))
    possible = F.lit(False)
    for key in keys:
        possible = possible | (F.size(F.array_except(_array(key), F.col("known"))) == 0)
    scanned = present.select(F.monotonically_increasing_id().alias("row"), "rest", "known",
                             F.size("words").cast("long").alias("n_words"),
                             F.when(possible, F.col("words")).alias("words")).checkpoint()
    candidates = scanned.where("words is not null")
    matches = _aligned(candidates, scanned, notices)
    labelled = F.array(*[F.struct(_places(F.col("words"), p).alias("places"), F.lit(label).alias("label"))
                         for p, label in phrases.items()])
    exact = candidates.select("row", labelled.alias("found")).select(
        "row", F.array_sort(F.flatten("found.places")).alias("places"),
        F.array_sort(F.array_distinct(F.filter("found", lambda x: F.size(x["places"]) > 0)["label"])).alias("phrase_labels"))
    none = F.array().cast("array<string>")
    return scanned.select("row", "rest", "n_words").join(exact, "row", "left").join(matches, "row", "left").select(
        "rest.*", "n_words", F.coalesce("places", F.array().cast("array<int>")).alias("places"),
        F.coalesce("phrase_labels", none).alias("phrase_labels"), F.coalesce("notice_labels", none).alias("notice_labels"),
        F.coalesce("notice_share", F.lit(0.0)).alias("notice_share"))


def _aligned(candidates: DataFrame, scanned: DataFrame, notices: tuple[Notice, ...]) -> DataFrame:
    """Per text, the labels of notices whose key phrase stands in place."""
    hits = candidates.select("row", F.posexplode("words").alias("pos", "word")).join(
        F.broadcast(_postings(scanned, notices)), "word")
    alignments = hits.select("row", "notice", (F.col("pos") - F.col("offset")).alias("shift"))
    known = F.array(*[F.struct(
        F.lit(n.label).alias("label"), _array(n.words).alias("words"), _array(n.key_phrase).alias("key"),
        F.lit(_key_at(n)).alias("key_at")) for n in notices])
    placed = alignments.join(candidates.select("row", "words"), "row").select(
        "row", "shift", "words", F.element_at(known, F.col("notice") + 1).alias("n"))
    key_at = F.col("shift") + F.col("n.key_at")
    verified = placed.where(key_at >= 0).where(F.slice("words", key_at + 1, F.size("n.key")) == F.col("n.key"))
    in_place = F.size(F.filter(F.sequence(F.lit(0), F.size("n.words") - 1), lambda i: F.coalesce(
        F.get("words", F.col("shift") + i) == F.get("n.words", i), F.lit(False))))
    return verified.select("row", "n.label", (in_place / F.size("n.words")).alias("share")).groupBy("row").agg(
        F.array_sort(F.collect_set("label")).alias("notice_labels"), F.max("share").alias("notice_share"))
