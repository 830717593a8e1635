"""Distances between sources against a plain count over every pair. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from panelkit.llm.source_divergence import source_divergence

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_docs, top):
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(FOLD))
        counts[lang or "", source or ""].update(found)
        holding[lang or ""].update(set(found))

    def shares(count, terms):
        total = sum(count[t] for t in terms) + 2 * len(terms)
        return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in terms}

    def distance(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for lang, source in counts:
        terms = [t for t, n in holding[lang].items() if n >= min_docs]
        own = shares(counts[lang, source], terms)
        overall = shares(sum((c for (other, _), c in counts.items() if other == lang), Counter()), terms)
        parts = {"pair": [], "term": [(-distance(own[t], overall[t]), t.encode(), t) for t in terms
                                      if counts[lang, source][t] and own[t] > overall[t]]}
        for other, peer in counts:
            if other == lang and peer != source:
                theirs = shares(counts[lang, peer], terms)
                parts["pair"].append((-sum(distance(own[t], theirs[t]) for t in terms), peer.encode(), peer))
        for part, found in parts.items():
            ranked = sorted(found)[:None if part == "pair" else top]
            out += [(lang, source, part, item, -value, i + 1) for i, (value, _, item) in enumerate(ranked)]
    return out


def table(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], "lang string, source string, text string, term string").repartition(4)


def test_distances_match_a_plain_count(spark):
    """One source holds most texts, one language has no kept term, and some values are missing."""
    rng = random.Random(8)
    terms = ["a", "b", "über", "Ünter", "x" * 300, "日本"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(rng.choice(["en", "en", "de", None]), rng.choice(["hot"] * 6 + ["s1", "S1", "é", "", None]),
             rng.choice([None, "", " ", "1 2"] + [" ".join(rng.choices(terms, range(len(terms), 0, -1), k=rng.randint(1, 60)))] * 9))
            for _ in range(300)]
    rows += [("xx", "only", "rare"), ("yy", "one", "rare words"), ("yy", "two", None), ("en", "long", "A b3b-" * 50_000)]
    rows += rows[:5]
    for min_docs, top in ((10, 10), (1, 3)):
        result = source_divergence(table(spark, rows), min_docs=min_docs, top=top)
        assert Counter(map(tuple, result.collect())) == Counter(plain(rows, min_docs, top))


def test_empty_table(spark):
    result = source_divergence(table(spark, [("en", "a", "b")]).where("false"))
    assert result.columns == ["lang", "source", "part", "item", "value", "rank"] and result.collect() == []
