"""Learned vector codes against a plain search over all entries."""

import random

import numpy as np
import pytest

from panelkit.llm.vector_codes import encode_vectors, learn_codebooks, whole_number_vectors


def plain(rows, parts, entries, rounds):
    """Codebooks, codes and errors by comparing every part with every entry."""
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1]))
    cut = [[tuple(v[p * len(v) // parts:(p + 1) * len(v) // parts]) for p in range(parts)] for _, v in rows]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(book, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for v in cut:
                own.setdefault(nearest(books[p], v[p])[1], []).append(v[p])
            for i, members in own.items():
                books[p][i] = tuple(sum(c) // len(members) for c in zip(*members))
    coded = [[nearest(books[p], v[p]) for p in range(parts)] for v in cut]
    return books, sorted((bytes(i for _, i in c), sum(d for d, _ in c)) for c in coded)


@pytest.mark.parametrize("values, n", [(3, 200), (200, 200), (200, 5), (1, 40)])
def test_codes_match_a_plain_search(spark, values, n):
    """Few distinct values make ties and repeated parts common."""
    rng = random.Random(values)
    rows = [(rng.choice([None, *range(-9, n)]), [rng.randint(-values, values) for _ in range(12)]) for _ in range(n)]
    rows += rows[:3]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<long>, code string").repartition(3)
    books = learn_codebooks(table, parts=4, entries=8, rounds=2)
    coded = encode_vectors(table, books)
    assert coded.columns == ["vec_id", "code", "error"]
    expected, codes = plain(rows, 4, 8, 2)
    assert [[tuple(e) for e in book] for book in books.tolist()] == expected
    assert sorted((bytes(r.code), r.error) for r in coded.collect()) == codes


def test_whole_numbers_round_down_and_faulty_vectors_go(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.001]), (1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [1.0, -inf]), (None, [0.0, 1.999])]
    table = whole_number_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.embedding for r in table.collect()} == {0: [128, -1], None: [0, 511]}


def test_empty_table_and_unequal_lengths(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2, 3, 4])], "vec_id long, embedding array<long>")
    books = learn_codebooks(table.where("false"), parts=2)
    assert encode_vectors(table.where("false"), books).collect() == []
    with pytest.raises(ValueError, match="one length"):
        learn_codebooks(table, parts=2)
    assert np.array_equal(learn_codebooks(table.where("vec_id = 1"), parts=2), [[[1]], [[2]]])
