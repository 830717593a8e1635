"""Exact search where most components are zero."""

from pyspark.sql import functions as F

from panelkit.llm.vector_search import top_inner_products


def test_sparse_queries_match_a_plain_search(spark):
    def vector(**at):
        return [float(at.get(f"d{i}", 0)) for i in range(8)]

    vectors = [vector(), vector(d0=1), vector(d0=-1), vector(d3=0.5), vector(d0=2, d3=-4), vector(d7=0.004), vector(d0=1, d3=1)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {}
    for r in top_inner_products(table, F.lit(True), k=3).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = [[int(256 * x // 1) for x in v] for v in vectors]
    for q, own in enumerate(whole):
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in enumerate(whole) if i != q)[:3]
        assert found[q] == [(i, -s) for s, i in scores]
