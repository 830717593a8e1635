"""A refresh rewrites only months that changed, and a second one finds nothing to do."""

import os

from panelkit.plans.revisions import refresh_fact
from tests.compare import multiset


def stored_files(path):
    return {os.path.join(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_only_changed_months_are_written(spark, scratch_dir):
    def fact(*rows):
        return spark.createDataFrame(rows, "day string, country string, n long, rate double").selectExpr(
            "cast(day as date)", "country", "n", "rate")

    path = f"{scratch_dir}/fact"
    first = fact(("2021-01-05", "A", 1, None), ("2021-01-05", "A", 1, None), ("2021-02-01", None, 2, 0.5), ("2021-03-01", "B", 3, 1.0))
    assert refresh_fact(first, path, "day").where("change = 'added'").count() == 4
    before = stored_files(path)
    second = fact(("2021-01-05", "A", 1, None), ("2021-02-01", None, 2, 0.5), ("2021-03-01", "B", 4, 1.0), ("2021-04-01", "B", 5, None))
    log = refresh_fact(second, path, "day")
    assert multiset(tuple(r)[:1] + tuple(r)[2:] for r in log.collect()) == multiset([
        ("removed", "A", 1, None), ("removed", "B", 3, 1.0), ("added", "B", 4, 1.0), ("added", "B", 5, None)])
    after = stored_files(path)
    assert len(before & after) == 1 and len(after) == 4
    assert multiset(map(tuple, spark.read.parquet(path).select("day", "country", "n", "rate").collect())) == multiset(
        map(tuple, second.collect()))
    assert refresh_fact(second, path, "day").count() == 0 and stored_files(path) == after
