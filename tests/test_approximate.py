"""Approximate summaries stay within their error bounds of exact brute-force answers."""

import math

import pytest

from panelkit.plans import approximate
from tests.compare import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_locations_within_bound(spark, scale):
    src = data_dir(scale)
    got = {(r.country, r.date): r.locations for r in approximate.approx_distinct_locations_per_country(spark, src).collect()}
    exact = {(c, d): n for c, d, n in duck(src).execute(
        "SELECT split_part(location_key, '_', 1), date, count(DISTINCT location_key) FROM vaccination_daily "
        "WHERE location_key IS NOT NULL GROUP BY 1, 2").fetchall()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n + 1 for k, n in exact.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dose_quantiles_within_rank_bound(spark, scale):
    src = data_dir(scale)
    values = {}
    for d, v in duck(src).execute(
            "SELECT date, new_vaccine_doses_administered FROM vaccination_daily "
            "WHERE strpos(location_key, '_') > 0 AND new_vaccine_doses_administered IS NOT NULL").fetchall():
        values.setdefault(d, []).append(v)
    got = approximate.approx_daily_dose_quantiles(spark, src).collect()
    assert {r.date for r in got} == set(values)
    for r in got:
        xs = sorted(values[r.date])
        n = len(xs)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            assert v in xs
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert min(abs(k - exact_rank) for k in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_locations_shares(spark, scale):
    src = data_dir(scale)
    exact = dict(duck(src).execute(
        "WITH s AS (SELECT location_key, coalesce(sum(CASE WHEN new_vaccine_doses_administered > 0 "
        "THEN new_vaccine_doses_administered END), 0) AS x FROM vaccination_daily "
        "WHERE location_key IS NOT NULL GROUP BY 1) SELECT location_key, x / (SELECT sum(x) FROM s) FROM s").fetchall())
    got = {r.location_key: r.share for r in approximate.approx_heavy_locations(spark, src).collect()}
    assert {k for k, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[k] >= 0.005 and abs(s - exact[k]) <= 0.001 for k, s in got.items())


def test_distinct_counts_hold_in_large_groups(spark):
    groups, size = 200, 13_000
    feed = spark.range(groups * size).selectExpr(
        f"concat('C', cast(id div {size} as string), '_R', cast(id as string)) as location_key", "date'2021-01-01' as date")
    got = approximate.build_approx_distinct_locations(feed).collect()
    assert len(got) == groups
    assert all(abs(r.locations - size) <= 0.05 * size + 1 for r in got)
