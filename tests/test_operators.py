"""Operators on small frames built here: golden vectors, round trips and brute-force comparisons."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from panelkit.functions import bins
from panelkit.functions.dates import calendar_parts, parse_date, parse_yyyymmdd
from panelkit.functions.numeric import per_capita, round3
from panelkit.operators.clean import keep_national_level, null_negatives
from panelkit.operators.densify import densify_panel
from panelkit.operators.doubling import doubling_days
from panelkit.operators.frames import pad_frames
from panelkit.operators.periods import consecutive_runs
from panelkit.operators.profile import profile_values
from panelkit.operators.ranking import top_k_per_group
from panelkit.operators.windows import interpolate_linear, pct_growth, rolling_sum
from panelkit.sources import feeds, sinks

D0 = dt.date(2021, 3, 1)


def series(spark, values, entity="A"):
    return spark.createDataFrame([(entity, D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)],
                                 "e string, d date, x long")


def weekly(spark, values):
    df = null_negatives(series(spark, values), ["x"])
    df = rolling_sum(df, "e", "d", {"w": "x"}, 7)
    df = pct_growth(df, "e", "d", {"g": "w"}, 7)
    rows = df.orderBy("d").collect()
    return [r.w for r in rows], [r.g for r in rows]


N = None


@pytest.mark.parametrize("values,sums,growth", [
    (list(range(1, 16)), [N] * 5 + [21, 28, 35, 42, 49, 56, 63, 70, 77, 84], [N] * 12 + [233.3, 175.0, 140.0]),
    ([10] * 7 + [-5, 10, -5] + [10] * 7, [N] * 5 + [60, 70, 60, 60] + [N] * 5 + [60, 60, 70],
     [N] * 14 + [0.0, 0.0, N]),
    ([0] * 8 + [7] * 7, [N] * 5 + [0, 0, 0, 7, 14, 21, 28, 35, 42, 49], [N] * 15),
    ([7] * 7 + [0] * 8, [N] * 5 + [42, 49, 42, 35, 28, 21, 14, 7, 0, 0], [N] * 12 + [-83.3, -100.0, -100.0]),
])
def test_weekly_sum_and_growth_golden(spark, values, sums, growth):
    got_sums, got_growth = weekly(spark, values)
    assert got_sums == sums
    assert got_growth == growth


def test_null_entity_gets_no_window_values(spark):
    df = series(spark, [1] * 10, entity=None)
    out = rolling_sum(df, "e", "d", {"w": "x"}, 7).collect()
    assert all(r.w is None for r in out)


def test_interpolation_golden(spark):
    df = series(spark, [N, 10, N, N, 40, N, 45, N, N])
    out = [r.f for r in interpolate_linear(df, "e", "d", "x", "f").orderBy("d").collect()]
    assert out == [N, 10.0, 20.0, 30.0, 40.0, 42.5, 45.0, 45.0, 45.0]


def test_round_half_even_matches_scaled_rint(spark):
    df = spark.createDataFrame([(0.5015,), (0.5035,), (-0.0004,)], "v double")
    assert [r.r for r in df.select(round3("v").alias("r")).collect()] == [0.501, 0.503, 0.0]


def test_calendar_parts_both_semester_modes(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),), (dt.date(2019, 12, 30),)], "d date")
    fixed = df.select(*[v.alias(k) for k, v in calendar_parts("d").items()]).collect()
    inverted = df.select(calendar_parts("d", inverted_semester=True)["Semester"].alias("s")).collect()
    assert [tuple(r) for r in fixed] == [(53, 1, 1, 1, 2021), (1, 12, 4, 2, 2019)]
    assert [r.s for r in inverted] == [2, 1]


def test_per_capita_and_zero_population(spark):
    df = spark.createDataFrame([(5, 2_000_000.0), (5, 0.0), (5, None)], "m long, p double")
    assert [r.r for r in df.select(per_capita("m", "p", 1e6).alias("r")).collect()] == [2.5, None, None]


@pytest.mark.parametrize("spec,values,labels", [
    (bins.NEW_CASES_PER_MILLION, [None, 0.0, 10.0, 5000.0, -1.0], ["missing data", "0-10", "10-50", "5000+", "<0"]),
    (bins.NEW_DEATHS_PER_MILLION, [0.5], ["0.5-1"]),
    (bins.WEEKLY_GROWTH_CASES, [-100.0, 50.0, 49.9], ["-100%--50%", "50%-100%", "20%-50%"]),
    (bins.WEEKLY_GROWTH_DEATHS, [-75.0], ["<-50%"]),
    (bins.BinSpec(bins.WEEKLY_GROWTH_DEATHS.edges, percent=True, underflow="top"), [-75.0], ["100%+"]),
])
def test_bin_labels_golden(spark, spec, values, labels):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r.c for r in df.select(spec.label(F.col("v")).alias("c")).collect()] == labels


def test_bin_legend_positions(spark):
    spec = bins.CUMULATIVE_DOSES_PER_HUNDRED
    df = spark.createDataFrame([("0-50",), ("300+",), ("nope",)], "c string")
    got = [r.p for r in df.select(spec.legend("c")["legend_position"].alias("p")).collect()]
    assert got == [spec.labels().index("0-50") + 1, spec.labels().index("300+") + 1, None]


def test_densify_golden(spark):
    rows = [("A", dt.date(2020, 12, 1), 1), ("A", dt.date(2020, 12, 4), 2), ("B", dt.date(2020, 12, 1), 3)]
    df = spark.createDataFrame(rows, "k string, date date, v long")
    out = densify_panel(df, "k", "date", "2020-12-02").collect()
    assert len(out) == 6
    assert [(r.k, r.date) for r in out if r.v is not None] == [("A", dt.date(2020, 12, 4))]


def test_densify_keeps_repeats_and_handles_reversed_bounds(spark):
    rows = [("A", dt.date(2020, 12, 3), 1), ("A", dt.date(2020, 12, 3), 1)]
    df = spark.createDataFrame(rows, "k string, date date, v long")
    assert densify_panel(df, "k", "date", "2020-12-02").count() == 3
    assert densify_panel(df, "k", "date", "2020-12-05").count() == 0


def test_pad_frames_golden(spark):
    df = spark.createDataFrame([("d1", "a", 1.0), ("d1", "b", 2.0), ("d2", "a", 3.0)], "day string, cat string, v double")
    assert pad_frames(df, "day", "cat").count() == 3 + 2 * 2


def test_keep_national_level_from_csv_keeps_na(spark, scratch_dir):
    # Keys written as CSV text, one of them the real code NA and one empty.
    path = f"{scratch_dir}/keys.csv"
    with open(path, "w") as fh:
        fh.write("location_key,v\nFR,1\nUS_CA,2\nNA,3\n,4\n")
    df = feeds.read_csv(spark, path, spark.createDataFrame([], "location_key string, v long").schema)
    assert sorted(r.location_key for r in keep_national_level(df, "location_key").collect()) == ["FR", "NA"]
    with_tokens = feeds.read_csv(spark, path, df.schema, null_tokens=("NA",))
    assert sorted(r.location_key for r in keep_national_level(with_tokens, "location_key").collect()) == ["FR"]


def test_csv_round_trip_is_lossless(spark, scratch_dir):
    from panelkit.schemas import WHO_DAILY
    from tests.compare import data_dir, multiset
    who = feeds.feeds(spark, data_dir("odd")).who_daily
    sinks.write_csv(who, f"{scratch_dir}/who")
    back = feeds.read_csv(spark, f"{scratch_dir}/who", WHO_DAILY)
    assert multiset(map(tuple, back.collect())) == multiset(map(tuple, who.collect()))


def test_csv_columns_are_matched_by_header_name(spark, scratch_dir):
    path = f"{scratch_dir}/swapped.csv"
    with open(path, "w") as fh:
        fh.write("b,other,a\n2,x,1\n")
    schema = spark.createDataFrame([], "a long, b long").schema
    assert [tuple(r) for r in feeds.read_csv(spark, path, schema).collect()] == [(1, 2)]
    with pytest.raises(ValueError, match="no column c"):
        feeds.read_csv(spark, path, spark.createDataFrame([], "a long, c long").schema)
    with pytest.raises(Exception):
        feeds.read_csv(spark, path, spark.createDataFrame([], "other long").schema).collect()


def test_csv_keeps_awkward_text_and_full_precision(spark, scratch_dir):
    from panelkit.plans.landed_files import land_csv
    texts = ["NA", "007", " outer spaces ", 'say "hi"', '"', '""', "a,b", "two\nlines", "dos\r\nlines", "old\rmac", "back\\slash",
             'end\\"', "é ü 日本", "#", "null", "'", "\t", None]
    rows = [(t, 0.1 + i / 3, i, dt.date(2020, 1, 1 + i)) for i, t in enumerate(texts)] + [(None, None, None, None)] * 2
    df = spark.createDataFrame(rows, "t string, x double, n long, d date")
    back = land_csv(df.union(df.limit(1).withColumn("t", F.lit(""))), f"{scratch_dir}/awkward")
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows + [(None, *rows[0][1:])], key=str)


def test_profile_of_an_empty_table_and_of_nulls(spark):
    df = spark.createDataFrame([(None, None, 2), (None, "é", 3), (None, "é", None)], "d date, t string, n long")
    found = [tuple(r)[1:] for r in profile_values(df).orderBy("position").collect()]
    assert found == [("d", "date", 3, 0, 0, None), ("t", "string", 3, 2, 1, 2.0), ("n", "long", 3, 2, 2, 5.0)]
    assert [r["rows"] for r in profile_values(df.where("false")).collect()] == [0, 0, 0]


def test_json_array_snapshot_and_query(spark, scratch_dir):
    path = f"{scratch_dir}/countries.json"
    with open(path, "w") as fh:
        fh.write('[{"name": "Made-up Land", "alpha-2": "ML"}, {"name": "Other", "alpha-2": null}]')
    schema = spark.createDataFrame([], "name string, `alpha-2` string").schema
    df = feeds.read_json_array(spark, path, schema)
    sinks.write_snapshot(df.withColumn("_id", F.lit(1)), f"{scratch_dir}/snap")
    back = sinks.read_snapshot(spark, f"{scratch_dir}/snap")
    assert back.columns == ["name", "alpha-2"]
    out = sinks.query_tables(spark, "SELECT count(*) AS n FROM {c} WHERE `alpha-2` IS NOT NULL", {"c": back})
    assert out.first().n == 1


@pytest.mark.parametrize("text", ["2021-02-29", "2021-3-01", "20210301", "2021-03-01 ", "01/03/2021", "", "NaT"])
def test_text_that_is_no_iso_day_fails(spark, text):
    good = spark.createDataFrame([("2020-02-29",), (None,)], "d string").select(parse_date("d").alias("d"))
    assert [r.d for r in good.collect()] == [dt.date(2020, 2, 29), None]
    with pytest.raises(Exception, match="not a yyyy-MM-dd day"):
        spark.createDataFrame([(text,)], "d string").select(parse_date("d")).collect()


def test_policy_day_parsing(spark):
    df = spark.createDataFrame([(20210315,), (None,)], "d int")
    assert [r.x for r in df.select(parse_yyyymmdd("d").alias("x")).collect()] == [dt.date(2021, 3, 15), None]
    bad = spark.createDataFrame([(20211301,)], "d int")
    with pytest.raises(Exception):
        bad.select(parse_yyyymmdd("d")).collect()


def test_top_k_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("HOT" if i % 3 else f"G{i % 7}", f"k{i}", rng.randint(0, 40)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k string, v long")
    got = {(r.g, r.k, r.rank) for r in top_k_per_group(df, "g", "k", "v", 10, salt_buckets=8).collect()}
    want = set()
    for g in {r[0] for r in rows}:
        vals = [r for r in rows if r[0] == g]
        for _, k, v in vals:
            rank = 1 + sum(1 for _, _, w in vals if w > v)
            if rank <= 10:
                want.add((g, k, rank))
    assert got == want


def test_doubling_days_matches_brute_force():
    rng = random.Random(5)
    for _ in range(50):
        n = rng.randint(1, 60)
        days = sorted(rng.sample(range(200), n))
        vals = [rng.randint(-5, 100) for _ in range(n)]
        import numpy as np
        got = doubling_days(np.array(days), np.array(vals, dtype=float))
        want = []
        for i in range(n):
            earlier = [days[j] for j in range(i) if 2 * vals[j] <= vals[i]]
            want.append(days[i] - max(earlier) if earlier else None)
        assert got == want


def test_consecutive_runs(spark):
    days = [dt.date(2021, 1, d) for d in (1, 2, 3, 5, 6, 9)]
    df = spark.createDataFrame([("J", d) for d in days], "j string, day date")
    got = sorted((r.start_date.day, r.end_date.day, r.days) for r in consecutive_runs(df, ["j"], "day").collect())
    assert got == [(1, 3, 3), (5, 6, 2), (9, 9, 1)]


def test_cases_fact_plan_has_one_series_shuffle_and_no_python(spark, capsys):
    from panelkit.plans.facts import cases_fact_frame
    from tests.compare import data_dir
    cases_fact_frame(spark, data_dir("sf0.01")).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(Country_code") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_null_codes_match_only_on_request(spark):
    from panelkit.operators.lookups import code_lookup, convert_codes

    countries = spark.createDataFrame([("AA", "AAA", "Aland"), (None, "ZZZ", "Unnamed")],
                                      "alpha_2 string, alpha_3 string, name string")
    rows = spark.createDataFrame([("AA", 1), (None, 2)], "code string, v int")
    plain = {r.v: r.Country_code for r in convert_codes(rows, "code", code_lookup(countries)).collect()}
    safe = {r.v: r.Country_code for r in convert_codes(rows, "code", code_lookup(countries, keep_null=True),
                                                       null_safe=True).collect()}
    assert plain == {1: "AAA", 2: None}
    assert safe == {1: "AAA", 2: "ZZZ"}


def test_regional_coverage_carries_silent_countries_and_skips_unknown_populations(spark):
    from panelkit.plans.star import build_vaccination_coverage_by_region

    fact = spark.createDataFrame([("AAA", "2021-01-04", 10), ("BBB", "2021-01-04", 40), ("AAA", "2021-01-18", 30),
                                  ("CCC", "2021-01-18", 1000)], "Country_code string, d string, cumulative_persons_vaccinated long")
    fact = fact.withColumn("date", fact.d.cast("date"))
    location = spark.createDataFrame([("AAA", "East"), ("BBB", "East"), ("CCC", "East")], "alpha_3 string, region string")
    population = spark.createDataFrame([("AAA", 2021, 100.0), ("BBB", 2021, 100.0)],
                                       "Country string, Year int, population double")
    got = {str(r.week_start): (r.countries, r.persons_per_hundred)
           for r in build_vaccination_coverage_by_region(fact, location, population).collect()}
    assert got == {"2021-01-04": (2, 25.0), "2021-01-11": (2, 25.0), "2021-01-18": (2, 35.0)}
