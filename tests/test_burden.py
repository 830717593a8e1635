"""As-of lookups, delays and repaired totals on small series made up for the tests."""

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from panelkit.operators.asof import latest_on_or_before
from panelkit.operators.waves import wave_ends, wave_peaks
from panelkit.plans.burden import build_death_delay, build_epidemic_waves
from panelkit.plans.totals import build_daily_doses, build_repaired_totals


def day(n):
    return dt.date(2021, 1, 1) + dt.timedelta(days=n)


def test_latest_value_on_or_before_each_day(spark):
    rows = spark.createDataFrame([("a", day(0)), ("a", day(3)), ("a", day(3)), ("a", day(9)), ("b", day(9)), (None, day(9))],
                                 "e string, d date")
    values = spark.createDataFrame([("a", day(3), 5), ("a", day(3), 7), ("a", day(5), None), ("a", day(4), 1),
                                    ("c", day(0), 9), (None, day(0), 9)], "e string, d date, v long")
    found = latest_on_or_before(rows, values, "e", "d", "v")
    assert sorted(((r.e or "", r.d, r.v) for r in found.collect()), key=str) == sorted(
        [("a", day(0), None), ("a", day(3), 7), ("a", day(3), 7), ("a", day(9), 1), ("b", day(9), None), ("", day(9), None)],
        key=str)


def deaths_after(delay, share):
    """Daily reports whose deaths repeat the cases ``delay`` days later, in a wave without period."""
    cases = [1000 + (n * n * 7919) % 1009 for n in range(260)]
    return [(day(n), cases[n], cases[n - delay] // share if n >= delay else 0) for n in range(260)]


def test_planted_delay_is_found(spark):
    rows = [(code, d, c, x) for code, delay in (("AA", 17), ("BB", 0), ("CC", 42)) for d, c, x in deaths_after(delay, 10)]
    rows += [("FLAT", day(n), 7, 1) for n in range(260)] + [("SHORT", *r) for r in deaths_after(5, 10)[:110]]
    rows += [(None, *r) for r in deaths_after(5, 10)] + rows[:50] + [("AA", day(20), -5, None)]
    frame = spark.createDataFrame(rows, "Country_code string, Date_reported date, New_cases long, New_deaths long")
    found = {r.Country_code: r for r in build_death_delay(frame).collect()}
    assert {c: r.delay_days for c, r in found.items() if c != "SHORT"} == {"AA": 17, "BB": 0, "CC": 42}
    assert found["AA"].correlation > 0.99 and abs(found["AA"].fatality - 0.1) < 0.001
    # 104 days have a whole week of cases, so delays above four days have too few pairs.
    assert found["SHORT"].delay_days <= 4


def test_a_missing_day_leaves_its_weeks_out(spark):
    rows = [("AA", *r) for i, r in enumerate(deaths_after(3, 10)) if i != 100]
    frame = spark.createDataFrame(rows, "Country_code string, Date_reported date, New_cases long, New_deaths long")
    found = build_death_delay(frame).first()
    # 254 weeks of cases lose seven; so do those of deaths, and the last three have none yet.
    assert (found.delay_days, found.pairs) == (3, 254 - 3 - 7 - 3)


def test_falling_totals_are_repaired_from_the_end(spark):
    rows = [("x", day(0), 10), ("x", day(1), 50), ("x", day(1), 40), ("x", day(2), None), ("x", day(4), 30), ("x", day(6), 60),
            ("y", day(0), -5), ("z", day(0), None), (None, day(0), 3)]
    feed = spark.createDataFrame(rows + rows, "location_key string, date date, total long")
    fixed = build_repaired_totals(feed, "total")
    assert [tuple(r) for r in fixed.orderBy("location_key", "date").collect()] == [
        ("x", day(0), 10, 10, None), ("x", day(1), 50, 30, 20), ("x", day(4), 30, 30, 0), ("x", day(6), 60, 60, 30),
        ("y", day(0), -5, -5, None)]
    daily = build_daily_doses(feed, "total")
    assert [(r.date, r.span_days, r.doses) for r in daily.orderBy("date").collect()] == [
        (day(1), 1, 20.0), *((day(n), 3, 0.0) for n in (2, 3, 4)), (day(5), 2, 15.0), (day(6), 2, 15.0)]
    assert daily.agg(F.sum("doses")).first()[0] == 50


def test_repair_shuffles_the_feed_once(spark):
    feed = spark.createDataFrame([("x", day(0), 10)], "location_key string, date date, total long")
    plan = build_repaired_totals(feed, "total")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_waves_match_their_definition():
    """Every peak by its definition, on short random series with unknown values and many ties."""
    rng = random.Random(4)
    for _ in range(400):
        values = np.array([rng.choice([math.nan, *range(12)]) for _ in range(rng.randint(1, 25))], dtype=float)
        expected = []
        for p, top in enumerate(values):
            higher = [q for q, v in enumerate(values) if v > top or (v == top and q < p)]
            if top >= 3 and all(any(values[i] <= top / 2 for i in range(min(p, q) + 1, max(p, q))) for q in higher):
                expected.append(p)
        assert wave_peaks(values, 3) == expected
        for (a, b), end in zip(zip(expected, expected[1:]), wave_ends(values, expected)):
            assert end == max((-values[i], i) for i in range(a + 1, b) if values[i] == values[i])[1]


def test_waves_of_a_country(spark):
    shape = [0] * 10 + [50] * 10 + [1] * 20 + [90] * 10 + [0] * 10
    rows = [("AA", day(i), c, c // 10) for i, c in enumerate(shape) if i != 30] + [("BB", day(i), 1, None) for i in range(60)]
    frame = spark.createDataFrame(rows + rows[:9], "Country_code string, Date_reported date, New_cases long, New_deaths long")
    first, second = build_epidemic_waves(frame).orderBy("wave").collect()
    # Weeks without day 30 sum to six, less than the others of the valley; the last of them ends the wave.
    assert (first.start_date, first.peak_date, first.end_date) == (day(0), day(16), day(36))
    assert (first.peak_weekly_cases, first.cases, first.deaths) == (350, 516, 50)
    assert (second.start_date, second.end_date) == (first.end_date + dt.timedelta(days=1), day(59))
    assert (second.wave, second.peak_date, second.cases + first.cases) == (2, day(46), sum(shape) - 1)
