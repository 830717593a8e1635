import json

from pyspark.sql import functions as F

from panelkit.plans import extracts
from panelkit.sources.feeds import feeds
from tests.compare import data_dir, multiset


def test_documents_round_trip_to_rows(spark):
    src = data_dir("odd")
    docs = extracts.rows_to_documents(spark, src).collect()
    rows = feeds(spark, src).who_daily.collect()
    keys = ["Date_reported", "Country_code", "Country", "WHO_region", "New_cases", "Cumulative_cases",
            "New_deaths", "Cumulative_deaths"]
    parsed = [json.loads(d.doc) for d in docs]
    assert all(sorted(p) == sorted(keys) for p in parsed)
    want = multiset(tuple(str(r[k]) if k == "Date_reported" else r[k] for k in keys) for r in rows)
    got = multiset(tuple(p[k] for k in keys) for p in parsed)
    assert got == want


def test_sort_panel_positions_follow_code_then_day(spark):
    src = data_dir("odd")
    out = extracts.sort_panel(spark, src).orderBy("position").collect()
    assert [r.position for r in out] == list(range(1, len(out) + 1))
    keys = [((r.Country_code is None), r.Country_code or "", r.Date_reported) for r in out]
    assert keys == sorted(keys)


def test_entity_options_sorted_by_code_point(spark):
    src = data_dir("odd")
    out = extracts.entity_options(spark, src).orderBy("position").collect()
    names = [r.Country_name for r in out]
    assert names == sorted(set(names))
    assert [r.position for r in out] == list(range(1, len(names) + 1))


def test_cases_extract_csv_keeps_values(spark):
    src = data_dir("sf0.01")
    from_csv = extracts.cases_extract(spark, src)
    lazy = extracts.cases_extract_frame(spark, src)
    assert multiset(map(tuple, from_csv.collect())) == multiset(map(tuple, lazy.collect()))
    assert from_csv.where(F.col("Country_code").isNull()).count() > 0
