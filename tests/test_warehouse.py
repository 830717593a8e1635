"""Typed star tables hold what the facts' SQL returns on the feeds without the rows that break a key."""

import os

import pytest

from panelkit import oracle, schemas
from panelkit.plans.warehouse import run_typed_load
from tests.compare import FEED_NAMES, assert_same_rows, data_dir, duck, duck_rows

# Candidate rows of each fact, reduced to the columns it uses.
CANDIDATES = {
    "who_daily": ("SELECT DISTINCT * EXCLUDE (Country) FROM who_daily", "Country_code", "Date_reported", True),
    "vaccination_daily": (f"SELECT DISTINCT {', '.join(schemas.VACCINATION_DAILY.names[:8])} FROM vaccination_daily "
                          "WHERE location_key IS NULL OR location_key NOT LIKE '%\\_%' ESCAPE '\\'", "location_key",
                          "date", True),
    "policy_daily": (f"SELECT DISTINCT CountryName, CountryCode, Jurisdiction, Date, {', '.join(schemas.POLICY_INDICES)} "
                     "FROM policy_daily WHERE Jurisdiction = 'NAT_TOTAL'", "CountryCode", "Date", False),
}


def usable_feeds(source_dir, folder):
    """Write the feeds without rows that break a key, for the facts' SQL to read."""
    con = duck(source_dir)
    os.makedirs(folder)
    for name in FEED_NAMES:
        sql = f"SELECT * FROM {name}"
        if name in CANDIDATES:
            rows, code, day, listed = CANDIDATES[name]
            known = f"{code} IN (SELECT alpha_2 FROM country_codes)" if listed else f"{code} IS NOT NULL"
            sql = f"SELECT * FROM ({rows}) WHERE {known} QUALIFY count(*) OVER (PARTITION BY {code}, {day}) = 1"
            sql = sql.replace("SELECT *", "SELECT *, NULL::VARCHAR AS Country", 1) if name == "who_daily" else sql
        con.execute(f"COPY ({sql}) TO '{folder}/{name}.parquet' (FORMAT parquet)")
    return folder


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("typed")
    report = run_typed_load(spark, data_dir("odd"), str(root / "tables"), "typed_test")
    return root, report


def test_facts_hold_the_usable_rows(spark, loaded):
    usable = usable_feeds(data_dir("odd"), str(loaded[0] / "usable"))
    for name in ("cases_fact", "vaccination_fact", "policy_fact", "location_dim"):
        table = spark.table(f"typed_test.{name}")
        assert_same_rows(table, *duck_rows(usable, oracle.load(name)))
        assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in schemas.STAR_TABLES[name]]


def test_declared_keys_hold(spark, loaded):
    for name, key in schemas.PRIMARY_KEYS.items():
        table = spark.table(f"typed_test.{name}")
        assert table.count() == table.select(*key).dropna().distinct().count() > 0


def test_every_candidate_is_used_or_set_aside(spark, loaded):
    con = duck(data_dir("odd"))
    aside = {(r.table_name, r.reason): r["n"] for r in spark.sql(
        "SELECT table_name, reason, count(*) AS n FROM typed_test.quarantine GROUP BY ALL").collect()}
    assert aside["cases_fact", "missing code"] == con.execute(
        "SELECT count(*) FROM who_daily WHERE Country_code IS NULL").fetchone()[0] > 0
    assert aside["cases_fact", "unknown code"] > 0 and aside["vaccination_fact", "conflicting rows"] > 0
    found = con.execute("SELECT count(*) FROM who_daily w WHERE Country_code IN (SELECT alpha_2 FROM country_codes) AND 1 < "
                        "(SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (Country) FROM who_daily) o "
                        "WHERE o.Country_code = w.Country_code AND o.Date_reported = w.Date_reported)").fetchone()[0]
    assert aside.get(("cases_fact", "conflicting rows"), 0) == found


def test_report_and_rerun(spark, loaded):
    root, report = loaded
    found = {(r.table_name, r.column_name): r for r in report.collect()}
    assert len(found) == sum(len(s) for s in schemas.STAR_TABLES.values())
    time = found["time_dim", "Week"]
    assert (time.position, time.column_type, time["rows"], time.filled) == (2, "int", 1826, 1826)
    weekly = found["cases_fact", "Weekly_cases"]
    assert weekly.column_type == "long" and 0 < weekly.filled < weekly["rows"]
    again = run_typed_load(spark, data_dir("odd"), str(root / "tables"), "typed_test")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, found.values()))
