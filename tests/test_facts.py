import pytest
from pyspark.sql import functions as F

from panelkit import oracle
from panelkit.plans import facts
from panelkit.plans.dimensions import build_population_dim
from panelkit.sources.feeds import feeds
from tests.compare import assert_same_rows, data_dir, duck, duck_rows

# Series holding unequal rows on one day have no defined window order, so the
# comparisons on the odd tables leave those series out on both sides.
CONFLICTING_CASE_CODES = """
SELECT Country_code FROM (SELECT DISTINCT * FROM who_daily)
WHERE Country_code IS NOT NULL GROUP BY Country_code, Date_reported HAVING count(*) > 1
"""
CONFLICTING_VACCINATION_KEYS = """
SELECT location_key FROM (SELECT DISTINCT * FROM vaccination_daily)
WHERE location_key IS NOT NULL GROUP BY location_key, date HAVING count(*) > 1
"""


def _keep(column, bad):
    if not bad:
        return "TRUE"
    return f"{column} IS NULL OR {column} NOT IN (" + ", ".join(f"'{c}'" for c in bad) + ")"


def _codes(src, sql):
    return sorted({r[0] for r in duck(src).execute(sql).fetchall()})


@pytest.mark.parametrize("name,build", [
    ("cases_fact", facts.cases_fact),
    ("policy_fact", facts.policy_fact),
])
def test_fact_matches_oracle(spark, name, build):
    src = data_dir("sf0.01")
    cols, rows = duck_rows(src, oracle.load(name))
    assert_same_rows(build(spark, src), cols, rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cases_fact_without_conflicting_series(spark, scale):
    src = data_dir(scale)
    bad = _codes(src, CONFLICTING_CASE_CODES)
    f = feeds(spark, src)
    who = f.who_daily.where(~F.col("Country_code").isin(bad) | F.col("Country_code").isNull())
    got = facts.build_cases_fact(who, f.country_codes, build_population_dim(f.population_wide))
    con = duck(src)
    con.execute("CREATE TABLE who_kept AS SELECT * FROM who_daily WHERE " + _keep("Country_code", bad))
    sql = oracle.load("cases_fact").replace("FROM who_daily", "FROM who_kept")
    cur = con.execute(sql)
    assert_same_rows(got, [d[0] for d in cur.description], cur.fetchall())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vaccination_fact_without_conflicting_series(spark, scale):
    src = data_dir(scale)
    bad = _codes(src, CONFLICTING_VACCINATION_KEYS)
    f = feeds(spark, src)
    vac = f.vaccination_daily.where(~F.col("location_key").isin(bad) | F.col("location_key").isNull())
    got = facts.build_vaccination_fact(vac, f.country_codes, build_population_dim(f.population_wide))
    con = duck(src)
    con.execute("CREATE TABLE vac_kept AS SELECT * FROM vaccination_daily WHERE " + _keep("location_key", bad))
    sql = oracle.load("vaccination_fact").replace("FROM vaccination_daily", "FROM vac_kept")
    cur = con.execute(sql)
    assert_same_rows(got, [d[0] for d in cur.description], cur.fetchall())


def test_policy_fact_rejects_impossible_day(spark):
    from pyspark.sql.types import StructType
    from panelkit.schemas import POLICY_DAILY
    row = {f.name: None for f in POLICY_DAILY.fields}
    row.update(CountryName="X", CountryCode="XXX", Jurisdiction="NAT_TOTAL", Date=20210230)
    df = spark.createDataFrame([tuple(row[f.name] for f in POLICY_DAILY.fields)], StructType(POLICY_DAILY.fields))
    with pytest.raises(Exception):
        facts.build_policy_fact(df).collect()
