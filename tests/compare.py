"""Row-multiset comparison of Spark results with oracle SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

FEED_NAMES = ["country_codes", "who_daily", "vaccination_daily", "policy_daily",
              "population_wide", "gdp_growth_wide", "location_population"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each feed registered as a view under its name."""
    con = duckdb.connect()
    for name in FEED_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def duck_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(source_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, expected_cols, expected_rows, max_report: int = 5):
    """Spark rows equal the expected rows as multisets (floats to 9 significant digits)."""
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in expected_cols], (
        spark_df.columns, expected_cols)
    got = multiset(tuple(r) for r in spark_df.collect())
    want = multiset(expected_rows)
    if got != want:
        extra = list((got - want).items())[:max_report]
        missing = list((want - got).items())[:max_report]
        raise AssertionError(
            f"rows differ: {sum(got.values())} vs {sum(want.values())} rows\n"
            f"only in Spark: {extra}\nonly in the oracle: {missing}")
