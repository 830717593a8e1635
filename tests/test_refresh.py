"""The refresh replaces every output: reruns, also after a stop midway, leave the same tables."""

import os

from pyspark.sql import functions as F

from panelkit.plans import quality, refresh
from panelkit.plans.common import Warehouse
from panelkit.sources.feeds import feeds
from tests.compare import data_dir, multiset

OUTPUT_TABLES = ["cases_fact", "vaccination_fact", "policy_fact", "location_dim", "time_dim", "population_dim"]


def snapshot(spark, root):
    star = Warehouse(os.path.join(root, "star"))
    return {t: multiset(map(tuple, star.read(spark, t).collect())) for t in OUTPUT_TABLES}


def test_full_refresh_is_idempotent_and_recovers_from_a_partial_run(spark, scratch_dir):
    src = data_dir("odd")
    out = os.path.join(scratch_dir, "refresh")
    # A run that stopped after landing the raw snapshots and one star table.
    raw = Warehouse(os.path.join(out, "raw"))
    refresh.land_raw(spark, feeds(spark, src), raw)
    Warehouse(os.path.join(out, "star")).replace(feeds(spark, src).country_codes.limit(3), "location_dim")
    first = {r.table_name: r.rows for r in refresh.run_full_refresh(spark, src, out).collect()}
    tables = snapshot(spark, out)
    second = {r.table_name: r.rows for r in refresh.run_full_refresh(spark, src, out).collect()}
    assert first == second
    assert snapshot(spark, out) == tables
    assert first["location_dim"] == 240
    assert first["time_dim"] == 1826
    assert first["cases_fact"] == first["cases_extract"] == feeds(spark, src).who_daily.count()


def test_validation_splits_every_row(spark):
    src = data_dir("odd")
    f = feeds(spark, src)
    flagged = quality.build_case_report_flags(f.who_daily, f.country_codes)
    clean = flagged.where(F.size("reasons") == 0).count()
    assert clean + flagged.where(F.size("reasons") > 0).count() == f.who_daily.count()
    reasons = {r.r for r in flagged.select(F.explode("reasons").alias("r")).distinct().collect()}
    assert reasons <= {"null_code", "unknown_code", "repeated_key", "cumulative_fall"}
    assert {"null_code", "unknown_code", "repeated_key"} <= reasons


def test_star_tables_in_the_catalog(spark, scratch_dir):
    from panelkit.sources.catalog import create_typed_tables
    src = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "refresh")
    refresh.run_full_refresh(spark, src, out).collect()
    names = create_typed_tables(spark, "panel_test", os.path.join(out, "star"))
    assert len(names) == 5
    got = spark.sql("SELECT count(*) AS n FROM panel_test.cases_fact WHERE Weekly_cases IS NOT NULL").first().n
    star = Warehouse(os.path.join(out, "star"))
    assert got == star.read(spark, "cases_fact").where(F.col("Weekly_cases").isNotNull()).count()
    types = {f.name: f.dataType.simpleString() for f in spark.table("panel_test.time_dim").schema.fields}
    assert types["Date"] == "date" and types["Week"] == "int"
    create_typed_tables(spark, "panel_test", os.path.join(out, "star"))
    assert spark.table("panel_test.location_dim").count() == 240
