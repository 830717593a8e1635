"""The daily refresh: land raw snapshots, rebuild the star schema, export extracts.

Every output is replaced as a whole, so rerunning the refresh, also after a
run that stopped midway, leaves the same tables and never appends. The raw
snapshots cut the lineage between landing and wrangling: facts are built
from the stored snapshots, dimensions and population staging before facts,
and both extracts from the stored facts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.clean import keep_national_level, select_leading
from panelkit.plans.common import Warehouse, job_warehouse
from panelkit.plans.dimensions import (build_location_dim, build_population_dim, build_time_dim)
from panelkit.plans.extracts import (CASES_EXTRACT_SCHEMA, VACCINATION_EXTRACT_SCHEMA, build_cases_extract,
                                     build_vaccination_extract, export_extract)
from panelkit.plans.facts import build_cases_fact, build_policy_fact, build_vaccination_fact
from panelkit.schemas import POLICY_INDICES
from panelkit.sources.feeds import Feeds, feeds
from panelkit.sources.sinks import read_snapshot, write_snapshot

RAW_DATASETS = ["location", "population", "gdp_growth", "cases_deaths", "vaccinations", "government_measures"]


def raw_views(f: Feeds) -> dict[str, DataFrame]:
    """What each raw snapshot holds, read from the feeds with declared schemas.

    Vaccinations keep their first nine columns and national rows with a
    key; policy keeps the eight columns the star schema uses.
    """
    return {
        "location": f.country_codes,
        "population": f.population_wide,
        "gdp_growth": f.gdp_growth_wide,
        "cases_deaths": f.who_daily,
        "vaccinations": keep_national_level(select_leading(f.vaccination_daily, 9), "location_key"),
        "government_measures": f.policy_daily.select("CountryName", "CountryCode", "Jurisdiction", "Date",
                                                     *POLICY_INDICES),
    }


def row_counts(spark: SparkSession, tables: dict[str, DataFrame], name_col: str, count_col: str = "rows") -> DataFrame:
    """One row per table with its row count, as one lazy union of aggregates."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias(count_col)).select(F.lit(name).alias(name_col), count_col)
             for name, df in tables.items()]
    return reduce(DataFrame.unionAll, parts)


def land_raw(spark: SparkSession, f: Feeds, raw: Warehouse) -> dict[str, DataFrame]:
    """Replace each raw snapshot completely; return scans of the stored snapshots."""
    stored = {}
    for name, df in raw_views(f).items():
        write_snapshot(df, raw.path(name))
        stored[name] = read_snapshot(spark, raw.path(name))
    return stored


def land_raw_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the six feeds as raw snapshots and report rows landed per dataset."""
    raw = Warehouse(job_warehouse(spark, source_dir, "land_raw_feeds").path("raw"))
    stored = land_raw(spark, feeds(spark, source_dir), raw)
    return row_counts(spark, stored, "dataset")


def run_full_refresh(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Whole refresh from the feeds in ``source_dir`` into ``output_dir``.

    Returns one row per output table with the rows it holds.
    """
    raw = Warehouse(f"{output_dir.rstrip('/')}/raw")
    star = Warehouse(f"{output_dir.rstrip('/')}/star")
    snap = land_raw(spark, feeds(spark, source_dir), raw)

    location = star.replace(build_location_dim(snap["location"]), "location_dim")
    population = star.replace(build_population_dim(snap["population"]), "population_dim")
    time_dim = star.replace(build_time_dim(spark), "time_dim")

    cases = star.replace(build_cases_fact(snap["cases_deaths"], snap["location"], population), "cases_fact")
    vaccinations = star.replace(
        build_vaccination_fact(snap["vaccinations"], snap["location"], population), "vaccination_fact")
    policy = star.replace(build_policy_fact(snap["government_measures"]), "policy_fact")

    cases_csv = export_extract(spark, cases, build_cases_extract, CASES_EXTRACT_SCHEMA,
                               star.path("cases_extract_csv"))
    vaccination_csv = export_extract(spark, vaccinations, build_vaccination_extract, VACCINATION_EXTRACT_SCHEMA,
                                     star.path("vaccination_extract_csv"))
    outputs = {
        "cases_fact": cases, "vaccination_fact": vaccinations, "policy_fact": policy,
        "location_dim": location, "time_dim": time_dim, "population_dim": population,
        "cases_extract": cases_csv, "vaccination_extract": vaccination_csv,
    }
    return row_counts(spark, outputs, "table_name")


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole refresh into this input's warehouse folder and report rows per output."""
    return run_full_refresh(spark, source_dir, job_warehouse(spark, source_dir, "full_refresh").root)
