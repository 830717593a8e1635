"""The star schema as typed warehouse tables whose declared keys hold.

The facts of :mod:`panelkit.plans.facts` keep every feed row. Here the feeds are
judged first: rows without a usable code, and unequal rows that claim the same
code and day, go to a quarantine table, and the facts are built from the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.functions.codes import is_national_key
from panelkit.operators.profile import profile_columns
from panelkit.operators.quality import key_faults
from panelkit.plans.dimensions import build_location_dim, build_population_dim, build_time_dim
from panelkit.plans.facts import build_cases_fact, build_policy_fact, build_vaccination_fact
from panelkit.session import job_output_dir, source_tag
from panelkit.sources.catalog import load_table
from panelkit.sources.feeds import Feeds, feeds
from panelkit.sources.sinks import to_documents


def judge_feeds(f: Feeds) -> dict[str, tuple[DataFrame, list[str]]]:
    """For each fact, its candidate feed rows with the ``reason`` to reject them, and the columns it uses."""
    vaccinations, key = f.vaccination_daily, F.col("location_key")
    used = {
        "cases_fact": [c for c in schemas.WHO_DAILY.names if c != "Country"],
        "vaccination_fact": schemas.VACCINATION_DAILY.names[:8],
        "policy_fact": ["CountryName", "CountryCode", "Jurisdiction", "Date", *schemas.POLICY_INDICES],
    }
    known = f.country_codes.select("alpha_2")
    return {
        "cases_fact": (key_faults(f.who_daily, "Country_code", "Date_reported", used["cases_fact"], known),
                       used["cases_fact"]),
        "vaccination_fact": (key_faults(vaccinations.where(key.isNull() | is_national_key(key)), "location_key", "date",
                                        used["vaccination_fact"], known), used["vaccination_fact"]),
        "policy_fact": (key_faults(f.policy_daily.where(F.col("Jurisdiction") == "NAT_TOTAL"), "CountryCode", "Date",
                                   used["policy_fact"]), used["policy_fact"]),
    }


def run_typed_load(spark: SparkSession, source_dir: str, output_dir: str, database: str) -> DataFrame:
    """Load ``database`` with the five star tables and the quarantined feed rows, stored under ``output_dir``.

    Every table is created from its declared schema and replaced as a whole, so
    a rerun leaves the same rows. Feed rows equal in all columns that a fact uses
    count once. Table ``quarantine`` holds each rejected feed row as JSON. Returns
    one row per star table and column with its type, the table's rows and the
    column's non-null values.
    """
    f = feeds(spark, source_dir)
    judged = judge_feeds(f)
    kept = {name: rows.where(F.col("reason").isNull()).select(*used).distinct() for name, (rows, used) in judged.items()}
    population = build_population_dim(f.population_wide)
    tables = {
        "cases_fact": build_cases_fact(kept["cases_fact"].withColumn("Country", F.lit(None).cast("string")),
                                       f.country_codes, population),
        "vaccination_fact": build_vaccination_fact(kept["vaccination_fact"], f.country_codes, population),
        "policy_fact": build_policy_fact(kept["policy_fact"]),
        "location_dim": build_location_dim(f.country_codes),
        "time_dim": build_time_dim(spark),
    }
    root = output_dir.rstrip("/")
    rejected = [to_documents(rows.where(F.col("reason").isNotNull()), "report", keep=("reason",))
                .withColumn("table_name", F.lit(name)) for name, (rows, _) in judged.items()]
    load_table(reduce(DataFrame.unionAll, rejected), database, "quarantine", schemas.QUARANTINE, f"{root}/quarantine")
    profiles = []
    for name, frame in tables.items():
        stored = load_table(frame, database, name, schemas.STAR_TABLES[name], f"{root}/{name}")
        profiles.append(profile_columns(stored).select(F.lit(name).alias("table_name"), "position", "column_name",
                                                       "column_type", "rows", "filled"))
    return reduce(DataFrame.unionAll, profiles)


def load_typed_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star tables of this input into a database of its own and describe their columns.

    The database is named ``panelkit_`` and the input folder's tag, with underscores.
    """
    database = "panelkit_" + "".join(c if c.isalnum() else "_" for c in source_tag(source_dir))
    return run_typed_load(spark, source_dir, job_output_dir(spark, source_dir, "load_typed_warehouse"), database)
