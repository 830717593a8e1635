"""Fact tables of the star schema: cases, vaccinations and policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.dates import as_date, parse_yyyymmdd
from panelkit.operators.clean import keep_national_level, null_negatives, select_leading
from panelkit.operators.densify import densify_panel
from panelkit.operators.lookups import add_per_capita, attach_population, code_lookup, convert_codes
from panelkit.operators.windows import pct_growth, rolling_sum
from panelkit.plans.common import job_warehouse
from panelkit.plans.dimensions import POPULATION_CARRY_YEAR, build_population_dim
from panelkit.schemas import POLICY_INDICES, VACCINATION_MEASURES
from panelkit.sources.feeds import feeds

WEEK = 7

# First day of the densified vaccination panel.
VACCINATION_START = "2020-12-02"

CASES_FACT_COLUMNS = [
    "Date_reported", "WHO_region", "New_cases", "Cumulative_cases", "New_deaths", "Cumulative_deaths",
    "Weekly_cases", "Weekly_deaths", "Weekly_pct_growth_cases", "Weekly_pct_growth_deaths",
    "Country_code", "Country_name", "population",
    "New_cases_per_million", "New_deaths_per_million", "Cumulative_cases_per_million",
    "Cumulative_deaths_per_million", "Weekly_cases_per_million", "Weekly_deaths_per_million",
]

VACCINATION_FACT_COLUMNS = (
    ["date"]
    + [f"{kind}_{m}" for m in VACCINATION_MEASURES for kind in ("new", "cumulative")]
    + ["Country_name", "Country_code"]
    + [f"Weekly_{m}" for m in VACCINATION_MEASURES]
    + [f"Weekly_pct_growth_{m}" for m in VACCINATION_MEASURES]
    + ["population"]
    + [f"new_{m}_per_hundred" for m in VACCINATION_MEASURES]
    + [f"Weekly_{m}_per_hundred" for m in VACCINATION_MEASURES]
    + ["cumulative_vaccine_doses_administered_per_hundred"]
)

# Series order: by day, then by the row's values, so that unequal rows
# reported for one day always take the same places and reruns agree.
CASES_ORDER = ["Date_reported", "New_cases", "New_deaths", "Cumulative_cases", "Cumulative_deaths",
               "WHO_region", "Country"]
VACCINATION_ORDER = ["date"] + [f"{kind}_{m}" for m in VACCINATION_MEASURES for kind in ("new", "cumulative")]

POLICY_FACT_COLUMNS = ["CountryName", "CountryCode", "Jurisdiction", "Date", *POLICY_INDICES]


def build_cases_fact(who_daily: DataFrame, country_codes: DataFrame, population: DataFrame,
                     periods: int = WEEK, carry: tuple[str, ...] = ()) -> DataFrame:
    """Daily cases and deaths per country with weekly sums, growth, codes, population and rates.

    One row per feed row, repeats kept. A series is the rows of one non-null
    source (alpha-2) code ordered by day; windows run on that key before the
    lookup, so unmatched codes still get weekly values. ``population`` is the
    long population staging table (see :func:`build_population_dim`);
    ``carry`` names extra input columns to keep.
    """
    date_type = who_daily.schema["Date_reported"].dataType
    df = who_daily.withColumn("Date_reported", as_date("Date_reported", date_type))
    df = null_negatives(df, ["New_cases", "New_deaths"])
    df = rolling_sum(df, "Country_code", CASES_ORDER,
                     {"Weekly_cases": "New_cases", "Weekly_deaths": "New_deaths"}, periods)
    df = pct_growth(df, "Country_code", CASES_ORDER,
                    {"Weekly_pct_growth_cases": "Weekly_cases",
                     "Weekly_pct_growth_deaths": "Weekly_deaths"}, periods)
    df = convert_codes(df, "Country_code", code_lookup(country_codes), drop=("Country",))
    df = attach_population(df, "Country_code", "Date_reported", population, last_year=POPULATION_CARRY_YEAR)
    df = add_per_capita(df, {f"{c}_per_million": c for c in (
        "New_cases", "New_deaths", "Cumulative_cases", "Cumulative_deaths", "Weekly_cases", "Weekly_deaths")},
        denominator=1e6)
    return df.select(*CASES_FACT_COLUMNS, *carry)


def build_vaccination_fact(vaccination_daily: DataFrame, country_codes: DataFrame, population: DataFrame,
                           start: str = VACCINATION_START, periods: int = WEEK,
                           only_keys: DataFrame | None = None) -> DataFrame:
    """National daily vaccinations on a dense daily grid with weekly sums, growth and rates.

    Keeps the first eight feed columns and national keys, fills every key
    onto every day from ``start`` to the latest day, then nulls negative
    daily values, computes weekly sums and growth on the source key, looks
    up alpha-3 code and name, and adds per-hundred rates. ``only_keys``
    (one ``location_key`` column) restricts the output to those keys; the
    grid still ends on the latest day of all national rows.
    """
    df = select_leading(vaccination_daily, 8)
    df = keep_national_level(df, "location_key")
    end = None
    if only_keys is not None:
        end = df.agg(F.max("date")).scalar()
        df = df.join(only_keys, "location_key", "left_semi")
    df = densify_panel(df, "location_key", "date", start, end)
    new_cols = [f"new_{m}" for m in VACCINATION_MEASURES]
    df = null_negatives(df, new_cols)
    df = rolling_sum(df, "location_key", VACCINATION_ORDER,
                     {f"Weekly_{m}": f"new_{m}" for m in VACCINATION_MEASURES}, periods)
    df = pct_growth(df, "location_key", VACCINATION_ORDER,
                    {f"Weekly_pct_growth_{m}": f"Weekly_{m}" for m in VACCINATION_MEASURES}, periods)
    df = convert_codes(df, "location_key", code_lookup(country_codes))
    df = attach_population(df, "Country_code", "date", population, last_year=POPULATION_CARRY_YEAR)
    rates = {f"new_{m}_per_hundred": f"new_{m}" for m in VACCINATION_MEASURES}
    rates.update({f"Weekly_{m}_per_hundred": f"Weekly_{m}" for m in VACCINATION_MEASURES})
    rates["cumulative_vaccine_doses_administered_per_hundred"] = "cumulative_vaccine_doses_administered"
    df = add_per_capita(df, rates, denominator=100.0)
    return df.select(*VACCINATION_FACT_COLUMNS)


def build_policy_fact(policy_daily: DataFrame) -> DataFrame:
    """Name, code, jurisdiction, parsed day and the four indices of every policy row.

    The ``yyyyMMdd`` integer day is validated: a value that is not a real
    calendar day fails the job.
    """
    return policy_daily.select("CountryName", "CountryCode", "Jurisdiction",
                               parse_yyyymmdd("Date").alias("Date"), *POLICY_INDICES)


def source_codes_of(country_codes: DataFrame, alpha3=(), names=()) -> DataFrame:
    """Source (alpha-2) codes whose looked-up alpha-3 code or name is among those given."""
    lookup = code_lookup(country_codes)
    chosen = F.col("__lookup_target").isin(list(alpha3)) | F.col("__lookup_name").isin(list(names))
    return lookup.where(chosen).select(F.col("__lookup_code").alias("code"))


def cases_fact_frame(spark: SparkSession, source_dir: str, alpha3=None, names=None) -> DataFrame:
    """Lazy cases fact over one input folder (not stored).

    With ``alpha3`` or ``names``, only the series of those countries are
    built: the feed is cut to their source codes before the windows, which
    is exact because every window partition is one whole source code.
    """
    f = feeds(spark, source_dir)
    who = f.who_daily
    if alpha3 is not None or names is not None:
        keep = source_codes_of(f.country_codes, alpha3 or (), names or ()).withColumnRenamed("code", "Country_code")
        who = who.join(keep, "Country_code", "left_semi")
    return build_cases_fact(who, f.country_codes, build_population_dim(f.population_wide))


def vaccination_fact_frame(spark: SparkSession, source_dir: str, alpha3=None) -> DataFrame:
    """Lazy vaccination fact over one input folder (not stored), optionally for some countries only."""
    f = feeds(spark, source_dir)
    only = None
    if alpha3 is not None:
        only = source_codes_of(f.country_codes, alpha3).withColumnRenamed("code", "location_key")
    return build_vaccination_fact(f.vaccination_daily, f.country_codes, build_population_dim(f.population_wide),
                                  only_keys=only)


def policy_fact_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lazy policy fact over one input folder (not stored)."""
    return build_policy_fact(feeds(spark, source_dir).policy_daily)


def cases_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the cases fact, replace the stored table and return a scan of it."""
    wh = job_warehouse(spark, source_dir, "cases_fact")
    return wh.replace(cases_fact_frame(spark, source_dir), "cases_fact")


def vaccination_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the vaccination fact, replace the stored table and return a scan of it."""
    wh = job_warehouse(spark, source_dir, "vaccination_fact")
    return wh.replace(vaccination_fact_frame(spark, source_dir), "vaccination_fact")


def policy_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the policy fact, replace the stored table and return a scan of it."""
    wh = job_warehouse(spark, source_dir, "policy_fact")
    return wh.replace(policy_fact_frame(spark, source_dir), "policy_fact")
