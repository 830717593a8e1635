"""Single operators applied to the feeds they were made for.

Each job runs one operator of :mod:`panelkit.operators` or
:mod:`panelkit.functions` over a whole feed, so the operator can be checked
and timed on its own, outside the pipelines that compose it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import bins
from panelkit.functions.dates import calendar_parts as calendar_parts_of, date_to_text, parse_yyyymmdd
from panelkit.operators.clean import keep_national_level as keep_national, null_negatives as null_negative_values
from panelkit.operators.clean import select_leading, unpivot_years as unpivot
from panelkit.operators.densify import densify_panel as densify, entity_date_grid as grid_of
from panelkit.operators.frames import frame_category_grid as category_grid
from panelkit.operators.lookups import attach_population as with_population, code_lookup
from panelkit.operators.lookups import convert_codes as converted
from panelkit.operators.windows import pct_growth as growth, rolling_sum as weekly_sum
from panelkit.plans.dashboard import TREND_ANCHOR, TREND_COUNTRIES
from panelkit.plans.dimensions import INDICATOR_YEARS, POPULATION_CARRY_YEAR, build_population_dim
from panelkit.plans.extracts import cases_extract_frame
from panelkit.plans.facts import CASES_ORDER, VACCINATION_START
from panelkit.schemas import VACCINATION_MEASURES
from panelkit.plans.common import job_warehouse
from panelkit.plans.facts import cases_fact_frame
from panelkit.sources.feeds import feed_path, feeds, read_indicator
from panelkit.sources.sinks import query_tables


def keep_national_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vaccination rows of whole countries: non-null keys without ``_``."""
    return keep_national(feeds(spark, source_dir).vaccination_daily, "location_key")


def null_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case reports with negative daily cases and deaths (corrections) set to null."""
    return null_negative_values(feeds(spark, source_dir).who_daily, ["New_cases", "New_deaths"])


def unpivot_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide population indicator as (economy, Country, Year, population) rows, nulls kept."""
    wide = feeds(spark, source_dir).population_wide
    return unpivot(wide, ["economy", "Country"], INDICATOR_YEARS, "population")


def convert_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case reports with the alpha-2 code replaced by alpha-3 code and canonical name."""
    f = feeds(spark, source_dir)
    return converted(f.who_daily, "Country_code", code_lookup(f.country_codes))


def attach_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """National policy rows with the population of their country and calendar year."""
    f = feeds(spark, source_dir)
    nat = f.policy_daily.where(F.col("Jurisdiction") == "NAT_TOTAL").select(
        "CountryCode", parse_yyyymmdd("Date").alias("Date"), "StringencyIndex_Average")
    return with_population(nat, "CountryCode", "Date", build_population_dim(f.population_wide),
                           last_year=POPULATION_CARRY_YEAR)


def calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """ISO week, month, trimester, semester and year of every day with a case report."""
    days = feeds(spark, source_dir).who_daily.select("Date_reported").distinct()
    return days.select("Date_reported", *[v.alias(k) for k, v in calendar_parts_of("Date_reported").items()])


def entity_date_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reporting country code on every day between the case feed's first and last report."""
    who = feeds(spark, source_dir).who_daily
    span = who.agg(F.struct(F.min("Date_reported").alias("lo"), F.max("Date_reported").alias("hi"))).scalar()
    codes = who.where(F.col("Country_code").isNotNull()).select("Country_code").distinct()
    return grid_of(codes, "Country_code", "Date_reported", span.getField("lo"), span.getField("hi"))


def densify_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """National vaccination rows on a dense daily grid from the panel start, gaps as null rows."""
    df = keep_national(select_leading(feeds(spark, source_dir).vaccination_daily, 8), "location_key")
    return densify(df, "location_key", "date", VACCINATION_START)


def rolling_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-report sums of daily cases and deaths per country code (negatives nulled first)."""
    who = null_negative_values(feeds(spark, source_dir).who_daily, ["New_cases", "New_deaths"])
    out = weekly_sum(who, "Country_code", CASES_ORDER, {"Weekly_cases": "New_cases", "Weekly_deaths": "New_deaths"})
    return out.select("Date_reported", "Country_code", "New_cases", "New_deaths", "Weekly_cases", "Weekly_deaths")


def pct_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-on-week growth of the seven-report vaccination dose sums per national key."""
    df = keep_national(feeds(spark, source_dir).vaccination_daily, "location_key")
    df = null_negative_values(df, [f"new_{m}" for m in VACCINATION_MEASURES])
    order = ["date"] + [F.col(f"{k}_{m}").asc_nulls_first() for m in VACCINATION_MEASURES for k in ("new", "cumulative")]
    df = weekly_sum(df, "location_key", order, {"Weekly_doses": "new_vaccine_doses_administered"})
    df = growth(df, "location_key", order, {"Weekly_pct_growth_doses": "Weekly_doses"})
    return df.select("location_key", "date", "new_vaccine_doses_administered", "Weekly_doses", "Weekly_pct_growth_doses")


def bin_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map bin of every cases extract row's new cases per million, with its legend position."""
    ext = cases_extract_frame(spark, source_dir)
    spec = bins.NEW_CASES_PER_MILLION
    labelled = ext.select("Date_reported", "Country_code", "New_cases_per_million",
                          spec.label(F.col("New_cases_per_million")).alias("category"))
    return labelled.withColumn("legend_position", spec.legend("category")["legend_position"])


def frame_category_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day of the cases extract paired with every observed bin of new cases per million."""
    ext = cases_extract_frame(spark, source_dir)
    rows = ext.select(date_to_text("Date_reported").alias("Date_reported"),
                      bins.NEW_CASES_PER_MILLION.label(F.col("New_cases_per_million")).alias("category"))
    return category_grid(rows, "Date_reported", "category")


def distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct country codes of the case feed; a null code counts as a value."""
    return feeds(spark, source_dir).who_daily.select("Country_code").distinct()


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last day of each daily feed, one row per feed."""
    f = feeds(spark, source_dir)
    parts = [
        f.who_daily.agg(F.min("Date_reported").alias("first_date"), F.max("Date_reported").alias("last_date"))
                   .select(F.lit("who_daily").alias("feed"), "*"),
        f.vaccination_daily.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
                           .select(F.lit("vaccination_daily").alias("feed"), "*"),
        f.policy_daily.select(parse_yyyymmdd("Date").alias("d"))
                      .agg(F.min("d").alias("first_date"), F.max("d").alias("last_date"))
                      .select(F.lit("policy_daily").alias("feed"), "*"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def measure_peak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest new cases per million over the chosen countries and over all countries (one row)."""
    ext = cases_extract_frame(spark, source_dir)
    chosen = F.col("Country_name").isin(list(TREND_COUNTRIES))
    return ext.agg(F.max(F.when(chosen, F.col("New_cases_per_million"))).alias("chosen_peak"),
                   F.max("New_cases_per_million").alias("overall_peak"))


def series_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the anchor country in the cases extract: the number of animation frames."""
    ext = cases_extract_frame(spark, source_dir)
    return ext.agg(F.count_if(F.col("Country_code") == F.lit(TREND_ANCHOR)).cast("long").alias("frames"))


def resolve_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct codes of the chosen display names in the cases extract."""
    ext = cases_extract_frame(spark, source_dir)
    return ext.where(F.col("Country_name").isin(list(TREND_COUNTRIES))).select("Country_code").distinct()


def scan_indicator(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed population indicator restricted to its ids and the published years."""
    return read_indicator(spark, feed_path(source_dir, "population_wide"), INDICATOR_YEARS)


def warehouse_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cases fact, then select the dashboard's columns from it with SQL."""
    wh = job_warehouse(spark, source_dir, "warehouse_query")
    stored = wh.replace(cases_fact_frame(spark, source_dir), "cases_fact")
    return query_tables(spark, WAREHOUSE_EXTRACT_SQL, {"stored_cases_fact": stored})


# The dashboard's cases columns, selected from the stored fact.
WAREHOUSE_EXTRACT_SQL = """
SELECT Date_reported, Country_code, Country_name, New_cases_per_million, Cumulative_cases_per_million,
       New_deaths_per_million, Cumulative_deaths_per_million, Weekly_pct_growth_cases, Weekly_pct_growth_deaths
FROM {stored_cases_fact}
"""
