"""Dimensions: location, population and GDP-growth staging, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.dates import calendar_parts, date_spine
from panelkit.operators.clean import carry_forward_year, empty_to_null, unpivot_years
from panelkit.plans.common import job_warehouse
from panelkit.sources.feeds import feeds

# Years published by the yearly indicators, and the year the last one is
# carried into.
INDICATOR_YEARS = [2019, 2020, 2021, 2022]
POPULATION_CARRY_YEAR = 2023

LOCATION_COLUMNS = ["name", "alpha_2", "alpha_3", "country_code", "iso_3166_2", "region", "sub_region",
                    "intermediate_region", "region_code", "sub_region_code", "intermediate_region_code"]
LOCATION_INT_COLUMNS = ["country_code", "region_code", "sub_region_code", "intermediate_region_code"]

# Calendar bounds of the time dimension.
CALENDAR_START = "2019-01-01"
CALENDAR_END = "2023-12-31"


def build_location_dim(country_codes: DataFrame) -> DataFrame:
    """Country list as the location dimension: empty text null, numeric codes as integers."""
    df = country_codes.select(*LOCATION_COLUMNS)
    df = empty_to_null(df, LOCATION_COLUMNS)
    return df.withColumns({c: F.col(c).cast("int") for c in LOCATION_INT_COLUMNS})


def build_population_dim(population_wide: DataFrame, years=INDICATOR_YEARS,
                         carry_to: int | None = POPULATION_CARRY_YEAR) -> DataFrame:
    """Wide population to (Country, Year, population), carrying the last year forward."""
    df = population_wide.select("economy", *[f"YR{y}" for y in years])
    all_years = list(years)
    if carry_to is not None:
        df = carry_forward_year(df, years[-1], carry_to)
        all_years.append(carry_to)
    long = unpivot_years(df, ["economy"], all_years, "population")
    return long.select(F.col("economy").alias("Country"), F.col("Year").cast("int"),
                       F.col("population").cast("double"))


def build_gdp_growth_dim(gdp_growth_wide: DataFrame, years=INDICATOR_YEARS) -> DataFrame:
    """Wide GDP growth to (Country, Year, gdp_growth); nulls stay as rows."""
    df = gdp_growth_wide.select("economy", *[f"YR{y}" for y in years])
    long = unpivot_years(df, ["economy"], list(years), "gdp_growth")
    return long.select(F.col("economy").alias("Country"), F.col("Year").cast("int"),
                       F.col("gdp_growth").cast("double"))


def build_time_dim(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END,
                   inverted_semester: bool = False) -> DataFrame:
    """Calendar with ISO week, month, trimester, semester and year of every day."""
    import datetime as dt
    days = spark.range(1).select(F.explode(date_spine(dt.date.fromisoformat(start),
                                                      dt.date.fromisoformat(end))).alias("Date"))
    parts = calendar_parts("Date", inverted_semester=inverted_semester)
    return days.select("Date", *[v.alias(k) for k, v in parts.items()])


def location_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the location dimension; return the stored table."""
    wh = job_warehouse(spark, source_dir, "location_dim")
    return wh.replace(build_location_dim(feeds(spark, source_dir).country_codes), "location_dim")


def population_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store population staging (economy × year, 2022 carried into 2023)."""
    wh = job_warehouse(spark, source_dir, "population_dim")
    return wh.replace(build_population_dim(feeds(spark, source_dir).population_wide), "population_dim")


def gdp_growth_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """GDP growth per economy and year."""
    return build_gdp_growth_dim(feeds(spark, source_dir).gdp_growth_wide)
