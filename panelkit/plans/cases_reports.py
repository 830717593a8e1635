"""Reports on the case feed and the cases fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.arrays import median_and_mad
from panelkit.functions.dates import iso_week, iso_year, week_start
from panelkit.operators.clean import null_negatives
from panelkit.operators.doubling import add_doubling_days
from panelkit.operators.windows import rolling_mean as rolling_mean_op
from panelkit.plans.facts import CASES_ORDER, cases_fact_frame
from panelkit.sources.feeds import feeds

# Robust score: the median absolute deviation scaled to a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def build_rolling_mean(who_daily: DataFrame, periods: int = 7) -> DataFrame:
    """Trailing seven-report average of daily cases and deaths per country code."""
    df = null_negatives(who_daily, ["New_cases", "New_deaths"])
    df = rolling_mean_op(df, "Country_code", CASES_ORDER, {"Mean_cases": "New_cases", "Mean_deaths": "New_deaths"},
                         periods)
    return df.select("Date_reported", "Country_code", "New_cases", "New_deaths", "Mean_cases", "Mean_deaths")


def rolling_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-report rolling mean of new cases and deaths per country."""
    return build_rolling_mean(feeds(spark, source_dir).who_daily)


def weekly_country_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases, deaths, days reported and highest cumulative count per country and ISO week."""
    who = feeds(spark, source_dir).who_daily.where(F.col("Country_code").isNotNull()).distinct()
    d = F.col("Date_reported")
    return (who.groupBy("Country_code", iso_year(d).alias("iso_year"), iso_week(d).alias("iso_week"))
               .agg(F.sum("New_cases").alias("new_cases"), F.sum("New_deaths").alias("new_deaths"),
                    F.countDistinct("Date_reported").alias("days"),
                    F.max("Cumulative_cases").alias("max_cumulative_cases")))


def region_weekly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases, deaths and countries reporting per reporting region and week."""
    who = feeds(spark, source_dir).who_daily.distinct()
    return (who.groupBy("WHO_region", week_start("Date_reported").alias("week_start"))
               .agg(F.sum("New_cases").alias("new_cases"), F.sum("New_deaths").alias("new_deaths"),
                    F.countDistinct("Country_code").alias("countries")))


def build_weekly_top_countries(fact: DataFrame, top: int = 10) -> DataFrame:
    """Countries ranked per week by summed new cases per million; ranks up to ``top``, ties kept."""
    weekly = (fact.where(F.col("Country_code").isNotNull()).distinct()
                  .groupBy(week_start("Date_reported").alias("week_start"), "Country_code")
                  .agg(F.sum("New_cases_per_million").alias("value"))
                  .where(F.col("value").isNotNull()))
    ranked = weekly.withColumn("rank", F.rank().over(Window.partitionBy("week_start").orderBy(F.desc("value"))))
    return ranked.where(F.col("rank") <= top).select("week_start", "Country_code", "value",
                                                      F.col("rank").cast("int"))


def weekly_top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten countries with the most new cases per million in each week."""
    return build_weekly_top_countries(cases_fact_frame(spark, source_dir))


def peak_week_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Largest weekly case sum of each country and the first day it was reached."""
    fact = cases_fact_frame(spark, source_dir).where(
        F.col("Country_code").isNotNull() & F.col("Weekly_cases").isNotNull())
    best = F.max(F.struct(F.col("Weekly_cases").alias("w"), (-F.unix_date("Date_reported")).alias("d")))
    return (fact.groupBy("Country_code").agg(best.alias("b"))
                .select("Country_code", F.date_from_unix_date(-F.col("b.d")).alias("peak_date"),
                        F.col("b.w").alias("peak_weekly_cases")))


def case_fatality_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest cumulative cases and deaths of each country and deaths per case."""
    who = feeds(spark, source_dir).who_daily.where(F.col("Country_code").isNotNull())
    latest_cases = F.max(F.struct(F.col("Date_reported").alias("d"), F.col("Cumulative_cases").alias("v")))
    latest_deaths = F.max(F.struct(F.col("Date_reported").alias("d"), F.col("Cumulative_deaths").alias("v")))
    out = who.groupBy("Country_code").agg(latest_cases.alias("c"), latest_deaths.alias("x"))
    cases, deaths = F.col("c.v"), F.col("x.v")
    return out.select("Country_code", F.col("c.d").alias("last_date"), cases.alias("cumulative_cases"),
                      deaths.alias("cumulative_deaths"),
                      F.when(cases > 0, deaths.cast("double") / cases.cast("double")).alias("ratio"))


def build_days_since_first_case(fact: DataFrame, threshold: int = 100) -> DataFrame:
    """Rows on or after each country's first day with ``threshold`` cumulative cases, by day number."""
    rows = fact.where(F.col("Country_code").isNotNull())
    onset = F.min(F.when(F.col("Cumulative_cases") >= threshold, F.col("Date_reported"))).over(
        Window.partitionBy("Country_code"))
    rows = rows.withColumn("__onset", onset)
    return rows.where(F.col("Date_reported") >= F.col("__onset")).select(
        "Country_code", "Date_reported",
        F.datediff("Date_reported", "__onset").cast("int").alias("day_number"),
        "Cumulative_cases_per_million")


def days_since_first_case(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative cases per million aligned on days since 100 cumulative cases."""
    return build_days_since_first_case(cases_fact_frame(spark, source_dir))


def doubling_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days cumulative cases took to double to each day's value, per country."""
    who = feeds(spark, source_dir).who_daily.where(F.col("Country_code").isNotNull())
    daily = who.groupBy("Country_code", "Date_reported").agg(F.max("Cumulative_cases").alias("cumulative_cases"))
    out = add_doubling_days(daily, "Country_code", "Date_reported", "cumulative_cases")
    return out.where(F.col("cumulative_cases") > 0)


def build_reporting_anomalies(who_daily: DataFrame, lookback_days: int = 28, min_values: int = 14,
                              threshold: float = 5.0) -> DataFrame:
    """Days whose new cases lie more than ``threshold`` robust deviations from the previous weeks.

    Per country and day the largest report is used. The baseline is the
    median of the previous ``lookback_days`` days that have a value (at least
    ``min_values``), the spread the median absolute deviation. The window's
    values are gathered as a bounded array by a range frame (at most
    ``lookback_days`` values), and both medians are exact.
    """
    daily = (who_daily.where(F.col("Country_code").isNotNull() & F.col("New_cases").isNotNull())
                      .groupBy("Country_code", "Date_reported").agg(F.max("New_cases").alias("x")))
    daily = daily.withColumn("__day", F.unix_date("Date_reported"))
    w = Window.partitionBy("Country_code").orderBy("__day").rangeBetween(-lookback_days, -1)
    daily = daily.withColumn("__window", F.collect_list("x").over(w))
    daily = daily.where(F.size("__window") >= min_values)
    daily = daily.withColumn("__stats", median_and_mad(F.col("__window")))
    daily = daily.select("Country_code", "Date_reported", "x", F.col("__stats.baseline").alias("baseline"),
                         F.col("__stats.mad").alias("__mad"))
    daily = daily.withColumn("score", (F.col("x") - F.col("baseline")) / (F.lit(MAD_TO_SIGMA) * F.col("__mad")))
    return daily.where((F.col("__mad") > 0) & (F.abs("score") > threshold)).select(
        "Country_code", "Date_reported", F.col("x").alias("New_cases"), "baseline", "score")


def reporting_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days of outlying new cases per country by a robust median / MAD score."""
    return build_reporting_anomalies(feeds(spark, source_dir).who_daily)
