"""Data-quality reports and the validation of the case feed."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.codes import country_of_key
from panelkit.operators import quality as q
from panelkit.operators.windows import previous_reported
from panelkit.plans.common import job_warehouse
from panelkit.plans.facts import cases_fact_frame, policy_fact_frame, vaccination_fact_frame
from panelkit.sources.feeds import feeds

CASE_CUMULATIVES = ["Cumulative_cases", "Cumulative_deaths"]
VACCINATION_CUMULATIVES = ["cumulative_persons_vaccinated", "cumulative_persons_fully_vaccinated",
                           "cumulative_vaccine_doses_administered"]
WHO_COLUMNS = ["Date_reported", "Country_code", "Country", "WHO_region", "New_cases", "Cumulative_cases",
               "New_deaths", "Cumulative_deaths"]


def check_monotonic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a country's cumulative cases or deaths fall below the previous report."""
    return q.check_monotonic(feeds(spark, source_dir).who_daily, "Country_code", "Date_reported", CASE_CUMULATIVES)


def check_monotonic_vaccinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vaccination rows whose cumulative figure falls below the location's previous report."""
    return q.check_monotonic(feeds(spark, source_dir).vaccination_daily, "location_key", "date",
                             VACCINATION_CUMULATIVES)


def check_primary_key_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or null (Date_reported, Country_code) keys of the cases fact."""
    return q.check_primary_key(cases_fact_frame(spark, source_dir), ["Date_reported", "Country_code"])


def check_primary_key_vaccinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or null (date, Country_code) keys of the vaccination fact."""
    return q.check_primary_key(vaccination_fact_frame(spark, source_dir), ["date", "Country_code"])


def check_primary_key_policy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated or null (Date, CountryCode) keys of the policy fact."""
    return q.check_primary_key(policy_fact_frame(spark, source_dir), ["Date", "CountryCode"])


def check_primary_key_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alpha-2 and alpha-3 codes held by more than one country: lookups on them would multiply rows."""
    return q.duplicate_values(feeds(spark, source_dir).country_codes, ["alpha_2", "alpha_3"])


def check_feed_keys_vaccinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated (date, location_key) keys of the vaccination feed, exact copies told apart."""
    groups = q.key_conflicts(feeds(spark, source_dir).vaccination_daily, ["date", "location_key"])
    return groups.where((F.col("rows") > 1) | F.col("location_key").isNull())


def build_case_report_flags(who_daily: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Every case report row with the array of reasons that quarantine it (empty when clean).

    Reasons: ``null_code``; ``unknown_code`` (not an alpha-2 of the country
    list); ``repeated_key`` (its code and day hold several rows, copies
    included); ``cumulative_fall`` (a cumulative value below the code's
    previous report). All per-code windows share one shuffle.
    """
    known = country_codes.select(F.col("alpha_2").alias("__known")).distinct()
    df = who_daily.join(known, F.col("Country_code") == F.col("__known"), "left")
    same_key = Window.partitionBy("Country_code").orderBy("Date_reported").rangeBetween(0, 0)
    df = df.withColumn("__key_rows", F.count(F.lit(1)).over(same_key))
    df = previous_reported(df, "Country_code", "Date_reported", {c: f"__prev_{c}" for c in CASE_CUMULATIVES})
    code = F.col("Country_code")
    fall = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < F.col(f"__prev_{c}"), F.lit(False))
                                       for c in CASE_CUMULATIVES])
    reasons = F.filter(F.array(
        F.when(code.isNull(), F.lit("null_code")),
        F.when(code.isNotNull() & F.col("__known").isNull(), F.lit("unknown_code")),
        F.when(code.isNotNull() & (F.col("__key_rows") > 1), F.lit("repeated_key")),
        F.when(code.isNotNull() & fall, F.lit("cumulative_fall")),
    ), lambda r: r.isNotNull())
    return df.select(*WHO_COLUMNS, reasons.alias("reasons"))


def validate_case_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the case feed into a quarantine table (one row per row and reason) and a clean table.

    Returns the stored quarantine table.
    """
    f = feeds(spark, source_dir)
    wh = job_warehouse(spark, source_dir, "validate_case_reports")
    flagged = build_case_report_flags(f.who_daily, f.country_codes).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine = flagged.select(*WHO_COLUMNS, F.explode("reasons").alias("reason"))
        clean = flagged.where(F.size("reasons") == 0).select(*WHO_COLUMNS)
        stored = wh.replace(quarantine, "quarantine")
        wh.replace(clean, "clean")
    finally:
        flagged.unpersist()
    return stored


def unmatched_country_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes used by the three feeds that the country list does not know, with their row counts."""
    f = feeds(spark, source_dir)
    cc = f.country_codes
    used = [
        ("who_daily", f.who_daily.select(F.col("Country_code").alias("code")), "alpha_2"),
        ("vaccination_daily", f.vaccination_daily.select(country_of_key("location_key").alias("code")), "alpha_2"),
        ("policy_daily", f.policy_daily.select(F.col("CountryCode").alias("code")), "alpha_3"),
    ]
    parts = []
    for source, codes, column in used:
        counted = codes.where(F.col("code").isNotNull()).groupBy("code").agg(F.count(F.lit(1)).alias("rows"))
        known = cc.select(F.col(column).alias("code")).distinct()
        parts.append(counted.join(known, "code", "left_anti").select(F.lit(source).alias("source"), "code",
                                                                     F.col("rows").cast("long")))
    return reduce(DataFrame.unionAll, parts)


def missing_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country-years of the cases fact without a population, with their row counts."""
    fact = cases_fact_frame(spark, source_dir)
    return (fact.where(F.col("Country_code").isNotNull() & F.col("population").isNull())
                .groupBy("Country_code", F.year("Date_reported").alias("year"))
                .agg(F.count(F.lit(1)).alias("rows")))
