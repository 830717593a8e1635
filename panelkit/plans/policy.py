"""Reports on the policy feed: indicator levels, change events, lockdowns and correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.numeric import safe_ratio
from panelkit.functions.dates import parse_yyyymmdd, week_start
from panelkit.operators.periods import consecutive_runs
from panelkit.operators.spread import tasks_for
from panelkit.operators.windows import previous_reported
from panelkit.plans.facts import cases_fact_frame, vaccination_fact_frame
from panelkit.schemas import POLICY_INDICATORS
from panelkit.sources.feeds import feeds

JURISDICTION = ["CountryCode", "RegionCode", "Jurisdiction"]
STRINGENCY = "StringencyIndex_Average"
# Lowest stay-at-home level counted as a lockdown.
LOCKDOWN_LEVEL = 2.0
# Days between a stringency reading and the case growth it is compared with.
GROWTH_LAG_DAYS = 14
MIN_PAIRS = 30


def _policy(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds(spark, source_dir).policy_daily


def _national(policy: DataFrame) -> DataFrame:
    return policy.where(F.col("Jurisdiction") == "NAT_TOTAL")


def pearson(x: str, y: str) -> Column:
    """Pearson correlation, null where a side is constant (``corr`` would divide by zero there)."""
    return safe_ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def build_policy_indicator_long(policy: DataFrame) -> DataFrame:
    """One row per policy row and ordinal indicator; null levels stay as rows."""
    df = policy.select(*JURISDICTION, parse_yyyymmdd("Date").alias("Date"), *POLICY_INDICATORS)
    return df.unpivot([*JURISDICTION, "Date"], POLICY_INDICATORS, "indicator", "level").select(
        "CountryCode", "RegionCode", "Jurisdiction", "Date", "indicator", F.col("level").cast("double"))


def policy_indicator_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six ordinal indicators in long form, for heat maps."""
    return build_policy_indicator_long(_policy(spark, source_dir))


def build_policy_state_panel(policy: DataFrame) -> DataFrame:
    """Each state row's stringency beside its country's national stringency that day."""
    national = (_national(policy).groupBy(F.col("CountryCode").alias("__code"), F.col("Date").alias("__date"))
                .agg(F.max(STRINGENCY).alias("national_stringency")))
    states = policy.where(F.col("Jurisdiction") == "STATE_TOTAL")
    out = states.join(national, (F.col("CountryCode") == F.col("__code")) & (F.col("Date") == F.col("__date")),
                      "left")
    return out.select("CountryCode", "RegionCode", "RegionName", parse_yyyymmdd("Date").alias("Date"), STRINGENCY,
                      "national_stringency", (F.col(STRINGENCY) - F.col("national_stringency")).alias("gap"))


def policy_state_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """State stringency against national stringency, per day."""
    return build_policy_state_panel(_policy(spark, source_dir))


def stringency_readings(policy: DataFrame) -> DataFrame:
    """The stringency values that were reported, per jurisdiction and day."""
    return policy.where(F.col(STRINGENCY).isNotNull()).select(
        *JURISDICTION, parse_yyyymmdd("Date").alias("Date"), F.col(STRINGENCY).alias("current"))


def add_previous_reading(readings: DataFrame) -> DataFrame:
    """Every reading beside its jurisdiction's latest one of an earlier day."""
    return previous_reported(readings, JURISDICTION, "Date", "current", "previous")


def changed_readings(compared: DataFrame) -> DataFrame:
    """The change events among readings that have the one before beside them."""
    changed = compared.where(F.col("previous").isNotNull() & (F.col("previous") != F.col("current")))
    return changed.select(*JURISDICTION, "Date", "previous", "current",
                          (F.col("current") - F.col("previous")).alias("change"))


def build_policy_change_events(policy: DataFrame) -> DataFrame:
    """Days on which a jurisdiction's stringency differs from its latest earlier reading.

    The previous reading is the jurisdiction's index on its latest earlier
    day with one (the largest if several rows share that day); a null region
    code is a value of its own.
    """
    return changed_readings(add_previous_reading(stringency_readings(policy).distinct()))


def policy_change_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stringency change events per jurisdiction."""
    return build_policy_change_events(_policy(spark, source_dir))


def policy_weekly_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean national stringency per country and week, with the days reported."""
    nat = _national(_policy(spark, source_dir)).distinct()
    day = parse_yyyymmdd("Date")
    return (nat.groupBy("CountryCode", week_start(day).alias("week_start"))
               .agg(F.countDistinct("Date").alias("days"), F.avg(STRINGENCY).alias("avg_stringency")))


def national_stringency(policy: DataFrame) -> DataFrame:
    """Largest non-null national stringency per (country code, day)."""
    return (_national(policy).where(F.col(STRINGENCY).isNotNull())
                .groupBy(F.col("CountryCode").alias("Country_code"), parse_yyyymmdd("Date").alias("day"))
                .agg(F.max(STRINGENCY).alias("s")))


def build_stringency_growth_correlation(policy: DataFrame, cases_fact: DataFrame,
                                        lag_days: int = GROWTH_LAG_DAYS, min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Per country: Pearson correlation of stringency with case growth ``lag_days`` later."""
    s = national_stringency(policy)
    g = (cases_fact.where(F.col("Country_code").isNotNull() & F.col("Weekly_pct_growth_cases").isNotNull())
                   .groupBy(F.col("Country_code").alias("__gc"), F.col("Date_reported").alias("__gd"))
                   .agg(F.max("Weekly_pct_growth_cases").alias("g")))
    pairs = s.join(g, (F.col("Country_code") == F.col("__gc"))
                   & (F.col("__gd") == F.date_add(F.col("day"), lag_days)), "inner")
    out = pairs.groupBy("Country_code").agg(F.count(F.lit(1)).alias("pairs"), pearson("s", "g").alias("correlation"))
    return out.where(F.col("pairs") >= min_pairs)


def stringency_growth_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of national stringency with weekly case growth two weeks later, per country."""
    return build_stringency_growth_correlation(_policy(spark, source_dir), cases_fact_frame(spark, source_dir))


def build_vaccination_case_correlation(vaccination_fact: DataFrame, cases_fact: DataFrame,
                                       min_pairs: int = MIN_PAIRS) -> DataFrame:
    """Per country: Pearson correlation of cumulative doses per hundred with new cases per million."""
    v = (vaccination_fact.where(F.col("Country_code").isNotNull()
                                & F.col("cumulative_vaccine_doses_administered_per_hundred").isNotNull())
                         .groupBy("Country_code", F.col("date").alias("day"))
                         .agg(F.max("cumulative_vaccine_doses_administered_per_hundred").alias("v")))
    n = (cases_fact.where(F.col("Country_code").isNotNull() & F.col("New_cases_per_million").isNotNull())
                   .groupBy(F.col("Country_code").alias("__nc"), F.col("Date_reported").alias("__nd"))
                   .agg(F.max("New_cases_per_million").alias("n")))
    pairs = v.join(n, (F.col("Country_code") == F.col("__nc")) & (F.col("day") == F.col("__nd")), "inner")
    out = pairs.groupBy("Country_code").agg(F.count(F.lit(1)).alias("pairs"), pearson("v", "n").alias("correlation"))
    return out.where(F.col("pairs") >= min_pairs)


def vaccination_case_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation of cumulative doses per hundred with new cases per million, per country."""
    return build_vaccination_case_correlation(vaccination_fact_frame(spark, source_dir),
                                              cases_fact_frame(spark, source_dir))


def build_stringency_by_region_daily(policy: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Unweighted mean national stringency over the countries of each region, per day."""
    s = national_stringency(policy)
    regions = country_codes.select(
        F.col("alpha_3").alias("__a3"), F.when(F.col("region") != "", F.col("region")).alias("region"))
    out = s.join(regions, F.col("Country_code") == F.col("__a3"), "left")
    return (out.groupBy("region", F.col("day").alias("Date"))
               .agg(F.count(F.lit(1)).alias("countries"), F.avg("s").alias("avg_stringency")))


def stringency_by_region_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean national stringency per region and day."""
    f = feeds(spark, source_dir)
    return build_stringency_by_region_daily(f.policy_daily, f.country_codes)


def build_lockdown_periods(policy: DataFrame, level: float = LOCKDOWN_LEVEL) -> DataFrame:
    """Maximal runs of consecutive days with a stay-at-home requirement of ``level`` or more."""
    days = (policy.where(F.col("C6M_Stay_at_home_requirements") >= level)
                  .select(*JURISDICTION, parse_yyyymmdd("Date").alias("day")).distinct())
    return consecutive_runs(days, JURISDICTION, "day").select(*JURISDICTION, "start_date", "end_date", "days")


def lockdown_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of stay-at-home requirements of level 2 or more per jurisdiction."""
    return build_lockdown_periods(_policy(spark, source_dir))


def build_policy_days_at_level(policy: DataFrame) -> DataFrame:
    """Distinct days per jurisdiction, indicator and non-null level."""
    long = policy.select(*JURISDICTION, "Date", *POLICY_INDICATORS).unpivot(
        [*JURISDICTION, "Date"], POLICY_INDICATORS, "indicator", "level")
    days = long.where(F.col("level").isNotNull()).select(*JURISDICTION, "indicator", "level", "Date")
    days = days.repartition(tasks_for(policy, len(POLICY_INDICATORS)), *JURISDICTION, "Date").distinct()
    return days.groupBy(*JURISDICTION, "indicator", "level").agg(F.count(F.lit(1)).alias("days"))


def policy_days_at_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days each jurisdiction spent at each level of each indicator."""
    return build_policy_days_at_level(_policy(spark, source_dir))
