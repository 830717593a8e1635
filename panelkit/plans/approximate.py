"""Approximate summaries of the vaccination feed: distinct counts, quantiles and heavy hitters.

Sketches keep the per-group state small and mergeable, so these jobs
aggregate map-side and shuffle only sketches, however many rows a country
or a day holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.codes import country_of_key
from panelkit.sources.feeds import feeds

DOSES = "new_vaccine_doses_administered"
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Share above which a location is reported as heavy, midway between the
# share that must be reported (1 %) and the share that must not (0.5 %).
HEAVY_SHARE = 0.0075


def build_approx_distinct_locations(feed: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct reporting locations per country and day (HyperLogLog++)."""
    rows = feed.where(F.col("location_key").isNotNull())
    return (rows.groupBy(country_of_key("location_key").alias("country"), "date")
                .agg(F.approx_count_distinct("location_key", rsd).cast("long").alias("locations")))


def approx_distinct_locations_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct locations reporting per country and day."""
    return build_approx_distinct_locations(feeds(spark, source_dir).vaccination_daily)


def build_approx_dose_quantiles(feed: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of daily doses across sub-national locations, per day.

    ``percentile_approx`` returns values that occur in the data, within a
    rank error of ``n / accuracy``.
    """
    rows = feed.where(F.col("location_key").contains("_") & F.col(DOSES).isNotNull())
    q = F.percentile_approx(DOSES, [0.5, 0.9], accuracy)
    out = rows.groupBy("date").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select("date", "n", F.col("__q")[0].cast("long").alias("p50"), F.col("__q")[1].cast("long").alias("p90"))


def approx_daily_dose_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of sub-national daily doses per day."""
    return build_approx_dose_quantiles(feeds(spark, source_dir).vaccination_daily)


def build_heavy_locations(feed: DataFrame, min_share: float = HEAVY_SHARE) -> DataFrame:
    """Locations whose share of all positive daily doses is at least ``min_share``.

    Per-location sums are combined map-side and the total is a scalar
    subquery over them, so only one row per location is shuffled; the
    reported shares are exact.
    """
    positive = feed.where(F.col("location_key").isNotNull()).select(
        "location_key", F.when(F.col(DOSES) > 0, F.col(DOSES)).alias("__d"))
    per_key = positive.groupBy("location_key").agg(F.sum("__d").alias("__sum"))
    total = per_key.agg(F.sum("__sum")).scalar()
    share = F.when(total > 0, F.coalesce(F.col("__sum"), F.lit(0)).cast("double") / total.cast("double"))
    return per_key.select("location_key", share.alias("share")).where(F.col("share") >= min_share)


def approx_heavy_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations that administered the largest shares of all doses."""
    return build_heavy_locations(feeds(spark, source_dir).vaccination_daily)
