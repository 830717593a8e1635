"""Running totals of vaccine doses: repaired where they fall, and turned into daily figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.operators.spread import tasks_for
from panelkit.sources.feeds import feeds

CUM_DOSES = "cumulative_vaccine_doses_administered"


def build_repaired_totals(feed: DataFrame, total: str = CUM_DOSES) -> DataFrame:
    """Lower every total to the smallest one that follows, so that no series falls.

    A fall means that earlier totals were too high, and the last one is the best
    known: so it stays as reported. The day's largest total counts if rows differ.
    The feed is shuffled once, by location; a series is read from its end in one
    running window.
    """
    reported = (feed.where(F.col("location_key").isNotNull() & F.col(total).isNotNull())
                .select("location_key", "date", total).repartition(tasks_for(feed), "location_key")
                .groupBy("location_key", "date").agg(F.max(total).alias("reported")))
    from_end = Window.partitionBy("location_key").orderBy(F.desc("date"))
    so_far = from_end.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    repaired = reported.withColumn("repaired", F.min("reported").over(so_far))
    return repaired.withColumn("increase", F.col("repaired") - F.lead("repaired").over(from_end))


def repair_cumulative_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cumulative doses of every location without falls, and the increase since its last report."""
    return build_repaired_totals(feeds(spark, source_dir).vaccination_daily)


def build_daily_doses(feed: DataFrame, total: str = CUM_DOSES) -> DataFrame:
    """Spread each increase of a location's repaired total evenly over the days it covers."""
    previous = F.lead("date").over(Window.partitionBy("location_key").orderBy(F.desc("date")))
    steps = build_repaired_totals(feed, total).withColumn("previous", previous).where(F.col("previous").isNotNull())
    span = F.datediff("date", "previous")
    return steps.select("location_key", F.explode(F.sequence(F.date_add("previous", 1), F.col("date"))).alias("date"),
                        span.alias("span_days"), (F.col("increase") / span).alias("doses"))


def daily_doses_from_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comparable daily doses of every location, whether it reports daily, weekly or totals only."""
    return build_daily_doses(feeds(spark, source_dir).vaccination_daily)
