"""Reports on the vaccination feed and fact, over national and sub-national locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.codes import country_of_key, key_level, parent_key
from panelkit.functions.dates import week_start
from panelkit.operators.clean import null_negatives
from panelkit.operators.densify import densify_panel
from panelkit.operators.ranking import top_k_per_group
from panelkit.operators.spread import tasks_for
from panelkit.operators.windows import interpolate_linear, pct_growth, rolling_sum
from panelkit.plans.common import job_warehouse
from panelkit.plans.facts import VACCINATION_START, WEEK, vaccination_fact_frame
from panelkit.schemas import VACCINATION_DAILY, VACCINATION_MEASURES
from panelkit.sources.feeds import feeds

# Cumulative doses per hundred marked as milestones.
MILESTONES = (50, 100, 150, 200)
# Days without a report after which a location counts as stale.
STALE_AFTER_DAYS = 28
TOP_LOCATIONS = 10
FEED_COLUMNS = [f.name for f in VACCINATION_DAILY.fields]
DOSES = "new_vaccine_doses_administered"
CUM_DOSES = "cumulative_vaccine_doses_administered"


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds(spark, source_dir).vaccination_daily


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("location_key").isNotNull())


def _by_location(df: DataFrame, distinct: bool = False) -> DataFrame:
    """Rows with a key, hash-partitioned by location key (optionally without exact repeats).

    The per-location steps that follow (deduplication, windows, grouping by
    key and day or week) all accept this partitioning, so the feed is
    shuffled once. A location's rows are bounded by the days it reports.
    """
    out = _keyed(df).repartition(tasks_for(df), "location_key")
    return out.distinct() if distinct else out


def build_vaccination_milestones(fact: DataFrame, milestones=MILESTONES) -> DataFrame:
    """First day each country's cumulative doses per hundred reached each milestone."""
    rate = F.col("cumulative_vaccine_doses_administered_per_hundred")
    firsts = (fact.where(F.col("Country_code").isNotNull())
                  .groupBy("Country_code")
                  .agg(*[F.min(F.when(rate >= m, F.col("date"))).alias(f"m{m}") for m in milestones]))
    long = firsts.unpivot(["Country_code"], [f"m{m}" for m in milestones], "__m", "first_date")
    return long.where(F.col("first_date").isNotNull()).select(
        "Country_code", F.substring("__m", 2, 10).cast("int").alias("milestone"), "first_date")


def vaccination_milestones(spark: SparkSession, source_dir: str) -> DataFrame:
    """First days at 50, 100, 150 and 200 cumulative doses per hundred, per country."""
    return build_vaccination_milestones(vaccination_fact_frame(spark, source_dir))


def build_interpolated_cumulative_doses(feed: DataFrame) -> DataFrame:
    """Every location's cumulative doses with holes filled linearly by report position.

    Exact repeats count once; the remaining rows of one key and day are
    ordered by their values so that positions are reproducible.
    """
    rows = _by_location(feed, distinct=True)
    order = ["date", F.col(CUM_DOSES).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in FEED_COLUMNS
                                                            if c not in ("date", "location_key", CUM_DOSES)]
    filled = interpolate_linear(rows, "location_key", order, CUM_DOSES, "filled")
    return filled.select("location_key", "date", CUM_DOSES, "filled")


def interpolate_cumulative_doses_all_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear gap filling of cumulative doses for every location."""
    return build_interpolated_cumulative_doses(_feed(spark, source_dir))


def build_subnational_panel(feed: DataFrame, start: str = VACCINATION_START, periods: int = WEEK,
                            end: Column | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every location on a dense daily grid with weekly sums and week-on-week growth.

    The grid ends on the feed's latest day unless ``end`` names another; ``carry``
    names extra feed columns to keep.
    """
    new_cols = [f"new_{m}" for m in VACCINATION_MEASURES]
    df = _by_location(feed.select("date", "location_key", *new_cols, *carry))
    df = densify_panel(df, "location_key", "date", start, end)
    df = null_negatives(df, new_cols)
    order = ["date", *[F.col(c).asc_nulls_first() for c in (*new_cols, *carry)]]
    df = rolling_sum(df, "location_key", order, {f"Weekly_{m}": f"new_{m}" for m in VACCINATION_MEASURES}, periods)
    df = pct_growth(df, "location_key", order,
                    {f"Weekly_pct_growth_{m}": f"Weekly_{m}" for m in VACCINATION_MEASURES}, periods)
    return df.select("location_key", "date", *new_cols, *[f"Weekly_{m}" for m in VACCINATION_MEASURES],
                     *[f"Weekly_pct_growth_{m}" for m in VACCINATION_MEASURES], *carry)


def subnational_vaccination_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense daily panel of all vaccination locations with weekly sums and growth."""
    return build_subnational_panel(_feed(spark, source_dir))


def build_location_hierarchy(feed: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Country, level, parent, reporting span, row counts and listing of every location key."""
    per_day = _by_location(feed).groupBy("location_key", "date").agg(F.count(F.lit(1)).alias("__n"))
    per_key = (per_day.groupBy("location_key")
                      .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                           F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("days")))
    known = country_codes.select(F.col("alpha_2").alias("__a2")).distinct()
    out = (per_key.withColumn("country", country_of_key("location_key"))
                  .join(known, F.col("country") == F.col("__a2"), "left"))
    return out.select("location_key", "country", key_level("location_key").alias("level"),
                      parent_key("location_key").alias("parent"), "first_date", "last_date", "rows", "days",
                      F.col("__a2").isNotNull().alias("listed"))


def location_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Description of every vaccination location."""
    f = feeds(spark, source_dir)
    return build_location_hierarchy(f.vaccination_daily, f.country_codes)


def build_subnational_weekly_doses(feed: DataFrame) -> DataFrame:
    """Doses, days reported and the week's last cumulative value per location and week.

    Distinct rows are first reduced to one row per location and day, so the
    weekly step counts days without a distinct aggregate.
    """
    rows = _by_location(feed, distinct=True)
    daily = rows.groupBy("location_key", "date").agg(F.sum(DOSES).alias("__doses"),
                                                    F.max(CUM_DOSES).alias("__cum"))
    last = F.max(F.when(F.col("__cum").isNotNull(), F.struct(F.col("date").alias("d"), F.col("__cum").alias("v"))))
    return (daily.groupBy("location_key", week_start("date").alias("week_start"))
                 .agg(F.sum("__doses").alias("doses"), F.count(F.lit(1)).alias("days_reported"),
                      last.getField("v").alias("last_cumulative")))


def subnational_weekly_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly doses per vaccination location."""
    return build_subnational_weekly_doses(_feed(spark, source_dir))


def build_subnational_coverage_check(feed: DataFrame) -> DataFrame:
    """National daily doses against the sum over the country's regions, per country and day.

    Distinct rows are first reduced per (country, day, location), which also
    makes the count of reporting regions a plain count. Both aggregations
    combine map-side, and the first is keyed by location, so a country
    holding many locations is spread over many tasks.
    """
    rows = _keyed(feed).distinct()
    level = key_level("location_key")
    per_key = (rows.groupBy(country_of_key("location_key").alias("country"), "date", "location_key")
                   .agg(F.sum(DOSES).alias("__d"), F.first(level).alias("__level")))
    nat, reg = F.col("__level") == 0, F.col("__level") == 1
    out = per_key.groupBy("country", "date").agg(
        F.max(nat).alias("__has_nat"), F.max(reg).alias("__has_reg"),
        F.sum(F.when(nat, F.col("__d"))).alias("national_doses"),
        F.sum(F.when(reg, F.col("__d"))).alias("region_doses"),
        F.count(F.when(reg & F.col("__d").isNotNull(), F.lit(1))).alias("regions_reporting"))
    out = out.where(F.col("__has_nat") & F.col("__has_reg"))
    return out.select("country", "date", "national_doses", "region_doses", "regions_reporting",
                      (F.col("national_doses") - F.col("region_doses")).alias("difference"))


def subnational_coverage_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """National against regional daily doses per country and day."""
    return build_subnational_coverage_check(_feed(spark, source_dir))


def build_top_locations_per_country(feed: DataFrame, top: int = TOP_LOCATIONS) -> DataFrame:
    """Each country's sub-national locations with the most doses, ranks up to ``top``, ties kept."""
    rows = _by_location(feed.where(F.col("location_key").contains("_")), distinct=True)
    totals = (rows.groupBy("location_key").agg(F.sum(DOSES).alias("total_doses"))
                  .where(F.col("total_doses").isNotNull())
                  .withColumn("country", country_of_key("location_key")))
    ranked = top_k_per_group(totals, "country", "location_key", "total_doses", top)
    return ranked.select("country", "location_key", "total_doses", "rank")


def top_locations_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten sub-national locations by total doses per country."""
    return build_top_locations_per_country(_feed(spark, source_dir))


def build_stale_locations(feed: DataFrame, after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Locations whose last report is more than ``after_days`` older than the newest report."""
    as_of = feed.agg(F.max("date")).scalar()
    last = _keyed(feed).groupBy("location_key").agg(F.max("date").alias("last_date"))
    last = last.withColumn("days_stale", F.datediff(as_of, F.col("last_date")).cast("int"))
    return last.where(F.col("days_stale") > after_days)


def stale_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations without a report in the last four weeks of the feed."""
    return build_stale_locations(_feed(spark, source_dir))


def build_reporting_gaps(feed: DataFrame) -> DataFrame:
    """Days present, days missing and the longest run of missing days within each location's span."""
    days = _by_location(feed.select("location_key", "date"), distinct=True)
    w = Window.partitionBy("location_key").orderBy("date")
    days = days.withColumn("__gap", F.datediff(F.col("date"), F.lag("date").over(w)) - 1)
    out = days.groupBy("location_key").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days_present"), F.coalesce(F.max("__gap"), F.lit(0)).cast("long").alias("longest_gap"))
    span = F.datediff("last_date", "first_date") + 1
    return out.select("location_key", "first_date", "last_date", "days_present",
                      (span - F.col("days_present")).cast("long").alias("days_missing"), "longest_gap")


def reporting_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing report days per vaccination location."""
    return build_reporting_gaps(_feed(spark, source_dir))


def build_cumulative_reconciliation(feed: DataFrame) -> DataFrame:
    """Last reported cumulative doses against the sum of daily doses up to that day, per location."""
    rows = _by_location(feed, distinct=True)
    last_day = F.max(F.when(F.col(CUM_DOSES).isNotNull(), F.col("date"))).over(Window.partitionBy("location_key"))
    rows = rows.withColumn("__last", last_day).where(F.col("__last").isNotNull())
    out = rows.groupBy("location_key").agg(
        F.max("__last").alias("last_cum_date"),
        F.max(F.when(F.col("date") == F.col("__last"), F.col(CUM_DOSES))).alias("last_cumulative"),
        F.sum(F.when(F.col("date") <= F.col("__last"), F.col(DOSES))).alias("sum_new"))
    return out.withColumn("difference", F.col("last_cumulative") - F.col("sum_new"))


def cumulative_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconciliation of cumulative against summed daily doses per location."""
    return build_cumulative_reconciliation(_feed(spark, source_dir))


def build_distinct_reports(feed: DataFrame) -> DataFrame:
    """The feed without exact repeated rows (nulls equal to nulls)."""
    return feed.select(*FEED_COLUMNS).repartition(tasks_for(feed), "location_key", "date").distinct()


def distinct_vaccination_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the vaccination feed without exact repeats and return the stored table."""
    wh = job_warehouse(spark, source_dir, "distinct_vaccination_reports")
    return wh.replace(build_distinct_reports(_feed(spark, source_dir)), "vaccination_reports")


def build_latest_vaccination_status(feed: DataFrame) -> DataFrame:
    """Each location's latest day with cumulative doses, the doses and persons vaccinated then."""
    per_day = (_by_location(feed).groupBy("location_key", "date")
                           .agg(F.max(CUM_DOSES).alias("__doses"),
                                F.max("cumulative_persons_vaccinated").alias("__persons")))
    latest = F.max(F.when(F.col("__doses").isNotNull(),
                          F.struct(F.col("date").alias("d"), F.col("__doses").alias("v"), F.col("__persons").alias("p"))))
    out = per_day.groupBy("location_key").agg(latest.alias("__s")).where(F.col("__s").isNotNull())
    return out.select("location_key", F.col("__s.d").alias("as_of_date"), F.col("__s.v").alias("cumulative_doses"),
                      F.col("__s.p").alias("cumulative_persons"))


def latest_vaccination_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest known cumulative doses and persons vaccinated per location."""
    return build_latest_vaccination_status(_feed(spark, source_dir))
