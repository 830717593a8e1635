"""Vaccinations relative to population below the national level, and national totals built from what is reported there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.codes import country_of_key, key_level
from panelkit.functions.dates import week_start
from panelkit.functions.numeric import per_capita
from panelkit.operators.densify import densify_panel
from panelkit.operators.lookups import attach_population, code_lookup
from panelkit.operators.spread import tasks_for
from panelkit.plans.dimensions import POPULATION_CARRY_YEAR, build_population_dim
from panelkit.plans.facts import VACCINATION_START
from panelkit.plans.vaccination import CUM_DOSES, build_subnational_panel
from panelkit.schemas import VACCINATION_MEASURES
from panelkit.sources.feeds import feeds

CUMULATIVES = [f"cumulative_{m}" for m in VACCINATION_MEASURES]


def build_subnational_rates(feed: DataFrame, populations: DataFrame) -> DataFrame:
    """Daily, weekly and cumulative vaccinations per hundred people of every region and district, on a dense grid."""
    end = feed.where(F.col("location_key").isNotNull()).agg(F.max("date")).scalar()
    panel = build_subnational_panel(feed.where(F.col("location_key").contains("_")), end=end, carry=(CUM_DOSES,))
    rated = panel.join(populations, "location_key", "left")
    measures = [f"{kind}_{m}" for kind in ("new", "Weekly") for m in VACCINATION_MEASURES] + [CUM_DOSES]
    return rated.select("location_key", "date", "population", *(
        per_capita(F.col(m), F.col("population"), 100.0).alias(f"{m}_per_hundred") for m in measures))


def subnational_vaccination_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vaccinations of every sub-national location per hundred of its people."""
    f = feeds(spark, source_dir)
    return build_subnational_rates(f.vaccination_daily, f.location_population)


def build_regional_coverage_gap(feed: DataFrame, populations: DataFrame) -> DataFrame:
    """Lowest, highest and overall share of persons vaccinated among each country's regions, per week.

    A region's latest total holds until its next one, so its weekly rows are made
    from its own reports and then summed up by country.
    """
    end = feed.agg(week_start(F.max("date"))).scalar()
    regions = populations.where((key_level("location_key") == 1) & (F.col("population") > 0))
    persons = F.col("cumulative_persons_vaccinated")
    latest = F.max(F.struct("date", persons.alias("persons")))["persons"]
    weekly = (feed.where(persons.isNotNull() & (key_level("location_key") == 1)).repartition(tasks_for(feed), "location_key")
              .groupBy("location_key", week_start("date").alias("since")).agg(latest.alias("persons")))
    following = F.lead("since").over(Window.partitionBy("location_key").orderBy("since"))
    held = weekly.withColumn("until", F.coalesce(F.date_sub(following, 7), end)).join(regions, "location_key")
    rows = held.select(country_of_key("location_key").alias("country"), "persons", "population",
                       F.explode(F.sequence("since", "until", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    share = 100 * F.col("persons") / F.col("population")
    return rows.groupBy("country", "week_start").agg(
        F.count(F.lit(1)).alias("regions"), F.min(share).alias("lowest"), F.max(share).alias("highest"),
        (100 * F.sum("persons") / F.sum("population")).alias("coverage"))


def regional_coverage_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How evenly the regions of each country are vaccinated, week by week."""
    f = feeds(spark, source_dir)
    return build_regional_coverage_gap(f.vaccination_daily, f.location_population)


def build_national_rollup(feed: DataFrame, country_codes: DataFrame, population: DataFrame,
                          start: str = VACCINATION_START) -> DataFrame:
    """Daily cumulative vaccinations per country, summed over the coarsest level that reports doses.

    A location's latest total counts until its next one. Only the changes of the
    totals are summed by country and day, and a running sum over the country's days
    turns them into totals again; so locations are never filled onto all days.
    """
    end = feed.agg(F.max("date")).scalar()
    daily = (feed.where(F.col("location_key").isNotNull()).repartition(tasks_for(feed), "location_key")
             .groupBy("location_key", "date").agg(*(F.max(c).alias(c) for c in CUMULATIVES))
             .withColumns({"country": country_of_key("location_key"), "level": key_level("location_key")}))
    coarsest = daily.where(F.col(CUM_DOSES).isNotNull()).groupBy("country").agg(F.min("level").alias("level"))
    earlier = Window.partitionBy("location_key").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    changes = daily.withColumns({f"__{c}": F.last(c, ignorenulls=True).over(earlier) for c in CUMULATIVES})
    sums = []
    for c in CUMULATIVES:
        sums += [F.sum(F.col(c) - F.coalesce(F.col(f"__{c}"), F.lit(0))).alias(c),
                 F.count_if(F.col(c).isNotNull() & F.col(f"__{c}").isNull()).alias(f"{c}_locations")]
    changes = changes.join(coarsest, ["country", "level"]).groupBy(
        "country", "level", F.greatest("date", F.lit(start).cast("date")).alias("date")).agg(*sums)
    # Each country has one level, which its filled days take over below.
    days = densify_panel(changes, "country", "date", start, end)
    so_far = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.sum(c).over(so_far) for c in CUMULATIVES}
    totals |= {f"{c}_locations": F.coalesce(F.sum(f"{c}_locations").over(so_far), F.lit(0)) for c in CUMULATIVES}
    days = days.withColumns(totals | {"level": F.max("level").over(Window.partitionBy("country"))})
    lookup = code_lookup(country_codes)
    named = days.join(lookup, F.col("country") == F.col("__lookup_code"), "left").withColumnRenamed(
        "__lookup_target", "Country_code")
    rated = attach_population(named, "Country_code", "date", population, last_year=POPULATION_CARRY_YEAR)
    return rated.select("country", "date", "Country_code", "level", F.col(f"{CUM_DOSES}_locations").alias("locations"),
                        *(F.when(F.col(f"{c}_locations") > 0, F.col(c)).alias(c) for c in CUMULATIVES),
                        F.when(F.col(f"{CUM_DOSES}_locations") > 0, per_capita(F.col(CUM_DOSES), F.col("population"), 100.0))
                        .alias("doses_per_hundred"))


def national_vaccination_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vaccinations of every country, also of those that report regions or districts only."""
    f = feeds(spark, source_dir)
    return build_national_rollup(f.vaccination_daily, f.country_codes, build_population_dim(f.population_wide))
