"""The star schema joined, and roll-ups of its facts to coarser places and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import week_start
from panelkit.functions.numeric import per_capita
from panelkit.plans.dimensions import build_location_dim, build_population_dim, build_time_dim
from panelkit.plans.facts import cases_fact_frame, policy_fact_frame, vaccination_fact_frame
from panelkit.sources.feeds import feeds


def build_star_join(cases: DataFrame, vaccinations: DataFrame, policy: DataFrame, location: DataFrame,
                    time_dim: DataFrame) -> DataFrame:
    """Cases fact left-joined to vaccinations, national policy, location and calendar.

    The two fact-to-fact joins share the (code, day) key, so the cases side
    is shuffled once and the joined rows stay partitioned for the second
    join. No side carries a hint: Spark broadcasts one that proves small.
    Each match gives its own row; null codes never match.
    """
    c = cases.select("Date_reported", "Country_code", "Country_name", "New_cases", "New_deaths",
                     "Weekly_cases_per_million")
    v = vaccinations.select(F.col("Country_code").alias("__v_code"), F.col("date").alias("__v_date"),
                            "new_vaccine_doses_administered", "cumulative_vaccine_doses_administered_per_hundred")
    p = policy.where(F.col("Jurisdiction") == "NAT_TOTAL").select(
        F.col("CountryCode").alias("__p_code"), F.col("Date").alias("__p_date"), "StringencyIndex_Average")
    loc = location.select(F.col("alpha_3").alias("__l_code"), "region", "sub_region")
    cal = time_dim.select(F.col("Date").alias("__t_date"), "Week", "Month", "Year")
    out = (c.join(v, (F.col("Country_code") == F.col("__v_code")) & (F.col("Date_reported") == F.col("__v_date")), "left")
            .join(p, (F.col("Country_code") == F.col("__p_code")) & (F.col("Date_reported") == F.col("__p_date")), "left")
            .join(loc, F.col("Country_code") == F.col("__l_code"), "left")
            .join(cal, F.col("Date_reported") == F.col("__t_date"), "left"))
    return out.select("Date_reported", "Country_code", "Country_name", "New_cases", "New_deaths",
                      "Weekly_cases_per_million", "new_vaccine_doses_administered",
                      "cumulative_vaccine_doses_administered_per_hundred", "StringencyIndex_Average",
                      "region", "sub_region", "Week", "Month", "Year")


def star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared star schema joined on country and day."""
    f = feeds(spark, source_dir)
    return build_star_join(cases_fact_frame(spark, source_dir), vaccination_fact_frame(spark, source_dir),
                           policy_fact_frame(spark, source_dir), build_location_dim(f.country_codes), build_time_dim(spark))


def build_geo_period_rollup(fact: DataFrame, code: str, day: str, measure: str, location: DataFrame, geo: str,
                            population: DataFrame, denominator: float, rate: str) -> DataFrame:
    """Sum a daily count to (place, year, month) and (place, year) and recompute its rate.

    One grouping-sets aggregation produces both levels per country, so each
    country's population is added once per group and year; a second
    aggregation sums countries into places. Countries without a place form
    the null place.
    """
    loc = location.select(F.col("alpha_3").alias("__code"), F.col(geo).alias("__geo"))
    base = (fact.where(F.col(code).isNotNull())
                .select(F.col(code).alias("__c"), F.year(day).alias("year"), F.month(day).alias("month"), measure)
                .join(loc, F.col("__c") == F.col("__code"), "left"))
    per_country = (base.groupingSets([["__geo", "year", "month", "__c"], ["__geo", "year", "__c"]],
                                     "__geo", "year", "month", "__c")
                       .agg(F.sum(measure).alias("__total"), F.grouping_id().alias("__gid")))
    per_country = per_country.withColumn("level", F.when(F.col("__gid") == 0, F.lit("month")).otherwise(F.lit("year")))
    pop = population.select(F.col("Country").alias("__pc"), F.col("Year").alias("__py"),
                                               F.col("population").alias("__pop"))
    per_country = per_country.join(pop, (F.col("__c") == F.col("__pc")) & (F.col("year") == F.col("__py")), "left")
    out = (per_country.groupBy("level", F.col("__geo").alias(geo), "year", "month")
                      .agg(F.sum("__total").cast("long").alias("total"),
                           F.count("__c").cast("long").alias("countries"),
                           F.sum("__pop").alias("population")))
    return out.select("level", geo, F.col("year").cast("int"), F.col("month").cast("int"), "total", "countries",
                      "population", per_capita(F.col("total"), F.col("population"), denominator).alias(rate))


def star_rollup_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases per region by month and by year, with per-million rates from summed population."""
    f = feeds(spark, source_dir)
    return build_geo_period_rollup(cases_fact_frame(spark, source_dir), "Country_code", "Date_reported",
                                   "New_cases", build_location_dim(f.country_codes), "region",
                                   build_population_dim(f.population_wide), 1e6, "cases_per_million")


def vaccination_rollup_subregion_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Doses per sub-region by month and by year, with per-hundred rates from summed population."""
    f = feeds(spark, source_dir)
    return build_geo_period_rollup(vaccination_fact_frame(spark, source_dir), "Country_code", "date",
                                   "new_vaccine_doses_administered", build_location_dim(f.country_codes),
                                   "sub_region", build_population_dim(f.population_wide), 100.0,
                                   "doses_per_hundred")


def build_gdp_growth_vs_burden(cases_fact: DataFrame, gdp_growth: DataFrame, population: DataFrame) -> DataFrame:
    """Per country and year: GDP growth beside cases and deaths per million of that year.

    Daily counts of the cases fact, repeated reports once, are summed per country (alpha-3) and
    calendar year and divided by that year's population; countries or
    years without a GDP figure keep a null growth.
    """
    reports = cases_fact.where(F.col("Country_code").isNotNull()).select(
        "Country_code", "Date_reported", "New_cases", "Cumulative_cases", "New_deaths", "Cumulative_deaths").distinct()
    yearly = (reports.groupBy("Country_code", F.year("Date_reported").alias("Year"))
                        .agg(F.sum("New_cases").alias("cases"), F.sum("New_deaths").alias("deaths")))
    gdp = gdp_growth.select(F.col("Country").alias("__g"), F.col("Year").alias("__gy"),
                                               "gdp_growth")
    pop = population.select(F.col("Country").alias("__p"), F.col("Year").alias("__py"),
                                               "population")
    out = (yearly.join(gdp, (F.col("Country_code") == F.col("__g")) & (F.col("Year") == F.col("__gy")), "left")
                 .join(pop, (F.col("Country_code") == F.col("__p")) & (F.col("Year") == F.col("__py")), "left"))
    return out.select("Country_code", F.col("Year").cast("int"), "gdp_growth", "cases", "deaths", "population",
                      per_capita(F.col("cases"), F.col("population"), 1e6).alias("cases_per_million"),
                      per_capita(F.col("deaths"), F.col("population"), 1e6).alias("deaths_per_million"))


def gdp_growth_vs_burden(spark: SparkSession, source_dir: str) -> DataFrame:
    """GDP growth per country and year beside that year's cases and deaths per million."""
    from panelkit.plans.dimensions import build_gdp_growth_dim
    f = feeds(spark, source_dir)
    return build_gdp_growth_vs_burden(cases_fact_frame(spark, source_dir), build_gdp_growth_dim(f.gdp_growth_wide),
                                      build_population_dim(f.population_wide))


def build_vaccination_coverage_by_region(vaccination_fact: DataFrame, location: DataFrame,
                                         population: DataFrame) -> DataFrame:
    """Persons vaccinated per hundred per region and week.

    A country contributes its cumulative persons vaccinated on its latest day
    with a value up to the end of the week (the largest if several rows), so one
    that stops reporting keeps its last value. The region's coverage is the sum
    over its countries divided by their summed population of the week's year.
    Countries without a positive population that year are left out of both sums.
    Countries without a region form the null region.
    """
    rows = vaccination_fact.where(F.col("Country_code").isNotNull()
                                  & F.col("cumulative_persons_vaccinated").isNotNull())
    latest = F.max(F.struct(F.col("date").alias("d"), F.col("cumulative_persons_vaccinated").alias("v")))
    weekly = (rows.groupBy("Country_code", week_start("date").alias("first_week")).agg(latest.alias("__l"))
                  .select("Country_code", "first_week", F.col("__l.v").alias("persons")))
    end = rows.agg(week_start(F.max("date"))).scalar()
    until = F.coalesce(F.date_sub(F.lead("first_week").over(Window.partitionBy("Country_code").orderBy("first_week")), 7), end)
    weekly = weekly.withColumn("__until", until).select("Country_code", "persons", F.explode(
        F.sequence("first_week", "__until", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    loc = location.select(F.col("alpha_3").alias("__code"), "region")
    pop = population.where(F.col("population") > 0).select(F.col("Country").alias("__p"), F.col("Year").alias("__py"),
                                                           F.col("population").alias("__pop"))
    out = (weekly.join(pop, (F.col("Country_code") == F.col("__p")) & (F.year("week_start") == F.col("__py")))
                 .join(loc, F.col("Country_code") == F.col("__code"), "left"))
    grouped = out.groupBy("region", "week_start").agg(F.count(F.lit(1)).alias("countries"),
                                                      F.sum("persons").alias("persons"),
                                                      F.sum("__pop").alias("population"))
    return grouped.withColumn("persons_per_hundred", per_capita(F.col("persons"), F.col("population"), 100.0))


def vaccination_coverage_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly persons vaccinated per hundred per region."""
    f = feeds(spark, source_dir)
    return build_vaccination_coverage_by_region(vaccination_fact_frame(spark, source_dir),
                                                build_location_dim(f.country_codes),
                                                build_population_dim(f.population_wide))
