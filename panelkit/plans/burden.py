"""How cases and deaths relate to each other, to vaccination and to policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions.bins import CUMULATIVE_DOSES_PER_HUNDRED
from panelkit.functions.dates import parse_yyyymmdd
from panelkit.functions.numeric import per_capita, safe_ratio
from panelkit.operators.asof import latest_on_or_before
from panelkit.operators.densify import densify_panel
from panelkit.operators.lookups import attach_population, code_lookup, convert_codes
from panelkit.operators.regression import fit_fixed_effects
from panelkit.operators.waves import split_waves
from panelkit.plans.dimensions import POPULATION_CARRY_YEAR, build_population_dim
from panelkit.plans.facts import cases_fact_frame, vaccination_fact_frame
from panelkit.plans.policy import national_stringency, pearson
from panelkit.schemas import POLICY_INDICATORS
from panelkit.sources.feeds import feeds

CUM_DOSES = "cumulative_vaccine_doses_administered"
WEEK = 7
# Longest delay between cases and deaths that is tried, and the days a delay needs to be judged.
LONGEST_DELAY = 42
LEAST_PAIRS = 100


def build_burden_by_vaccination_level(who_daily: DataFrame, vaccination_daily: DataFrame, country_codes: DataFrame,
                                      population: DataFrame) -> DataFrame:
    """Daily cases and deaths per million by month and by the country's doses per hundred on the day.

    Exact repeats of a report count once; countries without a population are left
    out. A country keeps its last published doses until the next ones. A rate's
    population is that of the reports whose count it includes.
    """
    reports = who_daily.where(F.col("Country_code").isNotNull()).repartition("Country_code").distinct()
    doses = vaccination_daily.select(F.col("location_key").alias("Country_code"), F.col("date").alias("Date_reported"),
                                     CUM_DOSES)
    df = latest_on_or_before(reports, doses, "Country_code", "Date_reported", CUM_DOSES)
    df = convert_codes(df, "Country_code", code_lookup(country_codes), drop=("Country",))
    df = attach_population(df, "Country_code", "Date_reported", population, last_year=POPULATION_CARRY_YEAR)
    level = per_capita(F.col(CUM_DOSES), F.col("population"), 100.0)
    groups = df.where(F.col("population") > 0).groupBy(
        F.trunc("Date_reported", "month").alias("month"), CUMULATIVE_DOSES_PER_HUNDRED.label(level).alias("category"))
    sums = []
    for name in ("cases", "deaths"):
        counted = F.col(f"New_{name}") >= 0
        sums += [F.sum(F.when(counted, F.col(f"New_{name}"))).alias(name),
                 F.sum(F.when(counted, F.col("population"))).alias(f"{name}_population")]
    out = groups.agg(F.count(F.lit(1)).alias("reports"), *sums)
    return out.select("month", "category", "reports", "cases", "deaths",
                      *(safe_ratio(F.col(c), F.col(f"{c}_population") / 1e6).alias(f"{c}_per_million")
                        for c in ("cases", "deaths")))


def burden_by_vaccination_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Case and death rates between countries at different vaccination levels, month by month."""
    f = feeds(spark, source_dir)
    return build_burden_by_vaccination_level(f.who_daily, f.vaccination_daily, f.country_codes,
                                             build_population_dim(f.population_wide))


def weekly_sums(who_daily: DataFrame, missing: int = 0) -> DataFrame:
    """Per country and calendar day ``day``: cases and deaths of the seven days ending on it.

    A day's figure is the largest non-negative one of its rows. A sum is null if
    more than ``missing`` of its days have none. Days without a report have rows only
    if some may be missing, since only then can their week have a sum.
    """
    daily = (who_daily.where(F.col("Country_code").isNotNull()).repartition("Country_code")
             .groupBy("Country_code", "Date_reported")
             .agg(*(F.max(F.when(F.col(f"New_{c}") >= 0, F.col(f"New_{c}"))).alias(c) for c in ("cases", "deaths"))))
    if missing:
        span = who_daily.agg(F.struct(F.min("Date_reported").alias("lo"), F.max("Date_reported").alias("hi"))).scalar()
        daily = densify_panel(daily, "Country_code", "Date_reported", span["lo"], F.date_add(span["hi"], missing))
    daily = daily.withColumn("day", F.unix_date("Date_reported"))
    week = Window.partitionBy("Country_code").orderBy("day").rangeBetween(1 - WEEK, 0)
    return daily.withColumns({f"weekly_{c}": F.when(F.count(c).over(week) >= WEEK - missing, F.sum(c).over(week))
                              for c in ("cases", "deaths")})


def build_death_delay(who_daily: DataFrame, longest: int = LONGEST_DELAY, least_pairs: int = LEAST_PAIRS) -> DataFrame:
    """Delay at which each country's weekly deaths follow its weekly cases most closely.

    Every day gathers the weekly deaths of the following ``longest`` days from one
    window, and all delays are correlated in one aggregation that combines before
    it shuffles. Correlations that differ by rounding only count as equal, and the
    shortest delay wins.
    """
    ahead = Window.partitionBy("Country_code").orderBy("day").rangeBetween(0, longest)
    later = F.collect_list(F.when(F.col("weekly_deaths").isNotNull(), F.struct("day", "weekly_deaths"))).over(ahead)
    pairs = (weekly_sums(who_daily).withColumn("later", later).where(F.col("weekly_cases").isNotNull())
             .select("Country_code", "day", F.col("weekly_cases").alias("c"), F.explode("later").alias("later"))
             .select("Country_code", (F.col("later.day") - F.col("day")).alias("delay_days"), "c",
                     F.col("later.weekly_deaths").alias("d")))
    varies = (F.min("c") < F.max("c")) & (F.min("d") < F.max("d"))
    delays = (pairs.groupBy("Country_code", "delay_days")
              .agg(pearson("c", "d").alias("correlation"), F.count(F.lit(1)).alias("pairs"),
                   safe_ratio(F.sum("d"), F.sum("c")).alias("fatality"), varies.alias("varies"))
              .where(F.col("varies") & (F.col("pairs") >= least_pairs)))
    closest = F.struct(F.round("correlation", 12), -F.col("delay_days"))
    best = delays.groupBy("Country_code").agg(
        F.max_by(F.struct("delay_days", "correlation", "pairs", "fatality"), closest).alias("best"))
    return best.select("Country_code", "best.*")


def death_delay_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days by which each country's deaths trailed its cases, and the share of cases that ended in death."""
    return build_death_delay(feeds(spark, source_dir).who_daily)


def build_burden_around_policy_steps(policy: DataFrame, who_daily: DataFrame, country_codes: DataFrame,
                                     before: int = 14, after: int = 42) -> DataFrame:
    """Median ratio of weekly cases and deaths, from ``before`` days before to ``after`` days after a level was raised.

    A step is a day whose national level exceeds that of the day before. Each
    ratio compares a day with the day of the step in the same country. Steps are few;
    each meets only the days around it, by country.
    """
    levels = (policy.where(F.col("Jurisdiction") == "NAT_TOTAL").withColumn("day", F.unix_date(parse_yyyymmdd("Date")))
              .groupBy("CountryCode", "day").agg(*(F.max(c).alias(c) for c in POLICY_INDICATORS)))
    yesterday = Window.partitionBy("CountryCode").orderBy("day").rangeBetween(-1, -1)
    levels = levels.withColumns({f"__{c}": F.max(c).over(yesterday) for c in POLICY_INDICATORS})
    raised = F.array_compact(F.array(*(F.when(F.col(c) > F.col(f"__{c}"), F.lit(c)) for c in POLICY_INDICATORS)))
    steps = levels.select("CountryCode", "day", F.explode(raised).alias("indicator"))
    alpha_3 = country_codes.select(F.col("alpha_2").alias("Country_code"), F.col("alpha_3").alias("CountryCode"))
    weekly = weekly_sums(who_daily, missing=1).select("Country_code", "day", "weekly_cases", "weekly_deaths")
    around = Window.partitionBy("Country_code").orderBy("day").rangeBetween(-before, after)
    weekly = weekly.withColumn("around", F.collect_list(F.struct("day", "weekly_cases", "weekly_deaths")).over(around))
    pairs = (steps.join(weekly.join(alpha_3, "Country_code"), ["CountryCode", "day"])
             .select("indicator", "day", "weekly_cases", "weekly_deaths", F.explode("around").alias("then")))
    ratios = pairs.select("indicator", (F.col("then.day") - F.col("day")).alias("offset_days"), *(
        F.when(F.col(f"weekly_{c}") > 0, F.col(f"then.weekly_{c}") / F.col(f"weekly_{c}")).alias(c) for c in ("cases", "deaths")))
    return ratios.groupBy("indicator", "offset_days").agg(
        F.count("cases").alias("case_steps"), F.median("cases").alias("cases_ratio"),
        F.count("deaths").alias("death_steps"), F.median("deaths").alias("deaths_ratio")).where("case_steps > 0")


def burden_around_policy_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """How weekly cases and deaths ran before and after countries raised each policy level."""
    f = feeds(spark, source_dir)
    return build_burden_around_policy_steps(f.policy_daily, f.who_daily, f.country_codes)


def latest_value(fact: DataFrame, day: str, value: str, name: str) -> DataFrame:
    """Each country's non-null ``value`` on its latest day with one, the largest if rows differ."""
    latest = F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(day), F.col(value).alias("value"))))
    return fact.groupBy("Country_code").agg(latest["value"].alias(name))


def build_country_scorecard(country_codes: DataFrame, cases_fact: DataFrame, vaccination_fact: DataFrame,
                            policy: DataFrame) -> DataFrame:
    """Latest cases, deaths and doses relative to population of every listed country, with ranks and mean stringency."""
    out = country_codes.select(F.col("name").alias("Country_name"), F.col("alpha_3").alias("Country_code"))
    cases = latest_value(cases_fact, "Date_reported", "Cumulative_cases_per_million", "cases_per_million")
    deaths = latest_value(cases_fact, "Date_reported", "Cumulative_deaths_per_million", "deaths_per_million")
    doses = latest_value(vaccination_fact, "date", f"{CUM_DOSES}_per_hundred", "doses_per_hundred")
    stringency = national_stringency(policy).groupBy("Country_code").agg(F.avg("s").alias("mean_stringency"))
    for part in (cases, deaths, doses, stringency):
        out = out.join(part, "Country_code", "left")
    # One row per country: the ranking window holds no more than the country list.
    ranks = {f"{m}_rank": F.when(F.col(c).isNotNull(), F.rank().over(Window.orderBy(F.col(c).desc_nulls_last())))
             for m, c in (("cases", "cases_per_million"), ("deaths", "deaths_per_million"), ("doses", "doses_per_hundred"))}
    return out.withColumns(ranks).select("Country_name", "Country_code", "cases_per_million", "cases_rank",
                                         "deaths_per_million", "deaths_rank", "doses_per_hundred", "doses_rank",
                                         "mean_stringency")


def country_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """All countries ranked by cases, deaths and vaccinations relative to population."""
    f = feeds(spark, source_dir)
    return build_country_scorecard(f.country_codes, cases_fact_frame(spark, source_dir),
                                   vaccination_fact_frame(spark, source_dir), f.policy_daily)


def build_epidemic_waves(who_daily: DataFrame, least: int = 100) -> DataFrame:
    """Waves of each country's weekly cases, with the cases and deaths of each.

    One day of a week may lack a report. Waves follow each other without gaps from
    the country's first report to its last.
    """
    span = who_daily.groupBy("Country_code").agg(F.min("Date_reported").alias("__from"), F.max("Date_reported").alias("__to"))
    weekly = weekly_sums(who_daily, missing=1).join(span, "Country_code").where(
        F.col("Date_reported").between(F.col("__from"), F.col("__to")))
    waves = split_waves(weekly, "Country_code", "Date_reported", "weekly_cases", ["cases", "deaths"], least)
    return waves.withColumnRenamed("height", "peak_weekly_cases")


def epidemic_waves(spark: SparkSession, source_dir: str) -> DataFrame:
    """The waves of each country's epidemic, to see how it spread and how waves compare."""
    return build_epidemic_waves(feeds(spark, source_dir).who_daily)


def build_vaccination_policy_effect(cases_fact: DataFrame, vaccination_fact: DataFrame, policy: DataFrame,
                                    delay: int = 14) -> DataFrame:
    """How cases and deaths per million ``delay`` days later change with people fully vaccinated and with stringency.

    Constants per country and per day take out lasting differences between
    countries and worldwide waves.
    """
    persons = 100 * F.col("cumulative_persons_fully_vaccinated") / F.when(F.col("population") > 0, F.col("population"))
    vaccinated = vaccination_fact.where(F.col("Country_code").isNotNull()).groupBy(
        "Country_code", F.col("date").alias("day")).agg(F.max(persons).alias("fully_vaccinated"))
    outcomes = cases_fact.where(F.col("Country_code").isNotNull()).groupBy(
        "Country_code", F.date_sub("Date_reported", delay).alias("day")).agg(
        F.max("New_cases_per_million").alias("cases"), F.max("New_deaths_per_million").alias("deaths"))
    # Read once for each outcome's averages and sums, so the facts behind it are built once.
    panel = vaccinated.join(national_stringency(policy).withColumnRenamed("s", "stringency"), ["Country_code", "day"]).join(
        outcomes, ["Country_code", "day"]).checkpoint()
    influences, out = ["fully_vaccinated", "stringency"], []
    for outcome in ("cases", "deaths"):
        fit = fit_fixed_effects(panel, "Country_code", "day", outcome, influences)
        out += [(outcome, *row, fit.observations, fit.entities) for row in zip(influences, fit.coefficients, fit.errors)]
    return panel.sparkSession.createDataFrame(
        out, "outcome string, influence string, coefficient double, standard_error double, observations long, countries long")


def vaccination_policy_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated effect of vaccination and policy stringency on cases and deaths two weeks later."""
    return build_vaccination_policy_effect(cases_fact_frame(spark, source_dir), vaccination_fact_frame(spark, source_dir),
                                           feeds(spark, source_dir).policy_daily)
