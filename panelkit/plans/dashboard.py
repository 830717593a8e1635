"""Datasets behind the dashboard's charts: animated maps, trend lines and the comparison panel.

The charts themselves are drawn elsewhere; these jobs return the rows to
draw, with widget values (measure, chosen countries) as arguments.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import bins
from panelkit.functions.dates import date_to_text
from panelkit.operators.densify import entity_date_grid
from panelkit.operators.frames import pad_frames, prefix_frames
from panelkit.operators.windows import interpolate_linear
from panelkit.plans.common import job_warehouse
from panelkit.plans.extracts import cases_extract_frame, vaccination_extract_frame
from panelkit.sources.feeds import feeds

# Initial selections of the dashboard's widgets.
TREND_COUNTRIES = ("Federated Provinces of Arvenland", "Republic of Nalvora")
TREND_MEASURE = "New_cases_per_million"
TREND_ANCHOR = "ARV"
COMPARISON_CODES = ("ARV", "NLV")


def build_map_rows(extract: DataFrame, measure: str, day: str, labeller: bins.BinSpec | Callable[[Column], Column],
                   interpolate: bool = False, entity: str = "Country_code", name: str = "Country_name") -> DataFrame:
    """Bin one measure per entity and day.

    ``labeller`` is a :class:`~panelkit.functions.bins.BinSpec` or any
    ``Column -> Column`` function. With ``interpolate``, gaps of the measure
    are first filled linearly per entity by row position.
    """
    df = extract.select(entity, name, day, measure)
    if interpolate:
        df = interpolate_linear(df, entity, [day, F.col(measure).asc_nulls_first()], measure, "__filled")
        df = df.withColumn(measure, F.col("__filled")).drop("__filled")
    label = labeller.label if isinstance(labeller, bins.BinSpec) else labeller
    return df.select(date_to_text(day).alias(day), entity, name, measure, label(F.col(measure)).alias("category"))


def store_map_frames(spark: SparkSession, source_dir: str, measure: str) -> DataFrame:
    """Store the binned rows of one map measure and pad every day with every observed bin.

    Padding needs the observed days and bins besides the rows themselves. It
    reads them from the stored rows, so the fact is built once.
    """
    doses = "vaccine" in measure
    extract = (vaccination_extract_frame if doses else cases_extract_frame)(spark, source_dir)
    day = "date" if doses else "Date_reported"
    rows = build_map_rows(extract, measure, day, bins.PRESETS[measure], interpolate=measure.startswith("cumulative_vaccine"))
    stored = job_warehouse(spark, source_dir, "map_frames").replace(rows, measure)
    return pad_frames(stored, day, "category")


def map_frames_new_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animated-map rows of new cases per million in bins, padded per day."""
    return store_map_frames(spark, source_dir, "New_cases_per_million")


def map_frames_case_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animated-map rows of weekly case growth in percent bins, padded per day."""
    return store_map_frames(spark, source_dir, "Weekly_pct_growth_cases")


def map_frames_death_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animated-map rows of weekly death growth in percent bins, padded per day."""
    return store_map_frames(spark, source_dir, "Weekly_pct_growth_deaths")


def map_frames_cumulative_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animated-map rows of cumulative doses per hundred, gaps filled per country, binned and padded."""
    return store_map_frames(spark, source_dir, "cumulative_vaccine_doses_administered_per_hundred")


def map_frames_cumulative_cases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animated-map rows of cumulative cases per million in bins, padded per day."""
    return store_map_frames(spark, source_dir, "Cumulative_cases_per_million")


def map_frames_cumulative_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animated-map rows of cumulative deaths per million in bins, padded per day."""
    return store_map_frames(spark, source_dir, "Cumulative_deaths_per_million")


def map_frames_new_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animated-map rows of new deaths per million in bins, padded per day."""
    return store_map_frames(spark, source_dir, "New_deaths_per_million")


def map_frames_new_doses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Animated-map rows of new doses per hundred in bins, padded per day (no gap filling)."""
    return store_map_frames(spark, source_dir, "new_vaccine_doses_administered_per_hundred")


def build_trend_series(extract: DataFrame, names, measure: str = TREND_MEASURE, anchor: str = TREND_ANCHOR,
                       entity: str = "Country_code", name: str = "Country_name",
                       day: str = "Date_reported") -> DataFrame:
    """Series of the chosen countries with the first frame showing each point and shared bounds.

    The frame count is the anchor country's number of rows; axis bounds
    cover every row of the chosen countries. Counts and bounds are scalar
    subqueries, so they reach every row without a join.
    """
    chosen = extract.where(F.col(name).isin(list(names)) & F.col(entity).isNotNull()).select(entity).distinct()
    rows = extract.join(chosen, entity, "left_semi").select(entity, name, day, F.col(measure).alias("value"))
    frames = extract.agg(F.count_if(F.col(entity) == F.lit(anchor)).cast("long")).scalar()
    bounds = rows.agg(F.struct(F.max("value").alias("y"), F.min(day).alias("lo"), F.max(day).alias("hi"))).scalar()
    y_max, date_min, date_max = bounds.getField("y"), bounds.getField("lo"), bounds.getField("hi")
    framed = prefix_frames(rows.withColumn("frames", frames), entity, [day, F.col("value").asc_nulls_first()])
    return framed.select(entity, name, day, "value", "first_frame", "frames", y_max.alias("y_max"),
                         date_min.alias("date_min"), date_max.alias("date_max"))


def trend_series(spark: SparkSession, source_dir: str, names=TREND_COUNTRIES, anchor: str = TREND_ANCHOR,
                 measure: str = TREND_MEASURE) -> DataFrame:
    """Animated trend-line rows for the chosen countries (by default the dashboard's initial selection).

    Only the chosen countries' and the anchor's series are built.
    """
    extract = cases_extract_frame(spark, source_dir, alpha3=[anchor], names=list(names))
    return build_trend_series(extract, names, measure, anchor)


def build_comparison_panel(spark: SparkSession, cases: DataFrame, vaccinations: DataFrame, codes,
                           axis: DataFrame | None = None) -> DataFrame:
    """Doses, cases and deaths of the chosen countries on every day of the cases axis.

    Each chosen code gets every day from the first to the last case report
    of any country (``axis``: a frame with a ``Date_reported`` column, by
    default ``cases``); each day holds its vaccination rows (or one null
    row), each paired with the day's case rows (or nulls).
    """
    codes = list(codes)
    axis = cases if axis is None else axis
    span = axis.agg(F.struct(F.min("Date_reported").alias("lo"), F.max("Date_reported").alias("hi"))).scalar()
    lo, hi = span.getField("lo"), span.getField("hi")
    chosen = spark.createDataFrame([(c,) for c in codes], "Country_code string")
    grid = entity_date_grid(chosen, "Country_code", "date", lo, hi)
    vac = vaccinations.where(F.col("Country_code").isin(codes)).select(
        "Country_code", "date", "cumulative_vaccine_doses_administered_per_hundred")
    cas = cases.where(F.col("Country_code").isin(codes)).select(
        "Country_code", F.col("Date_reported").alias("date"), "New_cases_per_million", "New_deaths_per_million")
    out = grid.join(vac, ["Country_code", "date"], "left").join(cas, ["Country_code", "date"], "left")
    return out.select("Country_code", "date", "cumulative_vaccine_doses_administered_per_hundred",
                      "New_cases_per_million", "New_deaths_per_million")


def comparison_panel(spark: SparkSession, source_dir: str, codes=COMPARISON_CODES) -> DataFrame:
    """Comparison panel for the chosen countries (by default the dashboard's).

    Only the chosen countries' series are built; the date axis spans every
    case report of the feed.
    """
    codes = list(codes)
    return build_comparison_panel(spark, cases_extract_frame(spark, source_dir, alpha3=codes),
                                  vaccination_extract_frame(spark, source_dir, alpha3=codes), codes,
                                  axis=feeds(spark, source_dir).who_daily)
