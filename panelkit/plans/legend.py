"""Legends of the eight animated maps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions.bins import PRESETS, RAMPS
from panelkit.operators.windows import interpolate_linear
from panelkit.plans.extracts import cases_extract_frame, vaccination_extract_frame

CUM_DOSES = "cumulative_vaccine_doses_administered_per_hundred"


def count_labels(extract: DataFrame, day: str) -> DataFrame:
    """Country-days under each label of every map measure that ``extract`` has; a country and day count once per label."""
    shown = [F.struct(F.lit(measure).alias("measure"), spec.label(measure).alias("category"))
             for measure, spec in PRESETS.items() if measure in extract.columns]
    labels = extract.where(F.col("Country_code").isNotNull()).select("Country_code", day, F.inline(F.array(*shown)))
    return labels.distinct().groupBy("measure", "category").agg(F.count(F.lit(1)).alias("country_days"))


def build_map_legend(spark: SparkSession, cases_extract: DataFrame, vaccination_extract: DataFrame) -> DataFrame:
    """Every label of every map with its position, colour and country-days; unused labels have none.

    Gaps in cumulative doses are filled as the map fills them.
    """
    doses = interpolate_linear(vaccination_extract, "Country_code", ["date", F.col(CUM_DOSES).asc_nulls_first()],
                               CUM_DOSES, "__filled").withColumn(CUM_DOSES, F.col("__filled"))
    counts = count_labels(cases_extract, "Date_reported").unionAll(count_labels(doses, "date"))
    legend = spark.createDataFrame(
        [(measure, i, label, spec.colors(RAMPS[measure])[label])
         for measure, spec in PRESETS.items() for i, label in enumerate(spec.labels(), 1)],
        "measure string, position int, category string, color string")
    return legend.join(counts, ["measure", "category"], "left").select(
        "measure", "position", "category", "color", F.coalesce("country_days", F.lit(0)).alias("country_days"))


def map_legend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bin labels of the eight animated maps in order, with colours and how often each occurs."""
    return build_map_legend(spark, cases_extract_frame(spark, source_dir), vaccination_extract_frame(spark, source_dir))
