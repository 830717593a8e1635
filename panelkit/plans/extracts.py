"""Dashboard extracts of the facts, and document and sorted exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from panelkit.operators.ordering import dense_position, global_position
from panelkit.plans.common import Warehouse, job_warehouse
from panelkit.plans.facts import cases_fact_frame, vaccination_fact_frame
from panelkit.sources.feeds import feeds, read_csv
from panelkit.sources.sinks import to_documents, write_csv

CASES_EXTRACT_COLUMNS = [
    "Date_reported", "Country_code", "Country_name", "New_cases_per_million", "Cumulative_cases_per_million",
    "New_deaths_per_million", "Cumulative_deaths_per_million", "Weekly_pct_growth_cases",
    "Weekly_pct_growth_deaths",
]
VACCINATION_EXTRACT_COLUMNS = [
    "date", "Country_code", "Country_name", "new_vaccine_doses_administered_per_hundred",
    "cumulative_vaccine_doses_administered_per_hundred",
]


def _schema(columns: list[str]) -> StructType:
    def dtype(name):
        if name in ("Date_reported", "date"):
            return DateType()
        if name in ("Country_code", "Country_name"):
            return StringType()
        return DoubleType()
    return StructType([StructField(c, dtype(c), True) for c in columns])


CASES_EXTRACT_SCHEMA = _schema(CASES_EXTRACT_COLUMNS)
VACCINATION_EXTRACT_SCHEMA = _schema(VACCINATION_EXTRACT_COLUMNS)


def build_cases_extract(cases_fact: DataFrame) -> DataFrame:
    """The nine dashboard columns of the cases fact."""
    return cases_fact.select(*CASES_EXTRACT_COLUMNS)


def build_vaccination_extract(vaccination_fact: DataFrame) -> DataFrame:
    """Date, code, name and daily and cumulative doses per hundred of the vaccination fact."""
    return vaccination_fact.select(*VACCINATION_EXTRACT_COLUMNS)


def export_extract(spark: SparkSession, stored_fact: DataFrame, build, schema: StructType, path: str) -> DataFrame:
    """Write an extract of a stored fact as CSV and return a scan of the file."""
    write_csv(build(stored_fact), path)
    return read_csv(spark, path, schema)


def cases_extract_frame(spark: SparkSession, source_dir: str, alpha3=None, names=None) -> DataFrame:
    """Lazy cases extract (same rows as the CSV export), optionally for some countries only."""
    return build_cases_extract(cases_fact_frame(spark, source_dir, alpha3, names))


def vaccination_extract_frame(spark: SparkSession, source_dir: str, alpha3=None) -> DataFrame:
    """Lazy vaccination extract (same rows as the CSV export), optionally for some countries only."""
    return build_vaccination_extract(vaccination_fact_frame(spark, source_dir, alpha3))


def cases_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the cases fact, export its extract from the stored table as CSV, return the CSV rows."""
    wh: Warehouse = job_warehouse(spark, source_dir, "cases_extract")
    stored = wh.replace(cases_fact_frame(spark, source_dir), "cases_fact")
    return export_extract(spark, stored, build_cases_extract, CASES_EXTRACT_SCHEMA, wh.path("cases_extract_csv"))


def vaccination_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the vaccination fact, export its extract as CSV, return the CSV rows."""
    wh = job_warehouse(spark, source_dir, "vaccination_extract")
    stored = wh.replace(vaccination_fact_frame(spark, source_dir), "vaccination_fact")
    return export_extract(spark, stored, build_vaccination_extract, VACCINATION_EXTRACT_SCHEMA,
                          wh.path("vaccination_extract_csv"))


def build_entity_options(extract: DataFrame, name: str = "Country_name") -> DataFrame:
    """Sorted distinct non-null names offered by the dashboard's country picker."""
    return dense_position(extract, name)


def entity_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Country picker options: distinct names of the cases extract with their sorted position."""
    return build_entity_options(cases_extract_frame(spark, source_dir))


def build_sort_panel(extract: DataFrame) -> DataFrame:
    """Cases extract rows with their position in (code ASC NULLS LAST, date) order."""
    df = extract.select("Country_code", "Date_reported", "Country_name", "New_cases_per_million")
    return global_position(df, "Country_code", ["Date_reported"],
                           tiebreak=["Country_name", "New_cases_per_million"]).select(
        "position", "Country_code", "Date_reported", "Country_name", "New_cases_per_million")


def sort_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases extract ordered by country code and day, nulls last, with explicit positions."""
    return build_sort_panel(cases_extract_frame(spark, source_dir))


def build_documents(who_daily: DataFrame) -> DataFrame:
    """One JSON document per case report row, every column as a key, nulls as JSON null."""
    return to_documents(who_daily.select("Date_reported", "Country_code", "Country", "WHO_region", "New_cases",
                                         "Cumulative_cases", "New_deaths", "Cumulative_deaths"))


def rows_to_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every case report row as a JSON-lines document folder and return the documents."""
    wh = job_warehouse(spark, source_dir, "rows_to_documents")
    path = wh.path("cases_documents")
    build_documents(feeds(spark, source_dir).who_daily).write.mode("overwrite").text(path)
    return spark.read.text(path).select(F.col("value").alias("doc"))
