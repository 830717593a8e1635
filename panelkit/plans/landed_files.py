"""The raw zone's file formats: feeds landed as CSV or as JSON arrays, and read back with their declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit import schemas
from panelkit.operators.clean import empty_to_null
from panelkit.operators.profile import profile_values
from panelkit.plans.common import job_warehouse
from panelkit.sources.feeds import feeds, read_csv, read_json_array
from panelkit.sources.sinks import write_csv

OBJECTS_PER_FILE = 50


def land_csv(df: DataFrame, path: str) -> DataFrame:
    """Replace the CSV dataset at ``path`` by ``df``, columns reversed, and read it back as ``df``'s columns.

    Empty text is written like a null and comes back as one. Everything else
    returns unchanged, line breaks and quotes inside text included.
    """
    texts = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    write_csv(empty_to_null(df, texts).select(*reversed(df.columns)), path)
    return read_csv(df.sparkSession, path, df.schema, multi_line=True)


def scan_csv_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the six feeds as CSV, read them back and describe every column of what was read."""
    wh, f = job_warehouse(spark, source_dir, "scan_csv_feeds"), feeds(spark, source_dir)
    return reduce(DataFrame.unionAll, [
        profile_values(land_csv(f.read(name), wh.path(f"{name}_csv"))).select(
            F.lit(name).alias("feed"), "column_name", "column_type", "rows", "filled", "distinct_values", "total")
        for name in schemas.FEEDS])


def scan_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The case feed landed as CSV, read back with its declared schema."""
    path = job_warehouse(spark, source_dir, "scan_csv").path("who_daily_csv")
    write_csv(feeds(spark, source_dir).who_daily, path)
    return read_csv(spark, path, schemas.WHO_DAILY)


def scan_json_array(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country list landed as files that each hold a short JSON array, read back with its declared schema."""
    path = job_warehouse(spark, source_dir, "scan_json_array").path("countries_json")
    countries = feeds(spark, source_dir).country_codes
    files = countries.count() // OBJECTS_PER_FILE + 1
    arrays = (countries.select(F.pmod(F.xxhash64(*countries.columns), F.lit(files)).alias("file"),
                               F.to_json(F.struct(*countries.columns)).alias("object"))
              .groupBy("file").agg(F.concat(F.lit("["), F.concat_ws(",", F.collect_list("object")), F.lit("]")).alias("value")))
    arrays.select("value").write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
    return read_json_array(spark, path, schemas.COUNTRY_CODES)
