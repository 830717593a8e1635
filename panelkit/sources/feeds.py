"""Scans of the source feeds with declared schemas.

Feeds land as Parquet (one folder or file per feed), CSV with a header, or a
JSON array of flat objects. Every reader takes the declared schema from
:mod:`panelkit.schemas`; CSV columns are matched to it by their header names,
whatever their order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from panelkit import schemas


def feed_path(source_dir: str, name: str) -> str:
    """Location of feed ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_parquet_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet scan with a declared schema; a type mismatch fails the read."""
    return spark.read.schema(schema).parquet(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             null_tokens: tuple[str, ...] = (), multi_line: bool = False) -> DataFrame:
    """CSV with a header row.

    With a schema, its columns are found by header name and returned in the
    schema's order; columns it doesn't name are left out. A missing column, a file
    whose header differs from the first one's, and a field that doesn't fit its
    type fail the read. Dates are ``yyyy-MM-dd``. Without a schema, types are
    inferred. Only empty fields are null unless ``null_tokens`` names more, so the
    code ``NA`` stays text. Line breaks inside quoted text need ``multi_line``;
    each file is then read by one task, so land large feeds as many files.
    """
    reader = (spark.read.option("header", True).option("dateFormat", "yyyy-MM-dd").option("mode", "FAILFAST")
              .option("escape", '"').option("multiLine", multi_line))
    if schema is not None:
        header = reader.csv(path).columns
        missing = [name for name in schema.names if name not in header]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        found = StructType([schema[c] if c in schema.names else StructField(c, StringType()) for c in header])
        df = reader.schema(found).option("enforceSchema", False).csv(path).select(*(f"`{c}`" for c in schema.names))
    else:
        df = reader.option("inferSchema", True).csv(path)
    if null_tokens:
        from pyspark.sql import functions as F
        string_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        df = df.withColumns({c: F.when(~F.col(c).isin(list(null_tokens)), F.col(c)) for c in string_cols})
    return df


def read_json_array(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A JSON file holding one array of flat objects, one row per object."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_indicator(spark: SparkSession, path: str, years: list[int], ids: tuple[str, ...] = ("economy", "Country")) -> DataFrame:
    """A landed wide yearly indicator restricted to the id columns and ``YRyyyy`` of ``years``."""
    df = read_parquet_feed(spark, path, schemas.INDICATOR_WIDE)
    return df.select(*ids, *[f"YR{y}" for y in years])


@dataclass
class Feeds:
    """The six source feeds of one input folder, read lazily with declared schemas."""

    spark: SparkSession
    source_dir: str

    def read(self, name: str) -> DataFrame:
        return read_parquet_feed(self.spark, feed_path(self.source_dir, name), schemas.FEEDS[name])

    @property
    def who_daily(self) -> DataFrame:
        return self.read("who_daily")

    @property
    def vaccination_daily(self) -> DataFrame:
        return self.read("vaccination_daily")

    @property
    def policy_daily(self) -> DataFrame:
        return self.read("policy_daily")

    @property
    def country_codes(self) -> DataFrame:
        return self.read("country_codes")

    @property
    def population_wide(self) -> DataFrame:
        return self.read("population_wide")

    @property
    def gdp_growth_wide(self) -> DataFrame:
        return self.read("gdp_growth_wide")

    @property
    def location_population(self) -> DataFrame:
        """Populations of sub-national locations, which only the regional reports need."""
        return read_parquet_feed(self.spark, feed_path(self.source_dir, "location_population"), schemas.LOCATION_POPULATION)


def feeds(spark: SparkSession, source_dir: str) -> Feeds:
    return Feeds(spark, source_dir)
