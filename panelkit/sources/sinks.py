"""Writers: raw snapshots, warehouse tables, CSV extracts and JSON documents.

Every writer replaces its target as a whole (``mode("overwrite")``), so a
rerun, or a rerun after a failed run, leaves the same rows and never
appends to an earlier run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_ROWS_PER_FILE = 100_000


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a raw Parquet snapshot completely."""
    df.write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Scan a raw snapshot, dropping a document store's ``_id`` if present."""
    df = spark.read.parquet(path)
    return df.drop("_id") if "_id" in df.columns else df


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a warehouse table (schema included) and return a scan of it."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace a CSV folder with a header; days as ``yyyy-MM-dd``, nulls as empty fields.

    Text with quotes, commas or line breaks is quoted, and quotes inside it are doubled.
    A file with line breaks inside text is read by one task, so files are kept small.
    """
    (df.write.mode("overwrite").option("maxRecordsPerFile", CSV_ROWS_PER_FILE).option("header", True).option("dateFormat", "yyyy-MM-dd")
       .option("nullValue", "").option("emptyValue", '""').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def to_documents(df: DataFrame, doc: str = "doc", keep: tuple[str, ...] = ()) -> DataFrame:
    """One JSON object per row, keyed by column name, with nulls written as JSON null.

    Columns named in ``keep`` stay beside the object instead.
    """
    fields = [c for c in df.columns if c not in keep]
    return df.select(*keep, F.to_json(F.struct(*fields), {"ignoreNullFields": "false",
                                                          "dateFormat": "yyyy-MM-dd"}).alias(doc))


def query_tables(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run a ``SELECT`` over named DataFrames: ``{name}`` in the text stands for the frame of that name.

    The names belong to this query alone, so other queries of the session may use them too.
    """
    return spark.sql(sql, **tables)
