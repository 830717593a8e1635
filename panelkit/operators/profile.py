"""What the columns of a table hold, counted in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType


def type_name(dtype: DataType) -> str:
    """Plain name of a column type: string, long, int, double or date."""
    return {"integer": "int"}.get(dtype.typeName(), dtype.typeName())


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: ``position`` from 1, name, type, the table's ``rows`` and the ``filled`` (non-null) ones."""
    found = [F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("column_name"),
                      F.lit(type_name(f.dataType)).alias("column_type"), F.count(F.col(f"`{f.name}`")).alias("filled"))
             for i, f in enumerate(df.schema.fields, 1)]
    counted = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*found).alias("columns"))
    return counted.select("rows", F.inline("columns"))


def profile_values(df: DataFrame) -> DataFrame:
    """Like :func:`profile_columns`, with ``distinct_values`` and ``total`` per column.

    ``total`` is the sum of a number column or the characters of a text column, and null
    for others and for columns without values. Every value becomes a small row of its
    own and equal ones are counted before the shuffle, so no wide row is copied per column.
    """
    cells, columns = [], []
    for i, f in enumerate(df.schema.fields, 1):
        column, number = F.col(f"`{f.name}`"), isinstance(f.dataType, NumericType)
        cells.append(F.struct(F.lit(i).alias("position"), F.when(F.lit(not number), column.cast("string")).alias("text"),
                              (column.cast("double") if number else F.lit(None).cast("double")).alias("number")))
        columns.append((i, f.name, type_name(f.dataType), isinstance(f.dataType, StringType)))
    counted = df.select(F.inline(F.array(*cells))).groupBy("position", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    described = df.sparkSession.createDataFrame(columns, "position int, column_name string, column_type string, is_text boolean")
    known = F.col("text").isNotNull() | F.col("number").isNotNull()
    size = F.when(F.col("is_text"), F.length("text").cast("double")).otherwise(F.col("number"))
    return described.join(counted, "position", "left").groupBy("position", "column_name", "column_type").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("filled"),
        F.count_if(known).alias("distinct_values"), F.sum(size * F.col("n")).alias("total"))
