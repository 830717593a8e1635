"""Sorted output: ordered listings and global row positions without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_panel(df: DataFrame, entity: str, day: str) -> DataFrame:
    """Ascending sort by (entity, day), null entities last, for exported panels."""
    return df.orderBy(F.col(entity).asc_nulls_last(), F.col(day).asc())


def global_position(df: DataFrame, group: str, order: list[str], output: str = "position",
                    tiebreak: list[str] = ()) -> DataFrame:
    """1-based position of every row in the order (group ASC NULLS LAST, order...).

    Rows that tie on all sort keys take consecutive positions, ordered by
    the ``tiebreak`` columns (ascending, nulls first).
    Rather than one window over the whole table, which would run in a
    single task, rows are counted per sort key; a running sum gives each
    key's offset (per group, then across the small table of group totals),
    and only rows that tie on the full key are numbered together.
    """
    keys = [group, *order]
    key_cols = [f"__k{i}" for i in range(len(keys))]
    counts = (df.select(*[F.col(k).alias(c) for k, c in zip(keys, key_cols)])
                .groupBy(*key_cols).agg(F.count(F.lit(1)).alias("__n")))
    g, rest = key_cols[0], key_cols[1:]
    within = Window.partitionBy(g).orderBy(*rest).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__key_offset", F.coalesce(F.sum("__n").over(within), F.lit(0)))
    totals = counts.groupBy(F.col(g).alias("__g")).agg(F.sum("__n").alias("__group_n"))
    across = Window.orderBy(F.col("__g").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("__group_offset", F.coalesce(F.sum("__group_n").over(across), F.lit(0)))
    offsets = counts.join(totals, F.col(g).eqNullSafe(F.col("__g")), "inner").select(
        *key_cols, (F.col("__group_offset") + F.col("__key_offset")).alias("__offset"))
    cond: Column = F.lit(True)
    for k, c in zip(keys, key_cols):
        cond = cond & F.col(k).eqNullSafe(F.col(c))
    joined = df.join(offsets, cond, "inner").drop(*key_cols)
    tie = Window.partitionBy(*keys).orderBy(*([F.col(c).asc_nulls_first() for c in tiebreak] or [F.lit(1)]))
    return joined.withColumn(output, (F.col("__offset") + F.row_number().over(tie)).cast("long")).drop("__offset")


def dense_position(values: DataFrame, column: str, output: str = "position") -> DataFrame:
    """Distinct non-null values of a small listing with their 1-based ascending position.

    Text sorts by Unicode code point (Spark compares UTF-8 bytes). The
    listing is a picker's option list, bounded by the number of entities.
    """
    distinct = values.select(column).where(F.col(column).isNotNull()).distinct()
    return distinct.withColumn(output, F.row_number().over(Window.orderBy(column)).cast("int"))
