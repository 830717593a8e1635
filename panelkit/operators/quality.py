"""Data-quality checks on panels: falling cumulative values and key uniqueness."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.windows import previous_reported


def check_monotonic(df: DataFrame, entity: str, day: str, columns: list[str]) -> DataFrame:
    """Rows whose cumulative value falls below the entity's previous reported value.

    For each entity, measure and day, ``previous_value`` is the measure on
    the latest earlier day that has a non-null value (the largest if several
    rows share that day). One output row per distinct (entity, day, measure,
    value) that is below it; the first report of a series is never flagged.
    All measures are compared in one pass over windows partitioned by the
    entity alone, so the raw rows are shuffled once; only the flagged rows
    are made distinct.
    """
    rows = df.where(F.col(entity).isNotNull()).select(entity, day, *columns)
    rows = previous_reported(rows, entity, day, {c: f"__prev_{c}" for c in columns})
    flagged = F.filter(F.array(*[
        F.when(F.col(c) < F.col(f"__prev_{c}"),
               F.struct(F.lit(c).alias("measure"), F.col(c).cast("long").alias("value"),
                        F.col(f"__prev_{c}").cast("long").alias("previous_value")))
        for c in columns]), lambda x: x.isNotNull())
    out = rows.select(entity, day, F.explode(flagged).alias("__f"))
    return out.select(entity, day, "__f.measure", "__f.value", "__f.previous_value").distinct()


def check_primary_key(df: DataFrame, keys: list[str], rows: str = "rows") -> DataFrame:
    """Key groups that repeat or contain a null; null keys form their own groups."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(rows))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    return counted.where((F.col(rows) > 1) | any_null)


def duplicate_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """For each column, every value held by more than one row: (column, code, rows)."""
    parts = [df.groupBy(F.col(c).alias("code")).agg(F.count(F.lit(1)).alias("rows"))
               .where(F.col("rows") > 1).select(F.lit(c).alias("column"), "code", "rows")
             for c in columns]
    return reduce(DataFrame.unionAll, parts)


def key_conflicts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key group: row count and number of distinct rows (nulls equal to nulls).

    Rows are first counted per distinct row, so the second aggregation only
    sees one row per distinct value; both steps aggregate map-side first.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy(*keys).agg(F.sum("__n").cast("long").alias("rows"),
                                      F.count(F.lit(1)).cast("long").alias("distinct_rows"))


def key_faults(rows: DataFrame, code: str, day: str, compared: list[str], known: DataFrame | None = None) -> DataFrame:
    """Add ``reason``: why a row cannot be kept under the key (``code``, ``day``), or null if it can.

    ``missing code``: the code is null. ``unknown code``: it is not in ``known``, a
    frame with one column. ``conflicting rows``: another row of the same key
    differs in a ``compared`` column, so none of them can be trusted. Rows equal
    in all of these are no conflict. One window per code finds conflicts; null
    codes stay out of it, however many there are.
    """
    keyed = rows.where(F.col(code).isNotNull())
    unknown = F.lit(False)
    if known is not None:
        listed = known.select(F.col(known.columns[0]).alias("__listed")).distinct()
        keyed = keyed.join(listed, F.col(code) == F.col("__listed"), "left")
        unknown = F.col("__listed").isNull()
    same_key, values = Window.partitionBy(code).orderBy(day).rangeBetween(0, 0), F.struct(*compared)
    reason = F.when(unknown, "unknown code").when(
        F.min(values).over(same_key) != F.max(values).over(same_key), "conflicting rows")
    judged = keyed.withColumn("reason", reason).select(*rows.columns, "reason")
    return judged.unionByName(rows.where(F.col(code).isNull()).withColumn("reason", F.lit("missing code")))
