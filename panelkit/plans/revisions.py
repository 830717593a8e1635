"""Bring a stored fact up to a new download by rewriting only what changed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTH = "_month"


def row_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of which ``new`` holds more or fewer copies than ``stored``: ``change`` is added or removed, ``times`` how often.

    Nulls equal nulls. Both sides are counted in one aggregation, which combines before it shuffles.
    """
    both = stored.withColumn("__n", F.lit(-1)).unionByName(new.withColumn("__n", F.lit(1)))
    changed = both.groupBy(*new.columns).agg(F.sum("__n").alias("__n")).where("__n != 0")
    return changed.select(F.when(F.col("__n") > 0, "added").otherwise("removed").alias("change"),
                          F.abs("__n").cast("int").alias("times"), *new.columns)


def refresh_fact(new: DataFrame, path: str, day: str) -> DataFrame:
    """Make the fact table at ``path`` equal to ``new`` and return every row added or removed, once per copy.

    The table is partitioned by month of ``day``, and only months with a changed row
    are written again. An unchanged fact writes nothing and logs no rows. After a
    stop midway the next run compares with what is stored by then and finishes the rest.
    The first run stores the whole fact and logs all of it as added.
    """
    spark = new.sparkSession
    new = new.withColumn(MONTH, F.date_format(day, "yyyy-MM"))
    try:
        stored = spark.read.schema(new.schema).parquet(path)
    except AnalysisException:
        stored = new.where("false")
    # The log is settled before the table it was compared with changes.
    log = row_changes(stored, new).checkpoint()
    months = [row[0] for row in log.select(MONTH).distinct().collect()]
    if months:
        kept = new.where(F.col(MONTH).isin(months))
        kept.repartition(MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    copies = F.explode(F.array_repeat(F.lit(1), F.col("times")))
    return log.select("*", copies.alias("__copy")).drop("__copy", "times", MONTH)
