"""Runs of consecutive days (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_runs(days: DataFrame, entity: list[str], day: str) -> DataFrame:
    """Maximal runs of consecutive calendar days per entity.

    ``days`` holds one row per (entity, day). A day minus its position in
    the entity's ordered days is constant within a run, so one window and
    one aggregation find every run: (entity, start_date, end_date, days).
    """
    w = Window.partitionBy(*entity).orderBy(day)
    islands = days.withColumn("__run", F.date_sub(F.col(day), F.row_number().over(w).cast("int")))
    return (islands.groupBy(*entity, "__run")
                   .agg(F.min(day).alias("start_date"), F.max(day).alias("end_date"),
                        F.count(F.lit(1)).cast("int").alias("days"))
                   .drop("__run"))
