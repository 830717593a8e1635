"""As-of lookup: the latest value known on each row's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_on_or_before(df: DataFrame, values: DataFrame, entity: str, day: str, value: str) -> DataFrame:
    """Add ``value``: the entity's latest non-null one in ``values`` dated on or before the row's day.

    ``values`` has the columns ``entity``, ``day`` and ``value``; of several values on
    one day the largest counts. Rows without an earlier value, or without an
    entity, get null. Both sides are put in one series per entity and read in day
    order once, so no row is paired with more than the value it takes. Entities
    that ``df`` lacks are left out before the shuffle.
    """
    known = (values.where(F.col(value).isNotNull())
             .join(df.select(entity).distinct(), entity, "left_semi")
             .groupBy(entity, day).agg(F.max(value).alias(value)).withColumn("__asks", F.lit(False)))
    series = df.withColumn("__asks", F.lit(True)).unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy(entity).orderBy(day).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return series.withColumn(value, F.last(value, ignorenulls=True).over(so_far)).where("__asks").drop("__asks")
