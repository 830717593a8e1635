"""Frame datasets for animated charts: bin padding and per-entity prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.windows import series_window


def frame_category_grid(df: DataFrame, day: str, category: str) -> DataFrame:
    """Every observed day paired with every observed category.

    The observed categories come from a scalar subquery; their number is
    bounded by the bin scale, so each day is simply exploded against that
    short array and no cross join is planned.
    """
    labels = df.agg(F.array_sort(F.collect_set(category))).scalar()
    return df.select(day).distinct().select(day, F.explode(labels).alias(category))


def pad_frames(df: DataFrame, day: str, category: str) -> DataFrame:
    """Append one row per (day, category) of :func:`frame_category_grid`, other columns null.

    Nothing is deduplicated: pairs already present are appended again, so
    every frame of an animated map lists every category.
    """
    return df.unionByName(frame_category_grid(df, day, category), allowMissingColumns=True)


def prefix_frames(df: DataFrame, entity: str, order, frames_col: str = "frames",
                  output: str = "first_frame") -> DataFrame:
    """First frame showing each row: its 1-based position in its entity's series.

    Frame ``k`` shows the rows with ``first_frame <= k``; rows past the
    frame count are dropped. Exploding into one row per frame would grow
    quadratically with series length, so frames stay implicit.
    """
    out = df.withColumn(output, F.row_number().over(series_window(entity, order)).cast("long"))
    return out.where(F.col(output) <= F.col(frames_col))
