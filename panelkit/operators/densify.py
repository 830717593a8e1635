"""Calendar grids: fill every entity's series onto every day of a range."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.dates import date_spine


def entity_date_grid(entities: DataFrame, entity: str, day: str, start, end) -> DataFrame:
    """Every entity of ``entities`` on every day from ``start`` to ``end``.

    The days are generated per entity with ``explode(sequence(...))``; no
    cross join is planned and the grid is produced where the entities lie.
    """
    return entities.select(F.col(entity), F.explode(date_spine(start, end)).alias(day))


def densify_panel(df: DataFrame, entity: str, day: str, start, end: Column | None = None) -> DataFrame:
    """Fill every entity's series onto every day from ``start`` to the latest day of ``df``, or to ``end``.

    Days that have rows keep them, repeats included; each other day gets one row
    whose remaining columns are null. Rows before ``start`` are dropped, but an
    entity that has no others still gets a full series. Rows without an entity stay
    and are not filled.

    Missing days are generated next to the row before the gap (or after it, for the
    first row), once the series are together. So the shuffle carries the given
    rows alone, and the result stays partitioned for the series windows that follow.
    """
    first = F.lit(_dt.date.fromisoformat(start) if isinstance(start, str) else start)
    last = df.agg(F.max(day)).scalar() if end is None else end
    series, own, none = Window.partitionBy(entity).orderBy(day), F.col(day), F.array().cast("array<date>")
    following = F.when(F.lead(F.lit(1)).over(series).isNull(), F.date_add(last, 1)).otherwise(F.lead(day).over(series))
    before = F.when(F.lag(F.lit(1)).over(series).isNull() & own.isNotNull(),
                    date_spine(first, F.least(F.date_sub(own, 1), last)))
    after = F.when(following.isNotNull(),
                   date_spine(F.greatest(F.date_add(own, 1), first), F.least(F.date_sub(following, 1), last)))
    missing = F.when(F.col(entity).isNotNull(), F.concat(F.coalesce(before, none), F.coalesce(after, none)))
    placed = df.withColumn("__days", F.concat(F.array(own), F.coalesce(missing, none)))
    placed = placed.select("*", F.posexplode("__days").alias("__place", "__day"))
    given = F.col("__place") == 0
    placed = placed.where(~given | ((own >= first) & (own <= last)))
    return placed.select(*(F.col("__day").alias(day) if c == day else F.col(c) if c == entity
                           else F.when(given, F.col(c)).alias(c) for c in df.columns))
