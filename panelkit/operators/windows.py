"""Per-entity time-series windows: rolling sums and means, growth, interpolation.

Every window here is ``PARTITION BY entity ORDER BY day`` with ``ROWS``
frames, so successive operators on one entity key share one shuffle and one
sort. Rows with a null entity form no series: their window results are null,
unlike a plain Spark window that would put them all in one partition.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.numeric import pct_change_rounded


def series_window(entity: str | list[str], order: str | list[str]):
    entities = [entity] if isinstance(entity, str) else list(entity)
    orders = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*entities).orderBy(*orders)


def _has_entity(entity) -> Column:
    entities = [entity] if isinstance(entity, str) else list(entity)
    cond = F.lit(True)
    for e in entities:
        cond = cond & F.col(e).isNotNull()
    return cond


def rolling_sum(df: DataFrame, entity, order, outputs: Mapping[str, str], periods: int = 7,
                min_periods: int | None = None) -> DataFrame:
    """Trailing sum over the current row and ``periods - 1`` rows before it.

    ``outputs`` maps each output column to its input column. The sum needs
    at least ``min_periods`` non-null values in the frame (default
    ``periods - 1``, so one missing day is tolerated and the sum is not
    rescaled); otherwise the result is null.
    """
    need = periods - 1 if min_periods is None else min_periods
    frame = series_window(entity, order).rowsBetween(1 - periods, 0)
    ok = _has_entity(entity)
    return df.withColumns({
        out: F.when(ok & (F.count(src).over(frame) >= need), F.sum(src).over(frame))
        for out, src in outputs.items()
    })


def rolling_mean(df: DataFrame, entity, order, outputs: Mapping[str, str], periods: int = 7,
                 min_periods: int | None = None) -> DataFrame:
    """Trailing average of the non-null values, guarded like :func:`rolling_sum`."""
    need = periods - 1 if min_periods is None else min_periods
    frame = series_window(entity, order).rowsBetween(1 - periods, 0)
    ok = _has_entity(entity)
    return df.withColumns({
        out: F.when(ok & (F.count(src).over(frame) >= need), F.avg(F.col(src).cast("double")).over(frame))
        for out, src in outputs.items()
    })


def pct_growth(df: DataFrame, entity, order, outputs: Mapping[str, str], periods: int = 7) -> DataFrame:
    """Percent change against the value ``periods`` rows earlier in the series.

    ``round3(x[t] / x[t - periods] - 1) * 100``, rounded once before the
    scaling. A null operand or a zero base gives null, so no infinity
    escapes; a fall to zero gives -100.
    """
    w = series_window(entity, order)
    ok = _has_entity(entity)
    return df.withColumns({
        out: F.when(ok, pct_change_rounded(F.col(src), F.lag(src, periods).over(w)))
        for out, src in outputs.items()
    })


def interpolate_linear(df: DataFrame, entity, order, column: str, output: str) -> DataFrame:
    """Fill nulls in a series linearly by row position.

    Between known values ``y0`` at position ``i0`` and ``y1`` at ``i1``, row
    ``i`` gets ``y0 + (y1 - y0) * (i - i0) / (i1 - i0)``. Nulls after the
    last known value take it; nulls before the first stay null, as do rows
    of a null entity. The next known value comes from a descending running
    frame rather than a ``CURRENT ROW .. UNBOUNDED FOLLOWING`` frame, which
    Spark would re-evaluate for every row.
    """
    orders = [order] if isinstance(order, str) else list(order)
    entities = [entity] if isinstance(entity, str) else list(entity)
    asc = Window.partitionBy(*entities).orderBy(*orders)
    pos = "__pos"
    df = df.withColumn(pos, F.row_number().over(asc))
    known = F.when(F.col(column).isNotNull(), F.struct(F.col(pos).alias("i"), F.col(column).cast("double").alias("y")))
    before = asc.orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(*entities).orderBy(F.col(pos).desc()).rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("__prev", F.last(known, ignorenulls=True).over(before))
    df = df.withColumn("__next", F.last(known, ignorenulls=True).over(after))
    y0, i0 = F.col("__prev.y"), F.col("__prev.i")
    y1, i1 = F.col("__next.y"), F.col("__next.i")
    filled = (F.when(F.col(column).isNotNull(), F.col(column).cast("double"))
              .when(F.col("__prev").isNull(), F.lit(None).cast("double"))
              .when(F.col("__next").isNull(), y0)
              .otherwise(y0 + (y1 - y0) * (F.col(pos) - i0).cast("double") / (i1 - i0).cast("double")))
    filled = F.when(_has_entity(entity), filled).otherwise(F.col(column).cast("double"))
    return df.withColumn(output, filled).drop(pos, "__prev", "__next")


def previous_reported(df: DataFrame, entity, order_day: str, value, output=None) -> DataFrame:
    """Value on the latest earlier day of the same entity that has one.

    ``value`` is one column (with ``output`` naming the result) or a mapping
    ``{value column: output column}``. When several rows share that earlier
    day, the largest value is used. All windows order by the same day
    number within the entity, so they share one shuffle and one sort: a
    ``RANGE`` frame of the current day gives the day's largest value, and a
    frame ending one day before the current day keeps same-day rows out of
    the comparison.
    """
    outputs = dict(value) if isinstance(value, Mapping) else {value: output}
    entities = [entity] if isinstance(entity, str) else list(entity)
    w = Window.partitionBy(*entities).orderBy("__day_num")
    earlier = w.rangeBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("__day_num", F.unix_date(F.col(order_day)))
    df = df.withColumns({f"__day_max_{i}": F.max(src).over(w.rangeBetween(0, 0))
                         for i, src in enumerate(outputs)})
    df = df.withColumns({out: F.last(f"__day_max_{i}", ignorenulls=True).over(earlier)
                         for i, out in enumerate(outputs.values())})
    return df.drop("__day_num", *[f"__day_max_{i}" for i in range(len(outputs))])
