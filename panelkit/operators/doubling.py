"""Doubling time of a cumulative series.

For every day ``d`` the latest earlier day ``e`` with ``2 * C(e) <= C(d)``
is needed. Cumulative series can fall, so ``C`` is not monotonic and no
window frame expresses the search. Per entity, a stack of earlier days whose
values strictly increase holds every possible answer (a day that was popped
was popped by a later day with a value no larger, which is a better answer),
so each day needs one binary search: O(n log n) per entity. Spark groups
the rows by entity (one row per entity and day, so a group is bounded by the
number of days) and runs the search in ``applyInPandas``.
"""

from __future__ import annotations

import bisect
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.shipping import ship_by_value


def doubling_days(days: np.ndarray, values: np.ndarray) -> list:
    """Days since the latest earlier day at or below half the value, per position (None if none).

    ``days`` are day numbers in ascending order, unique; ``values`` the
    series on those days.
    """
    stack_vals: list[float] = []
    stack_days: list[int] = []
    out: list = []
    for d, v in zip(days.tolist(), values.tolist()):
        i = bisect.bisect_right(stack_vals, v / 2.0) - 1
        out.append(d - stack_days[i] if i >= 0 else None)
        while stack_vals and stack_vals[-1] >= v:
            stack_vals.pop()
            stack_days.pop()
        stack_vals.append(v)
        stack_days.append(d)
    return out


def add_doubling_days(daily: DataFrame, entity: str, day: str, value: str, output: str = "doubling_days") -> DataFrame:
    """Add the doubling time to a frame of one row per (entity, day, value).

    The search is shipped to the Python workers by value, so they need only
    NumPy and pandas, not this package.
    """
    ship_by_value(sys.modules[__name__])
    schema = f"{entity} string, {day} date, {value} long, {output} int"

    def per_entity(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(day, kind="mergesort").reset_index(drop=True)
        day_num = pd.to_datetime(pdf[day]).values.astype("datetime64[D]").astype(np.int64)
        pdf[output] = pd.array(doubling_days(day_num, pdf[value].to_numpy(dtype=float)), dtype="Int32")
        return pdf[[entity, day, value, output]]

    return daily.select(entity, day, F.col(value).cast("long")).groupBy(entity).applyInPandas(per_entity, schema)
