"""Peaks and waves of a daily series.

A peak must stand out on both sides: between it and any higher day the series
falls to half its height or less. Whether it does depends on the nearest higher day,
however far away, which no window frame can find. A group is one series of one row
per day, so its size is bounded by the time span.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from panelkit.functions.shipping import ship_by_value


def wave_peaks(values: np.ndarray, least: float) -> list[int]:
    """Places of all peaks of at least ``least``; unknown values are NaN, and of equal ones the earlier is the higher."""
    peaks = []
    for i in np.flatnonzero(values >= least).tolist():
        before, after = np.flatnonzero(values[:i] >= values[i]), np.flatnonzero(values[i + 1:] > values[i])
        sides = [values[before[-1] + 1:i]] if len(before) else []
        sides += [values[i + 1:i + 1 + after[0]]] if len(after) else []
        if all((side <= values[i] / 2).any() for side in sides):
            peaks.append(i)
    return peaks


def wave_ends(values: np.ndarray, peaks: list[int]) -> list[int]:
    """Place of the lowest known value between each two neighbouring peaks, the last of equal ones."""
    ends = []
    for a, b in zip(peaks, peaks[1:]):
        between = values[a + 1:b][::-1]
        ends.append(b - 1 - int(np.nanargmin(between)))
    return ends


def split_waves(daily: DataFrame, entity: str, day: str, height: str, counts: list[str], least: float) -> DataFrame:
    """One row per entity and wave: ``wave`` from 1, its first, peak and last day, peak height, and sums of ``counts``.

    ``daily`` has one row for every day of an entity's span. Entities without a peak have no rows.
    """
    ship_by_value(sys.modules[__name__])

    def per_entity(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(day).reset_index(drop=True)
        values = rows[height].to_numpy(dtype=float)
        peaks = wave_peaks(values, least)
        ends = [*wave_ends(values, peaks), len(rows) - 1]
        out, start = [], 0
        for number, (peak, end) in enumerate(zip(peaks, ends), 1):
            part = rows.iloc[start:end + 1]
            sums = [None if part[c].isna().all() else int(part[c].sum()) for c in counts]
            out.append((rows[entity][0], number, part[day].iloc[0], rows[day][peak], part[day].iloc[-1], int(values[peak]), *sums))
            start = end + 1
        return pd.DataFrame(out, columns=[entity, "wave", "start_date", "peak_date", "end_date", "height", *counts]).astype(
            {c: "Int64" for c in counts})

    schema = (f"{entity} string, wave int, start_date date, peak_date date, end_date date, height long, "
              + ", ".join(f"{c} long" for c in counts))
    return daily.select(entity, day, height, *counts).groupBy(entity).applyInPandas(per_entity, schema)
