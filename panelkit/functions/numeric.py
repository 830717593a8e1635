"""Numeric helpers with exact floating-point semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x, places: int = 3) -> Column:
    """Round like NumPy: scale by 10**places, round half to even, unscale.

    Spark's ``round`` rounds half up on the decimal value and ``bround``
    rounds the decimal expansion, and both disagree with the scaled binary
    result on ties such as 0.5015. ``rint`` on the scaled double matches.
    Adding 0.0 turns a negative zero into a positive one.
    """
    scale = float(10 ** places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round3(x) -> Column:
    """Round to three decimals, halves to even (see :func:`round_half_even`)."""
    return round_half_even(x, 3)


def safe_ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as a double, null when the denominator is null or 0."""
    n, d = _col(numerator), _col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def per_capita(measure, population, denominator: float) -> Column:
    """``round3(measure / (population / denominator))``; null for a null or zero population.

    The association ``m / (p / d)`` is kept as written, since another order
    can change the last bit of the result.
    """
    p = _col(population).cast("double")
    return F.when(p != 0, round3(_col(measure).cast("double") / (p / F.lit(float(denominator)))))


def pct_change_rounded(current, previous) -> Column:
    """``round3(current / previous - 1) * 100``; null if either is null or previous is 0."""
    return round3(safe_ratio(current, previous) - F.lit(1.0)) * F.lit(100.0)
