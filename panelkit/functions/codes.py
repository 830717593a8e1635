"""Text functions for location keys and indicator year labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def country_of_key(c) -> Column:
    """Country of a location key: the text before the first ``_`` (the whole key if none)."""
    return F.substring_index(_col(c), "_", 1)


def key_level(c) -> Column:
    """Number of underscores: 0 national, 1 region, 2 district."""
    k = _col(c)
    return (F.length(k) - F.length(F.replace(k, F.lit("_"), F.lit("")))).cast("int")


def parent_key(c) -> Column:
    """Key before the last underscore; null for a national key."""
    k = _col(c)
    return F.when(F.instr(k, "_") > 0, F.regexp_extract(k, r"^(.*)_[^_]*$", 1))


def is_national_key(c) -> Column:
    """True for a non-null key without ``_``.

    ``contains`` is used rather than ``LIKE``, where ``_`` is a wildcard.
    """
    k = _col(c)
    return k.isNotNull() & ~k.contains("_")


def parse_year_label(c) -> Column:
    """``"YR2020"`` becomes the integer 2020."""
    return F.substring(_col(c), 3, 4).cast("int")
