"""Projection, filtering and reshaping of raw feeds."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.codes import is_national_key, parse_year_label


def select_leading(df: DataFrame, n: int) -> DataFrame:
    """Keep the first ``n`` columns, in order."""
    return df.select(*df.columns[:n])


def keep_national_level(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose location key is non-null and names a whole country (no ``_``).

    Sub-national rows are filtered out, not summed: a country reporting only
    regional rows disappears.
    """
    return df.where(is_national_key(key))


def null_negatives(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Set negative values (corrections) to null; rows and other columns stay."""
    return df.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in columns})


def empty_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn empty strings into nulls."""
    return df.withColumns({c: F.when(F.col(c) != "", F.col(c)) for c in columns})


def carry_forward_year(df: DataFrame, last_year: int, next_year: int, prefix: str = "YR") -> DataFrame:
    """Copy the last known year's column into the next year."""
    return df.withColumn(f"{prefix}{next_year}", F.col(f"{prefix}{last_year}"))


def unpivot_years(df: DataFrame, ids: list[str], years: list[int], value_name: str,
                  prefix: str = "YR", year_name: str = "Year") -> DataFrame:
    """Wide yearly columns to (ids, year, value) rows; null values stay as rows."""
    long = df.unpivot(ids, [f"{prefix}{y}" for y in years], year_name, value_name)
    return long.withColumn(year_name, parse_year_label(year_name))
