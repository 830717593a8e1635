"""Dimension lookups: country-code conversion, population, per-capita rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions.numeric import per_capita


def code_lookup(country_codes: DataFrame, from_code: str = "alpha_2", to_code: str = "alpha_3",
                name: str = "name", keep_null: bool = False) -> DataFrame:
    """One row per source code with its target code and canonical name.

    Should a code appear twice in the country list, the row with the
    smallest name is used, so a lookup can never multiply fact rows. Rows
    without a source code are left out unless ``keep_null`` is set.
    """
    best = F.min(F.struct(F.col(name).alias("n"), F.col(to_code).alias("c")))
    return (country_codes.where(F.lit(keep_null) | F.col(from_code).isNotNull())
            .groupBy(from_code).agg(best.alias("__best"))
            .select(F.col(from_code).alias("__lookup_code"),
                    F.col("__best.c").alias("__lookup_target"),
                    F.col("__best.n").alias("__lookup_name")))


def convert_codes(df: DataFrame, code_col: str, lookup: DataFrame, out_code: str = "Country_code",
                  out_name: str = "Country_name", drop: tuple[str, ...] = (),
                  null_safe: bool = False) -> DataFrame:
    """Left lookup from one code system to another, adding the canonical name.

    ``lookup`` comes from :func:`code_lookup`. The source code column and
    the ``drop`` columns are removed; unmatched rows keep nulls. Null codes
    never match unless ``null_safe`` is set; then they match the lookup's null
    code, which :func:`code_lookup` keeps on request.
    """
    cond = (F.col(code_col).eqNullSafe(F.col("__lookup_code")) if null_safe
            else F.col(code_col) == F.col("__lookup_code"))
    out = df.join(lookup, cond, "left")
    return (out.drop(code_col, "__lookup_code", *drop)
               .withColumnsRenamed({"__lookup_target": out_code, "__lookup_name": out_name}))


def attach_population(df: DataFrame, code_col: str, date_col: str, population: DataFrame,
                      last_year: int | None = None, out: str = "population") -> DataFrame:
    """Left join population on (country, calendar year of the day).

    ``population`` is long: ``Country``, ``Year``, ``population``. Years after
    ``last_year`` use ``last_year``'s row; there is no other fallback.
    """
    year = F.year(F.col(date_col))
    if last_year is not None:
        year = F.least(year, F.lit(last_year))
    pop = population.select(
        F.col("Country").alias("__pop_code"), F.col("Year").alias("__pop_year"),
        F.col("population").alias(out))
    joined = df.join(pop, (F.col(code_col) == F.col("__pop_code")) & (year == F.col("__pop_year")), "left")
    return joined.drop("__pop_code", "__pop_year")


def add_per_capita(df: DataFrame, outputs: Mapping[str, str], population: str = "population",
                   denominator: float = 1e6) -> DataFrame:
    """Add ``round3(measure / (population / denominator))`` for each output column."""
    return df.withColumns({out: per_capita(F.col(src), F.col(population), denominator)
                           for out, src in outputs.items()})
