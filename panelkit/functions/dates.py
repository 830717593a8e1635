"""Date parsing, formatting and calendar functions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse text as a day, strictly: text that is not a real day fails the job.

    ``try_to_date`` gives null for bad text; a non-null input with a null
    result raises, so malformed feeds stop the pipeline instead of
    producing rows without a date.
    """
    text = _col(c).cast("string")
    parsed = F.try_to_date(text, fmt)
    return F.when(text.isNull(), F.lit(None).cast(DateType())).when(
        parsed.isNotNull() & (F.date_format(parsed, fmt) == text), parsed
    ).otherwise(F.raise_error(F.concat(F.lit(f"not a {fmt} day: "), text)).cast(DateType()))


def as_date(c, dtype) -> Column:
    """Keep a column that is already a date; parse it strictly if it is text."""
    return _col(c) if isinstance(dtype, DateType) else parse_date(c)


def parse_yyyymmdd(c) -> Column:
    """Day written as the integer yyyyMMdd (20210315 is 2021-03-15); null stays null.

    A non-null value that is not a real calendar day fails the job.
    """
    v = _col(c).cast("long")
    text = F.lpad(v.cast("string"), 8, "0")
    parsed = F.try_to_date(text, "yyyyMMdd")
    valid = (v >= 0) & (v <= 99991231) & parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == text)
    return F.when(v.isNull(), F.lit(None).cast(DateType())).when(valid, parsed).otherwise(
        F.raise_error(F.concat(F.lit("not a yyyyMMdd day: "), v.cast("string"))).cast(DateType()))


def date_to_text(c) -> Column:
    """Format a day as ISO ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def week_start(c) -> Column:
    """The Monday on or before the day."""
    return F.date_trunc("week", _col(c)).cast("date")


def iso_year(c) -> Column:
    """ISO-8601 week-numbering year."""
    return F.year(F.date_add(week_start(c), 3))


def iso_week(c) -> Column:
    """ISO-8601 week number (weeks start on Monday)."""
    return F.weekofyear(_col(c))


def calendar_parts(c, inverted_semester: bool = False) -> dict[str, Column]:
    """Week (ISO), month, trimester (quarter), semester and year of a day.

    January to June is semester 1. ``inverted_semester=True`` numbers them
    the other way round (January to June is 2), as an older calendar table did.
    """
    d = _col(c)
    first, second = (2, 1) if inverted_semester else (1, 2)
    return {
        "Week": F.weekofyear(d),
        "Month": F.month(d),
        "Trimester": F.quarter(d),
        "Semester": F.when(F.month(d) <= 6, F.lit(first)).otherwise(F.lit(second)),
        "Year": F.year(d),
    }


def _lit_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def date_spine(start, end) -> Column:
    """Array of every day from ``start`` to ``end``, both included.

    A start after the end gives no days (``sequence`` would count down).
    """
    lo, hi = _lit_date(start), _lit_date(end)
    return F.when(lo <= hi, F.sequence(lo, hi, F.expr("interval 1 day")))
