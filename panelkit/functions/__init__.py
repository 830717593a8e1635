"""Column-level functions: every one returns a built-in Spark expression."""

from panelkit.functions.numeric import round3, round_half_even, safe_ratio
from panelkit.functions.dates import (calendar_parts, date_spine, date_to_text, parse_date,
                                      parse_yyyymmdd, week_start)
from panelkit.functions.codes import country_of_key, key_level, parent_key, parse_year_label

__all__ = [
    "round3", "round_half_even", "safe_ratio",
    "calendar_parts", "date_spine", "date_to_text", "parse_date", "parse_yyyymmdd", "week_start",
    "country_of_key", "key_level", "parent_key", "parse_year_label",
]
