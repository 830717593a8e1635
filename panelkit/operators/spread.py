"""How many tasks a table is dealt out to."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows of one task at most, on average: sorting and grouping them takes a few hundred MB.
ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame, rows_each: int = 1) -> int:
    """Tasks for steps over ``df`` that make ``rows_each`` rows of every row.

    The number follows the rows, so a task needs the same memory however large the
    table is. Rows of a stored table are counted from its footers alone.
    """
    needed = math.ceil(df.count() * rows_each / ROWS_PER_TASK)
    return max(df.sparkSession.sparkContext.defaultParallelism, needed)
