"""Statistics over small arrays, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _median_and_mad(arrays):
    import numpy as np
    import pandas as pd

    baselines, mads = [], []
    for values in arrays:
        if values is None or len(values) == 0:
            baselines.append(None)
            mads.append(None)
            continue
        v = np.asarray(values, dtype=float)
        b = float(np.median(v))
        baselines.append(b)
        mads.append(float(np.median(np.abs(v - b))))
    return pd.DataFrame({"baseline": baselines, "mad": mads}, dtype="float64")


def median_and_mad(arr: Column) -> Column:
    """Struct of the median and the median absolute deviation of a numeric array.

    Evaluated in Arrow batches, with the function shipped by value so the
    workers need only NumPy and pandas. Besides being vectorised, a Python
    evaluation node keeps filters on the result from being pushed down and
    re-evaluated with the statistics inlined.
    """
    import sys

    from pyspark.sql.functions import pandas_udf

    from panelkit.functions.shipping import ship_by_value

    ship_by_value(sys.modules[__name__])
    udf = pandas_udf(_median_and_mad, "baseline double, mad double")
    return udf(arr)
