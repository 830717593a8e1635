"""Shipping Python helpers to the workers that run them."""

from __future__ import annotations

from types import ModuleType


def ship_by_value(module: ModuleType) -> None:
    """Pickle the functions of ``module`` by value when Spark sends them to Python workers.

    Workers then need only the module's own imports (NumPy, pandas), not an
    installed copy of this package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
