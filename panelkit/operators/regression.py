"""Least squares on a panel with one constant per entity and one per day.

The constants are not estimated as hundreds of columns. Each variable is first freed
of its entity and day averages (which, with gaps in the panel, are found from a
linear system over entities and days), and the influences are then fitted to what is
left. Spark sums over the observations; only sums per entity, sums per day and the
days each entity has reach the driver, so their size is bounded by the panel's two axes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: An influence counts as undetermined if less than this share of its variation is left.
LEAST_SHARE = 1e-9


class Fit(NamedTuple):
    """Coefficients and their errors in the order of the influences (None if undetermined), and what was used."""

    coefficients: list[float | None]
    errors: list[float | None]
    observations: int
    entities: int


def _effects(panel: DataFrame, entity: str, day: str, variables: list[str]) -> tuple[DataFrame, DataFrame]:
    """Averages of every variable by entity and by day that together explain most of it, as two small tables."""
    spark = panel.sparkSession
    sums = [F.sum(v) for v in variables]
    by_entity = panel.groupBy(entity).agg(F.collect_list(day).alias("days"), *sums).collect()
    by_day = panel.groupBy(day).agg(F.count(F.lit(1)), *sums).collect()
    place = {row[0]: i for i, row in enumerate(by_day)}
    met = np.zeros((len(by_entity), len(by_day)))
    for i, row in enumerate(by_entity):
        met[i, [place[d] for d in row[1]]] = 1
    system = np.block([[np.diag(met.sum(axis=1)), met], [met.T, np.diag(met.sum(axis=0))]])
    totals = np.array([row[2:] for row in by_entity] + [row[2:] for row in by_day], float)
    found = np.linalg.lstsq(system, totals, rcond=None)[0]

    def table(key: str, kind: str, rows: list, values: np.ndarray) -> DataFrame:
        schema = f"{key} {kind}, " + ", ".join(f"__{key}_{v} double" for v in variables)
        return spark.createDataFrame([(row[0], *v) for row, v in zip(rows, values.tolist())], schema)

    types = dict(panel.dtypes)
    return (table(entity, types[entity], by_entity, found[:len(by_entity)]),
            table(day, types[day], by_day, found[len(by_entity):]))


def fit_fixed_effects(panel: DataFrame, entity: str, day: str, outcome: str, influences: list[str]) -> Fit:
    """Fit ``outcome`` by the influences, one constant per entity and one per day.

    ``panel`` has one row per entity and day; rows with a null in any of the columns
    are left out. Errors allow for dependence between the days of an entity: they are
    clustered by entity, with the usual correction for few clusters.
    """
    variables = [*influences, outcome]
    panel = panel.select(entity, day, *(F.col(v).cast("double").alias(v) for v in variables)).dropna()
    if panel.isEmpty():
        return Fit([None] * len(influences), [None] * len(influences), 0, 0)
    entities, days = _effects(panel, entity, day, variables)
    rest = panel.join(F.broadcast(entities), entity).join(F.broadcast(days), day).select(entity, *(
        (F.col(v) - F.col(f"__{entity}_{v}") - F.col(f"__{day}_{v}")).alias(v) for v in variables), *(
        F.col(v).alias(f"__{v}") for v in influences))
    products = [F.sum(F.col(a) * F.col(b)) for a in influences for b in variables]
    rows = rest.groupBy(entity).agg(F.count(F.lit(1)), *products, *(F.sum(F.col(f"__{v}") ** 2) for v in influences)).collect()
    k = len(influences)
    sums = np.array([row[2:2 + k * (k + 1)] for row in rows]).reshape(len(rows), k, k + 1)
    observations, size = sum(row[1] for row in rows), np.array([row[2 + k * (k + 1):] for row in rows]).sum(axis=0)
    squares = sums[:, :, :k].sum(axis=0)
    left = np.linalg.eigvalsh(squares / np.sqrt(np.outer(size, size) + 1e-300))
    if left.min() < LEAST_SHARE:
        return Fit([None] * k, [None] * k, observations, len(rows))
    inverse = np.linalg.inv(squares)
    found = inverse @ sums[:, :, k].sum(axis=0)
    errors: list[float | None] = [None] * k
    if len(rows) > 1:
        scores = sums[:, :, k] - sums[:, :, :k] @ found
        spread = inverse @ (scores.T @ scores) @ inverse * len(rows) / (len(rows) - 1)
        errors = np.sqrt(np.diag(spread)).tolist()
    return Fit(found.tolist(), errors, observations, len(rows))
