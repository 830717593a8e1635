"""The panel regression equals least squares with a column for every constant."""

import numpy as np
import pytest

from panelkit import jobs
from panelkit.operators.regression import fit_fixed_effects
from tests.compare import data_dir


def random_panel(seed=2):
    """Twelve entities on forty days, a third of them missing, with a known influence of both variables."""
    rng = np.random.default_rng(seed)
    rows = []
    for e in range(12):
        for d in range(40):
            if rng.random() < 0.65:
                a, b = rng.normal() + e, rng.normal() + d / 9
                y = 3 * a - 2 * b + 5 * e + np.sin(d) + rng.normal()
                rows.append((f"e{e}", d, float(y), float(a), float(b)))
    return rows


def with_dummies(rows):
    y, x = np.array([r[2] for r in rows]), np.array([r[3:5] for r in rows])
    entity, day = np.unique([r[0] for r in rows], return_inverse=True)[1], np.array([r[1] for r in rows])
    full = np.column_stack([x, np.eye(entity.max() + 1)[entity], np.eye(day.max() + 1)[day]])
    found, bread = np.linalg.lstsq(full, y, rcond=None)[0], np.linalg.pinv(full.T @ full)
    scores = np.array([full[entity == g].T @ (y - full @ found)[entity == g] for g in range(entity.max() + 1)])
    spread = bread @ scores.T @ scores @ bread * len(scores) / (len(scores) - 1)
    return found[:2], np.sqrt(np.diag(spread)[:2])


def test_fit_equals_least_squares_with_all_constants(spark):
    rows = random_panel()
    frame = spark.createDataFrame(rows + [("e1", 99, None, 1.0, 1.0)], "e string, d int, y double, a double, b double")
    fit = fit_fixed_effects(frame, "e", "d", "y", ["a", "b"])
    coefficients, errors = with_dummies(rows)
    assert fit.coefficients == pytest.approx(coefficients, rel=1e-7) and fit.errors == pytest.approx(errors, rel=1e-6)
    assert (fit.observations, fit.entities) == (len(rows), 12) and abs(fit.coefficients[0] - 3) < 0.3


def test_undetermined_influence_and_empty_panel(spark):
    rows = [(e, d, y, float(e[1:]), b) for e, d, y, _, b in random_panel()]
    frame = spark.createDataFrame(rows, "e string, d int, y double, a double, b double")
    assert fit_fixed_effects(frame, "e", "d", "y", ["a", "b"]).coefficients == [None, None]
    assert fit_fixed_effects(frame.where("false"), "e", "d", "y", ["a", "b"]) == ([None, None], [None, None], 0, 0)


def test_effects_on_the_feeds(spark):
    rows = jobs.vaccination_policy_effect(spark, data_dir("odd")).collect()
    assert {(r.outcome, r.influence) for r in rows} == {(o, i) for o in ("cases", "deaths") for i in ("fully_vaccinated", "stringency")}
    assert all(r.observations > r.countries > 1 and r.standard_error > 0 for r in rows)
