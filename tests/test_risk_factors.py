"""Logistic regression against a separate Newton fit, and its use for risk factors."""

from __future__ import annotations

import numpy as np
import pytest

from crashlens.operators.logistic import fit_logistic
from crashlens.plans import risk_factors
from tests.conftest import data_root


def newton_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients with the intercept first, and their standard errors."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        information = (x * (p * (1 - p))[:, None]).T @ x
        beta = beta + np.linalg.solve(information, x.T @ (y - p))
    return beta, np.sqrt(np.diag(np.linalg.inv(information)))


@pytest.fixture(scope="module")
def sample(spark):
    random = np.random.default_rng(5)
    x = np.column_stack([random.normal(100, 20, 800), random.integers(0, 2, 800)]).astype(float)
    y = (random.random(800) < 1 / (1 + np.exp(4 - 0.03 * x[:, 0] - x[:, 1]))).astype(float)
    rows = [(float(a), float(b), 7.0, float(a) - 2 * float(b), int(label)) for (a, b), label in zip(x, y)]
    return x, y, spark.createDataFrame(rows, "speed double, wet double, same double, both double, label int")


def test_coefficients_and_errors_match_a_separate_fit(sample):
    x, y, rows = sample
    model = fit_logistic(rows, ["speed", "wet"])
    beta, errors = newton_fit(x, y)
    assert np.allclose([model.intercept, *model.coefficients.values()], beta, rtol=1e-6)
    assert np.allclose(list(model.errors.values()), errors[1:], rtol=1e-6)


def test_features_without_an_effect_of_their_own_are_left_out(sample):
    x, y, rows = sample
    model = fit_logistic(rows, ["same", "speed", "wet", "both"])
    assert list(model.coefficients) == ["speed", "wet"]
    assert np.allclose(list(model.coefficients.values()), newton_fit(x, y)[0][1:], rtol=1e-6)
    assert fit_logistic(rows, ["same"]).coefficients == {}


def test_labels_without_a_finite_maximum(spark, sample):
    rows = sample[2]
    assert fit_logistic(rows.where("label = 1"), ["speed"]) is None
    assert fit_logistic(rows.where("false"), ["speed"]) is None
    separated = spark.createDataFrame([(float(i), int(i > 10)) for i in range(20)], "x double, label int")
    assert fit_logistic(separated, ["x"]).coefficients["x"] > 1


def test_every_feature_has_a_row_and_the_probabilities_add_up(spark):
    base = data_root() + "/sf0.01"
    found = {r["feature"]: r for r in risk_factors.independent_risk_factors(spark, base).collect()}
    assert len(found) == 30 and all(r["ci_low"] < r["odds_ratio"] < r["ci_high"] for r in found.values())
    assert found["Biker_Alcohol"]["ci_low"] > 1 > found["Valid_Driving_License_Yes"]["ci_high"]
    rows, _, model = risk_factors.severity_regression(spark, base)
    severe, expected = rows.selectExpr("sum(label)").first()[0], rows.select(model.log_odds().alias("z")).selectExpr("sum(1 / (1 + exp(-z)))").first()[0]
    assert abs(severe - expected) < 1e-6 * severe
    prevented = {r["change"]: r for r in risk_factors.preventable_severe_accidents(spark, base).collect()}
    assert len(prevented) == 6 and {r["severe"] for r in prevented.values()} == {severe}
    assert prevented["all"]["prevented"] > max(r["prevented"] for name, r in prevented.items() if name != "all") > 0
