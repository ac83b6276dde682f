"""Logistic regression by maximum likelihood, with the standard errors of its coefficients.

The fit runs Newton steps; in each step the tasks add up the information matrix of
their rows, so the driver only sees one small matrix. Features that say nothing of
their own (constant ones, and those that the features before them determine) have no
coefficient and are left out of the fit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A feature that the ones before it explain up to this share of its variance has no effect of its own.
UNEXPLAINED = 1e-9


@dataclass
class LogisticModel:
    """Intercept, coefficients and standard errors by feature; features without an effect of their own are absent."""

    intercept: float
    coefficients: dict[str, float]
    errors: dict[str, float]

    def log_odds(self, values: Mapping[str, Column] | None = None) -> Column:
        """The log odds of label 1 for a row, with ``values`` in place of the features they name."""
        out = F.lit(self.intercept)
        for name, coefficient in self.coefficients.items():
            out = out + F.lit(coefficient) * (values or {}).get(name, F.col(f"`{name}`"))
        return out


def separate_features(correlations: np.ndarray) -> list[int]:
    """The features with variance that those before them don't explain, from the correlations of all."""
    chosen: list[int] = []
    for i, with_all in enumerate(correlations):
        with_chosen = with_all[chosen]
        explained = with_chosen @ np.linalg.solve(correlations[np.ix_(chosen, chosen)], with_chosen) if chosen else 0.0
        if 1 - explained > UNEXPLAINED:
            chosen.append(i)
    return chosen


def fit_logistic(rows: DataFrame, features: Sequence[str], label: str = "label") -> LogisticModel | None:
    """The unpenalised maximum-likelihood fit of a 0/1 label on an intercept and the features.

    None where the label has one value only or there are no rows: no finite maximum
    exists. Where a feature separates the labels its coefficient has no finite maximum
    either; the coefficients are then those of the last step, and errors may be absent.
    """
    varied = [F.min(F.col(f"`{name}`")) < F.max(F.col(f"`{name}`")) for name in (label, *features)]
    facts = rows.agg(F.avg(label), *varied).first()
    if not facts[1]:
        return None
    varying = [name for name, varies in zip(features, facts[2:], strict=True) if varies]
    if not varying:
        return LogisticModel(float(np.log(facts[0] / (1 - facts[0]))), {}, {})
    together = VectorAssembler(inputCols=varying, outputCol="_varying").transform(rows)
    correlations = Correlation.corr(together, "_varying").first()[0].toArray()
    used = [varying[i] for i in separate_features(correlations)]
    # IRLS on a binomial family is Newton's method for this likelihood.
    newton = GeneralizedLinearRegression(
        family="binomial", link="logit", featuresCol="_used", labelCol=label, regParam=0.0, maxIter=50, tol=1e-10, solver="irls"
    )
    design = VectorAssembler(inputCols=used, outputCol="_used").transform(rows).select(F.col(label).cast("double").alias(label), "_used")
    design = design.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = newton.fit(design)
        try:
            errors = list(model.summary.coefficientStandardErrors)[: len(used)]
        except (Py4JJavaError, PySparkException):
            # The information matrix could not be inverted, as where a feature separates the labels.
            errors = []
    finally:
        design.unpersist()
    return LogisticModel(float(model.intercept), dict(zip(used, map(float, model.coefficients), strict=True)), dict(zip(used, errors)))
