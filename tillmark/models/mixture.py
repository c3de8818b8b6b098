"""Fit mixture weights for known components on the full dataset using Spark aggregations."""

from collections.abc import Sequence
from math import inf, sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log

from tillmark.functions.vectors import vector_literal, build_vector, vector_sum
from tillmark.scratch import materialize

_MAX_ITERATIONS = 100
# Convergence thresholds: a statistically negligible log-likelihood gain, and a per-row allowance for rounding error.
_TOLERANCE, _ROUNDING = 1e-2, 1e-12
_COORDINATE_SWEEPS = 3000


def fit_mixture_weights(
    df: DataFrame, likelihoods_col: str, prior_counts: Sequence[float]
) -> np.ndarray:
    """Return the MAP mixture weights, given per-row arrays of component likelihoods and positive pseudo-counts.

    Each iteration aggregates the gradient and curvature of the log-likelihood and maximizes the quadratic
    approximation (Kim, Carbonetto, Stephens and Anitescu, 2020). This takes a few passes where
    expectation-maximization takes hundreds. The step is halved whenever the objective decreases.
    """
    prior = np.array(prior_counts, dtype=float)
    df = materialize(df.select(col(likelihoods_col).alias("fits")), "likelihoods")
    best_weights = weights = np.full(len(prior), 1 / len(prior))
    best_objective = -inf
    for _ in range(_MAX_ITERATIONS):
        num_rows, objective, gradient, curvature = _log_likelihood_expansion(
            df, weights
        )
        objective += prior @ np.log(weights)
        if abs(objective - best_objective) <= _TOLERANCE + _ROUNDING * num_rows:
            return weights
        if objective < best_objective:
            weights = (weights + best_weights) / 2
        else:
            best_weights, best_objective = weights, objective
            weights = _maximize_quadratic(
                best_weights, 2 * gradient - num_rows - prior.sum(), curvature, prior
            )
    raise ArithmeticError(f"The mixture did not settle in {_MAX_ITERATIONS} passes.")


def _log_likelihood_expansion(
    df: DataFrame, weights: np.ndarray
) -> tuple[int, float, np.ndarray, np.ndarray]:
    size = len(weights)
    num_rows, log_likelihood, gradient, curvature = (
        df.withColumn("shares", vector_literal(weights))
        .withColumn("parts", build_vector("fits[{i}] * shares[{i}]", size))
        .withColumn("mixed", vector_sum("parts"))
        .withColumn("pulls", build_vector("fits[{i}] / mixed", size))
        .agg(
            count("*"),
            F.sum(log("mixed")),
            build_vector("coalesce(sum(pulls[{i}]), 0)", size),
            build_vector(
                f"coalesce(sum(pulls[{{i}} % {size}] * pulls[int({{i}} / {size})]), 0)",
                size * size,
            ),
        )
        .first()
    )
    return (
        num_rows,
        log_likelihood or 0.0,
        np.array(gradient),
        np.array(curvature).reshape(size, size),
    )


def _maximize_quadratic(
    initial: np.ndarray, linear: np.ndarray, curvature: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Maximize ``linear @ x - x @ curvature @ x / 2 + prior @ log(x)`` by coordinate ascent.

    Each weight is floored at 1% of its initial value before normalization.
    """
    weights = initial.copy()
    for _ in range(_COORDINATE_SWEEPS):
        for index, quad_coef in enumerate(curvature.diagonal()):
            linear_coef = (
                linear[index] - curvature[index] @ weights + quad_coef * weights[index]
            )
            root = sqrt(linear_coef**2 + 4 * quad_coef * prior[index])
            weight = (
                (linear_coef + root) / (2 * quad_coef)
                if linear_coef > 0
                else 2 * prior[index] / (root - linear_coef)
            )
            weights[index] = max(weight, initial[index] / 100)
    return weights / weights.sum()
