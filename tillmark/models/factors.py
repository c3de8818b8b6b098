"""Fit multiplicative store and date factors that reproduce the marginal totals of every store and date.

Each store is a DataFrame row with ``days``, its indices into the date vector, and its ``total``
over those days. Store factors are derived from the date factors, so the driver holds only one
parameter per date. Each pass is a single aggregation over the stores.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, explode, get, lit

from tillmark.functions.vectors import vector_literal

_TOLERANCE = 1e-12
_MAX_ITERATIONS = 500
# Relative tolerance on the squared residual when solving for a Newton step.
_NEWTON_TOLERANCE = 1e-4
# The fit is invariant to uniform scaling of the date factors. The ridge term keeps the Hessian nonsingular.
_RIDGE = 1e-14


def store_factor(date_factors: np.ndarray) -> Column:
    """Return the factor that makes a store's fitted values sum to its total."""
    return col("total") / _sum_over_days(date_factors)


def fit_date_factors(stores: DataFrame, date_totals: np.ndarray) -> np.ndarray:
    """Fit the date factors by iterative proportional fitting until the marginal totals match.

    Convergence is slow when a few very large counts dominate or stores share few dates. Whenever
    an iteration fails to halve the error, a damped Newton step is taken instead.
    """
    factors, previous_error = date_totals, np.inf
    for _ in range(_MAX_ITERATIONS):
        fitted = factors * _sum_by_date(stores, store_factor(factors))
        error = np.abs(np.log(fitted / date_totals)).max(initial=0)
        if error < _TOLERANCE:
            return factors
        if error < previous_error / 2:
            factors = factors * date_totals / fitted
            previous_error = error
        else:
            factors = factors * np.exp(
                _newton_step(stores, factors, fitted, date_totals)
            )
            previous_error = np.inf
    raise RuntimeError(
        f"The store and date factors did not settle in {_MAX_ITERATIONS} steps."
    )


def _newton_step(
    stores: DataFrame, factors: np.ndarray, fitted: np.ndarray, date_totals: np.ndarray
) -> np.ndarray:
    """Compute a damped update to the log factors, using conjugate gradients to avoid a date-by-date Hessian."""
    step = np.zeros_like(factors)
    residual = date_totals - fitted
    direction = residual / fitted
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(2 * len(factors)):
        store_term = (
            store_factor(factors)
            * _sum_over_days(factors * direction)
            / _sum_over_days(factors)
        )
        hessian_product = fitted * direction * (1 + _RIDGE) - factors * _sum_by_date(
            stores, store_term
        )
        curvature = direction @ hessian_product
        if curvature <= 0:
            break
        step = step + sq_norm / curvature * direction
        residual = residual - sq_norm / curvature * hessian_product
        previous_sq_norm = sq_norm
        sq_norm = residual @ (residual / fitted)
        if sq_norm < _NEWTON_TOLERANCE * initial_sq_norm:
            break
        direction = residual / fitted + sq_norm / previous_sq_norm * direction
    step_range = np.ptp(step)
    return (step - step.mean()) * np.log1p(step_range) / (step_range or 1)


def _sum_over_days(values: np.ndarray) -> Column:
    values_by_day = vector_literal(values)
    return aggregate("days", lit(0.0), lambda acc, day: acc + get(values_by_day, day))


def _sum_by_date(stores: DataFrame, value: Column) -> np.ndarray:
    """For each date, sum ``value`` over the stores observed on that date."""
    exploded = stores.withColumn("value", value).select(
        "value", explode("days").alias("day")
    )
    return np.array(
        [total for _, total in sorted(exploded.groupBy("day").sum("value").collect())]
    )
