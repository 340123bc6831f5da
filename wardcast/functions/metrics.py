"""Error metrics. The aggregate metrics work in both grouped and global ``agg`` calls.

Metrics prefixed with ``neg_`` are negated so that a higher score is always better.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to counts to avoid division by zero and log(0).
COUNT_OFFSET = 0.5


def is_finite(value: Column | str) -> Column:
    """Check whether ``value`` is finite. Returns false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def fractional_error(actual: Column, predicted: Column) -> Column:
    """Compute the per-row absolute error relative to the actual count plus ``COUNT_OFFSET``."""
    return F.abs(actual - predicted) / (actual + COUNT_OFFSET)


def absolute_fractional_error(actual: Column, predicted: Column) -> Column:
    """Compute the absolute ``fractional_error``, which is non-negative even for negative actual values."""
    return F.abs(fractional_error(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(predicted.cast("double") - actual))


def mse(actual: Column, predicted: Column) -> Column:
    """Compute the mean squared error."""
    error = predicted.cast("double") - actual
    return F.avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error."""
    return F.sqrt(mse(actual, predicted))


def bias(actual: Column, predicted: Column) -> Column:
    """Compute the mean error. Positive values indicate overprediction."""
    return F.avg(predicted - actual)


def r2(actual: Column, predicted: Column) -> Column:
    """Compute the coefficient of determination (R-squared), or null if the actual values are constant."""
    return 1 - F.try_divide(mse(actual, predicted), F.var_pop(actual))


def neg_smape(actual: Column, predicted: Column) -> Column:
    """Compute the negated sMAPE, from -2 to 0. Rows where both values are 0 count as zero error."""
    denominator = F.abs(actual) + F.abs(predicted)
    return -F.avg(
        F.when(denominator == 0, 0.0).otherwise(
            F.try_divide(F.abs(actual - predicted), denominator) * 2
        )
    )


def standard_error(value: Column | str) -> Column:
    """Compute the standard error of the mean, or null for a single value."""
    return F.try_divide(F.stddev_samp(value), F.sqrt(F.count(value)))


# Scoring metrics for model comparison and selection.
METRICS = {
    "neg_mean_squared_error": lambda actual, predicted: -mse(actual, predicted),
    "neg_mean_absolute_error": lambda actual, predicted: -mae(actual, predicted),
    "neg_sym_mean_abs_percent_error": neg_smape,
    "r2": r2,
}
DEFAULT_METRIC = "neg_mean_squared_error"


def get_metric(name: str) -> Callable[[Column, Column], Column]:
    """Look up a scoring function in ``METRICS``. The function takes the actual and predicted columns."""
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}; choose from {', '.join(METRICS)}")
    return METRICS[name]
