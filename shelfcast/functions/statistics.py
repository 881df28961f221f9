"""Aggregates for dispersion and prediction error. All support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_multiple_values(value: Column | str) -> Column:
    """Check for at least two distinct values. Variance is unreliable here because rounding may leave it above 0."""
    return F.min(value) < F.max(value)


def sample_std(value: Column | str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, and exactly 0 if all are equal."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def mean_squared_error(actual: str, predicted: str) -> Column:
    """Return the mean squared error between two columns."""
    return F.avg(F.pow(F.col(predicted) - F.col(actual), 2))


def rmse(actual: str, predicted: str) -> Column:
    """Return the root mean squared error between two columns."""
    return F.sqrt(mean_squared_error(actual, predicted))


def mae(actual: str, predicted: str) -> Column:
    """Return the mean absolute error between two columns."""
    return F.avg(F.abs(F.col(predicted) - F.col(actual)))


def r_squared_from_mse(mse: Column, actual: Column | str) -> Column:
    """Return R-squared for a given mean squared error, or null if ``actual`` has fewer than two distinct values."""
    return F.when(has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual)))


def r_squared(actual: str, predicted: str) -> Column:
    """Return the proportion of variance in ``actual`` explained by ``predicted``; it can be negative."""
    return r_squared_from_mse(mean_squared_error(actual, predicted), actual)
