"""Aggregate expressions that stay exact on constant columns, where rounding error would dominate."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_constant(col: Column) -> Column:
    """Return true if all values in the group are equal, or null if there are none."""
    return F.min(col) == F.max(col)


def sample_stddev(col: Column) -> Column:
    """Return the sample standard deviation: exactly 0 for equal values, null for a single value."""
    return F.stddev_samp(col) * F.when(is_constant(col), 0.0).otherwise(1.0)


def explained_variance_fraction(label: Column, prediction: Column) -> Column:
    """Return 1 - mean squared error / label variance, or null if the label is constant."""
    residual = label - prediction
    return F.when(
        ~is_constant(label),
        1 - F.try_divide(F.avg(residual * residual), F.var_pop(label)),
    )


def r2_score(label: Column, prediction: Column) -> Column:
    """Return the coefficient of determination for the group, which may be negative.

    It is null for a single row. A constant label scores 1 if every prediction is exact, else 0.
    """
    all_exact = F.bool_and(label == prediction).cast("double")
    return F.when(
        F.count(label) > 1,
        F.coalesce(explained_variance_fraction(label, prediction), all_exact),
    )
