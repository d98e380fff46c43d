"""Aggregate functions that return null, rather than NaN or an error, for undefined statistics."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from tickwire.functions.numbers import safe_divide


def unrounded_mean(values: Column) -> Column:
    """Return the mean of decimals as a double; ``avg`` would round to the input scale plus 4."""
    return safe_divide(F.sum(values), F.count(values))


def integer_stddev(values: Column, window: WindowSpec | None = None) -> Column:
    """Return the sample standard deviation of integers without accumulated floating-point error.

    The variance of n integers is a multiple of 1 / (n(n - 1)). Rounding to the nearest multiple
    makes the result independent of row order, and exact when it lies halfway between two integers.
    """
    variance = F.var_samp(values)
    count = F.count(values)
    if window is not None:
        variance = variance.over(window)
        count = count.over(window)
    denominator = count.cast("double") * (count - 1)
    return F.sqrt(F.try_divide(F.rint(variance * denominator), denominator))


def has_multiple_values(values: Column) -> Column:
    """Return whether the group has at least two distinct non-null values."""
    return F.min(values) < F.max(values)


def correlation(x: Column, y: Column) -> Column:
    """Return Pearson's r over non-null pairs, or null if either column is constant across them."""
    both_not_null = x.isNotNull() & y.isNotNull()
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    clamped_r = F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    return F.when(
        has_multiple_values(F.when(both_not_null, x))
        & has_multiple_values(F.when(both_not_null, y)),
        clamped_r,
    )
