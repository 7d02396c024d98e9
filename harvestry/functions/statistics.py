"""Statistical expressions that return null, rather than an error or NaN, when undefined."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from harvestry.functions.columns import clamp

# Means of equal values can differ by floating-point error. Ignore relative differences this small.
_ROUNDING_TOLERANCE = 1e-14

# The exponential of anything within these bounds is a positive, finite double.
_MAX_LOG_VALUE = 700.0


def is_non_constant(value: Column) -> Column:
    """Aggregate: check whether a group's values differ by more than the rounding tolerance."""
    min_val, max_val = F.min(value), F.max(value)
    return max_val - min_val > _ROUNDING_TOLERANCE * F.greatest(
        F.abs(min_val), F.abs(max_val)
    )


def count_pairs(x: Column, y: Column) -> Column:
    """Aggregate: count the rows where both values are non-null."""
    return F.count_if(x.isNotNull() & y.isNotNull())


def pearson(x: Column, y: Column) -> Column:
    """Aggregate: compute Pearson correlation over non-null pairs; null if either input is constant.

    Spark's built-in ``corr`` raises a divide-by-zero error on constant input.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        is_non_constant(x) & is_non_constant(y) & ~F.isnan(correlation),
        clamp(correlation, -1.0, 1.0),
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate: compute the weighted mean over rows with a non-null weight."""
    return F.try_divide(F.sum(weight * value), F.sum(weight))


def weighted_slope(
    y: Column, x: Column, weight: Column, ridge_penalty: float
) -> Column:
    """Aggregate: compute the weighted least-squares slope of ``y`` on ``x``.

    ``ridge_penalty`` is added to the variance of ``x``, shrinking the slope when variance is low.
    """
    mean_x = weighted_mean(x, weight)
    mean_y = weighted_mean(y, weight)
    covariance = weighted_mean(x * y, weight) - mean_x * mean_y
    variance = weighted_mean(x * x, weight) - mean_x * mean_x
    return F.try_divide(covariance, variance + ridge_penalty)


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array, averaging the middle two values for an even length."""
    size = F.size(values)
    return (
        F.get(values, F.shiftright(size - 1, 1)) + F.get(values, F.shiftright(size, 1))
    ) / 2


def clip_outliers(
    value: Column, window: WindowSpec, max_deviation: float, radius: int = 3
) -> Column:
    """Clip a value to within ``max_deviation`` of the rolling median over +/- ``radius`` rows."""
    window_values = F.collect_list(value).over(window.rowsBetween(-radius, radius))

    def clip_around_median(values: Column) -> Column:
        median = median_of_sorted(values)
        return clamp(value, median - max_deviation, median + max_deviation)

    # Bind the window result to a lambda argument so Spark evaluates it once, not per reference.
    return F.get(
        F.transform(F.array(F.sort_array(window_values)), clip_around_median), 0
    )


def safe_exp(value: Column) -> Column:
    """Return the exponential, clamping the input to avoid overflow and underflow."""
    return F.exp(clamp(value, -_MAX_LOG_VALUE, _MAX_LOG_VALUE))
