"""Column expression helpers shared across query plans."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_MIN = -(2**31)


def all_not_null(*col_names: str) -> Column:
    """Check that no given column is null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in col_names))


def first_null_reason(*col_names: str) -> Column:
    """Return ``missing <column>`` for the first null column, or null if there is none."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"missing {name}") for name in col_names)
    )


def cast_to_long(col_name: str) -> Column:
    """Cast an integer column to long so that a sentinel such as 2147483647 can't overflow a sum."""
    return F.col(col_name).cast("long")


def decade_of(year: Column) -> Column:
    """Round the year down to a multiple of ten, clamped to the minimum 32-bit integer."""
    decade = year.cast("long") - F.pmod(year, F.lit(10))
    return F.when(decade < _INT_MIN, _INT_MIN).otherwise(decade).cast("int")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` if the denominator is positive, otherwise null."""
    return numerator / F.when(denominator > 0, denominator)


def clamp(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a value between two bounds, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated only once per row.

    Spark inlines a projected expression at every reference in a downstream filter.
    It does not inline the output of a generator.
    """
    return F.explode(F.array(expression))
