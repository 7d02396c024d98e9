"""Ordinary least squares for many groups at once."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.functions.columns import clamp
from harvestry.functions.statistics import is_non_constant

# A feature is treated as collinear if the preceding features leave less than this fraction of
# its variance unexplained.
_COLLINEARITY_LIMIT = 1e-11


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    target_col: str,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Fit ``target = intercept + sum(coefficient * feature)`` per group, for a small feature set.

    Returns ``num_rows``, ``intercept``, one coefficient column named after each feature, and
    ``r_squared``. All except ``num_rows`` are null if the solution isn't unique, and ``r_squared``
    is null for a constant target. The input must not contain nulls. A single aggregation computes
    each group's covariance matrix as one row, on which the normal equations are solved.
    """
    variable_cols = [*feature_cols, target_col]
    target_idx = len(feature_cols)
    indices = range(len(variable_cols))
    moments_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("num_rows"),
        *(F.avg(name).alias(f"mean_{i}") for i, name in enumerate(variable_cols)),
        *(
            F.when(is_non_constant(F.col(name)), F.covar_pop(name, name)).alias(
                f"variance_{i}"
            )
            for i, name in enumerate(variable_cols)
        ),
        *(
            F.covar_pop(variable_cols[min(i, j)], variable_cols[max(i, j)]).alias(
                f"cell_{i}_{j}"
            )
            for i in indices
            for j in indices
        ),
    )
    solved_df = reduce(
        lambda matrix_df, pivot: _gauss_jordan_step(matrix_df, pivot, target_idx),
        range(target_idx),
        moments_df,
    )

    def unexplained_fraction(i: int) -> Column:
        return F.try_divide(_cell(i, i), F.col(f"variance_{i}"))

    is_full_rank = reduce(
        operator.and_,
        (unexplained_fraction(i) > _COLLINEARITY_LIMIT for i in range(target_idx)),
    )
    fitted_mean = sum(
        _cell(i, target_idx) * F.col(f"mean_{i}") for i in range(target_idx)
    )
    results = {
        "intercept": F.col(f"mean_{target_idx}") - fitted_mean,
        **{name: _cell(i, target_idx) for i, name in enumerate(feature_cols)},
        "r_squared": clamp(1 - unexplained_fraction(target_idx), 0.0, 1.0),
    }
    return solved_df.select(
        *group_cols,
        "num_rows",
        *(F.when(is_full_rank, result).alias(name) for name, result in results.items()),
    )


def _cell(row: int, column: int) -> Column:
    return F.col(f"cell_{row}_{column}")


def _gauss_jordan_step(matrix_df: DataFrame, pivot: int, last_idx: int) -> DataFrame:
    """Apply one Gauss-Jordan step to the columns right of the pivot, leaving the pivot unchanged."""
    cells = {}
    for column in range(pivot + 1, last_idx + 1):
        scaled = F.try_divide(_cell(pivot, column), _cell(pivot, pivot))
        for row in range(last_idx + 1):
            reduced = _cell(row, column) - _cell(row, pivot) * scaled
            cells[f"cell_{row}_{column}"] = scaled if row == pivot else reduced
    return matrix_df.withColumns(cells)
