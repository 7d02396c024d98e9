"""Panel regression with unit and period fixed effects, fitted for many groups at once.

Unit effects are removed by demeaning each unit's observations (the within transformation). This
reduces each group to a linear system with one equation per period, whose terms are sums over
units. Each task computes partial sums for its units, and only those sums are shuffled to the
solver, so a group may have any number of units. A group known to be complete within a batch is
solved locally. The solution is also exact for unbalanced panels.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMS_SCHEMA = "group long, num_observations long, num_units long, periods array<long>, moments array<double>"
_FIT_SCHEMA = "group long, num_observations long, num_units long, xx double, xy double"

# Period effects are only identified up to a constant, so treat singular values this small as zero.
_RANK_TOLERANCE = 1e-11

_FITS_PER_BATCH = 10_000


def fit_two_way_fixed_effects(
    df: DataFrame,
    *,
    group: str,
    unit: str,
    period: str,
    x: str,
    y: str,
    min_variation: float,
) -> DataFrame:
    """Fit ``y = effect * x + unit fixed effect + period fixed effect`` for each group.

    Groups and periods must be integers, with at most one row per unit and period. Returns
    ``num_observations``, ``num_units`` and ``effect``. The effect is null if regressing ``x`` on
    the fixed effects alone leaves a residual sum of squares below ``min_variation``.
    """
    observation = F.struct(
        F.col(period).cast("long").alias("period"),
        F.col(x).alias("x"),
        F.col(y).alias("y"),
    )
    # Range partitioning keeps a small group in one task and spreads a large one across several.
    units_df = (
        df.repartitionByRange(group, unit)
        .groupBy(group, unit)
        .agg(F.collect_list(observation).alias("seen"))
        .sortWithinPartitions(group)
        .select(
            F.col(group).cast("long").alias("group"), "seen.period", "seen.x", "seen.y"
        )
    )
    fits_df = (
        units_df.mapInArrow(_compute_partial_sums, _SUMS_SCHEMA)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_solve_groups, _FIT_SCHEMA)
    )
    effect = F.when(F.col("xx") >= min_variation, F.try_divide("xy", "xx"))
    return fits_df.select(
        F.col("group").alias(group),
        "num_observations",
        "num_units",
        effect.alias("effect"),
    )


class _GroupSums(NamedTuple):
    """Cross products of x, y and the period indicators, each demeaned by unit.

    If the group is already solved, ``periods`` is empty and both sets of fixed effects have been
    partialled out of x and y.
    """

    num_observations: int
    num_units: int
    periods: np.ndarray
    moments: np.ndarray


def _compute_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch of units into one row of partial sums per group."""
    for batch in batches:
        groups, *group_spans = np.unique(
            batch["group"].to_numpy(), return_index=True, return_counts=True
        )
        rows = []
        for group, start, length in zip(groups, *group_spans):
            # Only the first and last groups can have more units in other batches.
            sums = _compute_group_sums(
                batch.slice(start, length), is_whole=groups[0] < group < groups[-1]
            )
            rows.append(
                {"group": group, **sums._asdict(), "moments": sums.moments.ravel()}
            )
        yield pa.RecordBatch.from_pylist(rows)


def _compute_group_sums(units: pa.RecordBatch, *, is_whole: bool) -> _GroupSums:
    unit_idx = np.repeat(
        np.arange(len(units)), units["period"].value_lengths().to_numpy()
    )
    periods, period_idx = np.unique(
        units["period"].flatten().to_numpy(), return_inverse=True
    )
    variables = [units[name].flatten().to_numpy() for name in ("x", "y")]
    if not is_whole:
        return _GroupSums(
            len(unit_idx),
            len(units),
            periods,
            _compute_moments(variables, unit_idx, period_idx),
        )
    # The model is symmetric in units and periods, so solve for the factor with fewer levels.
    smaller_factor, larger_factor = sorted((unit_idx, period_idx), key=np.max)
    residual_moments = _partial_out_fixed_effects(
        _compute_moments(variables, larger_factor, smaller_factor)
    )
    return _GroupSums(len(unit_idx), len(units), periods[:0], residual_moments)


def _compute_moments(
    variables: list[np.ndarray], absorbed_idx: np.ndarray, indicator_idx: np.ndarray
) -> np.ndarray:
    """Compute cross products of the variables and one factor's indicators, demeaned by the other."""
    counts = np.bincount(absorbed_idx)
    means = [np.bincount(absorbed_idx, values) / counts for values in variables]
    demeaned = np.array(
        [values - mean[absorbed_idx] for values, mean in zip(variables, means)]
    )
    level_sums = np.array([np.bincount(indicator_idx, values) for values in demeaned])
    incidence = np.zeros((len(counts), level_sums.shape[1]))
    incidence[absorbed_idx, indicator_idx] = 1.0
    indicator_gram = np.diag(incidence.sum(axis=0)) - (incidence.T / counts) @ incidence
    return np.block(
        [[demeaned @ demeaned.T, level_sums], [level_sums.T, indicator_gram]]
    )


def _partial_out_fixed_effects(moments: np.ndarray) -> np.ndarray:
    """Return the residual cross products of x and y after regressing both on the indicators."""
    level_sums = moments[2:, :2]
    indicator_gram = moments[2:, 2:]
    fixed_effects = np.linalg.lstsq(indicator_gram, level_sums, rcond=_RANK_TOLERANCE)[
        0
    ]
    return moments[:2, :2] - fixed_effects.T @ level_sums


def _solve_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each group's partial sums incrementally, then partial out the period effects."""
    groups = groupby(_read_sums(batches), key=itemgetter(0))
    fits = (
        _fit_group(group, reduce(_merge_sums, map(itemgetter(1), partials)))
        for group, partials in groups
    )
    for rows in batched(fits, _FITS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))


def _fit_group(group: int, sums: _GroupSums) -> dict[str, float]:
    xx, xy = _partial_out_fixed_effects(sums.moments)[0]
    counts = {"num_observations": sums.num_observations, "num_units": sums.num_units}
    return {"group": group, **counts, "xx": xx, "xy": xy}


def _read_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, _GroupSums]]:
    for batch in batches:
        for group, num_observations, num_units, periods, moments in zip(*batch.columns):
            matrix = moments.values.to_numpy().reshape(len(periods) + 2, -1)
            sums = _GroupSums(
                num_observations.as_py(),
                num_units.as_py(),
                periods.values.to_numpy(),
                matrix,
            )
            yield group.as_py(), sums


def _merge_sums(left: _GroupSums, right: _GroupSums) -> _GroupSums:
    periods = np.union1d(left.periods, right.periods)
    moments = np.zeros((len(periods) + 2, len(periods) + 2))
    for partial in (left, right):
        indices = np.concatenate(
            [[0, 1], 2 + np.searchsorted(periods, partial.periods)]
        )
        moments[np.ix_(indices, indices)] += partial.moments
    num_observations = left.num_observations + right.num_observations
    return _GroupSums(
        num_observations, left.num_units + right.num_units, periods, moments
    )
