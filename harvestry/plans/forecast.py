"""Forecast production for every area and crop.

Each series is modelled on a log scale by its current level and its short-run and long-run trends.
The forecast extrapolates from the level using a weighted blend of the two trends. The weights are
fitted across all series by backtesting: forecasting the last known years from the years before
them.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.functions.columns import clamp
from harvestry.functions.statistics import (
    safe_exp,
    weighted_mean,
    weighted_slope,
    clip_outliers,
)
from harvestry.plans.figures import SERIES_KEY, series_year_window
from harvestry.storage.scratch import checkpoint

# Half-lives of the exponentially decaying observation weights, in years.
_LEVEL_HALF_LIFE = 0.7
_TREND_HALF_LIVES = {"short_run": 3.0, "long_run": 12.0}
_TREND_RIDGE = 0.5

# Outliers (failed harvests, typos) are clipped to this log-scale distance from their neighbours.
_SPIKE_LIMIT = 0.2

# Log-scale changes are clipped to this magnitude when fitting the blend weights.
_TRAINING_CLIP_LIMIT = 0.7

# Conservative prior: extrapolate half of the short-run trend.
_PRIOR_BLEND_WEIGHTS = {"short_run": 0.5, "long_run": 0.0}

# Shrinkage towards the prior, as a sum of squared trends. Equivalent to about 100 typical rows.
_BLEND_RIDGE = 1.0

# Stale series are extrapolated for at most this many years and then held constant.
_MAX_EXTRAPOLATION_YEARS = 10.0


def forecast_production(
    production: DataFrame, last_known_year: int, horizon: int = 5, min_years: int = 10
) -> DataFrame:
    """Return ``forecast`` and ``actual`` for the ``horizon`` years after ``last_known_year``.

    Series need ``min_years`` positive values up to that year. Later values never affect forecasts.
    """
    backtest_origin = last_known_year - horizon
    states = _build_series_states(
        production, [backtest_origin, last_known_year], horizon
    )
    projections = _project_trends(
        checkpoint(states.filter(F.col("num_years") >= min_years)), horizon
    )
    blend_weights = _fit_blend_weights(
        projections.filter(F.col("origin") == backtest_origin)
    )
    growth = sum(weight * F.col(trend) for trend, weight in blend_weights.items())
    return projections.filter(F.col("origin") == last_known_year).select(
        *SERIES_KEY,
        "year",
        "actual",
        safe_exp(F.col("level") + growth).alias("forecast"),
    )


def _build_series_states(
    production: DataFrame, origins: list[int], horizon: int
) -> DataFrame:
    """Compute each series' level and trends as of each origin year, with the horizon's actuals."""
    year = F.col("year")
    origin = F.col("origin")
    value = F.col("production")
    is_training_row = (year <= origin) & (value > 0)
    series_window = series_year_window(*SERIES_KEY, "origin")
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    observations = (
        production.repartition(*SERIES_KEY)
        .withColumn("origin", F.explode(F.lit(origins)))
        .filter(year <= origin + horizon)
        .withColumn("log", F.when(is_training_row, F.log(value)))
        .withColumns(
            {
                "steady": clip_outliers(F.col("log"), series_window, _SPIKE_LIMIT),
                "last_year": F.max(F.when(is_training_row, year)).over(
                    unbounded_window
                ),
            }
        )
    )
    year_offset = F.when(is_training_row, year.cast("double") - F.col("last_year"))
    clipped_log = F.col("steady")
    half_lives = {"level": _LEVEL_HALF_LIFE, **_TREND_HALF_LIVES}
    weighted = observations.withColumns(
        {
            f"{name}_weight": F.pow(2.0, year_offset / half_life)
            for name, half_life in half_lives.items()
        }
    )
    actuals = (
        F.max(F.when(year == origin + step, value)) for step in range(1, horizon + 1)
    )
    return weighted.groupBy(*SERIES_KEY, "origin").agg(
        F.count(clipped_log).alias("num_years"),
        weighted_mean(clipped_log, F.col("level_weight")).alias("level"),
        (F.max("last_year") + weighted_mean(year_offset, F.col("level_weight"))).alias(
            "level_year"
        ),
        *(
            weighted_slope(
                clipped_log, year_offset, F.col(f"{trend}_weight"), _TREND_RIDGE
            ).alias(trend)
            for trend in _TREND_HALF_LIVES
        ),
        F.array(*actuals).alias("outcomes"),
    )


def _project_trends(states: DataFrame, horizon: int) -> DataFrame:
    """Explode each state to one row per forecast year, with each trend's projected growth."""
    origin = F.col("origin")
    years_ahead = F.least(
        F.col("year") - F.col("level_year"), F.lit(_MAX_EXTRAPOLATION_YEARS)
    )
    growth = {trend: F.col(trend) * years_ahead for trend in _TREND_HALF_LIVES}
    forecast_years = states.withColumn(
        "year", F.explode(F.sequence(origin + 1, origin + horizon))
    )
    return forecast_years.withColumns(
        {**growth, "actual": F.element_at("outcomes", F.col("year") - origin)}
    )


def _fit_blend_weights(backtest: DataFrame) -> dict[str, float]:
    """Fit the trend weights that best predict the backtest years.

    Uses ridge regression with shrinkage towards the prior weights. The backtest years may be
    atypical, so the penalty scales with the data to cap the data's influence at one half.
    """
    changes = {trend: F.col(trend) for trend in _TREND_HALF_LIVES}
    changes["growth"] = F.log("actual") - F.col("level")
    training_rows = backtest.filter(F.col("actual") > 0).withColumns(
        {
            name: clamp(change, -_TRAINING_CLIP_LIMIT, _TRAINING_CLIP_LIMIT)
            for name, change in changes.items()
        }
    )
    cross_products = (
        F.zeroifnull(F.covar_pop(a, b) * F.count("*")) for a in changes for b in changes
    )
    moments = np.reshape(training_rows.agg(*cross_products).first(), (len(changes), -1))
    xtx, xty = moments[:-1, :-1], moments[:-1, -1]
    prior = np.array([_PRIOR_BLEND_WEIGHTS[trend] for trend in _TREND_HALF_LIVES])
    penalty = xtx + _BLEND_RIDGE * np.eye(len(prior))
    weights = np.linalg.solve(xtx + penalty, xty + penalty @ prior)
    return dict(zip(_TREND_HALF_LIVES, weights.tolist()))
