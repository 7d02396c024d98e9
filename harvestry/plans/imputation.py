"""Impute reported yields that are null or non-positive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.domain import YIELD
from harvestry.functions.columns import clamp
from harvestry.functions.statistics import safe_exp, clip_outliers
from harvestry.plans.figures import SERIES_KEY, pivot_measures, series_year_window

# Outliers (failed harvests, typos) are clipped to this log-scale distance from their neighbours.
_SPIKE_LIMIT = 0.15

# Residuals within this many years give the local correction to the trend. A few pseudo-observations
# with zero residual shrink it, so that a single neighbour can't move the estimate far.
_NEARBY_YEARS = 5
_YEARS_ON_TREND = 3

# The trend is extrapolated at most this many years beyond the observed range, then held constant.
_MAX_EXTRAPOLATION_YEARS = 5


def impute_yields(
    crops: DataFrame, hidden: Column | None = None, min_years: int = 5
) -> DataFrame:
    """Compute an ``estimate`` for each null or non-positive yield from the rest of its series.

    The estimate is the series' log-linear trend, corrected by the residuals of nearby years.
    Years where ``hidden`` is true are held out: they are estimated but excluded from the fit, so
    their ``actual`` yields can be used for evaluation. Series need ``min_years`` training values.
    """
    year = F.col("year")
    log_yield = F.col("log")
    clipped_log = F.col("steady")
    is_training_row = F.lit(True) if hidden is None else ~hidden
    series_window = series_year_window(*SERIES_KEY)
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nearby_window = series_window.rangeBetween(-_NEARBY_YEARS, _NEARBY_YEARS)
    training_year = F.when(log_yield.isNotNull(), year.cast("double"))
    fitted = (
        pivot_measures(crops, actual=YIELD)
        .withColumn("actual", F.when(F.col("actual") > 0, F.col("actual")))
        .withColumn("log", F.when(is_training_row, F.log("actual")))
        .withColumn("steady", clip_outliers(log_yield, series_window, _SPIKE_LIMIT))
        .withColumns(
            {
                "num_years": F.count(clipped_log).over(unbounded_window),
                "slope": F.regr_slope(clipped_log, year).over(unbounded_window),
                "mean_log": F.avg(clipped_log).over(unbounded_window),
                "mean_year": F.avg(training_year).over(unbounded_window),
                "earliest": F.min(training_year).over(unbounded_window)
                - _MAX_EXTRAPOLATION_YEARS,
                "latest": F.max(training_year).over(unbounded_window)
                + _MAX_EXTRAPOLATION_YEARS,
            }
        )
    )
    year_offset = clamp(year, F.col("earliest"), F.col("latest")) - F.col("mean_year")
    trend = F.col("mean_log") + F.zeroifnull("slope") * year_offset
    residual_sum = F.zeroifnull(F.sum(clipped_log - F.col("trend")).over(nearby_window))
    correction = residual_sum / (
        F.count(clipped_log).over(nearby_window) + _YEARS_ON_TREND
    )
    return (
        fitted.withColumn("trend", trend)
        .withColumn("log_estimate", F.col("trend") + correction)
        .filter(log_yield.isNull() & (F.col("num_years") >= min_years))
        .select(
            *SERIES_KEY,
            year,
            "actual",
            safe_exp(F.col("log_estimate")).alias("estimate")
        )
    )
