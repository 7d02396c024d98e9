"""Correlation and regression of national crop production on temperature and the chemical index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.columns import cast_to_long
from harvestry.functions.statistics import count_pairs, pearson
from harvestry.operators.regression import fit_least_squares
from harvestry.plans import figures
from harvestry.plans.facts import join_yearly

# Minimum sample size, in years, for a correlation or fit to be worth reporting.
MIN_YEARS = 10

# The regression centers time on this year so that the intercept is interpretable.
BASE_YEAR = 2000


def compute_correlations(
    df: DataFrame,
    group_cols: Sequence[str],
    x_col: str,
    y_col: str,
    min_years: int = MIN_YEARS,
) -> DataFrame:
    """Return ``num_years`` and Pearson ``correlation`` for groups with enough non-null pairs."""
    pair_cols = (F.col(x_col), F.col(y_col))
    return (
        df.groupBy(*group_cols)
        .agg(
            count_pairs(*pair_cols).alias("num_years"),
            pearson(*pair_cols).alias("correlation"),
        )
        .filter(F.col("num_years") >= min_years)
    )


def compute_production_correlation(
    production: DataFrame, yearly: DataFrame, metric_col: str
) -> DataFrame:
    """Correlate each crop's production with a yearly metric, keeping crops with no overlap."""
    pairs = join_yearly(production, yearly)
    return compute_correlations(
        pairs, ["item_code"], "production", metric_col, min_years=0
    )


def compute_lagged_correlation(
    crops: DataFrame, readings: DataFrame, points: DataFrame, max_lag: int = 2
) -> DataFrame:
    """Correlate year-over-year production changes with current and lagged changes in each driver.

    Uses first differences rather than levels to avoid spurious correlation between trending series.
    """
    temperature = figures.get_national_temperature(readings).toDF("year", "figure")
    chem_index = figures.get_current_index(points).toDF("year", "figure")
    drivers = temperature.withColumn("driver", F.lit("temperature")).unionByName(
        chem_index.withColumn("driver", F.lit("chem_index"))
    )
    lagged = (
        _compute_year_over_year_changes(drivers, "driver", "figure")
        .withColumn("lag_years", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn("year", F.try_add("year", "lag_years"))
    )
    production = _compute_year_over_year_changes(
        figures.get_national_production(crops), "item_code", "production"
    )
    pairs = join_yearly(production, lagged, "inner")
    result = compute_correlations(
        pairs, ["item_code", "driver", "lag_years"], "production", "figure"
    )
    return result.withColumnRenamed("num_years", "num_pairs")


def fit_production_regression(
    crops: DataFrame, readings: DataFrame, points: DataFrame
) -> DataFrame:
    """Regress each crop's log production jointly on year, temperature and the chemical index."""
    joined = figures.get_national_production(crops).filter(F.col("production") > 0)
    for yearly in (
        figures.get_national_temperature(readings),
        figures.get_current_index(points),
    ):
        joined = join_yearly(joined, yearly, "inner")
    features = {
        "year_effect": F.col("year").cast("double") - BASE_YEAR,
        "temperature_effect": F.col("average_temperature"),
        "chem_effect": F.col("chem_index"),
    }
    observations = joined.withColumns(
        {**features, "log_production": F.log("production")}
    )
    fits = fit_least_squares(
        observations, ["item_code"], "log_production", list(features)
    )
    return fits.filter(F.col("num_rows") >= MIN_YEARS).withColumnRenamed(
        "num_rows", "num_years"
    )


def _compute_year_over_year_changes(
    df: DataFrame, series_col: str, metric_col: str
) -> DataFrame:
    """Replace a metric with its year-over-year change, dropping rows without the preceding year."""
    window = figures.series_year_window(series_col)
    return (
        df.select(
            series_col,
            "year",
            (F.col(metric_col) - F.lag(metric_col).over(window)).alias(metric_col),
            (F.lag("year").over(window) == cast_to_long("year") - 1).alias(
                "is_next_year"
            ),
        )
        .filter("is_next_year")
        .drop("is_next_year")
    )
