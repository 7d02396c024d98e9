"""Yearly temperatures and warming trends, adjusted for missing or duplicate months.

A simple yearly mean is biased upward if winter readings are missing. To avoid this, each month is
compared with the country's baseline for that calendar month, and only the anomalies are averaged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.domain import MONTHS
from harvestry.plans.dimensions import compute_monthly_mean_temperatures
from harvestry.plans.influences import MIN_YEARS

_YEARS_PER_DECADE = 10


def compute_adjusted_temperatures(readings: DataFrame) -> DataFrame:
    """Compute ``num_months``, mean anomaly and adjusted temperature per country and observed year.

    ``adjusted_temperature`` is the country's annual baseline plus the mean anomaly (``departure``).
    It is null if any calendar month was never observed in that country.
    """
    means = [F.col("months")[month - 1] for month in MONTHS]
    baselines = {
        f"usual_{month}": F.avg(mean).over(Window.partitionBy("country"))
        for month, mean in zip(MONTHS, means)
    }
    anomaly_sum = sum(
        F.zeroifnull(mean - F.col(name)) for mean, name in zip(means, baselines)
    )
    annual_baseline = sum(map(F.col, baselines)) / len(MONTHS)
    return (
        compute_monthly_mean_temperatures(readings)
        .withColumns({**baselines, "num_months": F.size(F.array_compact("months"))})
        .withColumn("departure", anomaly_sum / F.col("num_months"))
        .withColumn("adjusted_temperature", annual_baseline + F.col("departure"))
        .drop("months", *baselines)
    )


def fit_warming_trends(readings: DataFrame) -> DataFrame:
    """Fit a least-squares trend, in degrees per decade, for countries with enough observed years."""
    slope = F.regr_slope("departure", "year")
    return (
        compute_adjusted_temperatures(readings)
        .groupBy("country")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").alias("num_years"),
            (slope * _YEARS_PER_DECADE).alias("degrees_per_decade"),
        )
        .filter(F.col("num_years") >= MIN_YEARS)
    )
