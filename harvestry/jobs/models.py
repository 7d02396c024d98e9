"""Modeling jobs: regression, forecasting, imputation and clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.plans import (
    figures,
    forecast,
    imputation,
    influences,
    trajectories,
    yields,
)
from harvestry.sources.dataset import Dataset


def production_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each United States crop's production to time, temperature and the index together."""
    data = Dataset(spark, data_dir)
    return influences.fit_production_regression(
        data.read("crop_records"),
        data.read("temperature_readings"),
        data.read("chem_index_points"),
    )


def yield_temperature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each crop's yield change per degree of warming, with area and year fixed effects."""
    data = Dataset(spark, data_dir)
    return yields.estimate_temperature_effect(
        data.read("crop_records"), data.read("temperature_readings")
    )


def production_forecast(
    spark: SparkSession, data_dir: str, *, last_known_year: int = 2017, horizon: int = 5
) -> DataFrame:
    """Forecast each series `horizon` years ahead, including held-out actuals for comparison."""
    production = figures.get_area_production(
        Dataset(spark, data_dir).read("crop_records")
    )
    return forecast.forecast_production(production, last_known_year, horizon)


def impute_missing_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing or invalid yields; also mask and impute years ending in 5 as a holdout set."""
    crops = Dataset(spark, data_dir).read("crop_records")
    return imputation.impute_yields(crops, hidden=F.abs(F.col("year") % 10) == 5)


def crop_trajectory_clusters(
    spark: SparkSession, data_dir: str, *, shapes: int = 5
) -> DataFrame:
    """Group the production trajectories of all areas and crops into `shapes` clusters."""
    production = figures.get_area_production(
        Dataset(spark, data_dir).read("crop_records")
    )
    return trajectories.cluster_trajectories(production, shapes)
