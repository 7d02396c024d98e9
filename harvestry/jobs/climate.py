"""Jobs that relate production and yields to temperature and agricultural chemicals."""

from pyspark.sql import DataFrame, SparkSession

from harvestry.plans import areas, figures, influences, warming, yields
from harvestry.sources.dataset import Dataset


def production_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each United States crop's production with the yearly temperature."""
    dataset = Dataset(spark, data_dir)
    production_df = figures.get_national_production(dataset.read("crop_records"))
    temperature_df = figures.get_national_temperature(
        dataset.read("temperature_readings")
    )
    return influences.compute_production_correlation(
        production_df, temperature_df, "average_temperature"
    )


def production_chem_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each United States crop's production with the agricultural chemicals index."""
    dataset = Dataset(spark, data_dir)
    production_df = figures.get_national_production(dataset.read("crop_records"))
    index_df = figures.get_current_index(dataset.read("chem_index_points"))
    return influences.compute_production_correlation(
        production_df, index_df, "chem_index"
    )


def production_lagged_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate production changes with temperature and index changes at lags of 0 to 2 years."""
    dataset = Dataset(spark, data_dir)
    return influences.compute_lagged_correlation(
        dataset.read("crop_records"),
        dataset.read("temperature_readings"),
        dataset.read("chem_index_points"),
    )


def yield_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outlier-robust Spearman correlation of each area's yields and temperature."""
    dataset = Dataset(spark, data_dir)
    return yields.compute_rank_correlation(
        dataset.read("crop_records"), dataset.read("temperature_readings")
    )


def yield_monthly_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly sensitivity by correlating crop yields with each month's temperature."""
    dataset = Dataset(spark, data_dir)
    return yields.compute_monthly_sensitivity(
        dataset.read("crop_records"), dataset.read("temperature_readings")
    )


def yield_shock_years(
    spark: SparkSession, data_dir: str, *, below: float = 0.75
) -> DataFrame:
    """Find harvest failures: yields far below the median of the previous five years."""
    return yields.find_yield_shocks(
        Dataset(spark, data_dir).read("crop_records"), below=below
    )


def approx_yield_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper yield quantiles per crop and decade across all areas."""
    return yields.compute_decade_quantiles(
        Dataset(spark, data_dir).read("crop_records")
    )


def temperature_adjusted_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly temperatures per country, adjusted for missing or duplicate months."""
    return warming.compute_adjusted_temperatures(
        Dataset(spark, data_dir).read("temperature_readings")
    )


def temperature_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's warming trend since 1961, in degrees per decade."""
    return warming.fit_warming_trends(
        Dataset(spark, data_dir).read("temperature_readings")
    )


def match_area_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match crop areas to temperature countries by name, keeping unmatched areas in the result."""
    dataset = Dataset(spark, data_dir)
    return areas.match_countries(
        dataset.read("crop_records"), dataset.read("temperature_readings")
    )


def link_renamed_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link areas to countries, handling official names, spelling variants and name changes."""
    dataset = Dataset(spark, data_dir)
    return areas.link_countries(
        dataset.read("crop_records"), dataset.read("temperature_readings")
    )
