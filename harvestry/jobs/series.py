"""Jobs that process the series and categories in the bulk file."""

from pyspark.sql import DataFrame, SparkSession

from harvestry.plans import series
from harvestry.sources import bulk_file
from harvestry.sources.dataset import Dataset
from harvestry.warehouse.catalog import Warehouse
from harvestry.warehouse.staging import stage_all_series


def extract_all_series(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the data points of all annual, quarterly and monthly series in a single table."""
    return stage_all_series(
        Warehouse(spark, target), Dataset(spark, data_dir).read("series_lines")
    )


def series_annual_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly and quarterly series to the annual grain of the crop data."""
    lines_df = Dataset(spark, data_dir).read("series_lines")
    return series.roll_up_to_years(bulk_file.parse_all_series_points(lines_df))


def series_production_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate every yearly series with total United States crop production."""
    data = Dataset(spark, data_dir)
    points_df = bulk_file.parse_all_series_points(data.read("series_lines"))
    return series.correlate_series_with_production(points_df, data.read("crop_records"))


def series_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively count the subcategories and series under each category."""
    lines_df = Dataset(spark, data_dir).read("series_lines")
    return series.roll_up_categories(bulk_file.parse_category_records(lines_df))
