"""Streaming jobs that process all available input and return their output table.

When rerun with the same ``target``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from harvestry.sources.dataset import Dataset
from harvestry.streaming import loads, revisions
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import Warehouse


def stream_stage_crop_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage crop files as they arrive, processing each line exactly once."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    loads.stage_crop_lines(warehouse, data.stream("crop_lines")).awaitTermination()
    return warehouse[tables.LIVE_STAGE_CROP_PRODUCTION].read()


def stream_annual_temperature(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each country's annual temperature as readings arrive, with no cutoff for late data."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    loads.track_temperatures(
        warehouse, data.stream("temperature_readings")
    ).awaitTermination()
    return warehouse[tables.LIVE_TEMPERATURE].read()


def stream_fact_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Feed the United States fact table from arriving crop rows, never storing a repeat."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    index_df = data.read("chem_index_points")
    readings_df = data.read("temperature_readings")
    loads.stream_facts(
        warehouse, data.stream("crop_records"), index_df, readings_df
    ).awaitTermination()
    return warehouse[tables.LIVE_FACTS].read()


def stream_latest_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest version of each revised figure, handling out-of-order revisions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    revisions.track_latest_revisions(
        warehouse, data.stream("crop_revisions")
    ).awaitTermination()
    return warehouse[tables.LATEST_REVISIONS].read()


def stream_daily_delivery_check(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count total rows and duplicate, late and incomplete revisions per release day."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    revisions.monitor_deliveries(
        warehouse, data.stream("crop_revisions")
    ).awaitTermination()
    return warehouse[tables.DAILY_DELIVERIES].read()


def stream_top_crops(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Keep each year's ten leading United States crops current while figures are revised."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    crops_df = data.read("crop_records")
    revisions_stream = data.stream("crop_revisions")
    revisions.track_top_crops(warehouse, crops_df, revisions_stream).awaitTermination()
    return warehouse[tables.LIVE_TOP_CROPS].read()
