"""Jobs that load source files into staging tables."""

from pyspark.sql import DataFrame, SparkSession

from harvestry import schemas
from harvestry.sources.dataset import Dataset
from harvestry.sources.delimited import Layout
from harvestry.warehouse import staging, tables
from harvestry.warehouse.catalog import Warehouse

ARCHIVE_LAYOUT = Layout(delimiter="|", header_lines=0, date_format="DD/MM/YYYY")


def stage_crop_production(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the crop staging table with the well-formed lines of the crop files."""
    lines_df = Dataset(spark, data_dir).read("crop_lines")
    warehouse = Warehouse(spark, target)
    return staging.stage_delimited(
        warehouse, tables.STAGE_CROP_PRODUCTION, lines_df, truncate=True
    )


def stage_temperature(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the monthly temperature staging table with the well-formed source lines."""
    lines_df = Dataset(spark, data_dir).read("temperature_lines")
    warehouse = Warehouse(spark, target)
    return staging.stage_delimited(
        warehouse, tables.STAGE_TEMPERATURE, lines_df, truncate=True
    )


def stage_flags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the staged flag definitions, treating the empty string as a valid code."""
    lines_df = Dataset(spark, data_dir).read("flag_lines")
    warehouse = Warehouse(spark, target)
    return staging.stage_delimited(
        warehouse, tables.STAGE_FLAG, lines_df, truncate=True
    )


def stage_custom_layout(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the temperature archive files (pipe-delimited, no header, day-first dates)."""
    lines_df = Dataset(spark, data_dir).read("temperature_alt_lines")
    return staging.stage_delimited(
        Warehouse(spark, target),
        tables.STAGE_TEMPERATURE,
        lines_df,
        ARCHIVE_LAYOUT,
        truncate=True,
    )


def stage_files_all_or_nothing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage only the crop files with no malformed lines and return a load report for all files."""
    lines_df = Dataset(spark, data_dir).read("crop_lines")
    warehouse = Warehouse(spark, target)
    return staging.stage_clean_files(
        warehouse, tables.STAGE_CROP_PRODUCTION, lines_df, truncate=True
    )


def stage_load_errors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Record each rejected line of the three CSV sources with its location and error reason."""
    data = Dataset(spark, data_dir)
    sources = {
        "crop_lines": (data.read("crop_lines"), schemas.CROP_RECORD),
        "temperature_lines": (
            data.read("temperature_lines"),
            schemas.TEMPERATURE_READING,
        ),
        "flag_lines": (data.read("flag_lines"), schemas.FLAG_DEFINITION),
    }
    return staging.record_load_errors(Warehouse(spark, target), sources).drop(
        "raw_line"
    )


def append_staging_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append crop records and then their revisions to the staging table, without deduplicating."""
    data = Dataset(spark, data_dir)
    staging_table = Warehouse(spark, target)[tables.STAGE_CROP_PRODUCTION]
    staging_table.load(data.read("crop_records"))
    return staging_table.load(
        data.read("crop_revisions").select(*schemas.CROP_RECORD.names)
    )


def extract_chem_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract the bulk file's annual agricultural chemicals index to CSV, one row per point."""
    lines_df = Dataset(spark, data_dir).read("series_lines")
    return staging.extract_index(Warehouse(spark, target), lines_df)


def stage_chem_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Extract the chemicals index and stage the CSV, converting its update timestamps to UTC."""
    warehouse = Warehouse(spark, target)
    staging.extract_index(warehouse, Dataset(spark, data_dir).read("series_lines"))
    return staging.stage_index_extract(warehouse)
