"""Data quality and profiling jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.domain import FIGURE_KEY, REQUIRED_FACT_COLUMNS
from harvestry.operators import checks, profiling
from harvestry.plans import audits
from harvestry.plans.facts import select_fact_candidates
from harvestry.schemas import CROP_RECORD
from harvestry.session import run_concurrently
from harvestry.sources.dataset import Dataset
from harvestry.sources.delimited import parse_lines
from harvestry.warehouse import loading, tables
from harvestry.warehouse.catalog import Warehouse


def check_staging_tables(
    spark: SparkSession, data_dir: str, *, gate: bool = False
) -> DataFrame:
    """Log and return row counts for the four staging tables; with `gate`, fail if any is empty."""
    data = Dataset(spark, data_dir)
    table_names = (
        "temperature_readings",
        "crop_records",
        "flag_definitions",
        "chem_index_points",
    )
    return checks.check_row_counts(
        {name: data.read(name) for name in table_names}, gate=gate
    )


def check_dimension_tables(
    spark: SparkSession, data_dir: str, target: str | None = None, *, gate: bool = False
) -> DataFrame:
    """Load all five dimensions and return their row counts; with `gate`, fail if any is empty."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    run_concurrently(
        spark,
        partial(loading.load_temperature, warehouse, data.read("temperature_readings")),
        partial(loading.load_index, warehouse, data.read("chem_index_points")),
        partial(loading.load_items, warehouse, data.read("crop_records")),
        partial(loading.load_elements, warehouse, data.read("crop_records")),
        partial(loading.load_flags, warehouse, data.read("flag_definitions")),
    )
    return checks.check_row_counts(
        warehouse.read_all(tables.DIMENSION_TABLES), gate=gate
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate dimension keys, and index years that fan out the fact join."""
    data = Dataset(spark, data_dir)
    return audits.find_dimension_key_violations(
        data.read("crop_records"),
        data.read("flag_definitions"),
        data.read("chem_index_points"),
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the distinct candidate fact rows."""
    candidates = select_fact_candidates(
        Dataset(spark, data_dir).read("crop_records")
    ).distinct()
    return checks.count_nulls(candidates, REQUIRED_FACT_COLUMNS)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item, element and flag codes in loaded or incoming facts that have no dimension row."""
    data = Dataset(spark, data_dir)
    return audits.find_unknown_codes(
        data.read("crop_records"),
        data.read("crop_revisions"),
        data.read("flag_definitions"),
    )


def reconcile_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between staging and the fact table for each year."""
    data = Dataset(spark, data_dir)
    return audits.reconcile_facts(
        data.read("crop_records"),
        data.read("chem_index_points"),
        data.read("temperature_readings"),
    )


def check_repeated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find crop records with duplicate keys, distinguishing identical from conflicting versions."""
    return audits.find_duplicate_figures(Dataset(spark, data_dir).read("crop_records"))


def check_temperature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country-years with missing or duplicate monthly temperature readings."""
    return audits.audit_temperature_coverage(
        Dataset(spark, data_dir).read("temperature_readings")
    )


def check_yield_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that reported yield is consistent with production and harvested area."""
    return audits.audit_yield_consistency(Dataset(spark, data_dir).read("crop_records"))


def check_typing_slips(
    spark: SparkSession, data_dir: str, *, factor: float = 100.0
) -> DataFrame:
    """Find data entry errors (wrong sign or misplaced decimal point) and suggest corrections."""
    return audits.find_value_outliers(
        Dataset(spark, data_dir).read("crop_records"), factor
    )


def compare_crop_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged values that reloading the crop files would add, remove or change."""
    data = Dataset(spark, data_dir)
    incoming_crops = parse_lines(data.read("crop_lines"), CROP_RECORD).filter(
        F.col("reason").isNull()
    )
    return audits.diff_delivery(data.read("crop_records"), incoming_crops)


def flag_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show per year and measure how the United States figures were obtained."""
    data = Dataset(spark, data_dir)
    return audits.compute_flag_distribution(
        data.read("crop_records"), data.read("flag_definitions")
    )


def approx_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the two large staging tables with row, null and approximate distinct counts."""
    data = Dataset(spark, data_dir)
    return checks.union_all(
        profiling.profile_columns(data.read(name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("crop_records", "temperature_readings")
    )


def approx_skewed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed keys (codes and years in at least 1% of crop rows) to guide table layout."""
    crops = Dataset(spark, data_dir).read("crop_records")
    return profiling.find_frequent_values(crops, FIGURE_KEY).withColumnRenamed(
        "num_rows", "approx_rows"
    )
