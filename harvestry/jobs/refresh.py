"""Jobs that run a full warehouse refresh from the source files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from harvestry.domain import PRODUCTION
from harvestry.schemas import TEMPERATURE_READING
from harvestry.sources.dataset import Dataset
from harvestry.sources.delimited import Layout
from harvestry.storage.spec import TableSpec
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import Warehouse
from harvestry.warehouse.constraints import find_constraint_violations
from harvestry.warehouse.loading import read_resolved_fact
from harvestry.warehouse.refresh import Delimited, Refresh, Sources, refresh_warehouse
from harvestry.warehouse.reports import CROP_CLIMATE, load_decade_report
from harvestry.warehouse.user_tables import StagedTable


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild and validate all ten tables; return the facts with index and temperature values."""
    warehouse = refresh_warehouse(spark, Sources.of(Dataset(spark, data_dir)), target)
    return read_resolved_fact(warehouse).drop("chem_production_id", "temperature_id")


def warehouse_refresh_restart(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stop a refresh after the dimensions, resume from its run log, and return table row counts."""
    sources = Sources.of(Dataset(spark, data_dir))
    warehouse = Warehouse(spark, target)
    partial_refresh = Refresh(warehouse, sources)
    partial_refresh.run(stop_after="dimensions")
    resumed_refresh = Refresh(warehouse, sources, partial_refresh.run_id)
    resumed_refresh.run()
    return resumed_refresh.report().select("table_name", "num_records")


def warehouse_user_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    strict: bool = False
) -> DataFrame:
    """Refresh from the temperature archive, adding two user tables to compare a second source."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    archive = Delimited(
        data.path("temperature_alt_lines"), Layout("|", 0, "DD/MM/YYYY")
    )
    second_source_spec = TableSpec("stage_second_temperature", TEMPERATURE_READING)
    user_tables = [
        StagedTable(second_source_spec, data.path("temperature_lines")),
        CROP_CLIMATE,
    ]
    sources = replace(Sources.of(data), temperatures=archive)
    Refresh(warehouse, sources, user_tables=user_tables, strict=strict).run()
    return warehouse[CROP_CLIMATE.spec].read()


def warehouse_key_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Find primary and foreign key violations in the star schema, building it first if missing."""
    warehouse = _build_warehouse(spark, data_dir, target)
    return find_constraint_violations(
        warehouse, [*tables.DIMENSION_TABLES, tables.CROP_PRODUCTION]
    )


def warehouse_decade_report(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    measure: str = PRODUCTION
) -> DataFrame:
    """Report decade averages of `measure`, temperature and the chemical index for each crop.

    The star schema is built first if any of its tables is missing.
    """
    return load_decade_report(_build_warehouse(spark, data_dir, target), measure)


def _build_warehouse(
    spark: SparkSession, data_dir: str, target: str | None
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    if not all(
        warehouse[spec].exists()
        for spec in (*tables.DIMENSION_TABLES, tables.CROP_PRODUCTION)
    ):
        Refresh(warehouse, Sources.of(Dataset(spark, data_dir))).run()
    return warehouse
