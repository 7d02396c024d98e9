"""Load dimension and fact tables from staged data. Single-table loaders return the loaded table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.domain import FACT_COLUMNS, HOME_AREA, HOME_COUNTRY
from harvestry.functions.columns import all_not_null, first_null_reason
from harvestry.operators.checks import EmptyTableError, check_row_counts
from harvestry.plans import dimensions, facts
from harvestry.session import run_concurrently
from harvestry.storage.spec import TableSpec
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import Warehouse


def load_temperature(
    warehouse: Warehouse, readings: DataFrame, country: str = HOME_COUNTRY
) -> DataFrame:
    """Overwrite the yearly temperature dimension."""
    return warehouse[tables.TEMPERATURE].replace(
        dimensions.get_country_temperatures(readings, country)
    )


def load_index(warehouse: Warehouse, points: DataFrame) -> DataFrame:
    """Overwrite the chemical index dimension."""
    return warehouse[tables.CHEM_INDEX].replace(
        dimensions.get_distinct_index_points(points)
    )


def load_items(warehouse: Warehouse, crops: DataFrame) -> DataFrame:
    """Overwrite the item (crop) dimension."""
    return warehouse[tables.ITEM].replace(dimensions.items(crops))


def load_elements(warehouse: Warehouse, crops: DataFrame) -> DataFrame:
    """Overwrite the element dimension. ``unit`` stays null, as an element may have several."""
    return warehouse[tables.ELEMENT].replace(dimensions.get_distinct_elements(crops))


def load_flags(warehouse: Warehouse, definitions: DataFrame) -> DataFrame:
    """Overwrite the flag dimension."""
    return warehouse[tables.FLAG].replace(dimensions.flags(definitions))


def load_yearly_dimensions(
    warehouse: Warehouse, points: DataFrame, readings: DataFrame
) -> None:
    """Overwrite the index and temperature dimensions, which facts reference by surrogate key."""
    run_concurrently(
        warehouse.spark,
        partial(load_index, warehouse, points),
        partial(load_temperature, warehouse, readings),
    )


def load_fact(
    warehouse: Warehouse, crops: DataFrame, area: str = HOME_AREA
) -> DataFrame:
    """Overwrite the crop fact table, looking up surrogate keys in the stored yearly dimensions.

    Also truncates the applied revisions table, so earlier daily deliveries can be replayed.
    """
    applied_table = warehouse[tables.APPLIED_REVISIONS]
    applied_table.recover()
    if applied_table.exists():
        applied_table.rewrite(lambda df: df.limit(0))
    rejects_df = _find_incomplete_rows(
        crops.filter(F.col("area") == area), tables.CROP_PRODUCTION
    )
    run_concurrently(
        warehouse.spark,
        partial(
            warehouse[tables.CROP_PRODUCTION].replace,
            _build_linked_facts(warehouse, crops, area),
        ),
        partial(warehouse[tables.FACT_REJECTS].replace, rejects_df),
    )
    return warehouse[tables.CROP_PRODUCTION].read()


def load_delivery(
    warehouse: Warehouse,
    delivery_df: DataFrame,
    area: str = HOME_AREA,
    *,
    truncate: bool = False,
) -> DataFrame:
    """Append a delivery's facts with the next ``load_no``, or overwrite as load 1 if ``truncate``.

    Appending neither deduplicates against existing facts nor updates them.
    """
    table = warehouse[tables.CROP_PRODUCTION_BY_LOAD]
    load_no = 1 if truncate else table.next_number("load_no", first=1)
    facts_df = _build_linked_facts(warehouse, delivery_df, area).withColumn(
        "load_no", F.lit(load_no)
    )
    return table.load(facts_df, truncate=truncate)


def load_world_fact(
    warehouse: Warehouse, crops: DataFrame, readings: DataFrame
) -> DataFrame:
    """Overwrite the country temperature dimension, then the crop fact table for all areas."""
    spec = tables.WORLD_CROP_PRODUCTION
    temperature_table = warehouse[tables.COUNTRY_TEMPERATURE]
    run_concurrently(
        warehouse.spark,
        partial(
            temperature_table.replace, dimensions.aggregate_country_years(readings)
        ),
        partial(
            warehouse[tables.WORLD_FACT_REJECTS].replace,
            _find_incomplete_rows(crops, spec),
        ),
    )
    distinct_df = (
        crops.select("area", *FACT_COLUMNS)
        .filter(all_not_null(*spec.required))
        .distinct()
    )
    return warehouse[spec].replace(
        facts.link_to_country_years(distinct_df, temperature_table.read())
    )


def require_tables(warehouse: Warehouse, *specs: TableSpec) -> None:
    """Raise ``EmptyTableError`` if any of the tables is missing."""
    if missing := [spec.name for spec in specs if not warehouse[spec].exists()]:
        raise EmptyTableError(missing)


def require_rows(warehouse: Warehouse, *specs: TableSpec) -> None:
    """Log table row counts, and raise ``EmptyTableError`` if any table is missing or empty."""
    require_tables(warehouse, *specs)
    check_row_counts(warehouse.read_all(specs))


def read_resolved_fact(warehouse: Warehouse) -> DataFrame:
    """Read the crop fact table joined to the index and temperature dimensions."""
    facts_df = warehouse[tables.CROP_PRODUCTION].read()
    index_df = warehouse[tables.CHEM_INDEX].read()
    return facts.with_temperature(
        facts.with_index(facts_df, index_df),
        warehouse[tables.TEMPERATURE].read(),
        "average_temperature",
        "average_temperature_uncertainty",
    )


def with_yearly_ids(warehouse: Warehouse, facts_df: DataFrame) -> DataFrame:
    """Add the surrogate keys of the stored index and temperature dimensions, joining on year."""
    index_table = warehouse[tables.CHEM_INDEX]
    temperature_table = warehouse[tables.TEMPERATURE]
    return facts.link_to_years(facts_df, index_table.read(), temperature_table.read())


def _build_linked_facts(warehouse: Warehouse, crops: DataFrame, area: str) -> DataFrame:
    return with_yearly_ids(warehouse, facts.get_distinct_facts(crops, area))


def _find_incomplete_rows(crops: DataFrame, spec: TableSpec) -> DataFrame:
    incomplete_df = crops.filter(~all_not_null(*spec.required))
    return incomplete_df.select(
        "area", *FACT_COLUMNS, first_null_reason(*spec.required).alias("reason")
    )
