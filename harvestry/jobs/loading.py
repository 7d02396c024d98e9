"""Jobs that build dimension and fact tables from typed records."""

from pyspark.sql import DataFrame, SparkSession

from harvestry.domain import FACT_COLUMNS
from harvestry.operators.lookup import join_on_nullable_key
from harvestry.plans import areas, dimensions, facts
from harvestry.sources.dataset import Dataset
from harvestry.warehouse import loading, tables
from harvestry.warehouse.catalog import Warehouse


def load_temperature_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Roll the monthly United States temperatures up to the yearly temperature dimension."""
    readings = Dataset(spark, data_dir).read("temperature_readings")
    return loading.load_temperature(Warehouse(spark, target), readings)


def load_chem_index_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the chemical index dimension from the distinct data points across all releases."""
    index_points = Dataset(spark, data_dir).read("chem_index_points")
    return loading.load_index(Warehouse(spark, target), index_points)


def load_item_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the item (crop) dimension from the distinct codes and names across all areas."""
    crops = Dataset(spark, data_dir).read("crop_records")
    return loading.load_items(Warehouse(spark, target), crops)


def load_element_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the element (measure) dimension from the distinct codes and names across all areas."""
    crops = Dataset(spark, data_dir).read("crop_records")
    return loading.load_elements(Warehouse(spark, target), crops)


def load_flag_dim(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the flag dimension, which describes how each value was obtained."""
    definitions = Dataset(spark, data_dir).read("flag_definitions")
    return loading.load_flags(Warehouse(spark, target), definitions)


def load_current_items(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load an item dimension with a unique key: one row per code, with its current name."""
    items = dimensions.get_current_items(Dataset(spark, data_dir).read("crop_records"))
    return Warehouse(spark, target)[tables.CURRENT_ITEM].replace(items)


def load_element_units(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load an element dimension with one row per code and the unit column populated."""
    elements = dimensions.resolve_element_units(
        Dataset(spark, data_dir).read("crop_records")
    )
    return Warehouse(spark, target)[tables.ELEMENT_UNIT].replace(elements)


def load_crop_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build and check the United States crop fact, linked to the stored yearly dimensions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    _load_yearly_dimensions(data, warehouse)
    loading.load_fact(warehouse, data.read("crop_records"))
    loading.require_rows(warehouse, tables.CROP_PRODUCTION)
    return loading.read_resolved_fact(warehouse).drop("average_temperature_uncertainty")


def append_fact_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append crop revisions to the fact table, continuing its surrogate key sequence.

    The first run on a target loads the yearly dimensions and the original facts. Later runs only
    append, so the foreign keys of existing facts stay valid.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)

    def run_initial_load() -> None:
        _load_yearly_dimensions(data, warehouse)
        loading.load_delivery(warehouse, data.read("crop_records"), truncate=True)

    warehouse.start_once(tables.CROP_PRODUCTION_BY_LOAD, run_initial_load)
    stored_facts = loading.load_delivery(warehouse, data.read("crop_revisions"))
    return stored_facts.select("crop_production_id", "load_no", *FACT_COLUMNS)


def load_temperature_all_countries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each country's yearly temperature and its anomaly against the 1961-1990 baseline."""
    anomalies = dimensions.temperature_anomalies(
        Dataset(spark, data_dir).read("temperature_readings")
    )
    return Warehouse(spark, target)[tables.TEMPERATURE_ANOMALIES].replace(anomalies)


def load_area_temperatures(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load yearly temperatures, mapping country names to the crop source's area names."""
    data = Dataset(spark, data_dir)
    readings = data.read("temperature_readings")
    country_mapping = areas.link_countries(data.read("crop_records"), readings)
    area_temperatures = areas.get_area_temperatures(country_mapping, readings)
    return Warehouse(spark, target)[tables.AREA_TEMPERATURE].replace(area_temperatures)


def load_fact_all_areas(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load and validate crop facts for all areas, joining each to its country's temperature."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    crops = data.read("crop_records")
    readings = data.read("temperature_readings")
    world_facts = loading.load_world_fact(warehouse, crops, readings)
    loading.require_rows(warehouse, tables.WORLD_CROP_PRODUCTION)
    temperature_dim = warehouse[tables.COUNTRY_TEMPERATURE].read()
    temperature_lookup = temperature_dim.select("temperature_id", "average_temperature")
    return join_on_nullable_key(world_facts, temperature_lookup, "temperature_id")


def star_join_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join the facts to all five dimensions and write a denormalized table for analysts."""
    data = Dataset(spark, data_dir)
    wide_facts = facts.build_wide_facts(
        data.read("crop_records"),
        data.read("flag_definitions"),
        data.read("chem_index_points"),
        data.read("temperature_readings"),
    )
    return Warehouse(spark, target)[tables.WIDE_FACTS].replace(wide_facts)


def year_range_search(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    first_year: int = 1990,
    last_year: int = 1999,
) -> DataFrame:
    """Store the United States facts in year order, and fetch a range of years from the table."""
    all_facts = facts.get_distinct_facts(Dataset(spark, data_dir).read("crop_records"))
    stored_facts = Warehouse(spark, target)[tables.PLAIN_FACTS].replace(all_facts)
    return facts.filter_year_range(stored_facts, first_year, last_year)


def _load_yearly_dimensions(data: Dataset, warehouse: Warehouse) -> None:
    index_points = data.read("chem_index_points")
    readings = data.read("temperature_readings")
    loading.load_yearly_dimensions(warehouse, index_points, readings)
