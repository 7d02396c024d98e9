"""Cleaned yearly inputs for the analyses, with one value per series and year."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from harvestry.domain import FIGURE_KEY, HOME_AREA, PRODUCTION, YIELD
from harvestry.functions.columns import all_not_null, cast_to_long
from harvestry.operators.latest import get_latest_per_key
from harvestry.plans.dimensions import get_country_temperatures
from harvestry.plans.facts import get_distinct_facts

# Identifies the time series of one crop in one area.
SERIES_KEY = ("area_code", "item_code")


def series_year_window(*partition_columns: str) -> WindowSpec:
    """Return a window partitioned by the given columns and ordered by ascending year."""
    return Window.partitionBy(*partition_columns).orderBy(cast_to_long("year"))


def get_national_production(crops: DataFrame, area: str = HOME_AREA) -> DataFrame:
    """Sum one area's ``production`` per crop and year, consistent with its fact table."""
    production_records = crops.filter(
        (F.col("element") == PRODUCTION) & all_not_null("value")
    )
    by_crop_year = get_distinct_facts(production_records, area).groupBy(
        "item_code", "year"
    )
    return by_crop_year.agg(F.sum("value").alias("production"))


def get_max_figures(crops: DataFrame) -> DataFrame:
    """Return the maximum ``value`` per area code, crop, measure code and year."""
    records = crops.filter(all_not_null(*FIGURE_KEY, "value"))
    return records.groupBy(*FIGURE_KEY).agg(F.max("value").alias("value"))


def get_area_production(crops: DataFrame) -> DataFrame:
    """Return the maximum reported ``production`` per area code, crop and year."""
    return _get_max_reported_values(crops, PRODUCTION, "area_code", "production")


def get_area_yields(crops: DataFrame, area_column: str = "area_code") -> DataFrame:
    """Return the maximum reported ``crop_yield`` per area (code or name), crop and year."""
    return _get_max_reported_values(crops, YIELD, area_column, "crop_yield")


def pivot_measures(crops: DataFrame, **measures: str) -> DataFrame:
    """Pivot to one row per series and year, with a named column for each element's maximum."""
    element = F.col("element")
    max_aggs = (
        F.max(F.when(element == measure, F.col("value"))).alias(name)
        for name, measure in measures.items()
    )
    records = crops.filter(
        element.isin(*measures.values()) & all_not_null(*SERIES_KEY, "year")
    )
    return records.groupBy(*SERIES_KEY, "year").agg(*max_aggs)


def get_national_temperature(readings: DataFrame) -> DataFrame:
    """Return the home country's yearly ``average_temperature``, omitting years without data."""
    valid_readings = readings.filter(all_not_null("average_temperature"))
    return get_country_temperatures(valid_readings).select(
        "year", "average_temperature"
    )


def get_current_index(index_points: DataFrame) -> DataFrame:
    """Return the latest non-null ``chem_index`` per year, breaking ties by the largest value."""
    releases = index_points.filter(all_not_null("year", "value")).select(
        "year", "last_updated", "value"
    )
    latest = get_latest_per_key(releases, ["year"], ["last_updated", "value"])
    return latest.select("year", F.col("value").alias("chem_index"))


def _get_max_reported_values(
    crops: DataFrame, element: str, area_column: str, output_column: str
) -> DataFrame:
    key = (area_column, "item_code", "year")
    records = crops.filter((F.col("element") == element) & all_not_null(*key, "value"))
    return records.groupBy(*key).agg(F.max("value").alias(output_column))
