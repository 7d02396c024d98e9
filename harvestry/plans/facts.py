"""Build facts from staged crop rows and join them to their dimensions.

Dimension joins have no broadcast hint. Spark broadcasts a dimension when it is small enough, and
otherwise uses a shuffle join and splits skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.domain import (
    FACT_COLUMNS,
    HOME_AREA,
    HOME_COUNTRY,
    REQUIRED_FACT_COLUMNS,
)
from harvestry.functions.columns import all_not_null
from harvestry.operators.lookup import join_lookup
from harvestry.plans import dimensions


def area_to_country(area: Column) -> Column:
    """Map an area name in the crop source to its country name in the temperature source."""
    return F.when(area == HOME_AREA, HOME_COUNTRY).otherwise(area)


def join_yearly(
    df: DataFrame, yearly_lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a yearly aggregate, checking its size because dirty data can have unbounded years."""
    return join_lookup(df, yearly_lookup, ["year"], how)


def select_fact_candidates(crops: DataFrame, area: str = HOME_AREA) -> DataFrame:
    """Select the fact columns for one area, keeping duplicates and nulls."""
    return crops.filter(F.col("area") == area).select(*FACT_COLUMNS)


def get_distinct_facts(crops: DataFrame, area: str = HOME_AREA) -> DataFrame:
    """Return one area's distinct valid facts, ignoring non-fact columns such as the note."""
    return (
        select_fact_candidates(crops, area)
        .filter(all_not_null(*REQUIRED_FACT_COLUMNS))
        .distinct()
    )


def link_to_years(
    facts: DataFrame, index: DataFrame, temperature: DataFrame
) -> DataFrame:
    """Add the index and temperature foreign keys to facts by joining on year.

    A fact appears once for each index row of its year. Unmatched foreign keys are null.
    """
    index_ids = index.select("year", F.col("production_id").alias("chem_production_id"))
    joined = facts.join(index_ids, "year", "left")
    return joined.join(temperature.select("year", "temperature_id"), "year", "left")


def link_to_country_years(facts: DataFrame, temperature: DataFrame) -> DataFrame:
    """Add the temperature foreign key to facts from any area by joining on country and year."""
    temperature_ids = temperature.select("country", "year", "temperature_id")
    facts_with_country = facts.withColumn("country", area_to_country(F.col("area")))
    return facts_with_country.join(temperature_ids, ["country", "year"], "left").drop(
        "country"
    )


def with_index(facts: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``chem_value`` and ``chem_last_updated`` to stored facts by joining on the index id."""
    details = index.select(
        F.col("production_id").alias("chem_production_id"), *_index_detail_columns()
    )
    joined = facts.join(details, "chem_production_id", "left")
    return joined.select(*facts.columns, "chem_value", "chem_last_updated")


def with_temperature(
    facts: DataFrame, temperature: DataFrame, *columns: str
) -> DataFrame:
    """Add temperature dimension columns to stored facts by joining on the temperature id."""
    joined = facts.join(
        temperature.select("temperature_id", *columns), "temperature_id", "left"
    )
    return joined.select(*facts.columns, *columns)


def build_year_context(index_points: DataFrame, readings: DataFrame) -> DataFrame:
    """Combine index rows and temperatures with a full outer join on year."""
    index = dimensions.get_distinct_index_points(index_points).select(
        "year", *_index_detail_columns()
    )
    temperature = dimensions.get_country_temperatures(readings).select(
        "year", "average_temperature"
    )
    return index.filter(all_not_null("year")).join(temperature, "year", "full")


def build_wide_facts(
    crops: DataFrame,
    flag_definitions: DataFrame,
    index_points: DataFrame,
    readings: DataFrame,
) -> DataFrame:
    """Denormalize facts by left joining all five dimensions, keeping unmatched facts."""
    index = dimensions.get_distinct_index_points(index_points).select(
        "year", *_index_detail_columns()
    )
    temperature = dimensions.get_country_temperatures(readings).select(
        "year", "average_temperature"
    )
    wide_facts = join_yearly(
        get_distinct_facts(crops).join(index, "year", "left"), temperature
    )
    code_dimensions = (
        dimensions.flags(flag_definitions),
        dimensions.get_distinct_elements(crops),
        dimensions.items(crops),
    )
    for name_lookup in map(dimensions.one_name_per_code, code_dimensions):
        wide_facts = join_lookup(
            wide_facts, name_lookup, name_lookup.columns[:1], "left"
        )
    return wide_facts


def filter_year_range(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Keep rows from ``first_year`` to ``last_year``, inclusive."""
    return df.filter(F.col("year").between(first_year, last_year))


def _index_detail_columns() -> list[Column]:
    return [
        F.col("value").alias("chem_value"),
        F.col("last_updated").alias("chem_last_updated"),
    ]
