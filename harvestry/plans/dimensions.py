"""Build dimension table rows from staged data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.domain import FIRST_TEMPERATURE_YEAR, HOME_COUNTRY, MONTHS
from harvestry.functions.columns import all_not_null

# The standard reference period for temperature anomalies.
BASELINE_YEARS = (1961, 1990)


def items(crops: DataFrame) -> DataFrame:
    """Return distinct crop (code, name) pairs for all areas. Renamed codes get a row per name."""
    return crops.select("item_code", F.col("item").alias("item_name")).distinct()


def get_distinct_elements(crops: DataFrame) -> DataFrame:
    """Return distinct measure (code, name) pairs for all areas."""
    return crops.select(
        "element_code", F.col("element").alias("element_name")
    ).distinct()


def flags(flag_definitions: DataFrame) -> DataFrame:
    """Return distinct flag (code, description) pairs. The empty string is a valid code."""
    return flag_definitions.select("flag_code", "flag_description").distinct()


def get_distinct_index_points(index_points: DataFrame) -> DataFrame:
    """Return distinct chemical index points. A year with two releases keeps both rows."""
    columns = ("units", "year", "value", "last_historical_period", "last_updated")
    return index_points.select(*columns).distinct()


def one_name_per_code(dimension: DataFrame) -> DataFrame:
    """Deduplicate (code, name) rows to the minimum name per code to prevent join fan-out."""
    code, name = dimension.columns
    # With min instead of min_by, Spark would drop the dimension's DISTINCT and sort every
    # source row.
    return dimension.groupBy(code).agg(F.min_by(name, name).alias(name))


def get_current_items(crops: DataFrame) -> DataFrame:
    """Return each crop code's current name, the year that name first appeared, and ``num_names``.

    The current name is the most frequent one in the latest year in which the code has a name. Ties
    are broken by frequency across all years. Codes that never have a name are kept with a null one.
    """
    name_stats = (
        crops.filter(all_not_null("item_code"))
        .groupBy("item_code", "item", "year")
        .count()
        .groupBy("item_code", "item")
        .agg(
            F.min("year").alias("named_since"),
            F.max(F.struct("year", "count")).alias("latest_use"),
            F.sum("count").alias("uses"),
        )
    )
    sort_key = F.struct("latest_use", "uses", "item", "named_since")
    current = F.max(F.when(all_not_null("item"), sort_key))
    return name_stats.groupBy("item_code").agg(
        current["item"].alias("item_name"),
        current["named_since"].alias("named_since"),
        F.count("item").alias("num_names"),
    )


def resolve_element_units(crops: DataFrame) -> DataFrame:
    """Return the most frequent (name, unit) pair for each measure code.

    ``deviating_rows`` counts the code's rows with a different or null name or unit.
    """
    by_label = crops.filter(all_not_null("element_code")).groupBy(
        "element_code", "element", "unit"
    )
    most_frequent = F.max(
        F.when(all_not_null("element", "unit"), F.struct("count", "element", "unit"))
    )
    return (
        by_label.count()
        .groupBy("element_code")
        .agg(
            most_frequent["element"].alias("element_name"),
            most_frequent["unit"].alias("unit"),
            F.sum("count").alias("num_rows"),
            (F.sum("count") - F.zeroifnull(most_frequent["count"])).alias(
                "deviating_rows"
            ),
        )
    )


def filter_dated_readings(
    readings: DataFrame, first_year: int = FIRST_TEMPERATURE_YEAR
) -> DataFrame:
    """Keep readings with a country and a date in or after ``first_year``, and add ``year``."""
    # A filter on the date is pushed down to the Parquet scan; a filter on its year would not be.
    is_in_range = F.col("dt") >= F.make_date(F.lit(first_year), F.lit(1), F.lit(1))
    return readings.filter(is_in_range & F.col("country").isNotNull()).withColumn(
        "year", F.year("dt")
    )


def aggregate_country_years(
    readings: DataFrame, first_year: int = FIRST_TEMPERATURE_YEAR
) -> DataFrame:
    """Aggregate readings by country and year, averaging temperatures and summing uncertainties.

    Readings are not deduplicated, and years with only null readings are kept.
    """
    return (
        filter_dated_readings(readings, first_year)
        .groupBy("country", "year")
        .agg(
            F.count("average_temperature").alias("num_readings"),
            F.avg("average_temperature").alias("average_temperature"),
            F.sum("average_temperature_uncertainty").alias(
                "average_temperature_uncertainty"
            ),
        )
    )


def compute_yearly_mean_temperatures(readings: DataFrame) -> DataFrame:
    """Compute ``average_temperature`` per country and year, omitting years without data."""
    country_years = aggregate_country_years(
        readings.filter(all_not_null("average_temperature"))
    )
    return country_years.select("country", "year", "average_temperature")


def compute_monthly_mean_temperatures(readings: DataFrame) -> DataFrame:
    """Compute ``months``, twelve monthly means (null if missing), per country and measured year."""
    temperature = F.col("average_temperature")
    monthly_means = (
        F.avg(F.when(F.month("dt") == month, temperature)) for month in MONTHS
    )
    valid_readings = filter_dated_readings(readings.filter(temperature.isNotNull()))
    return valid_readings.groupBy("country", "year").agg(
        F.array(*monthly_means).alias("months")
    )


def get_country_temperatures(
    readings: DataFrame,
    country: str = HOME_COUNTRY,
    first_year: int = FIRST_TEMPERATURE_YEAR,
) -> DataFrame:
    """Return the yearly temperatures of one country."""
    country_years = aggregate_country_years(
        readings.filter(F.col("country") == country), first_year
    )
    return country_years.drop("country", "num_readings")


def temperature_anomalies(
    readings: DataFrame, baseline_years: tuple[int, int] = BASELINE_YEARS
) -> DataFrame:
    """Compute each country's yearly temperatures and their deviation from its baseline mean."""
    temperature = F.col("average_temperature")
    baseline_temperature = F.when(F.col("year").between(*baseline_years), temperature)
    return (
        aggregate_country_years(readings)
        .withColumn(
            "baseline", F.avg(baseline_temperature).over(Window.partitionBy("country"))
        )
        .withColumn("anomaly", temperature - F.col("baseline"))
    )
