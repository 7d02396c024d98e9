"""Rollups and correlations for the bulk file's other series and its categories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.columns import all_not_null
from harvestry.operators.latest import get_latest_per_key
from harvestry.operators.reachability import roll_up_hierarchy
from harvestry.plans.facts import join_yearly
from harvestry.plans.figures import get_national_production
from harvestry.plans.influences import compute_correlations
from harvestry.storage.scratch import materialized

_PERIOD_KEY = ("series_id", "year", "quarter", "month")

# Periods have four-digit years, so years outside this range can never join to a series.
_SERIES_YEAR_RANGE = (0, 9999)


def get_current_points(points: DataFrame) -> DataFrame:
    """Return the latest valid, non-null value per series and period, taking the largest on ties."""
    valid_points = points.filter(F.col("reason").isNull() & all_not_null("value"))
    order_cols = ("last_updated", "value")
    return get_latest_per_key(
        valid_points.select(*_PERIOD_KEY, *order_cols), _PERIOD_KEY, order_cols
    )


def roll_up_to_years(points: DataFrame) -> DataFrame:
    """Aggregate quarterly and monthly series to yearly means and flag complete years."""
    frequency = F.when(all_not_null("quarter"), "Q").otherwise("M")
    periods_in_year = F.when(F.col("frequency") == "Q", 4).otherwise(12)
    return (
        get_current_points(
            points.filter(all_not_null("quarter") | all_not_null("month"))
        )
        .groupBy("series_id", frequency.alias("frequency"), "year")
        .agg(
            F.count("*").cast("int").alias("num_periods"),
            F.avg("value").alias("annual_value"),
        )
        .withColumn("is_complete", F.col("num_periods") == periods_in_year)
    )


def correlate_series_with_production(points: DataFrame, crops: DataFrame) -> DataFrame:
    """Correlate each yearly series with total national crop production."""
    yearly = get_current_points(
        points.filter(F.col("quarter").isNull() & F.col("month").isNull())
    )
    production = get_national_production(crops).filter(
        F.col("year").between(*_SERIES_YEAR_RANGE)
    )
    totals = production.groupBy("year").agg(F.sum("production").alias("total"))
    return compute_correlations(
        join_yearly(yearly, totals, "inner"), ["series_id"], "value", "total"
    )


def roll_up_categories(records: DataFrame) -> DataFrame:
    """Compute the subcategory count, distinct series count and depth of each category's subtree."""
    records = materialized(records, "categories")
    category = F.col("category_id").alias("node")
    rolled_up = roll_up_hierarchy(
        records.select(category, F.col("parent_category_id").alias("parent")),
        records.select(category, F.explode("childseries").alias("item")),
    )
    return rolled_up.toDF(
        "category_id", "num_subcategories", "num_series", "levels_below"
    )
