"""Production rankings of crops and areas over time. Ties always share a rank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.functions.columns import decade_of, safe_ratio, cast_to_long
from harvestry.operators.ranking import get_top_k_per_group, with_rank_and_total
from harvestry.plans import dimensions, figures
from harvestry.plans.figures import SERIES_KEY, series_year_window

TOP_N = 10


def get_top_crops_per_year(production: DataFrame, top: int = TOP_N) -> DataFrame:
    """Rank crops by production within each year and keep rows with ``crop_rank <= top``."""
    return get_top_k_per_group(production, ["year"], "production", top, "crop_rank")


def get_top_national_crops(crops: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return each year's top national crops by production, with their names."""
    item_names = dimensions.one_name_per_code(dimensions.items(crops))
    return (
        get_top_crops_per_year(figures.get_national_production(crops), top)
        .join(item_names, "item_code", "left")
        .select("year", "item_code", "item_name", "production", "crop_rank")
    )


def find_top_crop_streaks(crops: DataFrame, top: int = TOP_N) -> DataFrame:
    """Find each national crop's streaks of consecutive years in the top N."""
    # Gaps and islands: year minus row number is constant within a streak.
    streak_id = cast_to_long("year") - F.row_number().over(
        series_year_window("item_code")
    )
    return (
        get_top_crops_per_year(figures.get_national_production(crops), top)
        .withColumn("run", streak_id)
        .groupBy("item_code", "run")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count("*").cast("int").alias("num_years"),
            F.min("crop_rank").alias("best_rank"),
        )
        .drop("run")
    )


def compute_top_crop_turnover(crops: DataFrame, top: int = TOP_N) -> DataFrame:
    """Return the national crops that enter, stay in or leave the top N in each decade."""
    totals = (
        figures.get_national_production(crops)
        .groupBy(decade_of(F.col("year")).alias("decade"), "item_code")
        .agg(F.sum("production").alias("production"))
    )
    ranked = with_rank_and_total(totals, ["decade"], "production", "rank", "total")
    # Emit each rank for its own decade and for the next, where it becomes the previous rank.
    shift = F.col("shift")
    rank_changes = (
        ranked.withColumn("shift", F.explode(F.array(F.lit(0), F.lit(10))))
        .groupBy(F.try_add("decade", shift).alias("decade"), "item_code")
        .agg(
            F.max(F.when(shift == 0, F.col("rank"))).alias("crop_rank"),
            F.max(F.when(shift > 0, F.col("rank"))).alias("previous_rank"),
        )
    )
    is_top = F.col("crop_rank") <= top
    was_top = F.col("previous_rank") <= top
    movement = (
        F.when(is_top & was_top, "stayed").when(is_top, "entered").otherwise("left")
    )
    decades = ranked.select("decade").distinct()
    return (
        rank_changes.filter(is_top | was_top)
        .join(decades, "decade", "left_semi")
        .withColumn("movement", movement)
    )


def compute_world_shares(crops: DataFrame) -> DataFrame:
    """Compute each area's rank and share of world production per crop and year."""
    production = figures.get_area_production(crops)
    ranked = with_rank_and_total(
        production, ["item_code", "year"], "production", "area_rank", "world_production"
    )
    share = safe_ratio(F.col("production"), F.col("world_production"))
    return ranked.select(
        *SERIES_KEY,
        "year",
        "production",
        "world_production",
        share.alias("share"),
        "area_rank"
    )
