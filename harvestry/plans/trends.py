"""Time series analysis of crop production trends."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from harvestry.domain import AREA_HARVESTED, PRODUCTION
from harvestry.functions.columns import decade_of, safe_ratio, cast_to_long
from harvestry.plans import figures
from harvestry.plans.figures import SERIES_KEY, series_year_window


def compute_yearly_change(facts: DataFrame) -> DataFrame:
    """Compute yearly totals per crop and measure, and the change since the last available year."""
    window = series_year_window("item_code", "element_code")
    totals = facts.groupBy("item_code", "element_code", "year").agg(
        F.sum("value").alias("total")
    )
    lag_cols = {
        "previous_year": F.lag("year").over(window),
        "before": F.lag("total").over(window),
    }
    change = F.col("total") - F.col("before")
    return (
        totals.withColumns(lag_cols)
        .withColumns(
            {"change": change, "relative_change": F.try_divide(change, "before")}
        )
        .drop("before")
    )


def compute_growth_rates(crops: DataFrame) -> DataFrame:
    """Compute each national crop's compound annual growth and peak, using positive production only."""
    production = F.col("production")
    crop_stats = (
        figures.get_national_production(crops)
        .filter(production > 0)
        .groupBy("item_code")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by(production, "year").alias("first_production"),
            F.max_by(production, "year").alias("last_production"),
            F.min_by("year", F.struct(-production, "year")).alias("peak_year"),
            F.max(production).alias("peak_production"),
        )
    )
    exponent = F.try_divide(F.lit(1.0), cast_to_long("last_year") - F.col("first_year"))
    growth_rate = (
        F.pow(F.col("last_production") / F.col("first_production"), exponent) - 1
    )
    return crop_stats.select(
        "item_code",
        "first_year",
        "last_year",
        "first_production",
        "last_production",
        growth_rate.alias("growth_rate"),
        "peak_year",
        "peak_production",
    )


def compute_moving_average(crops: DataFrame, window_years: int = 5) -> DataFrame:
    """Compute each series' trailing mean production over ``window_years`` calendar years."""
    window = series_year_window(*SERIES_KEY).rangeBetween(1 - window_years, 0)
    return figures.get_area_production(crops).withColumns(
        {
            "num_years": F.count("*").over(window).cast("int"),
            "moving_average": F.avg("production").over(window),
        }
    )


def decompose_growth(crops: DataFrame) -> DataFrame:
    """Decompose each series' growth within a decade into harvested area and yield factors."""
    positive_measures = figures.pivot_measures(
        crops, production=PRODUCTION, land=AREA_HARVESTED
    ).filter((F.col("production") > 0) & (F.col("land") > 0))
    ratios = (
        (F.max_by(measure, "year") / F.min_by(measure, "year")).alias(
            f"{measure}_ratio"
        )
        for measure in ("production", "land")
    )
    return (
        positive_measures.groupBy(*SERIES_KEY, decade_of(F.col("year")).alias("decade"))
        .agg(
            F.min("year").alias("first_year"), F.max("year").alias("last_year"), *ratios
        )
        .filter(F.col("first_year") < F.col("last_year"))
        .withColumn("yield_ratio", F.try_divide("production_ratio", "land_ratio"))
    )


def build_production_cube(crops: DataFrame) -> DataFrame:
    """Build a production cube by area, crop and decade. A null dimension marks a subtotal."""
    # Pre-aggregate by decade so the cube's 8x expansion runs on a tenth of the rows.
    decade_totals = (
        figures.get_area_production(crops)
        .groupBy(*SERIES_KEY, decade_of(F.col("year")).alias("decade"))
        .agg(F.count("*").alias("figures"), F.sum("production").alias("production"))
    )
    return decade_totals.cube(*SERIES_KEY, "decade").agg(
        F.sum("figures").alias("num_figures"),
        F.sum("production").alias("total_production"),
    )


def interpolate_gaps(crops: DataFrame, max_gap: int = 5) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_gap`` years in each production series."""
    window = series_year_window(*SERIES_KEY)
    production = F.col("production")
    distance = F.col("distance")
    step = F.col("step")
    reported = figures.get_area_production(crops).withColumns(
        {
            "distance": F.lead("year").over(window) - cast_to_long("year"),
            "rise": F.lead(production).over(window) - production,
        }
    )
    years_to_fill = F.when(distance - 1 <= max_gap, distance - 1).otherwise(0)
    interpolated = production + F.col("rise") * step / distance
    return reported.withColumn(
        "step", F.explode(F.sequence(F.lit(0), years_to_fill))
    ).select(
        *SERIES_KEY,
        (F.col("year") + step).cast("int").alias("year"),
        F.when(step > 0, interpolated).otherwise(production).alias("production"),
        (step > 0).alias("is_filled"),
    )


def build_national_overview(
    crops: DataFrame, readings: DataFrame, points: DataFrame
) -> DataFrame:
    """Summarize total production, top crop share, temperature and chemical index by year."""
    total = F.sum("production")
    yearly_totals = (
        figures.get_national_production(crops)
        .groupBy("year")
        .agg(
            F.count("*").alias("num_crops"),
            total.alias("total_production"),
            safe_ratio(F.max("production"), total).alias("top_crop_share"),
        )
    )
    with_temperature = yearly_totals.join(
        figures.get_national_temperature(readings), "year", "left"
    )
    return with_temperature.join(figures.get_current_index(points), "year", "left")


def find_trend_breaks(
    crops: DataFrame, min_years: int = 10, tolerance: float = 1e-6
) -> DataFrame:
    """Find each series' best breakpoint for a two-segment linear fit of log production.

    Each segment needs ``min_years`` positive values. Returns the earliest breakpoint whose squared
    error is within ``tolerance`` of the minimum. Cumulative moments from both ends fit all candidate
    breakpoints at once, so the cost is linear in the length of a series.
    """
    if min_years < 2:
        raise ValueError("a line needs at least two years")
    year = F.col("year").cast("double")
    log_value = F.col("log")

    def fit_segment(window: WindowSpec) -> Column:
        count = F.count("*").over(window)
        covariance = F.covar_pop(year, log_value).over(window)
        slope = F.try_divide(covariance, F.var_pop(year).over(window))
        error = F.greatest(
            count * (F.var_pop(log_value).over(window) - slope * covariance), F.lit(0.0)
        )
        return F.struct(
            count.alias("years"), slope.alias("slope"), error.alias("error")
        )

    series_window = Window.partitionBy(*SERIES_KEY)
    before_window = series_window.orderBy("year").rowsBetween(
        Window.unboundedPreceding, -1
    )
    after_window = series_window.orderBy(F.desc("year")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    split_error = F.col("before.error") + F.col("after.error")
    positive_records = crops.filter(F.col("value") > 0)
    return (
        figures.get_area_production(positive_records)
        .withColumn("log", F.log("production"))
        .withColumn("after", fit_segment(after_window))
        .withColumns(
            {
                "before": fit_segment(before_window),
                "whole": F.first("after").over(before_window),
            }
        )
        .filter(F.least("before.years", "after.years") >= min_years)
        .withColumn(
            "is_best", split_error <= F.min(split_error).over(series_window) + tolerance
        )
        .filter("is_best")
        .withColumn("break_year", F.min("year").over(series_window))
        .filter(F.col("year") == F.col("break_year"))
        .select(
            *SERIES_KEY,
            F.col("whole.years").alias("num_years"),
            "break_year",
            F.col("before.slope").alias("growth_before"),
            F.col("after.slope").alias("growth_after"),
            split_error.alias("split_error"),
            F.col("whole.error").alias("single_error"),
        )
    )
