"""Yield quantiles, shocks and temperature sensitivity across all areas."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestry.domain import YIELD
from harvestry.functions.columns import decade_of, evaluate_once
from harvestry.functions.statistics import median_of_sorted
from harvestry.operators.crowding import num_tasks_for_key
from harvestry.operators.fixed_effects import fit_two_way_fixed_effects
from harvestry.operators.lookup import join_lookup
from harvestry.plans import dimensions
from harvestry.plans.facts import area_to_country
from harvestry.plans.figures import SERIES_KEY, get_area_yields, series_year_window
from harvestry.plans.influences import compute_correlations

# Temperatures are joined by name, so these analyses also key areas by name.
_NAMED_SERIES_KEY = ("area", "item_code")

# Skewed countries are salted into slices, and the country's yearly data is replicated to each.
# Below this slice size, the replicated data would be about as large as the yields.
_MIN_YIELDS_PER_SLICE = 1000

_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# Round yearly means before ranking so that equal means tie regardless of summation order.
_TEMPERATURE_DECIMALS = 6

# Below this residual temperature variation (squared degrees), an estimated effect would be noise.
_MIN_TEMPERATURE_VARIATION = 0.01


def compute_decade_quantiles(crops: DataFrame) -> DataFrame:
    """Approximate the p10, p50 and p90 yield per crop and decade using mergeable sketches."""
    quantiles = F.percentile_approx(
        "crop_yield", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_area_yields(crops)
        .groupBy("item_code", decade_of(F.col("year")).alias("decade"))
        .agg(
            F.count("*").alias("num_figures"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_yield_shocks(
    crops: DataFrame, *, below: float = 0.75, years_back: int = 5, min_years: int = 3
) -> DataFrame:
    """Find years in which a yield is less than ``below`` times its median over the prior years."""
    lookback_window = series_year_window(*SERIES_KEY).rangeBetween(-years_back, -1)
    prior_yields = F.col("earlier")
    baseline = F.col("usual_yield")
    actual = F.col("crop_yield")
    return (
        get_area_yields(crops)
        .withColumn(
            "earlier", F.sort_array(F.collect_list(actual).over(lookback_window))
        )
        .withColumn("usual_yield", evaluate_once(median_of_sorted(prior_yields)))
        .filter(
            (F.size(prior_yields) >= min_years)
            & (actual < below * baseline)
            & (baseline > 0)
        )
        .select(
            *SERIES_KEY,
            "year",
            actual,
            baseline,
            (1 - actual / baseline).alias("shortfall"),
        )
    )


def compute_rank_correlation(crops: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the Spearman correlation of each yield series with its country's yearly temperature."""
    temperature = F.round("average_temperature", _TEMPERATURE_DECIMALS)
    country_years = dimensions.compute_yearly_mean_temperatures(readings).withColumn(
        "average_temperature", temperature
    )
    ranks = _join_country_years(crops, country_years).select(
        *_NAMED_SERIES_KEY,
        _mean_rank("crop_yield").alias("yield_rank"),
        _mean_rank("average_temperature").alias("temperature_rank"),
    )
    result = compute_correlations(
        ranks, _NAMED_SERIES_KEY, "yield_rank", "temperature_rank"
    )
    return result.withColumnRenamed("correlation", "rank_correlation")


def compute_monthly_sensitivity(crops: DataFrame, readings: DataFrame) -> DataFrame:
    """Correlate each yield series with the temperature of each calendar month."""
    # Including the slice in the grouping key reuses the join's partitioning and avoids a shuffle.
    series_cols = ("slice", *_NAMED_SERIES_KEY)
    pairs = (
        _join_country_years(
            crops,
            dimensions.compute_monthly_mean_temperatures(readings),
            in_slices=True,
        )
        .select(
            *series_cols,
            "crop_yield",
            F.posexplode("months").alias("month", "temperature"),
        )
        .withColumn("month", F.col("month") + 1)
    )
    return compute_correlations(
        pairs, [*series_cols, "month"], "crop_yield", "temperature"
    ).drop("slice")


def estimate_temperature_effect(crops: DataFrame, readings: DataFrame) -> DataFrame:
    """Estimate each crop's change in log yield per degree, with area and year fixed effects."""
    observations = (
        _join_country_years(
            crops, dimensions.compute_yearly_mean_temperatures(readings)
        )
        .filter(F.col("crop_yield") > 0)
        .withColumn("log_yield", F.log("crop_yield"))
    )
    fits = fit_two_way_fixed_effects(
        observations,
        group="item_code",
        unit="area",
        period="year",
        x="average_temperature",
        y="log_yield",
        min_variation=_MIN_TEMPERATURE_VARIATION,
    )
    return fits.withColumnRenamed("num_units", "num_areas")


def _join_country_years(
    crops: DataFrame, country_years: DataFrame, *, in_slices: bool = False
) -> DataFrame:
    """Inner join yields to ``country_years`` on country and year.

    With ``in_slices``, the result is partitioned by ``slice``, a salted country key that keeps each
    series together.
    """
    yields = get_area_yields(crops, "area").withColumn(
        "country", area_to_country(F.col("area"))
    )
    if in_slices:
        return _join_in_slices(yields, country_years, _num_slices_for_country(crops))
    return join_lookup(yields, country_years, ["country", "year"], "inner").drop(
        "country"
    )


def _num_slices_for_country(crops: DataFrame) -> Column:
    """Return the number of slices (salt buckets) per ``country``; one unless it is skewed."""
    yield_records = crops.filter(F.col("element") == YIELD)
    countries = yield_records.select(area_to_country(F.col("area")).alias("country"))
    return num_tasks_for_key(countries, ["country"], _MIN_YIELDS_PER_SLICE)


def _join_in_slices(
    yields: DataFrame, country_years: DataFrame, num_slices: Column
) -> DataFrame:
    """Run a salted join, replicating a country's data to each slice as a lookup map keyed by year."""
    payload = F.struct(*country_years.drop("country", "year").columns)
    salted_key = F.struct("country", "part").alias("slice")
    # Keep the salt nullable on both sides; otherwise the join would cast its key and shuffle again.
    year_maps = (
        country_years.withColumn(
            "part", F.explode_outer(F.sequence(F.lit(0), num_slices - 1))
        )
        .groupBy(salted_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("year", payload))).alias("years")
        )
    )
    with_salt = yields.withColumn("part", F.pmod(F.hash("item_code"), num_slices))
    salted_yields = with_salt.select("*", salted_key).drop("country", "part")
    return (
        join_lookup(salted_yields, year_maps, ["slice"], "inner", even_keys=True)
        .withColumn("figures", F.col("years")[F.col("year")])
        .filter(F.col("figures").isNotNull())
        .select(*salted_yields.columns, "figures.*")
    )


def _mean_rank(metric_col: str) -> Column:
    """Rank a column within its series, assigning tied values their average rank."""
    window = Window.partitionBy(*_NAMED_SERIES_KEY).orderBy(metric_col)
    return (F.rank().over(window) + F.count("*").over(window)) / 2
