"""Jobs that compute production trends and rank crops and areas."""

from pyspark.sql import DataFrame, SparkSession

from harvestry.plans import leaders, trends
from harvestry.plans.facts import get_distinct_facts
from harvestry.sources.dataset import Dataset
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import Warehouse


def production_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each United States crop changed from year to year, measure by measure."""
    return trends.compute_yearly_change(
        get_distinct_facts(Dataset(spark, data_dir).read("crop_records"))
    )


def production_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each United States crop's compound yearly growth and the year of its peak."""
    return trends.compute_growth_rates(Dataset(spark, data_dir).read("crop_records"))


def production_trend_breaks(
    spark: SparkSession, data_dir: str, *, min_years: int = 10
) -> DataFrame:
    """Find each series' trend breakpoint and the growth rates before and after it."""
    return trends.find_trend_breaks(
        Dataset(spark, data_dir).read("crop_records"), min_years
    )


def production_moving_average(
    spark: SparkSession, data_dir: str, *, years: int = 5
) -> DataFrame:
    """Compute a moving average of production per area and crop to smooth out harvest noise."""
    return trends.compute_moving_average(
        Dataset(spark, data_dir).read("crop_records"), years
    )


def production_growth_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' growth per decade into harvested area and yield contributions."""
    return trends.decompose_growth(Dataset(spark, data_dir).read("crop_records"))


def production_rollup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Materialize a production cube by area, crop and decade for downstream consumers to share."""
    summary = trends.build_production_cube(
        Dataset(spark, data_dir).read("crop_records")
    )
    return Warehouse(spark, target)[tables.PRODUCTION_SUMMARY].replace(summary)


def fill_production_gaps(
    spark: SparkSession, data_dir: str, *, longest_gap: int = 5
) -> DataFrame:
    """Interpolate short gaps in each series so that missing records don't understate totals."""
    return trends.interpolate_gaps(
        Dataset(spark, data_dir).read("crop_records"), longest_gap
    )


def national_yearly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give a line per United States year: production, its concentration, temperature and index."""
    data = Dataset(spark, data_dir)
    return trends.build_national_overview(
        data.read("crop_records"),
        data.read("temperature_readings"),
        data.read("chem_index_points"),
    )


def top_crops_per_year(
    spark: SparkSession, data_dir: str, *, top: int = leaders.TOP_N
) -> DataFrame:
    """List the ten most produced United States crops of every year, ties included."""
    return leaders.get_top_national_crops(
        Dataset(spark, data_dir).read("crop_records"), top
    )


def top_crops_turnover(
    spark: SparkSession, data_dir: str, *, top: int = leaders.TOP_N
) -> DataFrame:
    """Show which United States crops enter, stay in or leave the top ten in each decade."""
    return leaders.compute_top_crop_turnover(
        Dataset(spark, data_dir).read("crop_records"), top
    )


def top_crop_streaks(
    spark: SparkSession, data_dir: str, *, top: int = leaders.TOP_N
) -> DataFrame:
    """List each United States crop's unbroken runs of years in the top ten."""
    return leaders.find_top_crop_streaks(
        Dataset(spark, data_dir).read("crop_records"), top
    )


def world_production_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's rank and share of world production by crop and year."""
    return leaders.compute_world_shares(Dataset(spark, data_dir).read("crop_records"))
