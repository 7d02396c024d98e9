"""Jobs that apply, track and analyse revisions of the crop figures."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.domain import FACT_COLUMNS
from harvestry.plans import revisions
from harvestry.session import run_concurrently
from harvestry.sources.dataset import Dataset
from harvestry.storage.scratch import materialized
from harvestry.warehouse import daily, loading, revising, tables
from harvestry.warehouse.catalog import Warehouse


def upsert_crop_revisions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert revisions into the crop figures table, initialising it on a target's first run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    warehouse.start_once(
        tables.CROP_FIGURES,
        lambda: revising.store_initial_figures(warehouse, data.read("crop_records")),
    )
    return revising.merge_revisions(warehouse, data.read("crop_revisions"))


def refresh_fact_changed_years(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Bring the stored United States facts up to date, rewriting only the revised years."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)
    warehouse.start_once(
        tables.REVISED_FACTS,
        lambda: revising.store_revisable_facts(warehouse, data.read("crop_records")),
    )
    revised_years = revising.revise_facts(warehouse, data.read("crop_revisions"))
    facts_df = warehouse[tables.REVISED_FACTS].read()
    return facts_df.select(
        *FACT_COLUMNS, F.col("year").isin(revised_years).alias("year_rewritten")
    )


def warehouse_daily_update(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply revisions to the star schema, after an initial load on a target's first run."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, target)

    def run_initial_load() -> None:
        crops_df = data.read("crop_records")
        run_concurrently(
            spark,
            partial(
                loading.load_temperature, warehouse, data.read("temperature_readings")
            ),
            partial(loading.load_index, warehouse, data.read("chem_index_points")),
            partial(loading.load_items, warehouse, crops_df),
            partial(loading.load_elements, warehouse, crops_df),
            partial(loading.load_flags, warehouse, data.read("flag_definitions")),
        )
        loading.require_rows(warehouse, *tables.DIMENSION_TABLES)
        loading.load_fact(warehouse, crops_df)
        loading.require_rows(warehouse, tables.CROP_PRODUCTION)

    warehouse.start_once(tables.CROP_PRODUCTION, run_initial_load)
    daily.apply_delivery(warehouse, data.read("crop_revisions"))
    return daily.read_current_facts(warehouse)


def compact_appended_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    *,
    file_mib: int = 128
) -> DataFrame:
    """Append revisions to the crop archive by month, compact it and report file counts per year."""
    data = Dataset(spark, data_dir)
    table = Warehouse(spark, target)[tables.CROP_ARCHIVE]
    table.replace(data.read("crop_records"))
    revisions_df = data.read("crop_revisions")
    month = F.month("received_at")
    for (month_no,) in revisions_df.select(month).distinct().orderBy(1).collect():
        table.load(
            revisions_df.filter(month.eqNullSafe(month_no)).select(
                *table.spec.schema.names
            )
        )

    def count_rows_per_file(is_compact: bool) -> DataFrame:
        counts_df = table.read().groupBy("year", "_metadata.file_name").count()
        return counts_df.withColumn("is_compact", F.lit(is_compact))

    before_df = materialized(count_rows_per_file(is_compact=False), "files")
    table.compact(file_mib << 20)
    is_compact = F.col("is_compact")
    by_year = before_df.union(count_rows_per_file(is_compact=True)).groupBy("year")
    return by_year.agg(
        F.sum(F.when(is_compact, F.col("count"))).alias("num_rows"),
        F.count_if(~is_compact).alias("files_before"),
        F.count_if(is_compact).alias("files_after"),
    )


def revision_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store every published version of each figure with its validity interval (SCD Type 2)."""
    history_df = revisions.build_figure_history(
        Dataset(spark, data_dir).read("crop_revisions")
    )
    return Warehouse(spark, target)[tables.FIGURE_HISTORY].replace(history_df)


def figures_as_of(
    spark: SparkSession, data_dir: str, *, moment: str = "2024-04-01 00:00:00"
) -> DataFrame:
    """Return a point-in-time snapshot of all crop figures as known at ``moment`` (UTC)."""
    data = Dataset(spark, data_dir)
    return revisions.get_figures_as_of(
        data.read("crop_records"), data.read("crop_revisions"), moment
    )


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the figures added, changed or withdrawn by revisions, per area and measure."""
    data = Dataset(spark, data_dir)
    return revisions.summarize_revision_impact(
        data.read("crop_records"), data.read("crop_revisions")
    )


def flag_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each flag's reliability by the frequency and size of revisions to its figures."""
    data = Dataset(spark, data_dir)
    return revisions.compute_flag_reliability(
        data.read("crop_records"), data.read("crop_revisions")
    )
