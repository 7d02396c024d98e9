"""Process a stream of revisions, which may be late, out of order or duplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harvestry import domain
from harvestry.functions.columns import all_not_null
from harvestry.plans.leaders import get_top_crops_per_year
from harvestry.plans.revisions import get_latest_revisions
from harvestry.streaming.repeats import deduplicate_stream
from harvestry.streaming.runner import start_stream
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import Warehouse

# The maximum delay between release and receipt before a revision counts as late.
ALLOWED_DELAY = timedelta(hours=24)

_CROP_YEAR_KEY = ["year", "item_code"]


def track_latest_revisions(
    warehouse: Warehouse, revisions_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest revision of each figure. The target table is the only state."""
    table = warehouse[tables.LATEST_REVISIONS]

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(
            get_latest_revisions(batch_df), domain.FIGURE_KEY, domain.REVISION_ORDER
        )

    return start_stream(
        revisions_df.writeStream.foreachBatch(upsert_batch),
        warehouse,
        table.spec,
        interval,
    )


def monitor_deliveries(
    warehouse: Warehouse, revisions_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Count received rows and distinct, late and incomplete revisions per release day."""
    table = warehouse[tables.DAILY_DELIVERIES]
    # Both timestamps are UTC. Unlike subtracting them, adding an interval ignores session DST.
    deadline = F.col("released_at") + F.lit(ALLOWED_DELAY)
    deliveries_df = revisions_df.select(
        F.to_date("released_at").alias("release_day"),
        "revision_id",
        (F.col("received_at") > deadline).alias("is_late"),
        (~all_not_null(*domain.REQUIRED_FACT_COLUMNS)).alias("is_incomplete"),
    )
    # Deduplicated rows feed the revision counts; a day-only copy of every row feeds num_rows.
    combined_df = deduplicate_stream(deliveries_df).unionByName(
        deliveries_df.select("release_day"), allowMissingColumns=True
    )
    daily_counts_df = combined_df.groupBy("release_day").agg(
        F.count_if(F.col("revision_id").isNull()).alias("num_rows"),
        F.count("revision_id").alias("num_revisions"),
        F.count_if("is_late").alias("num_late"),
        F.count_if("is_incomplete").alias("num_incomplete"),
    )

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        table.replace(batch_df)

    writer = daily_counts_df.writeStream.outputMode("complete").foreachBatch(
        overwrite_table
    )
    return start_stream(writer, warehouse, table.spec, interval)


def track_top_crops(
    warehouse: Warehouse,
    crops_df: DataFrame,
    revisions_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the top national crops per year, initialized from the static ``crops_df``.

    Production is stored for every crop, because a downward revision can move another crop into
    the ranking. Each micro-batch re-ranks only the years it affects.
    """
    reported_table = warehouse[tables.REPORTED_PRODUCTION]
    revised_table = warehouse[tables.REVISED_PRODUCTION]
    ranking_table = warehouse[tables.LIVE_TOP_CROPS]

    def load_baseline() -> None:
        grouped = _filter_national_production(crops_df).groupBy(*_CROP_YEAR_KEY)
        ranking_table.replace(
            _get_top_crops(
                reported_table.replace(grouped.agg(F.max("value").alias("production")))
            )
        )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        latest_df = get_latest_revisions(
            _filter_national_production(batch_df), _CROP_YEAR_KEY
        )
        updates_df = latest_df.withColumnRenamed("value", "production").drop(
            "flag_code"
        )
        affected_years = revised_table.upsert(
            updates_df, _CROP_YEAR_KEY, domain.REVISION_ORDER
        )
        if not affected_years:
            return
        is_affected = F.col("year").isin(affected_years)
        revised_df = (
            revised_table.read().filter(is_affected).drop(*domain.REVISION_ORDER)
        )
        unrevised_df = (
            reported_table.read()
            .filter(is_affected)
            .join(revised_df, _CROP_YEAR_KEY, "left_anti")
        )
        top_crops_df = _get_top_crops(unrevised_df.unionByName(revised_df))
        ranking_table.rewrite(
            lambda df: df.filter(~is_affected).unionByName(top_crops_df)
        )

    warehouse.start_once(ranking_table.spec, load_baseline)
    writer = revisions_df.writeStream.foreachBatch(upsert_batch)
    return start_stream(writer, warehouse, ranking_table.spec, interval)


def _filter_national_production(df: DataFrame) -> DataFrame:
    is_national = (F.col("area") == domain.HOME_AREA) & (
        F.col("element") == domain.PRODUCTION
    )
    return df.filter(is_national & all_not_null(*_CROP_YEAR_KEY))


def _get_top_crops(production_df: DataFrame) -> DataFrame:
    return get_top_crops_per_year(production_df.filter(all_not_null("production")))
