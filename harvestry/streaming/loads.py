"""Streaming versions of the staging, temperature and fact loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from harvestry.domain import REQUIRED_FACT_COLUMNS
from harvestry.functions.columns import first_null_reason
from harvestry.plans import dimensions, facts
from harvestry.schemas import CROP_RECORD
from harvestry.sources.delimited import parse_lines
from harvestry.storage.scratch import materialized
from harvestry.streaming.repeats import deduplicate_stream
from harvestry.streaming.runner import start_stream
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import Warehouse


def stage_crop_lines(
    warehouse: Warehouse, lines_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Parse incoming crop lines and append them to the staging table, quarantining invalid ones."""
    spec = tables.LIVE_STAGE_CROP_PRODUCTION
    writer = warehouse[spec].stream_writer(parse_lines(lines_df, CROP_RECORD))
    return start_stream(writer, warehouse, spec, interval)


def track_temperatures(
    warehouse: Warehouse, readings_df: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each country's yearly temperature. Only the years that change are rewritten."""
    table = warehouse[tables.LIVE_TEMPERATURE]

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table.upsert(batch_df, ["country", "year"])

    writer = (
        dimensions.aggregate_country_years(readings_df)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return start_stream(writer, warehouse, table.spec, interval)


def stream_facts(
    warehouse: Warehouse,
    crops_df: DataFrame,
    points_df: DataFrame,
    readings_df: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append deduplicated national facts, enriched with each year's index and temperature.

    ``points_df`` and ``readings_df`` are static, so they are aggregated once rather than per
    micro-batch. Rows with a null in a required column are quarantined.
    """
    year_context_df = materialized(
        facts.build_year_context(points_df, readings_df), "years"
    )
    is_valid = F.col("reason").isNull()
    # The state store compares bytes, so add zero to normalize -0.0 to 0.0.
    candidates_df = facts.select_fact_candidates(crops_df).withColumn(
        "value", F.col("value") + 0.0
    )
    reject_reason = first_null_reason(*REQUIRED_FACT_COLUMNS)
    new_facts_df = deduplicate_stream(candidates_df).withColumn("reason", reject_reason)
    same_year = new_facts_df["year"] == year_context_df["year"]
    enriched_df = new_facts_df.join(year_context_df, same_year & is_valid, "left").drop(
        year_context_df["year"]
    )
    writer = warehouse[tables.LIVE_FACTS].stream_writer(enriched_df)
    return start_stream(writer, warehouse, tables.LIVE_FACTS, interval)
