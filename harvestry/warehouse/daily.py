"""Daily incremental load: upsert a delivery of revisions into the star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.domain import (
    FACT_COLUMNS,
    FACT_KEY,
    HOME_AREA,
    REQUIRED_FACT_COLUMNS,
    REVISION_ORDER,
)
from harvestry.functions.columns import all_not_null
from harvestry.operators.latest import filter_newer_updates
from harvestry.operators.lookup import join_lookup
from harvestry.plans import dimensions
from harvestry.plans.revisions import get_latest_revisions
from harvestry.session import run_concurrently
from harvestry.storage.scratch import materialized
from harvestry.storage.table import Table
from harvestry.warehouse import loading, tables
from harvestry.warehouse.catalog import Warehouse
from harvestry.warehouse.revising import set_aside_revisions


def apply_delivery(
    warehouse: Warehouse, delivery_df: DataFrame, area: str = HOME_AREA
) -> None:
    """Append new dimension rows, then upsert the latest revision of each fact key.

    Revised facts get new surrogate keys, and all other rows keep theirs. Only fact table files
    containing a revised year are rewritten. Marking revisions as applied is the final write, so an
    interrupted update is safe to rerun, and deliveries may be split, reordered or replayed.
    """
    for spec in (*tables.DIMENSION_TABLES, tables.CROP_PRODUCTION):
        warehouse[spec].recover()
    loading.require_tables(warehouse, *tables.DIMENSION_TABLES, tables.CROP_PRODUCTION)

    area_df = delivery_df.filter(F.col("area") == area)
    reject_table = warehouse[tables.DELIVERY_REJECTS]
    run_concurrently(
        warehouse.spark,
        partial(_add_new_rows, warehouse[tables.ITEM], dimensions.items(delivery_df)),
        partial(
            _add_new_rows,
            warehouse[tables.ELEMENT],
            dimensions.get_distinct_elements(delivery_df),
        ),
        partial(set_aside_revisions, reject_table, area_df, REQUIRED_FACT_COLUMNS),
    )
    loading.require_rows(warehouse, *tables.DIMENSION_TABLES)

    applied_table = warehouse[tables.APPLIED_REVISIONS]
    applied_table.create()
    latest_df = get_latest_revisions(
        area_df.filter(all_not_null(*REQUIRED_FACT_COLUMNS)), FACT_KEY
    )
    updates_df = filter_newer_updates(
        latest_df, applied_table.read(), FACT_KEY, REVISION_ORDER
    )
    updates_df = materialized(updates_df, "revisions")
    revised_df = loading.with_yearly_ids(warehouse, updates_df.select(*FACT_COLUMNS))
    warehouse[tables.CROP_PRODUCTION].upsert(revised_df, FACT_KEY)
    applied_table.upsert(updates_df.select(*applied_table.spec.schema.names), FACT_KEY)
    loading.require_rows(warehouse, tables.CROP_PRODUCTION)


def read_current_facts(warehouse: Warehouse) -> DataFrame:
    """Return the current facts with ``is_revised``, item name, index value and temperature."""
    applied_df = warehouse[tables.APPLIED_REVISIONS].read()
    item_names_df = dimensions.one_name_per_code(warehouse[tables.ITEM].read())
    facts_df = loading.read_resolved_fact(warehouse).join(
        applied_df, list(FACT_KEY), "left"
    )
    return join_lookup(facts_df, item_names_df, ["item_code"], "left").select(
        "crop_production_id",
        *FACT_COLUMNS,
        all_not_null("revision_id").alias("is_revised"),
        "item_name",
        "chem_value",
        "average_temperature",
    )


def _add_new_rows(dimension: Table, rows: DataFrame) -> None:
    new_df = materialized(
        rows.subtract(dimension.read().select(*rows.columns)), dimension.spec.name
    )
    if not new_df.isEmpty():
        dimension.load(new_df)
