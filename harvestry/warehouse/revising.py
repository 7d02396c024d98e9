"""Upsert revisions into warehouse tables without a full reload.

Each row records the revision that wrote it and is only replaced by a newer one. Merges are
therefore idempotent, and the result doesn't depend on batching or arrival order.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.domain import FACT_KEY, FIGURE_KEY, HOME_AREA, REVISION_ORDER
from harvestry.functions.columns import all_not_null, first_null_reason
from harvestry.plans.facts import get_distinct_facts
from harvestry.plans.revisions import get_initial_figures, get_latest_revisions
from harvestry.session import run_concurrently
from harvestry.storage.spec import TableSpec
from harvestry.storage.table import Table
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import Warehouse


def store_initial_figures(warehouse: Warehouse, crops_df: DataFrame) -> None:
    """Overwrite the figures table with one row per key, quarantining rows with null keys."""
    rejects_df = _find_incomplete_rows(
        crops_df, FIGURE_KEY, tables.INITIAL_FIGURE_REJECTS
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse[tables.CROP_FIGURES].replace, get_initial_figures(crops_df)),
        partial(warehouse[tables.INITIAL_FIGURE_REJECTS].replace, rejects_df),
    )


def merge_revisions(warehouse: Warehouse, revisions: DataFrame) -> DataFrame:
    """Upsert revisions into the figures table and return it, quarantining rows with null keys."""
    figures_table = warehouse[tables.CROP_FIGURES]
    run_concurrently(
        warehouse.spark,
        partial(
            figures_table.upsert,
            get_latest_revisions(revisions),
            FIGURE_KEY,
            REVISION_ORDER,
        ),
        partial(
            set_aside_revisions,
            warehouse[tables.REVISION_REJECTS],
            revisions,
            FIGURE_KEY,
        ),
    )
    return figures_table.read()


def store_revisable_facts(
    warehouse: Warehouse, crops_df: DataFrame, area: str = HOME_AREA
) -> None:
    """Overwrite the revised facts table with one area's distinct facts, partitioned by year."""
    warehouse[tables.REVISED_FACTS].replace(get_distinct_facts(crops_df, area))


def revise_facts(
    warehouse: Warehouse, revisions: DataFrame, area: str = HOME_AREA
) -> list[int]:
    """Upsert revisions into the revised facts table and return the affected years.

    A revision replaces all facts for its item, element and year with a single row.
    """
    valid_df = revisions.filter((F.col("area") == area) & all_not_null("flag_code"))
    latest_df = get_latest_revisions(valid_df, FACT_KEY)
    return warehouse[tables.REVISED_FACTS].upsert(latest_df, FACT_KEY, REVISION_ORDER)


def set_aside_revisions(
    rejects: Table, revisions: DataFrame, required: Sequence[str]
) -> None:
    """Quarantine revisions with a null required column, skipping those already in ``rejects``."""
    rejects.create()
    invalid_df = _find_incomplete_rows(revisions, required, rejects.spec).distinct()
    rejects.load(invalid_df.join(rejects.read(), "revision_id", "left_anti"))


def _find_incomplete_rows(
    df: DataFrame, required: Sequence[str], rejects: TableSpec
) -> DataFrame:
    incomplete_df = df.filter(~all_not_null(*required))
    return incomplete_df.withColumn("reason", first_null_reason(*required)).select(
        *rejects.schema.names
    )
