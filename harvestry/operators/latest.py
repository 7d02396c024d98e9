"""Deduplicate and upsert rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, with nulls sorting first.

    The remaining columns break ties, so the result is deterministic. Using an aggregate instead of
    a window reduces a hot key to one row per task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_by)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_winner")
    )
    return latest_df.select(*key_cols, "_winner.*").select(*df.columns)


def filter_newer_updates(
    updates_df: DataFrame,
    existing_df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the updates that are newer, by ``order_by``, than all existing rows for their key."""
    matched_df = existing_df.join(updates_df, list(key_cols), "left_semi")
    matched_df = matched_df.select(
        F.struct(*key_cols).alias("_key"), F.struct(*order_by).alias("_age")
    )
    is_stale = (F.struct(*key_cols) == F.col("_key")) & (
        F.struct(*order_by) <= F.col("_age")
    )
    return updates_df.join(matched_df, is_stale, "left_anti")


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert the updates, replacing all existing rows with a matching key."""
    return existing_df.join(updates_df, list(key_cols), "left_anti").unionByName(
        updates_df
    )
