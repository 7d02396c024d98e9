"""Rank rows within groups that may be too large for one task.

A row's rank is 1 plus the number of rows in its group with a greater measure, so ties share a
rank. Group columns and measures must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.operators.slices import ROWS_PER_TASK, SLICE_COLUMN, with_slices
from harvestry.storage.scratch import materialized


def get_top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], measure_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the rows in each group with a rank of at most ``k``, including ties.

    Only distinct measure values are ranked, so a tie of any size takes one row. Each task keeps its
    top ``k`` before the shuffle. By default Spark only does this for ``k`` up to 1,000, so a larger
    ``k`` falls back to ranking by slice, with the same result. The input is materialized first
    because recomputing a floating-point sum may give a different value.
    """
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = with_rank_and_total(df, group_cols, measure_col, rank_col, "_total")
        return ranked_df.filter(F.col(rank_col) <= k).drop("_total")
    df = materialized(df, "rows")
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(measure_col))
    tie_counts_df = df.groupBy(*group_cols, measure_col).agg(
        F.count("*").alias("_tied")
    )
    top_values_df = tie_counts_df.withColumn(
        "_place", F.row_number().over(rank_window)
    ).filter(F.col("_place") <= k)
    rank = F.sum("_tied").over(rank_window) - F.col("_tied") + 1
    ranks_df = top_values_df.select(
        *group_cols, measure_col, rank.alias(rank_col)
    ).filter(F.col(rank_col) <= k)
    return df.join(ranks_df, [*group_cols, measure_col]).select(
        *df.columns, F.col(rank_col).cast("int")
    )


def with_rank_and_total(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_col: str,
    rank_col: str,
    total_col: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each row's exact rank within its group and the group total of the measure.

    Large groups are ranked by slice. The remaining columns act as secondary sort keys when slicing,
    so large ties are also spread across slices.
    """
    other_cols = [name for name in df.columns if name not in (*group_cols, measure_col)]
    rank_window = Window.partitionBy(*group_cols, SLICE_COLUMN).orderBy(
        F.desc(measure_col)
    )
    full_slice_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sliced_df = with_slices(
        df, group_cols, [F.desc(measure_col), *other_cols], rows_per_task
    )
    ranked_df = sliced_df.withColumns(
        {
            "_rank": F.rank().over(rank_window),
            "_sum": F.sum(measure_col).over(full_slice_window),
        }
    )
    offsets_df = _compute_slice_offsets(
        sliced_df.filter(F.col(SLICE_COLUMN).isNotNull()), group_cols, measure_col
    )
    boundary_tie_rank = F.when(F.col("_rank") == 1, F.col("_tied_rank"))
    rank_in_group = F.coalesce(
        boundary_tie_rank, F.zeroifnull("_rows_above") + F.col("_rank")
    )
    return ranked_df.join(offsets_df, [*group_cols, SLICE_COLUMN], "left").select(
        *df.columns,
        rank_in_group.cast("int").alias(rank_col),
        F.coalesce("_group_sum", "_sum").alias(total_col),
    )


def _compute_slice_offsets(
    sliced_df: DataFrame, group_cols: Sequence[str], measure_col: str
) -> DataFrame:
    """Compute the rank offsets and group total for each slice.

    ``_rows_above`` is the number of rows in preceding slices. ``_tied_rank`` is the rank of the
    slice's top rows if they are tied with rows in a preceding slice.
    """
    tie_counts_df = sliced_df.groupBy(*group_cols, SLICE_COLUMN, measure_col).agg(
        F.count("*").alias("_tied")
    )
    slice_stats_df = tie_counts_df.groupBy(*group_cols, SLICE_COLUMN).agg(
        F.sum("_tied").alias("_size"),
        F.sum(F.col("_tied") * F.col(measure_col)).alias("_sum"),
        F.max(measure_col).alias("_top"),
        F.min(measure_col).alias("_bottom"),
        (F.sum("_tied") - F.min_by("_tied", measure_col) + 1).alias("_bottom_rank"),
    )
    slice_order_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    bottom_tie_window = Window.partitionBy(*group_cols, "_bottom")
    bottom_rank = F.min(F.col("_rows_above") + F.col("_bottom_rank")).over(
        bottom_tie_window
    )
    continues_tie = F.lag("_bottom").over(slice_order_window) == F.col("_top")
    return (
        slice_stats_df.withColumn(
            "_rows_above", F.sum("_size").over(slice_order_window) - F.col("_size")
        )
        .withColumn("_bottom_rank", bottom_rank)
        .select(
            *group_cols,
            SLICE_COLUMN,
            "_rows_above",
            F.when(continues_tie, F.lag("_bottom_rank").over(slice_order_window)).alias(
                "_tied_rank"
            ),
            F.sum("_sum").over(Window.partitionBy(*group_cols)).alias("_group_sum"),
        )
    )
