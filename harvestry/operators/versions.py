"""Build a version history with validity intervals (SCD Type 2) from a log of states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestry.operators.slices import ROWS_PER_TASK, SLICE_COLUMN, with_slices


def build_version_history(
    log_df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Collapse each run of consecutive identical states into one version row.

    Each version has a ``version_no``, ``valid_from`` and ``valid_to``. The log must have one row
    per non-null key and time. Frequently updated keys are processed by slice, so no single task
    has to handle their entire log.
    """
    entries_df = log_df.select(
        *key_cols,
        F.col(time_col).alias("valid_from"),
        F.struct(*state_cols).alias("state"),
    )
    slice_window = Window.partitionBy(*key_cols, SLICE_COLUMN).orderBy("valid_from")
    runs_df = (
        with_slices(entries_df, key_cols, ["valid_from"], rows_per_task)
        .withColumn(
            "is_repeat", F.lag("state").over(slice_window).eqNullSafe(F.col("state"))
        )
        .filter(~F.col("is_repeat"))
        .withColumn("run_no", F.row_number().over(slice_window))
        .withColumn("run_end", F.lead("valid_from").over(slice_window))
    )
    joined_df = runs_df.join(
        _compute_slice_offsets(
            runs_df.filter(F.col(SLICE_COLUMN).isNotNull()), key_cols
        ),
        [*key_cols, SLICE_COLUMN],
        "left",
    )
    version_in_slice = F.col("run_no") - F.zeroifnull("runs_carried_in")
    return joined_df.filter(version_in_slice > 0).select(
        *key_cols,
        (F.zeroifnull("versions_before") + version_in_slice)
        .cast("int")
        .alias("version_no"),
        "state.*",
        "valid_from",
        F.coalesce("run_end", "next_change").alias("valid_to"),
    )


def _compute_slice_offsets(runs_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the version offsets and boundary values needed to combine each key's slices.

    ``runs_carried_in`` is 1 if the slice's first run continues the previous version, otherwise 0.
    ``versions_before`` counts the versions that start in preceding slices, and ``next_change`` is
    the start time of the first new version in a later slice.
    """
    slice_stats_df = runs_df.groupBy(*key_cols, SLICE_COLUMN).agg(
        F.count("*").alias("num_runs"),
        F.min_by("state", "run_no").alias("first_state"),
        F.max_by("state", "run_no").alias("last_state"),
        F.min("valid_from").alias("first_start"),
        F.min("run_end").alias("second_start"),
    )
    slice_order_window = Window.partitionBy(*key_cols).orderBy(SLICE_COLUMN)
    later_slices_window = (
        Window.partitionBy(*key_cols)
        .orderBy(F.desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_version = (
        F.lag("last_state").over(slice_order_window).eqNullSafe(F.col("first_state"))
    )
    num_continued_runs = F.col("runs_carried_in")
    num_new_versions = F.col("num_runs") - num_continued_runs
    first_change = F.when(num_continued_runs == 1, F.col("second_start")).otherwise(
        F.col("first_start")
    )
    return slice_stats_df.withColumn(
        "runs_carried_in", continues_version.cast("int")
    ).select(
        *key_cols,
        SLICE_COLUMN,
        num_continued_runs,
        (F.sum(num_new_versions).over(slice_order_window) - num_new_versions).alias(
            "versions_before"
        ),
        F.min(first_change).over(later_slices_window).alias("next_change"),
    )
