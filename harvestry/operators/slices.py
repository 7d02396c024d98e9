"""Split groups that are too large for one task into ordered slices.

Spark processes each window partition in a single task. Operators that need to order a whole group
therefore partition their windows by (group, slice) and combine the results using one summary row
per slice. Most groups already fit in one task, so they are not split and need no combining.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.storage.scratch import materialized

SLICE_COLUMN = "_slice"

# A task can sort this many rows within a second.
ROWS_PER_TASK = 200_000


def with_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add ``SLICE_COLUMN``, a slice ID that is non-decreasing along ``order`` within each group.

    The ID is null for groups with at most ``rows_per_task`` rows. Larger groups are range
    partitioned, so slices are balanced for any value distribution, provided ``order`` uniquely
    identifies each row. The slices are materialized because recomputing may change the boundaries.
    """
    group_cols = list(group_cols)
    df = materialized(df, "rows")
    large_groups_df = (
        df.groupBy(*group_cols).count().filter(F.col("count") > rows_per_task)
    )
    large_groups_df = materialized(large_groups_df.select(*group_cols), "crowded")
    null_slice = F.lit(None).cast("int")
    if large_groups_df.isEmpty():
        return df.withColumn(SLICE_COLUMN, null_slice)
    unsliced_df = df.join(large_groups_df, group_cols, "left_anti").withColumn(
        SLICE_COLUMN, null_slice
    )
    partitioned_df = df.join(
        large_groups_df, group_cols, "left_semi"
    ).repartitionByRange(*group_cols, *order)
    sliced_df = materialized(
        partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()), "slices"
    )
    return unsliced_df.unionByName(sliced_df)
