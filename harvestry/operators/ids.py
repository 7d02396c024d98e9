"""Assign consecutive surrogate IDs without moving all rows to a single partition."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.storage.scratch import checkpoint

# Number of low bits that monotonically_increasing_id uses for the row number within a partition.
_ROW_BITS = 33


def with_sequential_ids(
    df: DataFrame, id_col: str, order_by: Sequence[str], start: int = 0
) -> DataFrame:
    """Sort the rows and add a column of consecutive IDs beginning at ``start``.

    Each sorted partition numbers its own rows, offset by the sizes of the preceding partitions;
    only those sizes are collected. The sorted rows are checkpointed, so losing an executor can't
    change an ID. If ``order_by`` uniquely identifies each row, the IDs are deterministic regardless
    of input partitioning. The result remains sorted.
    """
    row_number = F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    position_cols = {"_partition": F.spark_partition_id(), "_row": row_number}
    sorted_df = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    sizes = dict(sorted_df.groupBy("_partition").count().collect())
    preceding_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets_json = json.dumps(list(accumulate(preceding_sizes, initial=start)))
    offset = F.get(F.from_json(F.lit(offsets_json), "array<bigint>"), "_partition")
    return sorted_df.withColumn(id_col, offset + F.col("_row")).drop(*position_cols)
