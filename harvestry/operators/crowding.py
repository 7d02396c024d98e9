"""Detect skewed keys that have too many rows for one task, without shuffling the keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.operators.slices import ROWS_PER_TASK

# A key is detected once it doubles its hash bucket, which averages a quarter of a task's rows.
_BUCKETS_PER_TASK = 4


def has_skewed_key(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a predicate matching rows whose key is skewed or shares a bucket with a skewed key."""
    bucket, skewed_buckets = _find_skewed_buckets(df, key_cols, ROWS_PER_TASK)
    return bucket.isin(list(skewed_buckets))


def num_tasks_for_key(df: DataFrame, key_cols: Sequence[str], min_rows: int) -> Column:
    """Return the number of tasks each key needs, usable on any DataFrame with the key columns."""
    bucket, skewed_buckets = _find_skewed_buckets(df, key_cols, min_rows)
    tasks_by_bucket = F.map_from_arrays(
        F.lit(list(skewed_buckets)), F.lit(list(skewed_buckets.values()))
    )
    return F.coalesce(tasks_by_bucket.cast("map<long, int>")[bucket], F.lit(1))


def _find_skewed_buckets(
    df: DataFrame, key_cols: Sequence[str], min_rows: int
) -> tuple[Column, dict[int, int]]:
    """Return the hash bucket expression and the number of tasks for each skewed bucket.

    Rows are counted by key hash, so only a few counts per shuffle partition are shuffled and
    collected, regardless of key cardinality. Buckets of up to ``min_rows`` rows are never skewed.
    """
    n_buckets = _BUCKETS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket = F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    limit = max(min_rows, 2 * sum(bucket_sizes.values()) / n_buckets)
    return bucket, {
        bucket_id: math.ceil(size / limit)
        for bucket_id, size in bucket_sizes.items()
        if size > limit
    }
