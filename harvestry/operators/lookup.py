"""Join a large table with potentially skewed keys to a derived lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from harvestry.storage.scratch import materialized


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    *,
    even_keys: bool = False
) -> DataFrame:
    """Join a lookup table of any size that was aggregated by ``join_keys``.

    The lookup is materialized first so Spark knows its size and can broadcast it if it is small.
    Otherwise Spark splits the skewed keys of ``df`` across tasks, which it can't do when the join
    directly follows an aggregation on the same keys.

    Set ``even_keys`` if the skewed keys are already split. A shuffle hash join then lets each task
    hash the lookup partition it aggregated, and the result stays partitioned by ``join_keys``.
    """
    lookup_df = (
        lookup_df.hint("shuffle_hash")
        if even_keys
        else materialized(lookup_df, "lookup")
    )
    return df.join(lookup_df, list(join_keys), how)


def join_on_nullable_key(
    df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join a materialized DataFrame on an often-null key; null-key rows skip the shuffle."""
    joined_df = df.filter(df[join_key].isNotNull()).join(lookup_df, join_key, "left")
    return df.filter(df[join_key].isNull()).unionByName(
        joined_df, allowMissingColumns=True
    )
