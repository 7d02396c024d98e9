"""DataFrame utilities shared by several operators."""

import json
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestry.llm.words import BATCH_BYTES
from harvestry.session import setting
from harvestry.storage.scratch import checkpoint, materialized

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    "spark.sql.parquet.compression.codec": "zstd",
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage, clean up its shuffle files, and read it back.

    Losing an executor then recomputes at most one step, and only one step's shuffle data is on disk
    at a time. Joins between materialized tables are broadcast based on their actual size, or
    otherwise have their skewed keys split.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialized(df, label)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def materialize_bucketed(df: DataFrame, key: str, n_groups: int) -> DataFrame:
    """Like ``materialize``, but grouping the result by ``key`` needs no further shuffle or sort."""
    spark = df.sparkSession
    n_partitions = min(n_groups, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # Disable AQE: checkpointing an adaptive plan loses its output partitioning and ordering.
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        return checkpoint(df.repartition(n_partitions, key).sortWithinPartitions(key))


def deduplicate_by_key(df: DataFrame, key: str, greatest_by: str) -> DataFrame:
    """Drop rows with a null key and keep the row with the maximum ``greatest_by`` for each key.

    The duplicate check reads only the key column. If keys are already unique, the full rows are
    not shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    if (
        df.groupBy(key).agg(F.count("*").alias("n_rows")).filter("n_rows > 1").count()
        == 0
    ):
        return df
    grouped = df.select(key, F.struct("*").alias("row")).groupBy(key)
    sort_key = F.struct(F.col("row")[greatest_by], F.col("row").cast("string"))
    return grouped.agg(F.max_by("row", sort_key).alias("row")).select("row.*")


def select_texts_by_id(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text`` and deduplicate by id, keeping the maximum text."""
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    return deduplicate_by_key(texts, "doc_id", greatest_by="text")


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows by hashing a unique key, or return all rows if they fit."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1)))
    return df.filter(hash_bucket < 2 * size + 50).orderBy(hash_bucket, key).limit(size)


def hash_partition_id(n_partitions: Column | int, *keys: Column | str) -> Column:
    """Return a partition id in ``[0, n_partitions)`` based on a hash of the keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_partitions)).cast("int")


def explode_partition_ids(n_partitions: Column | int) -> Column:
    """Replicate a row once for each partition id in ``[0, n_partitions)``."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions) - 1))


def replicate_to_tiles(
    members: DataFrame,
    key: str,
    in_core: Column | bool = False,
    core_slices: Column | int = 0,
) -> DataFrame:
    """Hash-partition group members into ``slices`` and replicate each to all tiles of its slice.

    A tile is a pair of slices, ``low <= high``. Any two members of a group share the tile of their
    two slices, so a task compares only two slices regardless of group size. Core members need not
    be compared with each other, so they go to extra slices that pair only with non-core slices.
    """
    n_slices = F.col("slices")
    in_core = F.lit(in_core)
    slice_id = F.when(
        in_core, n_slices + hash_partition_id(core_slices, key)
    ).otherwise(hash_partition_id(n_slices, key))
    other_slice_ids = explode_partition_ids(
        F.when(in_core, n_slices).otherwise(n_slices + core_slices)
    )
    replicated = (
        members.filter(n_slices > 0)
        .withColumn("slice", slice_id)
        .withColumn("other", other_slice_ids)
    )
    tile_cols = {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    return replicated.withColumns(tile_cols).drop("other", "slices")


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive running total for each amount, which must be a non-null long or double.

    Rows are range-partitioned, sorted and summed within each partition, so only one total per
    partition is collected to the driver. ``order_by`` must uniquely order the rows.
    """

    def compute_cumulative_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prev_totals = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                totals = pc.cumulative_sum(batch[name], start=prev_totals[name])
                batch = batch.set_column(batch.column_names.index(name), name, totals)
                prev_totals[name] = totals[-1].as_py()
            yield batch

    names = list(amounts)
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = sorted_df.withColumns({**amounts, "_range": F.spark_partition_id()})
    sorted_df = materialize(
        sorted_df.mapInArrow(compute_cumulative_sums, sorted_df.schema),
        "running-totals",
    )
    partition_sums = sorted_df.groupBy("_range").agg(
        *(F.max(name).alias(name) for name in names)
    )
    partition_sums = {row["_range"]: row for row in partition_sums.collect()}
    for name in names:
        preceding_sums = (
            partition_sums[i][name] if i in partition_sums else 0
            for i in range(max(partition_sums, default=0))
        )
        offsets_json = json.dumps(list(accumulate(preceding_sums, initial=0)))
        data_type = sorted_df.schema[name].dataType.simpleString()
        offset = F.get(
            F.from_json(F.lit(offsets_json), f"array<{data_type}>"), "_range"
        )
        sorted_df = sorted_df.withColumn(name, offset + F.col(name))
    return sorted_df.drop("_range")
