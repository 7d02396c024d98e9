"""Profile large tables in a single pass."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%, and small cardinalities are nearly exact.
_SKETCH_BITS = 14

# Sketches from the scan tasks are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with exact ``num_rows`` and ``null_rows``, and ``approx_distinct``.

    Distinct counts are estimated with fixed-size HyperLogLog sketches, so no values are shuffled.
    """
    hash_exprs, partial_aggs, final_aggs = [], [], []
    for name in df.columns:
        column = F.col(name)
        hash_exprs.append(F.when(column.isNotNull(), F.xxhash64(column)).alias(name))
        sketch = F.hll_sketch_agg(column, _SKETCH_BITS).alias("sketch")
        partial_aggs.append(
            F.struct(F.count(column).alias("filled"), sketch).alias(name)
        )
        final_aggs.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.zeroifnull(F.sum("_rows")).alias("num_rows"),
                F.zeroifnull(F.sum(F.col("_rows") - column["filled"])).alias(
                    "null_rows"
                ),
                F.hll_sketch_estimate(F.hll_union_agg(column["sketch"])).alias(
                    "approx_distinct"
                ),
            )
        )
    return (
        df.select((F.spark_partition_id() % _MERGE_GROUPS).alias("_group"), *hash_exprs)
        .groupBy("_group")
        .agg(F.count("*").alias("_rows"), *partial_aggs)
        .agg(F.array(*final_aggs).alias("columns"))
        .select(F.inline("columns"))
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], one_in_n: int = 100
) -> DataFrame:
    """Find the values in integer columns that occur in at least ``1 / one_in_n`` of the rows.

    Returns ``column_name``, ``key_value`` and ``num_rows``. Map-side aggregation makes frequent
    values the cheapest to count, so the counts can be exact.
    """
    total_rows = df.agg(F.count("*")).scalar()
    return (
        df.select(*(F.col(name).cast("long") for name in columns))
        .unpivot([], list(columns), "column_name", "key_value")
        .filter(F.col("key_value").isNotNull())
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("num_rows"))
        .filter(F.col("num_rows") * one_in_n >= total_rows)
    )
