"""Data quality checks: row count and constraint reports, and assertions that fail a run."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


class DataQualityError(ValueError):
    """Raised when a data quality check fails. This error is not retryable."""


class EmptyTableError(DataQualityError):
    """Raised when one or more required tables are empty."""

    def __init__(self, tables: Sequence[str]):
        super().__init__(f"no rows in {', '.join(tables)}")
        self.tables = tuple(tables)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``num_records`` and ``passed`` (true if non-empty) for each table."""
    counts = union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("num_records"))
        for name, df in tables.items()
    )
    return counts.withColumn("passed", F.col("num_records") > 0)


def check_row_counts(
    tables: Mapping[str, DataFrame], *, gate: bool = True
) -> DataFrame:
    """Log and return each table's row count. If ``gate`` is set, raise when any table is empty."""
    report = count_table_rows(tables)
    counts = report.collect()
    for row in counts:
        log.info("table %s holds %d rows", row.table_name, row.num_records)
    if gate and (empty_tables := [row.table_name for row in counts if not row.passed]):
        raise EmptyTableError(empty_tables)
    report_rows = F.array(
        *(F.struct(*map(F.lit, row)).cast(report.schema) for row in counts)
    )
    return report.sparkSession.range(1, numPartitions=1).select(F.inline(report_rows))


def require_no_rejects(df: DataFrame, detail_cols: Sequence[str]) -> None:
    """Raise if any row has a rejection ``reason``, reporting ``detail_cols`` for one such row."""
    example = df.filter(F.col("reason").isNotNull()).select(*detail_cols).first()
    if example is not None:
        raise DataQualityError(f"malformed input, for example {example.asDict()}")


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``num_rows``, ``null_rows`` and ``passed`` (true if no nulls) for each column."""
    null_counts = (F.count_if(F.col(name).isNull()).alias(name) for name in columns)
    counts = df.agg(F.count("*").alias("num_rows"), *null_counts)
    return counts.unpivot("num_rows", list(columns), "column_name", "null_rows").select(
        "column_name",
        "num_rows",
        "null_rows",
        (F.col("null_rows") == 0).alias("passed"),
    )


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of a key column as ``key_value`` and ``num_rows``."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("num_rows"))
        .filter(F.col(key).isNull() | (F.col("num_rows") > 1))
        .select(F.col(key).cast("string").alias("key_value"), "num_rows")
    )


def find_orphan_keys(df: DataFrame, parent_keys: Mapping[str, DataFrame]) -> DataFrame:
    """Return orphaned foreign keys as ``column_name``, ``orphan_code`` and ``num_rows``.

    ``parent_keys`` maps each foreign key column to a single-column DataFrame of valid codes. Nulls
    are ignored. All columns are aggregated in one pass, and only the aggregated counts are joined.
    """
    join_keys = ["column_name", "orphan_code"]
    key_counts = (
        df.select(*(F.col(name).cast("string") for name in parent_keys))
        .unpivot([], list(parent_keys), *join_keys)
        .filter(F.col("orphan_code").isNotNull())
        .groupBy(*join_keys)
        .agg(F.count("*").alias("num_rows"))
    )
    valid_keys = union_all(
        codes.distinct()
        .toDF("code")
        .select(F.lit(name), F.col("code").cast("string"))
        .toDF(*join_keys)
        for name, codes in parent_keys.items()
    )
    return key_counts.join(valid_keys, join_keys, "left_anti")
