"""Validate primary and foreign key constraints, which Parquet doesn't enforce."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestry.operators.checks import find_key_violations, find_orphan_keys, union_all
from harvestry.storage.spec import TableSpec
from harvestry.warehouse.catalog import Warehouse


def find_constraint_violations(
    warehouse: Warehouse, specs: Iterable[TableSpec]
) -> DataFrame:
    """Return one row per null or duplicate primary key and per orphaned foreign key.

    The columns are ``table_name``, ``key_kind``, ``column_name``, ``key_value`` and ``num_rows``.
    """
    return union_all(
        df.select(
            F.lit(spec.name).alias("table_name"), F.lit(key_kind).alias("key_kind"), "*"
        )
        for spec in specs
        for key_kind, df in _iter_constraint_checks(warehouse, spec)
    )


def _iter_constraint_checks(
    warehouse: Warehouse, spec: TableSpec
) -> Iterator[tuple[str, DataFrame]]:
    df = warehouse[spec].read()
    if spec.primary_key:
        violations_df = find_key_violations(df, spec.primary_key)
        yield "primary_key", violations_df.select(
            F.lit(spec.primary_key).alias("column_name"), "*"
        )
    if spec.references:
        parent_keys = {
            column: warehouse[parent].read().select(parent.primary_key)
            for column, parent in spec.references.items()
        }
        yield "foreign_key", find_orphan_keys(df, parent_keys).withColumnRenamed(
            "orphan_code", "key_value"
        )
