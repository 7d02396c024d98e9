"""User-defined tables, either staged from files or loaded from a SQL query."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from harvestry.operators.checks import require_no_rejects
from harvestry.sources.delimited import (
    STANDARD_CSV,
    Layout,
    find_malformed_lines,
    parse_lines,
)
from harvestry.sources.lines import LineSource, read_delimited_lines
from harvestry.storage.spec import TableSpec
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import Warehouse


@dataclass(frozen=True, eq=False)
class StagedTable:
    """A table loaded from delimited files, mapping fields to non-identity columns by position."""

    spec: TableSpec
    source: LineSource
    layout: Layout = STANDARD_CSV

    @property
    def rejects(self) -> TableSpec:
        """The spec of the reject table for malformed lines."""
        reject_schema = tables.STAGE_FLAG.reject_schema
        return replace(
            tables.LOAD_ERRORS, name=f"{self.spec.name}_rejects", schema=reject_schema
        )

    def load(
        self, warehouse: Warehouse, *, truncate: bool = True, strict: bool = False
    ) -> DataFrame:
        """Load valid lines. With ``strict``, a malformed line fails the load before any write."""
        lines_df = read_delimited_lines(warehouse.spark, self.source)
        fields = self.spec.supplied_fields
        # Parse with positional aliases, since a user column could collide with "reason".
        alias_to_name = {f"field_{i}": column.name for i, column in enumerate(fields)}
        aliased_schema = StructType(
            [StructField(alias, f.dataType) for alias, f in zip(alias_to_name, fields)]
        )
        malformed_df = find_malformed_lines(lines_df, aliased_schema, self.layout)
        malformed_df = malformed_df.replace(alias_to_name, subset="column_name")
        if strict:
            require_no_rejects(
                malformed_df, ["file_name", "line_no", "reason", "column_name"]
            )
        warehouse[self.rejects].load(malformed_df, truncate=truncate)
        valid_df = (
            parse_lines(lines_df, aliased_schema, self.layout)
            .filter("reason IS NULL")
            .select(*alias_to_name)
        )
        return warehouse[self.spec].load(
            valid_df.toDF(*alias_to_name.values()), truncate=truncate
        )


@dataclass(frozen=True, eq=False)
class QueryTable:
    """A table that materializes the result of a SQL query over warehouse tables."""

    spec: TableSpec
    query: str
    parameters: Mapping[str, object] = field(default_factory=dict)

    def load(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite the table with the query result, matching columns by name."""
        return warehouse.insert_select(
            self.spec, self.query, self.parameters, truncate=True
        )
