"""Table specifications: schema, constraints and physical layout."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import IntegralType, StructField, StructType


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The definition of a stored table.

    Attributes:
        name: The table's directory name within a warehouse, and its name in SQL.
        schema: The table's schema.
        identity: An identity column, populated on load with sequential ids starting at 0.
        required: NOT NULL columns. A load fails if any of them contains a null.
        primary_key: The column expected to be unique. Violations are reported, not prevented.
        references: Maps each foreign key column to its referenced table. Also reported only.
        order_by: The sort columns, which enable file skipping for range queries. Include enough
            columns to split a skewed value of the first one across tasks.
        partition_by: An integer partition column. Each partition can be rewritten independently.
        sparse: Whether the table keeps only a few rows of a large input. If so, they are
            rebalanced before the write to avoid one small file per input task.
        reject_schema: Extra columns that describe rejected input. If set, the table quarantines
            rejected records alongside its loaded rows.
    """

    name: str
    schema: StructType
    identity: str | None = None
    required: tuple[str, ...] = ()
    primary_key: str | None = None
    references: Mapping[str, TableSpec] = field(default_factory=dict)
    order_by: tuple[str, ...] = ()
    partition_by: str | None = None
    sparse: bool = False
    reject_schema: StructType | None = None

    def __post_init__(self):
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", self.name):
            raise ValueError(
                f"{self.name!r} can't name both a folder and a table in SQL"
            )
        partition_col = self.partition_by
        if partition_col and not isinstance(
            self.schema[partition_col].dataType, IntegralType
        ):
            raise TypeError(
                f"{self.name} can't be partitioned by {partition_col}, which is no integer"
            )

    @property
    def supplied_fields(self) -> list[StructField]:
        """The fields that a load can supply: all except the identity column."""
        return [column for column in self.schema if column.name != self.identity]

    def as_json(self) -> dict:
        """Return the spec as a JSON-serializable dict."""
        return vars(self) | {
            "schema": self.schema.jsonValue(),
            "reject_schema": self.reject_schema and self.reject_schema.jsonValue(),
            "references": {
                column: spec.as_json() for column, spec in self.references.items()
            },
        }

    @classmethod
    def from_json(cls, data: dict) -> TableSpec:
        """Deserialize a spec from the output of ``as_json``."""
        reject_schema = data["reject_schema"]
        references = data["references"]
        deserialized = {
            "schema": StructType.fromJson(data["schema"]),
            "reject_schema": reject_schema and StructType.fromJson(reject_schema),
            "references": {
                column: cls.from_json(spec) for column, spec in references.items()
            },
            "required": tuple(data["required"]),
            "order_by": tuple(data["order_by"]),
        }
        return cls(**data | deserialized)
