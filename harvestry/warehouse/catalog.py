"""Catalog of the tables under a warehouse directory, with DataFrame and SQL access."""

import json
import threading
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from harvestry.storage.location import Location
from harvestry.storage.run_log import RunLog
from harvestry.storage.scratch import new_scratch_path
from harvestry.storage.spec import TableSpec
from harvestry.storage.table import QuarantiningTable, Table
from harvestry.warehouse import tables

# Temporary views are session-scoped, so only one query at a time may have them registered.
_BINDING_LOCK = threading.Lock()


class UnknownTableError(LookupError):
    """Raised when a table name is not registered in the warehouse."""


class Warehouse:
    """The tables under one root directory, which defaults to a new shared scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, str(root or new_scratch_path(spark, "warehouse")))
        self._declarations = self.root / "_tables"

    def __getitem__(self, spec: TableSpec) -> Table | QuarantiningTable:
        if spec.name not in tables.BY_NAME:
            self.declare(spec)
        return self._table(spec)

    def declare(self, spec: TableSpec) -> None:
        """Register a user-defined table so that SQL and later sessions can resolve it by name."""
        if spec.name.lower() in tables.BY_NAME:
            raise ValueError(f"{spec.name} is the name of a built-in table")
        spec_json = json.dumps(spec.as_json())
        location = self._declarations / spec.name
        if location.read_text() != spec_json:
            location.write_text(spec_json)

    def spec(self, name: str) -> TableSpec:
        """Return the spec of a built-in table or a registered user-defined table."""
        if name in tables.BY_NAME:
            return tables.BY_NAME[name]
        if name not in self._declarations.names():
            raise UnknownTableError(f"no table {name} is declared in {self.root.path}")
        return TableSpec.from_json(json.loads((self._declarations / name).read_text()))

    def read_all(self, specs: Iterable[TableSpec]) -> dict[str, DataFrame]:
        """Read the given tables into DataFrames keyed by table name."""
        return {spec.name: self[spec].read() for spec in specs}

    def run_log(self, run_id: str) -> RunLog:
        """Return the log of completed steps for a run."""
        return RunLog(self.root / "_runs" / run_id)

    def start_once(self, spec: TableSpec, initial_load: Callable[[], object]) -> None:
        """Run the initial load of an incrementally updated table, unless it already completed."""
        self.run_log(spec.name).run_once("first_load", initial_load)

    def sql(
        self, query: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run a SQL query with only this warehouse's tables registered as temporary views.

        ``parameters`` bind to ``:name`` markers. Use ``IDENTIFIER(:name)`` for table names.
        """
        catalog = self.spark.catalog
        table_names = {*tables.BY_NAME, *self._declarations.names()}
        with _BINDING_LOCK, ExitStack() as cleanup:
            for name in table_names.intersection(self.root.names()):
                if catalog.tableExists(name) and catalog.getTable(name).isTemporary:
                    cleanup.callback(
                        self.spark.table(name).createOrReplaceTempView, name
                    )
                cleanup.callback(catalog.dropTempView, name)
                self._table(self.spec(name)).read().createOrReplaceTempView(name)
            return self.spark.sql(query, args=dict(parameters or {}))

    def insert_select(
        self,
        spec: TableSpec,
        query: str,
        parameters: Mapping[str, object] | None = None,
        *,
        truncate: bool = False,
        by_position: bool = False,
    ) -> DataFrame:
        """Load the result of a query into a table, matching columns by name.

        With ``by_position``, columns are matched by position as in SQL, skipping the identity
        column. Existing rows are only overwritten after the query has run, so the query may read
        from the target table.
        """
        self[spec].recover()
        result_df = self.sql(query, parameters)
        if by_position:
            column_names = [field.name for field in spec.supplied_fields]
            result_df = result_df.toDF(*column_names[: len(result_df.columns)])
        return self[spec].load(result_df, truncate=truncate)

    def _table(self, spec: TableSpec) -> Table | QuarantiningTable:
        return (QuarantiningTable if spec.reject_schema else Table)(self.root, spec)
