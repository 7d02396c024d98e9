"""Create, overwrite, append to and upsert into Parquet tables according to their specs."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructField, StructType

from harvestry.operators.checks import DataQualityError
from harvestry.operators.ids import with_sequential_ids
from harvestry.operators.latest import upsert_rows, filter_newer_updates
from harvestry.schemas import STRING, schema
from harvestry.session import run_concurrently, setting
from harvestry.storage.journal import Journal
from harvestry.storage.location import Location
from harvestry.storage.spec import TableSpec

# Approximate uncompressed bytes that each compaction task shuffles or sorts.
RUN_BYTES = 192 << 20

# Row groups aren't splittable, and one capped only by compressed size may expand to gigabytes.
_WRITE_OPTIONS = {"parquet.block.row.count.limit": "500000"}

_MAX_CONCURRENT_JOINS = 64
_VARIABLE_LENGTH_TYPES = {"string", "binary", "array", "map", "struct", "variant"}


def conform_to_schema(
    df: DataFrame, fields: Iterable[StructField], required_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to the declared fields by name, filling missing columns with null.

    An undeclared column raises ``ValueError``. A null in a required column fails the job.
    """
    declared_types = {field.name: field.dataType for field in fields}
    input_cols = df.columns
    if unknown_cols := [name for name in input_cols if name not in declared_types]:
        raise ValueError(
            f"columns {unknown_cols} are not among the declared {list(declared_types)}"
        )
    columns = []
    for name, data_type in declared_types.items():
        column = (F.col(name) if name in input_cols else F.lit(None)).cast(data_type)
        if name in required_cols:
            column = F.coalesce(
                column, F.raise_error(f"required column {name} holds a null")
            )
        columns.append(column.alias(name))
    return df.select(*columns)


def _estimate_sort_bytes(df: DataFrame) -> int:
    """Estimate sort memory: 32 bytes per row, 8 per value, plus all variable-length data."""
    row_bytes = F.lit(32 + 8 * len(df.columns))
    for field in df.schema:
        if field.dataType.typeName() in _VARIABLE_LENGTH_TYPES:
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


class Table:
    """A Parquet table stored at ``<root>/<name>``. Concurrent writers are not supported.

    Replacement rows are written once to a staging directory and then moved into place. A failed
    load therefore leaves the table unchanged, and new rows can be derived from the existing ones.
    """

    def __init__(self, root: Location, spec: TableSpec):
        self.spark = root.spark
        self.spec = spec
        self.location = root / spec.name
        self._landing = root / "_journal" / spec.name
        self._journal = Journal(root, spec.name)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self.location.exists()

    def recover(self) -> None:
        """Complete an interrupted commit. Writes call this automatically."""
        self._journal.finish()

    def create(self) -> None:
        """Create an empty table if it doesn't exist. Loads do this automatically."""
        self.recover()
        self.location.make_folder()

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        return self._read(self.location)

    def next_number(self, column: str, first: int) -> int:
        """Return the column's maximum value plus one, or ``first`` if it has no values."""
        self.recover()
        max_value = self.read().agg(F.max(column)).first()[0] if self.exists() else None
        return first if max_value is None else max_value + 1

    def load(self, df: DataFrame, *, truncate: bool = False) -> DataFrame:
        """Append the rows, or overwrite the table if ``truncate`` is set, and return the table.

        Ids of appended rows continue from the highest existing id.
        """
        df = self._conform(df)
        df = (
            self._with_ids(df, restart=truncate)
            if self.spec.identity
            else self._lay_out(df)
        )
        if truncate:
            with self._journal.change() as staging_dir:
                self._write(df, staging_dir / self.spec.name)
        else:
            self.recover()
            self._write(df, self.location)
        return self.read()

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the table."""
        return self.load(df, truncate=True)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the table with the result of applying ``transform`` to its current rows."""
        self.recover()
        self.replace(transform(self.read()))

    def upsert(
        self,
        updates_df: DataFrame,
        key_cols: Sequence[str],
        version_cols: Sequence[str] = (),
    ) -> list[int]:
        """Replace all existing rows that match an update's non-null key, and insert new keys.

        With ``version_cols``, an update applies only if it is newer than the existing rows by those
        columns. The key must include the partition column (or the first sort column, if the table
        is unpartitioned), whose distinct values in the updates are returned. Only the partitions
        (or files) containing a value with changed rows are rewritten. Upserted rows get new ids;
        other rows keep theirs.
        """
        pruning_col = self.spec.partition_by or next(iter(self.spec.order_by), None)
        if pruning_col not in key_cols:
            raise ValueError(
                f"an upsert into {self.spec.name} needs its partition column or first sort column"
            )

        self.create()
        with self._landing.working_folder() as work_dir:
            updates_df = self._conform(updates_df)
            if self.spec.identity:
                updates_df = self._with_ids(updates_df, restart=False)
            updates_df, update_values = self._land(
                updates_df, work_dir / "all", pruning_col
            )
            parts, changed_values = (
                self._parts_holding(pruning_col, update_values),
                update_values,
            )
            if parts and version_cols:
                newer_df = filter_newer_updates(
                    updates_df, self._read(self.location, parts), key_cols, version_cols
                )
                updates_df, changed_values = self._land(
                    newer_df, work_dir / "newer", pruning_col
                )
                parts = self._parts_holding(pruning_col, changed_values)
            if changed_values:
                merged_df = (
                    upsert_rows(self._read(self.location, parts), updates_df, key_cols)
                    if parts
                    else updates_df
                )
                with self._journal.change(
                    self.spec.name, outgoing=parts
                ) as staging_dir:
                    self._write(
                        self._lay_out(merged_df.select(*self.spec.schema.names)),
                        staging_dir,
                    )
        return update_values

    def compact(
        self, max_file_bytes: int = 128 << 20, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Compact the table into sorted files of up to about ``max_file_bytes``, preserving ids.

        The sort order defaults to the spec's, then to ``year`` if that column exists. The old files
        are replaced only if the row counts match.

        A file's rows can take many times its size in memory. They are therefore sorted in runs of
        about ``RUN_BYTES``, one per task, and adjacent runs are then concatenated into one file.
        """
        self.create()
        if (self.location / "_spark_metadata").exists():
            raise ValueError(
                f"{self.spec.name} belongs to a stream, whose log names its files"
            )
        existing_df = self._read(self.location)
        disk_bytes = max(1, self.location.size())
        memory_bytes = max(1, _estimate_sort_bytes(existing_df))
        num_files = math.ceil(disk_bytes / max_file_bytes)
        runs_per_file = math.ceil(memory_bytes / num_files / RUN_BYTES)
        scan_bytes = math.ceil(RUN_BYTES * disk_bytes / memory_bytes)
        order_by = (
            order_by or self.spec.order_by or {"year"}.intersection(existing_df.columns)
        )
        # Break ties on the original row position so that identical rows can be split across files.
        sort_cols = [*self._folder_columns(), *order_by, "_place"]
        indexed_df = existing_df.withColumn("_place", F.monotonically_increasing_id())
        runs_df = indexed_df.repartitionByRange(num_files * runs_per_file, *sort_cols)
        with self._journal.change() as staging_dir:
            with setting(
                self.spark, "spark.sql.files.maxPartitionBytes", str(scan_bytes)
            ):
                self._write(
                    runs_df.sortWithinPartitions(*sort_cols).drop("_place"),
                    staging_dir / self.spec.name,
                )
            self._join_runs(staging_dir / self.spec.name, runs_per_file)
            if (
                self._read(staging_dir / self.spec.name).count()
                != self._read(self.location).count()
            ):
                raise DataQualityError(
                    f"the rows of {self.spec.name} changed during compaction"
                )
        return self.read()

    def _join_runs(self, table_dir: Location, runs_per_file: int) -> None:
        """Concatenate adjacent run files (``part-<run>-...``) in groups of ``runs_per_file``."""
        partition_cols = self._folder_columns()
        file_groups = defaultdict(list)
        for directory in (
            [table_dir / name for name in table_dir.names()]
            if partition_cols
            else [table_dir]
        ):
            for run_index, name in sorted(
                (int(name.split("-")[1]), name) for name in directory.names()
            ):
                file_groups[directory, run_index - run_index % runs_per_file].append(
                    name
                )
        concat_jobs = [
            partial(self._join, *key, files)
            for key, files in file_groups.items()
            if len(files) > 1
        ]
        max_concurrency = min(
            self.spark.sparkContext.defaultParallelism, _MAX_CONCURRENT_JOINS
        )
        run_concurrently(self.spark, *concat_jobs, at_once=max_concurrency)

    def _join(
        self, directory: Location, first_run: int, run_files: Sequence[str]
    ) -> None:
        """Concatenate newly written run files, in order, into a single file that replaces them."""
        fields = (
            field
            for field in self._stored_schema()
            if field.name not in self._folder_columns()
        )
        reader = self.spark.read.schema(schema(fields))
        # A single scan would order the files by size; a union preserves the run order.
        df = reduce(
            DataFrame.union,
            (reader.parquet((directory / run_file).path) for run_file in run_files),
        )
        with self._landing.working_folder() as work_dir:
            output_dir = work_dir / "joined"
            df.coalesce(1).write.options(**_WRITE_OPTIONS).parquet(output_dir.path)
            for run_file in run_files:
                (directory / run_file).move_to(work_dir / run_file)
            for name in output_dir.names():
                (output_dir / name).move_to(
                    directory / f"part-{first_run:05}-{name.split('-', 2)[2]}"
                )

    def _conform(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.spec.supplied_fields, self.spec.required)

    def _with_ids(self, df: DataFrame, *, restart: bool) -> DataFrame:
        first_id = 0 if restart else self.next_number(self.spec.identity, first=0)
        sort_cols = list(dict.fromkeys([*self.spec.order_by, *df.columns]))
        numbered_df = with_sequential_ids(
            df, self.spec.identity, sort_cols, start=first_id
        )
        return numbered_df.select(*self.spec.schema.names)

    def _land(
        self, df: DataFrame, directory: Location, column: str
    ) -> tuple[DataFrame, list]:
        """Stage updates and return them with the sorted distinct values of ``column``.

        An upsert reads the updates several times and broadcasts them if they are small enough.
        """
        df.write.parquet(directory.path)
        staged_df = self._read(directory)
        return staged_df, sorted(
            row[0] for row in staged_df.select(column).distinct().collect()
        )

    def _parts_holding(self, column: str, values: list) -> list[str]:
        """List the partitions (or files, if unpartitioned) with any of ``values`` in ``column``."""
        if self.spec.partition_by:
            partition_names = (f"{column}={value}" for value in values)
            return [name for name in partition_names if (self.location / name).exists()]
        files_df = (
            self.read().filter(F.col(column).isin(values)).select("_metadata.file_name")
        )
        return [name for (name,) in files_df.distinct().collect()]

    def _stored_schema(self) -> StructType:
        return self.spec.schema

    def _read(self, directory: Location, parts: Sequence[str] = ()) -> DataFrame:
        stored_schema = self._stored_schema()
        paths = [(directory / part).path for part in parts] or [directory.path]
        reader = self.spark.read.schema(stored_schema).option(
            "basePath", directory.path
        )
        return reader.parquet(*paths).select(*stored_schema.names)

    def _lay_out(self, df: DataFrame) -> DataFrame:
        partition_col = self.spec.partition_by
        sort_cols = self.spec.order_by
        if partition_col:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            return df.hint("rebalance", partition_col).sortWithinPartitions(
                partition_col, *sort_cols
            )
        if sort_cols:
            return df.orderBy(*sort_cols)
        return df.hint("rebalance") if self.spec.sparse else df

    def _folder_columns(self) -> list[str]:
        return [self.spec.partition_by] if self.spec.partition_by else []

    def _write(self, df: DataFrame, directory: Location) -> None:
        writer = df.write.options(**_WRITE_OPTIONS)
        writer.parquet(directory.path, "append", self._folder_columns() or None)


class QuarantiningTable(Table):
    """A table that also stores rejected records, so that a source is parsed only once.

    A single write sends rows with a non-null ``reason`` to the ``outcome=rejected`` partition and
    all others to ``outcome=loaded``.
    """

    def __init__(self, root: Location, spec: TableSpec):
        super().__init__(root, spec)
        reject_fields = [
            field for field in spec.reject_schema if field.name not in spec.schema.names
        ]
        self._reject_only = [field.name for field in reject_fields]
        self._fields = [*spec.schema, *reject_fields]

    def read(self) -> DataFrame:
        """Return the successfully loaded rows."""
        return self._with_outcome("loaded").select(*self.spec.schema.names)

    def rejects(self) -> DataFrame:
        """Return the quarantined records with their rejection reasons."""
        return self._with_outcome("rejected").select(*self.spec.reject_schema.names)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an append-mode stream writer. The sink's commit log hides uncommitted files."""
        writer = self._conform(df).writeStream.format("parquet").partitionBy("outcome")
        return writer.option("path", self.location.path)

    def _with_outcome(self, outcome: str) -> DataFrame:
        return self._read(self.location).filter(F.col("outcome") == outcome)

    def _stored_schema(self) -> StructType:
        return schema(self._fields, outcome=STRING)

    def _conform(self, df: DataFrame) -> DataFrame:
        is_rejected = F.col("reason").isNotNull()
        reject_details = {
            name: F.when(is_rejected, F.col(name)) for name in self._reject_only
        }
        outcome = F.when(is_rejected, "rejected").otherwise("loaded")
        return conform_to_schema(df, self._fields).withColumns(
            {**reject_details, "outcome": outcome}
        )

    def _folder_columns(self) -> list[str]:
        return ["outcome"]
