"""Full refresh of the staging, dimension and fact layers, with a data quality check after each."""

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestry.domain import CHEM_INDEX_SERIES, HOME_AREA, HOME_COUNTRY
from harvestry.operators.checks import (
    DataQualityError,
    EmptyTableError,
    count_table_rows,
    union_all,
)
from harvestry.session import run_concurrently
from harvestry.sources.dataset import Dataset
from harvestry.sources.delimited import STANDARD_CSV, Layout
from harvestry.sources.lines import LineSource
from harvestry.storage.spec import TableSpec
from harvestry.warehouse import loading, staging, tables
from harvestry.warehouse.catalog import Warehouse
from harvestry.warehouse.user_tables import QueryTable, StagedTable

log = logging.getLogger(__name__)

LAYERS = {
    "staging": tables.STAGING_TABLES,
    "dimensions": tables.DIMENSION_TABLES,
    "fact": (tables.CROP_PRODUCTION,),
}

# Maps each star schema table to its upstream staging table.
_UPSTREAM_TABLES = {
    tables.TEMPERATURE: tables.STAGE_TEMPERATURE,
    tables.CHEM_INDEX: tables.STAGE_AGRI_CHEMICAL,
    tables.ITEM: tables.STAGE_CROP_PRODUCTION,
    tables.ELEMENT: tables.STAGE_CROP_PRODUCTION,
    tables.FLAG: tables.STAGE_FLAG,
    tables.CROP_PRODUCTION: tables.STAGE_CROP_PRODUCTION,
}


@dataclass(frozen=True)
class Delimited:
    """A delimited source and its file layout."""

    source: LineSource
    layout: Layout = STANDARD_CSV


@dataclass(frozen=True)
class Sources:
    """Refresh inputs: three delimited sources (standard CSV by default) and the bulk file."""

    crops: LineSource | Delimited
    temperatures: LineSource | Delimited
    flags: LineSource | Delimited
    series: LineSource

    @classmethod
    def of(cls, dataset: Dataset) -> "Sources":
        """Build the sources from the paths of a dataset's four line tables."""
        return cls(
            crops=dataset.path("crop_lines"),
            temperatures=dataset.path("temperature_lines"),
            flags=dataset.path("flag_lines"),
            series=dataset.path("series_lines"),
        )


@dataclass(frozen=True)
class Subject:
    """The filter values that scope a warehouse's crop, temperature and series data."""

    area: str = HOME_AREA
    country: str = HOME_COUNTRY
    index_name: str = CHEM_INDEX_SERIES


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of retries for a failed step and the delay between attempts."""

    retries: int = 3
    delay_seconds: float = 10.0

    def run(self, step: str, action: Callable[[], object]) -> None:
        """Run the action, retrying up to the limit. A ``DataQualityError`` is never retried."""
        for retries_left in range(self.retries, -1, -1):
            try:
                action()
                return
            except Exception as error:
                if isinstance(error, DataQualityError) or not retries_left:
                    raise
                log.warning(
                    "step %s failed, %d retries left: %s", step, retries_left, error
                )
                time.sleep(self.delay_seconds)


class Refresh:
    """A full refresh run. To resume it, call ``run`` again or reuse its ``run_id``.

    Each step overwrites one table, so rerunning a step never duplicates rows. Steps within a layer
    run concurrently, and a resumed run skips completed steps.

    Staged ``user_tables`` load with the staging layer, and query tables load after the fact table
    in the order given. With ``strict``, a malformed line or series pair fails its step.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        sources: Sources,
        run_id: str | None = None,
        retry: RetryPolicy | None = None,
        subject: Subject | None = None,
        *,
        user_tables: Sequence[StagedTable | QueryTable] = (),
        strict: bool = False,
    ):
        self.warehouse = warehouse
        self.sources = sources
        self.subject = subject or Subject()
        self.run_id = run_id or uuid.uuid4().hex
        self._retry = retry or RetryPolicy()
        self._run_log = warehouse.run_log(self.run_id)
        self._strict = strict
        self._user_tables = {table.spec: table for table in user_tables}
        self._layers = dict(LAYERS)
        for table in user_tables:
            warehouse.declare(table.spec)
            layer = (
                "staging"
                if isinstance(table, StagedTable)
                else f"table {table.spec.name}"
            )
            self._layers[layer] = (*self._layers.get(layer, ()), table.spec)
        self._specs = [spec for specs in self._layers.values() for spec in specs]

    def run(self, stop_after: str | None = None) -> None:
        """Load and validate each layer in order, up to and including ``stop_after``.

        Raises ``EmptyTableError`` if a table is empty, leaving later layers unchanged. Resuming
        the run then reloads that table's source and rebuilds the downstream tables.
        """
        if stop_after not in (None, *self._layers):
            raise ValueError(f"the layers are {list(self._layers)}, not {stop_after!r}")
        log.info("refreshing %s as run %s", self.warehouse.root.path, self.run_id)
        for layer, specs in self._layers.items():
            steps = (
                partial(self._step, spec.name, partial(self._load, spec))
                for spec in specs
            )
            run_concurrently(self.warehouse.spark, *steps)
            self._step(_check_step_name(layer), partial(self._check, specs))
            if layer == stop_after:
                break

    def report(self) -> DataFrame:
        """Return this run's ``status`` (loaded, empty or skipped) and ``num_records`` per table."""
        completed = [spec for spec in self._specs if self._run_log.has_run(spec.name)]
        skipped = [spec.name for spec in self._specs if spec not in completed]
        report_dfs = [
            self.warehouse.spark.range(1).select(
                F.explode(F.lit(skipped).cast("array<string>")).alias("table_name"),
                F.lit("skipped").alias("status"),
                F.lit(None).cast("long").alias("num_records"),
            )
        ]
        if completed:
            status = F.when(F.col("passed"), "loaded").otherwise("empty")
            counts_df = count_table_rows(self.warehouse.read_all(completed))
            report_dfs.append(
                counts_df.select("table_name", status.alias("status"), "num_records")
            )
        return union_all(report_dfs)

    def _step(self, name: str, action: Callable[[], object]) -> None:
        self._run_log.run_once(name, partial(self._retry.run, name, action))

    def _load(self, spec: TableSpec) -> None:
        warehouse = self.warehouse
        sources = self.sources
        subject = self.subject
        stage = partial(self._stage, spec)
        crops_table = warehouse[tables.STAGE_CROP_PRODUCTION]
        match spec:
            case tables.STAGE_CROP_PRODUCTION:
                stage(sources.crops)
            case tables.STAGE_TEMPERATURE:
                stage(sources.temperatures)
            case tables.STAGE_FLAG:
                stage(sources.flags)
            case tables.STAGE_AGRI_CHEMICAL:
                series_name = subject.index_name
                staging.extract_index(
                    warehouse, sources.series, series_name, strict=self._strict
                )
                staging.stage_index_extract(warehouse)
            case tables.TEMPERATURE:
                readings_df = warehouse[tables.STAGE_TEMPERATURE].read()
                loading.load_temperature(warehouse, readings_df, subject.country)
            case tables.CHEM_INDEX:
                loading.load_index(
                    warehouse, warehouse[tables.STAGE_AGRI_CHEMICAL].read()
                )
            case tables.ITEM:
                loading.load_items(warehouse, crops_table.read())
            case tables.ELEMENT:
                loading.load_elements(warehouse, crops_table.read())
            case tables.FLAG:
                loading.load_flags(warehouse, warehouse[tables.STAGE_FLAG].read())
            case tables.CROP_PRODUCTION:
                loading.load_fact(warehouse, crops_table.read(), subject.area)
            case _ if spec in self._layers["staging"]:
                self._user_tables[spec].load(warehouse, strict=self._strict)
            case _:
                self._user_tables[spec].load(warehouse)

    def _stage(self, spec: TableSpec, source: LineSource | Delimited) -> None:
        files = source if isinstance(source, Delimited) else Delimited(source)
        staging.stage_delimited(
            self.warehouse,
            spec,
            files.source,
            files.layout,
            truncate=True,
            strict=self._strict,
        )

    def _check(self, specs: tuple[TableSpec, ...]) -> None:
        try:
            loading.require_rows(self.warehouse, *specs)
        except EmptyTableError as error:
            self._reopen([spec for spec in specs if spec.name in error.tables])
            raise

    def _reopen(self, empty_specs: list[TableSpec]) -> None:
        """Mark the empty tables' upstream staging steps and everything downstream for rerun."""
        staging_specs = self._layers["staging"]
        stale_specs = set()
        for spec in empty_specs:
            upstream = _UPSTREAM_TABLES.get(spec, spec)
            # A user-defined query may read any table, so it invalidates all staging tables.
            stale_specs.update(
                [upstream] if upstream in staging_specs else staging_specs
            )
        # Reset downstream steps first, so an interruption can't leave them built on stale data.
        for layer, specs in reversed(self._layers.items()):
            if layer in ("staging", "dimensions"):
                specs = [
                    spec
                    for spec in specs
                    if _UPSTREAM_TABLES.get(spec, spec) in stale_specs
                ]
            for step in filter(
                self._run_log.has_run,
                [_check_step_name(layer), *(s.name for s in specs)],
            ):
                self._run_log.reopen(step)


def _check_step_name(layer: str) -> str:
    return f"check {layer}"


def refresh_warehouse(
    spark: SparkSession, sources: Sources, target: str | None, run_id: str | None = None
) -> Warehouse:
    """Rebuild all ten tables under ``target``. Pass a stopped run's ``run_id`` to resume it."""
    warehouse = Warehouse(spark, target)
    Refresh(warehouse, sources, run_id).run()
    return warehouse
