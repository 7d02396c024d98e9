"""Refresh a warehouse in full or step by step, query its tables, or run a built-in job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from harvestry.domain import CHEM_INDEX_SERIES
from harvestry.jobs import (
    climate,
    loading,
    models,
    production,
    quality,
    refresh,
    revisions,
    series,
    staging,
    streams,
)
from harvestry.operators.checks import DataQualityError, check_row_counts
from harvestry.schemas import CROP_REVISION
from harvestry.session import build_session
from harvestry.sources.csv_files import write_csv
from harvestry.sources.delimited import Layout
from harvestry.storage.spec import TableSpec
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import UnknownTableError, Warehouse
from harvestry.warehouse.daily import apply_delivery
from harvestry.warehouse.loading import require_rows
from harvestry.warehouse.refresh import (
    Delimited,
    Refresh,
    RetryPolicy,
    Sources,
    Subject,
)
from harvestry.warehouse.staging import extract_index, stage_delimited, stage_multiline
from harvestry.warehouse.user_tables import StagedTable

log = logging.getLogger("harvestry")

_SOURCE_HELP = "text files or a table of lines"
_LAYOUT_HELP = 'as JSON, such as {"delimiter": "|", "header_lines": 0}'
_TRUNCATE_HELP = "replace the rows instead of appending"

_JOB_MODULES = (
    refresh,
    staging,
    loading,
    quality,
    production,
    climate,
    series,
    revisions,
    streams,
    models,
)
JOBS = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data quality check fails or a table is unknown."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except (DataQualityError, UnknownTableError) as error:
        log.error("stopped: %s", error)
        return 1
    return 0


def _refresh(options: argparse.Namespace) -> None:
    refresh_run = Refresh(
        Warehouse(build_session(), options.target),
        Sources(
            Delimited(options.crops, options.crops_layout),
            Delimited(options.temperatures, options.temperatures_layout),
            Delimited(options.flags, options.flags_layout),
            options.series,
        ),
        options.run_id,
        RetryPolicy(options.retries, options.retry_delay),
        Subject(options.area, options.country, options.index_name),
        strict=options.strict,
    )
    refresh_run.run()
    refresh_run.report().show(truncate=False)


def _extract(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.target)
    points = extract_index(
        warehouse, options.source, options.index_name, strict=options.strict
    )
    check_row_counts({"extract": points})


def _declare(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.target)
    schema = StructType.fromDDL(options.columns)
    required = tuple(options.required)
    order_by = tuple(options.order_by)
    warehouse.declare(
        TableSpec(options.table, schema, options.identity, required, order_by=order_by)
    )


def _stage(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.target)
    spec = warehouse.spec(options.table)
    layout = Layout(
        options.delimiter,
        options.header_lines,
        options.date_format,
        options.time_format,
    )
    source = options.source
    truncate = options.truncate
    strict = options.strict
    if options.multiline:
        stage_multiline(warehouse, spec, source, layout, truncate=truncate)
    elif spec in tables.STAGING_TABLES or spec.reject_schema:
        stage_delimited(
            warehouse, spec, source, layout, truncate=truncate, strict=strict
        )
    else:
        StagedTable(spec, source, layout).load(
            warehouse, truncate=truncate, strict=strict
        )
    require_rows(warehouse, spec)


def _insert(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.target)
    spec = warehouse.spec(options.table)
    warehouse.insert_select(
        spec, options.query, truncate=options.truncate, by_position=options.by_position
    )


def _check(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.target)
    require_rows(warehouse, *map(warehouse.spec, options.tables))


def _update(options: argparse.Namespace) -> None:
    spark = build_session()
    revisions_df = spark.read.schema(CROP_REVISION).parquet(options.delivery)
    apply_delivery(Warehouse(spark, options.target), revisions_df, options.area)


def _compact(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.target)
    warehouse[warehouse.spec(options.table)].compact(
        options.file_mib << 20, options.order_by
    )


def _query(options: argparse.Namespace) -> None:
    _output_result(
        Warehouse(build_session(), options.target).sql(options.query), options
    )


def _run_job(options: argparse.Namespace) -> None:
    job_kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_optional_parameters(options.job)
    }
    _output_result(options.job(build_session(), options.data, **job_kwargs), options)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output is None:
        result_df.show(truncate=False)
    elif options.format == "csv":
        write_csv(result_df, options.output)
    else:
        result_df.write.parquet(options.output)


def _layout(text: str) -> Layout:
    return Layout(**json.loads(text))


def _get_optional_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's optional parameters, which are exposed as CLI options."""
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.default is not param.empty]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="harvestry", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_warehouse_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        subparser.add_argument("--target", required=True, help="the warehouse folder")
        return subparser

    _add_refresh_options(
        add_warehouse_command("refresh", _refresh, "rebuild all ten tables")
    )

    extract = add_warehouse_command(
        "extract", _extract, "write one series of the bulk file as CSV"
    )
    extract.add_argument("source", help=_SOURCE_HELP)
    extract.add_argument("--index-name", default=CHEM_INDEX_SERIES)
    extract.add_argument(
        "--strict", action="store_true", help="fail on a broken line or pair"
    )

    declare = add_warehouse_command("declare", _declare, "declare a table of your own")
    declare.add_argument("table")
    declare.add_argument("columns", help="such as 'year INT, rainfall DOUBLE'")
    declare.add_argument("--identity", help="a BIGINT column that loads fill with ids")
    declare.add_argument(
        "--required", nargs="+", default=(), help="columns that refuse nulls"
    )
    declare.add_argument("--order-by", nargs="+", default=())

    _add_stage_options(add_warehouse_command("stage", _stage, "load delimited files"))

    insert = add_warehouse_command(
        "insert", _insert, "load the result of a query into a table"
    )
    insert.add_argument("table")
    insert.add_argument("query")
    insert.add_argument(
        "--by-position", action="store_true", help="ignore the columns' names"
    )
    insert.add_argument("--truncate", action="store_true", help=_TRUNCATE_HELP)

    check = add_warehouse_command(
        "check", _check, "count the rows of tables and fail on an empty one"
    )
    check.add_argument("tables", nargs="+", metavar="TABLE")

    update = add_warehouse_command(
        "update", _update, "take revisions into the stored star schema"
    )
    update.add_argument("delivery", help="a Parquet table of crop revisions")
    update.add_argument(
        "--area", default=Subject.area, help="whose crop figures are the facts"
    )

    compact = add_warehouse_command(
        "compact", _compact, "merge a table's small files and sort it"
    )
    compact.add_argument("table")
    compact.add_argument(
        "--file-mib", type=int, default=128, help="the size of file to aim for"
    )
    compact.add_argument(
        "--order-by", nargs="+", default=(), help="else the declared order"
    )

    sql = add_warehouse_command("sql", _query, "query the stored tables")
    sql.add_argument("query")
    _add_output_options(sql)

    _add_job_subcommands(
        subparsers.add_parser("run", help="run a ready-made job on a data folder")
    )
    return parser


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    for source in ("crops", "temperatures", "flags", "series"):
        parser.add_argument(f"--{source}", required=True, help=_SOURCE_HELP)
    for source in ("crops", "temperatures", "flags"):
        parser.add_argument(
            f"--{source}-layout", type=_layout, default="{}", help=_LAYOUT_HELP
        )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line or pair"
    )
    parser.add_argument(
        "--area", default=Subject.area, help="whose crop figures become facts"
    )
    parser.add_argument(
        "--country", default=Subject.country, help="whose temperatures to load"
    )
    parser.add_argument(
        "--index-name", default=Subject.index_name, help="which series to load"
    )
    parser.add_argument(
        "--run-id", help="names the run; give it again to restart the run"
    )
    parser.add_argument("--retries", type=int, default=RetryPolicy.retries)
    parser.add_argument("--retry-delay", type=float, default=RetryPolicy.delay_seconds)


def _add_stage_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table")
    parser.add_argument("source", help=_SOURCE_HELP)
    parser.add_argument("--delimiter", default=Layout.delimiter)
    parser.add_argument("--header-lines", type=int, default=Layout.header_lines)
    parser.add_argument("--date-format", default=Layout.date_format)
    parser.add_argument("--time-format", default=Layout.time_format)
    parser.add_argument(
        "--multiline", action="store_true", help="fields may hold line breaks"
    )
    parser.add_argument("--truncate", action="store_true", help=_TRUNCATE_HELP)
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for the result; else its top is shown"
    )
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")


def _add_job_subcommands(run_parser: argparse.ArgumentParser) -> None:
    subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        job_parser.set_defaults(command=_run_job, job=job)
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        _add_output_options(job_parser)
        for param in _get_optional_parameters(job):
            _add_job_option(job_parser, param)


def _add_job_option(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    flag = f"--{param.name.replace('_', '-')}"
    default = param.default
    if isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    else:
        parser.add_argument(
            flag, type=str if default is None else type(default), default=default
        )
