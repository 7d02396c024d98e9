"""Load source files into staging tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from harvestry.domain import CHEM_INDEX_SERIES
from harvestry.functions.parsing import ISO_TIME
from harvestry.operators.checks import require_no_rejects, union_all
from harvestry.plans.audits import audit_file_quality
from harvestry.schemas import SERIES_EXTRACT
from harvestry.sources import bulk_file
from harvestry.sources.csv_files import read_csv, write_csv
from harvestry.sources.delimited import (
    STANDARD_CSV,
    Layout,
    find_malformed_lines,
    parse_lines,
)
from harvestry.sources.lines import LineSource, read_delimited_lines, read_json_lines
from harvestry.storage.scratch import checkpoint, materialized
from harvestry.storage.spec import TableSpec
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import Warehouse

EXTRACT_FOLDER = "chem_index_extract"
_EXTRACT_LAYOUT = Layout(time_format=ISO_TIME)

# Series metadata only. A parse failure in these columns shouldn't block loading the data points.
_OPTIONAL_COLUMNS = ("start_year", "end_year", "last_historical_period", "last_updated")


def stage_delimited(
    warehouse: Warehouse,
    spec: TableSpec,
    source: LineSource,
    layout: Layout = STANDARD_CSV,
    *,
    truncate: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Append delimited files to a staging table (overwrite if ``truncate``) and return the table.

    Malformed lines are quarantined in the table's rejects. With ``strict``, or if the table has no
    reject schema, any malformed line fails the load before the table is modified.
    """
    lines_df = read_delimited_lines(warehouse.spark, source)
    parsed_df = parse_lines(lines_df, spec.schema, layout)
    if strict or not spec.reject_schema:
        malformed_df = find_malformed_lines(lines_df, spec.schema, layout)
        require_no_rejects(
            malformed_df, ["file_name", "line_no", "reason", "column_name"]
        )
        parsed_df = parsed_df.select(*spec.schema.names)
    return warehouse[spec].load(parsed_df, truncate=truncate)


def stage_multiline(
    warehouse: Warehouse,
    spec: TableSpec,
    path: str,
    layout: Layout = STANDARD_CSV,
    *,
    truncate: bool = False,
) -> DataFrame:
    """Stage files whose quoted fields may contain line breaks, and return the table.

    Record boundaries are ambiguous after a malformed record, so it can't be quarantined. Instead,
    the load fails and the table is left unchanged.
    """
    records_df = read_csv(
        warehouse.spark, path, StructType(spec.supplied_fields), layout
    )
    return warehouse[spec].load(records_df, truncate=truncate)


def stage_clean_files(
    warehouse: Warehouse,
    spec: TableSpec,
    source: LineSource,
    layout: Layout = STANDARD_CSV,
    *,
    truncate: bool = False,
) -> DataFrame:
    """Stage only the files with no malformed lines, and return a quality report for all files."""
    lines_df = read_delimited_lines(warehouse.spark, source)
    malformed_df = find_malformed_lines(lines_df, spec.schema, layout)
    report_df = materialized(
        audit_file_quality(lines_df, malformed_df, layout.header_lines), "files"
    )
    is_clean = F.col("bad_lines") == 0
    accepted_df = lines_df.join(report_df.filter(is_clean), "file_name", "left_semi")
    warehouse[spec].load(
        parse_lines(accepted_df, spec.schema, layout), truncate=truncate
    )
    return report_df.withColumn(
        "loaded_rows", F.when(is_clean, F.col("data_lines")).otherwise(0)
    )


def record_load_errors(
    warehouse: Warehouse,
    sources: Mapping[str, tuple[LineSource, StructType]],
    layout: Layout = STANDARD_CSV,
) -> DataFrame:
    """Write malformed lines and their raw bytes to ``load_errors`` without loading the sources."""
    errors_df = union_all(
        find_malformed_lines(
            read_delimited_lines(warehouse.spark, source), schema, layout
        ).withColumn("source_table", F.lit(name))
        for name, (source, schema) in sources.items()
    )
    return warehouse[tables.LOAD_ERRORS].replace(errors_df)


def extract_index(
    warehouse: Warehouse,
    source: LineSource,
    name: str = CHEM_INDEX_SERIES,
    *,
    strict: bool = False,
) -> DataFrame:
    """Extract one yearly series from the bulk file to CSV, and return the CSV as a DataFrame.

    Malformed lines and invalid series pairs are quarantined, or fail the extract if ``strict``.
    """
    points_df = bulk_file.parse_named_series_points(
        read_json_lines(warehouse.spark, source), name
    )
    points_df = checkpoint(points_df.hint("rebalance"))
    if strict:
        require_no_rejects(points_df, ["line_id", "pair_no", "reason"])
    is_valid = F.col("reason").isNull()
    rejects_df = points_df.filter(~is_valid).select(
        *tables.EXTRACT_REJECTS.schema.names
    )
    warehouse[tables.EXTRACT_REJECTS].replace(rejects_df)
    path = (warehouse.root / EXTRACT_FOLDER).path
    write_csv(
        points_df.filter(is_valid).select(*SERIES_EXTRACT.names), path, replace=True
    )
    return read_csv(warehouse.spark, path, SERIES_EXTRACT, trusted=True)


def stage_index_extract(warehouse: Warehouse) -> DataFrame:
    """Overwrite the index staging table from the CSV extract, and return the table."""
    spec = tables.STAGE_AGRI_CHEMICAL
    path = (warehouse.root / EXTRACT_FOLDER).path
    points_df = read_csv(
        warehouse.spark,
        path,
        spec.schema,
        _EXTRACT_LAYOUT,
        lenient=_OPTIONAL_COLUMNS,
        trusted=True,
    )
    return warehouse[spec].replace(points_df)


def stage_all_series(warehouse: Warehouse, source: LineSource) -> DataFrame:
    """Overwrite ``series_points`` with every series in the bulk file, and return the table."""
    points_df = bulk_file.parse_all_series_points(
        read_json_lines(warehouse.spark, source)
    )
    return warehouse[tables.SERIES_POINTS].replace(points_df.drop("last_updated"))
