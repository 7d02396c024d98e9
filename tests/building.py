"""Helpers for building small test inputs."""

import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from harvestry.domain import HOME_AREA
from harvestry.sources.dataset import INPUT_SCHEMAS

ELEMENT_CODES = {"Area harvested": 1, "Yield": 2, "Production": 3}


def create_df(
    spark: SparkSession, rows: Iterable, schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_dataset(data_dir: Path, **tables: Iterable) -> str:
    """Append a Parquet file to every input table. Omitted tables get a file with no rows."""
    for name in INPUT_SCHEMAS:
        write_input_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def write_input_file(data_dir: Path | str, table: str, rows: Iterable) -> None:
    """Append the rows to an input table in ``data_dir`` as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(rows, INPUT_SCHEMAS[table]),
        table_dir / f"{uuid.uuid4().hex}.parquet",
    )


def make_crop_row(
    item_code=1, year=2000, value=1.0, element="Production", **overrides
) -> dict:
    """Build a crop row for the home area, then apply any column ``overrides``."""
    return {
        "area_code": 1,
        "area": HOME_AREA,
        "item_code": item_code,
        "item": f"crop {item_code}",
        "element_code": ELEMENT_CODES[element],
        "element": element,
        "year_code": year,
        "year": year,
        "unit": "tonnes",
        "value": value,
        "flag_code": "",
        "note": "",
        **overrides,
    }


def make_revision_row(revision_id: int, released_at: datetime, **overrides) -> dict:
    """Build a crop revision row. ``received_at`` equals ``released_at`` unless overridden."""
    timestamps = {"released_at": released_at, "received_at": released_at}
    return {"revision_id": revision_id, **timestamps, **make_crop_row(**overrides)}


def make_line_rows(files: Mapping[str, Iterable[bytes | str]]) -> list[tuple]:
    """Build a (line ID, file name, line number, bytes) row for each line of the given files."""
    lines = [
        (name, line_no, line.encode() if isinstance(line, str) else line)
        for name, content in files.items()
        for line_no, line in enumerate(content, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, 1)]


def _to_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
