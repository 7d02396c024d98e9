"""Declared schemas of the sources. Nothing in the library infers a schema from data."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def schema(*base_schemas: Iterable[StructField], **columns: DataType) -> StructType:
    """Build a schema from the columns of other schemas, followed by the named columns."""
    inherited = [field for base_schema in base_schemas for field in base_schema]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema of string columns with the given names."""
    return schema(**dict.fromkeys(names, STRING))


CROP_RECORD = schema(
    area_code=BIGINT,
    area=STRING,
    item_code=BIGINT,
    item=STRING,
    element_code=BIGINT,
    element=STRING,
    year_code=INT,
    year=INT,
    unit=STRING,
    value=DOUBLE,
    flag_code=STRING,
    note=STRING,
)

CROP_REVISION = schema(
    schema(revision_id=BIGINT, released_at=TIMESTAMP, received_at=TIMESTAMP),
    CROP_RECORD,
)

TEMPERATURE_READING = schema(
    dt=DATE,
    average_temperature=DOUBLE,
    average_temperature_uncertainty=DOUBLE,
    country=STRING,
)

FLAG_DEFINITION = schema(flag_code=STRING, flag_description=STRING)

SERIES_DESCRIPTION = schema(
    series_id=STRING,
    name=STRING,
    units=STRING,
    f=STRING,
    copyright=STRING,
    source=STRING,
    geography=STRING,
)

# CSV extract of a single series. Metadata fields are kept as the raw published strings.
SERIES_EXTRACT = schema(
    SERIES_DESCRIPTION,
    start_year=STRING,
    end_year=STRING,
    last_historical_period=STRING,
    last_updated=STRING,
    year=INT,
    value=DOUBLE,
)

INDEX_POINT = schema(
    SERIES_DESCRIPTION,
    start_year=INT,
    end_year=INT,
    last_historical_period=INT,
    last_updated=TIMESTAMP,
    year=INT,
    value=DOUBLE,
)

# Raw source files, one row per line. Delimited lines are binary because not all are valid UTF-8.
DELIMITED_LINE = schema(
    line_id=BIGINT, file_name=STRING, line_no=BIGINT, raw_line=BINARY
)
JSON_LINE = schema(line_id=BIGINT, raw_line=STRING)
