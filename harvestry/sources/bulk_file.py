"""Parsers for the JSON-lines bulk file of series ([period, value] pairs) and their categories.

The point parsers keep invalid input as rows with the ``raw_text`` and a rejection ``reason``:

* ``broken_line``: the line isn't a single complete JSON object;
* ``no_data``: the series' list of pairs is missing or empty;
* ``bad_pair``: the period is malformed, or the value is missing or neither null nor a number.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from harvestry.domain import CHEM_INDEX_SERIES
from harvestry.functions.columns import evaluate_once
from harvestry.functions.json_lines import parse_json_record
from harvestry.functions.parsing import fully_matches, parse_decimal, parse_time
from harvestry.schemas import SERIES_DESCRIPTION, STRING, schema

SERIES_RECORD = schema(
    SERIES_DESCRIPTION,
    start=STRING,
    end=STRING,
    last_historical_period=STRING,
    last_updated=STRING,
    data=ArrayType(ArrayType(STRING)),
)
CATEGORY_RECORD = schema(
    category_id=STRING, parent_category_id=STRING, childseries=ArrayType(STRING)
)

# Periods are formatted as 2020, 2020Q1 or 202001.
_YEAR_PATTERN = "[0-9]{4}"
_PERIOD_PATTERN = "[0-9]{4}(Q[1-4]|0[1-9]|1[0-2])?"

_EXTRACT_COLUMN_RENAMES = {"start": "start_year", "end": "end_year"}


def parse_named_series_points(
    lines: DataFrame, name: str = CHEM_INDEX_SERIES
) -> DataFrame:
    """Parse the yearly points and raw metadata of records that exactly match ``name``."""
    record = F.col("record")
    metadata_cols = [
        F.coalesce(record[field], F.lit("")).alias(
            _EXTRACT_COLUMN_RENAMES.get(field, field)
        )
        for field in SERIES_RECORD.names
        if field != "data"
    ]
    matches_name = record["name"] == name
    # Nearly all lines belong to other series, so prefilter on the name before parsing any pairs.
    candidates = _parse_records(lines, schema(name=STRING)).filter(
        record.isNull() | matches_name
    )
    return _parse_points(
        candidates.drop("record"), matches_name, metadata_cols, _YEAR_PATTERN
    ).drop("period")


def parse_all_series_points(lines: DataFrame) -> DataFrame:
    """Parse the yearly, quarterly and monthly points of every record that has a series id."""
    record, period = F.col("record"), F.col("period")
    metadata_cols = [
        record[field].alias(field) for field in ("series_id", "name", "units")
    ]
    metadata_cols.append(parse_time(record["last_updated"]).alias("last_updated"))
    points = _parse_points(
        lines, record["series_id"].isNotNull(), metadata_cols, _PERIOD_PATTERN
    )
    is_quarter = period.contains("Q")
    quarter = F.when(is_quarter, period.substr(6, 1))
    month = F.when(~is_quarter & (F.length(period) == 6), period.substr(5, 2))
    period_cols = {"quarter": quarter.cast("int"), "month": month.cast("int")}
    return points.withColumns(period_cols).drop("period")


def parse_category_records(lines: DataFrame) -> DataFrame:
    """Parse category records into ``category_id``, ``parent_category_id`` and ``childseries``."""
    # Series make up nearly all of the file, so prefilter before parsing. A line can only have the
    # field if it contains the literal field name or a Unicode-escaped ASCII character.
    line = F.col("raw_line")
    candidates = lines.filter(line.contains("category_id") | line.rlike(r"\\u00[2-7]"))
    records = _parse_records(candidates, CATEGORY_RECORD).select("record.*")
    return records.filter(F.col("category_id").isNotNull())


def _parse_records(lines: DataFrame, record_schema: StructType) -> DataFrame:
    return lines.withColumn(
        "record", evaluate_once(parse_json_record(F.col("raw_line"), record_schema))
    )


def _parse_points(
    lines: DataFrame,
    predicate: Column,
    metadata_cols: list[Column],
    period_pattern: str,
) -> DataFrame:
    """Explode matching records to one row per pair, plus one per malformed line or empty series."""
    record = F.col("record")
    pair = F.col("pair")
    line_fault = F.col("line_fault")
    has_no_data = F.coalesce(F.size(record["data"]), F.lit(0)) <= 0
    reject_reason = F.when(record.isNull(), "broken_line").when(has_no_data, "no_data")
    records = (
        _parse_records(lines, SERIES_RECORD)
        .filter(record.isNull() | predicate)
        .select(
            "line_id",
            *metadata_cols,
            reject_reason.alias("line_fault"),
            F.when(reject_reason.isNotNull(), F.col("raw_line")).alias("raw_text"),
            record["data"].alias("data"),
        )
    )
    raw_period = F.get(pair, 0)
    raw_value = F.get(pair, 1)
    parsed_pair = F.struct(
        F.when(fully_matches(raw_period, period_pattern), raw_period).alias("period"),
        parse_decimal(raw_value).alias("value"),
    )
    pairs = (
        records.select("*", F.posexplode_outer("data").alias("position", "pair"))
        .withColumn("converted", evaluate_once(parsed_pair))
        .select("*", "converted.*")
    )
    has_valid_value = (F.size(pair) >= 2) & (
        raw_value.isNull() | F.col("value").isNotNull()
    )
    is_bad_pair = F.col("period").isNull() | ~has_valid_value
    return pairs.withColumns(
        {
            "pair_no": F.col("position") + 1,
            "year": F.col("period").substr(1, 4).cast("int"),
            "reason": F.coalesce(line_fault, F.when(is_bad_pair, "bad_pair")),
            "raw_text": F.coalesce(
                "raw_text", F.when(is_bad_pair, pair.cast("string"))
            ),
        }
    ).drop("line_fault", "data", "position", "pair", "converted")
