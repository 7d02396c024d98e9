"""Parse lines of delimited files into typed rows and validate each line.

Spark's CSV parser splits a line, but it silently repairs unclosed quotes and can't report which
column is invalid. A load has to account for every line, so the line's structure and each of its
fields are validated here. This requires no shuffle and also works on streaming DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from harvestry.functions.columns import evaluate_once
from harvestry.functions.parsing import (
    AUTO,
    ISO_DATE,
    fully_matches,
    parse_field,
    safe_cast_pattern,
)
from harvestry.functions.text import decode_line
from harvestry.schemas import DELIMITED_LINE, STRING, string_schema

# Spark CSV options for standard quoting: quotes are escaped by doubling, and whitespace is kept.
QUOTING_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# from_csv treats this character as a line terminator.
_PARSER_LINE_END = "\uffff"


@dataclass(frozen=True)
class Layout:
    """Format options for a delimited source.

    Attributes:
        delimiter: The field separator character.
        header_lines: The number of lines to skip at the top of each file.
        date_format: The SQL date format, such as ``DD/MM/YYYY``.
        time_format: The SQL timestamp format, or ``auto`` for ISO dates and times with optional
            fractional seconds and offset.
    """

    delimiter: str = ","
    header_lines: int = 1
    date_format: str = ISO_DATE
    time_format: str = AUTO

    def __post_init__(self):
        if (
            len(self.delimiter) != 1
            or self.delimiter.isalnum()
            or self.delimiter in '"\r\n'
        ):
            raise ValueError(f"{self.delimiter!r} can't be a delimiter")
        if self.header_lines < 0:
            raise ValueError("the number of header lines can't be negative")


STANDARD_CSV = Layout()

# The content of a quoted field. Possessive quantifiers never backtrack, so matching is linear.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def parse_lines(
    lines_df: DataFrame, schema: StructType, layout: Layout = STANDARD_CSV
) -> DataFrame:
    """Return one row per data line with the raw line, its fields by position, and any error.

    ``reason`` is null for a valid line, ``layout`` for an unclosed quote or a wrong field count,
    and ``value`` if a field can't be parsed as its column's type; ``column_name`` then names the
    first invalid column. An empty field becomes '' for strings and null for other types. All
    fields are null for a line with a layout error.
    """
    text, fields = F.col("_text"), F.col("_fields")
    field_patterns = [_any_field_pattern(layout.delimiter)] * len(schema)
    well_formed_text = F.when(
        _matches_field_patterns(text, field_patterns, layout.delimiter), text
    )
    has_valid_layout = fields.isNotNull()

    def parse_column(field: StructField) -> Column:
        raw_value = fields[field.name]
        if field.dataType == STRING:
            unescaped = F.replace(raw_value, F.lit("\n"), F.lit(_PARSER_LINE_END))
            return F.coalesce(unescaped, F.when(has_valid_layout, ""))
        return parse_field(
            raw_value, field.dataType, layout.date_format, layout.time_format
        )

    parse_failures = (
        F.when(F.col(field.name).isNull() & fields[field.name].isNotNull(), field.name)
        for field in schema
        if field.dataType != STRING
    )
    invalid_column = F.when(
        has_valid_layout, F.coalesce(*parse_failures, F.lit(None).cast(STRING))
    )
    reason = F.when(~has_valid_layout, "layout").when(
        F.col("column_name").isNotNull(), "value"
    )
    return (
        lines_df.filter(F.col("line_no") > layout.header_lines)
        .withColumn("_text", decode_line(F.col("raw_line")))
        .withColumn(
            "_fields",
            evaluate_once(_split_fields(well_formed_text, schema, layout.delimiter)),
        )
        .withColumns({field.name: parse_column(field) for field in schema})
        .withColumn("column_name", evaluate_once(invalid_column))
        .select(
            *DELIMITED_LINE.names, *schema.names, reason.alias("reason"), "column_name"
        )
    )


def find_malformed_lines(
    lines_df: DataFrame, schema: StructType, layout: Layout = STANDARD_CSV
) -> DataFrame:
    """Return the data lines that ``parse_lines`` rejects, with ``reason`` and ``column_name``.

    A single regex filters out lines that are known to be valid, so only the rest are parsed.
    """
    valid_patterns = [_valid_field_pattern(field, layout) for field in schema]
    is_known_valid = _matches_field_patterns(
        decode_line(F.col("raw_line")), valid_patterns, layout.delimiter
    )
    candidates_df = lines_df.withColumn(
        "_is_sure", evaluate_once(is_known_valid)
    ).filter(~F.col("_is_sure"))
    parsed_df = parse_lines(candidates_df, schema, layout)
    return parsed_df.filter(F.col("reason").isNotNull()).drop(*schema.names)


def ends_in_quotes(line: Column, delimiter: str) -> Column:
    """Return whether a line ends inside a quoted field, or null if a quote closes mid-field."""
    field_pattern = f"(?:{_any_field_pattern(delimiter)})"
    prefix_pattern = f"(?:{field_pattern}\\{delimiter})*+"
    has_open_quote = fully_matches(line, f'{prefix_pattern}"{_QUOTED_CONTENT_PATTERN}')
    return F.when(fully_matches(line, prefix_pattern + field_pattern), False).when(
        has_open_quote, True
    )


def _matches_field_patterns(
    text: Column, patterns: Sequence[str], delimiter: str
) -> Column:
    """Return whether the line consists of exactly one matching field per regex, in order."""
    return fully_matches(
        text, f"\\{delimiter}".join(f"(?:{pattern})" for pattern in patterns)
    )


def _any_field_pattern(delimiter: str) -> str:
    """Return a regex matching an unquoted field or a properly closed quoted field."""
    return f'"{_QUOTED_CONTENT_PATTERN}"|(?!")[^\\{delimiter}]*+'


def _valid_field_pattern(field: StructField, layout: Layout) -> str:
    """Return a regex matching values that are guaranteed to parse as this column's type."""
    if field.dataType == STRING:
        return _any_field_pattern(layout.delimiter)
    value_pattern = safe_cast_pattern(field.dataType, layout.date_format)
    may_contain_delimiter = layout.delimiter in f"-.{layout.date_format}"
    return f'"(?:{value_pattern})?"|' + (
        "" if may_contain_delimiter else f"(?:{value_pattern})?"
    )


def _split_fields(text: Column, schema: StructType, delimiter: str) -> Column:
    """Split a line into a struct of unquoted strings, with null for empty fields.

    Two workarounds keep the parser from altering the text. It strips a leading byte order mark, so
    an empty field is prepended. It also stops at ``_PARSER_LINE_END``, so that character is
    replaced with a line feed, which can't otherwise occur within a line.
    """
    escaped_text = F.concat(
        F.lit(delimiter), F.replace(text, F.lit(_PARSER_LINE_END), F.lit("\n"))
    )
    csv_schema = string_schema(["_start", *schema.names])
    return F.from_csv(
        escaped_text,
        csv_schema.toDDL(),
        {**QUOTING_OPTIONS, "sep": spark_separator(delimiter)},
    )


def spark_separator(delimiter: str) -> str:
    """Escape a delimiter for Spark's ``sep`` option, where backslash is the escape character."""
    return delimiter.replace("\\", "\\\\")
