"""Strict parsing of strings into numbers, dates and timestamps.

Spark's casts accept values the source formats disallow (padding, ``+5``, ``1d``, ``NaN``,
``1987-3``), so each parser validates the whole string first. Invalid input returns null.
"""

import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampNTZType,
)

ISO_DATE = "YYYY-MM-DD"
ISO_TIME = "iso"
AUTO = "auto"

_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?"
_FRACTIONAL_SECONDS_PATTERN = r"(?<=:[0-9]{2}:[0-9]{2})\.([0-9]+)"

# Maps each SQL datetime format token to its Spark pattern and validation regex.
_FORMAT_TOKENS = {
    "YYYY": ("yyyy", "(?!0000)[0-9]{4}"),
    "MM": ("MM", "[0-9]{2}"),
    "MON": ("MMM", "[A-Za-z]{3}"),
    "DD": ("dd", "[0-9]{2}"),
    "HH24": ("HH", "[0-9]{2}"),
    "HH12": ("hh", "[0-9]{2}"),
    "HH": ("HH", "[0-9]{2}"),
    "MI": ("mm", "[0-9]{2}"),
    "SS": ("ss", "[0-9]{2}"),
    "AM": ("a", "[AP]M"),
    "PM": ("a", "[AP]M"),
    "OF": ("XXX", "(Z|[-+][0-9]{2}:[0-9]{2})"),
}
_LENGTH_WITHOUT_OFFSET = len("2000-01-01 00:00:00")

# Year, month and day ranges that form a valid date in any combination.
_SAFE_DATE_TOKEN_PATTERNS = {
    "YYYY": "[12][0-9]{3}",
    "MM": "(?:0[1-9]|1[0-2])",
    "DD": "(?:0[1-9]|1[0-9]|2[0-8])",
}
_NEVER_MATCH_PATTERN = "(?!)"


def fully_matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column, kind: DataType | str = "int") -> Column:
    """Parse digits with an optional minus sign; values outside the type's range return null."""
    return F.when(fully_matches(text, _INTEGER_PATTERN), text).try_cast(kind)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with an optional exponent as a double."""
    number = F.when(fully_matches(text, _DECIMAL_PATTERN), text).cast("double")
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_date(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a valid calendar date in an SQL format such as ``DD/MM/YYYY``."""
    return parse_time(text, date_format).cast("date")


def parse_time(text: Column, time_format: str = ISO_TIME) -> Column:
    """Parse a timestamp in an SQL format as a ``timestamp_ntz`` normalized to UTC.

    ``iso`` accepts an ISO date, ``T`` or a space, the time to the second and an optional offset.
    ``auto`` also accepts date-only values and fractional seconds, truncated to microseconds.
    Values without an offset are treated as UTC. The session time zone is ignored.
    """
    if time_format == AUTO:
        is_date_only = F.length(text) == len(ISO_DATE)
        normalized = F.regexp_replace(text, _FRACTIONAL_SECONDS_PATTERN, "")
        normalized = F.concat(
            normalized, F.when(is_date_only, " 00:00:00").otherwise("")
        )
        micros = F.rpad(
            F.regexp_extract(text, _FRACTIONAL_SECONDS_PATTERN, 1), 6, "0"
        ).cast("int")
        return F.timestamp_add("MICROSECOND", micros, parse_time(normalized))
    if time_format == ISO_TIME:
        offset = F.when(F.length(text) == _LENGTH_WITHOUT_OFFSET, "Z").otherwise("")
        text = F.concat(F.translate(text, "T", " "), offset)
        time_format = "YYYY-MM-DD HH24:MI:SSOF"
    elif "OF" not in time_format:
        text = F.concat(text, F.lit("Z"))
        time_format += "OF"
    pattern, regex = translate_format(time_format)
    instant = F.try_to_timestamp(
        F.when(fully_matches(text, regex), text), F.lit(pattern)
    )
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch)


def translate_format(sql_format: str) -> tuple[str, str]:
    """Return the Spark pattern and the validation regex for an SQL date or time format."""
    pattern = regex = ""
    for token in _tokenize_format(sql_format):
        if token not in _FORMAT_TOKENS and not re.fullmatch(r"[-/.,: T]+", token):
            raise ValueError(f"unsupported part {token!r} in the format {sql_format!r}")
        token_pattern, token_regex = _FORMAT_TOKENS.get(
            token, (f"'{token}'", re.escape(token))
        )
        pattern += token_pattern
        regex += token_regex
    return pattern, regex


def parse_field(
    text: Column, kind: DataType, date_format: str = ISO_DATE, time_format: str = AUTO
) -> Column:
    """Parse a string field as its column's declared data type."""
    match kind:
        case StringType():
            return text
        case IntegralType():
            return parse_integer(text, kind)
        case DoubleType():
            return parse_decimal(text)
        case DateType():
            return parse_date(text, date_format)
        case TimestampNTZType():
            return parse_time(text, time_format)
    raise TypeError(f"columns of type {kind.simpleString()} can't be loaded from text")


def safe_cast_pattern(kind: DataType, date_format: str = ISO_DATE) -> str:
    """Return a regex for common numbers or dates that ``parse_field`` is guaranteed to parse.

    The regex is conservative: other values, such as numbers near the type's limit, may still parse.
    """
    tokens = _tokenize_format(date_format)
    is_numeric_date = sorted(filter(_FORMAT_TOKENS.get, tokens)) == sorted(
        _SAFE_DATE_TOKEN_PATTERNS
    )
    match kind:
        case IntegerType():
            return "-?[0-9]{1,9}+"
        case LongType():
            return "-?[0-9]{1,18}+"
        case DoubleType():
            return r"-?[0-9]{1,18}+(?:\.[0-9]++)?"
        case DateType() if is_numeric_date:
            return "".join(
                _SAFE_DATE_TOKEN_PATTERNS.get(token, re.escape(token))
                for token in tokens
            )
    return _NEVER_MATCH_PATTERN


def _tokenize_format(sql_format: str) -> list[str]:
    return [
        token
        for token in re.split(f"({'|'.join(_FORMAT_TOKENS)})", sql_format)
        if token
    ]
