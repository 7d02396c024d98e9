"""Tests for column expressions: decoding, strict type conversion, JSON parsing and statistics."""

import random
import re
import sys
import unicodedata
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from harvestry.functions import parsing, text
from harvestry.functions.columns import decade_of
from harvestry.functions.json_lines import parse_json_record
from harvestry.functions.statistics import count_pairs, median_of_sorted, pearson
from harvestry.schemas import BOOLEAN, STRING, schema
from tests.building import create_df
from tests.comparing import assert_rows_equal


def apply_column_function(spark, function, values, data_type="string") -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_df(spark, enumerate(values), f"position int, value {data_type}")
    results = df.select("position", function(F.col("value"))).collect()
    return [result for _, result in sorted(results)]


def assert_function_results(spark, function, cases: dict, data_type="string") -> None:
    assert (
        dict(zip(cases, apply_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_each_invalid_byte_sequence_becomes_one_question_mark(spark):
    # Synthetic text with deliberately invalid UTF-8 sequences.
    fragments = [
        bytes([byte]) for byte in b"a\x80\x90\xa0\xc2\xc0\xe0\xe9\xed\xf0\xf4\xff"
    ]
    fragments += ["é".encode(), "🌾".encode()]
    rng = random.Random(1)
    lines = [b"".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3000)]
    expected = [line.decode(errors="replace").replace("�", "?") for line in lines]
    assert apply_column_function(spark, text.decode_line, lines, "binary") == expected


def test_decoding_preserves_existing_replacement_characters(spark):
    replacement_bytes = "�".encode()
    cases = {replacement_bytes: "�", b"\xe9" + replacement_bytes + b"\xbd": "?�?"}
    assert_function_results(spark, text.decode_line, cases, "binary")


def test_ascii_folding_matches_unicode_decomposition_for_all_characters(spark):
    characters = "".join(
        chr(i) for i in range(sys.maxunicode + 1) if not 0xD800 <= i < 0xE000
    )
    chunks = [
        characters[start : start + 500] for start in range(0, len(characters), 500)
    ]
    expected = [
        re.sub("[^a-z0-9]", "", unicodedata.normalize("NFD", s).lower()) for s in chunks
    ]
    assert apply_column_function(spark, text.folded, chunks) == expected


def test_parse_integer_requires_plain_digits_within_range(spark):
    valid = {
        "0": 0,
        "-7": -7,
        "007": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    invalid = ["", "-", "+1", " 1", "1 ", "1\n", "1.0", "1e3", "2147483648", "١", None]
    assert_function_results(
        spark, parsing.parse_integer, {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_decimal_requires_finite_well_formed_numbers(spark):
    valid = {"1": 1.0, "-0.25": -0.25, "4.9E+05": 490000.0, "1e-999": 0.0}
    invalid = [
        "",
        ".5",
        "5.",
        "1,5",
        "1d",
        "0x10",
        "NaN",
        "Infinity",
        "1e999",
        "1e",
        "+1",
        "1 204",
    ]
    assert_function_results(
        spark, parsing.parse_decimal, {**valid, **dict.fromkeys(invalid)}
    )


@pytest.mark.parametrize(
    ("date_format", "good", "bad"),
    [
        (
            "YYYY-MM-DD",
            "1964-02-29",
            ["1963-02-29", "1964-2-29", "1964-02-29 ", "0000-01-01"],
        ),
        ("DD/MM/YYYY", "29/02/1964", ["02/29/1964", "1964-02-29", "29/02/64", ""]),
        ("YYYYMMDD", "19640229", ["1964229", "19641301"]),
        ("MON DD, YYYY", "Feb 29, 1964", ["Fbr 29, 1964", "February 29, 1964"]),
    ],
)
def test_parse_date_requires_valid_date_in_given_format(spark, date_format, good, bad):
    cases = {good: date(1964, 2, 29), **dict.fromkeys(bad)}
    assert_function_results(
        spark, lambda value: parsing.parse_date(value, date_format), cases
    )


def test_boundary_dates_round_trip(spark):
    days = [date(1, 1, 1), date(1582, 10, 10), date(1850, 1, 1), date(9999, 12, 31)]
    assert_function_results(
        spark, parsing.parse_date, {day.isoformat(): day for day in days}
    )


def test_parse_time_returns_utc_regardless_of_session_time_zone(spark):
    valid = {
        "2020-04-07T12:44:58-04:00": datetime(2020, 4, 7, 16, 44, 58),
        "2020-01-01T03:00:00+05:30": datetime(2019, 12, 31, 21, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-11-03T06:30:00Z": datetime(2024, 11, 3, 6, 30),
    }
    invalid = [
        "",
        "2020-04-07",
        "2020-04-07T24:00:00",
        "2020-04-07T12:44:58.5",
        "2020-04-07 12:44:58 ",
    ]
    assert_function_results(
        spark, parsing.parse_time, {**valid, **dict.fromkeys(invalid)}
    )


@pytest.mark.parametrize(
    ("time_format", "written"),
    [
        ("DD.MM.YYYY HH24:MI:SS", "07.04.2020 16:44:00"),
        ("MM/DD/YYYY HH12:MI AM", "04/07/2020 04:44 PM"),
        ("YYYY-MM-DDTHH:MIOF", "2020-04-07T18:44+02:00"),
    ],
)
def test_parse_time_with_custom_format(spark, time_format, written):
    cases = {written: datetime(2020, 4, 7, 16, 44), "2020-04-07 16:44:00": None}
    assert_function_results(
        spark, lambda value: parsing.parse_time(value, time_format), cases
    )


def test_unsupported_formats_and_types_raise(spark):
    with pytest.raises(ValueError, match="yyyy"):
        parsing.translate_format("yyyy-MM-DD")
    with pytest.raises(TypeError, match="boolean"):
        parsing.parse_field(F.lit("true"), BOOLEAN)


def test_parse_json_record_requires_exactly_one_complete_object(spark):
    record_schema = schema(a=STRING)
    valid = {
        "{}": (None,),
        ' {"b": [1], "a": "x\\u002c"} ': ("x,",),
        '{"a": 5}': ("5",),
    }
    # Synthetic lines that are deliberately invalid records.
    invalid = [
        "",
        "null",
        "5",
        '[{"a":1}]',
        '{"a":1',
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{}',
    ]
    invalid += ['{"a":1}]}', "{'a':1}", '{"a":NaN}', '{"a":1,}', '{"a":1,"b":[1,,2]}']
    invalid += ['{"a":1}],"seal":0}']
    cases = {**valid, **dict.fromkeys(invalid)}
    assert_function_results(
        spark, lambda line: parse_json_record(line, record_schema), cases
    )


def test_array_type_mismatch_does_not_affect_other_values(spark):
    record_schema = schema(a=STRING, data=ArrayType(ArrayType(STRING)))
    cases = {
        '{"data": "none", "a": "x"}': ("x", None),
        '{"data": [[1, 2], "x", {"k":[3]}, [4]], "a": "x"}': (
            "x",
            [["1", "2"], None, None, ["4"]],
        ),
    }
    assert_function_results(
        spark, lambda line: parse_json_record(line, record_schema), cases
    )


def test_decades_round_down(spark):
    decades = {1999: 1990, 2000: 2000, -1: -10, -(2**31) + 1: -(2**31), None: None}
    assert_function_results(spark, decade_of, decades, "int")


def test_median_of_odd_length_even_length_and_empty_arrays(spark):
    arrays = [[1.0], [1.0, 2.0], [1.0, 2.0, 9.0], []]
    assert apply_column_function(spark, median_of_sorted, arrays, "array<double>") == [
        1.0,
        1.5,
        2.0,
        None,
    ]


def test_correlation_uses_complete_pairs_and_is_null_where_undefined(spark):
    groups = {
        "half-empty pair": [(1, 2), (2, 3), (9, None), (None, -50)],
        "falling": [(1, 6), (2, 4), (3, 2)],
        "constant": [(0.1, 1), (0.1, 2), (0.1, 4)],
        "constant but for rounding": [(0.1 + 0.2, 1), (0.3, 2)],
        "single": [(1, 1)],
        "no pair": [(1, None), (None, 1)],
    }
    rows = [(name, x, y) for name, pairs in groups.items() for x, y in pairs]
    x, y = F.col("x"), F.col("y")
    grouped = create_df(spark, rows, "name string, x double, y double").groupBy("name")
    assert_rows_equal(
        grouped.agg(count_pairs(x, y), pearson(x, y)),
        [
            ("half-empty pair", 2, 1.0),
            ("falling", 3, -1.0),
            ("constant", 3, None),
            ("constant but for rounding", 2, None),
            ("single", 1, None),
            ("no pair", 0, None),
        ],
    )
