"""Tests for reading delimited files and the bulk file. All corrupted lines are synthetic."""

import gzip
import json
import random
from datetime import date, datetime
from itertools import product

import pytest

from harvestry import Layout, schemas
from harvestry.domain import CHEM_INDEX_SERIES
from harvestry.operators.checks import DataQualityError
from harvestry.schemas import BIGINT, DATE, DOUBLE, INT, STRING, TIMESTAMP, schema
from harvestry.sources import bulk_file
from harvestry.sources.csv_files import read_csv, write_csv
from harvestry.sources.delimited import find_malformed_lines, parse_lines
from harvestry.sources.lines import read_delimited_lines
from harvestry.warehouse import tables
from harvestry.warehouse.staging import stage_multiline
from tests.building import create_df, make_line_rows
from tests.comparing import assert_rows_equal


def run_parse_lines(spark, lines, columns, layout):
    lines_df = create_df(spark, make_line_rows({"file": lines}), schemas.DELIMITED_LINE)
    return parse_lines(lines_df, columns, layout)


def split_line_with_python(line: str, delimiter: str) -> list[str] | None:
    """Split a line character by character. Return None if a quoted field is malformed."""
    fields, state = [""], "start"
    for character in line:
        if character == delimiter and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state in ("start", "quoted"):
            state = "quoted" if state == "start" else "closed"
        elif state == "closed" and character != '"':
            return None
        else:
            fields[-1] += character
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else fields


@pytest.mark.parametrize("delimiter", [",", "|", "\t", "^", "\\", "§"])
def test_parsing_matches_reference_parser_for_all_short_lines(spark, delimiter):
    alphabet = ['"', delimiter, "é", " "]
    lines = [
        "".join(line)
        for length in range(7)
        for line in product(alphabet, repeat=length)
    ]
    result = run_parse_lines(
        spark, lines, schema(a=STRING, b=STRING), Layout(delimiter, header_lines=0)
    )
    actual = {row.line_no: row.reason or [row.a, row.b] for row in result.collect()}
    expected_fields = (split_line_with_python(line, delimiter) or [] for line in lines)
    assert actual == {
        line_no: f if len(f) == 2 else "layout"
        for line_no, f in enumerate(expected_fields, 1)
    }


def test_parsing_preserves_special_characters(spark):
    special_chars = ["\ufeff", "\uffff", "\0", "\r", "\t", "#", "\\", "'"]
    texts = [first + second for first, second in product(special_chars, repeat=2)]
    lines = [
        line for text in texts for line in (f"{text},{text}", f'"{text}","{text}"')
    ]
    result = run_parse_lines(
        spark, lines, schema(a=STRING, b=STRING), Layout(header_lines=0)
    )
    assert_rows_equal(
        result.select("reason", "a", "b"), [(None, text, text) for text in texts] * 2
    )


def test_long_quoted_field_is_not_truncated(spark):
    long_text = 'say "x", ' * 50_000
    line = '1,"' + long_text.replace('"', '""') + '"'
    result = run_parse_lines(
        spark, [line, line[:-1]], schema(a=INT, b=STRING), Layout(header_lines=0)
    )
    assert_rows_equal(
        result.select("reason", "b"), [(None, long_text), ("layout", None)]
    )


def test_parsing_reports_first_invalid_column_and_accepts_empty_fields(spark):
    lines = ["a,b,c,d", ',"",,', "1,2.5,1961-01-01,t", "x,y,1961-01-01,t"]
    lines += ["1,2,1961-02-30,t", "x,y"]
    result = run_parse_lines(
        spark, lines, schema(a=INT, b=DOUBLE, c=DATE, d=STRING), Layout()
    )
    expected_errors = [(4, "value", "a"), (5, "value", "c"), (6, "layout", None)]
    validation_df = result.select("line_no", "reason", "column_name")
    assert_rows_equal(
        validation_df, [(2, None, None), (3, None, None), *expected_errors]
    )
    assert_rows_equal(
        result.filter("reason IS NULL").select("a", "b", "c", "d"),
        [(None, None, None, ""), (1, 2.5, date(1961, 1, 1), "t")],
    )


@pytest.mark.parametrize("delimiter", [",", "-", "."])
@pytest.mark.parametrize("kind", [INT, BIGINT, DOUBLE, DATE, TIMESTAMP], ids=str)
def test_find_malformed_lines_matches_parser_rejects(spark, delimiter, kind):
    numbers = [
        "",
        "-",
        "-1",
        "1.5",
        "1.",
        "1e999",
        "9" * 400,
        *map(str, (2**31 - 1, 2**31, 2**63)),
    ]
    dates = [f"1963-{month:02}-{day:02}" for month in range(14) for day in range(33)]
    values = [*numbers, *dates, "0000-01-01", "1964-02-29", "1964-02-29 12:00:00"]
    fields = [field for value in values for field in (value, f'"{value}"', f'"{value}')]
    raw_lines = [f"{field}{delimiter}x" for field in fields]
    lines_df = create_df(
        spark, make_line_rows({"file": raw_lines}), schemas.DELIMITED_LINE
    )
    columns = schema(a=kind, b=STRING)
    layout = Layout(delimiter, header_lines=0)
    rejected_df = (
        parse_lines(lines_df, columns, layout)
        .filter("reason IS NOT NULL")
        .drop("a", "b")
    )
    assert_rows_equal(
        find_malformed_lines(lines_df, columns, layout), rejected_df.collect()
    )


def test_layout_options(spark):
    layout = Layout(
        ";", header_lines=2, date_format="DD.MM.YYYY", time_format="YYYYMMDD HH24MI"
    )
    lines = ["title", "day;at", "02.01.1961;20200407 1644"]
    result = run_parse_lines(spark, lines, schema(day=DATE, at=TIMESTAMP), layout)
    assert_rows_equal(
        result.select("day", "at"), [(date(1961, 1, 2), datetime(2020, 4, 7, 16, 44))]
    )


@pytest.mark.parametrize(
    "options", [{"delimiter": d} for d in ("", ",,", '"', "a", "\n")]
)
def test_layout_rejects_invalid_delimiters(options):
    with pytest.raises(ValueError, match="delimiter"):
        Layout(**options)


def test_multi_partition_read_preserves_line_numbers_and_bytes(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    raw_lines = [
        b"" if line_no % 7 == 0 else b"line %d \xe9" % line_no
        for line_no in range(1, 600)
    ]
    files = {
        "long_(1).csv": raw_lines,
        "windows.csv": [b"a", b"b"],
        "packed.csv.gz": raw_lines[:50],
    }
    (tmp_path / "long_(1).csv").write_bytes(b"\n".join(raw_lines) + b"\n")
    (tmp_path / "windows.csv").write_bytes(b"a\r\nb")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"\n".join(raw_lines[:50])))
    lines = read_delimited_lines(spark, str(tmp_path)).collect()
    assert len({line.line_id for line in lines}) == len(lines)
    assert_rows_equal(
        [
            (line.file_name.rpartition("/")[2], line.line_no, bytes(line.raw_line))
            for line in lines
        ],
        [line[1:] for line in make_line_rows(files)],
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(2)
    alphabet = ['"', ",", "\\", " ", "\n", "\r", "\t", "#", "é", "a", "\0"]

    def generate_text() -> str:
        return "".join(rng.choices(alphabet, k=rng.randrange(6)))

    columns = schema(first=STRING, number=DOUBLE, last=STRING)
    numbers = [None, 0.1, -1e-300, 1.2345678901234567e300]
    rows = [
        (generate_text(), rng.choice(numbers), generate_text()) for _ in range(2000)
    ]
    write_csv(create_df(spark, rows, columns), str(tmp_path / "out"))
    assert_rows_equal(
        read_csv(spark, str(tmp_path / "out"), columns), rows, tolerance=0
    )


def test_write_csv_includes_header_and_overwrites_only_on_request(spark, tmp_path):
    df = create_df(spark, [(1,)], "year int")
    output_dir = tmp_path / "out"
    write_csv(df, str(output_dir))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_csv(df, str(output_dir))
    write_csv(df, str(output_dir), replace=True)
    assert [part.read_text() for part in output_dir.glob("*.csv")] == ['"year"\n"1"\n']


@pytest.mark.parametrize(
    ("record", "message"),
    [("1", "MALFORMED"), ("1,a,b", "MALFORMED"), ("xx,a", "can't hold xx")],
)
def test_read_csv_fails_on_malformed_record(spark, tmp_path, record, message):
    (tmp_path / "in.csv").write_text(f"number,word\n{record}\n")
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), schema(number=INT, word=STRING)).collect()


@pytest.mark.parametrize(
    "records",
    [
        'X,"open\nY,second\nZ,third',
        'X,"open\nY,"second"',
        'X,"closed"early',
        'W,5" nail\nX,"two\nlines"\nY,"open""',
    ],
)
def test_invalid_quoting_fails_before_table_is_written(warehouse, tmp_path, records):
    (tmp_path / "in.csv").write_text(f"code,text\n{records}\n")
    with pytest.raises(DataQualityError, match="in.csv"):
        stage_multiline(
            warehouse, tables.STAGE_FLAG, str(tmp_path / "in.csv"), truncate=True
        )
    assert not warehouse.root.exists()


def test_multiline_staging_replaces_invalid_utf8(warehouse, tmp_path):
    records = (
        b'A,C\xf4te\nB,"\xef\xbf\xbd\xe2\x82\n""\xc3\xa9"""\nC,5" nail\n"D\n","\n"\n'
    )
    (tmp_path / "in.csv").write_bytes(b"code,text\n" + records)
    assert_rows_equal(
        stage_multiline(warehouse, tables.STAGE_FLAG, str(tmp_path / "in.csv")),
        [("A", "C?te"), ("B", '\ufffd?\n"é"'), ("C", '5" nail'), ("D\n", "\n")],
    )


def test_named_series_parsing_keeps_invalid_records_with_reject_reason(spark):
    pairs = [
        ["1963", 103.5],
        [1962, None],
        ["2020Q1", 1],
        ["2020.0", 1],
        ["1960"],
        ["1959", "NA"],
    ]
    lines = [
        json.dumps({"name": CHEM_INDEX_SERIES, "data": pairs}),
        json.dumps({"name": CHEM_INDEX_SERIES, "data": []}),
        json.dumps({"name": CHEM_INDEX_SERIES.lower(), "data": pairs}),
        json.dumps({"category_id": "1"}),
        '{"name": "cut',
    ]
    points_df = bulk_file.parse_named_series_points(
        create_df(spark, enumerate(lines), schemas.JSON_LINE)
    )
    valid_df = points_df.filter("reason IS NULL").select("units", "year", "value")
    assert_rows_equal(valid_df, [("", 1963, 103.5), ("", 1962, None)])
    assert_rows_equal(
        points_df.filter("reason IS NOT NULL").select(
            "line_id", "pair_no", "reason", "raw_text"
        ),
        [
            (0, 3, "bad_pair", "[2020Q1, 1]"),
            (0, 4, "bad_pair", "[2020.0, 1]"),
            (0, 5, "bad_pair", "[1960]"),
            (0, 6, "bad_pair", "[1959, NA]"),
            (1, None, "no_data", lines[1]),
            (4, None, "broken_line", lines[4]),
        ],
    )
