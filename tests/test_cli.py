"""Tests for the command-line interface."""

from dataclasses import asdict
from datetime import datetime
from pathlib import Path

import pytest

from harvestry.cli import JOBS, main
from harvestry.warehouse import tables
from harvestry.warehouse.staging import EXTRACT_FOLDER
from tests.building import write_input_file, make_revision_row
from tests.comparing import assert_rows_equal
from tests.source_files import write_sources


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("harvestry.cli.build_session", lambda: spark)


def test_refresh_then_query(spark, tmp_path, capsys):
    sources = [
        f"--{name}={path}" for name, path in asdict(write_sources(tmp_path)).items()
    ]
    target = f"--target={tmp_path}/warehouse"
    output = str(tmp_path / "result")
    assert main(["refresh", target, *sources]) == 0
    assert capsys.readouterr().out.count("loaded") == 10
    query = "SELECT count(*) AS facts FROM crop_production"
    assert main(["sql", target, query, "--output", output, "--format", "csv"]) == 0
    assert_rows_equal(spark.read.csv(output, header=True), [("7",)])


def test_refresh_with_custom_area_and_country(warehouse, tmp_path):
    sources = [
        f"--{name}={path}" for name, path in asdict(write_sources(tmp_path)).items()
    ]
    country_args = ["--area", "Canada", "--country", "Canada"]
    assert (
        main(["refresh", "--target", warehouse.root.path, *sources, *country_args]) == 0
    )
    query = "SELECT item_code, average_temperature FROM crop_production NATURAL JOIN temperature"
    assert_rows_equal(warehouse.sql(query), [(27, 99.0)])


def test_builds_dimension_with_extract_stage_and_insert(warehouse, tmp_path):
    target = ["--target", warehouse.root.path]
    check_command = ["check", *target, "stage_agri_chemical", "agri_chem_prod_index"]
    extract_command = ["extract", *target, write_sources(tmp_path).series]
    assert main([*extract_command, "--index-name", "No such series"]) == 1
    assert main(extract_command) == 0
    extract_path = (warehouse.root / EXTRACT_FOLDER).path
    assert main(["stage", *target, "stage_agri_chemical", extract_path]) == 0
    assert main(check_command) == 1
    query = "SELECT DISTINCT year, value FROM stage_agri_chemical"
    assert main(["insert", *target, "agri_chem_prod_index", query]) == 0
    assert main(check_command) == 0
    stored_df = (
        warehouse[tables.CHEM_INDEX].read().select("production_id", "year", "value")
    )
    assert_rows_equal(stored_df, [(0, 1961, 100.25), (1, 1962, None), (2, 1963, 103.5)])


def test_multiline_option_allows_newlines_in_fields(warehouse, tmp_path):
    source = tmp_path / "flags.csv"
    source.write_text('code,text\nE,"first line\nsecond line"\n')
    command = ["stage", "stage_flag", str(source), "--target", warehouse.root.path]
    assert main([*command, "--strict"]) == 1
    assert main([*command, "--multiline"]) == 0
    assert_rows_equal(
        warehouse[tables.STAGE_FLAG].read(), [("E", "first line\nsecond line")]
    )


def test_stage_with_layout_options(tmp_path):
    source = tmp_path / "readings.txt"
    source.write_text("31/01/1961|1.5|0.5|Upper, Lower\n")
    command = [
        "stage",
        "stage_temperature",
        str(source),
        f"--target={tmp_path}/w",
        "--strict",
    ]
    layout_args = ["--delimiter", "|", "--header-lines", "0"]
    assert main([*command, *layout_args]) == 1
    assert main([*command, *layout_args, "--date-format", "DD/MM/YYYY"]) == 0


def test_declared_tables_support_stage_insert_compact_and_check(warehouse, tmp_path):
    source = tmp_path / "rain.csv"
    target = ["--target", warehouse.root.path]
    source.write_text("year,mm\n2001,7.5\n2000,1\n")
    assert main(["check", *target, "rain"]) == 1
    for command in (
        ["declare", "rain", "year INT, mm DOUBLE"],
        ["declare", "wet", "id BIGINT, year INT", "--identity", "id"],
        ["stage", "rain", str(source)],
        ["insert", "wet", "SELECT year FROM rain WHERE mm > 5"],
        ["compact", "rain"],
        ["check", "rain", "wet"],
    ):
        assert main([*command, *target]) == 0
    assert_rows_equal(
        warehouse.sql("SELECT * FROM wet JOIN rain USING (year)"), [(2001, 0, 7.5)]
    )


def test_refresh_with_custom_layout_then_incremental_update(warehouse, tmp_path):
    paths = write_sources(tmp_path)
    target = ["--target", warehouse.root.path]
    Path(paths.flags).write_text("F;Estimate\n")
    sources = [f"--{name}={path}" for name, path in asdict(paths).items()]
    command = [
        "refresh",
        *target,
        *sources,
        '--flags-layout={"delimiter": ";", "header_lines": 0}',
    ]
    assert main([*command, "--strict"]) == 1
    assert main(command) == 0
    write_input_file(
        tmp_path,
        "crop_revisions",
        [make_revision_row(1, datetime(2024, 1, 1), flag_code="F")],
    )
    assert main(["update", *target, str(tmp_path / "crop_revisions.parquet")]) == 0
    estimated_df = warehouse.sql(
        "SELECT year FROM crop_production JOIN flag USING (flag_code)"
    )
    assert_rows_equal(estimated_df, [(1962,), (1963,), (2000,)])


def test_job_parameters_are_exposed_as_options(spark, small_data, tmp_path):
    output = str(tmp_path / "result")
    options = ["--data", small_data, "--first-year", "1970", "--last-year", "1971"]
    assert main(["run", "year_range_search", *options, "--output", output]) == 0
    assert_rows_equal(
        spark.read.parquet(output).select("year").distinct(), [(1970,), (1971,)]
    )


def test_failed_quality_gate_returns_nonzero_exit_code(empty_data):
    assert main(["run", "check_staging_tables", "--data", empty_data]) == 0
    assert main(["run", "check_staging_tables", "--data", empty_data, "--gate"]) == 1


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
