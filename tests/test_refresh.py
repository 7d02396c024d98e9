"""Test the full refresh from text files: output tables, quality checks, restarts and retries."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from harvestry import Refresh, RetryPolicy, TableSpec, refresh_warehouse
from harvestry.jobs.refresh import warehouse_decade_report
from harvestry.operators.checks import DataQualityError, EmptyTableError
from harvestry.plans import influences, leaders, trends
from harvestry.schemas import DOUBLE, INT, schema
from harvestry.storage.table import Table
from harvestry.warehouse import staging, tables
from harvestry.warehouse.constraints import find_constraint_violations
from tests.comparing import assert_rows_equal
from tests.source_files import CROPS, FLAGS, TEMPERATURES, write_sources

NO_DELAY_RETRY_POLICY = RetryPolicy(delay_seconds=0)
LAST_UPDATED = datetime(2020, 4, 7, 16, 44, 58)

EXPECTED_STAR_SCHEMA_ROWS = {
    tables.TEMPERATURE: [
        (0, 1961, 3.0, 0.75),
        (1, 1962, None, None),
        (2, 1963, 7.5, 0.125),
    ],
    tables.CHEM_INDEX: [
        (0, "Index", 1961, 100.25, 1962, LAST_UPDATED),
        (1, "Index", 1962, None, 1962, LAST_UPDATED),
        (2, "Index", 1963, 103.5, 1962, LAST_UPDATED),
    ],
    tables.ITEM: [(15, "Wheat"), (27, "Rice, paddy"), (56, "Maize, green")],
    tables.ELEMENT: [(5312, "Area harvested", None), (5510, "Production", None)],
    tables.FLAG: [("", "Official data"), ("*", "Unofficial figure"), ("F", "Estimate")],
    tables.CROP_PRODUCTION: [
        (0, 15, 5510, 1960, 10.0, "", None, None),
        (1, 15, 5510, 1961, 20.0, "", 0, 0),
        (2, 56, 5510, 1961, 20.0, "*", 0, 0),
        (3, 15, 5510, 1962, 30.0, "F", 1, 1),
        (4, 56, 5312, 1962, 5.0, "", 1, 1),
        (5, 56, 5510, 1962, None, "M", 1, 1),
        (6, 15, 5510, 1963, 15.0, "F", 2, 2),
    ],
}


def assert_star_schema(warehouse) -> None:
    for spec, expected in EXPECTED_STAR_SCHEMA_ROWS.items():
        assert_rows_equal(warehouse[spec].read(), expected)


@pytest.fixture
def sources(tmp_path):
    return write_sources(tmp_path)


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("refreshed")
    return refresh_warehouse(
        spark, write_sources(base_dir), str(base_dir / "warehouse")
    )


@pytest.fixture
def loads(monkeypatch):
    """Count loads per table. The first ``failures[spec]`` loads of a table raise after writing."""
    load_counts, original_load = Counter(), Table.load
    load_counts.failures = {}

    def load_and_count(table, df, **options):
        stored_df = original_load(table, df, **options)
        load_counts[table.spec] += 1
        if load_counts[table.spec] <= load_counts.failures.get(table.spec, 0):
            raise OSError("lost the connection")
        return stored_df

    monkeypatch.setattr(Table, "load", load_and_count)
    return load_counts


def test_refresh_builds_star_schema(refreshed):
    assert [refreshed[spec].read().count() for spec in tables.STAGING_TABLES] == [
        7,
        10,
        3,
        3,
    ]
    assert_star_schema(refreshed)


def test_refresh_quarantines_invalid_records(refreshed):
    assert_rows_equal(
        refreshed[tables.STAGE_CROP_PRODUCTION].rejects().drop("line_id", "file_name"),
        [(12, CROPS.splitlines()[-1].encode(), "value", "item_code")],
    )
    extract_rejects_df = refreshed[tables.EXTRACT_REJECTS].read().drop("line_id")
    assert_rows_equal(extract_rejects_df, [(4, "bad_pair", "[1960]")])
    fact_rejects_df = refreshed[tables.FACT_REJECTS].read().select("value", "reason")
    assert_rows_equal(fact_rejects_df, [(3.0, "missing year")])


def test_fact_table_supports_yearly_change_top_crop_and_correlation_queries(refreshed):
    facts_df = refreshed[tables.CROP_PRODUCTION].read().filter("element_code = 5510")
    changes_df = trends.compute_yearly_change(facts_df)
    assert_rows_equal(
        changes_df.filter("item_code = 15").select("year", "total", "change"),
        [
            (1960, 10.0, None),
            (1961, 20.0, 10.0),
            (1962, 30.0, 10.0),
            (1963, 15.0, -15.0),
        ],
    )
    production_df = changes_df.selectExpr(
        "item_code", "year", "total AS production"
    ).dropna()
    assert_rows_equal(
        leaders.get_top_crops_per_year(production_df, top=1).select(
            "year", "item_code"
        ),
        [(1960, 15), (1961, 15), (1961, 56), (1962, 15), (1963, 15)],
    )
    temperature_df = refreshed[tables.TEMPERATURE].read()
    assert_rows_equal(
        influences.compute_production_correlation(
            production_df, temperature_df, "average_temperature"
        ),
        [(15, 2, -1.0), (56, 1, None)],
    )


def test_key_constraints_are_checked_on_stored_tables(refreshed):
    violations_df = find_constraint_violations(refreshed, EXPECTED_STAR_SCHEMA_ROWS)
    assert_rows_equal(
        violations_df, [("crop_production", "foreign_key", "flag_code", "M", 1)]
    )


def test_decade_report_reads_populated_warehouse_without_reloading(
    spark, refreshed, empty_data
):
    assert_rows_equal(
        warehouse_decade_report(spark, empty_data, refreshed.root.path),
        [
            (15, "Wheat", 1960, 4, 18.75, 5.25, 101.875),
            (56, "Maize, green", 1960, 1, 20.0, 3.0, 100.25),
        ],
    )


def test_staging_table_compaction_preserves_rejects(refreshed):
    staging_table = refreshed[tables.STAGE_CROP_PRODUCTION]
    rows = staging_table.read().collect()
    rejects = staging_table.rejects().collect()
    assert_rows_equal(staging_table.compact(), rows)
    assert_rows_equal(staging_table.rejects(), rejects)


def test_stored_tables_can_be_queried_and_loaded_with_sql(refreshed):
    query = """
        SELECT sum(value) AS total, year FROM IDENTIFIER(:fact) JOIN item USING (item_code)
        WHERE item_name = :name AND year > 1961 GROUP BY 2"""
    parameters = {"fact": "crop_production", "name": "Wheat"}
    totals_spec = TableSpec("totals", schema(year=INT, total=DOUBLE))
    expected = [(1962, 30.0), (1963, 15.0)]
    refreshed.insert_select(totals_spec, query, parameters)
    assert_rows_equal(
        refreshed.insert_select(totals_spec, query, parameters), expected * 2
    )
    assert_rows_equal(
        refreshed.insert_select(totals_spec, query, parameters, truncate=True), expected
    )


def test_insert_by_position_fills_columns_in_order_after_id(warehouse):
    stored_df = warehouse.insert_select(
        tables.TEMPERATURE, "SELECT 1999 + 1, 9 / 2", by_position=True
    )
    assert_rows_equal(stored_df, [(0, 2000, 4.5, None)])
    with pytest.raises(Exception, match="number of columns"):
        warehouse.insert_select(
            tables.TEMPERATURE, "SELECT 1, 2, 3, 4", by_position=True
        )


def test_insert_select_truncates_only_after_query_succeeds(warehouse):
    warehouse.insert_select(tables.ITEM, "SELECT 15 AS item_code, 'wheat' AS item_name")
    failing_query = "SELECT item_code / 0 AS item_code FROM item"
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.insert_select(tables.ITEM, failing_query, truncate=True)
    uppercase_query = "SELECT item_code, upper(item_name) AS item_name FROM item"
    assert_rows_equal(
        warehouse.insert_select(tables.ITEM, uppercase_query, truncate=True),
        [(15, "WHEAT")],
    )


def test_empty_source_fails_run_and_is_reloaded_on_restart(warehouse, sources, loads):
    Refresh(warehouse, sources).run()
    Path(sources.flags).write_text(FLAGS.splitlines()[0])
    loads.clear()
    failed_run = Refresh(warehouse, sources)
    with pytest.raises(EmptyTableError, match="stage_flag"):
        failed_run.run()
    assert [loads[spec] for spec in tables.REFRESHED_TABLES] == [1] * 4 + [0] * 6
    status_counts = Counter(row.status for row in failed_run.report().collect())
    assert status_counts == {"loaded": 3, "empty": 1, "skipped": 6}
    assert_star_schema(warehouse)

    Path(sources.flags).write_text(FLAGS)
    Refresh(warehouse, sources, failed_run.run_id).run()
    assert [spec for spec in tables.REFRESHED_TABLES if loads[spec] != 1] == [
        tables.STAGE_FLAG
    ]
    assert_star_schema(warehouse)


def test_step_is_retried_three_times_and_restart_skips_completed_steps(
    warehouse, sources, loads
):
    loads.failures = {tables.STAGE_FLAG: 3, tables.ITEM: 4}
    with pytest.raises(OSError):
        Refresh(warehouse, sources, "yearly", NO_DELAY_RETRY_POLICY).run()
    assert (loads[tables.ITEM], loads[tables.CROP_PRODUCTION]) == (4, 0)

    Refresh(warehouse, sources, "yearly", NO_DELAY_RETRY_POLICY).run()
    reloaded_tables = {
        spec: loads[spec] for spec in tables.REFRESHED_TABLES if loads[spec] != 1
    }
    assert reloaded_tables == {tables.STAGE_FLAG: 4, tables.ITEM: 5}
    assert warehouse[tables.STAGE_FLAG].read().count() == 3
    assert_star_schema(warehouse)


def test_empty_dimension_blocks_fact_load_until_source_is_fixed(
    warehouse, sources, loads
):
    Path(sources.temperatures).write_text("header\n1961-01-01,1,1,Canada\n")
    with pytest.raises(EmptyTableError, match="no rows in temperature$"):
        Refresh(warehouse, sources, "yearly").run()
    assert not warehouse[tables.CROP_PRODUCTION].exists()

    Path(sources.temperatures).write_text(TEMPERATURES)
    Refresh(warehouse, sources, "yearly").run()
    reloaded_tables = [spec for spec in tables.REFRESHED_TABLES if loads[spec] != 1]
    assert reloaded_tables == [tables.STAGE_TEMPERATURE, tables.TEMPERATURE]
    assert_star_schema(warehouse)


def test_unstarted_run_reports_all_tables_as_skipped(warehouse, sources):
    refresh = Refresh(warehouse, sources)
    with pytest.raises(ValueError, match="layers"):
        refresh.run(stop_after="lunch")
    assert_rows_equal(
        refresh.report(),
        [(spec.name, "skipped", None) for spec in tables.REFRESHED_TABLES],
    )


def test_strict_loads_fail_before_writing(warehouse, sources):
    with pytest.raises(DataQualityError, match="'line_no': 12.*item_code"):
        staging.stage_delimited(
            warehouse, tables.STAGE_CROP_PRODUCTION, sources.crops, strict=True
        )
    with pytest.raises(DataQualityError, match="bad_pair"):
        staging.extract_index(warehouse, sources.series, strict=True)
    assert not warehouse.root.exists()
    for expected_count in (3, 6):
        staged_df = staging.stage_delimited(
            warehouse, tables.STAGE_FLAG, sources.flags, strict=True
        )
        assert staged_df.count() == expected_count


def test_malformed_line_rejects_only_its_own_file(warehouse, tmp_path):
    flags_dir = tmp_path / "flags"
    flags_dir.mkdir()
    (flags_dir / "good.csv").write_text("header\nA,kept\nA,kept\n")
    (flags_dir / "bad.csv").write_text("header\nB,lost\nB\n")
    report_df = staging.stage_clean_files(warehouse, tables.STAGE_FLAG, str(flags_dir))
    assert_rows_equal(
        report_df.drop("file_name"), [(2, 0, None, 0, 2), (2, 1, 3, 0, 0)]
    )
    assert_rows_equal(warehouse[tables.STAGE_FLAG].read(), [("A", "kept")] * 2)
