"""Tests for user-defined tables and layouts. All malformed lines are synthetic."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from harvestry import (
    Delimited,
    Layout,
    QueryTable,
    Refresh,
    StagedTable,
    TableSpec,
    Warehouse,
)
from harvestry.operators.checks import DataQualityError, EmptyTableError
from harvestry.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, schema
from harvestry.warehouse import tables
from harvestry.warehouse.catalog import UnknownTableError
from tests.comparing import assert_rows_equal
from tests.source_files import write_sources

LOSSES = TableSpec(
    "losses", schema(id=BIGINT, year=INT, reason=STRING, at=TIMESTAMP), "id"
)
WARM_LOSSES = QueryTable(
    TableSpec("warm_losses", schema(reason=STRING, average_temperature=DOUBLE)),
    "SELECT average_temperature, reason FROM losses JOIN temperature USING (year) WHERE year > :y",
    {"y": 1960},
)


def test_refresh_supports_user_defined_tables_and_layouts(spark, warehouse, tmp_path):
    sources = write_sources(tmp_path)
    losses_path = tmp_path / "losses.txt"
    Path(sources.temperatures).write_text("31/01/1961|4.5||United States\n")
    temperature_source = Delimited(sources.temperatures, Layout("|", 0, "DD/MM/YYYY"))
    staged_table = StagedTable(LOSSES, str(losses_path), Layout(";", header_lines=0))
    sources = replace(sources, temperatures=temperature_source)
    refresh = Refresh(warehouse, sources, user_tables=[WARM_LOSSES, staged_table])

    losses_path.write_text("1950;flood;\n")
    with pytest.raises(EmptyTableError, match="warm_losses"):
        refresh.run()
    losses_path.write_text(
        "1961;hail;1961-07-01T12:00:00.25+02:00\n1962;frost;1962-03-04\n1963;;noon"
    )
    refresh.run()
    assert [row.status for row in refresh.report().collect()] == ["loaded"] * 12

    with pytest.raises(DataQualityError, match="'column_name': 'at'"):
        staged_table.load(warehouse, strict=True)
    reopened = Warehouse(spark, warehouse.root.path)
    assert_rows_equal(reopened.sql("SELECT * FROM warm_losses"), [("hail", 4.5)])
    assert_rows_equal(
        reopened.sql("SELECT line_no, column_name FROM losses_rejects"), [(3, "at")]
    )
    hail_ts = datetime(1961, 7, 1, 10, 0, 0, 250_000)
    frost_ts = datetime(1962, 3, 4)
    expected = [(0, 1961, "hail", hail_ts), (1, 1962, "frost", frost_ts)]
    assert_rows_equal(reopened[reopened.spec("losses")].read(), expected)


def test_sql_is_scoped_to_warehouse_and_preserves_session_temp_views(spark, tmp_path):
    populated, empty = (
        Warehouse(spark, str(tmp_path / name)) for name in ("filled", "empty")
    )
    populated.insert_select(tables.FLAG, "SELECT 'A' AS flag_code")
    populated.insert_select(LOSSES, "SELECT flag_code AS reason FROM flag")
    for name in ("flag", "losses"):
        assert populated.sql(f"SELECT * FROM {name}").count() == 1
        with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
            empty.sql(f"SELECT * FROM {name}")

    spark.range(7).createTempView("flag")
    assert populated.sql("SELECT * FROM flag").count() == 1
    assert spark.table("flag").count() == 7 and spark.catalog.dropTempView("flag")


def test_declared_spec_round_trips_and_table_names_are_validated(warehouse):
    for builtin_spec in (tables.CROP_PRODUCTION, tables.STAGE_FLAG):
        warehouse.declare(user_spec := replace(builtin_spec, name="own"))
        assert warehouse.spec("own").as_json() == user_spec.as_json()
    with pytest.raises(UnknownTableError):
        warehouse.spec("other")
    with pytest.raises(ValueError, match="built-in"):
        warehouse.declare(replace(LOSSES, name="Item"))
    with pytest.raises(ValueError, match="folder"):
        replace(LOSSES, name="../losses")
