"""Tests for applying incremental updates to a warehouse after a full refresh."""

from datetime import datetime

import pytest

from harvestry import Refresh, apply_delivery, schemas
from harvestry.operators.checks import EmptyTableError
from harvestry.storage.table import Table
from harvestry.warehouse import tables
from harvestry.warehouse.daily import read_current_facts
from tests.building import create_df, make_revision_row
from tests.comparing import assert_rows_equal
from tests.source_files import write_sources
from tests.test_refresh import EXPECTED_STAR_SCHEMA_ROWS

JANUARY = datetime(2024, 1, 1)
MARCH = datetime(2024, 3, 1)
WHEAT = {"item_code": 15, "item": "Wheat", "element_code": 5510, "year": 1961}
NEWER_REVISIONS = [
    make_revision_row(1, MARCH, **WHEAT, value=None),
    make_revision_row(2, MARCH, item_code=7, year=1963, value=3.0),
    make_revision_row(3, MARCH, item_code=8, area="Canada"),
    make_revision_row(4, MARCH, **WHEAT, flag_code=None),
]
OLDER_REVISIONS = [make_revision_row(5, JANUARY, **WHEAT, value=99.0)]


def test_interrupted_replayed_and_late_batches_converge(
    spark, warehouse, tmp_path, monkeypatch
):
    def apply_batch(rows):
        apply_delivery(warehouse, create_df(spark, rows, schemas.CROP_REVISION))

    def upsert_then_fail(table, *args):
        original_upsert(table, *args)
        raise OSError("lost the machine")

    with pytest.raises(EmptyTableError):
        apply_batch(NEWER_REVISIONS)
    sources = write_sources(tmp_path)
    original_upsert = Table.upsert
    Refresh(warehouse, sources).run()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "upsert", upsert_then_fail)
        apply_batch(NEWER_REVISIONS)
    for batch in (NEWER_REVISIONS, OLDER_REVISIONS + NEWER_REVISIONS):
        apply_batch(batch)

    unrevised = [
        row for row in EXPECTED_STAR_SCHEMA_ROWS[tables.CROP_PRODUCTION] if row[0] != 1
    ]
    revised = [(9, 15, 5510, 1961, None, "", 0, 0), (10, 7, 3, 1963, 3.0, "", 2, 2)]
    assert_rows_equal(warehouse[tables.CROP_PRODUCTION].read(), unrevised + revised)
    assert_rows_equal(
        read_current_facts(warehouse)
        .filter("is_revised")
        .select("item_name", "chem_value"),
        [("Wheat", 100.25), ("crop 7", 103.5)],
    )
    new_items = [(7, "crop 7"), (8, "crop 8")]
    assert_rows_equal(
        warehouse[tables.ITEM].read(),
        EXPECTED_STAR_SCHEMA_ROWS[tables.ITEM] + new_items,
    )
    rejected_df = (
        warehouse[tables.DELIVERY_REJECTS].read().select("revision_id", "reason")
    )
    assert_rows_equal(rejected_df, [(4, "missing flag_code")])

    Refresh(warehouse, sources).run()
    apply_batch(OLDER_REVISIONS)
    assert_rows_equal(
        read_current_facts(warehouse).filter("is_revised").select("value"), [(99.0,)]
    )
