"""Test that merging revisions is idempotent and independent of ordering and batching."""

from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from harvestry import Dataset, schemas
from harvestry.jobs import loading, revisions, revisions_sql
from harvestry.jobs.shared_sql import HAS_FIGURE_KEY
from harvestry.warehouse import revising, tables
from tests.building import make_crop_row, create_df, make_revision_row, write_dataset
from tests.comparing import assert_matches_sql, assert_rows_equal

JANUARY, FEBRUARY, MARCH = (datetime(2024, month, 1) for month in (1, 2, 3))


def test_merge_handles_overlapping_out_of_order_batches(spark, warehouse, messy_data):
    dataset = Dataset(spark, messy_data)
    crops_df = dataset.read("crop_records")
    revisions_df = dataset.read("crop_revisions")
    revising.store_initial_figures(warehouse, crops_df)
    for first_day, last_day in [(10, 31), (9, 10), (1, 9), (1, 9)]:
        batch_df = revisions_df.filter(
            F.day("released_at").between(first_day, last_day)
        )
        merged_df = revising.merge_revisions(warehouse, batch_df)
    assert_matches_sql(merged_df, revisions_sql.MERGED_FIGURES, messy_data)

    rejects_sql = f"SELECT DISTINCT * FROM crop_revisions WHERE NOT ({HAS_FIGURE_KEY})"
    rejects_df = warehouse[tables.REVISION_REJECTS].read().drop("reason")
    assert assert_matches_sql(rejects_df, rejects_sql, messy_data) > 0
    missing_key_df = crops_df.filter(f"NOT ({HAS_FIGURE_KEY})")
    assert (
        warehouse[tables.INITIAL_FIGURE_REJECTS].read().count()
        == missing_key_df.count()
    )


def test_daily_upsert_preserves_previously_merged_revisions(spark, tmp_path):
    crops = [make_crop_row(1), make_crop_row(2)]
    warehouse_dir = str(tmp_path / "warehouse")
    batches = [
        [make_revision_row(1, FEBRUARY, item_code=1, value=5.0)],
        [
            make_revision_row(2, JANUARY, item_code=1, value=9.0),
            make_revision_row(3, MARCH, item_code=2, value=None),
        ],
    ]
    for day, batch in enumerate(batches):
        data_dir = write_dataset(
            tmp_path / f"day{day}", crop_records=crops, crop_revisions=batch
        )
        merged_df = revisions.upsert_crop_revisions(spark, data_dir, warehouse_dir)
    assert_rows_equal(
        merged_df.select("item_code", "value", "revision_id"),
        [(1, 5.0, 1), (2, None, 3)],
    )


def test_appended_batches_get_sequential_load_numbers_and_ids(spark, tmp_path):
    for item_code in (2, 3):
        batch = [make_revision_row(item_code, JANUARY, item_code=item_code)]
        batch_dir = tmp_path / f"delivery{item_code}"
        data_dir = write_dataset(
            batch_dir, crop_records=[make_crop_row(1)], crop_revisions=batch
        )
        stored_df = loading.append_fact_load(
            spark, data_dir, str(tmp_path / "warehouse")
        )
    loads_df = stored_df.select("crop_production_id", "load_no", "item_code")
    assert_rows_equal(loads_df, [(0, 1, 1), (1, 2, 2), (2, 3, 3)])


def test_revise_facts_overwrites_only_affected_year_partitions(spark, warehouse):
    crops = [
        make_crop_row(1, 1999),
        make_crop_row(1, 2000, 1.0),
        make_crop_row(1, 2000, 2.0),
        make_crop_row(2, 2000),
        make_crop_row(1, 2001),
    ]
    batch = [
        make_revision_row(2, JANUARY, year=2000, value=8.0),
        make_revision_row(1, MARCH, year=2000, value=None),
        make_revision_row(3, MARCH, year=2001),
        make_revision_row(4, MARCH, year=1999, area="Elsewhere"),
        make_revision_row(5, MARCH, year=1999, flag_code=None),
    ]
    revising.store_revisable_facts(
        warehouse, create_df(spark, crops, schemas.CROP_RECORD)
    )
    table = warehouse[tables.REVISED_FACTS]
    original_files = set(Path(table.location.path).rglob("*.parquet"))
    for _ in range(2):
        revised_years = revising.revise_facts(
            warehouse, create_df(spark, batch, schemas.CROP_REVISION)
        )
        assert revised_years == [2000, 2001]
        assert_rows_equal(
            table.read().select("item_code", "year", "value"),
            [(1, 1999, 1.0), (1, 2000, None), (2, 2000, 1.0), (1, 2001, 1.0)],
        )
    assert [file.parent.name for file in original_files if file.exists()] == [
        "year=1999"
    ]


def test_as_of_query_ignores_later_releases(spark, tmp_path):
    batch = [
        make_revision_row(1, FEBRUARY, value=2.0),
        make_revision_row(2, MARCH, value=None),
    ]
    data_dir = write_dataset(
        tmp_path, crop_records=[make_crop_row(value=7.0)], crop_revisions=batch
    )
    for as_of, expected in {
        "2024-01-31": 7.0,
        "2024-02-01": 2.0,
        "2025-01-01": None,
    }.items():
        assert_rows_equal(
            revisions.figures_as_of(spark, data_dir, moment=as_of).select("value"),
            [(expected,)],
        )


def test_late_arriving_revision_does_not_change_earlier_snapshots(spark, tmp_path):
    late_batch = [make_revision_row(1, JANUARY, value=2.0, received_at=MARCH)]
    data_dir = write_dataset(
        tmp_path, crop_records=[make_crop_row(value=7.0)], crop_revisions=late_batch
    )
    for as_of, expected in {"2024-02-01": 7.0, "2024-03-01": 2.0}.items():
        assert_rows_equal(
            revisions.figures_as_of(spark, data_dir, moment=as_of).select("value"),
            [(expected,)],
        )


def test_compaction_of_monthly_appends_preserves_rows(spark, warehouse, tmp_path):
    crops = [make_crop_row(year=1999, note=None), make_crop_row(year=None)]
    batch = [
        make_revision_row(i, released_at)
        for i, released_at in enumerate((JANUARY, FEBRUARY, MARCH))
    ]
    data_dir = write_dataset(
        tmp_path / "data", crop_records=crops, crop_revisions=batch
    )
    report_df = revisions.compact_appended_table(spark, data_dir, warehouse.root.path)
    assert_rows_equal(report_df, [(None, 1, 1, 1), (1999, 1, 1, 1), (2000, 3, 3, 1)])
    expected = [tuple(row.values()) for row in crops + [make_crop_row()] * 3]
    assert_rows_equal(warehouse[tables.CROP_ARCHIVE].read(), expected)
