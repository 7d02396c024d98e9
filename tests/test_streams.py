"""Tests that streaming jobs produce correct output regardless of batching or interruptions."""

import os
import random
from pathlib import Path

import pytest

from harvestry import Dataset, Warehouse
from harvestry.jobs import staging_sql, streams, streams_sql
from harvestry.streaming.loads import stage_crop_lines
from harvestry.warehouse import tables
from tests.building import (
    make_crop_row,
    write_input_file,
    make_line_rows,
    write_dataset,
)
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.messy_data import generate_messy_tables

STREAMS = {
    streams.stream_stage_crop_files: ("crop_lines", staging_sql.STAGED_CROP_LINES),
    streams.stream_annual_temperature: (
        "temperature_readings",
        streams_sql.YEARLY_TEMPERATURES,
    ),
    streams.stream_fact_load: ("crop_records", streams_sql.LIVE_FACTS),
    streams.stream_latest_revisions: ("crop_revisions", streams_sql.LATEST_REVISIONS),
    streams.stream_daily_delivery_check: (
        "crop_revisions",
        streams_sql.DAILY_DELIVERIES,
    ),
    streams.stream_top_crops: ("crop_revisions", streams_sql.REVISED_TOP_CROPS),
}

CROP_LINE = "1,Area,1,Rye,3,Production,2000,2000,t,1,,"


def delete_last_checkpoint_commit(warehouse_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the sink write."""
    last_commit = max(
        warehouse_dir.glob("_checkpoints/*/commits/[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_matches_sql_after_each_batch_despite_replays(spark, tmp_path, job):
    source_table, sql = STREAMS[job]
    static_tables = generate_messy_tables(seed=11)
    rows = static_tables.pop(source_table)
    random.Random(11).shuffle(rows)
    data_dir = write_dataset(tmp_path / "data", **static_tables)
    warehouse_dir = tmp_path / "warehouse"
    for batch_index in range(3):
        write_input_file(data_dir, source_table, rows[batch_index::3])
        assert_matches_sql(job(spark, data_dir, str(warehouse_dir)), sql, data_dir)
        delete_last_checkpoint_commit(warehouse_dir)


def test_running_stream_ingests_files_with_old_mtime_and_keeps_rejects(spark, tmp_path):
    # The third line is intentionally truncated.
    lines = make_line_rows(
        {"a.csv": ["head", CROP_LINE, CROP_LINE[:9]], "b.csv": ["head", CROP_LINE]}
    )
    data_dir = tmp_path / "data"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    write_input_file(data_dir, "crop_lines", lines[:3])
    write_input_file(tmp_path / "archive", "crop_lines", lines[3:])
    [old_file] = (tmp_path / "archive" / "crop_lines.parquet").iterdir()
    os.utime(old_file, (1e9, 1e9))

    stream_df = Dataset(spark, data_dir).stream("crop_lines")
    query = stage_crop_lines(warehouse, stream_df, "50 milliseconds")
    try:
        query.processAllAvailable()
        old_file.rename(data_dir / "crop_lines.parquet" / old_file.name)
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    table = warehouse[tables.LIVE_STAGE_CROP_PRODUCTION]
    assert_rows_equal(table.read().select("file_name"), [("a.csv",), ("b.csv",)])
    assert_rows_equal(
        table.rejects(), [(3, "a.csv", 3, CROP_LINE[:9].encode(), "layout", None)]
    )


def test_fact_stream_deduplicates_rejects_and_preserves_spark_conf(
    spark, warehouse, tmp_path
):
    index_points = [{"year": 2000, "value": 1.0}, {"year": 2000, "value": 2.0}]
    crops = [
        make_crop_row(),
        make_crop_row(flag_code=None),
        make_crop_row(flag_code=None),
    ]
    data_dir = write_dataset(
        tmp_path / "data", crop_records=crops, chem_index_points=index_points
    )
    original_conf = spark.conf.getAll
    assert streams.stream_fact_load(spark, data_dir, warehouse.root.path).count() == 2
    assert_rows_equal(
        warehouse[tables.LIVE_FACTS].rejects().select("reason"),
        [("missing flag_code",)],
    )
    assert spark.conf.getAll == original_conf
