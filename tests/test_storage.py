"""Tests for declared tables: loads, IDs, file layout, merges and recovery from interrupted merges."""

import itertools
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from harvestry import TableSpec
from harvestry.operators.checks import DataQualityError
from harvestry.schemas import BIGINT, DOUBLE, INT, STRING, schema
from harvestry.storage import scratch
from harvestry.storage.location import Location
from harvestry.storage.table import Table
from tests.building import create_df
from tests.comparing import assert_rows_equal

PLAIN_SPEC = TableSpec("plain", schema(year=INT, value=DOUBLE, unit=STRING))
IDENTITY_SPEC = TableSpec(
    "numbered",
    schema(id=BIGINT, year=INT),
    identity="id",
    required=("year",),
    order_by=("year",),
)
PARTITIONED_SPEC = TableSpec(
    "by_year", schema(year=INT, key=STRING, issue=INT), partition_by="year"
)
SORTED_SPEC = replace(PARTITIONED_SPEC, partition_by=None, order_by=("year", "key"))
KEY_COLUMNS = ["year", "key"]


def create_years_df(spark, *values):
    return create_df(spark, [(value,) for value in values], "year int")


def list_data_files(table: Table) -> list[Path]:
    return sorted(Path(table.location.path).rglob("*.parquet"))


def test_load_matches_columns_by_name_casts_types_and_fills_missing(spark, warehouse):
    stored_df = warehouse[PLAIN_SPEC].load(
        create_df(spark, [(5, 2000)], "value int, year long")
    )
    assert stored_df.schema == PLAIN_SPEC.schema
    assert_rows_equal(stored_df, [(2000, 5.0, None)])


def test_load_rejects_undeclared_column(spark, warehouse):
    with pytest.raises(ValueError, match="yaer"):
        warehouse[PLAIN_SPEC].load(create_df(spark, [(2000,)], "yaer int"))


@pytest.mark.parametrize(
    "spec", [PLAIN_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_load_appends_and_replace_overwrites(spark, configure, warehouse, spec):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = warehouse[spec]
    assert not table.exists()
    table.load(create_years_df(spark, 1, 2))
    assert table.load(create_years_df(spark, 1, 2)).count() == 4
    assert_rows_equal(table.replace(create_years_df(spark, 3)).select("year"), [(3,)])
    assert table.replace(create_years_df(spark)).collect() == []


def test_identity_continues_on_append_and_resets_on_replace(spark, warehouse):
    table = warehouse[IDENTITY_SPEC]
    assert table.load(create_years_df(spark)).collect() == []
    table.load(create_years_df(spark, 2001, 2000))
    assert_rows_equal(
        table.load(create_years_df(spark, 1999, 1999)),
        [(0, 2000), (1, 2001), (2, 1999), (3, 1999)],
    )
    assert_rows_equal(table.replace(create_years_df(spark, 5)), [(0, 5)])


def test_null_in_required_column_fails_before_table_is_modified(spark, warehouse):
    table = warehouse[IDENTITY_SPEC]
    table.load(create_years_df(spark, 2000))
    with pytest.raises(Exception, match="required column year holds a null"):
        table.replace(create_years_df(spark, 2001, None))
    assert_rows_equal(table.read(), [(0, 2000)])


@pytest.mark.parametrize("identity", ["id", None])
def test_write_sorts_rows_and_splits_skewed_year(spark, scattered, warehouse, identity):
    columns = schema(id=BIGINT, year=INT, item=INT)
    table = warehouse[
        TableSpec("ordered", columns, identity=identity, order_by=("year", "item"))
    ]
    rows = [(2000 if item % 2 else 2040 - item % 80, item) for item in range(800)]
    table.replace(create_df(spark, rows, "year int, item int"))
    years_per_file = [
        pq.read_table(file)["year"].to_pylist() for file in list_data_files(table)
    ]
    assert [year for years in years_per_file for year in years] == sorted(
        year for year, _ in rows
    )
    assert max(map(len, years_per_file)) < 200


def test_sparse_table_is_written_to_single_file(spark, warehouse):
    table = warehouse[replace(PLAIN_SPEC, sparse=True)]
    assert table.replace(spark.range(40, numPartitions=40).toDF("year")).count() == 40
    assert len(list_data_files(table)) == 1


def test_upsert_updates_or_inserts_keys_and_skips_unaffected_partitions(
    spark, warehouse
):
    table = warehouse[PARTITIONED_SPEC]
    rows = [(1, "a", 1), (2, "a", 1), (2, "a", 9), (2, "b", 1)]
    table.replace(create_df(spark, rows, PARTITIONED_SPEC.schema))
    unaffected_file = list_data_files(table)[0]
    affected_partitions = table.upsert(
        create_df(spark, [(2, "a", 2), (3, "a", 2)], PARTITIONED_SPEC.schema),
        KEY_COLUMNS,
    )
    assert affected_partitions == [2, 3]
    assert_rows_equal(
        table.read(), [(1, "a", 1), (2, "a", 2), (2, "b", 1), (3, "a", 2)]
    )
    assert list_data_files(table)[0] == unaffected_file
    assert not list(Path(warehouse.root.path, "_journal").rglob("*.parquet"))


def test_upsert_with_version_column_keeps_latest_row(spark, warehouse):
    table = warehouse[PARTITIONED_SPEC]
    for rows in ([(1, "a", 5), (1, "b", None)], [], [(1, "a", 4), (1, "b", 4)]):
        table.upsert(
            create_df(spark, rows, PARTITIONED_SPEC.schema), KEY_COLUMNS, ["issue"]
        )
    assert_rows_equal(table.read(), [(1, "a", 5), (1, "b", 4)])


def test_upsert_requires_partition_column_in_key(spark, warehouse):
    with pytest.raises(ValueError, match="partition column"):
        warehouse[PARTITIONED_SPEC].upsert(create_years_df(spark, 1), ["key"])
    with pytest.raises(TypeError, match="no integer"):
        replace(PARTITIONED_SPEC, partition_by="key")


@pytest.mark.parametrize(
    "spec", [PLAIN_SPEC, PARTITIONED_SPEC], ids=lambda spec: spec.name
)
def test_failed_replace_preserves_existing_rows(spark, warehouse, spec):
    warehouse[spec].replace(create_years_df(spark, 2000))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse[spec].replace(spark.range(9).selectExpr("1 / (id - 8) AS year"))
    assert_rows_equal(warehouse[spec].read().select("year"), [(2000,)])


@pytest.mark.parametrize(
    ("change", "fatal_move"),
    [
        ("rewrite", 1),
        ("compact", 1),
        ("file upsert", 1),
        *(("upsert", i) for i in range(4)),
    ],
)
def test_next_run_completes_commit_interrupted_during_file_move(
    spark, warehouse, monkeypatch, change, fatal_move
):
    spec = PARTITIONED_SPEC if change == "upsert" else SORTED_SPEC
    before = [(1, "a", 1), (1, "b", 1), (2, "a", 1)]
    after = [(1, "a", 5), (1, "b", 1), (2, "a", 5)]
    warehouse[spec].replace(
        create_df(spark, after if change == "compact" else before, spec.schema)
    )
    table = warehouse[spec]
    move_counter = itertools.count()
    original_move_to = Location.move_to

    def move_or_fail(source, target):
        if next(move_counter) == fatal_move:
            raise OSError("lost the machine")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the machine"
    ):
        patch.setattr(Location, "move_to", move_or_fail)
        if change == "rewrite":
            table.rewrite(
                lambda df: df.withColumn("issue", F.expr("if(key = 'a', 5, 1)"))
            )
        elif change == "compact":
            table.compact()
        else:
            table.upsert(create_df(spark, after[::2], spec.schema), KEY_COLUMNS)
    assert_rows_equal(
        warehouse[spec].load(create_years_df(spark, 3)), [*after, (3, None, None)]
    )


@pytest.mark.parametrize(
    "spec", [PARTITIONED_SPEC, SORTED_SPEC], ids=["partitioned", "sorted"]
)
def test_upsert_is_idempotent_and_rewrites_only_changed_files(
    spark, warehouse, monkeypatch, spec
):
    table = warehouse[spec]
    original_write = Table._write
    written_rows = []
    for year in (1, 2, 3):
        table.load(create_df(spark, [(year, "a", 5), (year, "b", 5)], spec.schema))
    original_files = list_data_files(table)

    def write_spy(self, df, destination):
        written_rows.extend(df.collect())
        original_write(self, df, destination)

    monkeypatch.setattr(Table, "_write", write_spy)
    updates_df = create_df(spark, [(1, "a", 4), (2, "a", 6)], spec.schema)
    assert [table.upsert(updates_df, KEY_COLUMNS, ["issue"]) for _ in range(2)] == [
        [1, 2]
    ] * 2
    assert_rows_equal(written_rows, [(2, "a", 6), (2, "b", 5)])
    assert (
        sum(file.exists() for file in original_files) == 2 and table.read().count() == 6
    )


def test_writer_deletes_only_its_own_files(spark, warehouse):
    warehouse[PLAIN_SPEC].replace(create_years_df(spark, 1))
    second_writer = warehouse[PLAIN_SPEC]
    for year in (2, 3, 4):
        second_writer.replace(create_years_df(spark, year))
    files = Path(warehouse.root.path).rglob("*.parquet")
    assert sorted(
        year for file in files for year in pq.read_table(file)[0].to_pylist()
    ) == [1, 4]


def test_compaction_preserves_rows_and_ids_and_restores_sort_order(spark, warehouse):
    table = warehouse[IDENTITY_SPEC]
    for _ in range(4):
        table.load(create_years_df(spark, *range(2000, 2040), *[2020] * 200))
    rows = table.read().collect()
    assert_rows_equal(table.compact(table.location.size() // 3 + 1), rows)
    years_per_file = [
        pq.read_table(file)["year"].to_pylist() for file in list_data_files(table)
    ]
    assert len(years_per_file) == 3 and sum(years_per_file, []) == sorted(
        row.year for row in rows
    )
    assert_rows_equal(table.compact(), rows)
    assert len(list_data_files(table)) == 1


def test_compaction_splits_highly_compressed_data_across_tasks(
    spark, warehouse, monkeypatch
):
    table = warehouse[PLAIN_SPEC]
    original_write = Table._write
    bytes_per_task = []
    source_df = spark.range(6000, numPartitions=2)
    table.load(source_df.selectExpr("id % 60 AS year", "repeat('t', 100000) AS unit"))

    def write_spy(self, df, destination):
        partition_sizes_df = df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.octet_length("unit"))
        )
        bytes_per_task.extend(size for _, size in partition_sizes_df.collect())
        original_write(self, df, destination)

    monkeypatch.setattr(Table, "_write", write_spy)
    table.compact()
    assert sum(bytes_per_task) == 600_000_000 and max(bytes_per_task) < 256 << 20
    (file,) = list_data_files(table)
    assert pq.read_table(file, columns=["year"])[0].to_pylist() == sorted(
        [*range(60)] * 100
    )


@pytest.mark.parametrize("partition_by", [None, "issue"])
def test_compaction_merges_sorted_runs_into_target_size_files(
    spark, warehouse, monkeypatch, partition_by
):
    spec = replace(
        SORTED_SPEC,
        schema=schema(SORTED_SPEC.schema, id=BIGINT),
        partition_by=partition_by,
    )
    table = warehouse[replace(spec, identity="id")]
    keys = (None, "", "a", "a")
    rows = [
        (year or None, key, year % 2 or None) for year in range(200) for key in keys
    ]
    for _ in range(2):
        table.load(create_df(spark, rows, SORTED_SPEC.schema))
    original_rows = table.read().collect()
    original_conf = spark.conf.getAll
    monkeypatch.setattr("harvestry.storage.table.RUN_BYTES", 10_000)
    assert_rows_equal(table.compact(table.location.size() // 3 + 1), original_rows)
    assert len(list_data_files(table)) == (4 if partition_by else 3)
    for _, files in itertools.groupby(
        list_data_files(table), key=lambda file: file.parent
    ):
        years_per_file = [
            pq.ParquetFile(file).read()["year"].to_pylist() for file in files
        ]
        stored_years = [year or 0 for years in years_per_file for year in years]
        assert stored_years == sorted(stored_years)
    assert not list(Path(warehouse.root.path, "_journal").rglob("*.parquet"))
    assert spark.conf.getAll == original_conf


def test_compaction_can_be_retried_after_failure_while_merging_runs(
    spark, warehouse, monkeypatch
):
    table = warehouse[PLAIN_SPEC]
    rows = table.load(create_years_df(spark, *range(100))).collect()
    monkeypatch.setattr("harvestry.storage.table.RUN_BYTES", 2000)

    def fail_move(source, target):
        raise OSError("lost the machine")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the machine"
    ):
        patch.setattr(Location, "move_to", fail_move)
        table.compact()
    assert_rows_equal(table.read(), rows)
    assert_rows_equal(warehouse[PLAIN_SPEC].compact(), rows)
    assert len(list_data_files(table)) == 1


def test_file_with_many_small_rows_has_multiple_row_groups(spark, warehouse):
    table = warehouse[PLAIN_SPEC]
    table.load(spark.range(1_200_000, numPartitions=1).toDF("year"))
    assert [pq.ParquetFile(file).num_row_groups for file in list_data_files(table)] == [
        3
    ]


def test_compaction_aborts_on_row_loss(spark, warehouse, monkeypatch):
    table = warehouse[PLAIN_SPEC]
    original_write = Table._write
    table.load(create_years_df(spark, 1, 1, None))
    monkeypatch.setattr(
        Table,
        "_write",
        lambda self, df, destination: original_write(self, df.distinct(), destination),
    )
    with pytest.raises(DataQualityError, match="changed during compaction"):
        table.compact()
    assert table.load(create_years_df(spark)).count() == 3


def test_run_log_reruns_failed_step_and_skips_completed_step(warehouse):
    calls = []
    with pytest.raises(ZeroDivisionError):
        warehouse.run_log("run").run_once("step", lambda: 1 / 0)
    for run_id in ("run", "run", "another run"):
        warehouse.run_log(run_id).run_once("step", lambda: calls.append("step"))
    assert calls == ["step", "step"]


def test_scratch_paths_are_unique_and_under_configured_directory(spark):
    scratch_dir = spark.conf.get(
        "spark.checkpoint.dir", None
    ) or scratch.get_shared_folder(spark)
    first, second = (scratch.new_scratch_path(spark, "rows") for _ in range(2))
    assert scratch_dir in first and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_directory(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
