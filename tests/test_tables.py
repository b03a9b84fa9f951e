from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from headrace.session import materialize, scratch_space, get_shared_folder
from headrace.sources import tables
from headrace.sources.tables import (
    LoadTable,
    ReplacedTable,
    register_external_table,
    insert,
    open_table,
    save_table,
    table_name,
)
from headrace.streaming.upserts import UpsertTable
from tests.support import assert_same_rows, create_df, collect_rows

LOAD_SCHEMA = "id bigint, load_id bigint"


def partitions(path):
    return sorted(folder.name for folder in Path(path).glob("[a-z]*=*"))


def test_failed_write_leaves_table_unchanged(spark, store):
    failing_df = spark.range(8).withColumn(
        "id", F.when(F.col("id") == 5, F.raise_error("lost")).otherwise(F.col("id"))
    )
    load_table = LoadTable(spark, f"{store}/loads", LOAD_SCHEMA)
    load_table.append(save_table(spark.range(2), f"{store}/whole"), 1)
    for write in (
        lambda: save_table(failing_df, f"{store}/whole"),
        lambda: load_table.append(failing_df, 2),
    ):
        with pytest.raises(Exception, match="lost"):
            write()
    assert_same_rows(open_table(spark, f"{store}/whole"), [(0,), (1,)])
    assert_same_rows(spark.read.parquet(load_table.path), [(0, 1), (1, 1)])


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, tmp_path):
    path = str(tmp_path / "o'clock table")
    original_df = save_table(spark.range(2), path)
    updated_df = save_table(original_df.selectExpr("string(id + 10) AS label"), path)
    assert_same_rows(original_df, [(0,), (1,)])
    for df in (updated_df, spark.table(table_name(path)), open_table(spark, path)):
        assert (df.columns, sorted(collect_rows(df))) == (["label"], [("10",), ("11",)])


def test_append_is_idempotent_across_reopen_and_truncate(spark, store):
    for load_id in (0, 0, 1, 0):
        LoadTable(spark, store, LOAD_SCHEMA).append(spark.range(1), load_id)
    table = LoadTable(spark, store, LOAD_SCHEMA)
    table.append(spark.range(0), 2)
    assert partitions(store) == ["load_id=0", "load_id=1"] and table.read().count() == 2
    table.truncate()
    table.append(spark.range(1), 1)
    table.append(spark.range(7, 8), 2)
    assert collect_rows(table.read()) == [(7, 2)]


def test_insert_binds_by_position_and_fills_defaults(spark, store):
    table = register_external_table(
        spark, store, "a bigint, b bigint, note string DEFAULT 'new', rest int"
    )
    insert(spark.range(1, 2).selectExpr("id * 2", "id"), table, ["b", "a"])
    assert collect_rows(spark.read.parquet(store)) == [(1, 2, "new", None)]


def test_truncate_deletes_only_partitions_written_in_current_run(spark, store):
    LoadTable(spark, store, LOAD_SCHEMA).append(spark.range(1), 1)
    table = LoadTable(spark, store, LOAD_SCHEMA)
    table.append(spark.range(1), 2)
    assert table.truncate() == [f"{store}/load_id=1"]
    assert table.read().isEmpty() and partitions(store) == ["load_id=1"]


def test_writer_deletes_its_own_superseded_versions(spark, store, monkeypatch):
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    for _ in range(2):
        save_table(spark.range(1), store)
    table = ReplacedTable(spark, store, "id bigint")
    for row_count in range(2, 5):
        table.replace(spark.range(row_count))
    assert open_table(spark, store).count() == 4 and partitions(store) == [
        "version=0",
        "version=1",
        "version=4",
    ]


def test_second_writer_cannot_overwrite_existing_version(spark, store):
    save_table(spark.range(1), store)
    with pytest.raises(FileExistsError):
        ReplacedTable(spark, store, "id bigint").replace(spark.range(2), version=0)
    assert open_table(spark, store).count() == 1


def test_opening_a_missing_table_fails(spark, store):
    with pytest.raises(FileNotFoundError):
        open_table(spark, store)


def test_upserts_replace_rows_by_key_before_and_after_compaction(spark, store):
    batches = [[(1, "a"), (1, "b"), (2, "c"), (None, "d")], [(1, "e"), (3, "f")], []]
    batches += [[(None, "g"), (3, "h")], [(4, "i")]]
    expected = []
    for batch_id, rows in enumerate(batches):
        table = UpsertTable(
            spark, store, "k bigint, v string", ["k"], fold_batches=3, fold_share=99
        )
        table.put(create_df(spark, rows, "k int, v string"), batch_id)
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(spark.table(table_name(store)), expected)
    table.put(create_df(spark, batches[1], "k int, v string"), 1)
    assert_same_rows(spark.read.parquet(f"{store}/base/version=4"), expected)
    assert_same_rows(
        table.matching(table.read(), create_df(spark, [(None,), (3,)], "k int")),
        batches[3],
    )


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_space_deletes_only_files_materialized_in_its_scope(spark):
    before_df = materialize(spark.range(3), "numbers")
    with scratch_space():
        scratch_files = materialize(before_df, "numbers").inputFiles()
    after_df = materialize(before_df, "numbers")
    assert scratch_files and not any(
        Path(file.removeprefix("file://")).exists() for file in scratch_files
    )
    assert all(
        Path(file.removeprefix("file://")).exists()
        for file in before_df.inputFiles() + after_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
