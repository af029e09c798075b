"""Tests for the table store, input file readers and shared scratch storage."""

from types import SimpleNamespace

import pyarrow.parquet
import pytest
from py4j.protocol import Py4JJavaError

from tallyhouse.session import session_setting
from tallyhouse.sources.files import list_files, read_lines, read_unpacked_lines
from tallyhouse.sources.filesystem import FileSystem
from tallyhouse.sources.scratch import (
    CHECKPOINT_DIR_CONFIG_KEY,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tallyhouse.sources.store import TableStore
from tests.support import assert_same_rows, collect_sorted_rows, write_text_file


def test_commit_is_atomic(spark, store):
    with store.commit() as commit:
        commit.append("data", spark.range(3))
        assert not store.has("data")
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.clear("data")
        commit.append("log", spark.range(1, 3))
        raise InterruptedError
    reopened_store = TableStore(spark, store.root)
    assert collect_sorted_rows(reopened_store.read("data")) == [(0,), (1,), (2,)]
    assert not reopened_store.has("log")


def test_concurrent_commit_fails_on_write_conflict(spark, store):
    with pytest.raises(Py4JJavaError, match="exists"), store.commit() as outer_commit:
        outer_commit.append("data", spark.range(5))
        with TableStore(spark, store.root).commit() as inner_commit:
            inner_commit.append("data", spark.range(1))
    assert store.read("data").count() == 1


def test_table_can_be_overwritten_by_query_on_itself(spark, store):
    with store.commit() as commit:
        original_df = commit.append("data", spark.range(2))
    with store.commit() as commit:
        commit.replace("data", store.read("data").selectExpr("id + 10 AS id"))
    assert collect_sorted_rows(store.read("data")) == [(10,), (11,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]
    (unused_dir,) = store.unused_folders("data")
    assert all(unused_dir in path for path in original_df.inputFiles())


def test_take_partitions_removes_only_selected_partitions_across_writes(spark, store):
    df = spark.range(6).selectExpr("id", "nullif(string(id % 3), '0') AS part")
    with store.commit() as commit:
        for predicate in ("id < 3", "id >= 3"):
            commit.append("data", df.filter(predicate), ["part"])
        removed_df = commit.take_partitions("data", [[None], ["1"], ["absent"]])
        commit.append("data", removed_df.filter("id > 3"))
    assert collect_sorted_rows(removed_df, "id") == [(0,), (1,), (3,), (4,)]
    assert store.free("data") == []
    assert collect_sorted_rows(store.read_all_files("data")) == [
        (2, "2"),
        (4, "1"),
        (5, "2"),
    ]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, store):
    with store.commit() as commit:
        commit.append("data", spark.sql("SELECT 1 AS a, 'x' AS b"))
        commit.append("data", spark.sql("SELECT 2 AS a, true AS c"))
        with pytest.raises(ValueError, match="a:string is stored as int"):
            commit.append("data", spark.sql("SELECT '3' AS a"))
    assert collect_sorted_rows(store.read("data")) == [(1, "x", None), (2, None, True)]


def test_reading_missing_table_raises_unless_schema_is_provided(store):
    assert store.read("absent", "a int").collect() == []
    with pytest.raises(LookupError, match="absent"):
        store.read("absent")


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_materialize_writes_multiple_row_groups_for_parallel_reads(spark):
    (path,) = materialize(
        spark.range(0, 300_000, 1, 1).selectExpr("'same' AS text")
    ).inputFiles()
    assert pyarrow.parquet.read_metadata(path).num_row_groups == 3


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    unscoped_dir = create_scratch_folder(spark, "outside")
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark, "inside")
    fs = FileSystem(spark, unscoped_dir)
    assert fs.exists(unscoped_dir)
    assert not fs.exists(scoped_dir)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "rows"
        )


def test_line_numbers_are_preserved_when_file_spans_partitions(spark, tmp_path):
    lines_by_file = {
        "long.csv": [f"line {n}" * (n % 3) for n in range(2000)],
        "a b+%/é.csv.gz": ["x", "", "y"],
    }
    for name, lines in lines_by_file.items():
        write_text_file(tmp_path / name, "\r\n".join(lines) + "\r\n")
    write_text_file(tmp_path / "empty.csv", "")
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "4000"):
        lines = read_lines(spark, str(tmp_path))
    files_df = list_files(spark, str(tmp_path))
    assert files_df.count() == 2
    assert_same_rows(
        collect_sorted_rows(
            lines.join(files_df, "file_id"), "object_key", "line_no", "line_text"
        ),
        [
            (name, line_no, line)
            for name in lines_by_file
            for line_no, line in enumerate(lines_by_file[name], 1)
        ],
    )


def test_unpacked_lines_are_numbered_consecutively_across_part_files(spark, tmp_path):
    write_text_file(tmp_path / "day/7.gz", "a\nb")
    write_text_file(tmp_path / "8_1.gz", "c\n")
    write_text_file(tmp_path / "8_2.gz", "d\ne\n")
    actual = collect_sorted_rows(read_unpacked_lines(spark, str(tmp_path)))
    assert actual == [(7, 1, "a"), (7, 2, "b"), (8, 1, "c"), (8, 2, "d"), (8, 3, "e")]
