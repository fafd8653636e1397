"""Tests for commits, result tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import collect_rows, make_df
from ticklane.sources import commits, files
from ticklane.sources.commits import (
    ConcurrentWriteError,
    CommitMode,
    TransactionalOutput,
)
from ticklane.sources.scratch import materialize, scratch_scope, get_scratch_root
from ticklane.sources.tables import KeyedTable, Table, read_result


def make_key_value_df(spark, *rows):
    return make_df(spark, "key string, value int", rows)


def test_append_accumulates_rows_and_replace_overwrites_them(spark, tmp_path):
    table = Table(spark, str(tmp_path / "odd [name] {too}"), partition="key")
    table.append(make_key_value_df(spark, ("a", 1), (None, 2)))
    table.append(make_key_value_df(spark, ("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") * 10))
    assert collect_rows(snapshot_df) == [(None, 2), ("a", 1), ("a", 1)]
    assert collect_rows(table.read()) == [(None, 20), ("a", 10), ("a", 10)]


def test_tagged_write_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.append(make_key_value_df(spark, ("a", 1)), "first") and table.append(
        make_key_value_df(spark, ("b", 2)), "second"
    )
    assert not table.append(make_key_value_df(spark, ("b", 2)), "second")
    assert collect_rows(table.read()) == [("a", 1), ("b", 2)]
    assert collect_rows(table.read_before("second")) == [("a", 1)]
    assert table.read_before("first") is None


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(100).selectExpr("1 DIV (id - 99) AS id"))
    assert collect_rows(table.read()) == [(0,), (1,)]


def test_empty_table_preserves_schema_and_missing_table_raises(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition="key")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_key_value_df(spark))
    assert (
        table.read().dtypes == [("key", "string"), ("value", "int")]
        and table.read().isEmpty()
    )


def test_retention_keeps_commits_needed_for_replay(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for value in range(3):
        table.replace(make_key_value_df(spark, ("a", value)))
    assert table.superseded_folders() == [table.commits()[0].folder]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], fold_after=2)
    table.upsert(make_key_value_df(spark, ("a", 1), ("b", 1), ("c", 1)), "first")
    table.upsert(
        make_key_value_df(spark, ("a", None)),
        "second",
        removed=make_key_value_df(spark, ("b", 1)),
    )
    assert collect_rows(read_result(spark, str(tmp_path))) == [("a", None), ("c", 1)]
    table.upsert(make_key_value_df(spark, ("c", 3), ("d", 3)), "third")

    assert len(table.changes.live_folders(table.changes.commits())) == 1
    assert (
        collect_rows(table.read())
        == collect_rows(read_result(spark, str(tmp_path)))
        == [("a", None), ("c", 3), ("d", 3)]
    )
    assert collect_rows(table.read_before("third")) == [("a", None), ("c", 1)]
    assert collect_rows(table.read_with_outcome(), "key", "outcome") == [
        ("a", "kept"),
        ("c", "updated"),
        ("d", "inserted"),
    ]


def test_replace_fails_on_concurrent_write_without_data_loss(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition="key")
    table.append(make_key_value_df(spark, ("a", 1)))
    stale_df = table.read()
    table.append(make_key_value_df(spark, ("b", 2)))
    with pytest.raises(ConcurrentWriteError, match="since it was read"):
        table.replace(stale_df)
    with pytest.raises(ConcurrentWriteError, match="under way"), table.commit(
        CommitMode.REPLACE
    ) as commit_dir:
        table.write_files(table.read(), commit_dir)
        table.append(make_key_value_df(spark, ("c", 3)))
    assert collect_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]


def test_write_lists_only_recent_commit_markers(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(commits, "_PAGE_COMMITS", 4)
    output = TransactionalOutput(spark, str(tmp_path))
    listed_files = []
    original_glob = files.glob
    monkeypatch.setattr(
        files,
        "glob",
        lambda *args: listed_files.extend(matches := original_glob(*args)) or matches,
    )
    for batch_id in range(40):
        listed_files.clear()
        assert not output.tagged(f"batch-{batch_id}")
        with output.commit(CommitMode.APPEND, f"batch-{batch_id}"):
            pass
    assert len(listed_files) < 20
    assert output.tagged("batch-3").number == 4 and len(output.commits()) == 40


def test_compaction_and_reads_skip_unaffected_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], fold_after=2, slot=F.length("key")
    )
    table.upsert(make_key_value_df(spark, ("a", 1), ("b", 1), ("old", 1)), "first")
    table.upsert(
        make_key_value_df(spark, ("a", 2)),
        "second",
        removed=make_key_value_df(spark, ("b", 1)),
    )
    table.upsert(make_key_value_df(spark, ("c", 3)), "third")

    assert collect_rows(read_result(spark, str(tmp_path))) == [
        ("a", 2),
        ("c", 3),
        ("old", 1),
    ]
    assert (
        collect_rows(table.read_slots([1])) == [("a", 2), ("c", 3)]
        and len(table.read_slots([1]).inputFiles()) == 1
    )
    assert table.changes.commits()[0].name in table.read_slots([3]).inputFiles()[0]
    assert collect_rows(table.read_slots([1], before="third")) == [("a", 2)]
    assert table.read_slots([2]) is None


def test_scratch_data_uses_checkpoint_dir_and_is_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert all(
            str(checkpoint_dir) in file
            for file in materialize(spark.range(3)).inputFiles()
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
