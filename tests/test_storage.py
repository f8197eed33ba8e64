"""Tests for stored tables, scratch space, databases, and the jobs that persist history to them."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from flagwright import workspace
from flagwright.operators.runs import newly_flagged
from flagwright.sources.files import Folder
from flagwright.sources.stored import KeyedTable, StoredTable
from flagwright.sources.tables import local_table
from tests.support import assert_rows_equal, make_table


def make_id_table(spark, *values):
    return local_table(spark, [(value,) for value in values], "id bigint")


def test_append_replace_and_idempotent_labeled_writes(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "t {1}"), "id bigint")
    assert_rows_equal(table.read(), [])
    for label in (None, None, "a/b", "a/b"):
        table.append(make_id_table(spark, 1), label)
    assert_rows_equal(table.read(), [(1,)] * 3)
    table.replace(table.read().select((F.sum("id") * 10).alias("id")))
    table.append(make_id_table(spark, 2))
    table.append(make_id_table(spark, 1), "a/b")
    assert_rows_equal(StoredTable(spark, table.path).read(), [(30,), (2,)])
    assert len(table.superseded()) == 3


def test_direct_parquet_read_never_returns_superseded_rows(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/plain")
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", ["id"])
    for value in (1, 2):
        table.replace(make_id_table(spark, value))
        keyed_table.upsert(make_id_table(spark, 1))
    assert_rows_equal(spark.read.parquet(table.path).select("id"), [(2,)])
    assert pq.read_table(table.path)["id"].to_pylist() == [2]
    with pytest.raises(AnalysisException):
        spark.read.parquet(keyed_table.path)


def test_small_appends_trigger_tiered_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint", max_commits=3)
    peak_commits = 0
    for value in [*range(50), 0, 49]:
        table.append(make_id_table(spark, value), f"batch-{value}")
        peak_commits = max(peak_commits, len(table.commits()))
    assert_rows_equal(table.read(), zip(range(50)))
    assert peak_commits <= 9 and [commit.level for commit in table.commits()] == [
        2,
        2,
        2,
        0,
        0,
    ]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    table.replace(make_id_table(spark, 7))
    failing_df = spark.range(0, 8, numPartitions=8).filter(
        F.assert_true(F.col("id") < 7, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing_df, "retry me")
    assert_rows_equal(table.read(), [(7,)])
    table.replace(make_id_table(spark, 8), "retry me")
    assert_rows_equal(table.read(), [(8,)])


def test_upserts_keep_latest_row_and_are_compacted(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["key"], "key string, value int", max_commits=2
    )
    for rows in ([("a", 9), (None, 1)], [("a", 2)], [("b", 3)], [(None, 4)]):
        table.upsert(local_table(spark, rows, "key string, value int"))
    for reader in (table, KeyedTable(spark, table.path, ["key"])):
        assert_rows_equal(reader.read(), [("a", 2), ("b", 3), (None, 4)])
    assert len(table.superseded()) == 3


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(workspace.CHECKPOINT_SETTING) in path for path in files
    )


def test_scope_removes_only_its_own_scratch_tables(spark):
    def materialize_to_files(df):
        return [
            Path(path.removeprefix("file://"))
            for path in workspace.materialize(df).inputFiles()
        ]

    outer_files = materialize_to_files(spark.range(3))
    with workspace.scratch_scope(spark):
        scoped_files = materialize_to_files(spark.range(3))
        assert scoped_files and all(path.exists() for path in scoped_files)
    assert all(path.exists() for path in outer_files) and not any(
        path.exists() for path in scoped_files
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "anything"
        )


def test_folder_write_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="leads out"):
        Folder(spark, str(tmp_path / "inner")).write("a/../../escaped", b"")


def failures(spark, rows):
    return make_table(
        spark, "qc_results", "vendor_id batch_id qc_rule_no qc_rule checked_at", rows
    )


MONDAY, NEXT_MONDAY, THIRD_MONDAY = (datetime(2025, 1, day, 2) for day in (6, 13, 20))


def make_flagged_history(spark, rows):
    return make_table(
        spark, "flagged_history", "vendor_id case_id process_datetime", rows
    )
