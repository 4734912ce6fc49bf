"""Tests for store transactions and the shared scratch directory."""

from pathlib import Path

import pytest

from casemart import files, scratch
from casemart.errors import CommitConflictError
from casemart.operators.merging import sum_by_key
from casemart.schemas import Table
from casemart.sources.store import Batch, Transaction, Snapshot
from casemart.sources.warehouse import apply_once
from tests.comparison import assert_same_rows, rows_of
from tests.datasets import make_df

SUMS_TABLE = Table("sums", {"key": "int", "amount": "bigint"}, partition="key DIV 10")
NOTES_TABLE = Table("notes", {"key": "int", "amount": "bigint"})


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "a store")


@pytest.fixture
def rows(spark):
    return lambda *pairs: make_df(spark, SUMS_TABLE.ddl, pairs)


def test_commit_is_atomic_and_preserves_old_snapshots(spark, root, rows):
    txn = Transaction(spark, root)
    txn.append(SUMS_TABLE, rows((1, 1)))
    txn.append(NOTES_TABLE, rows((2, 2)))
    assert rows_of(txn.read(SUMS_TABLE)) == [(1, 1)]
    assert Snapshot(spark, root).read(SUMS_TABLE).isEmpty()

    txn.commit()
    first_snapshot = Snapshot(spark, root)
    txn.overwrite(SUMS_TABLE, rows((3, 3)))
    txn.commit()
    assert (
        rows_of(first_snapshot.read(SUMS_TABLE)),
        rows_of(first_snapshot.read(NOTES_TABLE)),
    ) == ([(1, 1)], [(2, 2)])
    assert rows_of(Snapshot(spark, root).read(SUMS_TABLE)) == [(3, 3)]


def test_conflicting_commit_fails_without_publishing_rows(spark, root, rows):
    first_txn = Transaction(spark, root)
    second_txn = Transaction(spark, root)
    first_txn.append(SUMS_TABLE, rows((1, 1)))
    second_txn.append(SUMS_TABLE, rows((2, 2)))
    first_txn.commit()
    with pytest.raises(CommitConflictError):
        second_txn.commit()
    assert rows_of(Snapshot(spark, root).read(SUMS_TABLE)) == [(1, 1)]
    assert Snapshot(spark, root).unused_folders(SUMS_TABLE) == [
        second_txn.locate(second_txn.segments(SUMS_TABLE)[0])
    ]


def test_applied_batches_are_tracked_per_source(spark, root):
    def try_apply(batch):
        return apply_once(spark.range(0), root, batch, lambda txn, df: None)

    assert try_apply(Batch("stream", 4))
    assert not try_apply(Batch("stream", 3)) and not try_apply(Batch("stream", 4))
    assert try_apply(Batch("stream", 5)) and try_apply(Batch("other", -7))
    assert Snapshot(spark, root).batches() == {"stream": 5, "other": -7}


def test_merge_rewrites_only_affected_partitions(spark, root, rows):
    txn = Transaction(spark, root)
    txn.append(SUMS_TABLE, rows((1, 1), (11, 1), (-21, 1)))
    txn.merge(SUMS_TABLE, rows((1, 1)), sum_by_key(["key"]))
    paths_before = {segment.path for segment in txn.segments(SUMS_TABLE)}
    txn.merge(SUMS_TABLE, rows((11, 5), (31, 5)), sum_by_key(["key"]))

    new_segments = [
        segment
        for segment in txn.segments(SUMS_TABLE)
        if segment.path not in paths_before
    ]
    assert {segment.partition for segment in new_segments} == {"1", "3"}
    assert_same_rows(txn.read(SUMS_TABLE), [(1, 2), (11, 6), (-21, 1), (31, 5)])


def test_merge_includes_rows_appended_after_previous_merge(spark, root, rows):
    txn = Transaction(spark, root)
    txn.merge(SUMS_TABLE, rows((1, 1), (11, 1)), sum_by_key(["key"]))
    txn.append(SUMS_TABLE, rows((2, 1), (12, 1)))
    txn.merge(SUMS_TABLE, rows((2, 1)), sum_by_key(["key"]))
    txn.merge(SUMS_TABLE, rows((11, 1), (12, 1)), sum_by_key(["key"]))
    assert_same_rows(txn.read(SUMS_TABLE), [(1, 1), (2, 2), (11, 2), (12, 2)])


def test_rewritten_rows_stay_superseded_after_commit_and_compaction(spark, root, rows):
    txn = Transaction(spark, root)
    for _ in range(2):
        txn.append(SUMS_TABLE, rows((1, 1), (11, 1)))
    txn.merge(SUMS_TABLE, rows((1, 5)), sum_by_key(["key"]))
    txn.commit()
    txn = Transaction(spark, root)
    txn.compact(SUMS_TABLE)
    assert_same_rows(txn.read(SUMS_TABLE), [(1, 7), (11, 1), (11, 1)])


@pytest.mark.parametrize(
    "table", [SUMS_TABLE, NOTES_TABLE], ids=lambda table: table.name
)
def test_compaction_reduces_file_count_and_preserves_rows(spark, root, rows, table):
    txn = Transaction(spark, root)
    for _ in range(3):
        txn.append(table, rows((1, 1), (2, 2)))
    txn.compact(table)
    assert len(txn.read(table).inputFiles()) == 1
    assert_same_rows(txn.read(table), [(1, 1), (2, 2)] * 3)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


def test_temporary_scope_deletes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_scope():
        scoped_files = scratch.materialize(spark.range(3)).inputFiles()
    assert outer_df.count() == 3
    assert scoped_files and not any(files.exists(spark, file) for file in scoped_files)


def test_temporary_scope_can_promote_result_to_parent_scope(spark):
    with scratch.temporary_scope():
        with scratch.temporary_scope() as promote:
            result_df = promote(scratch.materialize(spark.range(3)))
        assert result_df.count() == 3
    assert not any(files.exists(spark, file) for file in result_df.inputFiles())


def test_shared_folder_defaults_to_warehouse_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.casemart.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    assert scratch.shared_folder(spark).startswith(
        spark.conf.get("spark.sql.warehouse.dir")
    )
