"""Test that commits are atomic and that a run deletes only its own superseded files."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from earshot.concurrency import map_concurrently
from earshot.sources import filesystem
from earshot.sources.store import RETAINED_COMMITS, TableStore
from earshot.sources.workspace import (
    IterationCheckpoint,
    materialize,
    materialized,
    scratch_scope,
    get_checkpoint_root,
)
from tests.support import assert_rows


def is_there(rows) -> bool:
    return all(filesystem.exists(rows.sparkSession, path) for path in rows.inputFiles())


def test_transaction_commits_tables_and_notes_atomically(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.transaction() as txn:
        txn.append("numbers", spark.range(2))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.append("numbers", spark.range(2, 4))
        txn.notes["step"] = 2
        assert txn.read("numbers").count() == 4
        raise InterruptedError

    reopened = TableStore(spark, str(tmp_path))
    assert_rows(reopened.latest().read("numbers"), [(0,), (1,)])
    assert reopened.latest().notes == {}
    assert len(reopened.unused_folders()) == 1


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    snapshot = TableStore(spark, str(tmp_path)).latest()
    assert snapshot.read("numbers", "id bigint").isEmpty()
    with pytest.raises(FileNotFoundError):
        snapshot.read("numbers")


def test_stage_is_built_only_once(spark, tmp_path):
    TableStore(spark, str(tmp_path)).stage("numbers", lambda: spark.range(3))
    assert TableStore(spark, str(tmp_path)).stage("numbers", pytest.fail).count() == 3


def test_conflicting_concurrent_commit_fails(spark, tmp_path):
    slow_writer = TableStore(spark, str(tmp_path))
    fast_writer = TableStore(spark, str(tmp_path))
    with pytest.raises(FileExistsError), slow_writer.transaction() as slow_txn:
        slow_txn.notes["by"] = "slow"
        with fast_writer.transaction() as fast_txn:
            fast_txn.notes["by"] = "fast"
    assert slow_writer.latest().notes == {"by": "fast"}


def test_run_deletes_only_its_own_expired_versions(spark, tmp_path):
    previous_store = TableStore(spark, str(tmp_path))
    previous_store.stage("numbers", lambda: spark.range(1))
    [previous_run_dir] = previous_store.latest().folders()

    store = TableStore(spark, str(tmp_path))
    for num_rows in range(RETAINED_COMMITS + 3):
        with store.transaction() as txn:
            txn.replace("numbers", spark.range(num_rows, numPartitions=1))

    assert Path(previous_run_dir).exists()
    assert len(store.unused_folders()) == RETAINED_COMMITS + 1


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3))
    assert df.count() == 3
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_dfs = [
            materialize(outer_df),
            *map_concurrently(spark, materialize, [outer_df]),
        ]
        assert all(map(is_there, scoped_dfs))
    assert not any(map(is_there, scoped_dfs))
    assert is_there(outer_df)


def test_iteration_checkpoints_and_materialized_steps_delete_intermediate_tables(spark):
    intermediate_dfs = []

    @materialized
    def increment_ids(df):
        checkpoint = IterationCheckpoint()
        for _ in range(3):
            intermediate_dfs.append(
                df := checkpoint.rewrite(df.selectExpr("id + 1 AS id"))
            )
        assert list(map(is_there, intermediate_dfs)) == [False, False, True]
        return df

    assert_rows(increment_ids(spark.range(1)), [(3,)])
    assert not any(map(is_there, intermediate_dfs))


def test_join_does_not_shuffle_bucketed_table(spark, no_broadcasts, tmp_path, capsys):
    path = str(tmp_path / "it's 100% new")
    with TableStore(spark, path).transaction() as txn:
        txn.replace(
            "counts", spark.range(100).selectExpr("id % 50 AS user_id"), ("user_id", 8)
        )
    bucketed_df = TableStore(spark, path).latest().read("counts")
    joined_df = bucketed_df.join(spark.range(2).toDF("user_id"), "user_id", "left_semi")

    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows(joined_df, [(0,), (0,), (1,), (1,)])
    assert spark.catalog.listTables() == []


def test_checkpoint_root_defaults_to_warehouse_subdirectory(spark, tmp_path):
    checkpoint_dirs = []
    sc = SimpleNamespace(setCheckpointDir=checkpoint_dirs.append)
    sc.getCheckpointDir = lambda: "".join(checkpoint_dirs)
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        conf=conf, sparkContext=sc, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert Path(get_checkpoint_root(session)).parent == tmp_path
    assert [get_checkpoint_root(session)] == checkpoint_dirs
