"""Tests for atomic warehouse transactions and intermediate results in shared storage."""

from contextlib import suppress
from functools import partial
from types import SimpleNamespace

import pytest

from tests.helpers import make_df, collect_tuples
from tillhouse.session import run_concurrently
from tillhouse.sources import scratch
from tillhouse.sources import warehouse as storage


def write_and_commit(warehouse, write_method, *args):
    txn = warehouse.begin()
    getattr(txn, write_method)("t", *args)
    txn.commit()


def test_writes_are_invisible_until_committed_and_snapshots_stay_readable(
    spark, warehouse
):
    write_and_commit(warehouse, "replace", make_df(spark, "n", [(1,)]))
    old_snapshot = warehouse.snapshot()
    txn = warehouse.begin()
    txn.replace("t", make_df(spark, "n", [(2,)]))
    txn.append("t", make_df(spark, "n", [(3,)]))
    assert collect_tuples(warehouse.read("t")) == [(1,)]
    txn.commit()
    assert sorted(
        collect_tuples(storage.Warehouse(spark, warehouse.root).read("t"))
    ) == [(2,), (3,)]
    assert collect_tuples(old_snapshot.read("t")) == [(1,)]


def test_only_one_concurrent_commit_succeeds(spark, warehouse):
    txns = [warehouse.begin() for _ in range(8)]
    committed_jobs = []

    def try_commit(job_id):
        txns[job_id].notes["job"] = job_id
        with suppress(storage.ConflictError):
            txns[job_id].commit()
            committed_jobs.append(job_id)

    run_concurrently(spark, *(partial(try_commit, job_id) for job_id in range(8)))
    assert committed_jobs == [warehouse.snapshot().notes["job"]]


def test_compaction_limits_folder_count_and_skips_largest_folder(spark, warehouse):
    write_and_commit(warehouse, "replace", spark.range(40, 5000, numPartitions=1))
    (largest,) = warehouse.snapshot().folders("t")
    for step in range(40):
        write_and_commit(
            warehouse, "append", spark.range(step, step + 1, numPartitions=1)
        )
    folders = warehouse.snapshot().folders("t")
    assert largest in folders and len(folders) <= storage.MAX_FOLDERS
    assert sorted(collect_tuples(warehouse.read("t"))) == list(zip(range(5000)))


def test_append_rejects_schema_mismatch(spark, warehouse):
    write_and_commit(warehouse, "append", make_df(spark, "n", [(1,)]))
    with pytest.raises(TypeError, match="n:bigint"):
        write_and_commit(warehouse, "append", make_df(spark, "n", [("1",)]))


def test_unknown_table_error_includes_table_name(warehouse):
    with pytest.raises(KeyError, match="no table t"):
        warehouse.read("t")


def test_upserts_keep_latest_row_across_compactions(spark, warehouse):
    steps = storage.MAX_FOLDERS + 3
    write_and_commit(warehouse, "upsert", make_df(spark, "k n", [(-1, -1)]), ["k"])
    for step in range(steps):
        write_and_commit(
            warehouse, "upsert", make_df(spark, "k n", [(step % 2, step)]), ["k"]
        )
    expected = {step % 2: step for step in range(steps)} | {-1: -1}
    assert dict(collect_tuples(warehouse.read("t"))) == expected
    assert len(warehouse.unused_folders()) == storage.MAX_FOLDERS


def test_materialize_writes_under_scratch_root(spark):
    materialized = scratch.materialize(spark.range(3))
    root = scratch.get_scratch_root(spark).removeprefix("file:")
    assert materialized.count() == 3
    assert all(root in file for file in materialized.inputFiles())


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
