"""Tests for intermediate storage, scratch cleanup and table commits."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from flightstar.concurrency import run_concurrently
from flightstar.sinks import batch_log
from flightstar.sinks.versioned import VersionedTable
from flightstar.storage import (
    materialize,
    create_scratch_folder,
    get_shared_folder,
    scratch_scope,
)
from tests.builders import make_dataframe
from tests.compare import to_sorted_tuples


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    existing_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
        assert all(Path(folder).is_dir() for folder in scoped_folders)
    assert Path(existing_folder).is_dir() and not any(
        Path(folder).exists() for folder in scoped_folders
    )


def test_failed_write_leaves_versioned_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), {"id": "bigint"})
    assert table.read().isEmpty()
    table.write(spark.range(2))
    with pytest.raises(PySparkException):
        table.write(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('lost')) AS id")
        )
    assert (table.version(), to_sorted_tuples(table.read())) == (1, [(0,), (1,)])
    table.write(spark.range(1))
    assert to_sorted_tuples(table.read()) == [(0,)]


def test_keyed_table_ignores_uncommitted_batch_and_compacts_only_modified_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "COMPACT_EVERY", 3)
    schema = {"key": "int", "value": "string"}
    table = batch_log.KeyedTable(spark, str(tmp_path), schema, ["key"], "key div 10")
    table.upsert(
        0, make_dataframe(spark, [(1, "a"), (2, "b"), (11, "c"), (21, "d")], schema)
    )
    with monkeypatch.context() as patch:
        patch.setattr(batch_log, "mark", lambda spark, path: None)
        table.upsert(1, make_dataframe(spark, [(2, "never committed")], schema))
    assert table.log.last_batch() == 0 and to_sorted_tuples(table.read(["0"])) == [
        (1, "a"),
        (2, "b"),
    ]

    for value in ("new", "repeated batch"):
        table.upsert(1, make_dataframe(spark, [(1, value)], schema))
    table.replace(
        2,
        make_dataframe(spark, [(11, "c")], schema),
        make_dataframe(spark, [(3, "e")], schema),
    )
    assert to_sorted_tuples(table.read()) == [(1, "new"), (2, "b"), (3, "e"), (21, "d")]
    assert [len(table.read([partition]).inputFiles()) for partition in "012"] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(("partitions", "files"), [(2, 2 * 3), (10, 10)])
def test_batch_is_shuffled_only_when_it_spans_many_partitions(
    spark, tmp_path, partitions, files
):
    log = batch_log.BatchLog(
        spark, str(tmp_path), {"id": "bigint"}, f"id % {partitions}"
    )
    batch_df = spark.range(0, 90, 1, 3)
    log.append(0, batch_df, log.partitions_of(batch_df))
    assert to_sorted_tuples(log.read()) == to_sorted_tuples(batch_df)
    assert len(list(tmp_path.glob("*/*/part-*"))) == files
