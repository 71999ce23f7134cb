"""Tests for published tables, snapshots, locks and the shared checkpoint directory."""

from __future__ import annotations

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from fleetledger.sources import published
from fleetledger.sources.files import Folder
from fleetledger.sources.locks import LockHeldError, exclusive
from fleetledger.sources.published import WriterProgress, PublishedTable
from fleetledger.sources.scratch import get_checkpoint_dir, resolve_work_dir
from fleetledger.sources.snapshots import find_snapshot, stage_snapshot
from fleetledger.sources.tables import register_source, read_table
from tests.tables import at, collect_sorted_rows, write_tables


def make_failing_df(spark):
    return spark.range(40, numPartitions=4).selectExpr(
        "IF(id = 39, raise_error('executor lost'), id) AS id"
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "id BIGINT")
    assert collect_sorted_rows(table.read()) == []
    table.replace(spark.range(2))
    for write in (table.replace, table.append):
        with pytest.raises(Exception, match="executor lost"):
            write(make_failing_df(spark))
    assert collect_sorted_rows(PublishedTable.open(spark, str(tmp_path)).read()) == [
        (0,),
        (1,),
    ]


def test_replace_preserves_snapshot_isolation(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "id BIGINT")
    table.replace(spark.range(2))
    old_df = table.read()
    old_folders = table.folders()
    table.replace(old_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted_rows(old_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert table.unused_folders() == old_folders


def test_append_is_idempotent_per_step_and_leaves_adopted_data_in_place(
    spark, tmp_path
):
    spark.range(1).write.parquet(f"{tmp_path}/old")
    table = PublishedTable(
        spark, f"{tmp_path}/table", "id BIGINT, step INT", adopt=[f"{tmp_path}/old"]
    )
    for step in (0, 1, 1, 0, 2, 3, 4):
        table.append(
            spark.range(1).selectExpr("id", f"{step} AS step"),
            WriterProgress("writer", step),
        )
    assert collect_sorted_rows(table.read(), "step") == [
        (None,),
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert table.folders()[0] == f"{tmp_path}/old"


def test_replace_partitions_overwrites_or_drops_individual_partitions(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path), "part STRING, id BIGINT", "part")
    table.replace(spark.range(3).selectExpr("concat('00', id) AS part", "id"))
    table.replace_partitions(
        spark.range(7, 8).selectExpr("'001' AS part", "id"), ["002"]
    )
    assert collect_sorted_rows(table.read()) == [("000", 0), ("001", 7)]
    assert table.partitions() == {"000", "001"}
    assert len(table.read(["001"]).inputFiles()) == 1


def test_keyed_table_upserts_without_rewriting_unchanged_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(published, "MAX_WRITES", 3)
    table = PublishedTable(spark, str(tmp_path), "id BIGINT, step INT", key=["id"])
    table.replace(spark.range(20_000).selectExpr("id", "0 AS step"))
    (base_folder,) = table.folders()
    for step, upsert_id in enumerate([5, 5, 5, -1, 6, 6, 6, 6], 1):
        table.append(
            spark.range(upsert_id, upsert_id + 1).selectExpr("id", f"{step} AS step")
        )
        assert collect_sorted_rows(table.read().filter(f"id = {upsert_id}")) == [
            (upsert_id, step)
        ]
    df = PublishedTable.open(spark, str(tmp_path)).read()
    assert (df.count(), collect_sorted_rows(df.filter("step > 0"))) == (
        20_001,
        [(-1, 4), (5, 3), (6, 8)],
    )
    assert collect_sorted_rows(table.read_near(spark.range(4, 6))) == [(4, 0), (5, 3)]
    assert table.folders()[0] == base_folder and len(table.folders()) <= 3


def test_compaction_preserves_rows_and_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(published, "MAX_WRITES", 2)
    table = PublishedTable(spark, str(tmp_path), "part STRING, id BIGINT", "part")
    for batch_id in range(4):
        table.append(
            spark.range(2).selectExpr("string(id) AS part", f"{batch_id}L AS id")
        )
    table.replace_partitions(spark.range(9, 10).selectExpr("'0' AS part", "id"))
    assert collect_sorted_rows(table.read()) == [
        ("0", 9),
        ("1", 0),
        ("1", 1),
        ("1", 2),
        ("1", 3),
    ]
    assert len(table.folders()) <= 2


def test_read_table_prefers_output_dir_and_falls_back_to_registered_sources(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path / "in", applications=[(1, "old")], environments=[(0, "prod")]
    )
    first_dir = f"{tmp_path}/first"
    second_dir = f"{tmp_path}/second"
    register_source(spark, first_dir, input_dir)
    register_source(spark, second_dir, first_dir)
    published.publish(
        spark.sql("SELECT 2L AS id, 'new' AS application, 0 AS extra"),
        f"{first_dir}/applications",
    )
    assert collect_sorted_rows(read_table(spark, second_dir, "applications")) == [
        (2, "new")
    ]
    assert collect_sorted_rows(read_table(spark, second_dir, "environments")) == [
        (0, "prod")
    ]
    with pytest.raises(ValueError, match="both an input and the output"):
        register_source(spark, f"{input_dir}/", second_dir)


def test_create_json_fails_if_file_exists(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_json("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_json("1.json", "second")
    assert (folder.names(), folder.read_json("1.json")) == (["1.json"], "first")


def test_snapshots_are_written_once_per_run_uncompressed_with_row_counts(
    spark, tmp_path
):
    first_snapshot = stage_snapshot(spark.range(5), str(tmp_path), "numbers", at(1))
    empty_snapshot = stage_snapshot(spark.range(0), str(tmp_path), "numbers", at(2))
    rerun_snapshot = stage_snapshot(spark.range(9), str(tmp_path), "numbers", at(1))
    assert (
        rerun_snapshot,
        rerun_snapshot.read().count(),
        rerun_snapshot.row_count,
    ) == (first_snapshot, 5, 5)
    assert (empty_snapshot.row_count, empty_snapshot.read().dtypes) == (
        0,
        [("id", "bigint")],
    )
    files = list((tmp_path / "numbers" / "run_stamp=20240309010000").rglob("*.parquet"))
    metadata = [pq.read_metadata(file) for file in files]
    assert {
        meta.row_group(0).column(0).compression for meta in metadata if meta.num_rows
    } == {"UNCOMPRESSED"}


def test_incomplete_snapshot_is_ignored(spark, tmp_path):
    with pytest.raises(Exception, match="executor lost"):
        stage_snapshot(make_failing_df(spark), str(tmp_path), "numbers", at(1))
    assert find_snapshot(spark, str(tmp_path), "numbers", at(1)) is None
    assert (
        stage_snapshot(spark.range(3), str(tmp_path), "numbers", at(1)).read().count()
        == 3
    )


def test_lock_is_exclusive_and_released_on_failure(spark, tmp_path):
    with pytest.raises(LockHeldError), exclusive(spark, str(tmp_path)), exclusive(
        spark, str(tmp_path)
    ):
        pass
    with exclusive(spark, str(tmp_path)):
        pass


def test_stale_lease_expires_and_active_lease_is_renewed(spark, tmp_path):
    stale_lock_file = tmp_path / "claim-dead"
    stale_lock_file.touch()
    os.utime(stale_lock_file, (0, 0))
    with exclusive(spark, str(tmp_path), lease_seconds=2):
        time.sleep(3)
        with pytest.raises(LockHeldError), exclusive(
            spark, str(tmp_path), lease_seconds=2
        ):
            pass
    assert stale_lock_file.exists()


def test_work_dir_is_under_configured_checkpoint_dir(spark):
    assert Path(resolve_work_dir(spark)).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
