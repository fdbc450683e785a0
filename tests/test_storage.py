"""Test intermediate tables, versioned results and incrementally written batch tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparison import assert_same_rows
from wakeline.sources import batch_table
from wakeline.sources.batch_table import BatchTable
from wakeline.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    shared_folder,
)
from wakeline.sources.sinks import read_result, write_table


def test_intermediate_tables_use_shared_folder_and_are_deleted_on_scope_exit(
    spark, shared_dir
):
    unscoped_df = materialize(spark.range(5))
    with scratch_scope(spark):
        scoped_path = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_path.exists() and scoped_path.is_relative_to(shared_dir)
    assert not scoped_path.exists()
    assert unscoped_df.count() == 5


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", {}.get)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        shared_folder(spark)
    monkeypatch.setattr(
        spark.conf, "get", {SHARED_FOLDER_SETTING: "hdfs:///shared/"}.get
    )
    assert shared_folder(spark) == "hdfs:///shared"


def create_failing_df(spark):
    return spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) AS id")


def test_write_table_replaces_result_atomically_and_preserves_existing_files(
    spark, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    with pytest.raises(FileNotFoundError):
        read_result(spark, str(tmp_path))
    first_version_df = write_table(spark.range(2), str(tmp_path))
    with pytest.raises(Exception, match="disk full"):
        write_table(create_failing_df(spark), str(tmp_path))
    assert read_result(spark, str(tmp_path)).count() == 2
    write_table(spark.range(3), str(tmp_path))
    assert read_result(spark, str(tmp_path)).count() == 3
    assert first_version_df.count() == 2 and (tmp_path / "notes.txt").exists()


def test_upserts_are_atomic_and_preserved_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "BATCHES_PER_SNAPSHOT", 2)
    table = BatchTable(spark, str(tmp_path), "id bigint", keys=["id"])
    assert table.last_batch() is None and table.read().isEmpty()
    for batch_id, first_id in ((0, 0), (1, 7), (1, 1), (2, 2)):
        table.upsert(spark.range(first_id, first_id + 2), batch_id)
    with pytest.raises(Exception, match="disk full"):
        table.upsert(create_failing_df(spark), 3)
    assert table.last_batch() == 2
    assert_same_rows(table.read(), [(0, 0), (1, 1), (2, 2), (3, 2)])
    assert_same_rows(table.read(through=0), [(0, 0), (1, 0)])
    scanned_dirs = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert scanned_dirs == {"snapshot-1", "batch-2"}


def test_read_as_of_batch_lists_only_recent_directories(spark, tmp_path, monkeypatch):
    listed_dirs = []
    original_current_versions = batch_table.current_versions

    def current_versions_spy(*args):
        listed_dirs.extend(versions := original_current_versions(*args))
        return versions

    monkeypatch.setattr(batch_table, "BATCHES_PER_SNAPSHOT", 2)
    upsert_table = BatchTable(spark, f"{tmp_path}/upserted", "id bigint", keys=["id"])
    append_table = BatchTable(spark, f"{tmp_path}/appended", "id bigint")
    for batch_id in range(7):
        batch_df = spark.range(batch_id, batch_id + 1, numPartitions=1)
        upsert_table.upsert(batch_df, batch_id)
        append_table.write(batch_df, batch_id)
    assert append_table.read(through=5).count() == 6

    monkeypatch.setattr(batch_table, "current_versions", current_versions_spy)
    assert_same_rows(upsert_table.read(through=6), [(n, n) for n in range(7)])
    assert sorted(listed_dirs) == ["batch-4", "batch-5", "batch-6", "snapshot-5"]
