from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from stockflow.storage.folders import Folder
from stockflow.storage.stored_table import StoredTable
from stockflow.storage.workspace import get_shared_folder
from tests.support import assert_rows, make_df

SCHEMA = "shop STRING, qty BIGINT"


def add_up(rows):
    return rows.groupBy("shop").agg(F.sum("qty").alias("qty")).filter(col("qty") != 0)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), partition_by=col("shop"))


def test_uncommitted_table_cannot_be_read(spark, table):
    table.stage(make_df(spark, SCHEMA, ("a", 1)))
    assert not table.exists
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(spark, table):
    table.replace(make_df(spark, SCHEMA))
    assert table.read().dtypes == [("shop", "string"), ("qty", "bigint")]
    assert table.read().isEmpty()


def test_merge_upserts_and_deletes_without_rewriting_other_partitions(spark, table):
    table.merge(
        make_df(spark, SCHEMA, ("same", 1), ("a/b: 100%", 2), ("gone", 3)),
        add_up,
        {"first": 1},
    )
    snapshot_df = table.read()
    untouched_files = table.read(["same"]).inputFiles()
    table.merge(
        make_df(spark, SCHEMA, ("a/b: 100%", 5), ("gone", -3), (None, 4)),
        add_up,
        {"second": 2},
    )
    assert_rows(table.read(), [("same", 1), ("a/b: 100%", 7), (None, 4)])
    assert table.read(["same"]).inputFiles() == untouched_files
    assert table.notes == {"first": 1, "second": 2}
    assert_rows(snapshot_df, [("same", 1), ("a/b: 100%", 2), ("gone", 3)])


def test_merge_includes_existing_unpartitioned_rows(spark, table, tmp_path):
    StoredTable(spark, str(tmp_path / "table")).replace(
        make_df(spark, SCHEMA, ("a", 1), ("", 2))
    )
    for _ in range(2):
        table.merge(make_df(spark, SCHEMA, ("", 5)), add_up)
    assert_rows(table.read(), [("a", 1), ("", 12)])


def test_failed_write_leaves_data_and_metadata_unchanged(spark, table):
    table.replace(make_df(spark, SCHEMA, ("a", 1)), {"load": 1})
    failing_df = table.read().withColumn(
        "qty", raise_error("out of disk").cast("bigint")
    )
    with pytest.raises(Exception, match="out of disk"):
        table.replace(failing_df, {"load": 2})
    assert_rows(table.read(), [("a", 1)])
    assert table.notes == {"load": 1}


def test_conflicting_write_fails_without_overwriting_concurrent_commit(spark, table):
    def simulate_concurrent_append(rows):
        table.append(make_df(spark, SCHEMA, ("other", 9)))
        return rows

    with pytest.raises(FileExistsError):
        table.merge(make_df(spark, SCHEMA, ("a", 1)), simulate_concurrent_append)
    assert_rows(table.read(), [("other", 9)])


def test_schema_change_is_allowed_on_replace_but_rejected_on_append(spark, table):
    table.append(make_df(spark, SCHEMA, ("a", 1)))
    mismatched_df = make_df(spark, "shop STRING, qty STRING", ("a", "many"))
    with pytest.raises(ValueError, match="'qty': 'string'"):
        table.append(mismatched_df)
    table.replace(mismatched_df)
    assert_rows(table.read(), [("a", "many")])


def test_resolves_latest_of_many_commits(spark, table):
    staged = table.stage(make_df(spark, SCHEMA, ("a", 1)))
    for commit_number in range(20):
        table.publish(staged, {"number": commit_number})
        assert table.notes == {"number": commit_number}


def test_unused_folders_are_exactly_those_without_live_files(spark, table, tmp_path):
    table.replace(make_df(spark, SCHEMA, ("a", 1), ("b", 2)))
    table.replace_partitions(make_df(spark, SCHEMA, ("a", 3)), ["a"])
    table.stage(make_df(spark, SCHEMA, ("c", 4)))
    unused_folders = table.unused_folders()
    live_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if not any(map(file.is_relative_to, unused_folders))
    ]
    assert len(unused_folders) == 2
    assert sorted(file.name for file in live_files) == sorted(
        Path(file).name for file in table.read().inputFiles()
    )


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("notes/在庫.txt", "在庫")
    with pytest.raises(FileExistsError):
        folder.create_text("notes/在庫.txt", "other")
    assert folder.read_text("notes/在庫.txt") == "在庫"


def mock_cluster_session(checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(mock_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_compaction_merges_small_recent_folders_and_skips_large_old_folder(
    spark, table, monkeypatch
):
    monkeypatch.setattr("stockflow.storage.stored_table._MAX_FOLDERS", 3)
    table.append(
        spark.range(100_000).select(lit("north").alias("shop"), col("id").alias("qty")),
        {"batch": 0},
    )
    large_files = set(table.read().inputFiles())
    for _ in range(3):
        table.append(make_df(spark, SCHEMA, ("north", -1)))
        table.compact(add_up)
    live_files = set(table.read().inputFiles())
    assert large_files < live_files and len(live_files - large_files) == 1
    assert_rows(table.read().filter("qty < 0"), [("north", -3)])
    assert table.notes == {"batch": 0}
