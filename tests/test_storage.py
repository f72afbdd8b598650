"""Tests for commits, keyed tables, task file writes and scratch paths."""

from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from courselens.sources import commits, keyed_tables, scratch
from courselens.sources.keyed_tables import KeyedTable
from courselens.sources.task_files import TaskFileSystem
from tests.support import assert_same_rows, create_df

SCHEMA = "key string, value bigint"


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path):
    table_dir = str(tmp_path / "a, b")
    with pytest.raises(FileNotFoundError):
        commits.get_current_release(spark, table_dir)
    commits.append_rows(create_df(spark, SCHEMA, [("a", 1)]), table_dir)
    with pytest.raises(InterruptedError), commits.commit(
        spark, table_dir, replace=True
    ) as path:
        create_df(spark, SCHEMA, [("lost", 0)]).write.parquet(path)
        raise InterruptedError
    commits.append_rows(
        create_df(spark, "value bigint, key string", [(2, "b")]), table_dir
    )
    assert_same_rows(commits.read_rows(spark, table_dir, SCHEMA), [("a", 1), ("b", 2)])


def test_upserts_keep_the_latest_version_through_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "_VERSIONS_BEFORE_COMPACTION", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["key"])
    latest_by_key = {}
    for i in range(14):
        key = [None, "a", f"once {i}"][i % 3]
        latest_by_key[key] = i
        table.upsert(create_df(spark, SCHEMA, [(key, i)]))
    assert max(map(len, table.versions().values())) <= 2
    assert_same_rows(table.read(), latest_by_key.items())


def test_single_key_batch_reads_and_compacts_only_its_bucket(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(keyed_tables, "_VERSIONS_BEFORE_COMPACTION", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["key"])
    rows = {f"MAT {n}": n for n in range(40)}
    table.replace(create_df(spark, SCHEMA, rows.items()))
    old_versions = table.versions()
    configure({"spark.sql.shuffle.partitions": 7})
    for value in (100, 101):
        table.upsert(create_df(spark, SCHEMA, [("MAT 3", value)]))

    ((bucket, new_versions),) = [
        item for item in table.versions().items() if item[1] != old_versions[item[0]]
    ]
    matched_df = table.read(among=create_df(spark, "key string", [("MAT 3",)]))
    assert len(old_versions) == 4 and len(new_versions) == 1
    assert {file.split("/")[-2] for file in matched_df.inputFiles()} == {
        f"bucket={bucket}"
    }
    assert_same_rows(matched_df, [("MAT 3", 101)])
    assert_same_rows(table.read(), (rows | {"MAT 3": 101}).items())


def test_task_file_system_treats_only_plain_paths_and_file_uris_as_local(tmp_path):
    for i, output_dir in enumerate(
        [tmp_path, f"file:{tmp_path}", f"file://{tmp_path}"]
    ):
        TaskFileSystem().write(str(output_dir), [f"{i}.txt"], [b"x"])
    with pytest.raises((OSError, ValueError)):
        TaskFileSystem().write(f"remote:{tmp_path}", ["3.txt"], [b"x"])
    assert len(list(tmp_path.iterdir())) == 3


def test_writers_use_separate_staging_dirs_and_leave_only_complete_files(
    tmp_path, monkeypatch
):
    original_replace, staging_dirs = os.replace, set()

    def spy_replace(src, dst):
        staging_dirs.add(Path(src).parent)
        original_replace(src, dst)

    monkeypatch.setattr(os, "replace", spy_replace)
    TaskFileSystem().write(
        str(tmp_path), ["prof/a.html", "prof/é.html"], [b"a longer text", b""]
    )
    TaskFileSystem().write(str(tmp_path), ["prof/a.html", "prof/c.html"], [b"a", b"c"])
    assert len(staging_dirs) == 2 and list(tmp_path.iterdir()) == [tmp_path / "prof"]
    contents_by_name = {
        file.name: file.read_bytes() for file in (tmp_path / "prof").iterdir()
    }
    assert contents_by_name == {"a.html": b"a", "é.html": b"", "c.html": b"c"}


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "label"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(sparkContext=mock_context, conf={}), "label"
        )
