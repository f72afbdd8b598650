"""Tests for directory listing, exactly-once ingestion of downloads, and identifying files that are safe to delete."""

from __future__ import annotations

import os
import shutil
import time
from pathlib import Path

import pytest
from courselens.sources import master
from courselens.sources.files import read_pages
from courselens.sources.listing import list_files, with_payloads
from courselens.sources.task_files import TaskFileSystem
from tests.support import assert_same_rows, create_df, create_files, collect_rows


def _make_csv(*values) -> bytes:
    return "\n".join(["Measure Values", *map(str, values)]).encode()


def _read_master_values(spark, site_dir: Path) -> list[int]:
    return sorted(
        int(row.measure_value)
        for row in master.read_master(spark, f"{site_dir}/master").collect()
    )


def test_list_files_handles_hidden_files_special_characters_and_globs(spark, tmp_path):
    names = [
        "_a",
        ".b",
        "c: [1] 100%+é",
        "line\nbreak",
        "_x/.y/z/deep/er/file.csv",
        "k=v/one.csv",
        "k=w/two.txt",
    ]
    create_files(
        tmp_path / "odd [name]", {name: b"x" * size for size, name in enumerate(names)}
    )
    files_df = list_files(spark, f"{tmp_path}/odd [name]").select(
        "relative_path", "length"
    )
    assert_same_rows(files_df, [(name, size) for size, name in enumerate(names)])
    for path, sizes in {
        "odd*/k=[vw]/*.{csv,tsv}": [5],
        "odd*/k=?": [5, 6],
        "odd [name]/.b": [1],
        "none": [],
    }.items():
        assert_same_rows(
            list_files(spark, f"{tmp_path}/{path}").select("length"),
            [(size,) for size in sizes],
        )


def test_flat_directory_listing_defers_file_stats_to_other_tasks(spark, tmp_path):
    create_files(tmp_path, {f"{size}.csv": b"x" * size for size in range(300)})
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    assert [entry["length"] for entry in TaskFileSystem().skim(str(tmp_path))] == [
        None
    ] * 301
    files_df = list_files(spark, str(tmp_path)).select("relative_path", "length")
    assert_same_rows(files_df, [(f"{size}.csv", size) for size in range(300)])


def test_missing_file_has_null_payload(spark, tmp_path):
    files_df = create_df(spark, "path string", [(f"{tmp_path}/gone.csv",)])
    assert collect_rows(with_payloads(files_df, 1, 0).select("payload")) == [(None,)]


def test_read_pages_recurses_and_skips_marker_files(spark, tmp_path, tiny_tasks):
    pages = {
        "a/9_x.html": b"nine",
        "b/c/2_x.html": b"",
        "b/2_y.html": b"again",
        "_saved.HTML": b"last",
    }
    create_files(
        tmp_path,
        {
            **pages,
            "_SUCCESS": b"",
            "a/.9_x.html.crc": b"crc",
            "_temporary/1_x.html": b"draft",
        },
    )
    assert_same_rows(
        read_pages(spark, str(tmp_path)),
        [(2, "again"), (3, ""), (9, "nine"), (10, "last")],
    )
    with pytest.raises(FileNotFoundError):
        read_pages(spark, f"{tmp_path}/absent")
