"""Atomic commits that keep output folders consistent when a job is interrupted.

Each write goes to a new numbered subfolder and becomes visible only once its marker file exists next to it. Readers
never see a partial write, a failed write is safe to retry, and nothing is ever deleted or overwritten. Commits
numbered below the latest ``.replaces`` marker are superseded and may be cleaned up by the folder's owner. A folder
supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courselens.sources import storage
from courselens.sources.tables import empty_table

_COMMIT_FOLDER_PATTERN = re.compile(r"commit=(\d+)")
_MARKER_PATTERN = re.compile(r"_(\d+)\.(adds|replaces)")


@contextmanager
def commit(spark: SparkSession, folder: str, replace: bool = False) -> Iterator[str]:
    """Yield a path to write to and, on success, commit it as an append or, with ``replace``, a full replacement."""
    existing_ids = [
        int(match[1])
        for name in storage.list_names(spark, folder)
        if (match := _COMMIT_FOLDER_PATTERN.fullmatch(name))
    ]
    commit_id = max(existing_ids, default=0) + 1
    yield _commit_path(folder, commit_id)
    storage.create_marker(
        spark, f"{folder}/_{commit_id}.{'replaces' if replace else 'adds'}"
    )


def list_live_commits(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of the completed commits that have not been superseded, oldest first."""
    markers = [
        match
        for name in storage.list_names(spark, folder)
        if (match := _MARKER_PATTERN.fullmatch(name))
    ]
    base_id = max(
        (int(marker[1]) for marker in markers if marker[2] == "replaces"), default=0
    )
    return [
        _commit_path(folder, commit_id)
        for commit_id in sorted(int(marker[1]) for marker in markers)
        if commit_id >= base_id
    ]


def has_commits(spark: SparkSession, path: str) -> bool:
    """Return whether the path holds commits, checking only its first entries to avoid listing a huge raw folder."""
    return any(
        _COMMIT_FOLDER_PATTERN.search(name) or _MARKER_PATTERN.search(name)
        for name in storage.list_first_names(spark, path, 100)
    )


def get_current_release(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest completed commit of a job that replaces its output on each run."""
    live_commits = list_live_commits(spark, folder)
    if not live_commits:
        raise FileNotFoundError(f"nothing has been published in {folder}")
    return live_commits[-1]


def append_rows(df: DataFrame, folder: str, replace: bool = False) -> str:
    """Append the rows to a table, or replace its contents if ``replace`` is set, and return the commit path."""
    with commit(df.sparkSession, folder, replace) as path:
        df.write.parquet(path)
    return path


def read_rows(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read all live commits, resolving columns by name. Return an empty DataFrame if the table does not exist yet."""
    live_commits = list_live_commits(spark, folder)
    return (
        spark.read.schema(schema).parquet(*live_commits)
        if live_commits
        else empty_table(spark, schema)
    )


def _commit_path(folder: str, commit_id: int) -> str:
    return f"{folder}/commit={commit_id}"
