"""File I/O on the executors, needed because Spark's readers skip some file names and its writers cannot set them."""

from __future__ import annotations

import os
import posixpath
import re
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Object stores on which a file becomes visible only once its upload is complete.
_ATOMIC_UPLOAD_STORES = ("s3", "gcs")
# Row and byte thresholds at which a task flushes an Arrow batch to Spark.
_BATCH_ROWS, _BATCH_BYTES = 10_000, 4 * 2**20
_EPOCH = datetime.fromtimestamp(0, UTC)


class TaskFileSystem:
    """Access files by Hadoop path through PyArrow, caching one connection per store."""

    def __init__(self) -> None:
        self._stores: dict[tuple[str, str], tuple[FileSystem, str]] = {}

    def entries(self, path: str) -> Iterator[dict]:
        """Yield a folder's direct children, or the file at the path. Subfolders have a null ``length``."""
        fs, fs_path = self._locate(path)
        path_info = fs.get_file_info(fs_path)
        for info in (
            [path_info]
            if path_info.is_file
            else fs.get_file_info(FileSelector(fs_path, allow_not_found=True))
        ):
            full_path = (
                path if path_info.is_file else posixpath.join(path, info.base_name)
            )
            if info.is_file:
                yield {
                    "path": full_path,
                    "length": info.size,
                    "modified_at": (info.mtime_ns or 0) // 1000,
                }
            elif info.type == FileType.Directory:
                yield {"path": full_path, "length": None, "modified_at": None}

    def skim(self, path: str) -> Iterator[dict]:
        """Like :meth:`entries`, but list a mounted folder lazily and leave ``length`` and ``modified_at`` null.

        On a mounted file system each entry needs its own stat call, which is deferred to the task that receives it.
        """
        fs, fs_path = self._locate(path)
        if not (isinstance(fs, LocalFileSystem) and os.path.isdir(fs_path)):
            yield from self.entries(path)
            return
        with suppress(FileNotFoundError), os.scandir(fs_path) as dir_entries:
            for entry in dir_entries:
                yield {
                    "path": posixpath.join(path, entry.name),
                    "length": None,
                    "modified_at": None,
                }

    def is_as_listed(self, file: dict) -> bool:
        """Return whether the file at a listing row's ``path`` still has that row's ``modified_at``."""
        listed_mtime_us = (file["modified_at"] - _EPOCH) // timedelta(microseconds=1)
        return [entry["modified_at"] for entry in self.entries(file["path"])] == [
            listed_mtime_us
        ]

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads. It is never decompressed, regardless of its extension."""
        fs, fs_path = self._locate(path)
        return fs.open_input_file(fs_path)

    def read(self, path: str) -> bytes:
        """Read an entire file as bytes."""
        with self.open(path) as file:
            return file.read()

    def write(
        self, folder: str, paths: Sequence[str], contents: Sequence[bytes]
    ) -> None:
        """Atomically write each content to its path under the folder, so a killed task leaves no partial target."""
        fs, root = self._locate(folder)
        for parent in set(map(posixpath.dirname, paths)):
            fs.create_dir(posixpath.join(root, parent))
        temp_name = f".draft-{uuid.uuid4().hex}"
        if isinstance(fs, LocalFileSystem) and len(paths) > 1:
            _write_to_mounted_fs(root, posixpath.join(root, temp_name), paths, contents)
            return
        for path, content in zip(paths, contents):
            target = posixpath.join(root, path)
            write_path = (
                target
                if fs.type_name in _ATOMIC_UPLOAD_STORES
                else f"{posixpath.dirname(target)}/{temp_name}"
            )
            with fs.open_output_stream(write_path, compression=None) as stream:
                stream.write(content)
            if write_path != target:
                fs.move(write_path, target)

    def _locate(self, hadoop_path: str) -> tuple[FileSystem, str]:
        """Resolve a Hadoop path to a PyArrow file system and a path within it.

        Hadoop paths are not percent-encoded, so only the scheme and authority are parsed as a URI.
        """
        scheme, authority, path = re.fullmatch(
            r"(?s)(?:([\w+.-]+):(?://([^/]*))?)?(.*)", hadoop_path
        ).groups("")
        if scheme in ("", "file"):
            return LocalFileSystem(), path
        if (scheme, authority) not in self._stores:
            uri = f"{re.sub('^s3[an]$', 's3', scheme)}://{authority or '/'}"
            self._stores[scheme, authority] = FileSystem.from_uri(uri)
        fs, root = self._stores[scheme, authority]
        return fs, root.rstrip("/") + path


def _write_to_mounted_fs(
    root: str, staging_dir: str, paths: Sequence[str], contents: Sequence[bytes]
) -> None:
    """Write through a per-task staging folder to avoid contention, since creating a file locks its parent folder."""
    os.mkdir(staging_dir)
    temp_path = f"{staging_dir}/.draft"
    for path, content in zip(paths, contents):
        with open(temp_path, "wb") as file:
            file.write(content)
        os.replace(temp_path, posixpath.join(root, path).encode())
    os.rmdir(staging_dir)


def flat_map_files(
    rows: DataFrame,
    map_fn: Callable[[TaskFileSystem, dict], Iterable[dict]],
    added_schema: str = "",
) -> DataFrame:
    """Apply ``map_fn`` to each file or folder row and emit one copy of the row merged with each dict it yields.

    Args:
        map_fn: yields the column values to add or overwrite. Its module must be registered for pickling by value.
        added_schema: DDL schema of the new columns.
    """
    fields = [*rows.schema, *(StructType.fromDDL(added_schema) if added_schema else ())]
    schema = StructType(fields).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, buffer, buffer_size = TaskFileSystem(), [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for updates in map_fn(fs, row):
                buffer.append(row | updates)
                buffer_size += sum(
                    len(value)
                    for value in updates.values()
                    if isinstance(value, (str, bytes))
                )
                if len(buffer) >= _BATCH_ROWS or buffer_size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(map_batches, schema)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
