"""File system helpers built on the Hadoop FileSystem API, so they work on any storage that Spark can read."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from itertools import islice

from pyspark.sql import SparkSession

# A delete callback for each folder created by this run. The library cannot delete any other path.
_cleanup_callbacks: dict[str, Callable[[], bool]] = {}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. A path without a scheme resolves to the cluster's default file system."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetching the array as a single string, '{<folder>/a,<folder>/b}', saves several JVM calls per name.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return [
        entry[:-1] for entry in listing.split(f"{qualify_path(spark, folder)}/")[1:]
    ]


def list_first_names(spark: SparkSession, folder: str, limit: int) -> list[str]:
    """Return up to ``limit`` names from a folder that may be too large to list in full on the driver."""
    return [
        status.getPath().getName()
        for status in islice(_iter_file_statuses(spark, folder), limit)
    ]


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the leading bytes of a file, or of the first Spark-readable file under a folder; empty if there is none."""
    for status in _iter_file_statuses(spark, path):
        entry_path = status.getPath()
        if (name := entry_path.getName()).startswith(("_", ".")) or ":" in name:
            continue
        if status.isFile():
            with closing(_locate(spark, path)[0].open(entry_path)) as stream:
                return bytes(stream.readNBytes(num_bytes))
        if first_bytes := read_first_bytes(spark, entry_path.toString(), num_bytes):
            return first_bytes
    return b""


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder within one file system. The target must not already exist."""
    (fs, source_path), (_, target_path) = _locate(spark, source), _locate(spark, target)
    if not (fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)):
        raise OSError(f"cannot rename {source} to {target}")


def create_owned_folder(spark: SparkSession, path: str) -> str:
    """Create a folder that this run is allowed to delete and return its path. Fails if the path already exists."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"cannot make a new folder {path}")
    _cleanup_callbacks[qualify_path(spark, path)] = lambda: fs.delete(hadoop_path, True)
    return path


def delete_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder only if :func:`create_owned_folder` created it in this run, and return whether it was deleted."""
    delete_fn = _cleanup_callbacks.pop(qualify_path(spark, path), None)
    return delete_fn is not None and delete_fn()


@contextmanager
def temporary_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a new folder and delete it when the context exits."""
    create_owned_folder(spark, path)
    try:
        yield path
    finally:
        delete_if_owned(spark, path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path, False).close()


def _iter_file_statuses(spark: SparkSession, path: str) -> Iterator:
    """Yield file statuses lazily. Remote stores paginate listings, so stopping early skips the remaining pages."""
    fs, hadoop_path = _locate(spark, path)
    statuses = fs.listStatusIterator(hadoop_path) if fs.exists(hadoop_path) else None
    while statuses is not None and statuses.hasNext():
        yield statuses.next()


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
