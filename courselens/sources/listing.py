"""Distributed file listing and reading on the executors.

Spark's file sources hold all paths on the driver, skip names that start with ``_`` or ``.``, and return no row for an
empty file. Here the listing is a regular DataFrame that includes every file. One task lists the root folder; the first
two levels of entries are then repartitioned, so a large subfolder does not skew a single task. On a mounted file
system the first task only streams the names, and the stat calls for size and modification time run across all tasks.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    substr,
)

from courselens.sources import storage
from courselens.sources.task_files import TaskFileSystem, flat_map_files

# Target bytes per task, and the cost of opening a file expressed as bytes read in the same time.
_TASK_BYTES = 64 * 2**20
_OPENING_BYTES = 16 * 2**10
_WILDCARD_PATTERN = re.compile(r"\*|\?|\[[^\]/]+\]|\{[^}/]*\}")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path``, ``length``, ``modified_at`` and ``relative_path`` of files at a path or glob."""
    return _list_matching_files(spark.range(0, 1, 1, 1).select(), path)


def watch_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a stream in which each micro-batch is a :func:`list_files` snapshot with a 1-based ``poll`` number."""
    polls = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return _list_matching_files(polls.selectExpr("value + 1 AS poll"), path)


def with_payloads(
    files: DataFrame, file_count: int, total_bytes: int, require_unchanged: bool = False
) -> DataFrame:
    """Add each listed file's content as ``payload``, or null if the file no longer exists.

    Args:
        file_count: number of files, used with ``total_bytes`` to choose the partition count.
        require_unchanged: also return null if, after the read, the file's ``modified_at`` differs from the listing.
    """
    repartitioned = repartition_by_size(
        files, total_bytes + file_count * _OPENING_BYTES, "path"
    )
    return flat_map_files(
        repartitioned,
        _read_payload_if_unchanged if require_unchanged else _read_payload,
        "payload binary",
    )


def repartition_by_size(
    rows: DataFrame, total_bytes: int, *partition_cols: str
) -> DataFrame:
    """Repartition small metadata rows by the size of the data they refer to, which Spark cannot estimate."""
    return rows.repartition(
        max(
            rows.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _TASK_BYTES,
        ),
        *partition_cols,
    )


def split_into_blocks(
    files: DataFrame, start_offset: Column, total_bytes: int, max_bytes: int
) -> DataFrame:
    """Explode each file from ``start_offset`` into repartitioned rows with ``block_no``, ``offset`` and ``limit``.

    The block size is even so that no UTF-16 code unit is split. A file with no remaining bytes gets one empty block.
    """
    block_bytes = max_bytes + max_bytes % 2
    offsets = sequence(
        start_offset,
        greatest(start_offset, col("length") - 1),
        lit(block_bytes).cast("long"),
    )
    blocks = files.select("*", posexplode(offsets).alias("block_no", "offset"))
    return repartition_by_size(
        blocks.withColumn("limit", least(col("offset") + block_bytes, "length")),
        total_bytes,
    )


def _list_matching_files(requests: DataFrame, path: str) -> DataFrame:
    root, pattern = _split_glob(requests.sparkSession, path)
    null_stats = [
        expr("bigint(NULL) AS length"),
        expr("timestamp(NULL) AS modified_at"),
    ]
    entries = flat_map_files(
        requests.select("*", lit(root).alias("path"), *null_stats), _list_one_level
    )
    for list_fn in (_list_one_level, _list_recursively):
        entries = flat_map_files(repartition_by_size(entries, 0, "path"), list_fn)
    files = entries.withColumn(
        "relative_path", substr("path", lit(len(root.rstrip("/")) + 2))
    )
    return files.filter(col("relative_path").rlike(pattern)) if pattern else files


def _split_glob(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Split a glob into the folder above its first wildcard and a regex for the rest (None for a literal path)."""
    path = storage.qualify_path(spark, path)
    if not (first_wildcard := _WILDCARD_PATTERN.search(path)) or storage.exists(
        spark, path
    ):
        return path, None
    root = path[: path.rindex("/", 0, first_wildcard.start())]
    literals = _WILDCARD_PATTERN.split(path[len(root) + 1 :])
    wildcards = _WILDCARD_PATTERN.findall(path)
    pattern = "".join(
        re.escape(text) + _wildcard_to_regex(wildcard)
        for text, wildcard in zip(literals, wildcards)
    )
    return root, rf"\A{pattern}{re.escape(literals[-1])}(?:/|\z)"


def _wildcard_to_regex(wildcard: str) -> str:
    if wildcard.startswith("{"):
        return f"(?:{'|'.join(map(re.escape, wildcard[1:-1].split(',')))})"
    return {"*": "[^/]*", "?": "[^/]"}.get(wildcard, wildcard.replace("[!", "[^"))


def _list_one_level(files: TaskFileSystem, entry: dict) -> Iterator[dict]:
    yield from files.skim(entry["path"]) if entry["length"] is None else [entry]


def _list_recursively(files: TaskFileSystem, entry: dict) -> Iterator[dict]:
    for child in _list_one_level(files, entry):
        yield from (
            _list_recursively(files, child) if child["length"] is None else [child]
        )


def _read_payload(files: TaskFileSystem, file: dict) -> Iterator[dict]:
    try:
        yield {"payload": files.read(file["path"])}
    except FileNotFoundError:
        yield {"payload": None}


def _read_payload_if_unchanged(files: TaskFileSystem, file: dict) -> Iterator[dict]:
    (result,) = _read_payload(files, file)
    yield result if files.is_as_listed(file) else {"payload": None}


cloudpickle.register_pickle_by_value(sys.modules[__name__])
