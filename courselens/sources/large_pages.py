"""Read saved pages of any size for regex extraction, split so that no match spans two splits."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from courselens.settings import MAX_FILE_BYTES
from courselens.sources.files import read_files, read_pages
from courselens.sources.listing import split_into_blocks
from courselens.sources.tables import is_parquet_table
from courselens.sources.task_files import TaskFileSystem, flat_map_files

# Read size when scanning for a boundary, and the maximum lookbehind of a boundary pattern.
_PEEK_BYTES, _BEHIND_BYTES = 1 << 16, 64


def read_page_splits(spark: SparkSession, path: str, boundary: str) -> DataFrame:
    """Like :func:`read_pages`, but split files over ``MAX_FILE_BYTES`` into rows, each with a ``start`` byte offset.

    Each task locates its own split boundaries, so no text is shuffled. A range without a boundary is not split.

    Args:
        boundary: a zero-width regex that matches, immediately after ASCII text, wherever a page may be split.
    """
    if is_parquet_table(spark, path):
        return read_pages(spark, path).withColumn("start", expr("0L"))
    max_bytes = MAX_FILE_BYTES.of(spark)
    small_files, oversized_files, oversized_bytes = read_files(spark, path, max_bytes)
    splits = small_files.selectExpr("file_id", "payload", "0L AS start")
    if oversized_bytes:
        blocks = split_into_blocks(
            oversized_files, expr("0L"), oversized_bytes, max_bytes
        )
        oversized_splits = flat_map_files(
            blocks,
            partial(_read_split, re.compile(boundary.encode())),
            "payload binary, start long",
        )
        splits = splits.union(oversized_splits.select(*splits.columns))
    return splits.selectExpr(
        "file_id AS page_id",
        "make_valid_utf8(CAST(payload AS string)) AS html",
        "start",
    )


def _read_split(
    boundary: re.Pattern[bytes], files: TaskFileSystem, block: dict
) -> Iterator[dict]:
    """Yield the bytes from a block's first boundary to the first boundary after the block, or nothing if it has none."""
    with files.open(block["path"]) as page_file:
        if page_file.size() != block["length"]:
            raise OSError(f"{block['path']} has changed while it was being loaded")
        start = (
            _find_next_boundary(page_file, boundary, block["offset"], block["limit"])
            if block["block_no"]
            else 0
        )
        if start < block["limit"]:
            end = _find_next_boundary(
                page_file, boundary, block["limit"], block["length"]
            )
            yield {"payload": page_file.read_at(end - start, start), "start": start}


def _find_next_boundary(
    page_file: pa.NativeFile, boundary: re.Pattern[bytes], offset: int, limit: int
) -> int:
    """Return the position of the first boundary at or after ``offset``, or ``limit`` if there is none before it."""
    for start in range(offset, limit, _PEEK_BYTES):
        buffer_start = max(start - _BEHIND_BYTES, 0)
        if match := boundary.search(
            page_file.read_at(
                min(start + _PEEK_BYTES, limit) - buffer_start, buffer_start
            ),
            start - buffer_start,
        ):
            return buffer_start + match.start()
    return limit


cloudpickle.register_pickle_by_value(sys.modules[__name__])
