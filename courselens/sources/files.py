"""Read raw files into DataFrames and write DataFrames as text files."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    expr,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    when,
)

from courselens.operators.windows import (
    WindowAggregate,
    fits_one_task,
    number_rows,
    with_window_aggregates,
)
from courselens.sources import storage
from courselens.sources.listing import list_files, with_payloads
from courselens.sources.scratch import (
    materialize,
    write_with_metrics,
    materialize_as_parquet,
)
from courselens.sources.tables import SCHEMAS, empty_table, is_parquet_table
from courselens.sources.task_files import TaskFileSystem

log = logging.getLogger(__name__)

_SEQUENCE_PREFIX_PATTERN = r"\A(-?\d{1,19})_"
# Matches tool artifacts: hidden folders, and hidden files without a document extension, such as markers and checksums.
_HIDDEN_FILE_PATTERN = r"(?i)(?:\A|/)[._][^/]*+(?:/|(?<!\.(?:csv|tsv|txt|html?))\z)"


class InputFiles(NamedTuple):
    """Input files with their ``file_id``, ``file_name``, ``path`` and ``length``, split by size.

    Attributes:
        opened: the files within the size limit, with their ``payload``.
        oversized: the files over the size limit.
        oversized_bytes: the total size of the oversized files.
    """

    opened: DataFrame
    oversized: DataFrame
    oversized_bytes: int


def read_files(
    spark: SparkSession, path: str, max_bytes: int | None = None
) -> InputFiles:
    """Read the files at a folder, glob pattern or single file path. Listing and reading run on the executors.

    Files are ordered by their sequence prefix, as in ``17_export.csv``, then by path; those without a prefix come
    last. A file's id is its sequence number or, if that is missing or taken, the next free number in this order.
    """
    within_limit = col("length") <= max_bytes if max_bytes else lit(True)
    size_metrics = {
        "bytes": F.sum(when(within_limit, col("length"))),
        "oversized": F.sum(when(~within_limit, col("length"))),
    }
    documents = list_files(spark, path).filter(
        ~col("relative_path").rlike(_HIDDEN_FILE_PATTERN)
    )
    file_metadata = documents.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "path", "length"
    )
    listing, metrics = write_with_metrics(file_metadata, materialize, **size_metrics)
    if not metrics["count"] and not storage.exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")
    numbered = _with_file_ids(listing, fits_one_task(spark, metrics["count"]))
    small_files = with_payloads(
        numbered.filter(within_limit), metrics["count"], metrics["bytes"] or 0
    )
    missing_file_error = raise_error(
        concat("path", lit(" has vanished while it was being loaded"))
    )
    payloads = small_files.withColumn(
        "payload", coalesce("payload", missing_file_error)
    )
    return InputFiles(
        payloads, numbered.filter(~within_limit), metrics["oversized"] or 0
    )


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read saved pages as ``page_id`` and ``html`` from whole UTF-8 files or a Parquet table."""
    if is_parquet_table(spark, path):
        return spark.read.schema(SCHEMAS["filter_pages"]).parquet(path)
    files = read_files(spark, path).opened
    return files.selectExpr(
        "file_id AS page_id", "make_valid_utf8(CAST(payload AS string)) AS html"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line_text`` from UTF-8 text or a Parquet table. A missing path is read as empty."""
    if not storage.exists(spark, path):
        log.warning("%s does not exist; reading it as empty", path)
        return empty_table(spark, SCHEMAS["roster_lines"])
    if is_parquet_table(spark, path):
        return spark.read.schema(SCHEMAS["roster_lines"]).parquet(path)
    lines = spark.read.text(path).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS id",
        "value AS line_text",
    )
    return number_rows(
        lines, ["file_path", "file_block_start", "id"], "line_no"
    ).select("line_no", "line_text")


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition documents across all cores before expensive parsing, unless there are enough partitions already."""
    cores = documents.sparkSession.sparkContext.defaultParallelism
    return (
        documents
        if documents.rdd.getNumPartitions() >= cores
        else documents.repartition(cores)
    )


def write_lines(
    df: DataFrame, line_col: Column | str, sort_cols: Sequence[str], path: str
) -> int:
    """Write one UTF-8 line per row and return the line count. Reading part files by name preserves the sort order."""
    _, metrics = write_with_metrics(
        df.orderBy(*sort_cols).select(line_col), lambda lines: lines.write.text(path)
    )
    return metrics["count"]


def write_files(
    files: DataFrame, folder: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write each row's ``content`` to its relative ``path`` under the folder.

    Spark's built-in writers cannot set file names. Each file is written atomically and task retries are idempotent,
    so losing an executor is safe.

    Returns:
        The rows with ``content`` replaced by its size in ``bytes``, and a dict of ``count`` and the requested metrics.
    """
    root = storage.qualify_path(files.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = TaskFileSystem()
        for batch in batches:
            fs.write(root, batch["path"].to_pylist(), batch["content"].to_pylist())
            yield batch.drop_columns("content")

    files_with_size = files.withColumns(
        {"content": col("content").cast("binary"), "bytes": octet_length("content")}
    )
    written = files_with_size.mapInArrow(
        write_batches, files_with_size.drop("content").schema
    )
    return write_with_metrics(
        written, lambda df: materialize_as_parquet(df, "written"), **metrics
    )


def write_small_file(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Atomically write or replace a small file, so that readers see either the old or the new text."""
    TaskFileSystem().write(storage.qualify_path(spark, folder), [name], [text.encode()])


def read_small_file(spark: SparkSession, folder: str, name: str) -> str:
    """Read a small file as text."""
    return (
        TaskFileSystem().read(f"{storage.qualify_path(spark, folder)}/{name}").decode()
    )


def _with_file_ids(listing: DataFrame, known_small: bool) -> DataFrame:
    """Assign strictly increasing ids: the row number plus the running maximum of (sequence number - row number)."""
    with_sequence = listing.withColumn(
        "file_id",
        regexp_extract("file_name", _SEQUENCE_PREFIX_PATTERN, 1).try_cast("long"),
    )
    numbered = number_rows(
        with_sequence,
        [asc_nulls_last("file_id"), "path"],
        "place",
        known_small=known_small,
    )
    with_offset = with_window_aggregates(
        numbered,
        [],
        known_small,
        ahead=WindowAggregate(F.max, expr("file_id - place"), ("place",)),
    )
    return with_offset.withColumn("file_id", expr("place + coalesce(ahead, 0)")).drop(
        "place", "ahead"
    )
