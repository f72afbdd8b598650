"""The append-only master grade table, which stores each row's precedence as ``src_seq``.

Seed rows come first, then fetched responses ordered by id, then downloads ordered by arrival number or, if they have
none, by modification time. A row's ``src_seq`` is derived only from its source, so it does not depend on how rows
are batched or on the order in which they are appended.

Appended rows are partitioned by feed and arrival range. To skip existing rows, an append reads only the batches
whose range overlaps its own. New arrivals overlap none, and late arrivals overlap only the neighbouring batches.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    pmod,
    raise_error,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from courselens.operators.joins import lookup_join
from courselens.sources import arrivals, commits, storage
from courselens.sources.arrivals import Span
from courselens.sources.csv_documents import GRADE_LAYOUT
from courselens.sources.tables import empty_table

# Appended rows also record their source response or downloaded file.
MASTER_SCHEMA = (
    f"src_seq decimal(38, 0), {', '.join(f'{column} string' for column in GRADE_LAYOUT)}, "
    "response_id bigint, file_id bigint, path string, record_no bigint"
)
# The feeds, in order of precedence.
FEEDS = RESPONSES, NUMBERED_DOWNLOADS, TIMED_DOWNLOADS = (
    "responses",
    "numbered-downloads",
    "timed-downloads",
)
DOWNLOAD_FEEDS = (NUMBERED_DOWNLOADS, TIMED_DOWNLOADS)
# Range reserved in src_seq for a document's record numbers, and again for documents that share an arrival number.
_SEQ_MULTIPLIER = 10**9
_VERBATIM_MARKER = "_verbatim"


def read_master(spark: SparkSession, folder: str) -> DataFrame:
    """Read the master table, or return an empty DataFrame if it does not exist yet."""
    return arrivals.read(
        spark,
        [*commits.list_live_commits(spark, folder), _appended_path(folder)],
        MASTER_SCHEMA,
    )


def read_arrivals(spark: SparkSession, folder: str, span: Span) -> DataFrame:
    """Read one feed's rows within a range of arrival numbers, pruning batches outside the range."""
    rows = arrivals.read(
        spark,
        arrivals.batches_within(spark, _appended_path(folder), span),
        MASTER_SCHEMA,
    )
    first_base, last_base = (
        _base_src_seq(span.feed, lit(bound), lit(0))
        for bound in (span.first, span.last)
    )
    return rows.filter(
        col("src_seq").between(first_base, last_base + _SEQ_MULTIPLIER**2 - 1)
    )


def has_appends(spark: SparkSession, folder: str) -> bool:
    """Return whether any feed has been appended to the master table in the folder."""
    return any(
        storage.exists(spark, f"{_appended_path(folder)}/{feed}") for feed in FEEDS
    )


def master_exists(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains a master table."""
    return has_appends(spark, folder) or bool(commits.list_live_commits(spark, folder))


def seed_master(grade_rows: DataFrame, folder: str) -> None:
    """Initialise the master table from existing grade rows, unless it already exists."""
    if not master_exists(grade_rows.sparkSession, folder):
        commits.append_rows(_align_to_master_schema(grade_rows), folder)


def append_responses(rows: DataFrame, folder: str, span: Span) -> int:
    """Idempotently append the rows of complete responses and return the number of new rows.

    Args:
        rows: grade rows with their ``response_id`` and ``record_no``.
        span: the range of those ids in the ``RESPONSES`` feed. A row outside it fails the append.
    """
    return _append_rows(
        rows.withColumn("path", lit(None).cast("string")),
        folder,
        span,
        col("response_id"),
        lit(0),
    )


def append_downloads(
    rows: DataFrame, folder: str, span: Span, dedupe_by_row: bool = False
) -> int:
    """Idempotently append the rows of downloads and return the number of new rows.

    Args:
        rows: grade rows with their ``record_no``, ``path``, ``modified_at`` and a nullable, non-unique ``file_id``.
        dedupe_by_row: check whether each row already exists, not just the first of each download. Required when a
            download spans several partitions, because an interrupted append may have written only some of its rows.
    """
    return _append_rows(
        rows,
        folder,
        span,
        download_arrival_number(span.feed),
        _download_tiebreaker(),
        dedupe_by_row,
    )


def with_ingested_counts(
    downloads: DataFrame, folder: str, spans: Iterable[Span]
) -> DataFrame:
    """Add ``records_held``, the number of master rows ingested from each download. Only the given spans are read."""
    spark = downloads.sparkSession
    span_dfs = [read_arrivals(spark, folder, span) for span in spans]
    rows = reduce(DataFrame.union, span_dfs, empty_table(spark, MASTER_SCHEMA))
    counts = rows.groupBy(expr("src_seq - record_no AS arrival"), "path").agg(
        count("*").alias("records_held")
    )
    base_seq = coalesce(
        *[
            _base_src_seq(feed, download_arrival_number(feed), _download_tiebreaker())
            for feed in DOWNLOAD_FEEDS
        ]
    )
    joined = downloads.withColumn("arrival", base_seq).join(
        counts, ["arrival", "path"], "left"
    )
    return joined.select(
        *downloads.columns, zeroifnull("records_held").alias("records_held")
    )


def download_range_aggregates() -> dict[str, Column]:
    """Return aggregates for the min and max arrival number of each download feed; both are null for an empty feed."""
    return {
        feed: array(
            F.min(download_arrival_number(feed)), F.max(download_arrival_number(feed))
        )
        for feed in DOWNLOAD_FEEDS
    }


def download_arrival_number(feed: str) -> Column:
    """Return a download's arrival number in the given feed, or null if it belongs to the other download feed."""
    return (
        col("file_id")
        if feed == NUMBERED_DOWNLOADS
        else when(isnull("file_id"), unix_micros("modified_at"))
    )


def write_grade_csv(grade_rows: DataFrame, path: str) -> None:
    """Export grade rows as CSV in ``src_seq`` order, for spreadsheets and other tools that cannot read Parquet.

    Only nulls are written as unquoted empty fields. A marker file in the folder records this, so the loader can
    preserve strings such as 'N/A' that mean a missing value in other exports.
    """
    export_cols = [col(column).alias(name) for column, name in GRADE_LAYOUT.items()]
    grade_rows.orderBy("src_seq").select(*export_cols).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    storage.create_marker(grade_rows.sparkSession, f"{path}/{_VERBATIM_MARKER}")


def is_generated_export(spark: SparkSession, path: str) -> bool:
    """Return whether the path or its parent folder was written by :func:`write_grade_csv`."""
    folders = (path, path.rpartition("/")[0] or ".")
    return any(
        storage.exists(spark, f"{folder}/{_VERBATIM_MARKER}") for folder in folders
    )


def _appended_path(folder: str) -> str:
    return f"{folder}/appended"


def _download_tiebreaker() -> Column:
    return pmod(xxhash64("path", "modified_at"), _SEQ_MULTIPLIER)


def _base_src_seq(feed: str, arrival_no: Column, tiebreaker: Column) -> Column:
    """Return the ``src_seq`` immediately before a document's first record."""
    return (
        (expr(f"{(FEEDS.index(feed) + 1) * 2**64}BD") + arrival_no) * _SEQ_MULTIPLIER
        + tiebreaker
    ) * _SEQ_MULTIPLIER


def _append_rows(
    rows: DataFrame,
    folder: str,
    span: Span,
    arrival_no: Column,
    tiebreaker: Column,
    dedupe_by_row: bool = False,
) -> int:
    validated_no = when(
        arrival_no.between(span.first, span.last), arrival_no
    ).otherwise(raise_error(f"a row is outside {span}"))
    subspans = arrivals.occupied_spans(rows, validated_no, _appended_path(folder), span)
    rows = rows.withColumn(
        "arrival", _base_src_seq(span.feed, validated_no, tiebreaker)
    )
    return sum(
        _append_new_rows(
            rows.filter(validated_no.between(subspan.first, subspan.last)),
            folder,
            subspan,
            dedupe_by_row,
        )
        for subspan in subspans
    )


def _append_new_rows(
    rows: DataFrame, folder: str, span: Span, dedupe_by_row: bool
) -> int:
    spark = rows.sparkSession
    rows = rows.drop("modified_at")
    if arrivals.batches_within(spark, _appended_path(folder), span):
        existing_keys = read_arrivals(spark, folder, span).selectExpr(
            "src_seq - record_no AS arrival", "path", "record_no"
        )
        if not dedupe_by_row:
            existing_keys = existing_keys.filter("record_no = 1").drop("record_no")
        rows = lookup_join(rows, existing_keys, existing_keys.columns, "left_anti")
    new_rows = rows.withColumn("src_seq", expr("arrival + record_no")).drop("arrival")
    return arrivals.append(
        _align_to_master_schema(new_rows), _appended_path(folder), span
    )


def _align_to_master_schema(rows: DataFrame) -> DataFrame:
    return empty_table(rows.sparkSession, MASTER_SCHEMA).unionByName(
        rows, allowMissingColumns=True
    )
