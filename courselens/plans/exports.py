"""Load raw CSV exports into tables and audit rejected files and records."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from courselens.operators.windows import number_rows
from courselens.sources import commits, exports, master
from courselens.sources.csv_documents import GRADE_LAYOUT, SURVEY_LAYOUT, Layout
from courselens.sources.files import repartition_for_parsing
from courselens.sources.scratch import (
    materialize,
    write_with_metrics,
    new_scratch_path,
    temporary_scratch,
)

log = logging.getLogger(__name__)

DATASET_LAYOUTS = {"grades": GRADE_LAYOUT, "surveys": SURVEY_LAYOUT}
# Maximum number of rejected files to log individually.
_MAX_LOGGED_REJECTIONS = 10_000


def load_exports(
    spark: SparkSession, source: str, output: str, layout: Layout
) -> DataFrame:
    """Load an export file or folder as string columns, overwriting the table in ``output``.

    ``file_id`` and ``record_no`` preserve the source order. Files that are unreadable or missing a layout column
    are skipped with a warning. Files are parsed only once: a single write stores both data rows and rejections,
    distinguished by ``outcome``.
    """
    records_df = exports.read_csv_exports(
        spark, source, layout, verbatim=master.is_generated_export(spark, source)
    )
    is_rejected = col("outcome") != "loaded"
    with commits.commit(spark, output, replace=True) as path:
        _, metrics = write_with_metrics(
            records_df,
            lambda df: df.write.parquet(path),
            any_rejected=bool_or(is_rejected),
        )
    stored_df = spark.read.schema(records_df.schema).parquet(path)
    if metrics["any_rejected"]:
        _log_rejections(
            stored_df.filter(is_rejected)
            .select("file_id", "file_name", "missing")
            .distinct(),
            path,
        )
    return filter_data_rows(stored_df).select("file_id", "record_no", *layout)


def filter_data_rows(df: DataFrame) -> DataFrame:
    """Drop the placeholder rows that :func:`load_exports` writes for files that produced no records."""
    return df.filter("record_no IS NOT NULL")


def import_master(
    spark: SparkSession, source: str, master_folder: str, layout: Layout = GRADE_LAYOUT
) -> None:
    """Initialize a master table from existing CSV grades, preserving their order, so new grades can be appended."""
    if master.master_exists(spark, master_folder):
        raise FileExistsError(f"{master_folder} already holds a master table")
    with temporary_scratch(spark):
        records_df = load_exports(
            spark, source, new_scratch_path(spark, "exports"), layout
        )
        numbered_df = number_rows(records_df, ["file_id", "record_no"], "src_seq")
        master.seed_master(numbered_df.select("src_seq", *layout), master_folder)


def audit_exports(
    files_df: DataFrame,
    quarantine_path: str,
    layouts: Mapping[str, Layout] = DATASET_LAYOUTS,
) -> DataFrame:
    """Count the kept, padded and skipped records per file, and quarantine rejected files and skipped records.

    Args:
        files_df: one row per file, with ``file_id``, ``dataset``, ``file_name`` and ``payload`` columns.
    """
    decoded_df = exports.decode_exports(repartition_for_parsing(files_df))
    validated_dfs = [
        exports.validate_exports(
            decoded_df.filter(col("dataset") == dataset), layouts[dataset]
        )
        for dataset in layouts
    ]
    report_cols = [
        "file_id",
        "dataset",
        "outcome",
        "missing",
        "kept",
        "padded",
        "skipped",
    ]
    audit_df = materialize(
        exports.count_records(reduce(DataFrame.union, validated_dfs)).selectExpr(
            *report_cols,
            "file_name",
            "skipped_records",
            "if(outcome = 'loaded', NULL, payload) AS payload",
        )
    )
    file_cols = ("file_id", "file_name")
    rejected_files_df = audit_df.filter("outcome != 'loaded'").selectExpr(
        *file_cols, "outcome AS reason", "payload"
    )
    skipped_records_df = audit_df.selectExpr(
        *file_cols, "'too_many_fields' AS reason", "explode(skipped_records) AS record"
    )
    commits.append_rows(
        rejected_files_df.unionByName(skipped_records_df, allowMissingColumns=True),
        quarantine_path,
        replace=True,
    )
    return audit_df.select(*report_cols)


def _log_rejections(rejected_df: DataFrame, table_path: str) -> None:
    for file in (
        logged_files := rejected_df.orderBy("file_id").take(_MAX_LOGGED_REJECTIONS)
    ):
        reason = (
            f"it lacks the columns {file.missing}"
            if file.missing
            else "it is not readable as CSV"
        )
        log.warning("rejected export %s: %s", file.file_name, reason)
    if len(logged_files) == _MAX_LOGGED_REJECTIONS:
        log.warning(
            "%d exports were rejected in all; %s lists every one",
            rejected_df.count(),
            table_path,
        )
