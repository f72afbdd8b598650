"""Read CSV exports with unknown encoding, separator and column order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    size,
    when,
)

from courselens.functions import csv_text, encodings
from courselens.settings import MAX_FILE_BYTES
from courselens.sources.csv_documents import Layout, explode_rows, with_header
from courselens.sources.files import read_files
from courselens.sources.large_exports import split_exports


def read_csv_exports(
    spark: SparkSession, path: str, layout: Layout, verbatim: bool = False
) -> DataFrame:
    """Read a single export or a folder of exports; see :func:`parse_export_rows` for the output.

    Files over ``MAX_FILE_BYTES`` are read in splits, which affects neither their rows nor whether they are rejected.
    """
    max_bytes = MAX_FILE_BYTES.of(spark)
    small_files, oversized_files, oversized_bytes = read_files(spark, path, max_bytes)
    rows = parse_export_rows(
        validate_exports(decode_exports(small_files), layout), layout, verbatim
    )
    for dialect, splits in (
        split_exports(oversized_files, oversized_bytes, max_bytes).items()
        if oversized_bytes
        else ()
    ):
        rows = rows.union(
            parse_export_rows(
                validate_exports(splits, layout), layout, verbatim, dialect
            )
        )
    return rows


def decode_exports(files: DataFrame) -> DataFrame:
    """Decode each ``payload``, adding ``encoding``, ``text``, ``separator`` and ``cut_short`` (unterminated quote)."""
    payload, text = col("payload"), col("text")
    return (
        files.withColumn("encoding", encodings.detect_encoding(payload))
        .withColumn("text", encodings.decode_text(payload, col("encoding")))
        .withColumns(
            {"separator": csv_text.detect_separator(text), "records_before": expr("0L")}
        )
        .withColumn("cut_short", csv_text.ends_inside_quotes(text, col("separator")))
    )


def detect_dialects(decoded: DataFrame) -> DataFrame:
    """Return each file's encoding, separator and column count, and whether it is readable."""
    separator = col("separator")
    header_fields = csv_text.split_fields(
        csv_text.first_record(col("text"), separator), separator
    )
    return decoded.select(
        "file_id",
        "encoding",
        encodings.has_byte_order_mark(col("payload"), col("encoding")).alias("has_bom"),
        when(separator == ",", "comma")
        .when(separator == "\t", "tab")
        .alias("separator"),
        array_size(header_fields).alias("column_count"),
        expr("separator IS NOT NULL AND NOT cut_short AS readable"),
    )


def validate_exports(decoded: DataFrame, layout: Layout) -> DataFrame:
    """Add each file's ``header`` and ``outcome``: 'unreadable', 'missing_columns' (see ``missing``) or 'loaded'."""
    missing_columns = array_except(lit(sorted(layout.values())), "header")
    outcome = when(isnull("missing"), "unreadable").when(
        size("missing") > 0, "missing_columns"
    )
    return (
        with_header(decoded)
        .withColumn(
            "missing",
            when(expr("separator IS NOT NULL AND NOT cut_short"), missing_columns),
        )
        .withColumn("outcome", outcome.otherwise("loaded"))
    )


def parse_export_rows(
    validated: DataFrame,
    layout: Layout,
    verbatim: bool = False,
    tidy: csv_text.Dialect | None = None,
) -> DataFrame:
    """Return the rows of loaded files, numbered per file by ``record_no``, plus a placeholder row per rejected file.

    ``outcome`` distinguishes data rows from rejected files; ``file_name`` and ``missing`` are set only for the latter.
    """
    is_loaded = col("outcome") == "loaded"
    annotated = validated.withColumns(
        {column: when(~is_loaded, col(column)) for column in ("file_name", "missing")}
    )
    passthrough_cols = ["outcome", "file_name", "missing", "file_id", "records_before"]
    rows = explode_rows(
        annotated,
        layout,
        passthrough_cols,
        is_loaded,
        outer=True,
        verbatim=verbatim,
        tidy=tidy,
    )
    return rows.withColumn("record_no", expr("records_before + record_no")).drop(
        "records_before"
    )


def count_records(validated: DataFrame) -> DataFrame:
    """Add each file's ``kept``, ``padded`` and ``skipped`` record counts, and its ``skipped_records``."""
    text = expr("if(outcome = 'loaded', text, NULL)")
    separator = col("separator")
    width = size("header")
    counts = {
        "kept": array_size(csv_text.records_within_width(text, separator, width)) - 1,
        "padded": array_size(csv_text.records_within_width(text, separator, width - 1)),
        "skipped": array_size("skipped_records"),
    }
    return validated.withColumn(
        "skipped_records", csv_text.records_exceeding_width(text, separator, width)
    ).withColumns({name: coalesce(count, expr("0L")) for name, count in counts.items()})
