"""Parse a DataFrame of CSV documents, each with its own header, into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    isnull,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    transform,
    when,
)

from courselens.functions import csv_text
from courselens.functions.text import strip

# Maps each output column to its header name in the exports.
Layout = Mapping[str, str]

DOWNLOAD_LAYOUT: Layout = {
    "academic_year": "Academic Year",
    "course": "Course Listing",
    "measure_name": "Measure Names",
    "measure_value": "Measure Values",
}
GRADE_LAYOUT: Layout = {**DOWNLOAD_LAYOUT, "instructor": "Professor"}
SURVEY_LAYOUT: Layout = {
    "course": "Subject + Catalog",
    "course_name": "Course Name",
    "instructor_raw": "Instructor Name",
    "excellent": "Excellent",
    "very_good": "Very Good",
    "good": "Good",
    "fair": "Fair",
    "poor": "Poor",
}

_RECORDS_PER_ORIGIN = 10**15


def with_header(documents: DataFrame) -> DataFrame:
    """Add ``header``: the trimmed column names in the first record of ``text``, split on the row's ``separator``."""
    separator = col("separator")
    fields = csv_text.split_fields(col("header"), separator)
    return documents.withColumn(
        "header", csv_text.first_record(col("text"), separator)
    ).withColumn(
        "header", transform(fields, lambda field: strip(csv_text.unquote(field)))
    )


def is_malformed() -> Column:
    """Return whether a document has an unterminated quote or a record with more fields than its header."""
    return ~csv_text.is_well_formed(col("text"), col("separator"), size("header"))


def data_records() -> Column:
    """Return a document's data records, excluding those with more fields than the header."""
    records = csv_text.records_within_width(
        col("text"), col("separator"), size("header")
    )
    return F.slice(records, 2, octet_length("text"))


def explode_rows(
    documents: DataFrame,
    layout: Layout,
    passthrough_cols: Sequence[str],
    is_accepted: Column,
    outer: bool = False,
    verbatim: bool = False,
    tidy: csv_text.Dialect | None = None,
) -> DataFrame:
    """Explode accepted documents into one row per data record, with ``record_no`` and the layout's string columns.

    A cell is null if it holds a missing value, the record is too short or the header lacks the column. For duplicate
    header names, the first is used. With ``outer``, a document with no records produces one row of nulls. With
    ``verbatim``, only an unquoted empty field counts as missing. If all documents share a dialect and only quote
    whole fields, passing that dialect as ``tidy`` enables a fast path with identical results.
    """
    positions = array(
        *[array_position("header", name) for name in layout.values()]
    ).cast("array<int>")
    exploded = (posexplode_outer if outer else posexplode)(
        when(is_accepted, data_records())
    )
    records = documents.withColumn("positions", positions).select(
        *passthrough_cols, "separator", "positions", exploded.alias("index", "record")
    )
    fields = csv_text.split_fields(col("record"), col("separator"))
    unquote_steps = (
        [csv_text.null_if_empty, csv_text.unquote] if verbatim else [csv_text.unquote]
    )
    if tidy:
        records = records.withColumn(
            "parsed", csv_text.parse_well_formed_record(col("record"), tidy)
        )
        fallback_fields = transform(
            fields, lambda field: csv_text.unquote(csv_text.null_if_empty(field))
        )
        fields = when(isnull("parsed"), fallback_fields).otherwise(
            expr("array(parsed.*)")
        )
        unquote_steps = []
    cell_exprs = [
        f"get(fields, positions[{index}] - 1) AS `{column}`"
        for index, column in enumerate(layout)
    ]
    cells = records.withColumn("fields", fields).selectExpr(
        *passthrough_cols, "index + 1L AS record_no", *cell_exprs
    )
    for step in (
        unquote_steps if verbatim else [*unquote_steps, csv_text.null_if_missing]
    ):
        cells = cells.withColumns({column: step(col(column)) for column in layout})
    return cells


def with_source_order(df: DataFrame, origin_col: str) -> DataFrame:
    """Add ``src_seq``, an ordering key packed from ``origin_col`` and ``record_no`` without requiring a sort."""
    return df.withColumn(
        "src_seq",
        col(origin_col).cast("decimal(19,0)") * _RECORDS_PER_ORIGIN + col("record_no"),
    )
