"""Validate the master grade table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from courselens.operators.quality import INVALID_STATUSES, classify_grade_rows
from courselens.sources import commits
from courselens.sources.scratch import materialize


def validate_grades(grades_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine invalid rows with their validation status (``fate``), and count rows per department and status.

    A single aggregation does both: valid rows are reduced to counts, while each invalid row forms its own group.
    """
    invalid_row = when(
        col("fate").isin(*INVALID_STATUSES), struct(*grades_df.columns)
    ).alias("faulty_row")
    counts_df = materialize(
        classify_grade_rows(grades_df)
        .groupBy("dept", "fate", invalid_row)
        .agg(count("*").alias("row_count"), F.min("src_seq").alias("first_seq"))
    )
    commits.append_rows(
        counts_df.filter("faulty_row IS NOT NULL").select("faulty_row.*", "fate"),
        quarantine_path,
        replace=True,
    )
    return counts_df.groupBy("dept", "fate").agg(
        F.sum("row_count").alias("row_count"), F.min("first_seq").alias("first_seq")
    )
