"""Data quality checks for records that the catalog silently drops, keeps or assumes to be valid."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from courselens.functions.names import extract_department, has_department
from courselens.functions.numbers import (
    parse_number,
    parse_percentage,
    round_to_millionths,
)
from courselens.functions.text import strip
from courselens.operators.grades import GRADE_KEY, LETTER_MEASURES, parse_grade_values
from courselens.operators.grouping import aggregate_in_slices
from courselens.operators.joins import (
    join_group_aggregates,
    lookup_join,
    apply_bloom_filter,
)
from courselens.operators.surveys import (
    ANSWERS,
    with_instructor_name,
    count_title_usage,
)
from courselens.settings import DEFAULT_RULES, RatingRules
from courselens.sources.scratch import materialize_as_parquet

INVALID_STATUSES = ("no_value", "no_department", "no_instructor", "not_a_number")
_VALID_TOTAL_RANGE = (97, 103)


def classify_grade_rows(grade_rows: DataFrame) -> DataFrame:
    """Add ``dept`` and the ``fate`` status: 'counted' if the row contributes to a GPA, else the first exclusion reason."""
    # Only rows with a duplicate key can be superseded, so keeping just those keys keeps the lookup side small.
    duplicate_aggs = [F.min("src_seq").alias("kept_seq"), count("*").alias("copies")]
    non_null_rows = join_group_aggregates(
        grade_rows.filter("measure_value IS NOT NULL"),
        GRADE_KEY,
        duplicate_aggs,
        "copies > 1",
        "src_seq",
    )
    all_rows = non_null_rows.unionByName(
        grade_rows.filter("measure_value IS NULL"), allowMissingColumns=True
    )
    status = (
        when(isnull("measure_value"), "no_value")
        .when(expr("src_seq > kept_seq"), "superseded")
        .when(isnull("dept"), "no_department")
        .when(isnull("instructor"), "no_instructor")
        .when(
            ~coalesce("measure_name", lit("")).isin(*LETTER_MEASURES.values()),
            "other_measure",
        )
        .when(parse_number(col("measure_value")).isNull(), "not_a_number")
        .otherwise("counted")
    )
    return (
        all_rows.withColumn("dept", extract_department("course"))
        .withColumn("fate", status)
        .drop("kept_seq", "copies")
    )


def find_grade_conflicts(grade_rows: DataFrame) -> DataFrame:
    """Return the grade keys with conflicting values, along with the retained value and the latest one.

    '12' and '12.0' are treated as equal, as are all non-numeric strings. A first pass over hashed keys finds the few
    candidate conflicts, so that only their rows and a few false positives are shuffled in full and checked in detail.
    """
    parsed_rows = parse_grade_values(grade_rows).withColumn(
        "key_hash", xxhash64(*GRADE_KEY)
    )
    # NaN sorts above all numbers and equals itself, so it works as a sentinel for non-numeric values.
    comparable_value = coalesce("value", lit(float("nan")))
    has_conflict = (F.min(comparable_value) < F.max(comparable_value)).alias("varies")
    conflict_flags = aggregate_in_slices(
        parsed_rows.select("key_hash", "value"),
        ["key_hash"],
        ["key_hash"],
        has_conflict,
    )
    candidate_hashes = materialize_as_parquet(
        conflict_flags.filter("varies").select("key_hash"), "suspects"
    )
    seq_and_value = struct("src_seq", "measure_value")
    return (
        lookup_join(
            apply_bloom_filter(parsed_rows, candidate_hashes, "key_hash"),
            candidate_hashes,
            ["key_hash"],
            "left_semi",
        )
        .groupBy(*GRADE_KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct(comparable_value).alias("distinct_values"),
            F.min(seq_and_value).alias("kept"),
            F.max(seq_and_value).alias("latest"),
        )
        .filter("distinct_values > 1")
        .selectExpr(
            *GRADE_KEY,
            "row_count",
            "distinct_values",
            "kept.src_seq AS kept_seq",
            "kept.measure_value AS kept_text",
            "latest.src_seq AS latest_seq",
            "latest.measure_value AS latest_text",
        )
    )


def summarise_survey_quality(survey_rows: DataFrame) -> DataFrame:
    """Count survey rows per department that are duplicates, lack an instructor, fail to parse or total far from 100%."""
    content_cols = ("course", "course_name", "instructor_raw", *ANSWERS)
    deduplicated = survey_rows.groupBy(*content_cols).agg(count("*").alias("copies"))
    percentages = {f"{answer}_share": parse_percentage(answer) for answer in ANSWERS}
    total = round_to_millionths(
        reduce(add, (coalesce(col_name, lit(0.0)) for col_name in percentages))
    )
    issue_conditions = {
        "nameless": isnull("instructor_raw"),
        "unparsable": reduce(
            or_,
            (
                expr(f"{answer} IS NOT NULL AND {answer}_share IS NULL")
                for answer in ANSWERS
            ),
        ),
        "off_total": ~total.between(*_VALID_TOTAL_RANGE),
    }
    return (
        deduplicated.withColumns(percentages)
        .groupBy(extract_department("course").alias("dept"))
        .agg(
            F.sum("copies").alias("row_count"),
            expr("sum(copies - 1) AS repeated"),
            *[
                F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
                for name, condition in issue_conditions.items()
            ],
        )
    )


def find_title_variants(survey_rows: DataFrame) -> DataFrame:
    """Return the courses whose published title (from their first survey row) differs from their most frequent title."""
    non_null_filter = "FILTER (WHERE course_name IS NOT NULL)"
    return (
        count_title_usage(survey_rows)
        .groupBy("course")
        .agg(
            expr("coalesce(min_by(course_name, first_seq), '') AS published_title"),
            expr(
                f"min_by(course_name, struct(-uses, first_seq)) {non_null_filter} AS usual_title"
            ),
            expr(f"max(uses) {non_null_filter} AS usual_count"),
            count("course_name").alias("title_count"),
            F.sum("uses").alias("row_count"),
        )
        .filter("usual_title != published_title")
    )


def reconcile_names(
    roster_lines: DataFrame,
    grade_rows: DataFrame,
    survey_rows: DataFrame,
    rules: RatingRules = DEFAULT_RULES,
) -> DataFrame:
    """Count each exact name's occurrences in the roster, grades and surveys, and flag whether it has a catalog page."""
    in_catalog = has_department("course")
    occurrences = (
        roster_lines.select(
            strip("line_text").alias("instructor"),
            lit("roster").alias("source"),
            lit(False),
        )
        .filter("instructor != ''")
        .union(
            grade_rows.select(
                "instructor", lit("grade"), isnotnull("measure_value") & in_catalog
            )
        )
        .union(
            with_instructor_name(survey_rows, rules).select(
                "instructor", lit("survey"), in_catalog
            )
        )
        .toDF("instructor", "source", "in_hierarchy")
    )
    source_counts = [
        expr(f"count_if(source = '{source}') AS {source}_count")
        for source in ("roster", "grade", "survey")
    ]
    named_rows = occurrences.filter("instructor IS NOT NULL")
    return named_rows.groupBy("instructor").agg(
        *source_counts, bool_or("in_hierarchy").alias("searchable")
    )
