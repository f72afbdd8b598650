"""Grade distributions and GPAs computed from the master grade table.

The master table is append-only and in long format: one row per year, course, measure and instructor, with the student
count as a string. A *pair* is one instructor in one course, and an *offering* is a pair in one year.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, grouping, isnotnull, min_by, when

from courselens.functions.names import extract_department, has_department
from courselens.functions.numbers import parse_number, safe_divide
from courselens.operators.grouping import aggregate_in_slices
from courselens.settings import DEFAULT_RULES, RatingRules

GRADE_KEY = ("academic_year", "course", "measure_name", "instructor")
OFFERING_KEY = ("academic_year", "course", "instructor")
PAIR_KEY = ("course", "instructor")

# Maps each letter-grade column to the measure that holds its student count.
LETTER_MEASURES = {
    "a_count": "A Grades",
    "b_count": "B Grades",
    "c_count": "C Grades",
    "d_count": "D Grades",
    "f_count": "F Grades",
}


def parse_grade_values(grade_rows: DataFrame) -> DataFrame:
    """Drop rows with a null ``measure_value`` and parse the rest into ``value``; text such as '1,234' gives null."""
    return grade_rows.filter("measure_value IS NOT NULL").withColumn(
        "value", parse_number(col("measure_value"))
    )


def dedupe_grades(grade_rows: DataFrame) -> DataFrame:
    """Deduplicate by grade key, keeping the earliest value even if it is not a valid number."""
    parsed_grades = parse_grade_values(grade_rows).select(
        *GRADE_KEY, "src_seq", "value"
    )
    earliest_aggs = F.min("src_seq").alias("src_seq"), min_by("value", "src_seq").alias(
        "value"
    )
    return aggregate_in_slices(parsed_grades, GRADE_KEY, PAIR_KEY, *earliest_aggs)


def pivot_measures(parsed_grades: DataFrame) -> DataFrame:
    """Pivot to one row per offering with the earliest count of each letter grade, or 0 if missing or non-numeric.

    Deduplicating and pivoting in one aggregation shuffles one row per offering instead of one per measure, and
    also works on streaming DataFrames. Offerings that have only other measures are retained.
    """
    counts = [
        expr(
            f"coalesce(min_by(value, if(measure_name = '{measure}', src_seq, NULL)), 0) AS {column}"
        )
        for column, measure in LETTER_MEASURES.items()
    ]
    return parsed_grades.groupBy(*OFFERING_KEY).agg(
        extract_department("course").alias("dept"), *counts
    )


def compute_grade_distributions(grade_rows: DataFrame) -> DataFrame:
    """Compute the A-to-F distribution of every offering in the master table."""
    return pivot_measures(parse_grade_values(grade_rows))


def sum_letter_counts(distributions: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the letter-grade counts per group, excluding rows with no department or no instructor."""
    valid_rows = distributions.filter(
        has_department("course") & isnotnull("instructor")
    )
    return valid_rows.groupBy(*group_cols).agg(
        *[F.sum(column).alias(column) for column in LETTER_MEASURES]
    )


def with_gpa(counts: DataFrame, rules: RatingRules = DEFAULT_RULES) -> DataFrame:
    """Add ``graded``, ``points`` and ``gpa`` from the letter-grade counts; the GPA is null if no students were graded."""
    graded = reduce(add, map(col, LETTER_MEASURES))
    points = reduce(
        add,
        (
            col(column) * weight
            for column, weight in zip(LETTER_MEASURES, rules.grade_points)
            if weight
        ),
    )
    return counts.withColumns(
        {"graded": graded, "points": points, "gpa": safe_divide(points, graded)}
    )


def pair_gpa(distributions: DataFrame, rules: RatingRules = DEFAULT_RULES) -> DataFrame:
    """Return each pair's counts across all years, with its GPA, integer student count and A and B percentages."""
    graded = col("graded")
    return with_gpa(sum_letter_counts(distributions, *PAIR_KEY), rules).select(
        *PAIR_KEY,
        extract_department("course").alias("dept"),
        *LETTER_MEASURES,
        "graded",
        "points",
        "gpa",
        total_graded(),
        (safe_divide(col("a_count"), graded) * 100).alias("a_pct"),
        (safe_divide(col("b_count"), graded) * 100).alias("b_pct"),
    )


def total_graded() -> Column:
    """Return the ``graded`` student count as an integer, or null if it is not positive."""
    return when(col("graded") > 0, col("graded").try_cast("long")).alias("total_graded")


def pooled_gpa() -> Column:
    """Aggregate ``points`` and ``graded`` into a GPA weighted by student count, rather than a simple mean of GPAs."""
    return safe_divide(F.sum("points"), F.sum("graded")).alias("gpa")


def roll_up_gpa(pairs: DataFrame) -> DataFrame:
    """Compute the pooled GPA of every course and every department."""
    return (
        pairs.groupingSets([["dept", "course"], ["dept"]], "dept", "course")
        .agg(
            when(grouping("course") == 0, "course")
            .otherwise("department")
            .alias("level"),
            count("*").alias("pair_count"),
            F.sum("graded").alias("graded"),
            F.sum("points").alias("points"),
            pooled_gpa(),
        )
        .select("level", "dept", "course", "pair_count", "graded", "points", "gpa")
    )
