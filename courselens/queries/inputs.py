"""Input loaders and SQL fragments shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.operators import grades, hierarchy
from courselens.sources.scratch import materialize
from courselens.sources.tables import read_table


def grade_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master grade table."""
    return read_table(spark, data_dir, "grade_rows")


def survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the survey export."""
    return read_table(spark, data_dir, "survey_rows")


def load_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grade distribution for each offering (year, course and instructor)."""
    return grades.compute_grade_distributions(grade_rows(spark, data_dir))


def load_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grade and survey totals for each course-instructor pair."""
    return hierarchy.build_pair_facts(
        grade_rows(spark, data_dir), survey_rows(spark, data_dir)
    )


def load_titled_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the grade and survey totals and the first course title for each course-instructor pair."""
    return hierarchy.build_titled_facts(
        grade_rows(spark, data_dir), survey_rows(spark, data_dir)
    )


def load_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the course-instructor pairs in the catalog hierarchy."""
    return hierarchy.build_spine(
        grade_rows(spark, data_dir), survey_rows(spark, data_dir)
    )


def load_outline(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the catalog's courses (with titles) and course-instructor pairs without computing their metrics."""
    hierarchy_facts = hierarchy.in_hierarchy(load_titled_facts(spark, data_dir))
    pairs = materialize(
        hierarchy_facts.select(
            *grades.PAIR_KEY, "dept", "in_grades", "first_seq", "course_name"
        )
    )
    return materialize(hierarchy.courses(pairs, hierarchy.first_title())), pairs


def strip_sql(expr: str) -> str:
    """Build a SQL expression that trims leading and trailing Unicode whitespace from ``expr``."""
    return rf"regexp_replace({expr}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def number_sql(expr: str) -> str:
    """Build a SQL expression that casts ``expr`` to a double, or null if it is not a finite decimal number."""
    decimal_pattern = (
        r"[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*"
    )
    cast_expr = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


DEPT_SQL = "nullif(regexp_extract(course, '^[A-Z]{3,4}'), '')"
