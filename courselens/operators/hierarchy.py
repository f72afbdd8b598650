"""The department, course and instructor hierarchy built from both grades and surveys.

Departments with grades sort first, by code, followed by survey-only departments in order of appearance.
Courses within a department follow the same rule, and instructors within a course sort by name. ``dept_seq`` and
``course_seq`` are the sort keys: null where there are grades, and otherwise the position of the first survey row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull, lit

from courselens.functions.names import extract_department
from courselens.operators import grades, surveys
from courselens.operators.grades import PAIR_KEY
from courselens.operators.joins import lookup_join
from courselens.operators.windows import number_rows
from courselens.settings import DEFAULT_RULES, RatingRules

COURSE_ORDER = ("dept_seq", "dept", "course_seq", "course")
PAIR_ORDER = (*COURSE_ORDER, "instructor")


def build_pair_facts(
    grade_rows: DataFrame, survey_rows: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Build the fact table of course-instructor pairs from both sources. This is the last step that reads them."""
    return join_facts(
        grade_rows, surveys.sum_pair_scores(survey_rows, rules).drop("last_seq"), rules
    )


def build_titled_facts(
    grade_rows: DataFrame, survey_rows: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Build the pair facts with each pair's first ``course_name``, avoiding a second survey scan for titles."""
    scored = surveys.score_surveys(survey_rows, rules, keep=["course_name"])
    return join_facts(grade_rows, surveys.sum_pair_scores_with_titles(scored), rules)


def join_facts(
    grade_rows: DataFrame, score_sums: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Full outer join each pair's grade totals with its survey score sums.

    Both sides are already partitioned by the pair key, so the join adds no shuffle. Surveys of courses without a
    department are retained with a null ``dept``.
    """
    grade_totals = grades.pair_gpa(
        grades.compute_grade_distributions(grade_rows), rules
    ).drop("dept", *grades.LETTER_MEASURES)
    return (
        grade_totals.withColumn("in_grades", lit(True))
        .join(score_sums, list(PAIR_KEY), "full")
        .withColumns(
            {
                "dept": extract_department("course"),
                "in_grades": isnotnull("in_grades"),
                "in_surveys": isnotnull("first_seq"),
                "score": surveys.mean_score(),
            }
        )
    )


def in_hierarchy(facts: DataFrame) -> DataFrame:
    """Filter the facts to pairs whose course has a department."""
    return facts.filter("dept IS NOT NULL")


def build_spine(
    grade_rows: DataFrame, survey_rows: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the pairs in the hierarchy without their metrics, so no numeric parsing is needed."""
    facts = in_hierarchy(build_pair_facts(grade_rows, survey_rows, rules))
    return facts.select(*PAIR_KEY, "dept", "in_grades", "in_surveys", "first_seq")


def departments(pairs: DataFrame, *metrics: Column) -> DataFrame:
    """Aggregate the spine or facts to one row per department, with its sort key and the given metrics."""
    return (
        in_hierarchy(pairs).groupBy("dept").agg(_sort_key().alias("dept_seq"), *metrics)
    )


def courses(pairs: DataFrame, *metrics: Column) -> DataFrame:
    """Aggregate the spine or facts to one row per course, with its sort keys and the given metrics."""
    course_rows = (
        in_hierarchy(pairs)
        .groupBy("dept", "course")
        .agg(_sort_key().alias("course_seq"), *metrics)
    )
    return lookup_join(course_rows, departments(pairs), ["dept"])


def first_title() -> Column:
    """Aggregate :func:`build_titled_facts` output to the title in a course's first survey row, or '' if there is none."""
    return expr("coalesce(min_by(course_name, first_seq), '') AS course_name")


def with_titles(course_rows: DataFrame, survey_rows: DataFrame) -> DataFrame:
    """Add ``course_name`` to a table of courses, defaulting to an empty string."""
    return course_rows.join(
        surveys.get_course_titles(survey_rows), "course", "left"
    ).fillna({"course_name": ""})


def number_pairs(pairs: DataFrame, course_rows: DataFrame) -> DataFrame:
    """Join each pair to its course's columns and add ``pair_no``, its global row number in hierarchy order."""
    return number_rows(
        lookup_join(pairs, course_rows, ["dept", "course"]), PAIR_ORDER, "pair_no"
    )


def _sort_key() -> Column:
    return expr("if(bool_or(in_grades), NULL, min(first_seq))")
