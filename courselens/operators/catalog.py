"""The catalog: departments, courses, pairs and instructors with their metrics and tiers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from courselens.functions.display import format_metrics
from courselens.operators import grades, hierarchy, surveys, tiers
from courselens.operators.joins import lookup_join
from courselens.operators.windows import materialize_and_check_size
from courselens.settings import DEFAULT_RULES, RatingRules
from courselens.sources.scratch import materialize

COURSE_METRICS = ("gpa", "gpa_tier", "score", "score_tier")
PAIR_METRICS = (*COURSE_METRICS, "total_graded", "a_pct", "b_pct")
ENTRY_KEY = ("level", "dept", "course", "instructor")
ENTRY_VALUES = ("course_name", *PAIR_METRICS)


class Catalog(NamedTuple):
    """The four flat catalog tables. Metrics are numeric when freshly built and strings when loaded from JSON.

    Attributes:
        departments: ``dept``, ``dept_seq`` and ``gpa``.
        courses: the hierarchy sort keys, ``course_name`` and :data:`COURSE_METRICS`.
        pairs: ``course``, ``instructor``, ``dept`` and :data:`PAIR_METRICS`.
        instructors: ``instructor``, ``score`` and ``score_tier`` for every surveyed instructor, across all courses.
    """

    departments: DataFrame
    courses: DataFrame
    pairs: DataFrame
    instructors: DataFrame


def build_catalog(
    grade_rows: DataFrame, survey_rows: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> Catalog:
    """Build all four tables from a single aggregation pass over the two sources."""
    return build_catalog_from_facts(
        hierarchy.build_titled_facts(grade_rows, survey_rows, rules), rules
    )


@contextmanager
def sharing_surveys(
    survey_rows: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> Iterator[None]:
    """Share one scan and aggregation among all catalogs built from these surveys and rules within the block.

    The per-pair sums are persisted to disk, and Spark reuses the cache in every :func:`build_catalog` plan. Unlike
    a checkpoint, the cache preserves partitioning by pair key, so the join with the grades still adds no shuffle.
    """
    scored = surveys.score_surveys(survey_rows, rules, keep=["course_name"])
    score_sums = surveys.sum_pair_scores_with_titles(scored).persist(
        StorageLevel.DISK_ONLY
    )
    try:
        yield
    finally:
        score_sums.unpersist()


def build_catalog_from_facts(
    titled_facts: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> Catalog:
    """Materialize the facts and derive all four tables from them. Small inputs are aggregated without a shuffle."""
    facts, is_small = materialize_and_check_size(titled_facts)
    agg_input = facts.coalesce(1) if is_small else facts
    return Catalog(
        departments=build_department_table(agg_input),
        courses=build_course_table(facts, rules, is_small),
        pairs=build_pair_table(facts, rules, is_small),
        instructors=build_instructor_table(agg_input, rules, is_small),
    )


def build_department_table(facts: DataFrame) -> DataFrame:
    """Return each department with its GPA. Departments have no survey score or tier."""
    return hierarchy.departments(facts, grades.pooled_gpa())


def build_course_table(
    titled_facts: DataFrame,
    rules: RatingRules = DEFAULT_RULES,
    known_small: bool = False,
) -> DataFrame:
    """Return each course with its title, GPA and survey score, tiered within its department."""
    metrics = hierarchy.first_title(), grades.pooled_gpa(), surveys.pooled_score()
    if known_small:
        courses = hierarchy.courses(titled_facts.coalesce(1), *metrics)
    else:
        courses, known_small = materialize_and_check_size(
            hierarchy.courses(titled_facts, *metrics)
        )
    tiered = tiers.with_tiers(courses, ["dept"], ["gpa", "score"], rules, known_small)
    return tiered.select(*hierarchy.COURSE_ORDER, "course_name", *COURSE_METRICS)


def build_pair_table(
    facts: DataFrame, rules: RatingRules = DEFAULT_RULES, known_small: bool = False
) -> DataFrame:
    """Return each course-instructor pair with its metrics, tiered within its course."""
    tiered = tiers.with_tiers(
        hierarchy.in_hierarchy(facts), ["course"], ["gpa", "score"], rules, known_small
    )
    return tiered.select(*grades.PAIR_KEY, "dept", *PAIR_METRICS)


def build_instructor_table(
    score_sums: DataFrame, rules: RatingRules = DEFAULT_RULES, known_small: bool = False
) -> DataFrame:
    """Return each surveyed instructor's overall score, tiered across all surveyed instructors."""
    return tiers.with_tiers(
        surveys.compute_instructor_scores(score_sums), [], ["score"], rules, known_small
    )


def compute_peer_group_cutoffs(
    facts: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the thresholds and sizes of tiers A, B and C for every peer group."""
    pairs = hierarchy.in_hierarchy(facts)
    courses = pairs.groupBy("dept", "course").agg(
        grades.pooled_gpa(), surveys.pooled_score()
    )
    members = (
        pairs.selectExpr("'course' AS scope", "course AS group_id", "gpa", "score")
        .union(courses.selectExpr("'department'", "dept", "gpa", "score"))
        .union(
            surveys.compute_instructor_scores(facts).selectExpr(
                "'all'", "''", "NULL", "score"
            )
        )
    )
    metric_values = members.unpivot(
        ["scope", "group_id"], ["gpa", "score"], "metric", "value"
    ).filter("value IS NOT NULL")
    return tiers.compute_tier_cutoffs(
        materialize(metric_values), ["scope", "group_id", "metric"], rules
    )


def flatten_catalog(catalog: Catalog) -> DataFrame:
    """Union the catalog into one table of formatted values, with nulls in the columns that a ``level`` lacks."""
    level_tables = [
        format_metrics(table).withColumn("level", lit(level))
        for level, table in zip(("department", "course", "pair", "instructor"), catalog)
    ]
    entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), level_tables
    )
    return entries.select(*ENTRY_KEY, *ENTRY_VALUES)


def diff_catalogs(before: Catalog, after: Catalog) -> DataFrame:
    """Return the entries of ``after``, marked 'new', 'changed' or 'same' by comparing formatted values to ``before``."""
    values = struct(*ENTRY_VALUES)
    previous_entries = flatten_catalog(before).select(
        *ENTRY_KEY, values.alias("earlier")
    )
    change_type = (
        when(isnull("earlier"), "new")
        .when(col("earlier") == values, "same")
        .otherwise("changed")
    )
    return (
        lookup_join(flatten_catalog(after), previous_entries, ENTRY_KEY)
        .withColumn("change", change_type)
        .drop("earlier")
    )
