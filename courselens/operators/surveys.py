"""Compute survey scores from course-evaluation rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, min_by, when

from courselens.functions.names import extract_department, to_first_last_name
from courselens.functions.numbers import (
    exact_mean,
    parse_percentage,
    round_to_millionths,
    split_millionths,
)
from courselens.operators.grades import PAIR_KEY
from courselens.settings import DEFAULT_RULES, RatingRules

ANSWERS = ("excellent", "very_good", "good", "fair", "poor")
_SUM_COLUMNS = ("survey_count", "score_units", "score_millionths")


def with_instructor_name(
    survey_rows: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Add an ``instructor`` column in the 'First Last' format used by the grade data."""
    if rules.unnamed_instructor is None:
        survey_rows = survey_rows.filter("instructor_raw IS NOT NULL")
    name = coalesce(to_first_last_name("instructor_raw"), lit(rules.unnamed_instructor))
    return survey_rows.withColumn("instructor", name)


def score_surveys(
    survey_rows: DataFrame, rules: RatingRules = DEFAULT_RULES, keep: Sequence[str] = ()
) -> DataFrame:
    """Clean each row and score it as the weighted sum of its five answer percentages; non-numeric values count as 0."""
    weighted_sum = reduce(
        add,
        (
            col(answer) * weight
            for answer, weight in zip(ANSWERS, rules.answer_weights)
            if weight
        ),
    )
    percentages = [
        coalesce(parse_percentage(answer), lit(0.0)).alias(answer) for answer in ANSWERS
    ]
    return (
        with_instructor_name(survey_rows, rules)
        .select(
            "src_seq",
            extract_department("course").alias("dept"),
            *PAIR_KEY,
            *percentages,
            *keep,
        )
        .withColumn("score", round_to_millionths(weighted_sum))
    )


def sum_pair_scores(
    survey_rows: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute exact score sums per course and instructor, for rolling up to coarser means. Supports streaming input.

    Rows with a null course are kept because they count towards the instructor's overall score.
    """
    grouped = score_surveys(survey_rows, rules).groupBy(*PAIR_KEY)
    return grouped.agg(
        *_exact_sums(),
        F.min("src_seq").alias("first_seq"),
        F.max("src_seq").alias("last_seq"),
    )


def sum_pair_scores_with_titles(scored_rows: DataFrame) -> DataFrame:
    """Compute exact score sums per pair from already scored rows, with the ``course_name`` of each pair's first row.

    Aggregating a string requires a sort, so the rows are first hash-aggregated with the title in the grouping key.
    """
    first_seq = F.min("src_seq").alias("src_seq")
    per_title = scored_rows.groupBy(*PAIR_KEY, "course_name").agg(
        *_exact_sums(), first_seq
    )
    first_title = min_by("course_name", "src_seq").alias("course_name")
    pair_sums = per_title.groupBy(*PAIR_KEY).agg(
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS], first_seq, first_title
    )
    return pair_sums.withColumnRenamed("src_seq", "first_seq")


def mean_score() -> Column:
    """Return the mean score for a single row of :func:`sum_pair_scores`."""
    return exact_mean(
        col("score_units"), col("score_millionths"), col("survey_count")
    ).alias("score")


def pooled_score() -> Column:
    """Aggregate rows of :func:`sum_pair_scores` into the mean over all their surveys, rather than a mean of means."""
    return exact_mean(
        F.sum("score_units"), F.sum("score_millionths"), F.sum("survey_count")
    ).alias("score")


def compute_instructor_scores(pair_sums: DataFrame) -> DataFrame:
    """Compute the overall score of each instructor with at least one survey."""
    surveyed_pairs = pair_sums.filter("survey_count IS NOT NULL")
    return surveyed_pairs.groupBy("instructor").agg(
        F.sum("survey_count").alias("survey_count"), pooled_score()
    )


def roll_up_scores(pair_sums: DataFrame) -> DataFrame:
    """Compute the mean score at the pair, course and instructor levels."""
    level = when(grouping("course") == 1, "instructor").when(
        grouping("instructor") == 1, "course"
    )
    return (
        pair_sums.groupingSets([list(PAIR_KEY), ["course"], ["instructor"]], *PAIR_KEY)
        .agg(
            level.otherwise("pair").alias("level"),
            F.sum("survey_count").alias("survey_count"),
            pooled_score(),
        )
        .filter("level = 'instructor' OR course IS NOT NULL")
        .select("level", *PAIR_KEY, "survey_count", "score")
    )


def count_title_usage(survey_rows: DataFrame) -> DataFrame:
    """Return the row count and first ``src_seq`` for each course and title, including null titles."""
    return (
        survey_rows.filter("course IS NOT NULL")
        .groupBy("course", "course_name")
        .agg(count("*").alias("uses"), F.min("src_seq").alias("first_seq"))
    )


def get_course_titles(survey_rows: DataFrame) -> DataFrame:
    """Return the title from each course's first survey row, even if it is null."""
    return (
        count_title_usage(survey_rows)
        .groupBy("course")
        .agg(min_by("course_name", "first_seq").alias("course_name"))
    )


def _exact_sums() -> list[Column]:
    aggregates = [count("*"), *map(F.sum, split_millionths(col("score")))]
    return [aggregate.alias(name) for aggregate, name in zip(aggregates, _SUM_COLUMNS)]
