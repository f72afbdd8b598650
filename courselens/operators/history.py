"""Rating history (SCD Type 2): the ratings the catalog would have shown at the end of each academic year.

The catalog aggregates over all years, so every refresh overwrites the previous ratings. Years are labels that are
sorted as strings and never parsed. Late-arriving rows are attributed to their own academic year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, struct, when

from courselens.functions.display import format_metrics
from courselens.operators import grades, tiers
from courselens.operators.grades import LETTER_MEASURES, OFFERING_KEY, PAIR_KEY
from courselens.operators.joins import lookup_join
from courselens.operators.windows import materialize_and_check_size
from courselens.settings import DEFAULT_RULES, RatingRules
from courselens.sources.scratch import materialize

_STATE = ("gpa", "gpa_tier", "total_graded")


def build_rating_history(
    distributions: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per course-instructor pair and period with unchanged published GPA, tier and graded count.

    A row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current row). Its ``cause``
    is 'first' for the initial row, 'grades' if the pair's own metrics changed, or 'peers' if only its tier changed.
    """
    totals, is_small = materialize_and_check_size(
        _compute_running_totals(distributions, rules)
    )
    snapshots = format_metrics(
        tiers.with_tiers(totals, ["course", "academic_year"], ["gpa"], rules, is_small)
    )
    pair_metrics = struct("gpa", "total_graded")
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("academic_year")
    cause = (
        when(lag("gpa").over(pair_window).isNull(), "first")
        .when(lag(pair_metrics).over(pair_window) != pair_metrics, "grades")
        .when(lag("gpa_tier").over(pair_window) != col("gpa_tier"), "peers")
    )
    changes = snapshots.withColumn("cause", cause).filter("cause IS NOT NULL")
    validity_cols = [
        col("academic_year").alias("valid_from"),
        lead("academic_year").over(pair_window).alias("valid_to"),
    ]
    return changes.select(*PAIR_KEY, *validity_cols, "dept", *_STATE, "cause")


def filter_as_of_year(history: DataFrame, year: str) -> DataFrame:
    """Return the history rows that were valid in the given year."""
    return history.filter(
        (col("valid_from") <= year) & (isnull("valid_to") | (col("valid_to") > year))
    )


def _compute_running_totals(distributions: DataFrame, rules: RatingRules) -> DataFrame:
    """Compute each pair's running totals for every year its course was taught; ratings cannot change in other years."""
    rows_with_year = distributions.filter("academic_year IS NOT NULL")
    offerings = materialize(
        grades.sum_letter_counts(rows_with_year, *OFFERING_KEY, "dept")
    )
    first_years = offerings.groupBy(*PAIR_KEY, "dept").agg(
        F.min("academic_year").alias("debut")
    )
    course_years = offerings.select("course", "academic_year").distinct()
    pair_years = lookup_join(first_years, course_years, ["course"], "inner").filter(
        "academic_year >= debut"
    )
    cumulative_window = Window.partitionBy(*PAIR_KEY).orderBy("academic_year")
    cumulative_counts = (
        pair_years.unionByName(offerings, allowMissingColumns=True)
        .withColumns(
            {
                letter: F.sum(letter).over(cumulative_window)
                for letter in LETTER_MEASURES
            }
        )
        .filter("debut IS NOT NULL")
    )
    return grades.with_gpa(cumulative_counts, rules).select(
        *OFFERING_KEY, "dept", "gpa", grades.total_graded()
    )
