"""Forecast the GPA that an instructor will give in a course."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    greatest,
    least,
    lit,
    regr_slope,
    try_divide,
)

from courselens.models import shrinkage
from courselens.operators import grades
from courselens.operators.joins import lookup_join
from courselens.operators.windows import number_rows
from courselens.settings import DEFAULT_RULES, RatingRules
from courselens.sources.scratch import materialize, materialize_as_parquet

_FALLBACK_GPA = 3.0
# A class of this size gets half the weight of a very large one.
_HALF_WEIGHT_CLASS_SIZE = 15
# (Grouping columns, shrinkage strength) for each effect, in fitting order. Course effects are refitted after
# accounting for instructor effects.
_EFFECT_TERMS = (
    (("dept",), 10),
    (("course",), 3),
    (("instructor",), 2),
    (("course",), 1),
)
_PAIR_SHRINKAGE = 3


def forecast_latest_year(
    distributions: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Hold out the latest year and forecast each of its offerings using only earlier years.

    The forecast combines a linear grade inflation trend with shrunken effects for the department, course, instructor
    and course-instructor pair. ``baseline_gpa``, the course's historical GPA, is included for comparison.
    """
    valid_distributions = distributions.dropna(
        subset=["academic_year", "dept", "instructor"]
    )
    offerings = materialize(
        grades.with_gpa(valid_distributions, rules)
        .filter("graded > 0")
        .drop(*grades.LETTER_MEASURES)
    )
    years = number_rows(
        offerings.select("academic_year").distinct(),
        [desc("academic_year")],
        "years_ago",
        start=0,
    )
    offerings = lookup_join(
        offerings, materialize_as_parquet(years, "years"), ["academic_year"]
    )
    training = offerings.filter("years_ago > 0")
    overall_gpa, trend = training.agg(
        grades.pooled_gpa(), regr_slope("gpa", "years_ago")
    ).first()
    fallback_gpa = _FALLBACK_GPA if overall_gpa is None else overall_gpa

    model = shrinkage.init_mean_baseline(
        _build_pair_targets(offerings, trend or 0.0), fallback_gpa
    )
    for group_cols, strength in _EFFECT_TERMS:
        model = shrinkage.add_group_effect(model, group_cols, strength)
    forecast = expr(
        f"prediction + coalesce((target - prediction) * weight / (weight + {_PAIR_SHRINKAGE}), 0)"
    )

    baselines = training.groupBy("course").agg(grades.pooled_gpa())
    min_gpa = lit(float(min(rules.grade_points)))
    max_gpa = lit(float(max(rules.grade_points)))
    return lookup_join(
        model.filter("academic_year IS NOT NULL"), baselines, ["course"]
    ).select(
        *grades.PAIR_KEY,
        "academic_year",
        "actual_gpa",
        coalesce("gpa", lit(fallback_gpa)).alias("baseline_gpa"),
        least(greatest(forecast, min_gpa), max_gpa).alias("predicted_gpa"),
    )


def _build_pair_targets(offerings: DataFrame, trend: float) -> DataFrame:
    """Return one row per course-instructor pair with its training target and held-out GPA.

    The target is the weighted mean of the pair's earlier GPAs, trend-adjusted to the latest year.
    """
    weight = expr(
        f"if(years_ago > 0, graded / (graded + {_HALF_WEIGHT_CLASS_SIZE}), NULL)"
    )
    trend_adjusted_gpa = col("gpa") - col("years_ago") * trend
    return offerings.groupBy("dept", *grades.PAIR_KEY).agg(
        F.sum(weight).alias("weight"),
        try_divide(F.sum(weight * trend_adjusted_gpa), F.sum(weight)).alias("target"),
        expr("max(academic_year) FILTER (WHERE years_ago = 0) AS academic_year"),
        expr("max(gpa) FILTER (WHERE years_ago = 0) AS actual_gpa"),
    )
