"""Analytics for students and deans beyond the catalog: trends, pass rates and peer comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lag,
    row_number,
    struct,
    xxhash64,
)

from courselens.functions.names import extract_department
from courselens.operators import grades, hierarchy, surveys
from courselens.operators.joins import lookup_join
from courselens.operators.windows import (
    WindowAggregate,
    with_window_aggregates,
    running_count,
)
from courselens.settings import DEFAULT_RULES, RatingRules
from courselens.sources.scratch import materialize

ALL_DEPARTMENTS = "(all)"
_HLL_LG_CONFIG_K = 14


def compute_yearly_course_gpa(
    distributions: DataFrame, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each course's GPA for every year with grades, along with its previous and cumulative GPA.

    Each window partition has one row per year, regardless of how many instructors the course has.
    """
    rows_with_year = distributions.filter("academic_year IS NOT NULL")
    yearly_gpa = grades.with_gpa(
        grades.sum_letter_counts(rows_with_year, "course", "academic_year", "dept"),
        rules,
    ).filter("graded > 0")
    course_window = Window.partitionBy("course").orderBy("academic_year")
    return yearly_gpa.select(
        "course",
        "academic_year",
        "dept",
        "graded",
        "gpa",
        lag("academic_year").over(course_window).alias("previous_year"),
        lag("gpa").over(course_window).alias("previous_gpa"),
        (
            F.sum("points").over(course_window) / F.sum("graded").over(course_window)
        ).alias("cumulative_gpa"),
    )


def compute_pass_rates(pairs: DataFrame) -> DataFrame:
    """Compute each pair's pass rate (A, B or C), its rank within the course, and the course and department rates."""
    pair_rates = materialize(
        pairs.filter("graded > 0")
        .selectExpr(
            "course",
            "instructor",
            "dept",
            "graded",
            "a_count + b_count + c_count AS passed",
        )
        .withColumn("pass_rate", expr("passed / graded"))
    )
    with_course_stats = with_window_aggregates(
        pair_rates,
        ["course"],
        peers=running_count(),
        not_higher=running_count("pass_rate"),
        course_passed=WindowAggregate(F.sum, "passed"),
        course_graded=WindowAggregate(F.sum, "graded"),
    )
    dept_rates = pair_rates.groupBy("dept").agg(
        expr("sum(passed) / sum(graded) AS dept_pass_rate")
    )
    return lookup_join(with_course_stats, dept_rates, ["dept"]).selectExpr(
        "course",
        "instructor",
        "dept",
        "graded",
        "pass_rate",
        "course_passed / course_graded AS course_pass_rate",
        "dept_pass_rate",
        "peers - not_higher + 1 AS place",
    )


def rank_easiest_courses(
    facts: DataFrame, survey_rows: DataFrame, top_n: int = 10, min_graded: int = 30
) -> DataFrame:
    """Return each department's top courses by GPA, along with each course's highest-GPA instructor."""
    courses = (
        hierarchy.in_hierarchy(facts)
        .groupBy("dept", "course")
        .agg(
            F.sum("graded").alias("graded"),
            grades.pooled_gpa(),
            surveys.pooled_score(),
            expr(
                "min(struct(-gpa, -graded, instructor, gpa)) FILTER (WHERE gpa IS NOT NULL) AS highest"
            ),
        )
        .filter(col("gpa").isNotNull() & (col("graded") >= min_graded))
    )
    # Spark also applies the limit before the shuffle, so each task shuffles only its top rows for a large department.
    rank = row_number().over(
        Window.partitionBy("dept").orderBy(desc("gpa"), desc("graded"), "course")
    )
    return hierarchy.with_titles(
        courses.withColumn("place", rank).filter(f"place <= {top_n}"), survey_rows
    ).selectExpr(
        "dept",
        "place",
        "course",
        "course_name",
        "graded",
        "gpa",
        "score",
        "highest.instructor AS top_instructor",
        "highest.gpa AS top_gpa",
    )


def find_pareto_optimal_instructors(facts: DataFrame) -> DataFrame:
    """Return the instructors on each course's Pareto frontier of GPA and survey score.

    In descending GPA order, a pair is non-dominated if and only if its (score, GPA) equals the running maximum, which
    avoids comparing all instructors of a course pairwise.
    """
    rated_pairs = materialize(
        _filter_fully_rated(facts).selectExpr(
            *grades.PAIR_KEY, "gpa", "score", "total_graded", "-gpa AS descent"
        )
    )
    score_and_gpa = struct("score", "gpa")
    with_running_max = with_window_aggregates(
        rated_pairs,
        ["course"],
        compared=running_count(),
        best=WindowAggregate(F.max, score_and_gpa, ("descent",)),
    )
    return with_running_max.filter(score_and_gpa == col("best")).drop("descent", "best")


def compute_gpa_survey_correlation(facts: DataFrame) -> DataFrame:
    """Compute the correlation and regression slope of survey score against GPA, per department and overall."""
    has_enough_data = (
        "count(*) >= 3 AND min(gpa) < max(gpa) AND min(score) < max(score)"
    )
    covariance = f"if({has_enough_data}, covar_pop(gpa, score), NULL)"
    return (
        _filter_fully_rated(facts)
        .rollup("dept")
        .agg(
            count("*").alias("pair_count"),
            avg("gpa").alias("mean_gpa"),
            avg("score").alias("mean_score"),
            expr(
                f"try_divide({covariance}, sqrt(var_pop(gpa) * var_pop(score))) AS correlation"
            ),
            expr(f"try_divide({covariance}, var_pop(gpa)) AS slope"),
        )
        .filter("pair_count > 0")
        .fillna({"dept": ALL_DEPARTMENTS})
    )


def compute_grading_gaps(pairs: DataFrame) -> DataFrame:
    """Compute each instructor's GPA and ``peer_gpa``, the GPA of other instructors weighted to the same course mix."""
    graded_pairs = materialize(
        pairs.filter("graded > 0").select(*grades.PAIR_KEY, "graded", "points")
    )
    shared_courses = (
        graded_pairs.groupBy("course")
        .agg(
            count("*").alias("staff"),
            F.sum("graded").alias("all_graded"),
            F.sum("points").alias("all_points"),
        )
        .filter("staff > 1")
    )
    return (
        lookup_join(graded_pairs, shared_courses, ["course"], "inner")
        .groupBy("instructor")
        .agg(
            count("*").alias("course_count"),
            F.sum("graded").alias("graded"),
            grades.pooled_gpa(),
            expr(
                "sum(graded * try_divide(all_points - points, all_graded - graded)) / sum(graded) AS peer_gpa"
            ),
        )
    )


def estimate_department_distinct_counts(grade_rows: DataFrame) -> DataFrame:
    """Estimate distinct instructors and pairs per department and year, with totals, to within about 1%.

    The input is scanned once to build HyperLogLog sketches, which are merged for each total. Merging a sketch with
    itself removes its dependence on input order, so neither duplicates nor partitioning affect the estimates.
    """
    valid_rows = grade_rows.dropna(
        subset=["academic_year", "instructor", "measure_value"]
    )
    distinct_keys = {"instructors": ["instructor"], "pairs": grades.PAIR_KEY}
    sketches = (
        valid_rows.groupBy(extract_department("course").alias("dept"), "academic_year")
        .agg(
            count("*").alias("row_count"),
            *[
                hll_sketch_agg(xxhash64(*key), _HLL_LG_CONFIG_K).alias(name)
                for name, key in distinct_keys.items()
            ],
        )
        .filter("dept IS NOT NULL")
    )
    return (
        sketches.cube("dept", "academic_year")
        .agg(
            expr(
                "elt(CAST(grouping_id() AS int) + 1, 'dept_year', 'dept', 'year', 'all') AS level"
            ),
            F.sum("row_count").alias("row_count"),
            *[hll_union_agg(name).alias(name) for name in distinct_keys],
        )
        .filter("row_count > 0")
        .withColumns(
            {name: hll_sketch_estimate(hll_union(name, name)) for name in distinct_keys}
        )
        .select("level", "dept", "academic_year", "row_count", *distinct_keys)
    )


def _filter_fully_rated(facts: DataFrame) -> DataFrame:
    return hierarchy.in_hierarchy(facts).filter(
        "gpa IS NOT NULL AND survey_count IS NOT NULL"
    )
