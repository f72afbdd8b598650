"""Queries for trends, rankings and comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.operators import insights, similarity
from courselens.queries import inputs
from courselens.queries.catalog import (
    CATALOG_SPINE_SQL,
    COURSE_TIERS_SQL,
    PAIR_TIERS_SQL,
)
from courselens.queries.metrics import (
    GPA_ROLLUP_SQL,
    GRADE_DISTRIBUTIONS_SQL,
    PAIR_GPA_SQL,
    pair_gpa,
)


def yearly_course_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's GPA per academic year, along with its previous and cumulative GPA."""
    return insights.compute_yearly_course_gpa(
        inputs.load_distributions(spark, data_dir)
    )


YEARLY_COURSE_GPA_SQL = f"""
SELECT course, academic_year, dept, graded, points / graded AS gpa, lag(academic_year) OVER years AS previous_year,
       lag(points / graded) OVER years AS previous_gpa,
       sum(points) OVER years / sum(graded) OVER years AS cumulative_gpa
FROM (SELECT course, academic_year, dept, sum(a_count + b_count + c_count + d_count + f_count) AS graded,
             sum(4 * a_count + 3 * b_count + 2 * c_count + d_count) AS points
      FROM ({GRADE_DISTRIBUTIONS_SQL})
      WHERE academic_year IS NOT NULL AND dept IS NOT NULL AND instructor IS NOT NULL
      GROUP BY ALL HAVING graded > 0)
WINDOW years AS (PARTITION BY course ORDER BY academic_year)
"""


def pass_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass rate per course-instructor pair, along with the course and department pass rates."""
    return insights.compute_pass_rates(pair_gpa(spark, data_dir))


PASS_RATES_SQL = f"""
SELECT course, instructor, dept, graded, passed / graded AS pass_rate,
       sum(passed) OVER (PARTITION BY course) / sum(graded) OVER (PARTITION BY course) AS course_pass_rate,
       sum(passed) OVER (PARTITION BY dept) / sum(graded) OVER (PARTITION BY dept) AS dept_pass_rate,
       rank() OVER (PARTITION BY course ORDER BY passed / graded DESC) AS place
FROM (SELECT *, a_count + b_count + c_count AS passed FROM ({PAIR_GPA_SQL}) WHERE graded > 0)
"""


def easiest_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 courses by GPA in each department, among those with at least 30 grades."""
    return insights.rank_easiest_courses(
        inputs.load_facts(spark, data_dir), inputs.survey_rows(spark, data_dir)
    )


EASIEST_COURSES_SQL = f"""
SELECT dept, (row_number() OVER (PARTITION BY dept ORDER BY gpa DESC, graded DESC, course))::INT AS place,
       course, course_name, graded, gpa, score, top_instructor, top_gpa
FROM (FROM ({GPA_ROLLUP_SQL}) WHERE level = 'course' AND graded >= 30)
JOIN (SELECT course, course_name, score FROM ({COURSE_TIERS_SQL})) USING (course)
JOIN (SELECT course, instructor AS top_instructor, gpa AS top_gpa FROM ({PAIR_GPA_SQL}) WHERE gpa IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY course ORDER BY gpa DESC, graded DESC, instructor) = 1) USING (course)
QUALIFY place <= 10
"""


def best_instructor_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's Pareto-optimal instructors by GPA and survey score."""
    return insights.find_pareto_optimal_instructors(inputs.load_facts(spark, data_dir))


_FULLY_RATED_SQL = (
    f"FROM ({PAIR_TIERS_SQL}) WHERE gpa IS NOT NULL AND score IS NOT NULL"
)
BEST_INSTRUCTOR_CHOICES_SQL = f"""
WITH rated AS (SELECT *, count(*) OVER (PARTITION BY course) AS compared {_FULLY_RATED_SQL})
SELECT course, instructor, gpa, score, total_graded, compared
FROM rated own
WHERE NOT EXISTS (FROM rated rival WHERE rival.course = own.course AND rival.gpa >= own.gpa
                  AND rival.score >= own.score AND (rival.gpa > own.gpa OR rival.score > own.score))
"""


def gpa_survey_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between GPA and survey score, per department and overall."""
    return insights.compute_gpa_survey_correlation(inputs.load_facts(spark, data_dir))


_ENOUGH_VARIATION_SQL = (
    "count(*) >= 3 AND count(DISTINCT gpa) > 1 AND count(DISTINCT score) > 1"
)
GPA_SURVEY_CORRELATION_SQL = f"""
SELECT coalesce(dept, '(all)') AS dept, count(*) AS pair_count, avg(gpa) AS mean_gpa, avg(score) AS mean_score,
       CASE WHEN {_ENOUGH_VARIATION_SQL} THEN corr(gpa, score) END AS correlation,
       CASE WHEN {_ENOUGH_VARIATION_SQL} THEN regr_slope(score, gpa) END AS slope
{_FULLY_RATED_SQL}
GROUP BY ROLLUP (dept) HAVING count(*) > 0
"""


def instructor_grading_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each instructor's GPA with that of the other instructors of the same courses."""
    return insights.compute_grading_gaps(pair_gpa(spark, data_dir))


INSTRUCTOR_GRADING_GAP_SQL = f"""
SELECT instructor, count(*) AS course_count, sum(graded) AS graded, sum(points) / sum(graded) AS gpa,
       sum(graded * others_gpa) / sum(graded) AS peer_gpa
FROM (SELECT *, sum(points) OVER colleagues / sum(graded) OVER colleagues AS others_gpa
      FROM ({PAIR_GPA_SQL}) WHERE graded > 0
      WINDOW colleagues AS (PARTITION BY course ORDER BY instructor
                            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW))
WHERE others_gpa IS NOT NULL
GROUP BY instructor
"""


def approx_department_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of instructors and pairs per department and year, with totals."""
    return insights.estimate_department_distinct_counts(
        inputs.grade_rows(spark, data_dir)
    )


def similar_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of courses whose instructor sets have a Jaccard similarity of at least 0.5."""
    return similarity.find_similar_courses(inputs.load_spine(spark, data_dir))


SIMILAR_COURSES_SQL = f"""
WITH staff AS (
    SELECT course, instructor, count(*) OVER (PARTITION BY course) AS size
    FROM ({CATALOG_SPINE_SQL}) WHERE instructor != 'nan' QUALIFY size >= 3
)
SELECT a.course AS course_a, b.course AS course_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM staff a JOIN staff b ON a.instructor = b.instructor AND a.course < b.course
GROUP BY a.course, b.course, a.size, b.size
HAVING similarity >= 0.5
"""
