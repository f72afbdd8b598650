"""Single-source queries for cleaning grades and surveys and computing GPAs and survey scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.operators import grades, surveys
from courselens.queries import inputs
from courselens.queries.inputs import DEPT_SQL, number_sql, strip_sql


def clean_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the master table, keeping the earliest non-null value per year, course, measure and instructor."""
    return grades.dedupe_grades(inputs.grade_rows(spark, data_dir))


CLEAN_GRADES_SQL = f"""
SELECT academic_year, course, measure_name, instructor, src_seq, {number_sql("measure_value")} AS value
FROM grade_rows
WHERE measure_value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY academic_year, course, measure_name, instructor ORDER BY src_seq) = 1
"""


def grade_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the A to F grade counts per year, course and instructor."""
    return inputs.load_distributions(spark, data_dir)


GRADE_DISTRIBUTIONS_SQL = f"""
SELECT academic_year, course, instructor, {DEPT_SQL} AS dept,
       coalesce(sum(value) FILTER (measure_name = 'A Grades'), 0) AS a_count,
       coalesce(sum(value) FILTER (measure_name = 'B Grades'), 0) AS b_count,
       coalesce(sum(value) FILTER (measure_name = 'C Grades'), 0) AS c_count,
       coalesce(sum(value) FILTER (measure_name = 'D Grades'), 0) AS d_count,
       coalesce(sum(value) FILTER (measure_name = 'F Grades'), 0) AS f_count
FROM ({CLEAN_GRADES_SQL})
GROUP BY academic_year, course, instructor
"""


def pair_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade totals, GPA and A and B percentages per course-instructor pair across all years."""
    return grades.pair_gpa(inputs.load_distributions(spark, data_dir))


PAIR_GPA_SQL = f"""
SELECT *, a_count + b_count + c_count + d_count + f_count AS graded,
       4 * a_count + 3 * b_count + 2 * c_count + d_count AS points,
       CASE WHEN graded > 0 THEN points / graded END AS gpa,
       CASE WHEN graded > 0 THEN trunc(graded)::BIGINT END AS total_graded,
       CASE WHEN graded > 0 THEN a_count / graded * 100 END AS a_pct,
       CASE WHEN graded > 0 THEN b_count / graded * 100 END AS b_pct
FROM (SELECT course, instructor, dept, sum(a_count) AS a_count, sum(b_count) AS b_count, sum(c_count) AS c_count,
             sum(d_count) AS d_count, sum(f_count) AS f_count
      FROM ({GRADE_DISTRIBUTIONS_SQL})
      WHERE dept IS NOT NULL AND instructor IS NOT NULL
      GROUP BY course, instructor, dept)
"""


def gpa_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up GPA to the course and department levels, weighted by the number of graded students."""
    return grades.roll_up_gpa(pair_gpa(spark, data_dir))


GPA_ROLLUP_SQL = f"""
SELECT if(course IS NULL, 'department', 'course') AS level, dept, course, count(*) AS pair_count,
       sum(graded) AS graded, sum(points) AS points, CASE WHEN sum(graded) > 0 THEN sum(points) / sum(graded) END AS gpa
FROM ({PAIR_GPA_SQL})
GROUP BY GROUPING SETS ((dept, course), (dept))
"""


def score_survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey row with its department, 'First Last' instructor, numeric percentages and weighted score."""
    return surveys.score_surveys(inputs.survey_rows(spark, data_dir))


SHARE_SQL = {
    answer: number_sql(f"replace({answer}, '%', '')") for answer in surveys.ANSWERS
}
SCORED_SURVEY_ROWS_SQL = f"""
SELECT *, round(excellent + 0.8 * very_good + 0.6 * good + 0.35 * fair, 6) AS score
FROM (SELECT src_seq, {DEPT_SQL} AS dept, course,
             CASE WHEN instructor_raw IS NULL THEN 'nan'
                  WHEN contains(instructor_raw, ',')
                  THEN {strip_sql("split_part(instructor_raw, ',', 2)")} || ' ' ||
                       {strip_sql("split_part(instructor_raw, ',', 1)")}
                  ELSE {strip_sql("instructor_raw")} END AS instructor,
             {", ".join(f"coalesce({share}, 0) AS {answer}" for answer, share in SHARE_SQL.items())}
      FROM survey_rows)
"""


def survey_score_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean survey score at the pair, course and instructor levels."""
    return surveys.roll_up_scores(
        surveys.sum_pair_scores(inputs.survey_rows(spark, data_dir))
    )


_MEAN_SCORE_SQL = "count(*) AS survey_count, sum(round(score * 1e6)::HUGEINT)::DOUBLE / (count(*) * 1e6) AS score"
SURVEY_SCORE_ROLLUP_SQL = f"""
WITH scored AS ({SCORED_SURVEY_ROWS_SQL})
SELECT 'pair' AS level, course, instructor, {_MEAN_SCORE_SQL} FROM scored WHERE course IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT 'course', course, NULL, {_MEAN_SCORE_SQL} FROM scored WHERE course IS NOT NULL GROUP BY 2
UNION ALL SELECT 'instructor', NULL, instructor, {_MEAN_SCORE_SQL} FROM scored GROUP BY 3
"""
