"""Queries for data quality checks and source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.operators import identity, quality
from courselens.plans.validate import validate_grades
from courselens.queries import inputs
from courselens.queries.catalog import CATALOG_SPINE_SQL
from courselens.queries.inputs import DEPT_SQL, number_sql, strip_sql
from courselens.queries.metrics import SCORED_SURVEY_ROWS_SQL, SHARE_SQL
from courselens.sources.scratch import new_scratch_path
from courselens.sources.tables import read_table


def grade_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade keys whose later rows conflict with the value kept by deduplication."""
    return quality.find_grade_conflicts(inputs.grade_rows(spark, data_dir))


GRADE_CONFLICTS_SQL = f"""
SELECT academic_year, course, measure_name, instructor, count(*) AS row_count,
       count(DISTINCT value) + (count(value) < count(*))::INT AS distinct_values,
       min(src_seq) AS kept_seq, arg_min(measure_value, src_seq) AS kept_text,
       max(src_seq) AS latest_seq, arg_max(measure_value, src_seq) AS latest_text
FROM (SELECT *, {number_sql("measure_value")} AS value FROM grade_rows WHERE measure_value IS NOT NULL)
GROUP BY academic_year, course, measure_name, instructor
HAVING distinct_values > 1
"""


def grade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count grade rows per department by reason for GPA inclusion or exclusion, and quarantine invalid rows."""
    return validate_grades(
        inputs.grade_rows(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


GRADE_QUALITY_SQL = f"""
SELECT dept, fate, count(*) AS row_count, min(src_seq) AS first_seq
FROM (SELECT src_seq, {DEPT_SQL} AS dept,
             CASE WHEN measure_value IS NULL THEN 'no_value'
                  WHEN count(measure_value) OVER (PARTITION BY academic_year, course, measure_name, instructor
                                                  ORDER BY src_seq) > 1 THEN 'superseded'
                  WHEN dept IS NULL THEN 'no_department'
                  WHEN instructor IS NULL THEN 'no_instructor'
                  WHEN regexp_full_match(measure_name, '[ABCDF] Grades') IS NOT TRUE THEN 'other_measure'
                  WHEN {number_sql("measure_value")} IS NULL THEN 'not_a_number'
                  ELSE 'counted' END AS fate
      FROM grade_rows)
GROUP BY dept, fate
"""


def survey_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the survey rows with data quality issues that distort scores, per department."""
    return quality.summarise_survey_quality(inputs.survey_rows(spark, data_dir))


_UNPARSABLE_SQL = " OR ".join(
    f"({answer} IS NOT NULL AND {share} IS NULL)" for answer, share in SHARE_SQL.items()
)
_SHARE_TOTAL_SQL = " + ".join(f"coalesce({share}, 0)" for share in SHARE_SQL.values())
SURVEY_QUALITY_SQL = f"""
SELECT {DEPT_SQL} AS dept, count(*) AS row_count, count(*) FILTER (copy_no > 1) AS repeated,
       count(*) FILTER (instructor_raw IS NULL) AS nameless, count(*) FILTER ({_UNPARSABLE_SQL}) AS unparsable,
       count(*) FILTER (round({_SHARE_TOTAL_SQL}, 6) NOT BETWEEN 97 AND 103) AS off_total
FROM (SELECT *, row_number() OVER (PARTITION BY course, course_name, instructor_raw, {", ".join(SHARE_SQL)}) AS copy_no
      FROM survey_rows)
GROUP BY 1
"""


def course_title_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the courses whose published title is missing or differs from their most frequent title."""
    return quality.find_title_variants(inputs.survey_rows(spark, data_dir))


COURSE_TITLE_VARIANTS_SQL = """
SELECT course, published_title, usual_title, usual_count, title_count, row_count
FROM (SELECT course, coalesce(first(course_name ORDER BY src_seq), '') AS published_title,
             count(DISTINCT course_name) AS title_count, count(*) AS row_count
      FROM survey_rows GROUP BY course)
JOIN (SELECT course, course_name AS usual_title, count(*) AS usual_count
      FROM survey_rows WHERE course_name IS NOT NULL GROUP BY course, course_name
      QUALIFY row_number() OVER (PARTITION BY course ORDER BY count(*) DESC, min(src_seq)) = 1) USING (course)
WHERE usual_title != published_title
"""


def roster_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each instructor name in the roster, grades and surveys."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("roster_lines", "grade_rows", "survey_rows")
    )
    return quality.reconcile_names(*tables)


ROSTER_RECONCILIATION_SQL = f"""
SELECT instructor, coalesce(roster_count, 0) AS roster_count, coalesce(grade_count, 0) AS grade_count,
       coalesce(survey_count, 0) AS survey_count,
       instructor IN (SELECT instructor FROM ({CATALOG_SPINE_SQL})) AS searchable
FROM (SELECT {strip_sql("line_text")} AS instructor, count(*) AS roster_count
      FROM roster_lines WHERE instructor != '' GROUP BY 1)
FULL JOIN (SELECT instructor, count(*) AS grade_count FROM grade_rows WHERE instructor IS NOT NULL GROUP BY 1)
USING (instructor)
FULL JOIN (SELECT instructor, count(*) AS survey_count FROM ({SCORED_SURVEY_ROWS_SQL}) GROUP BY 1) USING (instructor)
"""


def name_match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match surveyed instructors to their most likely name in the grade data for the same course."""
    return identity.find_name_match_candidates(inputs.load_spine(spark, data_dir))


def instructor_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each instructor's name variants under a canonical name."""
    return identity.cluster_name_variants(inputs.load_spine(spark, data_dir))
