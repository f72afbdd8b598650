"""Queries for the course hierarchy, tier assignments and the published catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.operators import catalog, hierarchy, surveys, tiers
from courselens.operators.windows import materialize_and_check_size
from courselens.plans import publish
from courselens.queries import inputs
from courselens.queries.inputs import DEPT_SQL
from courselens.queries.metrics import (
    GPA_ROLLUP_SQL,
    PAIR_GPA_SQL,
    SCORED_SURVEY_ROWS_SQL,
    SURVEY_SCORE_ROLLUP_SQL,
)
from courselens.sources import catalog_json
from courselens.sources.scratch import materialize, new_scratch_path
from courselens.sources.tables import table_path


def catalog_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the course-instructor pairs found in the grades or surveys, numbered in hierarchy order."""
    pairs = materialize(inputs.load_spine(spark, data_dir))
    numbered_pairs = hierarchy.number_pairs(pairs, hierarchy.courses(pairs))
    return numbered_pairs.select(
        "course", "instructor", "dept", "in_grades", "in_surveys", "pair_no"
    )


CATALOG_SPINE_SQL = f"""
WITH mentions AS (
    SELECT course, instructor, {DEPT_SQL} AS dept, NULL AS src_seq
    FROM grade_rows WHERE instructor IS NOT NULL AND measure_value IS NOT NULL
    UNION ALL SELECT course, instructor, dept, src_seq FROM ({SCORED_SURVEY_ROWS_SQL})
), merged AS (
    SELECT course, instructor, dept, bool_or(src_seq IS NULL) AS in_grades, count(src_seq) > 0 AS in_surveys,
           min(src_seq) AS first_seq
    FROM mentions WHERE dept IS NOT NULL GROUP BY ALL
), sortable AS (
    SELECT *, CASE WHEN NOT bool_or(in_grades) OVER d THEN min(first_seq) OVER d END AS dept_seq,
           CASE WHEN NOT bool_or(in_grades) OVER c THEN min(first_seq) OVER c END AS course_seq
    FROM merged WINDOW d AS (PARTITION BY dept), c AS (PARTITION BY course)
)
SELECT course, instructor, dept, in_grades, in_surveys,
       row_number() OVER (ORDER BY dept_seq NULLS FIRST, dept, course_seq NULLS FIRST, course, instructor) AS pair_no
FROM sortable
"""


def tier_sql(metric: str, window_spec: str) -> str:
    """Build a SQL expression that assigns a tier to ``metric`` within the peer group defined by ``window_spec``."""
    return f"""
    CASE WHEN {metric} IS NULL OR count(DISTINCT {metric}) OVER ({window_spec}) < 2 THEN 'N/A'
         WHEN {metric} >= quantile_cont({metric}, 0.6) OVER ({window_spec}) - 1e-12 THEN 'A'
         WHEN {metric} >= quantile_cont({metric}, 0.3) OVER ({window_spec}) - 1e-12 THEN 'B'
         ELSE 'C' END AS {metric}_tier"""


def pair_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade and survey metrics per course-instructor pair, with tiers computed within each course."""
    facts, is_small = materialize_and_check_size(inputs.load_facts(spark, data_dir))
    return catalog.build_pair_table(facts, known_small=is_small)


PAIR_TIERS_SQL = f"""
SELECT course, instructor, dept, gpa, {tier_sql("gpa", "PARTITION BY course")},
       score, {tier_sql("score", "PARTITION BY course")}, total_graded, a_pct, b_pct
FROM ({CATALOG_SPINE_SQL})
LEFT JOIN ({PAIR_GPA_SQL}) USING (course, instructor, dept)
LEFT JOIN (FROM ({SURVEY_SCORE_ROLLUP_SQL}) WHERE level = 'pair') USING (course, instructor)
"""


def course_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's title, GPA and survey score, with tiers computed within each department."""
    facts, is_small = materialize_and_check_size(
        inputs.load_titled_facts(spark, data_dir)
    )
    courses = catalog.build_course_table(facts, known_small=is_small)
    return courses.select("course", "dept", "course_name", *catalog.COURSE_METRICS)


COURSE_OUTLINE_SQL = f"""
SELECT course, dept, coalesce(title, '') AS course_name, first_pair_no
FROM (SELECT course, dept, min(pair_no) AS first_pair_no FROM ({CATALOG_SPINE_SQL}) GROUP BY ALL)
LEFT JOIN (SELECT course, first(course_name ORDER BY src_seq) AS title FROM survey_rows GROUP BY course) USING (course)
"""
COURSE_TIERS_SQL = f"""
SELECT course, dept, course_name, gpa, {tier_sql("gpa", "PARTITION BY dept")},
       score, {tier_sql("score", "PARTITION BY dept")}
FROM ({COURSE_OUTLINE_SQL})
LEFT JOIN (SELECT course, gpa FROM ({GPA_ROLLUP_SQL}) WHERE level = 'course') USING (course)
LEFT JOIN (SELECT course, score FROM ({SURVEY_SCORE_ROLLUP_SQL}) WHERE level = 'course') USING (course)
"""


def instructor_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each surveyed instructor's overall score and tier, using exact quantiles across all instructors."""
    return catalog.build_instructor_table(
        surveys.sum_pair_scores(inputs.survey_rows(spark, data_dir))
    )


INSTRUCTOR_TIERS_SQL = f"""
SELECT instructor, survey_count, score, {tier_sql("score", "")}
FROM ({SURVEY_SCORE_ROLLUP_SQL}) WHERE level = 'instructor'
"""


def approx_instructor_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return instructor scores and tiers, using cutoffs from a quantile sketch to avoid a global sort."""
    scores = surveys.compute_instructor_scores(
        surveys.sum_pair_scores(inputs.survey_rows(spark, data_dir))
    )
    return tiers.with_approximate_tiers(
        materialize(scores.drop("survey_count")), "score"
    )


def tier_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tier cutoffs and member count per tier for each peer group."""
    return catalog.compute_peer_group_cutoffs(
        materialize(inputs.load_facts(spark, data_dir))
    )


TIER_CUTOFFS_SQL = f"""
WITH members AS (
    SELECT 'course' AS scope, course AS group_id, gpa, gpa_tier, score, score_tier FROM ({PAIR_TIERS_SQL})
    UNION ALL SELECT 'department', dept, gpa, gpa_tier, score, score_tier FROM ({COURSE_TIERS_SQL})
    UNION ALL SELECT 'all', '', NULL, NULL, score, score_tier FROM ({INSTRUCTOR_TIERS_SQL})
)
SELECT scope, group_id, metric, count(*) AS peers, quantile_cont(value, 0.3) AS p30, quantile_cont(value, 0.6) AS p60,
       count(*) FILTER (tier = 'A') AS tier_a, count(*) FILTER (tier = 'B') AS tier_b,
       count(*) FILTER (tier = 'C') AS tier_c
FROM (SELECT scope, group_id, 'gpa' AS metric, gpa AS value, gpa_tier AS tier FROM members
      UNION ALL SELECT scope, group_id, 'score', score, score_tier FROM members)
WHERE value IS NOT NULL
GROUP BY ALL
"""


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the catalog, then return its flattened JSON entries."""
    return _publish_and_read_entries(
        spark, table_path(data_dir, "grade_rows"), table_path(data_dir, "survey_rows")
    )


def format_metric_sql(metric: str, pattern: str) -> str:
    """Build a SQL expression that formats ``metric`` with a printf pattern, rendering null as 'N/A'."""
    return f"coalesce(printf('{pattern}', {metric}), 'N/A') AS {metric}"


_GPA_SQL = format_metric_sql("gpa", "%.2f")
_SCORE_SQL = format_metric_sql("score", "%.1f%%")
CATALOG_ENTRIES_SQL = f"""
WITH tiered_courses AS ({COURSE_TIERS_SQL})
SELECT 'pair' AS level, dept, course, instructor, NULL AS course_name, {_GPA_SQL}, gpa_tier, {_SCORE_SQL}, score_tier,
       {format_metric_sql("total_graded", "%d")}, {format_metric_sql("a_pct", "%.1f%%")}, {format_metric_sql("b_pct", "%.1f%%")}
FROM ({PAIR_TIERS_SQL})
UNION ALL BY NAME
SELECT 'course' AS level, dept, course, course_name, {_GPA_SQL}, gpa_tier, {_SCORE_SQL}, score_tier FROM tiered_courses
UNION ALL BY NAME
SELECT 'department' AS level, dept, {_GPA_SQL}
FROM (SELECT DISTINCT dept FROM tiered_courses)
LEFT JOIN (SELECT dept, gpa FROM ({GPA_ROLLUP_SQL}) WHERE level = 'department') USING (dept)
UNION ALL BY NAME
SELECT 'instructor' AS level, instructor, {_SCORE_SQL}, score_tier FROM ({INSTRUCTOR_TIERS_SQL})
"""


def publish_catalog_shards(
    spark: SparkSession, data_dir: str, entries_per_shard: int = 1000
) -> DataFrame:
    """Publish the catalog in shards small enough for a web page and return the manifest with per-shard summaries."""
    return catalog_json.describe_shards(
        spark, _publish_catalog_json(spark, data_dir, entries_per_shard)
    )


_NUMBERED_ENTRIES_SQL = f"""
SELECT *, row_number() OVER (ORDER BY pair_no NULLS LAST, instructor) AS entry_no
FROM (SELECT pair_no, dept, course, instructor FROM ({CATALOG_SPINE_SQL})
      UNION ALL SELECT NULL, NULL, NULL, instructor FROM ({INSTRUCTOR_TIERS_SQL}))
"""
CATALOG_SHARDS_SQL = f"""
WITH entries AS ({_NUMBERED_ENTRIES_SQL}), sharded AS (
    SELECT *, (entry_no - 1) // 1000 + 1 AS shard_no,
           entry_no = min(entry_no) OVER (PARTITION BY (entry_no - 1) // 1000, dept) AS opens_dept
    FROM entries
)
SELECT shard_no, 'catalog-' || shard_no || '.json' AS file_name,
       first(course ORDER BY entry_no) AS first_course, first(instructor ORDER BY entry_no) AS first_instructor,
       last(course ORDER BY entry_no) AS last_course, last(instructor ORDER BY entry_no) AS last_instructor,
       coalesce(list(dept ORDER BY entry_no) FILTER (opens_dept AND dept IS NOT NULL), []) AS depts,
       count(DISTINCT course) AS course_count, count(course) AS pair_count, count(*) - count(course) AS instructor_count
FROM sharded GROUP BY shard_no
"""


def catalog_key_directory(
    spark: SparkSession, data_dir: str, entries_per_shard: int = 1000
) -> DataFrame:
    """Publish the sharded catalog and return the index that web pages use to look up each key's shard range."""
    return catalog_json.read_keys(
        spark, _publish_catalog_json(spark, data_dir, entries_per_shard)
    )


KEY_DIRECTORY_SQL = f"""
WITH entries AS ({_NUMBERED_ENTRIES_SQL}), keys (kind, id, entry_no) AS (
    SELECT 'dept', dept, entry_no FROM entries WHERE dept IS NOT NULL
    UNION ALL SELECT 'course', course, entry_no FROM entries WHERE dept IS NOT NULL
    UNION ALL SELECT 'prof', instructor, entry_no FROM entries WHERE dept IS NULL
)
SELECT kind, id, (min(entry_no) - 1) // 1000 + 1 AS first_shard, (max(entry_no) - 1) // 1000 + 1 AS last_shard
FROM keys GROUP BY kind, id
"""


def catalog_source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog once without grades and once without surveys; ``lost`` labels the missing source."""
    missing_path = new_scratch_path(spark, "missing")
    without_grades = _publish_and_read_entries(
        spark, missing_path, table_path(data_dir, "survey_rows")
    )
    without_surveys = _publish_and_read_entries(
        spark, table_path(data_dir, "grade_rows"), missing_path
    )
    return without_grades.selectExpr("'grades' AS lost", "*").union(
        without_surveys.selectExpr("'surveys'", "*")
    )


FALLBACK_CATALOGS_SQL = f"""
SELECT 'grades' AS lost, * FROM (WITH grade_rows AS (FROM main.grade_rows LIMIT 0) FROM ({CATALOG_ENTRIES_SQL}))
UNION ALL
SELECT 'surveys', * FROM (WITH survey_rows AS (FROM main.survey_rows LIMIT 0) FROM ({CATALOG_ENTRIES_SQL}))
"""


def _publish_and_read_entries(
    spark: SparkSession, grades_path: str, surveys_path: str
) -> DataFrame:
    published_catalog = publish.publish_catalog(
        spark, grades_path, surveys_path, new_scratch_path(spark, "catalog")
    )
    return catalog.flatten_catalog(published_catalog)


def _publish_catalog_json(
    spark: SparkSession, data_dir: str, entries_per_shard: int
) -> str:
    catalog_data = catalog.build_catalog(
        inputs.grade_rows(spark, data_dir), inputs.survey_rows(spark, data_dir)
    )
    return publish.json_folder(
        publish.store_catalog(
            catalog_data, new_scratch_path(spark, "catalog"), entries_per_shard
        )
    )
