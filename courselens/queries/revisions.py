"""Queries for rating history and for ratings with instructor aliases merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.operators import aliases, identity
from courselens.plans import publish, revisions
from courselens.queries import inputs
from courselens.queries.catalog import (
    CATALOG_ENTRIES_SQL,
    PAIR_TIERS_SQL,
    format_metric_sql,
    tier_sql,
)
from courselens.queries.metrics import GRADE_DISTRIBUTIONS_SQL, SCORED_SURVEY_ROWS_SQL
from courselens.sources.scratch import materialize, new_scratch_path


def backfill_rating_history(
    spark: SparkSession, data_dir: str, year: str | None = None
) -> DataFrame:
    """Backfill the SCD Type 2 history of each pair's GPA and tier; return all versions, or those valid in ``year``."""
    output_path = new_scratch_path(spark, "history")
    revisions.backfill_history(inputs.grade_rows(spark, data_dir), output_path)
    return revisions.read_history(spark, output_path, year)


RATING_HISTORY_SQL = f"""
WITH snapshots AS (
    SELECT year, course, instructor, dept, sum(a_count + b_count + c_count + d_count + f_count) AS graded,
           if(graded > 0, sum(4 * a_count + 3 * b_count + 2 * c_count + d_count) / graded, NULL) AS gpa,
           if(graded > 0, trunc(graded)::BIGINT, NULL) AS total_graded
    FROM (SELECT DISTINCT academic_year AS year FROM grade_rows)
    JOIN ({GRADE_DISTRIBUTIONS_SQL}) ON academic_year <= year
    WHERE dept IS NOT NULL AND instructor IS NOT NULL
    GROUP BY year, course, instructor, dept
), tiered AS (
    SELECT *, {tier_sql("gpa", "PARTITION BY year, course")} FROM snapshots
), compared AS (
    SELECT *, CASE WHEN row_number() OVER earlier = 1 THEN 'first'
                   WHEN lag([gpa, total_graded]) OVER earlier != [gpa, total_graded] THEN 'grades'
                   WHEN lag(gpa_tier) OVER earlier != gpa_tier THEN 'peers' END AS cause
    FROM (SELECT * REPLACE ({format_metric_sql("gpa", "%.2f")}, {format_metric_sql("total_graded", "%d")}) FROM tiered)
    WINDOW earlier AS (PARTITION BY course, instructor ORDER BY year)
)
SELECT course, instructor, year AS valid_from,
       lead(year) OVER (PARTITION BY course, instructor ORDER BY year) AS valid_to,
       dept, gpa, gpa_tier, total_graded, cause
FROM compared WHERE cause IS NOT NULL
"""


def merge_instructor_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog with each cluster of name variants merged, and return its pairs with their merge lineage."""
    facts = materialize(inputs.load_facts(spark, data_dir))
    clusters = identity.cluster_name_variants(facts.filter("dept IS NOT NULL"))
    sources = inputs.grade_rows(spark, data_dir), inputs.survey_rows(spark, data_dir)
    release = revisions.publish_merged_catalog(
        *sources, clusters, new_scratch_path(spark, "catalog")
    )
    return aliases.build_merge_report(
        facts,
        revisions.read_redirects(spark, release),
        publish.read_json(spark, release),
    )


def _apply_aliases_sql(relation: str) -> str:
    return f"SELECT * REPLACE (coalesce(canonical, instructor) AS instructor) FROM {relation} NATURAL LEFT JOIN aliases"


# Requires an extra table, aliases (instructor, canonical), because the name clustering has no SQL equivalent.
MERGED_PAIRS_SQL = f"""
WITH entries AS (
    WITH grade_rows AS ({_apply_aliases_sql("main.grade_rows")})
    FROM ({CATALOG_ENTRIES_SQL.replace(SCORED_SURVEY_ROWS_SQL, _apply_aliases_sql(f"({SCORED_SURVEY_ROWS_SQL})"))})
), origins AS (
    SELECT course, instructor, list(spelling ORDER BY spelling) AS spellings, count(gpa + score) > 0 AS had_both
    FROM ({_apply_aliases_sql(f"(SELECT *, instructor AS spelling FROM ({PAIR_TIERS_SQL}))")}) GROUP BY ALL
)
SELECT p.course, p.instructor, p.dept, p.gpa, p.gpa_tier, p.score, p.score_tier, p.total_graded,
       coalesce(i.score, 'N/A') AS global_score, coalesce(i.score_tier, 'N/A') AS global_tier, spellings,
       p.gpa != 'N/A' AND p.score != 'N/A' AND NOT had_both AS reunited
FROM (FROM entries WHERE level = 'pair') p
JOIN origins USING (course, instructor)
LEFT JOIN (FROM entries WHERE level = 'instructor') i ON i.instructor = p.instructor
"""
