"""Streaming queries, each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.operators import links
from courselens.queries import inputs
from courselens.queries.catalog import PAIR_TIERS_SQL
from courselens.queries.metrics import PAIR_GPA_SQL, SCORED_SURVEY_ROWS_SQL
from courselens.sources.scratch import new_scratch_path, materialize_as_parquet
from courselens.sources.tables import read_table_stream
from courselens.streaming import fetch_health, ratings, traffic


def stream_pair_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's GPA and tier, updated incrementally from the stream of grade rows."""
    job_dir = new_scratch_path(spark, "pair-gpa")
    ratings.start_pair_gpa(
        read_table_stream(spark, data_dir, "grade_rows"), job_dir
    ).awaitTermination()
    return ratings.read_pair_gpa(spark, job_dir)


TIERED_PAIR_GPA_SQL = f"""
SELECT course, instructor, dept, graded, gpa, gpa_tier
FROM ({PAIR_GPA_SQL}) JOIN (SELECT course, instructor, gpa_tier FROM ({PAIR_TIERS_SQL})) USING (course, instructor)
"""


def stream_survey_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's survey score, updated incrementally from the stream of survey rows."""
    job_dir = new_scratch_path(spark, "survey-scores")
    ratings.start_survey_scores(
        read_table_stream(spark, data_dir, "survey_rows"), job_dir
    ).awaitTermination()
    return ratings.read_survey_scores(spark, job_dir)


PAIR_SURVEY_SCORES_SQL = f"""
SELECT course, instructor, count(*) AS survey_count, avg(score) AS score,
       min(src_seq) AS first_seq, max(src_seq) AS last_seq
FROM ({SCORED_SURVEY_ROWS_SQL}) WHERE course IS NOT NULL GROUP BY course, instructor
"""


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly fetch outcomes and alerts."""
    job_dir = new_scratch_path(spark, "fetch-health")
    fetch_health.start_fetch_health(
        read_table_stream(spark, data_dir, "fetch_responses"), job_dir
    ).awaitTermination()
    return fetch_health.read_fetch_health(spark, job_dir)


def stream_page_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily view and visitor counts per page."""
    job_dir = new_scratch_path(spark, "page-traffic")
    pages = materialize_as_parquet(
        links.site_pages(inputs.load_spine(spark, data_dir)), "pages"
    )
    traffic.start_page_traffic(
        read_table_stream(spark, data_dir, "link_requests"), pages, job_dir
    ).awaitTermination()
    return traffic.read_page_traffic(spark, job_dir)


def stream_search_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that visitors request within a minute of a search."""
    job_dir = new_scratch_path(spark, "search-followups")
    log_streams = (
        read_table_stream(spark, data_dir, name)
        for name in ("search_log", "link_requests")
    )
    traffic.start_search_followups(*log_streams, job_dir).awaitTermination()
    return traffic.read_search_followups(spark, job_dir)
