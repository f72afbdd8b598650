"""Tests that streaming jobs match the batch results regardless of input order, batching and restarts."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from courselens.queries import streams
from courselens.queries.catalog import CATALOG_SPINE_SQL
from courselens.sources import master
from courselens.sources.keyed_tables import KeyedTable
from courselens.sources.tables import read_table_stream
from courselens.streaming import fetch_health, ratings, traffic
from tests import brute_force
from tests.support import assert_same_rows, append_table_file, run_sql, read_table_rows


def _run_incrementally(spark, data_dir, input_dir, tables, start_query) -> None:
    """Write each table as three files in random row order and run the job twice: on two micro-batches, then on one."""
    shuffled = {
        name: random.Random(1).sample(
            rows := read_table_rows(data_dir, name), len(rows)
        )
        for name in tables
    }
    for file_indices in ((0, 1), (2,)):
        for name in tables:
            for file_index in file_indices:
                append_table_file(input_dir, name, shuffled[name][file_index::3])
        start_query(
            *[
                read_table_stream(spark, str(input_dir), name, files_per_batch=1)
                for name in tables
            ]
        ).awaitTermination()


def _expected_hourly_health(data_dir):
    classified = brute_force.classify_responses(
        read_table_rows(data_dir, "fetch_responses")
    )
    by_hour = brute_force.group_by_key(
        classified,
        lambda row: row.fetched_at.replace(minute=0, second=0, microsecond=0),
    )
    for hour, group in by_hour.items():
        counts = Counter(response.outcome for response in group)
        alert = counts["login"] > 0 or counts["failed"] > len(group) / 10
        yield hour, counts["success"], counts["skipped"], counts["failed"], counts[
            "login"
        ], alert


def _expected_page_traffic(data_dir):
    site = brute_force.SitePages(run_sql(data_dir, CATALOG_SPINE_SQL))

    def get_group_key(request):
        kind, _, resolved, page_id, _ = site.resolve(request[3])
        return request[2].date(), kind if resolved else "dead", page_id or ""

    for key, group in brute_force.group_by_key(
        set(read_table_rows(data_dir, "link_requests")), get_group_key
    ).items():
        yield *key, len(group), len({request[1] for request in group} - {None})


def _expected_followups(data_dir):
    requests_by_visitor = brute_force.group_by_key(
        set(read_table_rows(data_dir, "link_requests")), lambda request: request[1]
    )
    for search_id, visitor, searched_at, term in set(
        read_table_rows(data_dir, "search_log")
    ):
        query = (term or "").strip().upper()
        if visitor is None or len(query.encode("utf-16-le")) < 4:
            continue
        for request_id, _, requested_at, url in requests_by_visitor[visitor]:
            kind, key, _, _ = brute_force.parse_link(url)
            delay_us = (requested_at - searched_at) // timedelta(microseconds=1)
            if kind != "home" and 0 <= delay_us <= 60_000_000:
                yield search_id, request_id, query, kind, key, delay_us


def test_single_run_over_full_tables_matches_batch(spark, sample_dir):
    assert_same_rows(
        streams.stream_fetch_health(spark, sample_dir),
        _expected_hourly_health(sample_dir),
    )
    assert_same_rows(
        streams.stream_page_traffic(spark, sample_dir),
        _expected_page_traffic(sample_dir),
    )
    assert_same_rows(
        streams.stream_search_followups(spark, sample_dir),
        _expected_followups(sample_dir),
    )


def test_pair_gpa_matches_batch(spark, awkward_dir, tmp_path):
    job_dir = str(tmp_path / "job")
    _run_incrementally(
        spark,
        awkward_dir,
        tmp_path,
        ["grade_rows"],
        lambda df: ratings.start_pair_gpa(df, job_dir),
    )
    assert_same_rows(
        ratings.read_pair_gpa(spark, job_dir),
        run_sql(awkward_dir, streams.TIERED_PAIR_GPA_SQL),
    )


def test_survey_scores_are_idempotent_when_batch_fails_after_upsert(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job_dir = str(tmp_path / "job")
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(*args):
        original_upsert(*args)
        raise InterruptedError

    def crash_then_restart(df):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(KeyedTable, "upsert", upsert_then_fail)
            ratings.start_survey_scores(df, job_dir).awaitTermination()
        return ratings.start_survey_scores(df, job_dir)

    _run_incrementally(
        spark, awkward_dir, tmp_path, ["survey_rows"], crash_then_restart
    )
    assert_same_rows(
        ratings.read_survey_scores(spark, job_dir),
        run_sql(awkward_dir, streams.PAIR_SURVEY_SCORES_SQL),
    )


def test_fetch_health_groups_by_utc_hour_regardless_of_session_time_zone(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})
    job_dir = str(tmp_path / "job")
    _run_incrementally(
        spark,
        awkward_dir,
        tmp_path,
        ["fetch_responses"],
        lambda df: fetch_health.start_fetch_health(df, job_dir),
    )
    configure({"spark.sql.session.timeZone": "UTC"})
    assert_same_rows(
        fetch_health.read_fetch_health(spark, job_dir),
        _expected_hourly_health(awkward_dir),
    )


def test_search_followups_match_batch(spark, awkward_dir, tmp_path):
    job_dir = str(tmp_path / "job")
    tables = ["search_log", "link_requests"]
    _run_incrementally(
        spark,
        awkward_dir,
        tmp_path,
        tables,
        lambda *dfs: traffic.start_search_followups(*dfs, job_dir),
    )
    assert_same_rows(
        traffic.read_search_followups(spark, job_dir), _expected_followups(awkward_dir)
    )
