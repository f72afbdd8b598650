"""Tests for classifying fetched responses and for appending and merging their grades."""

from __future__ import annotations

from collections import Counter

import pytest
from courselens.queries import gathering
from courselens.queries.catalog import PAIR_TIERS_SQL
from courselens.queries.metrics import CLEAN_GRADES_SQL
from courselens.sources import master
from courselens.sources.csv_documents import DOWNLOAD_LAYOUT
from courselens.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, run_sql, read_table_rows


def _expected_classifications(data_dir):
    return brute_force.classify_responses(read_table_rows(data_dir, "fetch_responses"))


def _expected_fetched_rows(data_dir):
    return brute_force.parse_response_rows(read_table_rows(data_dir, "fetch_responses"))


def _expected_merged_rows(data_dir):
    stored_rows = read_table_rows(data_dir, "grade_rows")
    fetched_rows = _expected_fetched_rows(data_dir)
    all_rows = brute_force.appended(stored_rows, fetched_rows)
    response_id_by_seq = {
        row[0]: source_row[0]
        for row, source_row in zip(all_rows[len(stored_rows) :], fetched_rows)
    }
    return [
        (*row[:4], row[5], response_id_by_seq.get(row[4]))
        for row in run_sql(data_dir, CLEAN_GRADES_SQL, grade_rows=all_rows)
    ]


def _expected_upserted_rows(data_dir):
    all_rows = brute_force.appended(
        read_table_rows(data_dir, "grade_rows"), _expected_fetched_rows(data_dir)
    )
    existing = {row[:2]: row[:8] for row in run_sql(data_dir, PAIR_TIERS_SQL)}
    return [
        (
            *row[:8],
            (
                "inserted"
                if row[:2] not in existing
                else "unchanged" if existing[row[:2]] == row[:8] else "updated"
            ),
        )
        for row in run_sql(data_dir, PAIR_TIERS_SQL, grade_rows=all_rows)
    ]


def test_classifies_outcomes_and_flags_discarded_responses(spark, data_dir):
    expected = [
        (*response[:3], response.outcome, response.discarded)
        for response in _expected_classifications(data_dir)
    ]
    assert {row[3] for row in expected} == {"success", "skipped", "failed", "login"}
    assert_same_rows(gathering.classify_responses(spark, data_dir), expected)


def test_run_summary(spark, data_dir):
    expected = []
    for run_id, responses in brute_force.group_by_key(
        _expected_classifications(data_dir), lambda response: response.run_id
    ).items():
        item_numbers = [response.item_no for response in responses]
        outcome_counts = Counter(
            "discarded" if response.discarded else response.outcome
            for response in responses
        )
        resume_from = min(
            (response.item_no for response in responses if response.outcome == "login"),
            default=None,
        )
        counts = [
            outcome_counts[outcome]
            for outcome in ("success", "skipped", "failed", "discarded")
        ]
        expected.append(
            (run_id, min(item_numbers), max(item_numbers), *counts, resume_from)
        )
    assert_same_rows(gathering.fetch_run_summary(spark, data_dir), expected)


def test_pending_fetches(spark, data_dir):
    attempts_by_name = brute_force.group_by_key(
        _expected_classifications(data_dir), lambda response: response.instructor
    )
    roster = [
        text.strip()
        for _, text in sorted(read_table_rows(data_dir, "roster_lines"))
        if text.strip()
    ]
    expected = []
    for name in set(roster):
        attempts = sorted(
            attempts_by_name[name],
            key=lambda response: (response.fetched_at, response.response_id),
        )
        if not any(
            response.outcome in ("success", "skipped") and not response.discarded
            for response in attempts
        ):
            reason = (
                "never_fetched"
                if not attempts
                else "session_expired" if attempts[-1].discarded else "failed"
            )
            expected.append((name, roster.index(name) + 1, len(attempts), reason))
    assert_same_rows(gathering.pending_fetches(spark, data_dir), expected)


def test_header_drift(spark, data_dir):
    parsed_responses = [
        response for response in _expected_classifications(data_dir) if response.records
    ]
    responses_by_header = brute_force.group_by_key(
        parsed_responses,
        lambda response: tuple(name.strip() for name in response.records[0]),
    )
    standard_header = tuple(DOWNLOAD_LAYOUT.values())
    expected = [
        (
            group[0].response_id,
            list(header),
            len(group),
            sum(len(response.records) - 1 for response in group),
            set(standard_header) <= set(header),
            header == standard_header,
        )
        for header, group in responses_by_header.items()
    ]
    assert_same_rows(gathering.response_header_drift(spark, data_dir), expected)


def test_ingest_responses(spark, data_dir):
    assert_same_rows(
        gathering.ingest_responses(spark, data_dir), _expected_fetched_rows(data_dir)
    )


def test_merge_new_grades(spark, data_dir):
    assert_same_rows(
        gathering.merge_new_grades(spark, data_dir), _expected_merged_rows(data_dir)
    )


def test_upsert_matches_full_rebuild(spark, data_dir):
    expected = _expected_upserted_rows(data_dir)
    assert {row[-1] for row in expected} == {"inserted", "updated", "unchanged"}
    assert_same_rows(gathering.upsert_pair_tiers(spark, data_dir), expected)
