"""Tests that the distributed suffix sort finds the same duplicate spans as a brute-force sliding window."""

from __future__ import annotations

import hashlib
import random
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm import queries, suffix_dedup
from courselens.llm.multikey import multikey_quicksort
from courselens.llm.suffix_dedup import find_duplicate_spans, remove_duplicate_spans
from courselens.llm.suffixes import WindowGeometry
from tests.llm.corpus import (
    documents,
    split_around_spans,
    random_text,
    repeated_spans,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, list_scratch_entries, read_table_rows


def _overlapping_documents(seed: int) -> list[tuple]:
    """Generate documents that share substrings at arbitrary offsets; about a third also contain a common passage."""
    rng = random.Random(seed)
    passage = random_text(rng, 25)
    texts = [random_text(rng, 60)]
    for i in range(90):
        source_text = rng.choice(texts)
        offset = rng.randrange(100)
        parts = [
            random_text(rng, 5),
            source_text[offset : offset + rng.randrange(30, 90)],
            random_text(rng, 2),
            passage * (i % 3 == 0),
        ]
        texts.append("".join(rng.sample(parts, len(parts))))
    texts += [
        "a" * 400,
        "a" * 60,
        "ab" * 200,
        "ba" * 30,
        texts[5],
        texts[5],
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def _with_expected_spans(rows, window_size):
    spans = [
        [{"start": start, "end": end} for start, end in doc_spans]
        for doc_spans in repeated_spans(rows, window_size)
    ]
    return [
        (*row, doc_spans)
        for row, doc_spans in zip(with_conflicting_columns(rows), spans)
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 300), st.integers(1, 30), st.floats(0, 0.5), st.integers(0, 99))
def test_multikey_quicksort(count, width, density, seed):
    strings = (np.random.default_rng(seed).random((count, width)) < density).astype(
        np.uint8
    ) * 255
    order, lcp_lengths = multikey_quicksort(strings)
    sorted_strings = list(map(bytes, strings[order]))
    assert sorted(order) == list(range(count)) and sorted_strings == sorted(
        sorted_strings
    )
    assert list(lcp_lengths) == [
        len(commonprefix(pair)) for pair in zip([b"", *sorted_strings], sorted_strings)
    ]


@pytest.mark.parametrize("size, bucket_suffixes", [(50, 100), (50, 100_000), (9, 500)])
def test_spans_are_independent_of_bucket_boundaries(spark, size, bucket_suffixes):
    rows = _overlapping_documents(size + bucket_suffixes)
    assert_same_rows(
        find_duplicate_spans(documents(spark, rows), size, bucket_suffixes),
        _with_expected_spans(rows, size),
    )


@pytest.mark.parametrize("fan_out, ranges", [(3, 2), (5, 4)])
def test_materialized_ranges_bound_fan_out_with_many_buckets(
    spark, monkeypatch, stored_plans, fan_out, ranges
):
    original_splitters_at = suffix_dedup._RangePartitionSorter._splitters_at
    splitter_requests = []
    monkeypatch.setattr(
        suffix_dedup._RangePartitionSorter,
        "_splitters_at",
        lambda *args: splitter_requests.append(args[1]) or original_splitters_at(*args),
    )
    for name, value in {
        "_FAN_OUT": fan_out,
        "_MIN_RANGES": ranges,
        "_MAX_RANGES": ranges,
    }.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    rows = _overlapping_documents(fan_out)
    entries_before = list_scratch_entries(spark)
    assert_same_rows(
        find_duplicate_spans(documents(spark, rows), bucket_suffixes=50),
        _with_expected_spans(rows, 50),
    )

    partition_counts = [
        int(count)
        for plan in stored_plans
        for count in re.findall(r"partition_id\(target#\d+\), (\d+)", plan)
    ]
    assert (
        sum(partition_counts) > 2 * fan_out
        and max(partition_counts) <= fan_out
        and max(map(len, splitter_requests)) <= fan_out + 1
    )
    assert not [
        path
        for entry in list_scratch_entries(spark) - entries_before
        for path in entry.rglob("parcels")
    ]


def test_edge_case_rows(spark):
    rng = random.Random(5)
    long_text = random_text(rng, 45_000)
    first = random_text(rng, 20)
    second = random_text(rng, 20)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"!{long_text[1000:]}"),
        (None, first),
        (None, second * 2),
    ]
    rows += [
        (5, first),
        (5, first),
        (5, long_text[:300]),
        (6, first[:30]),
        (7, first[30:]),
        (8, first),
        (8, first),
    ]
    assert_same_rows(
        find_duplicate_spans(documents(spark, rows), bucket_suffixes=8000),
        _with_expected_spans(rows, 50),
    )
    assert find_duplicate_spans(documents(spark, [])).collect() == []


def test_splitters_handle_skew_from_a_passage_shared_by_all_documents(spark):
    texts_df = spark.range(3000).selectExpr(
        "id AS rank", "0L AS variant", "CAST(repeat('z', 50) AS binary) AS bytes"
    )
    splitters_df, total = suffix_dedup._sample_splitters(
        texts_df, WindowGeometry(50), 300
    )
    assert total >= splitters_df.select("key").distinct().count() >= 7


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    shared = "0123456789" * 5
    rows = [
        (1, f"é{shared}é", 52),
        (2, f"aĩ{shared}èb", 54),
        (3, shared, 50),
        (4, None, None),
        (5, "", 7),
    ]
    cleaned_df = remove_duplicate_spans(
        documents(spark, rows, "doc_id bigint, text string, n_chars bigint")
    )
    assert_same_rows(
        cleaned_df, with_conflicting_columns([rows[0], (2, "ab", 2), rows[3], rows[4]])
    )


def test_digests_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    expected = []
    for (doc_id, text, *_), spans in zip(rows, repeated_spans(rows, 50)):
        size = len(text.encode())
        deduplicated = b"".join(split_around_spans(text, spans))
        expected.append(
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert_same_rows(queries.suffix_dedup(spark, sample_dir), expected)
