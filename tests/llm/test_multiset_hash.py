"""Tests for multiset fingerprints, which are sums of paragraph hashes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array, array_repeat, col, lit

from courselens.llm import multiset_hash
from courselens.llm.multiset_hash import (
    NUM_LANES,
    add,
    fingerprint,
    from_hex,
    estimate_jaccard_similarity,
    subtract,
    to_hex,
)
from tests.llm.corpus import documents, sum_hash_lanes, with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, create_df, collect_rows


def _make_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_edge_cases_match_reference_sums(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "\n\n"),
        (3, "é\r\nb\n\nb"),
        (3, "é\r\nb\n\nb"),
        (4, _make_paragraphs(range(2000))),
    ]
    fingerprinted_df = multiset_hash.with_fingerprints(
        documents(spark, rows).withColumn("fingerprint", lit("replaced"))
    )
    assert_same_rows(
        fingerprinted_df,
        [(*row, sum_hash_lanes(row[1])) for row in with_conflicting_columns(rows)],
    )
    assert "Python" not in executed_plan(fingerprinted_df)
    assert multiset_hash.with_fingerprints(documents(spark, [])).collect() == []


def test_fingerprint_is_order_independent_and_incrementally_updatable(spark):
    def hash_text(text):
        return fingerprint(lit(text))

    max_fingerprint = array_repeat(lit(2**31 - 1), NUM_LANES)
    checks = [
        hash_text("a\nb\nc") == hash_text("c\na\nb"),
        hash_text("a\nb") != hash_text("a\nb\nb"),
        subtract(add(hash_text("a\nb\nb"), hash_text("c")), hash_text("b"))
        == hash_text("a\nc\nb"),
        subtract(add(max_fingerprint, hash_text("a")), hash_text("a"))
        == max_fingerprint,
        from_hex(to_hex(hash_text("a"))) == hash_text("a"),
        to_hex(hash_text("")) == "0" * 8 * NUM_LANES,
    ]
    assert spark.range(1).select(array(*checks)).first()[0] == [True] * len(checks)


def test_jaccard_estimate_tracks_paragraph_overlap(spark):
    approx_cases = [
        (
            _make_paragraphs(range(60)),
            _make_paragraphs(range(shift, 60 + shift)),
            (60 - shift) / (60 + shift),
        )
        for shift in (5, 20, 60)
    ]
    exact_cases = [("a\nb", "b\na", 1.0), (None, "", 1.0), ("", "a", 0.0)]
    pairs_df = create_df(
        spark, "a string, b string, wanted double", approx_cases + exact_cases
    )
    estimates = [
        row[0]
        for row in collect_rows(
            pairs_df.select(
                estimate_jaccard_similarity(
                    fingerprint(col("a")), fingerprint(col("b"))
                )
            )
        )
    ]
    assert estimates[:3] == pytest.approx(
        [row[2] for row in approx_cases], abs=0.15
    ) and estimates[3:] == [row[2] for row in exact_cases]


def test_combined_fingerprint_is_independent_of_row_boundaries(spark):
    rows = [(1, "a\nb"), (1, "c"), (2, "b"), (2, "c\na"), (2, None)]
    fingerprinted_df = multiset_hash.with_fingerprints(documents(spark, rows))
    combined_df = multiset_hash.combine_fingerprints(fingerprinted_df, ["doc_id"])
    assert_same_rows(
        combined_df, [(doc_id, sum_hash_lanes("a\nb\nc")) for doc_id in (1, 2)]
    )
