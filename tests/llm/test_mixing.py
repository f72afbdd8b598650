"""Tests that temperature sampling weights meet their target and that the sampled mix matches the weights."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from courselens.llm import queries
from courselens.llm.mixing import MixTarget, mix_sources, compute_source_weights
from tests.brute_force import group_by_key
from tests.llm.corpus import PYTHON_PLAN_NODES, documents, with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, create_df, read_table_rows

SCHEMA = "doc_id bigint, text string, source string"
SOURCE_SIZES = {"web": 900_000, "books": 90_000, "code": 9_000, None: 1_000}


def _collect_weights(spark, **target_kwargs):
    sizes_df = create_df(
        spark,
        "source string, source_tokens bigint",
        [*SOURCE_SIZES.items(), ("blank", 0)],
    )
    return compute_source_weights(sizes_df, MixTarget(**target_kwargs)).collect()


def test_bisection_converges_to_target_entropy(spark):
    rows = _collect_weights(spark, entropy_bits=1.5, max_epochs=1000)
    raw_weights = {
        source: size ** rows[0].exponent for source, size in SOURCE_SIZES.items()
    }
    assert {
        row.source: row.weight * sum(raw_weights.values()) for row in rows
    } == pytest.approx(raw_weights)
    assert -sum(row.weight * math.log2(row.weight) for row in rows) == pytest.approx(
        1.5, abs=1e-5
    )


def test_max_epochs_limits_flattening(spark):
    rows = _collect_weights(spark, flattening=1, max_epochs=3)
    assert max(row.quota / row.source_tokens for row in rows) == 3
    with pytest.raises(ValueError, match="cannot fill"):
        _collect_weights(spark, max_epochs=2, budget_tokens=2_000_001)


def test_sampling_meets_quotas_evenly_and_deterministically(spark, tiny_tasks):
    rng = random.Random(7)
    sources = ["web"] * 900 + ["books"] * 150 + [None] * 40
    rows = [
        (doc_id, "word " * rng.randint(1, 30), source)
        for doc_id, source in enumerate(sources)
    ]
    mixed_df = mix_sources(documents(spark, rows, SCHEMA), block_docs=8)
    assert "Python" not in executed_plan(mixed_df)
    sampled_rows = mixed_df.collect()
    budget = sum(len(row[1].split()) for row in rows)

    sample_counts = Counter(row.doc_id for row in sampled_rows)
    for source, source_rows in group_by_key(
        sampled_rows, lambda row: row.source
    ).items():
        assert (
            abs(
                sum(len(row.text.split()) for row in source_rows)
                - source_rows[0].weight * budget
            )
            <= 16
        )
        counts = [sample_counts[row[0]] for row in rows if row[2] == source]
        assert max(counts) - min(counts) <= 1 and max(counts) <= 4
        assert (min(counts) == 0) == (source == "web")
        assert sum(row.mix_order < 0.5 for row in source_rows) / len(
            source_rows
        ) == pytest.approx(0.5, abs=0.08)
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    assert_same_rows(
        mix_sources(documents(spark, rows[::-1], SCHEMA), block_docs=8),
        map(tuple, sampled_rows),
    )


def test_edge_case_rows_are_sampled_once_without_flattening(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "x y", "a"),
        (3, "x y", "a"),
        (None, "z " * 200_000, None),
        (4, "x", "b"),
    ]
    docs_df = documents(spark, [*rows, (5, "", "no tokens")], SCHEMA).withColumn(
        "epoch", lit("replaced")
    )
    mixed_df = mix_sources(docs_df, MixTarget(flattening=0))
    assert_same_rows(
        mixed_df.drop("weight", "mix_order"),
        [(*row, 0) for row in with_conflicting_columns(rows)],
    )
    assert mix_sources(documents(spark, [], SCHEMA)).collect() == []


def test_budget_uses_custom_token_count_column(spark):
    docs_df = spark.range(200).selectExpr(
        "id AS doc_id", "'' AS text", "id % 2 AS source", "10 AS n_tokens"
    )
    mixed_df = mix_sources(docs_df, MixTarget(budget_tokens=600), col("n_tokens"))
    assert Counter(row.source for row in mixed_df.collect()) == {0: 30, 1: 30}


def _spark_xxhash64(*values) -> int:
    """Reproduce Spark's xxhash64(0, *values) for longs and strings, where each hash seeds the next."""
    state = xxhash.xxh64_intdigest(bytes(4), 42)
    for value in values:
        data = (
            value.encode()
            if isinstance(value, str)
            else value.to_bytes(8, "little", signed=True)
        )
        state = xxhash.xxh64_intdigest(data, state)
    return state - (state >> 63 << 64)


def test_query_matches_reference_bisection_and_sampling(
    spark, sample_dir, stored_plans
):
    rows = read_table_rows(sample_dir, "documents")
    docs = [
        (_spark_xxhash64(*row[:2]), row[0], len(row[1].encode().split()), row[3])
        for row in rows
    ]
    docs_by_source = group_by_key(sorted(docs), lambda doc: doc[3])
    sizes = {
        source: sum(doc[2] for doc in source_docs)
        for source, source_docs in docs_by_source.items()
    }
    total_tokens = sum(sizes.values())

    def compute_weights(exponent):
        normalizer = sum(size**exponent for size in sizes.values())
        return {source: size**exponent / normalizer for source, size in sizes.items()}

    def compute_entropy(exponent):
        return -sum(
            weight * math.log2(weight) for weight in compute_weights(exponent).values()
        )

    low, high = 0.0, 1.0
    for _ in range(24):
        mid = (low + high) / 2
        epochs = max(
            weight * total_tokens / sizes[source]
            for source, weight in compute_weights(mid).items()
        )
        too_flat = (
            compute_entropy(mid) > 0.2 * compute_entropy(1) + 0.8 * compute_entropy(0)
            or epochs > 4
        )
        low, high = (mid, high) if too_flat else (low, mid)

    expected = []
    for source, source_docs in docs_by_source.items():
        quota = round(compute_weights(high)[source] * total_tokens)
        tokens_read = 0
        blocks = group_by_key(
            source_docs, lambda doc: doc[0] % math.ceil(len(source_docs) / 256)
        )
        for epoch, block in sorted(
            product(range(5), blocks),
            key=lambda pair: (pair[0], _spark_xxhash64(source, *pair)),
        ):
            for _, doc_id, tokens, _ in blocks[block]:
                expected += [(doc_id, epoch, (tokens_read + tokens / 2) / quota)] * (
                    tokens_read + tokens / 2 <= quota
                )
                tokens_read += tokens
    mixed_df = queries.temperature_mix(spark, sample_dir).select(
        "doc_id", "epoch", "mix_order"
    )
    assert_same_rows(mixed_df, expected)
    assert not any(
        node in plan
        for plan in (executed_plan(mixed_df), *stored_plans)
        for node in PYTHON_PLAN_NODES
    )
