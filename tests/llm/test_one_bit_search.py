"""Tests for one-bit quantized vector search against a brute-force baseline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from courselens.llm import one_bit_search, queries
from courselens.llm.one_bit_search import (
    InnerProductEstimator,
    Quantizer,
    build_index,
    search,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def _vectors(spark, rows):
    columns = {
        "vec_id": pa.array([row[0] for row in rows], pa.int64()),
        "embedding": pa.array([row[1] for row in rows], pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "0 AS vector", "0 AS shard", "0 AS score"
    )


def _recall_at_k(results, rows, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows])
    scores = {
        query: dict(zip(ids, matrix @ vector))
        for query, vector in zip(ids, matrix)
        if query % 20 == 0
    }
    true_top_k = {
        (query, vec_id)
        for query, by_id in scores.items()
        for vec_id in sorted(by_id.keys() - {query}, key=by_id.get)[-k:]
    }
    assert [
        row[:2] for row in sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    ] == [(query, rank) for query in sorted(scores) for rank in range(1, k + 1)]
    assert [row[3] for row in results] == pytest.approx(
        [scores[row[0]][row[2]] for row in results], rel=1e-12
    )
    return len(true_top_k & {(row[0], row[2]) for row in results}) / len(true_top_k)


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(8)
    vectors = rng.normal(1, 2, (2000, 48))
    query_vectors = rng.normal(1, 2, (40, 48))
    quantizer = Quantizer(
        vectors.mean(axis=0), np.linalg.qr(rng.normal(size=(128, 48)))[0].T
    )
    encoded = quantizer.encode(vectors)
    estimates, upper_bounds = (
        InnerProductEstimator(quantizer, query_vectors, margin)(encoded).T
        for margin in (0, 1)
    )
    z_scores = (estimates - query_vectors @ vectors.T) / (upper_bounds - estimates)
    assert (upper_bounds > estimates).all()
    assert (
        abs(z_scores.mean()) < 0.05
        and 0.8 < z_scores.std() < 1.05
        and (np.abs(z_scores) > 2.5).mean() < 0.02
    )


def test_lookup_estimates_match_unpacked_signs_and_low_norm_vectors_are_pruned(
    spark, monkeypatch
):
    rng = np.random.default_rng(10)
    vectors = rng.normal(size=(6000, 16)) * rng.lognormal(0, 1.5, (6000, 1))
    index = build_index(_vectors(spark, list(enumerate(vectors.tolist()))))
    quantizer = index.quantizer
    index_table = (
        index.rows.toArrow().sort_by([("norm", "descending")]).combine_chunks()
    )
    encoded = quantizer.encode(vectors[:50])
    query_vectors = vectors[50:60]
    sign_products = (np.unpackbits(encoded["code"], axis=1) * 2.0 - 1) @ (
        (query_vectors - quantizer.centre) @ quantizer.rotation
    ).T
    expected = (
        sign_products * encoded["scale"][:, None]
        + encoded["shift"][:, None]
        + query_vectors @ quantizer.centre
    )
    assert (
        np.abs(
            InnerProductEstimator(quantizer, query_vectors)(encoded) - expected
        ).max()
        < np.abs(expected).max() / 500
    )

    original_call = InnerProductEstimator.__call__
    estimated_norms = []
    monkeypatch.setattr(
        InnerProductEstimator,
        "__call__",
        lambda *args: estimated_norms.extend(args[1]["norm"]) or original_call(*args),
    )
    block = one_bit_search._QueryBlock(
        quantizer, index_table.to_batches()[0][3000:3020], 5, 2.5
    )
    for batch in index_table.to_batches(1000):
        block.compare(batch)
    exact_scores = vectors[block._ids] @ vectors.T
    assert len(estimated_norms) < len(vectors) / 10
    assert (
        block.matches()["vec_id"].to_pylist()
        == np.argsort(-exact_scores)[:, :5].ravel().tolist()
    )


def test_recall_across_many_batches_with_varying_norms(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    rng = np.random.default_rng(9)
    rows = list(
        enumerate(
            (rng.normal(0.3, 1, (2400, 40)) * rng.lognormal(0, 0.4, (2400, 1))).tolist()
        )
    )
    vectors_df = _vectors(spark, rows)
    index = build_index(vectors_df)
    query_df = vectors_df.filter("vec_id % 20 = 0")
    for block_bytes in (10_000, 10**8):
        assert (
            _recall_at_k(
                collect_rows(search(index, query_df, 10, block_bytes=block_bytes)),
                rows,
                10,
            )
            > 0.99
        )


def test_edge_case_rows_and_ties(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_embeddings, 2),
    ]
    vectors_df = _vectors(spark, rows)
    assert_same_rows(
        search(build_index(vectors_df), vectors_df), [(0, 1, 1, 3.0), (1, 1, 0, 3.0)]
    )

    duplicates_df = _vectors(spark, [(vec_id, [0.5, 0.5]) for vec_id in range(3000)])
    result_df = search(
        build_index(duplicates_df), duplicates_df.filter("vec_id = 1"), 3
    )
    assert_same_rows(result_df, [(1, 1, 0, 0.5), (1, 2, 2, 0.5), (1, 3, 3, 0.5)])
    assert search(build_index(_vectors(spark, [])), vectors_df).collect() == []


def test_single_precision_index_with_duplicates_scores_in_double_precision(spark):
    rows = [
        (vec_id, [0.7, 0.1] if vec_id % 3 == 0 else [0.1, 1 / vec_id])
        for vec_id in range(300)
    ]
    index = build_index(
        _vectors(spark, rows).selectExpr(
            "vec_id", "CAST(embedding AS array<float>) AS embedding"
        )
    )
    assert dict(index.rows.dtypes)[
        "vector"
    ] == "array<float>" and index.rows.count() == len(rows)
    score = float(np.float32(0.7)) * 0.3
    result_df = search(index, _vectors(spark, [(3, [0.3, 0.0])]), 3)
    assert_same_rows(result_df, [(3, 1, 0, score), (3, 2, 6, score), (3, 3, 9, score)])


def test_recall_on_sample_data(spark, sample_dir):
    results = collect_rows(queries.one_bit_neighbours(spark, sample_dir))
    assert _recall_at_k(results, read_table_rows(sample_dir, "embeddings"), 20) > 0.99
