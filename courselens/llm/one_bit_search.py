"""Top-k inner product search using randomly rotated one-bit quantization (RaBitQ; Gao and Long, 2024).

Each vector is centred, rotated and encoded as its sign bits plus three correction scalars. These give an unbiased
inner product estimate, computed with one table lookup per code byte, and an error bound. A vector is scored exactly
only if its estimate plus the error bound reaches the query's current top-k threshold. Each task holds one block of
queries in memory and streams one index shard in descending norm order, so a query can skip groups whose norms are too
small to affect its results. A task returns at most ``k`` rows per query, even when scores tie.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_first,
    expr,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from courselens.llm.ragged import RaggedArray, concat_ranges
from courselens.sources.scratch import materialize_as_parquet

_INDEX_SCHEMA = "vec_id long, vector {}, code binary, scale double, shift double, slack double, norm double"
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
# Batch sizes for estimation, chosen so that each batch of estimates should fit in the CPU cache.
_QUERIES_AT_ONCE, _CODES_AT_ONCE = 64, 1024
_INNER_PRODUCT_BATCH_SIZE = 1 << 14
_MAX_GROUP_ROWS = 4096
_ROUNDING_TOLERANCE = 1e-9
# A shard must be large enough for its top-k threshold to prune most rows, and small enough to retry on failure.
_MIN_SHARD_ROWS = 1_000
_MAX_SHARD_ROWS = 1_000_000


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a centroid and a random rotation from vector space into code space."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's ``norm``, packed ``code`` and correction terms ``scale``, ``shift`` and ``slack``."""
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        num_bits = rotated.shape[1]
        squared_norms = (rotated**2).sum(axis=1)
        l1_norms = np.abs(rotated).sum(axis=1)
        scale = np.divide(
            squared_norms, l1_norms, out=np.zeros(len(vectors)), where=l1_norms > 0
        )
        slack = np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        )
        code = np.packbits(rotated > 0, axis=1)
        norm = np.linalg.norm(vectors, axis=1)
        return {
            "code": code,
            "scale": scale,
            "shift": residuals @ self.centre,
            "slack": slack,
            "norm": norm,
        }


class InnerProductEstimator:
    """Estimates inner products between queries and quantized vectors without unpacking the codes.

    Each code byte has a lookup table mapping its 256 values to the contribution of those eight sign bits per query.
    """

    def __init__(
        self, quantizer: Quantizer, queries: np.ndarray, margin: float = 0.0
    ) -> None:
        """Build the lookup tables. Estimates are increased by ``margin`` standard errors."""
        residuals = queries - quantizer.centre
        rotated = (residuals @ quantizer.rotation).T
        int_info = np.iinfo(np.int16 if len(rotated) <= 2048 else np.int32)
        self._steps = np.abs(rotated).sum(axis=0) / (int_info.max - len(rotated))
        levels = np.rint(rotated / np.where(self._steps > 0, self._steps, 1)).astype(
            int_info.dtype
        )
        self._tables = np.zeros((len(rotated) // 8, 1, len(queries)), int_info.dtype)
        for bit in reversed(range(8)):
            delta = levels[bit::8, None]
            self._tables = np.ascontiguousarray(
                np.concatenate([self._tables - delta, self._tables + delta], axis=1)
            )
        errors = margin * np.linalg.norm(residuals, axis=1)
        self._terms = np.stack(
            [errors, np.ones(len(queries)), queries @ quantizer.centre]
        )

    def __call__(self, encoded: dict[str, np.ndarray]) -> np.ndarray:
        """Return a matrix of estimates with one row per encoded vector and one column per query."""
        sums = np.zeros((len(encoded["code"]), len(self._steps)), self._tables.dtype)
        for table, byte_values in zip(self._tables, encoded["code"].T):
            sums += table.take(byte_values, axis=0)
        estimates = sums * self._steps
        estimates *= encoded["scale"][:, None]
        estimates += (
            np.column_stack([encoded["slack"], encoded["shift"], np.ones(len(sums))])
            @ self._terms
        )
        return estimates


@dataclass(frozen=True)
class QuantizedIndex:
    """A quantizer and the materialized table of vectors and their codes."""

    quantizer: Quantizer
    rows: DataFrame


def build_index(
    vectors: DataFrame, min_bits: int = 256, sample_rows: int = 4096, seed: int = 0
) -> QuantizedIndex:
    """Build a quantized index from the ``vec_id`` and ``embedding`` columns; other columns are ignored.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Shorter vectors are zero-padded. Duplicate ids keep the lexicographically smallest vector.

    Args:
        min_bits: minimum code length; otherwise one bit per dimension. Quadrupling the bits halves the error.
        sample_rows: maximum number of rows sampled to fit the centroid.
    """
    valid_df = materialize_as_parquet(_clean_vectors(vectors), "vectors")
    dimension = valid_df.agg(F.max(size("vector"))).first()[0] or 1
    sample_table = valid_df.orderBy(xxhash64("vec_id")).limit(sample_rows).toArrow()
    sample = _to_padded_matrix(sample_table["vector"].combine_chunks(), dimension)
    num_bits = math.ceil(max(dimension, min_bits) / 8) * 8
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((num_bits, dimension))
    )[0].T
    quantizer = Quantizer(sample.sum(axis=0) / max(len(sample), 1), rotation)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = quantizer.encode(_to_padded_matrix(batch["vector"], dimension))
            codes = pa.array(map(bytes, encoded["code"]), pa.binary())
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": batch["vector"],
                    **encoded,
                    "code": codes,
                }
            )

    encoded_df = valid_df.mapInArrow(
        encode_batches, _INDEX_SCHEMA.format(_vector_type(vectors))
    )
    return QuantizedIndex(quantizer, materialize_as_parquet(encoded_df, "codes"))


def search(
    index: QuantizedIndex,
    queries: DataFrame,
    k: int = 20,
    confidence: float = 2.5,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query by inner product, as ``query_id, rank, vec_id, score``.

    Queries follow the schema and cleaning rules of :func:`build_index`. Matches with the query's own id are excluded.
    Scores are exact, in double precision, and ties go to the smaller id. The result is empty if no rows are valid.

    Args:
        confidence: error bound in standard errors. At 2.5, fewer than 1% of true neighbours are missed.
        block_bytes: approximate memory budget for a task's queries. The index is shuffled once per query block.
    """
    if k < 1 or block_bytes < 1:
        raise ValueError("k and block_bytes must be positive")
    query_df = materialize_as_parquet(_clean_vectors(queries), "queries")
    quantizer = index.quantizer
    index_size = index.rows.count()
    num_blocks = max(
        1,
        math.ceil(query_df.count() * 8 * (len(quantizer.centre) + 2 * k) / block_bytes),
    )
    cores_per_block = (
        query_df.sparkSession.sparkContext.defaultParallelism // num_blocks
    )
    num_shards = max(
        1,
        math.ceil(index_size / _MAX_SHARD_ROWS),
        min(cores_per_block, index_size // _MIN_SHARD_ROWS),
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        bucketed_df = df.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
        )
        return bucketed_df.withColumn(
            replica_col, expr(f"explode(sequence(0, {num_replicas - 1}))")
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search one partition. Query rows, which have a null code, must precede the index rows."""
        query_batches, block = [], None
        for batch in batches:
            index_start = batch["code"].null_count
            query_batches += [batch[:index_start]] if index_start else []
            if query_batches and index_start < len(batch):
                block = block or _QueryBlock(
                    quantizer, pa.concat_batches(query_batches), k, confidence
                )
                block.compare(batch[index_start:])
        if block:
            yield block.matches()

    tiles_df = bucket_and_replicate(
        index.rows, "shard", num_shards, "block", num_blocks
    ).unionByName(
        bucket_and_replicate(query_df, "block", num_blocks, "shard", num_shards),
        allowMissingColumns=True,
    )
    partitioned_df = tiles_df.repartitionById(
        num_blocks * num_shards, col("block") * num_shards + col("shard")
    )
    sorted_df = partitioned_df.sortWithinPartitions(desc_nulls_first("norm"), "vec_id")
    matches_df = sorted_df.mapInArrow(search_partition, _MATCH_SCHEMA)
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    return matches_df.select("query_id", rank, "vec_id", "score").filter(
        col("rank") <= k
    )


class _QueryBlock:
    """A block of queries and their running top-k matches."""

    def __init__(
        self, quantizer: Quantizer, queries: pa.RecordBatch, k: int, confidence: float
    ) -> None:
        self._quantizer = quantizer
        self._k = k
        self._confidence = confidence
        self._ids = queries["vec_id"].to_numpy()
        self._vectors = _to_padded_matrix(queries["vector"], len(quantizer.centre))
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._rows_seen = 0
        self._best_ids = np.zeros((len(queries), k), np.int64)
        self._best_scores = np.full((len(queries), k), -np.inf)

    def compare(self, index_batch: pa.RecordBatch) -> None:
        """Rerank the index rows that could enter a query's top k. Rows must be sorted by descending norm, then id."""
        vectors = _to_padded_matrix(index_batch["vector"], len(self._quantizer.centre))
        # Duplicate vectors tie, so only the first k can match, plus one in case the query itself is among them.
        eligible_rows = _limit_duplicate_rows(vectors, self._k + 1)
        index_batch, vectors = index_batch.take(eligible_rows), vectors[eligible_rows]
        encoded = {
            name: index_batch[name].to_numpy()
            for name in ("vec_id", "scale", "shift", "slack", "norm")
        }
        encoded["code"] = RaggedArray.of_bytes(index_batch["code"]).values.reshape(
            len(index_batch), -1
        )
        query_rows = np.arange(len(self._ids))
        active_rows = query_rows[
            self._norms * encoded["norm"][0] >= self._to_reach(query_rows)
        ]
        for start in range(0, len(active_rows), _QUERIES_AT_ONCE):
            self._scan(active_rows[start : start + _QUERIES_AT_ONCE], encoded, vectors)
        self._rows_seen += len(vectors)

    def matches(self) -> pa.RecordBatch:
        """Return the current top-k matches for all queries."""
        match_indices = np.nonzero(np.isfinite(self._best_scores))
        columns = [
            self._ids[match_indices[0]],
            self._best_ids[match_indices],
            self._best_scores[match_indices],
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _scan(
        self,
        query_rows: np.ndarray,
        encoded: dict[str, np.ndarray],
        vectors: np.ndarray,
    ) -> None:
        """Scan rows in groups that double in size up to a cap, updating the score thresholds after each group."""
        estimate_upper_bounds = InnerProductEstimator(
            self._quantizer, self._vectors[query_rows], self._confidence
        )
        start = 0
        while start < len(vectors):
            thresholds = self._to_reach(query_rows)
            candidates = []
            if (self._norms[query_rows] * encoded["norm"][start] < thresholds).all():
                return
            end = min(
                len(vectors),
                start + max(2 * self._k, self._rows_seen + start),
                start + _MAX_GROUP_ROWS,
            )
            for offset in range(start, end, _CODES_AT_ONCE):
                chunk = {
                    name: values[offset : min(offset + _CODES_AT_ONCE, end)]
                    for name, values in encoded.items()
                }
                rows, columns = np.divmod(
                    np.flatnonzero(estimate_upper_bounds(chunk) >= thresholds),
                    len(query_rows),
                )
                candidate_queries = query_rows[columns]
                rows = offset + rows
                scores = _inner_products(
                    self._vectors, candidate_queries, vectors, rows
                )
                is_match = (scores >= thresholds[columns]) & (
                    encoded["vec_id"][rows] != self._ids[candidate_queries]
                )
                candidates.append(
                    (
                        candidate_queries[is_match],
                        encoded["vec_id"][rows[is_match]],
                        scores[is_match],
                    )
                )
            self._admit(*map(np.concatenate, zip(*candidates)))
            start = end

    def _to_reach(self, query_rows: np.ndarray) -> np.ndarray:
        kth_scores = self._best_scores[query_rows, -1]
        return kth_scores - _ROUNDING_TOLERANCE * np.abs(kth_scores)

    def _admit(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        updated_rows = np.unique(query_rows)
        query_rows = np.concatenate([updated_rows.repeat(self._k), query_rows])
        ids = np.concatenate([self._best_ids[updated_rows].ravel(), ids])
        scores = np.concatenate([self._best_scores[updated_rows].ravel(), scores])
        order = np.lexsort((ids, -scores, query_rows))
        top_k = order[
            np.searchsorted(query_rows[order], updated_rows)[:, None]
            + np.arange(self._k)
        ]
        self._best_ids[updated_rows], self._best_scores[updated_rows] = (
            ids[top_k],
            scores[top_k],
        )


def _limit_duplicate_rows(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the sorted row indices of the first ``max_copies`` occurrences of each distinct vector."""
    row_keys = vectors.view(f"S{vectors.shape[1] * vectors.itemsize}").ravel()
    order = np.argsort(row_keys, kind="stable")
    tail = order[max_copies:]
    return np.sort(
        np.concatenate(
            [order[:max_copies], tail[row_keys[tail] != row_keys[order[:-max_copies]]]]
        )
    )


def _inner_products(
    queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Score each pair independently. Unlike a matrix product, this makes equal vectors tie exactly at any position."""
    scores = np.empty(len(rows))
    step = max(1, _INNER_PRODUCT_BATCH_SIZE // vectors.shape[1])
    for start in range(0, len(rows), step):
        pairs = slice(start, start + step)
        scores[pairs] = (
            queries.take(query_rows[pairs], axis=0) * vectors.take(rows[pairs], axis=0)
        ).sum(axis=1)
    return scores


def _vector_type(vectors: DataFrame) -> str:
    """Return the vector storage type. Floats are stored and shuffled as is; tasks upcast them losslessly."""
    return (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast(_vector_type(vectors))
    typed_df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_df = typed_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_padded_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dimension``. Extra query components would only be multiplied by zero."""
    lists = RaggedArray.of_lists(vectors)
    sizes = np.minimum(lists.sizes, dimension)
    matrix = np.zeros((len(lists), dimension))
    matrix[np.arange(dimension) < sizes[:, None]] = lists.values[
        concat_ranges(lists.offsets[:-1], sizes)
    ]
    return matrix
