"""Connect 64-bit fingerprints within a given Hamming distance, using a self-join on a binary trie.

The join traverses pairs of nodes, tracks the Hamming distance between their paths, and prunes a pair once it exceeds
the maximum distance. The top levels are traversed with Spark operations and the rest locally within tasks:

* With a maximum distance of ``k``, two close fingerprints match exactly in one of ``k + 1`` bit blocks. Each block
  gets its own trie with that block as the prefix, which must match exactly. This yields millions of independent subtries.
* A *cell* is the set of fingerprints under one pair of nodes. A cell too large for a task is recursively split into
  the descendant pairs within the maximum distance. Splitting loses no fingerprints or edges.
* Each task traverses its cells down to the leaves and emits every connected component as a star instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    expr,
    least,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from courselens.llm.ragged import sizes_to_offsets
from courselens.operators.joins import lookup_join
from courselens.sources.scratch import materialize_as_parquet

_BITS = 64
_LEVELS_PER_DESCENT = 6
_MAX_FRONTIER_PAIRS = 1 << 15


def find_hamming_edges(
    fingerprints_df: DataFrame, max_distance: int, cell_rows: int = 50_000
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the graph of all pairs within ``max_distance`` bits.

    Args:
        fingerprints_df: a materialized table with one row per distinct ``fingerprint``, of type long.
        cell_rows: the maximum number of fingerprints in a cell before it is split.
    """
    if not 0 <= max_distance < _BITS or cell_rows < 2:
        raise ValueError(
            f"max_distance must be from 0 to {_BITS - 1}, and cell_rows at least 2"
        )
    depth = _BITS // (max_distance + 1)
    paths = [
        shiftleft("fingerprint", rotation).bitwiseOR(
            shiftrightunsigned("fingerprint", _BITS - rotation)
        )
        for rotation in range(0, depth * (max_distance + 1), depth)
    ]
    members_df = fingerprints_df.select(
        "fingerprint", posexplode(array(*paths)).alias("trie", "path")
    )
    members_df = _assign_cells(
        members_df.withColumn("errors", lit(0).cast("long")), depth
    )

    small_cell_dfs = []
    while not (oversized_df := _find_oversized_cells(members_df, cell_rows)).isEmpty():
        oversized_df = materialize_as_parquet(oversized_df, "crowded-cells")
        small_cell_dfs.append(
            lookup_join(members_df, oversized_df, ["cell"], "left_anti")
        )
        to_split_df = lookup_join(
            members_df, oversized_df.filter("has_both_nodes"), ["cell"], "left_semi"
        )
        levels = min(_LEVELS_PER_DESCENT, _BITS - depth)
        depth += levels
        members_df = materialize_as_parquet(
            _assign_cells(_descend(to_split_df, levels, max_distance), depth), "cells"
        )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cells, keys in _iter_complete_cells(batches):
            yield _build_spanning_edges(cells, keys, max_distance)

    cells_df = reduce(DataFrame.unionByName, small_cell_dfs, members_df).select(
        "cell", "fingerprint"
    )
    return (
        cells_df.repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_partition_edges, "a long, b long")
    )


def find_close_pairs(
    keys: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all key pairs in the same trie that differ in at most ``max_distance`` bits, in bounded batches.

    Args:
        keys: distinct unsigned keys, sorted ascending within each trie so that every node is a contiguous range.
        bounds: the start offset of each trie, followed by the end offset of the last one.
    """
    cumulative_ones = [sizes_to_offsets((keys >> bit) & 1 == 1) for bit in range(_BITS)]
    starts, ends = bounds[:-1], bounds[1:]
    stack = [(_BITS - 1, np.array([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, pairs = stack.pop()
        a, a_end, b, b_end, distance = pairs
        is_leaf = ((a_end - a == 1) & (b_end - b == 1)) | (bit < 0)
        is_match = (
            is_leaf & (a != b) & (np.bitwise_count(keys[a] ^ keys[b]) <= max_distance)
        )
        yield a[is_match], b[is_match]

        a, a_end, b, b_end, distance = pairs[:, ~is_leaf]
        ones = cumulative_ones[bit]
        a_split = a_end - (ones[a_end] - ones[a])
        b_split = b_end - (ones[b_end] - ones[b])
        same_bit = [
            [a, a_split, b, b_split, distance],
            [a_split, a_end, b_split, b_end, distance],
        ]
        different_bit = [
            [a, a_split, b_split, b_end, distance + 1],
            [a_split, a_end, b, b_split, distance + 1],
        ]
        a, a_end, b, b_end, distance = children = np.hstack(same_bit + different_bit)
        children = children[
            :, (a < a_end) & (b < b_end) & (a <= b) & (distance <= max_distance)
        ]
        batch_starts = range(0, children.shape[1], _MAX_FRONTIER_PAIRS)
        stack += [
            (bit - 1, children[:, start : start + _MAX_FRONTIER_PAIRS])
            for start in batch_starts
        ]


def _assign_cells(members_df: DataFrame, depth: int) -> DataFrame:
    """Add ``node`` and ``cell`` columns. ``errors`` is the XOR mask between a row's node and the node it is paired with."""
    node = shiftrightunsigned("path", _BITS - depth)
    cell = xxhash64(
        "trie", lit(depth), "errors", least(node, node.bitwiseXOR(col("errors")))
    )
    return members_df.withColumns({"node": node, "cell": cell})


def _find_oversized_cells(members_df: DataFrame, cell_rows: int) -> DataFrame:
    has_both_nodes = expr(
        "bit_or(errors) = 0 OR min(node) != max(node) AS has_both_nodes"
    )
    return (
        members_df.groupBy("cell")
        .agg(count("*").alias("size"), has_both_nodes)
        .filter(col("size") > cell_rows)
    )


def _descend(members_df: DataFrame, levels: int, max_distance: int) -> DataFrame:
    child_masks = expr(
        f"explode(transform(sequence(0L, {2**levels - 1}L), new -> shiftleft(errors, {levels}) | new))"
    )
    return members_df.withColumn("errors", child_masks).filter(
        bit_count("errors") <= max_distance
    )


def _iter_complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield complete cells, buffering the last cell of each sorted batch because it may continue in the next."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, buffered = np.hsplit(rows, [np.searchsorted(rows[0], rows[0, -1])])
        yield complete
    yield buffered


def _build_spanning_edges(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    fingerprints = fingerprints[np.lexsort((fingerprints.astype(np.uint64), cells))]
    bounds = np.append(np.unique(cells, return_index=True)[1], len(cells))
    roots = np.arange(len(cells))
    for a, b in find_close_pairs(fingerprints.astype(np.uint64), bounds, max_distance):
        while (needs_union := roots[a] != roots[b]).any():
            a = roots[a[needs_union]]
            b = roots[b[needs_union]]
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots[roots] != roots).any():
                roots = roots[roots]
    non_root_idx = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {"a": fingerprints[non_root_idx], "b": fingerprints[roots[non_root_idx]]}
    )
