"""Multikey quicksort for byte strings (Bentley and Sedgewick, 1997), using eight-byte keys.

Each partition is split three ways around a pivot key. Strings below or above the pivot are partitioned again on the
same key, and only equal strings advance to the next key, so a common prefix is never compared twice. Each step is
vectorized across all partitions, which replaces the recursion with a short loop over whole arrays.
"""

from __future__ import annotations

import numpy as np

from courselens.llm.ragged import concat_ranges, sizes_to_offsets


def multikey_quicksort(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix lexicographically.

    Returns:
        The row indices in ascending sort order, and the length of each sorted row's longest common prefix (LCP)
        with the previous row, which is 0 for the first row.
    """
    num_rows, width = strings.shape
    padded = np.zeros((num_rows, -(-width // 8) * 8), np.uint8)
    padded[:, :width] = strings
    order = _argsort_rows(padded.view(">u8"))

    sorted_rows = padded[order]
    mismatches = np.ones((num_rows, width + 1), bool)
    np.not_equal(
        sorted_rows[1:, :width], sorted_rows[:-1, :width], out=mismatches[1:, :width]
    )
    return order, mismatches.argmax(axis=1)


def _argsort_rows(key_matrix: np.ndarray) -> np.ndarray:
    num_rows, max_depth = key_matrix.shape
    order = np.arange(num_rows)
    rng = np.random.default_rng(0)
    # Unsorted rows and their current keys, grouped by partition; then each partition's output offset, size and depth.
    rows = np.arange(num_rows)
    keys = key_matrix[:, 0].astype(np.uint64)
    output_offsets = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])

    while len(rows):
        starts = sizes_to_offsets(sizes)[:-1]
        a, b, c = keys[starts + (rng.random((3, len(sizes))) * sizes).astype(np.int64)]
        pivots = np.repeat(
            np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c)), sizes
        )

        partitions = []
        for mask, depth_step in (
            (keys < pivots, 0),
            (keys == pivots, 1),
            (keys > pivots, 0),
        ):
            indices = np.flatnonzero(mask)
            counts = np.add.reduceat(mask, starts, dtype=np.int64)
            next_depths = depths + depth_step
            unsorted = (counts > 1) & (next_depths < max_depth)
            row_is_unsorted = np.repeat(unsorted, counts)
            order[concat_ranges(output_offsets[~unsorted], counts[~unsorted])] = rows[
                indices[~row_is_unsorted]
            ]

            indices = indices[row_is_unsorted]
            partition_sizes = counts[unsorted]
            partition_depths = next_depths[unsorted]
            partition_rows = rows[indices]
            partition_keys = (
                key_matrix[partition_rows, np.repeat(partition_depths, partition_sizes)]
                if depth_step
                else keys[indices]
            )
            partitions.append(
                (
                    partition_rows,
                    partition_keys,
                    output_offsets[unsorted],
                    partition_sizes,
                    partition_depths,
                )
            )
            output_offsets = output_offsets + counts
        rows, keys, output_offsets, sizes, depths = map(
            np.concatenate, zip(*partitions)
        )
    return order
