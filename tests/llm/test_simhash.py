"""Tests for SimHash fingerprints and the trie join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from courselens.llm import queries
from courselens.llm.hamming_trie import find_close_pairs, find_hamming_edges
from courselens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.brute_force import connected_components
from tests.llm.corpus import (
    documents,
    random_text,
    reference_simhash,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    collect_rows,
    read_table_rows,
)


def _clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate a few clusters of fingerprints by repeatedly flipping a few bits of an earlier fingerprint."""
    rng = random.Random(seed)
    keys = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(count):
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(set(keys))


def _pairs_within_distance(keys, max_distance):
    return [
        (a, b) for a, b in combinations(keys, 2) if (a ^ b).bit_count() <= max_distance
    ]


def _expected_groups(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    components = connected_components(
        set(fingerprints), _pairs_within_distance(set(fingerprints), 2)
    )
    for row, fingerprint in zip(rows, fingerprints):
        member_ids = [
            other[0]
            for other, key in zip(rows, fingerprints)
            if key in components[fingerprint] and other[0] is not None
        ]
        yield row[0], fingerprint, min(member_ids, default=None)


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_trie_traversal_finds_each_close_pair_once(budget):
    keys = _clustered_fingerprints(budget, 500)
    pair_batches = find_close_pairs(
        np.array(keys, np.uint64), np.array([0, len(keys)]), budget
    )
    assert sorted(
        (keys[a], keys[b]) for batch in pair_batches for a, b in zip(*batch)
    ) == _pairs_within_distance(keys, budget)


@pytest.mark.parametrize("budget, cell_rows", [(2, 40), (3, 10_000)])
def test_splitting_oversized_cells_preserves_connected_components(
    spark, budget, cell_rows
):
    keys = _clustered_fingerprints(cell_rows, 400)
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(key - (key >> 63 << 64),) for key in keys]
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(find_hamming_edges(fingerprints_df, budget, cell_rows))
    ]
    assert connected_components(keys, edges) == connected_components(
        keys, _pairs_within_distance(keys, budget)
    )


def test_edge_case_rows(spark):
    rng = random.Random(6)
    long_text = random_text(rng, 40_000)
    short_text = random_text(rng, 50)
    rows = [
        (9, long_text),
        (4, f"{long_text} More"),
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (5, "Two\vWORDS"),
        (6, "two words"),
    ]
    rows += [
        (7, short_text),
        (7, short_text),
        (None, short_text),
        (None, "É\xa0alone"),
        (8, "é\xa0alone"),
        (8, "a second text"),
    ]
    groups = collect_rows(near_duplicate_groups(documents(spark, rows)))
    assert_same_rows(
        [(doc_id, key % 2**64, group) for doc_id, key, group in groups],
        _expected_groups(rows),
    )
    expected = [rows[i] for i in (1, 2, 5, 7, 10, 11, 12)]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), with_conflicting_columns(expected)
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_skips_window_ranking_when_only_dropped_rows_are_duplicated(spark):
    rows = [(1, "said once"), (None, "no id"), *[(2, "Said ONCE")] * 50]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert "Window" not in physical_plan(deduplicated_df)
    assert_same_rows(deduplicated_df, with_conflicting_columns(rows[:2]))


def test_groups_on_sample_data(spark, sample_dir):
    expected = [
        (doc_id, f"{key:016x}", group)
        for doc_id, key, group in _expected_groups(
            read_table_rows(sample_dir, "documents")
        )
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_dir), expected)
