"""Tests for fuzzy name matching, connected components and the clustering of name variants."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest

from courselens.operators.components import find_connected_components
from courselens.operators.near_names import generate_candidate_pairs, fuzzy_join_names
from courselens.operators.similarity import find_similar_courses
from courselens.queries import quality
from courselens.queries.catalog import CATALOG_SPINE_SQL
from tests import brute_force
from tests.brute_force import edit_distance, normalize_name
from tests.support import assert_same_rows, create_df, run_sql


@pytest.mark.parametrize("limit", [1, 2])
def test_fuzzy_join_across_name_lengths_and_group_sizes(spark, limit):
    rng = random.Random(limit)

    def add_typo(name: str) -> str:
        pos = rng.randrange(len(name) + 1)
        return name[:pos] + rng.choice(["", "a", "𝄞"]) + name[pos + rng.randrange(2) :]

    stems = [
        "".join(rng.choices("abé", k=length))
        for length in (0, 1, 3, 9, 38, 39, 40, 41, 42, 43, 44, 90, 200)
    ]
    names = sorted(
        {
            variant
            for stem in stems * 12
            for variant in (stem, add_typo(stem), add_typo(add_typo(stem)))
        }
    )
    rows = [("large", name) for name in names] + [
        ("small", name) for name in names[:20]
    ]
    names_df = create_df(spark, "course string, name string", rows)
    expected = [
        (left_group, left, right, distance)
        for (left_group, left), (right_group, right) in product(rows, rows)
        if left_group == right_group
        and (distance := edit_distance(left, right, limit)) <= limit
    ]
    assert_same_rows(fuzzy_join_names(names_df, names_df, ["course"], limit), expected)


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark):
    rng = random.Random(3)
    surnames = [
        "".join(rng.choices("abcdefghij", k=rng.randint(8, 14))) for _ in range(400)
    ]
    names = [f"Visiting Lecturer To Be Named, {surname}" for surname in surnames]
    names += [name[:pos] + name[pos + 1 :] for pos, name in enumerate(names[:35])]
    names_df = create_df(
        spark, "course string, name string", [("MAT 1", name) for name in names]
    )
    candidates_df = generate_candidate_pairs(names_df, names_df, ["course"], 1).filter(
        "left_name != right_name"
    )
    assert candidates_df.count() < 5 * len(names)
    expected = [
        ("MAT 1", a, b, distance)
        for a, b in product(names, names)
        if (distance := edit_distance(a, b, 1)) <= 1
    ]
    assert_same_rows(fuzzy_join_names(names_df, names_df, ["course"], 1), expected)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(950, 1050)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(150)
    ]
    components = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        find_connected_components(create_df(spark, "a bigint, b bigint", edges)),
        expected,
    )


def test_name_match_candidates(spark, data_dir):
    expected = []
    for course, pairs in brute_force.group_by_key(
        run_sql(data_dir, CATALOG_SPINE_SQL), lambda row: row[0]
    ).items():
        graded_names = [(row[1], normalize_name(row[1])) for row in pairs if row[3]]
        for name, normalized in (
            (row[1], normalize_name(row[1])) for row in pairs if not row[3]
        ):
            matches = sorted(
                (distance, other)
                for other, other_norm in graded_names
                if (distance := edit_distance(normalized, other_norm, 2)) <= 2
            )
            expected += (
                [(course, name, matches[0][1], matches[0][0], len(matches))]
                if matches
                else []
            )
    assert expected
    assert_same_rows(quality.name_match_candidates(spark, data_dir), expected)


def test_identity_clusters(spark, data_dir):
    spine = run_sql(data_dir, CATALOG_SPINE_SQL)
    normalized = {row[1]: normalize_name(row[1]) for row in spine}
    edges = [
        (left, right)
        for left, right in combinations(normalized, 2)
        if normalized[left] == normalized[right]
    ]
    for pairs in brute_force.group_by_key(spine, lambda row: row[0]).values():
        name_pairs = combinations([row[1] for row in pairs], 2)
        edges += [
            (left, right)
            for left, right in name_pairs
            if edit_distance(normalized[left], normalized[right], 1) == 1
        ]
    graded_counts = Counter(row[1] for row in spine if row[3])
    expected = [
        (
            name,
            min(component, key=lambda member: (-graded_counts[member], member)),
            len(component),
        )
        for name, component in brute_force.connected_components(
            normalized, edges
        ).items()
    ]
    assert_same_rows(quality.instructor_identity_clusters(spark, data_dir), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8])
def test_similar_courses_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(9)
    names = [f"name {i}" for i in range(14)]
    instructors = {
        f"course {i:03}": set(rng.choices(names, range(1, 15), k=rng.randrange(1, 14)))
        for i in range(150)
    }
    pairs_df = create_df(
        spark,
        "course string, instructor string",
        [(course, name) for course in instructors for name in instructors[course]],
    )
    expected = [
        (a, b, len(instructors[a] & instructors[b]), similarity)
        for a, b in combinations(
            [course for course in instructors if len(instructors[course]) >= 3], 2
        )
        if (
            similarity := len(instructors[a] & instructors[b])
            / len(instructors[a] | instructors[b])
        )
        >= threshold
    ]
    assert expected
    assert_same_rows(find_similar_courses(pairs_df, threshold), expected)
