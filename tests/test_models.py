"""Test that fitted models and approximate aggregations stay within their error bounds."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from courselens.models.linkage import link_instructors
from courselens.models.profiles import cluster_profiles
from courselens.operators.insights import estimate_department_distinct_counts
from courselens.queries import catalog, insights, models
from courselens.queries.inputs import DEPT_SQL
from courselens.queries.metrics import (
    GRADE_DISTRIBUTIONS_SQL,
    PAIR_GPA_SQL,
    SCORED_SURVEY_ROWS_SQL,
)
from tests import brute_force
from tests.awkward_tables import ACUTE
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    read_table_rows,
    write_tables,
)


def _rmse(actual, predicted) -> float:
    return float(np.sqrt(np.mean(np.square(np.subtract(actual, predicted)))))


def test_effects_match_closed_form_ridge_regression(spark, data_dir):
    observed = run_sql(
        data_dir,
        f"SELECT course, instructor, gpa FROM ({PAIR_GPA_SQL}) WHERE gpa IS NOT NULL",
    )
    counts = Counter(
        effect for row in observed for effect in zip(("course", "instructor"), row)
    )
    design = np.array(
        [
            [row[kind == "instructor"] == name for kind, name in counts]
            for row in observed
        ],
        float,
    )
    gpas = np.array([row[2] for row in observed])
    coefficients = np.linalg.solve(
        design.T @ design + 2 * np.eye(len(counts)), design.T @ (gpas - gpas.mean())
    )
    expected = [
        (*effect, counts[effect], float(gpas.mean() + coef))
        for effect, coef in zip(counts, coefficients)
    ]
    assert_same_rows(models.leniency_and_ease_effects(spark, data_dir), expected)


def test_forecast_reports_actual_and_baseline_gpa(spark, data_dir):
    expected = run_sql(
        data_dir,
        f"""
        WITH offerings AS (
            SELECT *, a_count + b_count + c_count + d_count + f_count AS n,
                   4 * a_count + 3 * b_count + 2 * c_count + d_count AS points,
                   academic_year < max(academic_year) OVER () AS trains
            FROM ({GRADE_DISTRIBUTIONS_SQL}) WHERE academic_year || dept || instructor IS NOT NULL AND n > 0)
        SELECT course, instructor, academic_year, points / n,
               coalesce(sum(points) FILTER (trains) OVER own / sum(n) FILTER (trains) OVER own,
                        sum(points) FILTER (trains) OVER () / sum(n) FILTER (trains) OVER (), 3)
        FROM offerings WINDOW own AS (PARTITION BY course) QUALIFY NOT trains""",
    )
    forecasts = collect_rows(models.forecast_offering_gpa(spark, data_dir))
    assert_same_rows([row[:5] for row in forecasts], expected)
    assert all(0 <= row[5] <= 4 for row in forecasts)


def test_forecast_beats_baseline_without_holdout_leakage(spark, sample_dir, tmp_path):
    forecasts = collect_rows(models.forecast_offering_gpa(spark, sample_dir))
    _, _, years, actual, baseline, predicted = zip(*forecasts)
    assert _rmse(actual, predicted) < 0.9 * _rmse(actual, baseline)

    grade_swaps = {"A Grades": "F Grades", "F Grades": "A Grades"}
    perturbed_rows = [
        (
            (*row[:3], grade_swaps.get(row[3], row[3]), *row[4:])
            if row[1] == years[0]
            else row
        )
        for row in read_table_rows(sample_dir, "grade_rows")
    ]
    rerun_df = models.forecast_offering_gpa(
        spark, write_tables(tmp_path, grade_rows=perturbed_rows)
    )
    assert_same_rows(
        rerun_df.drop("actual_gpa"), [(*row[:3], *row[4:]) for row in forecasts]
    )


def test_forecast_uses_default_gpa_without_history(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, grade_rows=[(1, "2024-25", "MAT 1", "A Grades", "5", "Ada")]
    )
    assert collect_rows(models.forecast_offering_gpa(spark, data_dir)) == [
        ("MAT 1", "Ada", "2024-25", 4.0, 3.0, 3.0)
    ]


def test_score_estimates_beat_mean_baseline_without_test_set_leakage(
    spark, sample_dir, tmp_path
):
    estimates = collect_rows(models.estimate_missing_survey_scores(spark, sample_dir))
    splits = brute_force.group_by_key(estimates, lambda row: row[2])
    _, _, _, actual, predicted = zip(*splits["test"])
    assert _rmse(actual, predicted) < 0.85 * _rmse(
        actual, np.mean([row[3] for row in splits["train"]])
    )

    test_pairs = {row[:2] for row in splits["test"]}
    holdout_ids = {
        row[0]
        for row in run_sql(sample_dir, SCORED_SURVEY_ROWS_SQL)
        if row[2:4] in test_pairs
    }
    perturbed_rows = [
        (*row[:4], *["1%"] * 5) if row[0] in holdout_ids else row
        for row in read_table_rows(sample_dir, "survey_rows")
    ]
    data_dir = write_tables(
        tmp_path,
        grade_rows=read_table_rows(sample_dir, "grade_rows"),
        survey_rows=perturbed_rows,
    )
    rerun_df = models.estimate_missing_survey_scores(spark, data_dir)
    assert_same_rows(rerun_df.drop("score"), [(*row[:3], row[4]) for row in estimates])


def test_every_pair_has_split_label_and_estimate_in_range(spark, awkward_dir):
    expected = run_sql(
        awkward_dir,
        f"""
        SELECT course, instructor, CASE WHEN n IS NULL THEN 'unrated' WHEN n % 5 = 0 THEN 'test' ELSE 'train' END, score
        FROM ({catalog.PAIR_TIERS_SQL})
        LEFT JOIN (SELECT course, instructor, count(*) AS n FROM ({SCORED_SURVEY_ROWS_SQL}) GROUP BY ALL)
        USING (course, instructor)""",
    )
    estimates = collect_rows(models.estimate_missing_survey_scores(spark, awkward_dir))
    assert_same_rows([row[:4] for row in estimates], expected)
    assert all(0 <= row[4] <= 100 for row in estimates)


def _assert_clusters_converged(rows: list[tuple], num_clusters: int) -> None:
    profiles = np.array([row[1:6] for row in rows])
    labels = np.array([row[6] for row in rows])
    assert set(labels) == set(range(1, num_clusters + 1))
    centroids = np.array(
        [profiles[labels == label].mean(axis=0) for label in range(1, num_clusters + 1)]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0], reverse=True)
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_dist = distances[np.arange(len(rows)), labels - 1]
    assert (
        np.allclose(assigned_dist, [row[7] for row in rows])
        and (assigned_dist - distances.min(axis=1)).max() <= 0.01
    )


def test_profile_clusters_converge(spark, data_dir):
    rows = collect_rows(models.grade_profile_clusters(spark, data_dir))
    shares_sql = ", ".join(f"sum({letter}_count) / sum(graded)" for letter in "abcdf")
    expected = run_sql(
        data_dir,
        f"SELECT course, {shares_sql} FROM ({PAIR_GPA_SQL}) GROUP BY course HAVING sum(graded) > 0",
    )
    assert_same_rows([row[:6] for row in rows], expected)
    _assert_clusters_converged(rows, 5)


@pytest.mark.parametrize("distinct", [1, 3, 5])
@pytest.mark.parametrize("copies", [0, 200])
def test_clusters_few_distinct_profiles_with_and_without_duplicates(
    spark, distinct, copies
):
    counts = [
        (1000, b_count, 0, 0, 0) for b_count in [0] * copies + list(range(distinct))
    ]
    schema = "course string, instructor string, " + ", ".join(
        f"{letter}_count double" for letter in "abcdf"
    )
    courses_df = create_df(
        spark, schema, [(f"MAT {i}", "Ada", *row) for i, row in enumerate(counts)]
    )
    _assert_clusters_converged(collect_rows(cluster_profiles(courses_df)), distinct)


def test_approximate_tiers_stay_within_rank_error(spark, data_dir):
    rows = collect_rows(catalog.approx_instructor_tiers(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in rows],
        [row[::2] for row in run_sql(data_dir, catalog.INSTRUCTOR_TIERS_SQL)],
    )
    scores, (thresholds,) = np.array([row[1] for row in rows]), {
        row[2:4] for row in rows
    }
    for quantile, threshold in zip((0.3, 0.6), thresholds):
        assert (
            (scores < threshold).sum() - 1
            <= quantile * len(rows)
            <= (scores <= threshold).sum() + 1
        )
    assert all(
        tier == "CBA"[(score >= low) + (score >= high)]
        for _, score, low, high, tier in rows
    )


def test_approximate_department_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = run_sql(
        data_dir,
        f"""
        SELECT ['dept_year', 'dept', 'year', 'all'][grouping(dept, academic_year) + 1], dept, academic_year, count(*),
               count(DISTINCT instructor), count(DISTINCT (course, instructor))
        FROM (SELECT *, {DEPT_SQL} AS dept FROM grade_rows)
        WHERE dept || academic_year || instructor || measure_value IS NOT NULL GROUP BY CUBE (dept, academic_year)""",
    )
    estimates = [
        (*row[:4], *map(float, row[4:]))
        for row in collect_rows(insights.approx_department_reach(spark, data_dir))
    ]
    assert_same_rows(
        estimates, [(*row[:4], *map(float, row[4:])) for row in exact], tolerance=0.03
    )


def test_distinct_count_estimates_ignore_duplicates_and_row_order(spark):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "'2024' AS academic_year",
        "'MAT ' || id % 7 AS course",
        "'1' AS measure_value",
        "'name ' || id AS instructor",
    )
    estimates = collect_rows(estimate_department_distinct_counts(df))
    assert all(abs(row[4] - 30_000) < 900 for row in estimates)
    expected = [(*row[:3], 2 * row[3], *row[4:]) for row in estimates]
    assert_same_rows(
        estimate_department_distinct_counts(df.union(df).repartition(5)), expected
    )


@pytest.mark.parametrize("seed", [6, 7, 8])
def test_linkage_recovers_ground_truth_entities(spark, seed):
    rng = random.Random(seed)
    # Synthetic people. The true identity of each mention is recorded but not passed to the model.
    name_parts = [
        "".join(rng.choices("abcdefghijklmnop", k=7)).title() for _ in range(80)
    ]
    names = rng.sample(
        [
            f"{given} {family}"
            for given in name_parts[:30]
            for family in name_parts[30:]
        ],
        500,
    )
    pairs, roster, ground_truth = {}, set(), {}

    def add_mention(person, name, dept, courses, graded=True):
        ground_truth[name, f"D{dept:02}"] = person
        for course in courses:
            pairs[f"D{dept:02} {course}", name] = (f"D{dept:02}", graded, True, 0)

    for i, name in enumerate(names):
        home_dept, courses = i % 40, rng.sample(range(30), rng.randrange(6, 10))
        roster.add(name)
        add_mention(name, name, home_dept, courses)
        if i % 3 == 0:
            add_mention(name, name, (home_dept + 7) % 40, courses[:1])
        if i % 4 == 0:
            variants = [
                name[:-1],
                name.upper(),
                name[:3] + "é" + name[4:],
                ", ".join(name.split()[::-1]),
                name + "xy",
            ]
            add_mention(
                name, rng.choice(variants), home_dept, courses[:2], graded=False
            )
        elif i % 50 == 1:
            roster.add(name + "z")
            add_mention(
                f"lookalike of {name}", name + "z", (home_dept + 11) % 40, courses
            )
        elif i % 50 == 7:
            roster.add(name + ACUTE)
            add_mention(
                f"accented twin of {name}",
                name + ACUTE,
                (home_dept + 17) % 40,
                courses[:1],
            )
        elif i % 50 == 3:
            add_mention(f"namesake of {name}", name, (home_dept + 13) % 40, courses[:5])

    schema = "course string, instructor string, dept string, in_grades boolean, in_surveys boolean, first_seq bigint"
    spine_df = create_df(
        spark, schema, [(*key, *values) for key, values in pairs.items()]
    )
    linked_df = link_instructors(
        spine_df,
        create_df(
            spark, "instructor string", [(name,) for name in [*roster, "Only Listed"]]
        ),
    )
    predicted = {
        (row.instructor, row.dept): (row.person_name, row.home_dept)
        for row in linked_df.collect()
    }
    assert (
        predicted.pop(("Only Listed", None)) == ("Only Listed", None)
        and predicted.keys() == ground_truth.keys()
    )
    true_clusters, predicted_clusters = (
        {
            frozenset(group)
            for group in brute_force.group_by_key(labels, labels.get).values()
        }
        for labels in (ground_truth, predicted)
    )
    assert true_clusters == predicted_clusters


def test_linkage_covers_every_name_once(spark, data_dir):
    mentions = {
        (row[1], row[2]) for row in run_sql(data_dir, catalog.CATALOG_SPINE_SQL)
    }
    roster_only = {
        text.strip() for _, text in read_table_rows(data_dir, "roster_lines")
    } - {"", *(name for name, _ in mentions)}
    expected = [
        key
        for key in [*mentions, *((name, None) for name in roster_only)]
        if key[0] != "nan"
    ]
    assert_same_rows(
        models.learned_instructor_linkage(spark, data_dir).select("instructor", "dept"),
        expected,
    )
