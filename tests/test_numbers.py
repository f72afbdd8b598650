"""Tests for parsing, averaging and formatting numbers."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql.functions import col

from courselens.functions.display import format_metric, tier_badge, tier_label
from courselens.functions.numbers import exact_mean, parse_number
from courselens.operators import surveys
from tests.support import create_df, collect_rows


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "12": 12,
        " 12\t\n": 12,
        ".5": 0.5,
        "5.": 5,
        "-1.2E+1": -12,
        "+007": 7,
        "1e-999": 0,
        "1e300": 1e300,
    }
    invalid = [
        "",
        ".",
        "-",
        "1,234",
        "1d",
        "1f",
        "0x1p3",
        "nan",
        "inf",
        "Infinity",
        "1e999",
        "1e",
        "1_0",
        "١٢",
        "\x001",
        None,
    ]
    df = create_df(spark, "text string", [(text,) for text in [*valid, *invalid]])
    assert dict(collect_rows(df.select("text", parse_number(col("text"))))) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_format_metric_rounds_exact_binary_value_half_to_even(spark):
    values = [i / 1000 for i in range(-100, 5000)] + [1234567.125, 1e15 + 0.5]
    formatted_df = create_df(spark, "x double", [(value,) for value in values]).select(
        format_metric("x", 2), format_metric("x", 1, "%")
    )
    assert collect_rows(formatted_df) == [
        (f"{value:.2f}", f"{value:.1f}%") for value in values
    ]


def test_badges_support_descriptive_tier_names(spark):
    tiers_df = create_df(
        spark,
        "tier string",
        [("B",), ("Excellent",), ("Needs Improvement",), ("N/A",), ("a",), (None,)],
    )
    assert collect_rows(
        tiers_df.select(tier_badge(col("tier")), tier_label(col("tier")))
    ) == [
        ("B", "Rank: B"),
        ("A", "Rank: Excellent"),
        ("C", "Rank: Needs Improvement"),
        *[("NA", "Rank N/A")] * 3,
    ]


def test_mean_scores_round_to_nearest_double_regardless_of_partitioning(spark):
    rng = random.Random(2)
    scores = {
        f"name {group}": [rng.randrange(10**8) for _ in range(rng.randrange(1, 60))]
        for group in range(100)
    }
    rows = [
        (0, "MAT 1", "", name, f"{score}e-6", None, None, None, None)
        for name in scores
        for score in scores[name]
    ]
    expected = {
        name: float(Fraction(sum(group), len(group) * 10**6))
        for name, group in scores.items()
    }
    for num_partitions in (1, 7):
        sums_df = surveys.sum_pair_scores(
            create_df(spark, "survey_rows", rows).repartition(num_partitions)
        )
        assert (
            dict(
                collect_rows(
                    surveys.compute_instructor_scores(sums_df).drop("survey_count")
                )
            )
            == expected
        )


def test_mean_stays_exact_for_trillions_of_rows(spark):
    rng = random.Random(4)
    counts = [rng.randrange(10**8, 10**13) for _ in range(300)]
    sums = [
        (
            float(rng.randrange(50 * count, 100 * count)),
            rng.randrange(-count, count) * 1000,
            count,
        )
        for count in counts
    ]
    means_df = create_df(spark, "a double, b bigint, n bigint", sums).select(
        exact_mean(*map(col, "abn"))
    )
    assert collect_rows(means_df) == [
        (float((int(units) + Fraction(micros, 10**6)) / count),)
        for units, micros, count in sums
    ]


def test_extreme_percentages_do_not_raise_overflow_errors(spark):
    rows = [
        (1, "MAT 1", "", "huge", "1e300", None, None, None, None),
        (2, "MAT 1", "", "overflowing", *["1e308"] * 5),
    ]
    scores_df = surveys.compute_instructor_scores(
        surveys.sum_pair_scores(create_df(spark, "survey_rows", rows))
    )
    assert dict(collect_rows(scores_df.drop("survey_count")))["huge"] == 1e300
