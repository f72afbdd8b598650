"""Percentile-based tiers for GPAs and survey scores within a peer group.

In a group of n values, a value is at or above the linearly interpolated percentile p if and only if at least p(n-1)
other values are less than or equal to it. Tiers therefore use integer counts and never collect a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    when,
)

from courselens.functions.display import NOT_AVAILABLE
from courselens.operators.windows import WindowAggregate, with_window_aggregates
from courselens.settings import DEFAULT_RULES, RatingRules

_SKETCH_ACCURACY = 10_000


def with_tiers(
    df: DataFrame,
    group_cols: Sequence[str],
    metrics: Sequence[str],
    rules: RatingRules = DEFAULT_RULES,
    known_small: bool = False,
) -> DataFrame:
    """Add a ``<metric>_tier`` column per metric: 'A', 'B' or 'C', relative to the non-null values in the row's group.

    The tier is 'N/A' for null values and for every row in a group with fewer than two distinct values.
    """
    windows = {
        name: agg
        for metric in metrics
        for name, agg in _peer_rank_windows(metric).items()
    }
    tier_cols = {f"{metric}_tier": _tier(metric, rules) for metric in metrics}
    return (
        with_window_aggregates(df, group_cols, known_small, **windows)
        .withColumns(tier_cols)
        .drop(*windows)
    )


def compute_tier_cutoffs(
    df: DataFrame, group_cols: Sequence[str], rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Return the row count, two exact thresholds and tier counts for each group of non-null ``value`` rows."""
    ranked_df = with_window_aggregates(
        df, group_cols, **_peer_rank_windows("value")
    ).withColumn("tier", _tier("value", rules))
    return ranked_df.groupBy(*group_cols).agg(
        count("*").alias("peers"),
        *[
            _interpolate_percentile(percentile).alias(f"p{percentile}")
            for percentile in rules.tier_percentiles
        ],
        *[
            count_if(col("tier") == tier).alias(f"tier_{tier.lower()}")
            for tier in "ABC"
        ],
    )


def with_approximate_tiers(
    df: DataFrame, metric: str, rules: RatingRules = DEFAULT_RULES
) -> DataFrame:
    """Assign tiers using thresholds from a quantile sketch, without sorting or shuffling the rows.

    The thresholds are added as columns. Their rank error is at most 0.01% of the row count.
    """
    fractions = [percentile / 100 for percentile in rules.tier_percentiles]
    thresholds, has_variation = df.agg(
        percentile_approx(metric, fractions, _SKETCH_ACCURACY),
        F.min(metric) < F.max(metric),
    ).first()
    lower, upper = (
        lit(threshold).cast("double") for threshold in thresholds or (None, None)
    )
    value = col(metric)
    tier = (
        when(lit(not has_variation) | value.isNull(), NOT_AVAILABLE)
        .when(value >= upper, "A")
        .when(value >= lower, "B")
    )
    lower_name, upper_name = (f"p{percentile}" for percentile in rules.tier_percentiles)
    return df.withColumns(
        {lower_name: lower, upper_name: upper, f"{metric}_tier": tier.otherwise("C")}
    )


def _peer_rank_windows(metric: str) -> dict[str, WindowAggregate]:
    is_peer = isnotnull(metric).cast("int")
    return {
        f"_{metric}_at_or_below": WindowAggregate(F.sum, is_peer, (metric,)),
        f"_{metric}_peers": WindowAggregate(F.sum, is_peer),
        f"_{metric}_lowest": WindowAggregate(F.min, metric),
        f"_{metric}_highest": WindowAggregate(F.max, metric),
    }


def _tier(metric: str, rules: RatingRules) -> Column:
    meets_lower, meets_upper = (
        expr(
            f"100 * (_{metric}_at_or_below - 1) >= {percentile} * (_{metric}_peers - 1)"
        )
        for percentile in rules.tier_percentiles
    )
    is_untiered = expr(f"{metric} IS NULL OR _{metric}_lowest = _{metric}_highest")
    return (
        when(is_untiered, NOT_AVAILABLE)
        .when(meets_upper, "A")
        .when(meets_lower, "B")
        .otherwise("C")
    )


def _interpolate_percentile(percentile: int) -> Column:
    """Build an aggregate that interpolates the percentile between the two ranked values around its position."""
    floor_value, ceil_value = (
        expr(
            f"min(value) FILTER (WHERE _value_at_or_below > ({percentile} * (_value_peers - 1) + {rounding_offset}) div 100)"
        )
        for rounding_offset in (0, 99)
    )
    return floor_value + (ceil_value - floor_value) * (
        (count("*") - 1) * percentile % 100 / 100
    )
