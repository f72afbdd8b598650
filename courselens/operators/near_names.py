"""Fuzzy join of names within a small edit distance, avoiding all-pairs comparison in large groups.

Names are assigned blocking keys such that any two within the distance share a key. Candidates are then verified by
comparing the full names:

- Two matching names share a deletion variant, obtained by deleting at most ``max_distance`` characters from each.
  Only similar names share a variant, so the cost scales with the number of matches.
- Long names have too many variants, so they are split into ``max_distance + 1`` segments. At least one segment appears
  unchanged, at nearly the same position, in any matching name.
- A frequent segment, such as the prefix of a placeholder, is not selective. Names that contain one fall back to
  deletion variants or, if they are longer than about 120 characters, are compared in tiles of bounded size.
- Groups of a few dozen names are joined on the group key alone, which is cheaper than variants or segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    flatten,
    floor,
    greatest,
    isnull,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    transform,
    when,
    xxhash64,
)

from courselens.operators.joins import lookup_join, tiled_join
from courselens.settings import SHUFFLE_PARTITIONS
from courselens.sources.scratch import materialize_as_parquet

_SMALL_GROUP_SIZE = 48
_LONG_NAME_LENGTH = 40


def fuzzy_join_names(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str], max_distance: int
) -> DataFrame:
    """Return each ``left_name`` and ``right_name`` in the same group with edit ``distance`` at most ``max_distance``.

    Both inputs must have the ``group_cols`` and a ``name`` column that is unique within its group. They are read more
    than once, so pass stored or materialised DataFrames.
    """
    distance = levenshtein("left_name", "right_name", max_distance).alias("distance")
    candidates = generate_candidate_pairs(left, right, group_cols, max_distance).select(
        *group_cols, "left_name", "right_name", distance
    )
    return candidates.filter("distance >= 0").distinct()


def generate_candidate_pairs(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str], max_distance: int
) -> DataFrame:
    """Return the name pairs that :func:`fuzzy_join_names` compares, with one row per shared blocking key."""
    sides = [side.select(*group_cols, "name") for side in (left, right)]
    segments = [
        _explode_blocking_keys(
            side.filter(length("name") > _LONG_NAME_LENGTH),
            _segment_keys(col("name"), max_distance),
        )
        for side in sides
    ]
    join_keys = [*group_cols, "key"]
    frequent_segments = (
        segments[1]
        .filter(length("key") <= _LONG_NAME_LENGTH)
        .groupBy(*join_keys)
        .count()
        .filter(f"count > {_SMALL_GROUP_SIZE}")
    )
    frequent_segments = materialize_as_parquet(frequent_segments, "crowded-pieces")
    large_groups = (
        right.groupBy(*group_cols)
        .agg(count("*").alias("names"))
        .filter(f"names > {_SMALL_GROUP_SIZE}")
    )

    by_variant, by_segment = [], []
    for side, side_segments, alias in zip(sides, segments, ("left_name", "right_name")):
        # Names near the length threshold get both key types, since their matches may fall on either side of it.
        is_short = length("name") <= _LONG_NAME_LENGTH + max_distance
        fallback_names = (
            lookup_join(
                side_segments.filter(~is_short),
                frequent_segments,
                join_keys,
                "left_semi",
            )
            .drop("key")
            .distinct()
        )
        variants = _with_variant_keys(
            lookup_join(
                side.filter(is_short).union(fallback_names), large_groups, group_cols
            ),
            max_distance,
        )
        by_variant.append(variants.withColumnRenamed("name", alias))
        by_segment.append(
            lookup_join(
                side_segments, frequent_segments, join_keys, "left_anti"
            ).withColumnRenamed("name", alias)
        )
    variant_candidates = (
        by_variant[0].join(by_variant[1].hint("merge"), join_keys).drop("key")
    )
    return variant_candidates.unionByName(
        tiled_join(*by_segment, join_keys).drop("key")
    )


def _explode_blocking_keys(names: DataFrame, keys: Column) -> DataFrame:
    return names.withColumn("key", explode(keys))


def _with_variant_keys(names: DataFrame, max_distance: int) -> DataFrame:
    keys = when(isnull("names"), array(lit(""))).otherwise(
        _deletion_variants(col("name"), max_distance)
    )
    repartitioned = names.repartition(
        SHUFFLE_PARTITIONS.of(names.sparkSession), *names.columns
    )
    return (
        _explode_blocking_keys(repartitioned, keys)
        .withColumn("key", xxhash64("key"))
        .drop("names")
    )


def _deletion_variants(name: Column, max_distance: int) -> Column:
    def delete_one_char(text: Column) -> Column:
        """Return all single-character deletions, plus the original text (deleting past the end is a no-op)."""
        return transform(
            sequence(lit(1), length(text) + 1),
            lambda pos: overlay(text, lit(""), pos, 1),
        )

    variants = array(name)
    for _ in range(max_distance):
        variants = array_distinct(flatten(transform(variants, delete_one_char)))
    return variants


def _segment_keys(name: Column, max_distance: int) -> Column:
    """Return the name's segments, plus its substrings at every position where a matching name's segment could occur."""
    num_segments = max_distance + 1
    num_shifts = 2 * max_distance + 1
    widths = sequence(
        *[
            floor((length(name) + delta) / num_segments).cast("int")
            for delta in (-max_distance, max_distance)
        ]
    )

    def segments_for_width(width: Column) -> Column:
        def extract_segment(index: Column) -> Column:
            start = (
                floor(index / num_shifts).cast("int") * width
                + index % num_shifts
                - max_distance
                + 1
            )
            return substring(name, greatest(start, lit(1)), width)

        return transform(
            sequence(lit(0), lit(num_segments * num_shifts - 1)), extract_segment
        )

    return array_distinct(flatten(transform(widths, segments_for_width)))
