"""Find courses taught by largely the same instructors, such as companion labs and cross-listings.

This is an exact set-similarity join using prefix filtering (Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection", 2008). With each course's instructors sorted by ascending frequency, two similar courses must
share an instructor in their prefixes. Very frequent instructors sort last, so they generate a candidate pair only
when such instructors make up most of one of the courses, and those courses are joined in tiles of bounded size.
A course's instructors are never collected into an array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, least

from courselens.operators.joins import lookup_join, tiled_join
from courselens.operators.windows import with_window_aggregates, running_count
from courselens.settings import DEFAULT_RULES, RatingRules
from courselens.sources.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9


def find_similar_courses(
    pairs: DataFrame,
    threshold: float = 0.5,
    min_instructors: int = 3,
    rules: RatingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return all course pairs whose sets of named instructors have a Jaccard similarity of at least ``threshold``."""
    named_pairs = pairs.filter(
        ~col("instructor").eqNullSafe(rules.unnamed_instructor)
    ).select("course", "instructor")
    ranked = _rank_instructors_by_rarity(materialize(named_pairs), min_instructors)
    # Verify each candidate pair by looking up the smaller course's instructors in the larger course.
    probes = lookup_join(
        _generate_candidate_pairs(ranked, threshold),
        ranked.selectExpr("course AS smaller", "instructor"),
        ["smaller"],
        "inner",
    )
    return (
        lookup_join(
            probes,
            ranked.selectExpr("course AS larger", "instructor"),
            ["larger", "instructor"],
            "left_semi",
        )
        .groupBy("smaller", "larger", "sizes")
        .agg(count("*").alias("shared"))
        .selectExpr(
            "least(smaller, larger) AS course_a",
            "greatest(smaller, larger) AS course_b",
            "shared",
            "shared / (sizes - shared) AS similarity",
        )
        .filter(col("similarity") >= threshold)
    )


def _rank_instructors_by_rarity(pairs: DataFrame, min_instructors: int) -> DataFrame:
    course_counts = pairs.groupBy("instructor").agg(count("*").alias("courses"))
    ranked = with_window_aggregates(
        materialize(lookup_join(pairs, course_counts, ["instructor"])),
        ["course"],
        size=running_count(),
        place=running_count("courses", "instructor"),
    )
    return materialize(
        ranked.filter(f"size >= {min_instructors} AND courses > 1").drop("courses")
    )


def _generate_candidate_pairs(ranked: DataFrame, threshold: float) -> DataFrame:
    """Apply prefix and positional filtering to return the course pairs that can still reach the threshold."""
    min_overlap_ratio = threshold / (1 + threshold) - _ROUNDING_TOLERANCE
    ranked = ranked.withColumn("rest", expr("size - place + 1"))
    smaller_prefixes = ranked.filter(
        col("rest") >= 2 * min_overlap_ratio * col("size")
    ).selectExpr(
        "instructor",
        "course AS smaller",
        "size AS smaller_size",
        "rest AS smaller_rest",
    )
    larger_prefixes = ranked.filter(
        col("rest") >= (threshold - _ROUNDING_TOLERANCE) * col("size")
    )
    return (
        tiled_join(larger_prefixes, smaller_prefixes, ["instructor"])
        .filter("smaller_size < size OR (smaller_size = size AND smaller < course)")
        .filter(
            least("rest", "smaller_rest")
            >= min_overlap_ratio * expr("size + smaller_size")
        )
        .selectExpr("smaller", "course AS larger", "size + smaller_size AS sizes")
        .distinct()
    )
