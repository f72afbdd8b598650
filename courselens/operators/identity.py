"""Entity resolution for name variants that the catalog's exact matching treats as different instructors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from courselens.functions.names import normalize_name
from courselens.operators.components import find_connected_components
from courselens.operators.joins import lookup_join
from courselens.operators.near_names import fuzzy_join_names
from courselens.sources.scratch import materialize


def find_name_match_candidates(spine: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each survey name with no grades in a course, find the closest name that has grades in that course."""
    pairs = _with_normalised_names(spine)
    unmatched = pairs.filter("NOT in_grades")
    graded_names = materialize(
        pairs.filter("in_grades")
        .groupBy("course", "name")
        .agg(F.min("instructor").alias("grade_name"), count("*").alias("spellings"))
    )
    matches = fuzzy_join_names(
        unmatched.select("course", "name").distinct(),
        graded_names,
        ["course"],
        max_distance,
    )
    best_matches = (
        lookup_join(
            matches,
            graded_names.withColumnRenamed("name", "right_name"),
            ["course", "right_name"],
        )
        .groupBy("course", col("left_name").alias("name"))
        .agg(
            F.min(struct("distance", "grade_name")).alias("best"),
            F.sum("spellings").alias("candidates"),
        )
    )
    return lookup_join(unmatched, best_matches, ["course", "name"], "inner").selectExpr(
        "course",
        "instructor AS survey_name",
        "best.grade_name",
        "best.distance",
        "candidates",
    )


def cluster_name_variants(spine: DataFrame) -> DataFrame:
    """Cluster transitively linked names and pick the one with the most graded courses as ``canonical``.

    Two names are linked if they have the same normalised form, or if they share a course and are one edit apart.
    """
    pairs = _with_normalised_names(spine)
    names = pairs.select("course", "name").distinct()
    components = find_connected_components(
        fuzzy_join_names(names, names, ["course"], 1).select("left_name", "right_name")
    )
    instructors = pairs.groupBy("instructor", col("name").alias("node")).agg(
        count_if("in_grades").alias("graded")
    )
    members = materialize(
        lookup_join(instructors, components, ["node"]).selectExpr(
            "instructor", "graded", "coalesce(root, node) root"
        )
    )
    clusters = members.groupBy("root").agg(
        expr("min(struct(-graded, instructor)).instructor AS canonical"),
        count("*").alias("cluster_size"),
    )
    return lookup_join(members, clusters, ["root"]).select(
        "instructor", "canonical", "cluster_size"
    )


def _with_normalised_names(spine: DataFrame) -> DataFrame:
    pairs = materialize(spine.select("course", "instructor", "in_grades"))
    normalised_names = (
        pairs.select("instructor")
        .distinct()
        .withColumn("name", normalize_name("instructor"))
    )
    return materialize(lookup_join(pairs, normalised_names, ["instructor"]))
