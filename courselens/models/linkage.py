"""Record linkage of instructor names across the roster, grades and surveys.

Name variants are merged with the Fellegi-Sunter (1969) model, fitted by expectation maximisation. Similarly spelt
names are compared on three features, and random name pairs supply the non-match distribution, so no labels are
needed. Namesakes are then split where a name's teaching history is too spread across departments for one person.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    get,
    lit,
    pmod,
    xxhash64,
)

from courselens.functions.names import normalize_name, to_first_last_name
from courselens.models.namesakes import estimate_namesake_probabilities
from courselens.operators.components import find_connected_components
from courselens.operators.joins import lookup_join
from courselens.operators.near_names import fuzzy_join_names
from courselens.settings import DEFAULT_RULES, RatingRules
from courselens.sources.scratch import materialize

# Comparison features for a name pair, and the number of levels of each:
#   spelling: edit distance of one or two;
#   history:  no shared course or department, or the rarest shared one is common, uncommon or rare among all names;
#   sources:  both are on the roster, both have grades, or neither of these.
_COMPARISONS = {"spelling": 2, "history": 4, "sources": 3}
_MAX_ITERATIONS = 100_000
_TOLERANCE = 1e-7


def link_instructors(
    spine: DataFrame,
    roster: DataFrame,
    min_probability: float = 0.9,
    rules: RatingRules = DEFAULT_RULES,
) -> DataFrame:
    """Resolve each name in each department to a person; ``dept`` is null for names found only in the roster.

    A person is identified by ``person_name``, the best-supported spelling, and ``home_dept``, which disambiguates
    namesakes. ``match_probability`` is the confidence in merging a misspelt name, and ``namesake_probability`` is
    the probability that this department's courses are taught by a different person with the same name.
    """
    linked = _merge_variants(_collect_mentions(spine, roster, rules), min_probability)
    spellings = linked.groupBy("root", "name", "instructor").agg(
        *_name_support_aggregates(), F.count("dept").alias("taught")
    )
    persons = materialize(
        spellings.groupBy("root")
        .agg(
            expr(
                "min(struct(NOT on_roster, -graded, -taught, instructor, name)) AS best"
            )
        )
        .selectExpr("root", "best.instructor AS person_name", "best.name")
    )
    namesake_probabilities = estimate_namesake_probabilities(
        linked.filter("dept IS NOT NULL"), persons, "root"
    )
    occurrences = linked.groupBy("root", "instructor", "dept", "match_probability").agg(
        bool_or("in_grades").alias("in_grades"),
        bool_or("in_surveys").alias("in_surveys"),
    )
    occurrences = lookup_join(
        occurrences,
        spellings.select("instructor", "on_roster", "taught"),
        ["instructor"],
    )
    resolved = lookup_join(
        occurrences.filter("dept IS NOT NULL OR taught = 0"), persons, ["root"]
    )
    return lookup_join(resolved, namesake_probabilities, ["root", "dept"]).selectExpr(
        "instructor",
        "dept",
        "on_roster",
        "in_grades",
        "in_surveys",
        "person_name",
        f"if(namesake_probability >= {min_probability}, dept, home_dept) AS home_dept",
        "match_probability",
        "namesake_probability",
    )


def _collect_mentions(
    spine: DataFrame, roster: DataFrame, rules: RatingRules
) -> DataFrame:
    """Union the course-instructor pairs and roster entries, adding the normalized ``name`` used for matching.

    Accents are kept only where they are needed to distinguish two roster entries.
    """
    roster_names = roster.selectExpr("instructor", "true AS on_roster").distinct()
    mentions = (
        spine.drop("first_seq")
        .unionByName(roster_names, allowMissingColumns=True)
        .fillna(False)
    )
    full_name = to_first_last_name("instructor")
    named_mentions = materialize(
        mentions.filter(~col("instructor").eqNullSafe(rules.unnamed_instructor))
    )
    name_columns = {
        "name": normalize_name(full_name),
        "accented": normalize_name(full_name, keep_accents=True),
    }
    normalized = materialize(
        named_mentions.groupBy("instructor")
        .agg(bool_or("on_roster").alias("listed"))
        .withColumns(name_columns)
    )
    collisions = (
        normalized.filter("listed")
        .groupBy("name")
        .agg(expr("min(accented) < max(accented) AS twins"))
    )
    names = lookup_join(normalized, collisions.filter("twins"), ["name"]).selectExpr(
        "instructor", "if(twins, accented, name) AS name"
    )
    return materialize(lookup_join(named_mentions, names, ["instructor"]))


def _merge_variants(mentions: DataFrame, min_probability: float) -> DataFrame:
    """Add the ``root`` name shared by all variants of a name, and the ``match_probability`` of each merge."""
    name_stats = materialize(
        mentions.groupBy("name").agg(
            *_name_support_aggregates(), lit(0).alias("everyone")
        )
    )
    matches = materialize(_find_best_matches(name_stats, mentions, min_probability))
    roots = find_connected_components(
        matches.select("name", "match")
    ).withColumnRenamed("node", "name")
    linked = lookup_join(
        lookup_join(mentions, roots, ["name"]), matches.drop("match"), ["name"]
    )
    return materialize(linked.withColumn("root", coalesce("root", "name")))


def _name_support_aggregates() -> list[Column]:
    return [
        bool_or("on_roster").alias("on_roster"),
        count_if("in_grades").alias("graded"),
    ]


def _find_best_matches(
    name_stats: DataFrame, mentions: DataFrame, min_probability: float
) -> DataFrame:
    """Return each name's likeliest better-supported ``match``. One link per name stops a typo merging two people."""
    similar = fuzzy_join_names(
        name_stats, name_stats, ["everyone"], _COMPARISONS["spelling"]
    ).filter("left_name < right_name")
    candidate_pairs = similar.selectExpr(
        "left_name", "right_name", "distance - 1 AS spelling"
    )
    name_count = max(name_stats.count(), 1)
    random_pairs = (
        name_stats.groupBy(pmod(xxhash64("name"), lit(name_count)))
        .agg(F.min("name").alias("left_name"), F.max("name").alias("right_name"))
        .filter("left_name < right_name")
        .selectExpr("left_name", "right_name", "NULL")
    )
    compared = materialize(
        _add_comparison_levels(
            materialize(candidate_pairs.union(random_pairs)),
            name_stats,
            mentions,
            name_count,
        )
    )
    probabilities = _fit_match_probabilities(
        compared.groupBy(*_COMPARISONS).count().collect()
    )
    probability = lit(probabilities.tolist())
    for comparison in _COMPARISONS:
        probability = get(probability, comparison)
    return (
        compared.withColumn("probability", probability)
        .filter(col("probability") >= min_probability)
        .groupBy(expr("least(left_form, right_form).name AS name"))
        .agg(
            expr(
                "max(struct(probability, greatest(left_form, right_form) AS form)) AS best"
            )
        )
        .selectExpr(
            "name", "best.form.name AS match", "best.probability AS match_probability"
        )
    )


def _add_comparison_levels(
    name_pairs: DataFrame, name_stats: DataFrame, mentions: DataFrame, name_count: int
) -> DataFrame:
    """Add the ``history`` and ``sources`` comparison levels to each name pair."""
    traits = materialize(
        mentions.selectExpr("name", "explode(array(course, dept)) AS trait")
        .dropna()
        .distinct()
    )
    trait_frequencies = traits.groupBy("trait").agg(
        (F.count("*") / name_count).alias("share")
    )
    left_traits = lookup_join(
        name_pairs,
        traits.withColumnRenamed("name", "left_name"),
        ["left_name"],
        "inner",
    )
    shared_traits = lookup_join(
        left_traits,
        traits.withColumnRenamed("name", "right_name"),
        ["right_name", "trait"],
        "left_semi",
    )
    min_frequencies = (
        lookup_join(shared_traits, trait_frequencies, ["trait"])
        .groupBy("left_name", "right_name")
        .agg(F.min("share").alias("share"))
    )
    compared = lookup_join(name_pairs, min_frequencies, ["left_name", "right_name"])
    for side in ("left", "right"):
        side_stats = name_stats.selectExpr(
            f"name AS {side}_name", f"struct(on_roster, graded, name) AS {side}_form"
        )
        compared = lookup_join(compared, side_stats, [f"{side}_name"])
    return compared.selectExpr(
        "left_form",
        "right_form",
        "spelling",
        "CASE WHEN share IS NULL THEN 0 WHEN share > 0.2 THEN 1 WHEN share > 0.02 THEN 2 ELSE 3 END AS history",
        "CASE WHEN left_form.on_roster AND right_form.on_roster THEN 0 "
        "WHEN left_form.graded > 0 AND right_form.graded > 0 THEN 1 ELSE 2 END AS sources",
    )


def _fit_match_probabilities(pattern_counts: list) -> np.ndarray:
    """Fit the match probability of every comparison pattern by EM, using only the few dozen pattern counts."""
    candidate_counts = np.zeros(tuple(_COMPARISONS.values()))
    random_counts = np.zeros(tuple(_COMPARISONS.values()))
    for spelling, history, sources, count in pattern_counts:
        # Non-matches with similar names nearly always have the larger edit distance, which covers far more strings.
        (random_counts[-1] if spelling is None else candidate_counts[spelling])[
            history, sources
        ] += count

    def multiply_marginals(counts: np.ndarray) -> np.ndarray:
        marginals = [
            np.moveaxis(counts, axis, 0).sum(axis=(1, 2)) + 1
            for axis in range(counts.ndim)
        ]
        return np.einsum(
            "i,j,k->ijk", *(marginal / marginal.sum() for marginal in marginals)
        )

    posterior = np.full(candidate_counts.shape, 0.9)
    posterior[:, 0, :] = posterior[:, :, 0] = 0.1
    for _ in range(_MAX_ITERATIONS):
        prior = ((candidate_counts * posterior).sum() + 1) / (
            candidate_counts.sum() + 2
        )
        joint_match = prior * multiply_marginals(candidate_counts * posterior)
        previous = posterior
        posterior = joint_match / (
            joint_match
            + (1 - prior)
            * multiply_marginals(candidate_counts * (1 - posterior) + random_counts)
        )
        if np.abs(posterior - previous).max() < _TOLERANCE:
            return posterior
    raise RuntimeError(f"the linkage model did not settle in {_MAX_ITERATIONS} steps")
