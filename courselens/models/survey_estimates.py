"""Survey score imputation for course-instructor pairs that have no surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from courselens.functions.names import normalize_name, to_first_last_name
from courselens.models import shrinkage
from courselens.operators import hierarchy
from courselens.operators.joins import lookup_join
from courselens.sources.scratch import materialize

_FALLBACK_SCORE = 50.0
# A pair with this many survey rows gets weight 0.5; the weight approaches 1 as the count grows.
_HALF_WEIGHT_SURVEY_COUNT = 2
# (grouping column, shrinkage strength) for each group effect, in fitting order.
_EFFECT_TERMS = (("person", 0.7), ("course", 3))


def estimate_scores(facts: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Compute an ``estimate`` of each pair's score from its GPA and other surveys of its instructor and course.

    Instructors are matched by normalized name, since a variant spelling is the most common cause of a missing
    score. For evaluation, pairs whose survey count is a multiple of ``holdout_modulus`` get the ``role``
    'test' and are held out of the fit; the others are 'train' or 'unrated'.
    """
    role = (
        when(isnull("score"), "unrated")
        .when(col("survey_count") % holdout_modulus == 0, "test")
        .otherwise("train")
    )
    pair_facts = materialize(
        hierarchy.in_hierarchy(facts).select(
            "course", "instructor", "gpa", "score", "survey_count"
        )
    )
    person_keys = (
        pair_facts.select("instructor")
        .distinct()
        .withColumn("person", normalize_name(to_first_last_name("instructor")))
    )
    pairs = lookup_join(pair_facts, person_keys, ["instructor"]).select(
        "course",
        "instructor",
        "person",
        "gpa",
        role.alias("role"),
        "score",
        when(role == "train", col("score")).alias("target"),
        expr(f"survey_count / (survey_count + {_HALF_WEIGHT_SURVEY_COUNT}) AS weight"),
    )
    model = shrinkage.init_mean_baseline(pairs, _FALLBACK_SCORE)
    for group_col, strength in _EFFECT_TERMS:
        model = shrinkage.add_group_effect(model, [group_col], strength)
    return shrinkage.add_linear_term(model, "gpa").selectExpr(
        "course",
        "instructor",
        "role",
        "score",
        "least(greatest(prediction, 0D), 100D) AS estimate",
    )
