"""Disambiguation of instructors who share a name.

An instructor teaches mostly in a home department and only occasionally elsewhere. Many courses in a second
department are better explained by a second person, especially if the name is common. The out-of-department rate, the
typical teaching load and the frequencies of given and family names are all estimated from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, exp, expr, lit, log, when

from courselens.operators.joins import lookup_join
from courselens.sources.scratch import materialize


def estimate_namesake_probabilities(
    assignments: DataFrame, persons: DataFrame, key: str
) -> DataFrame:
    """Return, per person and ``dept``, the ``home_dept`` and the probability that a namesake teaches those courses.

    Each person also gets a row with a null ``dept`` that holds only the home department.

    Args:
        assignments: teaching assignments with the key column, ``dept`` and ``course``.
        persons: one row per key, with the normalized ``name``.
    """
    loads = materialize(
        assignments.groupBy(key, "dept").agg(count_distinct("course").alias("load"))
    )
    dept_loads = loads.groupBy("dept").agg(F.sum("load").alias("dept_load"))
    loads = lookup_join(loads, dept_loads, ["dept"])
    careers = materialize(
        loads.groupBy(key)
        .agg(
            expr("min(struct(-load, dept_load, dept, load)) AS home"),
            F.sum("load").alias("career_load"),
        )
        .selectExpr(
            key, "home.dept AS home_dept", "home.load AS home_load", "career_load"
        )
    )
    person_count, home_load, total_load = careers.agg(
        count("*"), F.sum("home_load"), F.sum("career_load")
    ).first()
    home_load = (home_load or 0) + 2
    total_load = (total_load or 0) + 3
    cross_dept_rate = 1 - home_load / total_load
    geometric_p = (person_count + 1) / home_load

    load = col("load")
    dept_share = col("dept_load") / total_load
    expected_load = col("career_load") * cross_dept_rate * dept_share
    # Log-likelihoods of the load: Poisson (with Stirling's approximation) for the same person, geometric for a namesake.
    log_factorial = expr("(load + 0.5) * ln(load) - load + ln(2 * pi()) / 2")
    log_lik_same = load * log(expected_load) - expected_load - log_factorial
    log_lik_namesake = log(col("expected_namesakes") * dept_share * geometric_p) + (
        load - 1
    ) * log(lit(1 - geometric_p))
    probability = when(
        col("dept") != col("home_dept"), 1 / (1 + exp(log_lik_same - log_lik_namesake))
    )
    features = lookup_join(
        loads,
        careers.join(_estimate_namesake_counts(persons, key, person_count), key),
        [key],
    )
    return features.select(
        key, "dept", "home_dept", probability.alias("namesake_probability")
    ).unionByName(careers.select(key, "home_dept"), allowMissingColumns=True)


def _estimate_namesake_counts(
    persons: DataFrame, key: str, person_count: int
) -> DataFrame:
    """Estimate the number of people with each name, assuming given and family names are independent."""
    name_parts = persons.selectExpr(
        key,
        "substring_index(name, ' ', 1) AS given",
        "substring_index(name, ' ', -1) AS family",
    )
    with_counts = name_parts
    for part in ("given", "family"):
        with_counts = lookup_join(
            with_counts,
            name_parts.groupBy(part).agg(count("*").alias(f"{part}_count")),
            [part],
        )
    return with_counts.select(
        key,
        (col("given_count") / max(person_count, 1) * col("family_count")).alias(
            "expected_namesakes"
        ),
    )
