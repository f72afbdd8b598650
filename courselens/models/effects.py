"""Estimate course and instructor effects on GPA to separate course difficulty from instructor leniency.

The model is ``gpa = mean + course effect + instructor effect`` with a ridge penalty. Given the course effects, each
instructor effect is a shrunken mean, so only the course effects need to be solved for. The solver uses the
preconditioned conjugate gradient method, keeping vectors in DataFrames and collecting only scalar aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit

from courselens.operators.joins import lookup_join
from courselens.sources.scratch import materialize_as_parquet

_MAX_ITERATIONS = 1_000
_CG_AGGREGATES = (
    "max(abs(residual)) AS worst",
    "sum(residual * residual / scale) AS norm",
    "sum(direction * image) AS curvature",
    "sum(residual * image / scale) AS overlap",
    "sum(image * image / scale) AS image_norm",
)


def fit_gpa_effects(
    pairs: DataFrame, penalty: float = 2.0, tolerance: float = 1e-9
) -> DataFrame:
    """Fit the model and return each course's and instructor's ``adjusted_gpa``: the mean GPA plus its effect.

    Args:
        pairs: ``course``, ``instructor`` and ``gpa``; each row with a non-null GPA is one unweighted observation.
        penalty: L2 regularization strength for the effects.
        tolerance: guaranteed upper bound on the error of any effect.
    """
    observations = materialize_as_parquet(
        pairs.filter("gpa IS NOT NULL").select("course", "instructor", "gpa"),
        "observations",
    )
    mean_gpa = observations.agg(avg("gpa")).first()[0] or 0.0
    observations = observations.withColumn("value", col("gpa") - mean_gpa).drop("gpa")
    course_effects = _solve_course_effects(observations, penalty, tolerance)
    instructor_effects = (
        lookup_join(observations, course_effects.select("course", "effect"), ["course"])
        .groupBy("instructor")
        .agg(
            count("*").alias("pair_count"),
            expr(f"sum(value - effect) / (count(*) + {penalty}D) AS effect"),
        )
    )
    effects = course_effects.selectExpr(
        "'course' AS kind", "course AS id", "pair_count", "effect"
    ).union(
        instructor_effects.selectExpr(
            "'instructor'", "instructor", "pair_count", "effect"
        )
    )
    return effects.withColumn("adjusted_gpa", col("effect") + mean_gpa).drop("effect")


def _solve_course_effects(
    observations: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    """Solve for the course effects with the conjugate gradient method.

    Each iteration materializes one per-course table and computes all inner products in a single aggregation.
    """
    state = (
        _remove_instructor_effects(observations, penalty)
        .groupBy("course")
        .agg(
            count("*").alias("pair_count"),
            F.sum("image").alias("residual"),
            lit(0.0).alias("effect"),
        )
        .withColumn("scale", col("pair_count") + float(penalty))
        .withColumn("direction", expr("residual / scale"))
    )
    state = materialize_as_parquet(state, "effects")
    if state.isEmpty():
        return state
    for _ in range(_MAX_ITERATIONS):
        state = materialize_as_parquet(
            _with_matrix_product(state, observations, penalty), "effects"
        )
        aggregates = state.selectExpr(*_CG_AGGREGATES).first()
        # The system is diagonally dominant by at least the penalty, so max(|residual|) / penalty bounds the error.
        if aggregates["worst"] <= penalty * tolerance:
            return state
        state = _conjugate_gradient_step(state, aggregates)
    raise ArithmeticError(
        f"the effects did not converge within {_MAX_ITERATIONS} steps"
    )


def _with_matrix_product(
    state: DataFrame, observations: DataFrame, penalty: float
) -> DataFrame:
    """Add an ``image`` column with the product of the course system matrix and the ``direction`` vector."""
    directions = lookup_join(
        observations.drop("value"),
        state.selectExpr("course", "direction AS value"),
        ["course"],
    )
    penalty_terms = state.withColumn("image", col("direction") * penalty)
    summands = penalty_terms.unionByName(
        _remove_instructor_effects(directions, penalty), allowMissingColumns=True
    )
    return summands.groupBy("course").agg(
        *[
            F.sum(column).alias(column)
            for column in summands.columns
            if column != "course"
        ]
    )


def _conjugate_gradient_step(state: DataFrame, aggregates: Row) -> DataFrame:
    """Update the effects, residual and search direction.

    The next residual norm is derived from the current inner products, which avoids a second pass over the data.
    """
    norm = aggregates["norm"]
    alpha = norm / aggregates["curvature"]
    beta = (
        max(
            norm
            - 2 * alpha * aggregates["overlap"]
            + alpha * alpha * aggregates["image_norm"],
            0.0,
        )
        / norm
    )
    direction = col("direction")
    residual = col("residual") - alpha * col("image")
    updates = {
        "effect": col("effect") + alpha * direction,
        "residual": residual,
        "direction": residual / col("scale") + beta * direction,
    }
    return state.withColumns(updates).drop("image")


def _remove_instructor_effects(observations: DataFrame, penalty: float) -> DataFrame:
    """Subtract the instructor's shrunken mean from each observation's ``value`` and return the result as ``image``."""
    instructor_means = observations.groupBy("instructor").agg(
        expr(f"sum(value) / (count(*) + {penalty}D) AS explained")
    )
    return lookup_join(observations, instructor_means, ["instructor"]).selectExpr(
        "course", "value - explained AS image"
    )
