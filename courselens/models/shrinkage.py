"""Additive models of group effects with shrinkage, fitted one term at a time.

A model is a DataFrame with ``target``, ``weight`` and the current ``prediction``. Rows with a null target receive
predictions but do not affect the fit. Each term costs one aggregation and one join, regardless of the number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from courselens.operators.joins import lookup_join
from courselens.sources.scratch import materialize

_WEIGHTED_ERROR_SQL = "sum(weight * (target - prediction))"
_LABELLED_WEIGHT_SQL = "sum(weight) FILTER (WHERE target IS NOT NULL)"


def init_mean_baseline(df: DataFrame, fallback: float) -> DataFrame:
    """Initialize ``prediction`` to the weighted mean target, or to ``fallback`` if no row is labelled."""
    df = materialize(df)
    mean = df.selectExpr(
        f"try_divide(sum(weight * target), {_LABELLED_WEIGHT_SQL})"
    ).first()[0]
    return df.withColumn("prediction", lit(float(fallback if mean is None else mean)))


def add_group_effect(
    model: DataFrame, group_cols: Sequence[str], shrinkage: float
) -> DataFrame:
    """Add each group's weighted mean residual, shrunk towards zero with a prior weight of ``shrinkage``."""
    effects = model.groupBy(*group_cols).agg(
        expr(
            f"{_WEIGHTED_ERROR_SQL} / ({_LABELLED_WEIGHT_SQL} + {shrinkage}) AS effect"
        )
    )
    adjusted = lookup_join(model, effects, group_cols).withColumn(
        "prediction", expr("prediction + coalesce(effect, 0)")
    )
    return materialize(adjusted.drop("effect"))


def add_linear_term(model: DataFrame, feature: str) -> DataFrame:
    """Regress the residuals on a numeric feature and add the centred least-squares term where it is non-null."""
    residual_sql = "target - prediction"
    slope, feature_mean = model.selectExpr(
        f"regr_slope({residual_sql}, {feature})",
        f"regr_avgx({residual_sql}, {feature})",
    ).first()
    if slope is None:
        return model
    return model.withColumn(
        "prediction",
        col("prediction") + coalesce((col(feature) - feature_mean) * slope, lit(0)),
    )
