"""Queries that fit models and return their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.models import effects, forecast, linkage, profiles, survey_estimates
from courselens.operators.rosters import roster_names
from courselens.queries import inputs
from courselens.queries.metrics import pair_gpa
from courselens.sources.tables import read_table


def leniency_and_ease_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each course's and instructor's GPA, controlling for teaching assignments."""
    return effects.fit_gpa_effects(pair_gpa(spark, data_dir))


def forecast_offering_gpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest year's GPAs from earlier years and return the predicted and actual values."""
    return forecast.forecast_latest_year(inputs.load_distributions(spark, data_dir))


def estimate_missing_survey_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a survey score for every course-instructor pair, including those shown as N/A in the catalog."""
    return survey_estimates.estimate_scores(inputs.load_facts(spark, data_dir))


def grade_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group courses into five clusters by grade distribution, ranging from mostly A's to high failure rates."""
    return profiles.cluster_profiles(inputs.load_distributions(spark, data_dir))


def learned_instructor_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve roster, grade and survey names to instructors, merging variants and separating same-name people."""
    roster = roster_names(read_table(spark, data_dir, "roster_lines"))
    return linkage.link_instructors(inputs.load_spine(spark, data_dir), roster)
