"""Backfill historical ratings and publish catalogs with instructor aliases merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courselens.operators import aliases, grades, history
from courselens.plans import publish
from courselens.settings import DEFAULT_RULES, DEFAULT_SITE, RatingRules, Site
from courselens.sources import commits
from courselens.sources.scratch import materialize_as_parquet, temporary_scratch

_REDIRECTS_FOLDER = "redirects"


def backfill_history(
    grades_df: DataFrame, output: str, rules: RatingRules = DEFAULT_RULES
) -> None:
    """Write the rating history of every pair, overwriting any existing history in ``output``."""
    with temporary_scratch(grades_df.sparkSession):
        history_df = history.build_rating_history(
            grades.compute_grade_distributions(grades_df), rules
        )
        commits.append_rows(history_df, output, replace=True)


def read_history(
    spark: SparkSession, output: str, year: str | None = None
) -> DataFrame:
    """Read the full rating history, or only the rows valid as of ``year``."""
    history_df = spark.read.parquet(commits.get_current_release(spark, output))
    return history_df if year is None else history.filter_as_of_year(history_df, year)


def publish_merged_catalog(
    grades_df: DataFrame,
    surveys_df: DataFrame,
    name_mapping_df: DataFrame,
    output: str,
    rules: RatingRules = DEFAULT_RULES,
    site: Site = DEFAULT_SITE,
) -> str:
    """Publish the catalog under canonical names, with its redirects in the same release, and return the release path.

    Args:
        name_mapping_df: maps ``instructor``, as spelled in either source, to its ``canonical`` name. Unmapped names
            are unchanged.
    """
    with temporary_scratch(name_mapping_df.sparkSession):
        aliases_df = materialize_as_parquet(
            aliases.build_alias_map(name_mapping_df), "aliases"
        )
        merged_catalog = aliases.build_merged_catalog(
            grades_df, surveys_df, aliases_df, rules
        )
        return publish.store_catalog(
            merged_catalog,
            output,
            beside={_REDIRECTS_FOLDER: aliases.redirects(aliases_df, site)},
        )


def read_redirects(spark: SparkSession, release: str) -> DataFrame:
    """Read a merged release's redirects: each replaced ``instructor``, its ``canonical`` name and both URLs."""
    return spark.read.parquet(f"{release}/{_REDIRECTS_FOLDER}")
