"""Alias resolution: build a catalog that merges variant spellings of an instructor under one canonical name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    raise_error,
    sort_array,
    when,
)

from courselens.functions.display import NOT_AVAILABLE, format_metrics
from courselens.functions.urls import page_url
from courselens.operators import hierarchy, reports, surveys
from courselens.operators.catalog import (
    COURSE_METRICS,
    Catalog,
    build_catalog_from_facts,
)
from courselens.operators.grades import PAIR_KEY
from courselens.operators.joins import lookup_join
from courselens.settings import DEFAULT_RULES, DEFAULT_SITE, RatingRules, Site


def build_alias_map(names: DataFrame) -> DataFrame:
    """Return one row per ``instructor`` that differs from its ``canonical`` name. Conflicting mappings are an error."""
    conflict_error = raise_error(
        concat(lit("there are several canonical names for "), "instructor")
    )
    unique_canonical = when(
        F.min("canonical") == F.max("canonical"), F.min("canonical")
    ).otherwise(conflict_error)
    mappings = (
        names.select("instructor", "canonical")
        .dropna()
        .groupBy("instructor")
        .agg(unique_canonical.alias("canonical"))
    )
    return mappings.filter("instructor != canonical")


def build_merged_catalog(
    grade_rows: DataFrame,
    survey_rows: DataFrame,
    aliases: DataFrame,
    rules: RatingRules = DEFAULT_RULES,
) -> Catalog:
    """Build the catalog after applying a materialized :func:`build_alias_map` result, non-transitively, to both sources.

    Aliases are applied before deduplication, so a grade recorded under two spellings is counted once.
    """
    scored = _apply_aliases(
        surveys.score_surveys(survey_rows, rules, keep=["course_name"]), aliases
    )
    facts = hierarchy.join_facts(
        _apply_aliases(grade_rows, aliases),
        surveys.sum_pair_scores_with_titles(scored),
        rules,
    )
    return build_catalog_from_facts(facts, rules)


def redirects(aliases: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add each alias's old URL as ``from_loc`` and its canonical URL as ``to_loc``."""
    url_sources = {"from_loc": "instructor", "to_loc": "canonical"}
    return aliases.withColumns(
        {
            url_col: page_url(lit("prof"), col(name_col), site.base_url)
            for url_col, name_col in url_sources.items()
        }
    )


def build_merge_report(
    original_facts: DataFrame, aliases: DataFrame, merged: Catalog
) -> DataFrame:
    """List each merged pair with its original ``spellings``; ``reunited`` flags newly matched grades and surveys."""
    original_pairs = hierarchy.in_hierarchy(original_facts).withColumn(
        "spelling", col("instructor")
    )
    lineage = (
        _apply_aliases(original_pairs, aliases)
        .groupBy(*PAIR_KEY)
        .agg(
            sort_array(collect_list("spelling")).alias("spellings"),
            bool_or(isnotnull("gpa") & isnotnull("score")).alias("had_both"),
        )
    )
    has_both = (col("gpa") != NOT_AVAILABLE) & (col("score") != NOT_AVAILABLE)
    pairs = reports.with_overall_scores(
        format_metrics(merged.pairs).join(lineage, list(PAIR_KEY)), merged.instructors
    )
    output_cols = [
        *PAIR_KEY,
        "dept",
        *COURSE_METRICS,
        "total_graded",
        "global_score",
        "global_tier",
        "spellings",
    ]
    return pairs.select(*output_cols, (has_both & ~col("had_both")).alias("reunited"))


def _apply_aliases(df: DataFrame, aliases: DataFrame) -> DataFrame:
    joined = lookup_join(df, aliases.select("instructor", "canonical"), ["instructor"])
    return joined.withColumn("instructor", coalesce("canonical", "instructor")).drop(
        "canonical"
    )
