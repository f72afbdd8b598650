"""Incrementally update stored tables with newly fetched grades.

Every step writes only new or changed rows, commits atomically and is safe to rerun after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct, xxhash64

from courselens.functions.numbers import parse_number
from courselens.operators import catalog, grades, hierarchy, tiers
from courselens.operators.grades import GRADE_KEY, PAIR_KEY
from courselens.operators.grouping import aggregate_in_slices, choose_partition_count
from courselens.operators.joins import apply_bloom_filter
from courselens.settings import DEFAULT_RULES, RatingRules
from courselens.sources.csv_documents import with_source_order
from courselens.sources.keyed_tables import KeyedTable
from courselens.sources.scratch import materialize, materialize_as_parquet

CLEAN_GRADES_SCHEMA = "academic_year string, course string, measure_name string, instructor string, value double, response_id bigint"
PAIR_TABLE_SCHEMA = (
    "course string, instructor string, dept string, gpa double, gpa_tier string, score double, score_tier string, "
    "total_graded bigint, a_pct double, b_pct double"
)
_GRADE_METRICS = ("dept", "gpa", "total_graded", "a_pct", "b_pct")


def store_clean_grades(grades_df: DataFrame, folder: str) -> None:
    """Deduplicate the master table and write it as the target table for :func:`merge_grades`."""
    deduped_df = grades.dedupe_grades(grades_df).drop("src_seq")
    _open_clean_grades_table(grades_df.sparkSession, folder).replace(
        deduped_df, sliced=True
    )


def read_clean_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Read one value per grade key. For merged values, ``response_id`` identifies the source response."""
    return _open_clean_grades_table(spark, folder).read()


def merge_grades(fetched_df: DataFrame, folder: str) -> DataFrame:
    """Insert the first fetched value for each new key, and return all fetched keys.

    Only buckets containing fetched keys are read, and a Bloom filter drops most of their unrelated keys. A single
    aggregation then picks each key's first value and checks whether the key already exists.
    """
    table = _open_clean_grades_table(fetched_df.sparkSession, folder)
    staged_df = materialize_as_parquet(
        fetched_df.select(*GRADE_KEY, "measure_value", "response_id", "record_no"),
        "fetched",
    )
    incoming_df = grades.parse_grade_values(
        staged_df.dropna(subset=["response_id", "record_no"])
    )
    hashed_dfs = [
        df.withColumn("key_hash", xxhash64(*GRADE_KEY))
        for df in (table.read_buckets(incoming_df), incoming_df)
    ]
    existing_keys_df = apply_bloom_filter(*hashed_dfs, "key_hash").selectExpr(
        *GRADE_KEY, "true AS is_stored"
    )
    candidates_df = with_source_order(incoming_df, "response_id").select(
        *GRADE_KEY, "src_seq", "value", "response_id"
    )
    first_values_df = aggregate_in_slices(
        candidates_df.unionByName(
            materialize_as_parquet(existing_keys_df, "held"), allowMissingColumns=True
        ),
        GRADE_KEY,
        PAIR_KEY,
        min_by("value", "src_seq").alias("value"),
        F.min("response_id").alias("response_id"),
        count("is_stored").alias("stored"),
    )
    table.upsert(first_values_df.filter("stored = 0").drop("stored"))
    return incoming_df.select(*GRADE_KEY).distinct()


def store_pair_table(
    grades_df: DataFrame,
    surveys_df: DataFrame,
    folder: str,
    rules: RatingRules = DEFAULT_RULES,
) -> None:
    """Write the tiered course-instructor pairs as the target table for :func:`upsert_pair_table`."""
    facts_df = materialize(hierarchy.build_pair_facts(grades_df, surveys_df, rules))
    _open_pair_table(facts_df.sparkSession, folder).replace(
        catalog.build_pair_table(facts_df, rules)
    )


def read_pair_table(
    spark: SparkSession, folder: str, among: DataFrame | None = None
) -> DataFrame:
    """Read the current row for each pair, optionally filtered to the courses in ``among``."""
    return _open_pair_table(spark, folder).read(among)


def upsert_pair_table(
    fetched_df: DataFrame,
    grades_folder: str,
    pairs_folder: str,
    rules: RatingRules = DEFAULT_RULES,
) -> DataFrame:
    """Merge fetched grades, then recompute the affected pairs and the tiers of their courses.

    Returns the pair table with the ``action`` that this run took on each row: 'inserted', 'updated' or 'unchanged'.
    """
    spark = fetched_df.sparkSession
    affected_pairs_df = materialize_as_parquet(
        merge_grades(fetched_df, grades_folder).select(*PAIR_KEY).distinct(), "touched"
    )
    bucket_rows_df = _open_clean_grades_table(spark, grades_folder).read_buckets(
        affected_pairs_df
    )
    # The pivot and the aggregation share one shuffle by pair key; the exact join runs only on the aggregated rows.
    hashed_dfs = [
        df.withColumn("pair_hash", xxhash64(*PAIR_KEY))
        for df in (bucket_rows_df, affected_pairs_df)
    ]
    candidates_df = apply_bloom_filter(*hashed_dfs, "pair_hash").repartition(
        choose_partition_count(spark, bucket_rows_df.count()), *PAIR_KEY
    )
    totals_df = grades.pair_gpa(
        grades.pivot_measures(candidates_df.withColumn("src_seq", lit(0))), rules
    )
    recomputed_df = materialize_as_parquet(
        totals_df.join(affected_pairs_df, list(PAIR_KEY)), "regraded"
    )
    existing_df = read_pair_table(
        spark, pairs_folder, among=recomputed_df.select("course").distinct()
    )
    changes_df = materialize(_find_changed_pairs(existing_df, recomputed_df, rules))
    _open_pair_table(spark, pairs_folder).upsert(changes_df.drop("action"))
    actions_df = changes_df.select(*PAIR_KEY, "action")
    return (
        read_pair_table(spark, pairs_folder)
        .join(actions_df, list(PAIR_KEY), "left")
        .fillna({"action": "unchanged"})
    )


def _open_clean_grades_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        folder,
        CLEAN_GRADES_SCHEMA,
        GRADE_KEY,
        bucket_by=PAIR_KEY,
        insert_only=True,
    )


def _open_pair_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, PAIR_TABLE_SCHEMA, PAIR_KEY, bucket_by=["course"])


def _find_changed_pairs(
    existing_df: DataFrame, recomputed_df: DataFrame, rules: RatingRules
) -> DataFrame:
    """Return the new or changed rows of the affected courses, with the ``action`` to report."""
    metric_cols = [column for column in existing_df.columns if column not in PAIR_KEY]
    joined_df = existing_df.select(*PAIR_KEY, struct(*metric_cols).alias("old")).join(
        recomputed_df.select(*PAIR_KEY, struct(*_GRADE_METRICS).alias("new")),
        list(PAIR_KEY),
        "full",
    )
    merged_df = joined_df.selectExpr(
        *PAIR_KEY,
        "old",
        *[
            f"if(new IS NULL, old.{metric}, new.{metric}) AS {metric}"
            for metric in _GRADE_METRICS
        ],
        "old.score",
        "coalesce(old.score_tier, 'N/A') AS score_tier",
    )
    action = expr(
        "CASE WHEN old IS NULL THEN 'inserted' "
        "WHEN gpa <=> old.gpa AND gpa_tier <=> old.gpa_tier AND total_graded <=> old.total_graded THEN 'unchanged' "
        "ELSE 'updated' END"
    )
    retiered_df = tiers.with_tiers(materialize(merged_df), ["course"], ["gpa"], rules)
    return retiered_df.filter(~col("old").eqNullSafe(struct(*metric_cols))).select(
        *existing_df.columns, action.alias("action")
    )
