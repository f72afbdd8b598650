"""Streaming updates of GPAs, tiers and survey scores. Late rows are never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courselens.operators import grades, surveys, tiers
from courselens.operators.grades import OFFERING_KEY, PAIR_KEY
from courselens.settings import DEFAULT_RULES, RatingRules
from courselens.sources.keyed_tables import KeyedTable
from courselens.sources.scratch import materialize
from courselens.streaming import sinks

PAIR_GPA_SCHEMA = "course string, instructor string, dept string, graded double, gpa double, gpa_tier string"
SURVEY_SCORES_SCHEMA = "course string, instructor string, survey_count bigint, score double, first_seq bigint, last_seq bigint"


def start_pair_gpa(
    grade_rows: DataFrame,
    job_folder: str,
    trigger_interval: str | None = None,
    rules: RatingRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a streaming query that maintains each course-instructor pair's GPA and its tier within the course.

    The state holds the earliest count of each letter grade per offering, so a row with a lower ``src_seq`` replaces
    one that arrived before it. Each micro-batch re-aggregates across years only for the pairs it changed. Tiers need
    complete peer groups, so it then reads the stored totals for those pairs' courses and upserts the rows that differ.
    """
    spark = grade_rows.sparkSession
    distributions = grades.compute_grade_distributions(grade_rows)
    offerings = KeyedTable(
        spark,
        f"{job_folder}/offerings",
        distributions.schema,
        OFFERING_KEY,
        bucket_by=PAIR_KEY,
    )
    pairs = _pair_gpa_table(spark, job_folder)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changed_pairs = materialize(
            offerings.upsert(batch_df).select(*PAIR_KEY).distinct()
        )
        updated_gpas = grades.pair_gpa(
            offerings.read(among=changed_pairs), rules
        ).select(*PAIR_KEY, "dept", "graded", "gpa")
        peers = materialize(pairs.read(among=changed_pairs.select("course").distinct()))
        merged_gpas = updated_gpas.unionByName(
            peers.join(changed_pairs, list(PAIR_KEY), "left_anti").drop("gpa_tier")
        )
        pairs.upsert(
            tiers.with_tiers(
                materialize(merged_gpas), ["course"], ["gpa"], rules
            ).subtract(peers)
        )

    return sinks.start(
        distributions.writeStream.outputMode("update").foreachBatch(upsert_batch),
        job_folder,
        trigger_interval,
    )


def read_pair_gpa(spark: SparkSession, job_folder: str) -> DataFrame:
    """Read the table maintained by :func:`start_pair_gpa`."""
    return _pair_gpa_table(spark, job_folder).read()


def start_survey_scores(
    survey_rows: DataFrame,
    job_folder: str,
    trigger_interval: str | None = None,
    rules: RatingRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Start a streaming query that maintains each course-instructor pair's mean survey score.

    The sums are exact, so the score does not depend on how rows are batched.
    """
    sums = surveys.sum_pair_scores(survey_rows.filter("course IS NOT NULL"), rules)
    scores = sums.select(
        *PAIR_KEY, "survey_count", surveys.mean_score(), "first_seq", "last_seq"
    )
    return sinks.start_upserts(scores, PAIR_KEY, job_folder, trigger_interval)


def read_survey_scores(spark: SparkSession, job_folder: str) -> DataFrame:
    """Read the table maintained by :func:`start_survey_scores`."""
    return sinks.result_table(spark, job_folder, SURVEY_SCORES_SCHEMA, PAIR_KEY).read()


def _pair_gpa_table(spark: SparkSession, job_folder: str) -> KeyedTable:
    return KeyedTable(
        spark,
        sinks.result_folder(job_folder),
        PAIR_GPA_SCHEMA,
        PAIR_KEY,
        bucket_by=["course"],
    )
