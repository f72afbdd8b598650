"""Hourly health monitoring for the fetcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from courselens.operators import responses
from courselens.streaming import sinks

FETCH_HEALTH_SCHEMA = "hour_start timestamp, successes bigint, skips bigint, failures bigint, logins bigint, alert boolean"
_HEALTH_KEY = ("hour_start",)


def hourly_health(fetch_responses: DataFrame) -> DataFrame:
    """Count fetch outcomes per UTC hour, setting ``alert`` on any login page or a failure rate above 10%.

    The state is one row per hour, so no watermark is needed and late responses are always counted.
    """
    outcome_cols = {**responses.OUTCOME_COUNTS, "login": "logins"}
    hour_start = expr(
        "timestamp_seconds(unix_seconds(fetched_at) - pmod(unix_seconds(fetched_at), 3600))"
    )
    return (
        responses.with_outcomes(fetch_responses)
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            *[
                expr(f"count_if(outcome = '{outcome}') AS {name}")
                for outcome, name in outcome_cols.items()
            ]
        )
        .withColumn(
            "alert",
            expr("logins > 0 OR 10 * failures > successes + skips + failures + logins"),
        )
    )


def start_fetch_health(
    fetch_responses: DataFrame, job_folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts :func:`hourly_health` into the result table."""
    return sinks.start_upserts(
        hourly_health(fetch_responses), _HEALTH_KEY, job_folder, trigger_interval
    )


def read_fetch_health(spark: SparkSession, job_folder: str) -> DataFrame:
    """Read the table maintained by :func:`start_fetch_health`."""
    return sinks.result_table(
        spark, job_folder, FETCH_HEALTH_SCHEMA, _HEALTH_KEY
    ).read()
