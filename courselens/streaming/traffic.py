"""Streaming visitor analytics: page views and the page requests that follow a search.

Both logs have at-least-once delivery, and events can arrive days late. No watermark is used, so late events are
never dropped and every id stays in the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from courselens.operators import links
from courselens.operators.search import search_query
from courselens.streaming import sinks
from courselens.streaming.repeats import deduplicate_stream

PAGE_TRAFFIC_SCHEMA = "day date, kind string, id string, views bigint, visitors bigint"
FOLLOWUPS_SCHEMA = "search_id bigint, request_id bigint, query string, kind string, link_key string, delay_us bigint"
_TRAFFIC_KEY = ("day", "kind", "id")
_SECONDS_PER_DAY = 86_400


def page_traffic(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Count views and exact distinct visitors per page and UTC day. All dead links count as one page.

    Streaming does not support distinct aggregates, and a popular page's visitors must not end up in one state entry.
    Each request is therefore unpivoted into two rows, for its request id and visitor id, then deduplicated and counted.
    """
    stacked_ids = links.resolve_links(requests, pages).selectExpr(
        f"date_from_unix_date(CAST(floor(unix_seconds(requested_at) / {_SECONDS_PER_DAY}) AS int)) AS day",
        "if(resolved, kind, 'dead') AS kind",
        "coalesce(id, '') AS id",
        "stack(2, true, request_id, false, visitor_id) AS (is_view, mark)",
    )
    return (
        deduplicate_stream(stacked_ids.filter("mark IS NOT NULL"))
        .groupBy(*_TRAFFIC_KEY)
        .agg(
            expr("count_if(is_view) AS views"),
            expr("count_if(NOT is_view) AS visitors"),
        )
    )


def start_page_traffic(
    requests: DataFrame,
    pages: DataFrame,
    job_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that upserts :func:`page_traffic` into the result table.

    ``pages`` is read in every micro-batch, so pass a materialized DataFrame.
    """
    return sinks.start_upserts(
        page_traffic(requests, pages), _TRAFFIC_KEY, job_folder, trigger_interval
    )


def read_page_traffic(spark: SparkSession, job_folder: str) -> DataFrame:
    """Read the table maintained by :func:`start_page_traffic`."""
    return sinks.result_table(
        spark, job_folder, PAGE_TRAFFIC_SCHEMA, _TRAFFIC_KEY
    ).read()


def search_followups(
    search_log: DataFrame, requests: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Join each search to the same visitor's page requests in the following ``within_seconds``.

    The join key includes a time bucket (``slot``) of that length. This avoids skew from crawlers, and each request is
    compared only with the searches in its own bucket and the previous one.
    """
    bucket_us = within_seconds * 1_000_000
    valid_searches = search_log.select(
        "search_id", "visitor_id", "searched_at", search_query("term").alias("query")
    )
    searches = (
        deduplicate_stream(valid_searches.dropna(subset=["visitor_id", "query"]))
        .withColumn("slot", expr(f"unix_micros(searched_at) div {bucket_us}"))
        .withColumn("slot", expr("explode(array(slot, slot + 1))"))
    )
    page_requests = links.parse_links(requests).filter(
        "visitor_id IS NOT NULL AND kind != 'home'"
    )
    unique_requests = deduplicate_stream(page_requests.drop("url", "dept", "course"))
    return (
        searches.join(
            unique_requests.withColumn(
                "slot", expr(f"unix_micros(requested_at) div {bucket_us}")
            ),
            ["visitor_id", "slot"],
        )
        .filter(
            f"requested_at >= searched_at AND requested_at <= searched_at + INTERVAL {within_seconds} SECONDS"
        )
        .selectExpr(
            "search_id",
            "request_id",
            "query",
            "kind",
            "link_key",
            "unix_micros(requested_at) - unix_micros(searched_at) AS delay_us",
        )
    )


def start_search_followups(
    search_log: DataFrame,
    requests: DataFrame,
    job_folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that appends each :func:`search_followups` match to the result table exactly once."""
    writer = search_followups(search_log, requests).writeStream.format("parquet")
    return sinks.start(
        writer.option("path", sinks.result_folder(job_folder)),
        job_folder,
        trigger_interval,
    )


def read_search_followups(spark: SparkSession, job_folder: str) -> DataFrame:
    """Read the table written by :func:`start_search_followups`."""
    return spark.read.schema(FOLLOWUPS_SCHEMA).parquet(sinks.result_folder(job_folder))
