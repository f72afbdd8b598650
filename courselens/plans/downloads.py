"""Reconcile a download folder against its ingestion log to find files that are safe to delete.

The library does not own the downloads, so it never deletes them. Instead it writes deletion manifests in a format
suitable for ``xargs`` or object store batch operations.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    split,
    transform,
    when,
)

from courselens.sources import commits, master
from courselens.sources.arrivals import Span
from courselens.sources.listing import list_files
from courselens.sources.scratch import (
    materialize,
    write_with_metrics,
    temporary_scratch,
)
from courselens.streaming import landing

log = logging.getLogger(__name__)

_PARTIAL_SUFFIX = ".crdownload"


def reconcile_downloads(
    spark: SparkSession,
    download_folder: str,
    job_folder: str,
    master_folder: str | None = None,
) -> DataFrame:
    """Return every file in the download folder with its ``state``.

    The state is 'partial' while the browser is writing the file, 'other' if it is not a CSV, and 'waiting' until it
    is ingested. After that it is 'removable' if its rows are in the master table or 'rejected' if they were unusable.

    Args:
        master_folder: the master table to verify against. If omitted, the ingestion log is trusted. If given, each
            file's rows are counted there and the file is 'incomplete' if any are missing, e.g. after a backup restore.
    """
    ingestion_log_df = landing.read_download_account(spark, job_folder).select(
        *landing.DOWNLOAD_KEY, "outcome", "records"
    )
    state = (
        when(col("path").endswith(_PARTIAL_SUFFIX), "partial")
        .when(~col("path").endswith(landing.FINISHED_SUFFIX), "other")
        .when(isnull("outcome"), "waiting")
        .when(col("outcome") == "appended", "removable")
    )
    files_df = landing.label_downloads(list_files(spark, download_folder)).join(
        ingestion_log_df, list(landing.DOWNLOAD_KEY), "left"
    )
    states_df = files_df.withColumn("state", state.otherwise("rejected"))
    return (
        _verify_against_master(states_df, master_folder) if master_folder else states_df
    ).drop("file_id")


def plan_cleanup(
    spark: SparkSession,
    download_folder: str,
    job_folder: str,
    master_folder: str | None = None,
) -> DataFrame:
    """Write the result of :func:`reconcile_downloads` to a new release in the job's ``clearing`` folder and return it.

    Two manifests of NUL-terminated paths, relative to the download folder, are written alongside ``states``: the
    removable ``files``, and the ``folders`` their removal would leave empty, deepest first. Use the manifests
    immediately, since a browser may save a new file under a listed name.
    """
    is_removable = col("state") == "removable"
    with temporary_scratch(spark), commits.commit(
        spark, f"{job_folder}/clearing", replace=True
    ) as release:
        reconciled_df = reconcile_downloads(
            spark, download_folder, job_folder, master_folder
        )
        _, metrics = write_with_metrics(
            reconciled_df,
            lambda df: df.write.parquet(f"{release}/states"),
            removable=count_if(is_removable),
        )
        states_df = spark.read.schema(reconciled_df.schema).parquet(f"{release}/states")
        states_df.filter(is_removable).select("relative_path").write.text(
            f"{release}/files", lineSep="\0"
        )
        path_parts = split("relative_path", "/")
        parent_paths = transform(
            path_parts, lambda _, depth: array_join(F.slice(path_parts, 1, depth), "/")
        )
        folder_states_df = states_df.select(
            explode(parent_paths).alias("parent"), "state"
        ).filter("parent != ''")
        removable_folders_df = (
            folder_states_df.groupBy("parent")
            .agg(bool_and(is_removable).alias("empty"))
            .filter("empty")
        )
        removable_folders_df.orderBy(desc("parent")).select("parent").write.text(
            f"{release}/folders", lineSep="\0"
        )
    log.info(
        "%d of %d files can be removed from %s; see %s",
        metrics["removable"],
        metrics["count"],
        download_folder,
        release,
    )
    return states_df


def summarise_cleanup(states_df: DataFrame) -> DataFrame:
    """Total the ``files`` and ``bytes`` per instructor and state, and flag instructors whose files are all removable."""
    totals_df = states_df.groupBy("instructor", "state").agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )
    all_removable = bool_and(col("state") == "removable").over(
        Window.partitionBy("instructor")
    )
    return totals_df.withColumn("folder_removable", all_removable)


def _verify_against_master(states_df: DataFrame, master_folder: str) -> DataFrame:
    """Mark removable files with missing rows as 'incomplete', reading only master batches in their arrival ranges."""
    materialized_df, ranges = write_with_metrics(
        states_df, materialize, **master.download_range_aggregates()
    )
    spans = [
        Span(feed, *ranges[feed])
        for feed in master.DOWNLOAD_FEEDS
        if None not in ranges[feed]
    ]
    state = expr(
        "if(state = 'removable' AND records_held < records, 'incomplete', state)"
    )
    return master.with_ingested_counts(
        materialized_df, master_folder, spans
    ).withColumn("state", state)
