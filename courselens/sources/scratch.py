"""Scratch storage for intermediate results, in the shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, TypeVar
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from courselens.sources import storage

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_Written = TypeVar("_Written")
_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage. Use for results that are read several times."""
    if _temporary_folder.get():
        return materialize_as_parquet(rows, "rows")
    _get_app_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def write_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], _Written], **aggregates: Column
) -> tuple[_Written, dict[str, Any]]:
    """Write the rows and return the result of ``write_fn`` with the observed ``count`` and any extra aggregates.

    The write must not shuffle the rows, because Spark counts a retried task only once in a job's final stage alone.
    """
    observation = Observation()
    metrics = [
        agg.alias(name) for name, agg in {"count": count("*"), **aggregates}.items()
    ]
    return write_fn(rows.observe(observation, *metrics)), observation.get


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this thread's scratch data to a new temporary folder that is deleted on exit.

    DataFrames materialized inside the context cannot be read after it exits.
    """
    with storage.temporary_folder(
        spark, new_scratch_path(spark, "temporary")
    ) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path that is accessible to all executors. The folder is not created."""
    return f"{_temporary_folder.get() or _get_app_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize_as_parquet(
    rows: DataFrame, prefix: str, compression: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that Spark has accurate size statistics for join planning.

    Use this in loops: a checkpoint inherits its plan's size estimate, which every join multiplies.
    """
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the context, delete each query's shuffle files when it finishes, not at a later garbage collection.

    Intended for steps that persist their results. A DataFrame that is evaluated again has to repeat its shuffles.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _get_app_scratch_root(spark: SparkSession) -> str:
    """Return this application's checkpoint subfolder, setting it if needed. Only local mode may use a temp folder."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    current_dir = context.getCheckpointDir() or ""
    if (
        configured_dir
        and f"{urlsplit(configured_dir).path.rstrip('/')}/" not in current_dir
    ):
        context.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="courselens-"))
    return context.getCheckpointDir()
