"""Schemas and readers for the input tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from courselens.settings import MAX_BATCH_BYTES
from courselens.sources import storage

SCHEMAS = {
    "grade_rows": (
        "src_seq bigint, academic_year string, course string, measure_name string, measure_value string, "
        "instructor string"
    ),
    "survey_rows": (
        "src_seq bigint, course string, course_name string, instructor_raw string, "
        "excellent string, very_good string, good string, fair string, poor string"
    ),
    "export_files": "file_id bigint, dataset string, file_name string, payload binary",
    "filter_pages": "page_id bigint, html string",
    "dashboard_pages": "page_id bigint, html string",
    "roster_lines": "line_no bigint, line_text string",
    "fetch_responses": (
        "response_id bigint, run_id bigint, item_no bigint, instructor string, fetched_at timestamp, "
        "status int, body string"
    ),
    "landing_files": "file_id bigint, instructor string, file_name string, modified_at timestamp, payload binary",
    "search_log": "search_id bigint, visitor_id bigint, searched_at timestamp, term string",
    "link_requests": "request_id bigint, visitor_id bigint, requested_at timestamp, url string",
}

_TABLE_SUFFIX = ".parquet"
_PARQUET_MAGIC = b"PAR1"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data folder, which is either one Parquet file or a folder of them."""
    return f"{data_dir}/{name}{_TABLE_SUFFIX}"


def is_parquet_table(spark: SparkSession, path: str) -> bool:
    """Return whether a path holds a Parquet table rather than raw files, based on its suffix or magic bytes."""
    return (
        path.rstrip("/").endswith(_TABLE_SUFFIX)
        or storage.read_first_bytes(spark, path, 4) == _PARQUET_MAGIC
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from the data folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that limits micro-batches to ``files_per_batch`` if set, else to ``MAX_BATCH_BYTES``."""
    # By default Spark ignores files a week older than the newest; raise the limit so that late files are processed.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES.of(spark))


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    reader = create_stream_reader(spark, SCHEMAS[name], files_per_batch)
    # The streaming file source rejects a single-file path but accepts a glob that matches one.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimiser prune everything computed from it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in fields])
        .limit(0)
    )
