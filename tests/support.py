"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from courselens.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, schema.split(","))
        ]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the given tables to a data directory and return its path; all other tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(data_dir, name)
        )
    return str(data_dir)


def append_table_file(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = Path(table_path(data_dir, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(SCHEMAS[name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def create_files(base_dir: Path, files: dict[str, bytes]) -> None:
    for name, payload in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(payload)


def list_scratch_entries(spark: SparkSession) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/*"))


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, name)).to_pylist()
    ]


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def run_sql(data_dir: str, sql: str, **overrides: Iterable[tuple]) -> list[tuple]:
    """Run a DuckDB query against a data directory, optionally overriding the rows of some tables."""
    connection = duckdb.connect()
    for name, schema in SCHEMAS.items():
        table = (
            arrow_table(schema, overrides[name])
            if name in overrides
            else pq.read_table(table_path(data_dir, name))
        )
        connection.register(f"arrow_{name}", table)
        connection.sql(f"CREATE TABLE {name} AS FROM arrow_{name}")
    return connection.sql(sql).fetchall()


def assert_same_rows(
    result: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order; floating-point values may differ by the relative tolerance."""
    actual_rows = sorted(
        collect_rows(result) if isinstance(result, DataFrame) else result, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(*values, tolerance)
            for values in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return physical_plan(df)


def count_scanned_rows(filtered_df: DataFrame) -> int:
    """Execute a filtered scan and return the number of rows read after Parquet row group pruning."""
    fresh_df = filtered_df.select("*")
    fresh_df.collect()
    return (
        fresh_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@contextmanager
def counting_rows(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the number of rows the block's jobs ``shuffled`` and ``read``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    totals = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    for stage_id in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        stage = (
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            if tracker.getStageInfo(stage_id)
            else None
        )
        if stage:
            totals.update(
                shuffled=stage.shuffleWriteRecords(), read=stage.inputRecords()
            )


def physical_plan(df: DataFrame) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if isinstance(value, (str, int))]) + str(row)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected
