"""Deduplication of streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream.

    Spark's stateful deduplication has no partial aggregation, so all copies of a row would be shuffled to one task.
    Deduplicating each Arrow batch first limits that skew to one copy per several thousand input rows.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
