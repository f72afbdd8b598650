"""Exact substring deduplication across documents, using a distributed suffix sort.

Suffixes are range-partitioned by their leading bytes, using splitters drawn from a sample. Each bucket is sorted with
multikey quicksort, which makes equal substrings adjacent. Suffixes that share their leading bytes with a splitter may
fall on either side of it, so a second pass compares their windows across buckets. This also handles skew: a passage
that occurs in a third of all documents can spread over as many buckets as it needs. Comparisons use bytes, never
hashes, and the result matches a sort of every suffix; :mod:`courselens.llm.suffixes` explains why a subset is enough.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from courselens.llm.corpus import wrap_rows, id_rank, unwrap_rows, text_or_empty
from courselens.llm.ragged import RaggedArray, bounded_slices
from courselens.llm.suffixes import (
    WindowGeometry,
    SuffixBatch,
    extract_anchored_suffixes,
    find_duplicate_windows,
)
from courselens.operators.joins import lookup_join
from courselens.operators.windows import number_and_count
from courselens.sources import storage
from courselens.sources.scratch import (
    freeing_shuffles,
    new_scratch_path,
    materialize_as_parquet,
)

# A finding is a confirmed duplicate span or, if its window is not null, a candidate to check against other buckets.
_FINDINGS_SCHEMA = "rank long, variant long, start int, end int, window binary"
_SHUFFLE_BLOCK_SCHEMA = "target int, places binary, contexts binary"
_DOCUMENT_KEY_COLUMNS = ["rank", "variant"]
_SAMPLES_PER_BUCKET = 64
_WINDOWS_PER_SNIPPET = 128
# Maximum number of buckets per shuffle. With more, the shuffle blocks would be too small to compress.
_FAN_OUT = 512
# Bounds on the number of ranges used when the buckets exceed the fan-out: enough that shuffling one range adds little
# to total disk usage, and few enough that tasks do not write small files.
_MIN_RANGES, _MAX_RANGES = 16, 64
# Shuffle blocks are already compressed, and so large that Parquet must check its size limits after every row.
_SHUFFLE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_WINDOWS_PER_BATCH = 1 << 17

_SuffixReader = Callable[
    [Iterator[pa.RecordBatch], WindowGeometry], Iterator[SuffixBatch]
]


def find_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 250_000
) -> DataFrame:
    """Add ``spans``: the byte ranges of each text that also occur in a document with a smaller ``doc_id``.

    A byte is in a span if it is covered by a substring of ``min_bytes`` UTF-8 bytes that occurs in such a document.
    Spans are zero-based, half-open ``(start, end)`` ranges, sorted and maximal. Null and empty texts, and those under
    ``min_bytes``, have no spans; long texts are not truncated. Duplicates within a document or between rows with the
    same id are ignored, and all such rows are kept. Null ids sort last. An existing ``spans`` column is replaced.

    Args:
        bucket_suffixes: approximate number of suffixes sorted per task, at about 600 bytes of memory each. Larger
            buckets also compress better in the shuffle, so for a large corpus set it as high as executor memory allows.
    """
    if not 1 <= min_bytes <= 10_000 or bucket_suffixes < 1:
        raise ValueError(
            "min_bytes must be from 1 to 10,000, and bucket_suffixes positive"
        )
    # Shuffling a text hash with every suffix is only worthwhile when there are duplicate ids.
    has_unique_ids = docs.groupBy(id_rank()).count().filter("count > 1").isEmpty()
    keyed_docs = wrap_rows(
        docs,
        rank=id_rank(),
        variant=lit(0).cast("long") if has_unique_ids else xxhash64("text"),
    )
    texts = keyed_docs.select(
        *_DOCUMENT_KEY_COLUMNS, col("row.text").cast("binary").alias("bytes")
    )
    if not has_unique_ids:
        texts = materialize_as_parquet(texts.distinct(), "texts")

    with freeing_shuffles(docs.sparkSession):
        findings = _sort_suffixes(texts, WindowGeometry(min_bytes), bucket_suffixes)
        cross_bucket_spans = materialize_as_parquet(
            _find_cross_bucket_duplicates(findings.filter("window IS NOT NULL")),
            "findings",
        )
    in_bucket_spans = findings.filter("window IS NULL").drop("window")

    with_spans = lookup_join(
        keyed_docs,
        _merge_overlapping_spans(in_bucket_spans.unionByName(cross_bucket_spans)),
        _DOCUMENT_KEY_COLUMNS,
    )
    return unwrap_rows(
        with_spans.withColumn("spans", coalesce("spans", array())), "spans"
    )


def remove_duplicate_spans(
    docs: DataFrame, min_bytes: int = 50, bucket_suffixes: int = 250_000
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans` from each text, preserving the input columns.

    A character is removed if any of its bytes is, so texts stay valid UTF-8. Fully duplicated documents are dropped.
    Documents without spans, including null and empty ones, are unchanged. ``n_chars``, if present, is updated to match.
    """
    with_spans = find_duplicate_spans(
        wrap_rows(docs, doc_id=col("doc_id"), text=col("text")),
        min_bytes,
        bucket_suffixes,
    )
    has_spans = F.size("spans") > 0
    remaining_text = bytes_outside_spans(
        text_or_empty(), col("spans"), whole_characters=True
    ).cast("string")
    # Using a generator (explode) stops the optimiser from recomputing the remaining text for the filter.
    text = explode(array(when(has_spans, remaining_text).otherwise(col("text"))))
    deduplicated = with_spans.select("row", "spans", text.alias("text")).filter(
        ~has_spans | (col("text") != "")
    )
    if "n_chars" not in docs.columns:
        return unwrap_rows(deduplicated, "text")
    n_chars = when(
        has_spans, length("text").cast(docs.schema["n_chars"].dataType)
    ).otherwise(col("row.n_chars"))
    return unwrap_rows(deduplicated.withColumn("n_chars", n_chars), "text", "n_chars")


def bytes_outside_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of a text outside its spans, optionally dropping characters that a span partly covers."""

    def concat_gaps(data: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(length(data)))
        if whole_characters:
            starts = transform(
                starts, lambda start: _snap_to_character_boundary(data, start, 1)
            )
            ends = transform(
                ends, lambda end: _snap_to_character_boundary(data, end, -1)
            )
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(gaps, "").cast("binary")

    # Binding the bytes to a lambda argument casts the text once rather than once per gap.
    return transform(array(text.cast("binary")), concat_gaps)[0]


def _snap_to_character_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Move an offset in ``direction`` to a character boundary, skipping up to three UTF-8 continuation bytes."""

    def skip_continuation_byte(position: Column, _: Column) -> Column:
        return when(
            substring(data, position + 1, 1).between(b"\x80", b"\xbf"),
            position + direction,
        ).otherwise(position)

    return aggregate(sequence(lit(1), lit(3)), offset, skip_continuation_byte)


def _sort_suffixes(
    texts: DataFrame, geometry: WindowGeometry, bucket_suffixes: int
) -> DataFrame:
    """Sort the suffixes by bucket and return the materialized findings. Bucket size is independent of corpus size."""
    splitters, num_splitters = _sample_splitters(texts, geometry, bucket_suffixes)
    scratch_dir = new_scratch_path(texts.sparkSession, "suffixes")
    sorter = _RangePartitionSorter(
        materialize_as_parquet(splitters, "splitters"),
        geometry,
        bucket_suffixes,
        scratch_dir,
    )
    sorter.finish(texts, _extract_suffixes, range(num_splitters + 1))
    return texts.sparkSession.read.schema(_FINDINGS_SCHEMA).parquet(
        f"{scratch_dir}/findings", recursiveFileLookup=True
    )


@dataclass(frozen=True)
class _RangePartitionSorter:
    """Range-partitions suffixes into buckets and writes each bucket's findings under ``folder``.

    Bucket n lies between splitters n and n + 1. If there are too many buckets for one shuffle, the suffixes are first
    written to disk partitioned by bucket range, and each range is then processed recursively. Suffixes are therefore
    extracted only once, and each job handles at most ``_FAN_OUT`` buckets and loads only its own splitters.
    """

    splitters: DataFrame
    geometry: WindowGeometry
    bucket_suffixes: int
    folder: str

    def finish(self, df: DataFrame, read: _SuffixReader, buckets: range) -> None:
        """Sort the suffixes that ``read`` yields from ``df``, all of which must belong to ``buckets``."""
        (self._sort_buckets if len(buckets) <= _FAN_OUT else self._finish_by_ranges)(
            df, read, buckets
        )

    def _sort_buckets(self, df: DataFrame, read: _SuffixReader, buckets: range) -> None:
        geometry, (splitter_ids, keys) = self.geometry, self._splitters_at(
            range(buckets.start, buckets.stop + 1)
        )

        def find_partition_duplicates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket = buckets[TaskContext.get().partitionId()]
            for suffixes in _rebatch_suffixes(
                _deserialize_suffixes(batches, geometry), math.inf
            ):
                yield from _find_bucket_duplicates(
                    suffixes,
                    keys[np.isin(splitter_ids, (bucket, bucket + 1)), : geometry.lead],
                )

        blocks = self._dealt(
            df,
            read,
            keys[(buckets.start < splitter_ids) & (splitter_ids < buckets.stop)],
        )
        findings = blocks.repartitionById(len(buckets), "target").mapInArrow(
            find_partition_duplicates, _FINDINGS_SCHEMA
        )
        findings.write.parquet(
            f"{self.folder}/findings/{buckets.start}", compression="zstd"
        )

    def _finish_by_ranges(
        self, df: DataFrame, read: _SuffixReader, buckets: range
    ) -> None:
        """Process enough bucket ranges concurrently to give every core a bucket, then delete their staged suffixes."""
        spark = df.sparkSession
        range_size = math.ceil(
            len(buckets)
            / min(max(math.ceil(len(buckets) / _FAN_OUT), _MIN_RANGES), _MAX_RANGES)
        )
        blocks = self._dealt(
            df, read, self._splitters_at(buckets[range_size::range_size])[1]
        )
        staging_dir = f"{self.folder}/{buckets.start}..{buckets.stop}"

        @inheritable_thread_target(spark)
        def sort_range(target: int) -> None:
            if storage.exists(spark, path := f"{staging_dir}/parcels/target={target}"):
                staged_blocks = spark.read.schema(blocks.drop("target").schema).parquet(
                    path
                )
                self.finish(
                    staged_blocks,
                    _deserialize_suffixes,
                    buckets[target * range_size : (target + 1) * range_size],
                )

        max_workers = math.ceil(spark.sparkContext.defaultParallelism / range_size)
        with storage.temporary_folder(spark, staging_dir), ThreadPoolExecutor(
            max_workers
        ) as pool:
            blocks.write.options(**_SHUFFLE_WRITE_OPTIONS).partitionBy(
                "target"
            ).parquet(f"{staging_dir}/parcels")
            list(pool.map(sort_range, range(len(buckets[::range_size]))))

    def _splitters_at(self, places: range) -> tuple[np.ndarray, np.ndarray]:
        """Collect the positions and keys of the splitters at ``places``, skipping any that do not exist."""
        in_range = self.splitters.filter(col("place").between(places[0], places[-1]))
        selected = (
            in_range.filter((col("place") - places.start) % places.step == 0)
            .toArrow()
            .sort_by("place")
        )
        keys = RaggedArray.of_bytes(selected["key"].combine_chunks()).values.reshape(
            -1, self.geometry.lead + 4
        )
        return selected["place"].to_numpy(), keys

    def _dealt(self, df: DataFrame, read: _SuffixReader, keys: np.ndarray) -> DataFrame:
        """Partition suffixes into shuffle blocks, where ``target`` is the number of ``keys`` that sort before them."""
        geometry = self.geometry
        batch_size = self.bucket_suffixes
        bounds = _to_fixed_width_strings(keys)

        def partition_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for suffixes in _rebatch_suffixes(read(batches, geometry), batch_size):
                yield _build_shuffle_blocks(
                    suffixes,
                    np.searchsorted(
                        bounds, _to_fixed_width_strings(suffixes.range_keys())
                    ),
                )

        return df.mapInArrow(partition_suffixes, _SHUFFLE_BLOCK_SCHEMA)


def _sample_splitters(
    texts: DataFrame, geometry: WindowGeometry, bucket_suffixes: int
) -> tuple[DataFrame, int]:
    """Return evenly spaced splitters, numbered from 1, and their count, from snippets sampled at a fixed stride."""
    stride = max(
        _WINDOWS_PER_SNIPPET,
        _WINDOWS_PER_SNIPPET * bucket_suffixes // _SAMPLES_PER_BUCKET,
    )
    size = _WINDOWS_PER_SNIPPET + geometry.window - 1
    first_start = (
        pmod(xxhash64(*_DOCUMENT_KEY_COLUMNS), lit(stride)) - _WINDOWS_PER_SNIPPET
    )
    starts = when(
        first_start < length("bytes"),
        sequence(first_start, length("bytes"), lit(stride)),
    )

    def extract_snippet(start: Column) -> Column:
        return substring(
            "bytes", greatest(start, lit(0)) + 1, least(start, lit(0)) + size
        )

    def extract_range_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for suffixes in _extract_suffixes(batches, geometry):
            yield pa.record_batch({"key": _to_binary_array(suffixes.range_keys())})

    snippets = texts.select(
        "rank", posexplode(transform(starts, extract_snippet)).alias("variant", "bytes")
    )
    sample = materialize_as_parquet(
        snippets.mapInArrow(extract_range_keys, "key binary"), "suffix-sample"
    )
    numbered, size = number_and_count(sample, ["key"], "place")
    step = min(_SAMPLES_PER_BUCKET, bucket_suffixes)
    return (
        numbered.filter(f"place % {step} = 0").selectExpr(
            "key", f"place div {step} AS place"
        ),
        size // step,
    )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], geometry: WindowGeometry
) -> Iterator[SuffixBatch]:
    for batch in batches:
        ranks, variants = (batch[name].to_numpy() for name in _DOCUMENT_KEY_COLUMNS)
        yield from extract_anchored_suffixes(
            RaggedArray.of_bytes(batch["bytes"]), ranks, variants, geometry
        )


def _deserialize_suffixes(
    batches: Iterator[pa.RecordBatch], geometry: WindowGeometry
) -> Iterator[SuffixBatch]:
    for batch in batches:
        for locations, contexts in zip(batch["places"], batch["contexts"]):
            yield SuffixBatch.unpacked(geometry, locations.as_py(), contexts.as_py())


def _rebatch_suffixes(
    suffix_batches: Iterator[SuffixBatch], min_size: float
) -> Iterator[SuffixBatch]:
    buffer, size = [], 0
    for batch in chain(suffix_batches, [None]):
        if batch:
            buffer.append(batch)
            size += len(batch)
        if size and (size >= min_size or batch is None):
            combined = SuffixBatch.joined(buffer)
            buffer = []
            size = 0
            yield combined


def _build_shuffle_blocks(suffixes: SuffixBatch, targets: np.ndarray) -> pa.RecordBatch:
    """Build one compressed block for each target partition that receives suffixes."""
    order = np.argsort(targets, kind="stable")
    unique_targets, starts = np.unique(targets[order], return_index=True)
    compressor = zstandard.ZstdCompressor(level=2)
    blocks = [
        suffixes.take(indices).packed(compressor)
        for indices in np.split(order, starts)[1:]
    ]
    locations, contexts = (
        pa.array([block[field] for block in blocks], pa.binary()) for field in range(2)
    )
    return pa.record_batch(
        {
            "target": unique_targets.astype(np.int32),
            "places": locations,
            "contexts": contexts,
        }
    )


def _find_bucket_duplicates(
    suffixes: SuffixBatch, boundary_leads: np.ndarray
) -> Iterator[pa.RecordBatch]:
    geometry = suffixes.geometry
    is_duplicate = find_duplicate_windows(suffixes)

    def build_findings(
        rows: np.ndarray,
        max_offsets: np.ndarray,
        min_offsets: np.ndarray,
        windows: pa.Array,
    ) -> pa.RecordBatch:
        ranks, variants, anchors = (
            suffixes.places[name][rows] for name in (*_DOCUMENT_KEY_COLUMNS, "anchor")
        )
        starts, ends = np.array(
            [anchors - max_offsets, anchors - min_offsets + geometry.window], np.int32
        )
        return pa.record_batch(
            {
                "rank": ranks,
                "variant": variants,
                "start": starts,
                "end": ends,
                "window": windows,
            }
        )

    # All windows of a suffix overlap at its lead, so its duplicate windows form a single span.
    duplicate_rows = np.flatnonzero(is_duplicate.any(axis=1))
    max_offsets = geometry.reach - is_duplicate[duplicate_rows, ::-1].argmax(axis=1)
    min_offsets = is_duplicate[duplicate_rows].argmax(axis=1)
    yield build_findings(
        duplicate_rows,
        max_offsets,
        min_offsets,
        pa.nulls(len(duplicate_rows), pa.binary()),
    )

    boundary_rows = np.flatnonzero(
        np.isin(
            _to_fixed_width_strings(suffixes.leads()),
            _to_fixed_width_strings(boundary_leads),
        )
    )
    is_candidate = (
        suffixes.take(boundary_rows).has_window() & ~is_duplicate[boundary_rows]
    )
    for row_slice in bounded_slices(is_candidate.sum(axis=1), _WINDOWS_PER_BATCH):
        rows, offsets = np.nonzero(is_candidate[row_slice])
        rows = boundary_rows[row_slice][rows]
        yield build_findings(
            rows, offsets, offsets, _to_binary_array(suffixes.windows(rows, offsets))
        )


def _find_cross_bucket_duplicates(windows: DataFrame) -> DataFrame:
    """Given each bucket's earliest document per window, return the spans of all but the globally earliest."""
    rank_bounds = windows.groupBy("window").agg(
        F.min("rank").alias("earliest"), F.max("rank").alias("latest")
    )
    shared_windows = lookup_join(
        windows, rank_bounds.filter("earliest < latest"), ["window"], "inner"
    )
    return shared_windows.filter("rank > earliest").select(
        *_DOCUMENT_KEY_COLUMNS, "start", "end"
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's spans: sort starts and ends separately, and split where a start exceeds the prior end."""
    endpoints = (
        spans.repartition(*_DOCUMENT_KEY_COLUMNS)
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            sort_array(collect_list("start")).alias("starts"),
            sort_array(collect_list("end")).alias("ends"),
        )
    )
    starts = expr("filter(starts, (start, i) -> i = 0 OR start > get(ends, i - 1))")
    ends = expr(
        "filter(ends, (end, i) -> i = size(ends) - 1 OR end < get(starts, i + 1))"
    )
    merged_spans = zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )
    return endpoints.select(*_DOCUMENT_KEY_COLUMNS, merged_spans.alias("spans"))


def _to_fixed_width_strings(rows: np.ndarray) -> np.ndarray:
    return np.frombuffer(rows.tobytes(), f"S{rows.shape[1]}")


def _to_binary_array(rows: np.ndarray) -> pa.Array:
    return (
        RaggedArray(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
        .to_binary()
        .cast(pa.binary())
    )
