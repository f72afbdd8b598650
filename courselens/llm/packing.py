"""Sequence packing that places similar documents in the same training sequence.

Each document's bag of tokens is projected to a few dimensions, normalized and mapped to a Hilbert curve key.
Documents are range-sorted by that key, concatenated and split at every multiple of the sequence length. Texts are
tokenized once, and the sort shuffles only keys and lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from courselens.llm.bpe import EncodedBatch, Encoder, Vocabulary
from courselens.llm.corpus import default_tokenizer_path
from courselens.llm.hilbert import hilbert_keys
from courselens.llm.ragged import (
    RaggedArray,
    bounded_slices,
    concat_ranges,
    sizes_to_offsets,
)
from courselens.operators.windows import (
    with_window_aggregates,
    running_count,
    with_exclusive_prefix_sum,
)
from courselens.sources.scratch import materialize_as_parquet

_PIECE_SCHEMA = "doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"
_KEY_BITS = 60
_BATCH_TOKENS = 1 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
    eos_id: int = 0,
    dimensions: int = 4,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each and split them into pieces that fill fixed-length sequences.

    Only the last sequence can be short. A null or empty text yields just the EOS token, and a long text can span
    multiple sequences. Documents with the same curve key are ordered by id, nulls first. Duplicate rows are all
    packed, with each copy in a separate pass over the curve so that copies of an upsampled document are not
    adjacent. Columns other than ``doc_id`` and ``text`` are ignored; empty input gives empty output.

    Returns:
        One row per piece: ``doc_id``; ``copy``, the zero-based duplicate index; ``start``, the token offset in the
        document; ``length``; ``doc_tokens``; ``sequence_id``; ``offset`` in that sequence; and ``ids``.
    """
    if sequence_length < 1 or not 2 <= dimensions <= _KEY_BITS:
        raise ValueError(
            f"sequence_length must be positive, and dimensions from 2 to {_KEY_BITS}"
        )
    vocabulary = Vocabulary.load(tokenizer_path or default_tokenizer_path())
    id_dtype = np.min_scalar_type(max(vocabulary.size - 1, eos_id))
    tokenized_df = _tokenize(docs, vocabulary, eos_id, id_dtype, dimensions)
    identity_cols = {
        "content": xxhash64("ids"),
        "row_id": monotonically_increasing_id(),
    }
    tokens_df = materialize_as_parquet(
        tokenized_df.withColumns(identity_cols), "tokens", "zstd"
    )

    key_cols = ["curve_key", "doc_id", "content"]
    numbered_df = with_window_aggregates(
        tokens_df.drop("ids"), key_cols, walk=running_count("row_id")
    )
    layout_df = with_exclusive_prefix_sum(
        numbered_df, ["walk", *key_cols], "doc_tokens", "position"
    )
    positioned_df = tokens_df.select("row_id", "ids").join(layout_df, "row_id")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in bounded_slices(batch["doc_tokens"].to_numpy(), _BATCH_TOKENS):
                yield _split_into_pieces(batch[rows], id_dtype, sequence_length)

    return positioned_df.select(
        "doc_id", "walk", "doc_tokens", "position", "ids"
    ).mapInArrow(split_batches, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``input_ids`` and piece ``offsets``.

    A short sequence is padded to ``sequence_length`` unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(sequence_length - col("n_tokens"))
        .cast("int")
    )
    input_ids = concat(flatten("pieces.ids"), array_repeat(lit(pad_id), pad_length))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        input_ids.alias("input_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _tokenize(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    id_dtype: np.dtype,
    dimensions: int,
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        projection = _hashed_projection(dimensions, vocabulary.size)
        for batch in batches:
            row_offset = 0
            for chunk in encoder.encode(batch["text"]):
                ids = chunk.ids()
                ids_with_eos = RaggedArray.of_sizes(
                    np.insert(ids.values.astype(id_dtype), ids.offsets[1:], eos_id),
                    ids.sizes + 1,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].slice(row_offset, len(ids)),
                        "curve_key": _compute_hilbert_keys(chunk, projection),
                        "doc_tokens": ids_with_eos.sizes,
                        "ids": ids_with_eos.to_binary().cast(pa.binary()),
                    }
                )
                row_offset += len(ids)

    texts_df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        make_valid_utf8("text").alias("text"),
    )
    return texts_df.mapInArrow(
        encode_batches, "doc_id long, curve_key long, doc_tokens long, ids binary"
    )


def _hashed_projection(dimensions: int, vocab_size: int) -> np.ndarray:
    """Return a signed 16-bit hash per dimension and token. Integer sums do not depend on order or batching."""
    hashes = np.arange(1, dimensions * vocab_size + 1, dtype=np.uint64)
    # Multipliers from the SplitMix64 generator.
    for multiplier in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        hashes = (hashes ^ (hashes >> 30)) * multiplier
    return (hashes.view(np.int64) >> 48).reshape(dimensions, vocab_size)


def _compute_hilbert_keys(chunk: EncodedBatch, projection: np.ndarray) -> np.ndarray:
    ids = chunk.pretokens.values
    offsets = chunk.pretokens.offsets
    points = np.column_stack(
        [
            chunk.totals(RaggedArray(axis.take(ids), offsets).sums())
            for axis in projection
        ]
    )
    directions = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
    bits_per_dim = _KEY_BITS // len(projection)
    return hilbert_keys(
        np.rint((directions + 1) / 2 * (2**bits_per_dim - 1)), bits_per_dim
    )


def _split_into_pieces(
    batch: pa.RecordBatch, id_dtype: np.dtype, sequence_length: int
) -> pa.RecordBatch:
    positions = batch["position"].to_numpy()
    doc_tokens = batch["doc_tokens"].to_numpy()
    first_sequence_ids = positions // sequence_length
    piece_counts = (
        (positions + doc_tokens - 1) // sequence_length - first_sequence_ids + 1
    )
    doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
    sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
    piece_starts = np.maximum(positions[doc_indices], sequence_ids * sequence_length)
    lengths = (
        np.minimum(
            (positions + doc_tokens)[doc_indices], (sequence_ids + 1) * sequence_length
        )
        - piece_starts
    )
    ids = RaggedArray.of_bytes(batch["ids"]).values.view(id_dtype).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "copy": batch["walk"].to_numpy()[doc_indices] - 1,
            "start": piece_starts - positions[doc_indices],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_length,
            "ids": pa.ListArray.from_arrays(
                sizes_to_offsets(lengths).astype(np.int32), ids
            ),
        }
    )
