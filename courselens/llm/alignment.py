"""Token alignment between two tokenizers, for cross-tokenizer distillation or label transfer.

Tokenizer A is byte-level and B is SentencePiece; both receive the text with a leading space. An A token and a B token
that end at the same byte offset form a *link*, and links split both sequences into *groups* covering the same bytes.

Tokens never cross a word boundary, so each task aligns every distinct word once and assembles documents from the
cached results. Very long words, such as minified code or text in a script without spaces, are processed in segments.
In any link, one token is a suffix of the other, so the number of distinct links is bounded by the vocabularies
regardless of corpus size. Counting and scoring links therefore never shuffles documents.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat, lit, try_validate_utf8, when

from courselens.llm.corpus import wrap_rows, default_tokenizer_path, unwrap_rows
from courselens.llm.ragged import RaggedArray, bounded_slices
from courselens.llm.token_spans import (
    ByteLevelTokenizer,
    SentencePieceTokenizer,
    byte_spans,
    windowed_spans,
)

OUTPUTS = {
    "n_a": "bigint",
    "n_b": "bigint",
    "n_groups": "bigint",
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "a_sizes": "array<int>",
    "b_sizes": "array<int>",
    "byte_sizes": "array<int>",
    "groups": "string",
    "links": "binary",
}

_DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"
_LINK_TYPE = np.dtype("<u4")
# Size limits for an alignment chunk, a single tokenizer input, and the per-task word cache.
_CHUNK_BYTES = 1 << 20
_PASSAGE_BYTES = 2 << 10
_MEMORY_BYTES = 32 << 20
# Batch size for aligning uncached words. Longer words are split into segments of about this size.
_SEGMENT_BYTES = 128 << 10


@dataclass(frozen=True)
class TokenizerPair:
    """Two tokenizers and a sorted array of all linkable token id pairs, each packed into one integer."""

    a: ByteLevelTokenizer
    b: SentencePieceTokenizer
    linkable: np.ndarray

    @classmethod
    def load(
        cls, a_path: str | None = None, b_path: str | None = None
    ) -> TokenizerPair:
        """Load both tokenizers, by default from ``TOKENIZER_DIR``. Executors do not need access to the files."""
        a = ByteLevelTokenizer(a_path or default_tokenizer_path())
        b = SentencePieceTokenizer(
            b_path
            or os.path.join(
                os.path.dirname(default_tokenizer_path()), _DEFAULT_PIECE_MODEL
            )
        )
        pairs = [
            *_find_suffix_pairs(a.decoded, b.decoded),
            *(pair[::-1] for pair in _find_suffix_pairs(b.decoded, a.decoded)),
        ]
        return cls(a, b, np.unique(_pack_id_pairs(*np.array(pairs).T)))


def align_tokens(
    docs: DataFrame, tokenizers: TokenizerPair, outputs: Sequence[str] = tuple(OUTPUTS)
) -> DataFrame:
    """Add the selected ``OUTPUTS`` columns to every row, replacing existing columns with the same names.

    ``n_a``, ``n_b`` and ``n_groups`` are the token and group counts, and ``a_ids`` and ``b_ids`` are the token ids.
    ``a_sizes``, ``b_sizes`` and ``byte_sizes`` give the number of A tokens, B tokens and bytes in each group.
    ``groups`` is the groups formatted as a string, e.g. ``5,6|7;8|9,10``. ``links`` stores the link that ends each
    group as a four-byte index into the linkable pairs, for use by :func:`count_links` and :func:`score_links`.

    Rows are aligned independently and without truncation, including duplicates and rows with null ids. A text gets
    zero counts and empty outputs if it is null, empty or invalid UTF-8, or fails to round-trip through either tokenizer.
    """

    @arrow_udf(", ".join(f"{name} {OUTPUTS[name]}" for name in outputs))
    def align_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner = _Aligner(tokenizers, outputs)
        for texts in batches:
            for row_slice in bounded_slices(
                pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES
            ):
                yield aligner.align(texts[row_slice])

    text = try_validate_utf8("text")
    wrapped_df = wrap_rows(
        docs, alignment=align_udf(when(text != "", concat(lit(" "), text)))
    )
    return unwrap_rows(wrapped_df.select("row", "alignment.*"), *outputs)


def count_links(aligned_df: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the ``links`` per ``(a_id, b_id)`` and flag the most frequent A id for each B id, including ties.

    Rows with ``is_best`` form a mapping between the vocabularies. Each task pre-aggregates to one count per id pair.
    """
    linkable = tokenizers.linkable

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(linkable), np.int64)
        for batch in batches:
            for links in _iter_link_indices(batch["links"]):
                counts += np.bincount(links.values, minlength=len(linkable))
        seen_pairs = linkable[counts > 0]
        yield pa.record_batch(
            {
                "a_id": seen_pairs >> 32,
                "b_id": seen_pairs & (2**32 - 1),
                "links": counts[counts > 0],
            }
        )

    partial_df = aligned_df.select("links").mapInArrow(
        count_partition, "a_id long, b_id long, links long"
    )
    totals_df = partial_df.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))
    return totals_df.withColumn(
        "is_best", col("links") == F.max("links").over(Window.partitionBy("b_id"))
    )


def score_links(
    aligned_df: DataFrame, counts_df: DataFrame, tokenizers: TokenizerPair
) -> DataFrame:
    """Score how typical each document's alignment is, using :func:`count_links` output from this or another corpus.

    Adds or replaces ``n_links``, ``n_best`` (links that are the most frequent for their B id, including ties) and
    ``count_sum`` (the sum of the links' counts). Links missing from the counts contribute 0. The counts have at most
    one row per linkable pair, and are collected to the driver and sent to every task. Raises ``ValueError`` if they
    contain id pairs that these tokenizers cannot link.
    """
    counts = counts_df.toArrow()
    pairs = _pack_id_pairs(counts["a_id"].to_numpy(), counts["b_id"].to_numpy())
    if not np.isin(pairs, tokenizers.linkable).all():
        raise ValueError(
            "the counts hold pairs of ids that these tokenizers cannot link"
        )
    indices = np.searchsorted(tokenizers.linkable, pairs)
    is_best = np.zeros(len(tokenizers.linkable), bool)
    frequency = np.zeros(len(tokenizers.linkable), np.int64)
    is_best[indices], frequency[indices] = (
        counts["is_best"].to_numpy(),
        counts["links"].to_numpy(),
    )
    score_columns = ("n_links", "n_best", "count_sum")

    @arrow_udf(", ".join(f"{name} long" for name in score_columns))
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for links in _iter_link_indices(batch):
                sums = [
                    RaggedArray(per_link[links.values], links.offsets).sums()
                    for per_link in (is_best, frequency)
                ]
                yield pa.StructArray.from_arrays([links.sizes, *sums], score_columns)

    return unwrap_rows(
        wrap_rows(aligned_df, scores=score_udf("links")).select("row", "scores.*"),
        *score_columns,
    )


class _Aligner:
    """Aligns texts word by word, with a size-bounded cache of word alignments."""

    def __init__(self, tokenizers: TokenizerPair, outputs: Sequence[str]) -> None:
        self._tokenizers = tokenizers
        self._outputs = list(outputs)
        self._known = self._align_words(pa.array([b" a"], pa.large_binary()))

    def align(self, texts: pa.Array) -> pa.Array:
        """Return the outputs as a struct array. Each text must be null or start with a space."""
        text_bytes = RaggedArray.of_bytes(texts)
        can_split = (
            self._tokenizers.a.splits_at_spaces and self._tokenizers.b.splits_at_spaces
        )
        words = RaggedArray(
            text_bytes.values,
            (
                _find_word_starts(text_bytes)
                if can_split
                else np.unique(text_bytes.offsets)
            ),
        )
        indices = RaggedArray(
            self._look_up(words.to_binary()),
            np.searchsorted(words.offsets, text_bytes.offsets),
        )
        is_lossy = self._known["is_lossy"].to_numpy(zero_copy_only=False)
        is_lossless = RaggedArray(is_lossy[indices.values], indices.offsets).sums() == 0
        valid = RaggedArray.of_sizes(
            indices.values[np.repeat(is_lossless, indices.sizes)],
            indices.sizes * is_lossless,
        )
        merged = {
            name: _merge_part_outputs(
                self._known[name].take(valid.values), valid.offsets
            )
            for name in self._outputs
        }
        return pa.StructArray.from_arrays(
            [_cast_output(merged[name], OUTPUTS[name]) for name in merged],
            self._outputs,
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, aligning and caching any misses. Eviction keeps the oldest entries."""
        if self._known.nbytes > _MEMORY_BYTES:
            self._known = self._known[: len(self._known) // 2]
        encoded = pa.concat_arrays([self._known["word"], words]).dictionary_encode()
        indices = encoded.indices.to_numpy()[len(self._known) :]
        new_words = encoded.dictionary[len(self._known) :]
        slices = bounded_slices(pc.binary_length(new_words).to_numpy(), _SEGMENT_BYTES)
        self._known = pa.concat_batches(
            [
                self._known,
                *(self._align_words(new_words[row_slice]) for row_slice in slices),
            ]
        )
        return indices

    def _align_words(self, words: pa.Array) -> pa.RecordBatch:
        text = RaggedArray.of_bytes(words)
        tokenizers = (self._tokenizers.a, self._tokenizers.b)
        if len(text.values) > _SEGMENT_BYTES:
            return self._align_long_word(words)
        passages = (
            _join_word_runs(text)
            if all(tokenizer.splits_at_spaces for tokenizer in tokenizers)
            else words.to_pylist()
        )
        encoded, is_lossy = [], np.zeros(len(text), bool)
        for tokenizer in tokenizers:
            ids, starts, ends = byte_spans(tokenizer, passages)
            decoded = tokenizer.decoded.take(ids)
            token_offsets = np.searchsorted(starts, text.offsets)
            decoded_words = RaggedArray(
                decoded.values, decoded.offsets[token_offsets]
            ).to_binary()
            is_lossy |= pc.not_equal(decoded_words, words).to_numpy(
                zero_copy_only=False
            )
            encoded.append((RaggedArray(ids, token_offsets), ends))
        columns = self._grouped(
            text.offsets,
            [_drop_sequences(tokens, ends, is_lossy) for tokens, ends in encoded],
        )
        return pa.record_batch({"word": words, "is_lossy": is_lossy, **columns})

    def _align_long_word(self, word: pa.Array) -> pa.RecordBatch:
        """Split a long word at token boundaries shared by both tokenizers and align each segment separately."""
        text = word[0].as_py()
        tokenizers = (self._tokenizers.a, self._tokenizers.b)
        encoded = [windowed_spans(tokenizer, text) for tokenizer in tokenizers]
        is_lossy = any(
            _decode_ids(tokenizer.decoded, ids) != text
            for tokenizer, (ids, _) in zip(tokenizers, encoded)
        )
        bounds = (
            [0, 0] if is_lossy else _find_segment_bounds(*(ends for _, ends in encoded))
        )
        segments = [
            pa.record_batch(
                self._grouped(
                    np.array(segment),
                    [_slice_segment(*tokens, segment) for tokens in encoded],
                )
            )
            for segment in pairwise(bounds)
        ]
        segments, part_offsets = pa.concat_batches(segments), np.array(
            [0, len(segments)]
        )
        columns = {
            name: _merge_part_outputs(segments[name], part_offsets)
            for name in self._outputs
        }
        return pa.record_batch({"word": word, "is_lossy": [is_lossy], **columns})

    def _grouped(
        self, offsets: np.ndarray, encoded: Sequence[tuple[RaggedArray, np.ndarray]]
    ) -> dict:
        """Compute the outputs for the words delimited by ``offsets``, given their A and B token ids and end offsets."""
        (a, a_ends), (b, b_ends) = encoded
        group_ends, a_last, b_last = np.intersect1d(
            a_ends, b_ends, assume_unique=True, return_indices=True
        )
        group_offsets = np.searchsorted(group_ends, offsets, "right")
        word_starts = np.repeat(offsets[:-1], np.diff(group_offsets))
        links = np.searchsorted(
            self._tokenizers.linkable,
            _pack_id_pairs(a.values[a_last], b.values[b_last]),
        )
        columns = {
            "n_a": a.sizes,
            "n_b": b.sizes,
            "n_groups": np.diff(group_offsets),
            "a_ids": _to_list_array(a.values, a.offsets),
            "b_ids": _to_list_array(b.values, b.offsets),
            "a_sizes": _to_list_array(np.diff(a_last, prepend=-1), group_offsets),
            "b_sizes": _to_list_array(np.diff(b_last, prepend=-1), group_offsets),
            "byte_sizes": _to_list_array(
                np.minimum(np.diff(group_ends, prepend=0), group_ends - word_starts),
                group_offsets,
            ),
            "groups": _format_groups(a, a_last, b, b_last),
            "links": RaggedArray(links.astype(_LINK_TYPE), group_offsets).to_binary(),
        }
        return {name: columns[name] for name in self._outputs}


def _find_word_starts(texts: RaggedArray) -> np.ndarray:
    """Return the text offsets, plus the offset of every space that follows non-whitespace and does not end its text."""
    spaces = np.flatnonzero(texts.values == ord(" "))
    is_start = np.zeros(len(texts.values) + 1, bool)
    is_start[spaces[_follows_non_whitespace(texts.values, spaces)]] = True
    is_start[texts.offsets[texts.offsets > 0] - 1] = False
    is_start[texts.offsets] = True
    return np.flatnonzero(is_start)


def _follows_non_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position is guaranteed not to be whitespace.

    In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of five values.
    """
    last_byte, second_last_byte = (
        data.take(positions - lag, mode="clip") for lag in (1, 2)
    )
    return (last_byte > ord(" ")) & (
        (last_byte < 0x80)
        | ~np.isin(second_last_byte, (0x80, 0x81, 0x9A, 0xA0, 0xC2), kind="table")
    )


def _join_word_runs(words: RaggedArray) -> list[bytes]:
    """Concatenate words into runs to encode together. Trailing whitespace ends a run, as it would merge with the next space."""
    inner_offsets = words.offsets[1:-1]
    is_split = ~_follows_non_whitespace(words.values, inner_offsets) | (
        np.diff(words.offsets[:-1] // _PASSAGE_BYTES) > 0
    )
    return [
        words.values[start:end].tobytes()
        for start, end in pairwise([0, *inner_offsets[is_split], len(words.values)])
    ]


def _drop_sequences(
    tokens: RaggedArray, ends: np.ndarray, is_dropped: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    keep_mask = np.repeat(~is_dropped, tokens.sizes)
    return (
        RaggedArray.of_sizes(tokens.values[keep_mask], tokens.sizes * ~is_dropped),
        ends[keep_mask],
    )


def _decode_ids(vocabulary: RaggedArray, ids: np.ndarray) -> bytes:
    starts = range(0, len(ids), _SEGMENT_BYTES)
    return b"".join(
        vocabulary.take(ids[start : start + _SEGMENT_BYTES]).values.tobytes()
        for start in starts
    )


def _find_segment_bounds(a_ends: np.ndarray, b_ends: np.ndarray) -> list[int]:
    """Return shared token boundaries about ``_SEGMENT_BYTES`` apart, from offset 0 to the end of the last token."""
    is_a_end, is_link = np.zeros((2, a_ends[-1] + 1), bool)
    is_a_end[a_ends] = True
    is_link[b_ends] = is_a_end[b_ends]
    bounds = [0]
    while bounds[-1] < a_ends[-1]:
        min_end = min(bounds[-1] + _SEGMENT_BYTES, int(a_ends[-1]))
        bounds.append(min_end + int(is_link[min_end:].argmax()))
    return bounds


def _slice_segment(
    ids: np.ndarray, ends: np.ndarray, segment: tuple[int, int]
) -> tuple[RaggedArray, np.ndarray]:
    start, stop = np.searchsorted(ends, np.array(segment, ends.dtype), "right")
    return (
        RaggedArray.of_sizes(ids[start:stop], np.array([stop - start])),
        ends[start:stop],
    )


def _format_groups(
    a: RaggedArray, a_last: np.ndarray, b: RaggedArray, b_last: np.ndarray
) -> pa.Array:
    """Format each word's groups as text, terminating every group with a semicolon."""
    b_starts = np.append(0, b_last + 1)[:-1]
    a_positions = np.arange(len(a.values)) + np.repeat(
        b_starts, np.diff(a_last, prepend=-1)
    )
    b_positions = np.arange(len(b.values)) + np.repeat(
        a_last + 1, np.diff(b_last, prepend=-1)
    )
    ids, delimiter_codes = np.zeros((2, len(a_positions) + len(b_positions)), np.int32)
    ids[a_positions], ids[b_positions] = a.values, b.values
    delimiter_codes[a_positions[a_last]], delimiter_codes[b_positions[b_last]] = 1, 2
    formatted = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()),
        pa.array([",", "|", ";"]).take(delimiter_codes),
        "",
    )
    tokens = RaggedArray.of_bytes(formatted)
    return RaggedArray(tokens.values, tokens.offsets[a.offsets + b.offsets]).to_binary()


def _merge_part_outputs(parts: pa.Array, part_offsets: np.ndarray) -> pa.Array:
    """Merge per-part values into one value per text by summing counts and concatenating lists and bytes."""
    if pa.types.is_integer(parts.type):
        return pa.array(RaggedArray(parts.to_numpy(), part_offsets).sums())
    if pa.types.is_list(parts.type):
        lists = RaggedArray.of_lists(parts)
        return _to_list_array(lists.values, lists.offsets[part_offsets])
    data = RaggedArray.of_bytes(parts)
    return RaggedArray(data.values, data.offsets[part_offsets]).to_binary()


def _cast_output(output: pa.Array, spark_type: str) -> pa.Array:
    """Cast an output to the type Spark expects, stripping the trailing semicolon from ``groups``."""
    if spark_type == "string":
        return pc.ascii_rtrim(output.cast(pa.binary()).view(pa.string()), ";")
    return output.cast(pa.binary()) if spark_type == "binary" else output


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(values, pa.int32())
    )


def _iter_link_indices(links: pa.Array) -> Iterator[RaggedArray]:
    for chunk in RaggedArray.of_bytes(links).chunks(_CHUNK_BYTES * _LINK_TYPE.itemsize):
        yield RaggedArray(
            chunk.values.view(_LINK_TYPE), chunk.offsets // _LINK_TYPE.itemsize
        )


def _find_suffix_pairs(
    vocab: RaggedArray, suffix_vocab: RaggedArray
) -> Iterator[tuple[int, int]]:
    """Yield the id pairs in which the second token is a byte suffix of the first."""
    ids_by_token = defaultdict(list)
    for token_id, token in enumerate(suffix_vocab.to_binary().to_pylist()):
        ids_by_token[token].append(token_id)
    for token_id, token in enumerate(vocab.to_binary().to_pylist()):
        for start in range(len(token)):
            for suffix_id in ids_by_token.get(token[start:], ()):
                yield token_id, suffix_id


def _pack_id_pairs(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids
