"""Conversion of texts to sets of hashed terms: their case-folded words and the prefixes of those words.

Prefixes let inflected forms of a word share features, whatever the stem length. The second and third occurrences of a
term count as separate terms, so a set also captures capped term frequency. Each term is a substring of the text, so
its polynomial hash is the difference of two prefix sums, and no Python object is allocated per word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courselens.llm.ragged import RaggedArray, bounded_slices, sizes_to_offsets

_STEM_LENGTHS = range(3, 8)
_MAX_OCCURRENCES = 3
# The low bits of a term hold its occurrence index, and the remaining bits hold its hash.
_TERM_BITS, _OCCURRENCE_BITS = 40, 2
# The 64-bit golden ratio constant. It is odd, and therefore invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_PASSAGE_SIZE = 1 << 16
_PASSAGE = re.compile(rf".{{1,{_PASSAGE_SIZE}}}\w*", re.DOTALL)
_REST_OF_WORD = re.compile(r"[^\W_]*")


def overlapping_passages(text: str, size: int) -> Iterator[str]:
    """Split a text at word boundaries into passages of about ``size`` characters that overlap by a quarter."""
    start = 0
    while (end := _REST_OF_WORD.match(text, start + size).end()) < len(text):
        yield text[start:end]
        start = _REST_OF_WORD.match(text, start + size - size // 4).end()
    yield text[start:]


def extract_term_sets(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield the sorted, distinct terms of each text, in small batches. Null and empty texts have no terms.

    A word is a run of letters and digits. Long texts are hashed in passages that end at word boundaries.
    """
    for row_slice in bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, _PASSAGE_SIZE
    ):
        casefolded = [
            f"{(text or '').casefold()} " for text in texts[row_slice].to_pylist()
        ]
        text_offsets = sizes_to_offsets(np.fromiter(map(len, casefolded), np.int64))
        passage_hashes = [
            _hash_terms_with_text_index(match[0], text_offsets - match.start())
            for match in _PASSAGE.finditer("".join(casefolded))
        ]
        hashes = _cap_occurrences(np.concatenate(passage_hashes))
        terms = hashes & (2**_TERM_BITS - 1)
        for lag in range(1, _MAX_OCCURRENCES):
            terms[lag:] += hashes[lag:] == hashes[:-lag]
        yield RaggedArray(
            terms, np.searchsorted(hashes, np.arange(len(text_offsets)) << _TERM_BITS)
        )


def _hash_terms_with_text_index(passage: str, text_offsets: np.ndarray) -> np.ndarray:
    """Return term hashes with their text index in the high bits. ``text_offsets`` holds the start of each text."""
    code_points = np.frombuffer(f"{passage} ".encode("utf-32-le"), "<u4")
    in_word = np.strings.isalnum(code_points.view("<U1"))
    starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        np.where(in_word, code_points, ord(" "))
        * _powers(_HASH_BASE, len(code_points)),
        out=prefix_sums[1:],
    )
    inverse_powers = (
        _powers(pow(_HASH_BASE, -1, 2**64), len(code_points))[starts] * _HASH_BASE
    )
    text_index_bits = (np.searchsorted(text_offsets, starts, "right") - 1) << _TERM_BITS

    def hash_prefixes(
        word_indices: np.ndarray | slice, sizes: np.ndarray | int
    ) -> np.ndarray:
        hashes = (
            prefix_sums[starts[word_indices] + sizes]
            - prefix_sums[starts[word_indices]]
        ) * inverse_powers[word_indices]
        return text_index_bits[word_indices] | (
            hashes >> (64 - _TERM_BITS + _OCCURRENCE_BITS) << _OCCURRENCE_BITS
        ).view(np.int64)

    word_lengths = ends - starts
    stem_hashes = [
        hash_prefixes(np.flatnonzero(word_lengths >= stem_length), stem_length)
        for stem_length in _STEM_LENGTHS
    ]
    # Hash whole words with their trailing space to distinguish them from prefixes of longer words.
    return _cap_occurrences(
        np.concatenate([hash_prefixes(slice(None), word_lengths + 1), *stem_hashes])
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def _cap_occurrences(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    tail = values[_MAX_OCCURRENCES:]
    return np.concatenate(
        [values[:_MAX_OCCURRENCES], tail[tail != values[:-_MAX_OCCURRENCES]]]
    )
