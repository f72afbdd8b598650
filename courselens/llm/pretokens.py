"""Vectorized pre-tokenization of text batches for byte-level BPE.

A pre-token is an English contraction such as ``'ll``, a run of letters, digits or symbols with its leading space,
or a run of whitespace. Pre-token boundaries depend only on the classes of the surrounding characters.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from courselens.llm.ragged import RaggedArray, concat_ranges

_UNKNOWN, _LETTER, _DIGIT, _SIGN, _WHITE = range(5)
# Suffixes that form a separate pre-token together with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Splits UTF-8 texts into pre-tokens. Special tokens are never split and act as text boundaries."""

    def __init__(self, special_tokens: Collection[bytes]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._specials = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)

    def split(self, texts: RaggedArray) -> RaggedArray:
        """Return the pre-tokens of all texts, in order, as a single ragged array."""
        data = texts.values
        special_starts, special_ends = self._special_spans(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[np.concatenate([texts.offsets, special_starts, special_ends])] = (
            True
        )

        is_lead_byte = (data & 0xC0) != 0x80
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        is_start = is_boundary.copy()
        is_start[:-1][is_lead_byte] = self._run_starts(
            code_points, is_boundary[:-1][is_lead_byte]
        )
        _split_contractions(data, is_start, is_boundary)
        is_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        return RaggedArray(data, np.flatnonzero(is_start))

    def _run_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        char_classes = self._kinds_of(code_points)
        is_whitespace = char_classes == _WHITE
        is_start = is_boundary.copy()
        is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        is_start[:-1] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:]
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        char_classes = self._kinds.take(code_points)
        cache_misses = np.flatnonzero(char_classes == _UNKNOWN)
        for code_point in np.unique(code_points[cache_misses]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        char_classes[cache_misses] = self._kinds[code_points[cache_misses]]
        return char_classes

    def _special_spans(self, texts: RaggedArray) -> np.ndarray:
        data = texts.values.data
        bounds = pairwise(texts.offsets) if self._specials.search(data) else ()
        spans = [
            match.span()
            for start, end in bounds
            for match in self._specials.finditer(data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T


def _classify_character(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    splitter = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(splitter.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _WHITE


def _split_contractions(
    data: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
