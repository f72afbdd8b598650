"""Exact byte offsets of tokens, for byte-level and SentencePiece tokenizers.

Both libraries report character offsets, which are correct when a token ends on a character boundary. A token that
ends inside a character is reported as covering either all or none of it, so its end offset is derived from its decoded
bytes instead.

Both also use on the order of a hundred bytes of memory per input byte, so long texts are encoded in overlapping
windows. A token sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own
text. Two windows with the same token at the same offset can therefore be stitched there without changing the result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from courselens.llm.bpe import byte_level_alphabet
from courselens.llm.ragged import RaggedArray, sizes_to_offsets

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# How far each window extends past the previous one, and how much surrounding text can affect a split at a position.
_WINDOW_BYTES, _CONTEXT_BYTES = 32 << 10, 16
# Prepended to a window: the leading space that every text has, plus a control character that never merges.
_DUMMY_PREFIX = b" \x01"


@dataclass(frozen=True)
class CharacterSpans:
    """A text's token ``ids``, their character offsets, and whether each token ends inside a character."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    is_partial: np.ndarray


class ByteLevelTokenizer:
    """A byte-level tokenizer loaded from a ``tokenizers`` JSON file. Special token strings are treated as plain text.

    Attributes:
        decoded: the decoded bytes of each token id.
        splits_at_spaces: whether a text can be split where spaces follow a word without changing its tokens.
        joins_windows: whether the model is BPE with only local pre-tokenization, so that windows can be stitched.
    """

    def __init__(self, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if "ByteLevel" not in [
            step.get("type")
            for step in pre_tokenizer.get("pretokenizers", [pre_tokenizer])
        ]:
            raise ValueError(f"{path} is not a byte-level tokenizer")
        self._tokenizer = Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        char_to_byte = {
            ord(char): byte for byte, char in enumerate(byte_level_alphabet())
        }
        token_bytes = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        for piece, token_id in self._tokenizer.get_vocab(
            with_added_tokens=False
        ).items():
            if token_id not in token_bytes:
                token_bytes[token_id] = piece.translate(char_to_byte).encode("latin1")
        self.decoded = RaggedArray.of_bytes(
            pa.array(
                [
                    token_bytes.get(token_id, b"")
                    for token_id in range(max(token_bytes) + 1)
                ]
            )
        )
        all_added_are_special = all(
            token["special"] for token in config["added_tokens"]
        )
        self.splits_at_spaces = (
            pre_tokenizer.get("use_regex", False)
            and all_added_are_special
            and not config["normalizer"]
        )
        self.joins_windows = (
            self.splits_at_spaces and config["model"].get("type") == "BPE"
        )

    def spans(self, text: str) -> CharacterSpans:
        """Tokenize a text and return its token ids and character offsets."""
        # This setting does not survive pickling, so set it on every call.
        self._tokenizer.encode_special_tokens = True
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        starts, ends = _spans_to_columns(encoding.offsets)
        return CharacterSpans(
            np.array(encoding.ids, np.int32),
            starts,
            ends,
            np.append(starts[1:], ends[-1:]) < ends,
        )


class SentencePieceTokenizer:
    """A SentencePiece model that prepends a space to each text. Has the attributes of :class:`ByteLevelTokenizer`."""

    def __init__(self, path: str) -> None:
        self._model = SentencePieceProcessor(model_file=path)
        pieces = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        self._is_byte = np.array(
            [self._model.is_byte(token_id) for token_id in range(len(pieces))]
        )
        token_bytes = [
            (
                bytes.fromhex(piece[3:-1])
                if is_byte
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece, is_byte in zip(pieces, self._is_byte)
        ]
        self.decoded = RaggedArray.of_bytes(pa.array(token_bytes))
        self.splits_at_spaces = not any(map(re.compile(rb"[^ ] ").search, token_bytes))
        self.joins_windows = not _is_unigram(self._model)

    def spans(self, text: str) -> CharacterSpans:
        """Tokenize a text whose first character is the leading space that the model adds automatically."""
        encoding = self._model.encode(text[1:], return_type="offset_mapping")
        ids, (starts, ends) = (
            np.array(encoding["ids"], np.int32),
            _spans_to_columns(encoding["offsets"]) + 1,
        )
        return CharacterSpans(ids, starts, ends, self._is_byte[ids] & (starts == ends))


def byte_spans(
    tokenizer: ByteLevelTokenizer | SentencePieceTokenizer, texts: Sequence[bytes]
) -> tuple[np.ndarray, ...]:
    """Encode each text and concatenate the tokens.

    Returns:
        For each token: its id, the byte offset of the character it starts in, and its exclusive end byte offset.
    """
    strings = [text.decode() for text in texts]
    char_spans = [tokenizer.spans(string) for string in strings]
    ids = np.concatenate([spans.ids for spans in char_spans])
    is_partial = np.concatenate([spans.is_partial for spans in char_spans])
    text_offsets = np.repeat(
        sizes_to_offsets(list(map(len, strings)))[:-1],
        [len(spans.ids) for spans in char_spans],
    )
    char_to_byte_offset = np.flatnonzero(
        np.frombuffer(b"".join([*texts, b" "]), np.uint8) & 0xC0 != 0x80
    )
    starts = char_to_byte_offset[
        np.concatenate([spans.starts for spans in char_spans]) + text_offsets
    ]
    ends = char_to_byte_offset[
        np.concatenate([spans.ends for spans in char_spans]) + text_offsets
    ]

    # A run of partial tokens starts on a character boundary, so their ends follow from the cumulative decoded lengths.
    partial_indices = np.flatnonzero(is_partial)
    cumulative_lengths = sizes_to_offsets(tokenizer.decoded.sizes[ids[partial_indices]])
    run_starts = np.maximum.accumulate(
        np.where(
            np.diff(partial_indices, prepend=-2) > 1, np.arange(len(partial_indices)), 0
        )
    )
    ends[partial_indices] = (
        starts[partial_indices[run_starts]]
        + cumulative_lengths[1:]
        - cumulative_lengths[run_starts]
    )
    return ids, starts, ends


def windowed_spans(
    tokenizer: ByteLevelTokenizer | SentencePieceTokenizer, text: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the same ids and end offsets as :func:`byte_spans` for one text, encoding one window at a time.

    Falls back to encoding the whole text if the tokenizer does not support stitching or two windows share no token.
    """
    segments = (
        tokenizer.joins_windows
        and _stitch_windows(tokenizer, text)
        or [byte_spans(tokenizer, [text])[::2]]
    )
    return tuple(np.concatenate(column, dtype=np.int32) for column in zip(*segments))


def _stitch_windows(
    tokenizer: ByteLevelTokenizer | SentencePieceTokenizer, text: bytes
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Return each window's share of ids and ends. Windows start at a token end to stay aligned in repetitive text."""
    token_sizes = tokenizer.decoded.sizes
    segments = []
    margin = int(token_sizes.max()) + _CONTEXT_BYTES
    window_end = _character_start(text, _WINDOW_BYTES)
    ids, _, ends = byte_spans(tokenizer, [text[:window_end]])
    while window_end < len(text):
        start = _character_start(
            text, int(ends[ends <= window_end - 6 * margin].max(initial=0))
        )
        next_window_end = _character_start(text, window_end + _WINDOW_BYTES)
        next_ids, _, next_ends = byte_spans(
            tokenizer, [_DUMMY_PREFIX + text[start:next_window_end]]
        )
        next_ends += start - len(_DUMMY_PREFIX)
        shared_ends, indices, next_indices = np.intersect1d(
            ends, next_ends, return_indices=True
        )
        is_interior = (shared_ends - token_sizes[ids[indices]] >= start + margin) & (
            shared_ends <= window_end - margin
        )
        stitch_points = np.flatnonzero(
            is_interior & (ids[indices] == next_ids[next_indices])
        )
        if not len(stitch_points):
            return None
        num_kept = indices[stitch_points[0]]
        num_skipped = next_indices[stitch_points[0]]
        segments.append((ids[:num_kept], ends[:num_kept].astype(np.int32)))
        ids = next_ids[num_skipped:]
        ends = next_ends[num_skipped:]
        window_end = next_window_end
    return [*segments, (ids, ends)]


def _character_start(text: bytes, position: int) -> int:
    """Return the start offset of the UTF-8 character at ``position``, or the text length if it is past the end."""
    while position < len(text) and text[position] & 0xC0 == 0x80:
        position -= 1
    return min(position, len(text))


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by trying n-best encoding, which only it supports. The library has no direct check."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _spans_to_columns(spans: Iterable[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(spans), np.int64).reshape(-1, 2).T
