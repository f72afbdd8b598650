"""Byte-level BPE by rank-synchronous merging.

The distinct pre-tokens of a batch lie in one ragged array of symbols. In every pass each of them merges its own
lowest-ranked pair, all at the same time, and those with no pair left drop out. A batch of ordinary words is done
after some twenty passes, however many words it holds.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from courselens.llm.pretokens import PreTokenizer
from courselens.llm.ragged import RaggedArray, concat_ranges, sizes_to_offsets

_NO_MERGE = np.iinfo(np.int32).max
# The text that a task holds as arrays at one time.
_CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need of a tokenizer file: twelve bytes for each merge.

    Attributes:
        byte_ids: the id of each single byte.
        pairs: in order of rank, the two ids that a merge joins, packed into one number.
        merged_ids: in order of rank, the id that a merge makes.
        specials: the ids of the strings that are never split.
        size: one more than the greatest id.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    merged_ids: np.ndarray
    specials: dict[bytes, int]
    size: int

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Reads a JSON file of the tokenizers library. Anything but plain byte-level BPE is a ``ValueError``."""
        spec = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        triples = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in merges],
            np.int32,
        )
        lefts, rights, merged_ids = triples.reshape(-1, 3).T
        specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        byte_ids = np.array([ids[letter] for letter in byte_level_alphabet()], np.int32)
        size = max([*ids.values(), *specials.values()]) + 1
        return cls(
            byte_ids, _hash_pairs(lefts, rights), merged_ids.copy(), specials, size
        )


@dataclass(frozen=True)
class EncodedBatch:
    """Texts as sequences of pre-token numbers, and the token ids of each distinct pre-token."""

    texts: RaggedArray
    pretokens: RaggedArray

    def totals(self, per_pretoken: np.ndarray) -> np.ndarray:
        """For every text, the sum of a whole number that is given for each distinct pre-token."""
        return RaggedArray(
            per_pretoken.take(self.texts.values), self.texts.offsets
        ).sums()

    def counts(self) -> np.ndarray:
        """The number of tokens in every text."""
        return self.totals(self.pretokens.sizes)

    def ids(self) -> RaggedArray:
        """The token ids of every text."""
        return RaggedArray.of_sizes(
            self.pretokens.take(self.texts.values).values, self.counts()
        )


class Encoder:
    """Encodes batches of texts inside a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._ranks = pd.Index(vocabulary.pairs)
        self._splitter = PreTokenizer(vocabulary.specials)

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        """Encodes valid UTF-8 texts in their order, a few megabytes at a time. A null is empty."""
        for chunk in RaggedArray.of_bytes(texts).chunks(_CHUNK_BYTES):
            pretokens = self._splitter.split(chunk)
            distinct = pretokens.to_binary().dictionary_encode()
            numbers = RaggedArray(
                distinct.indices.to_numpy(),
                np.searchsorted(pretokens.offsets, chunk.offsets),
            )
            yield EncodedBatch(numbers, self._merge(self._symbols(distinct.dictionary)))

    def _symbols(self, pretokens: pa.Array) -> RaggedArray:
        """One symbol for each byte, but only one for a whole special token."""
        spelled = RaggedArray.of_bytes(pretokens)
        specials = self._vocabulary.specials
        which = (
            pc.index_in(pretokens, pa.array(list(specials), pretokens.type))
            .fill_null(-1)
            .to_numpy()
        )
        is_special = which >= 0
        sizes = np.where(is_special, 1, spelled.sizes)
        data = spelled.values[concat_ranges(spelled.offsets[:-1], sizes)]
        symbols = RaggedArray.of_sizes(self._vocabulary.byte_ids.take(data), sizes)
        symbols.values[symbols.offsets[:-1][is_special]] = np.fromiter(
            specials.values(), np.int32
        )[which[is_special]]
        return symbols

    def _merge(self, sequences: RaggedArray) -> RaggedArray:
        symbols = sequences.values.copy()
        places = np.arange(len(symbols), dtype=np.int32)
        opens = np.zeros(len(symbols), bool)
        opens[sequences.offsets[:-1]] = True
        ranks = self._ranks_at(places, symbols, opens)
        survivors = np.full(len(symbols), -1, np.int32)

        while len(symbols):
            starts = np.flatnonzero(opens)
            lowest = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            staying = lowest != _NO_MERGE
            finished = np.flatnonzero(~staying)
            survivors[places[finished]] = symbols[finished]

            merging = _drop_overlapping_pairs(
                np.flatnonzero((ranks == lowest) & staying)
            )
            symbols[merging] = self._vocabulary.merged_ids[ranks[merging]]
            ranks[merging] = -1
            staying[merging + 1] = False
            kept = np.flatnonzero(staying)
            symbols, places, opens, ranks = (
                array.take(kept) for array in (symbols, places, opens, ranks)
            )

            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged - 1, merged])
            ranks[changed] = self._ranks_at(changed, symbols, opens)

        alive = survivors >= 0
        return RaggedArray(survivors[alive], sizes_to_offsets(alive)[sequences.offsets])

    def _ranks_at(
        self, lefts: np.ndarray, symbols: np.ndarray, opens: np.ndarray
    ) -> np.ndarray:
        """The ranks of the pairs that start at the given symbols. Behind the last symbol comes the first again."""
        ranks = self._ranks.get_indexer(
            _hash_pairs(symbols.take(lefts), symbols.take(lefts + 1, mode="wrap"))
        )
        return np.where(
            (ranks < 0) | opens.take(lefts + 1, mode="wrap"), _NO_MERGE, ranks
        ).astype(np.int32)


def _drop_overlapping_pairs(lefts: np.ndarray) -> np.ndarray:
    """Of pairs that overlap, as in ``aaaa``, every other one from the left."""
    continues = np.diff(lefts, prepend=-2) == 1
    run_starts = np.maximum.accumulate(np.where(continues, 0, lefts))
    return lefts[(lefts - run_starts) & 1 == 0]


def _hash_pairs(lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
    return lefts.astype(np.int64) * 2_654_435_761 + rights


def byte_level_alphabet() -> list[str]:
    """The character that spells each byte in a vocabulary: itself if printable, else the next one beyond Latin-1."""
    alphabet = set(ByteLevel.alphabet())
    substitutes = iter(sorted(letter for letter in alphabet if ord(letter) > 255))
    return [
        chr(byte) if chr(byte) in alphabet else next(substitutes) for byte in range(256)
    ]


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    splitter = spec.get("pre_tokenizer") or {}
    extras = [
        spec.get("normalizer"),
        splitter.get("add_prefix_space"),
        not splitter.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model.get("type") == "BPE"
        and splitter.get("type") == "ByteLevel"
        and not any(extras)
    )
