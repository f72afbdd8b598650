"""Extraction, serialization and comparison of suffixes for substring deduplication.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the position of its minimizer: the k-gram,
called the *lead*, with the smallest hash. Equal windows have the same anchor, so only suffixes that start at an anchor
need sorting: about one in sixteen for 50-byte windows. Each suffix is shuffled with its *context*, the bytes of all
windows anchored there. Every window therefore reaches the bucket for its lead, where it is compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from courselens.llm.multikey import multikey_quicksort
from courselens.llm.ragged import RaggedArray, bounded_slices

# A suffix's document key and start offset, and the number of context bytes before and after that offset.
_LOCATION_DTYPE = np.dtype(
    [
        ("rank", "<i8"),
        ("variant", "<i8"),
        ("anchor", "<i4"),
        ("before", "<i2"),
        ("after", "<i2"),
    ]
)
_SCAN_BYTES = 1 << 17
_WINDOWS_PER_SORT = 1 << 17


@dataclass(frozen=True)
class WindowGeometry:
    """Sizes derived from the window length."""

    window: int

    @property
    def lead(self) -> int:
        """Minimizer length in bytes. Longer leads match less often by chance; shorter ones produce fewer anchors."""
        return max(1, self.window * 2 // 5)

    @property
    def reach(self) -> int:
        """Maximum distance from the start of a window to its anchor."""
        return self.window - self.lead

    def in_context(self, locations: np.ndarray) -> np.ndarray:
        """Return a mask of each suffix's context bytes, from ``reach`` before its anchor to ``window`` after it."""
        columns = np.arange(-self.reach, self.window, dtype=np.int16)
        return (columns >= -locations["before"][:, None]) & (
            columns < locations["after"][:, None]
        )


@dataclass(frozen=True)
class SuffixBatch:
    """A batch of suffixes: their locations (``places``) and a matrix of ``contexts`` aligned at the anchors."""

    geometry: WindowGeometry
    places: np.ndarray
    contexts: np.ndarray

    @classmethod
    def joined(cls, batches: Sequence[SuffixBatch]) -> SuffixBatch:
        """Concatenate several batches into one."""
        locations, contexts = zip(
            *[(batch.places, batch.contexts) for batch in batches]
        )
        return cls(
            batches[0].geometry, np.concatenate(locations), np.concatenate(contexts)
        )

    @classmethod
    def unpacked(
        cls, geometry: WindowGeometry, packed_locations: bytes, packed_contexts: bytes
    ) -> SuffixBatch:
        """Deserialize the output of :meth:`packed`, padding the contexts with zeros."""
        byte_planes = np.frombuffer(
            zstandard.decompress(packed_locations), np.uint8
        ).reshape(_LOCATION_DTYPE.itemsize, -1)
        locations = np.frombuffer(byte_planes.T.tobytes(), _LOCATION_DTYPE)
        contexts = np.zeros(
            (len(locations), geometry.reach + geometry.window), np.uint8
        )
        contexts[geometry.in_context(locations)] = np.frombuffer(
            zstandard.decompress(packed_contexts), np.uint8
        )
        return cls(geometry, locations, contexts)

    def __len__(self) -> int:
        return len(self.places)

    def take(self, rows: np.ndarray) -> SuffixBatch:
        """Select suffixes by row index, in the given order."""
        return SuffixBatch(
            self.geometry, self.places.take(rows), self.contexts.take(rows, axis=0)
        )

    def packed(self, compressor: zstandard.ZstdCompressor) -> tuple[bytes, bytes]:
        """Serialize and compress the locations and contexts for the shuffle."""
        contexts = self.contexts[self.geometry.in_context(self.places)]
        return compressor.compress(
            _to_byte_matrix(self.places).T.tobytes()
        ), compressor.compress(contexts)

    def leads(self) -> np.ndarray:
        """Return the leading bytes of every suffix."""
        return self.contexts[:, self.geometry.reach : self.geometry.window]

    def range_keys(self) -> np.ndarray:
        """Return the range partitioning keys: the lead, salted with a hash of the location to spread hot keys."""
        location_hashes = (
            self.places["rank"] ^ self.places["variant"]
        ) * 1_000_003 + self.places["anchor"]
        salts = (location_hashes.view(np.uint64) * 0x9E3779B97F4A7C15 >> 32).astype(
            ">u4"
        )
        return np.hstack([self.leads(), _to_byte_matrix(salts)])

    def has_window(self) -> np.ndarray:
        """Return a mask, by suffix and offset before the anchor, of where the suffix's windows start."""
        offsets = np.arange(self.geometry.reach + 1, dtype=np.int16)
        before = self.places["before"][:, None]
        after = self.places["after"][:, None]
        return (offsets <= before) & (self.geometry.window - offsets <= after)

    def windows(self, rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the windows that start ``offsets`` bytes before the anchors of the given suffixes."""
        return sliding_window_view(self.contexts, self.geometry.window, axis=1)[
            rows, self.geometry.reach - offsets
        ]


def extract_anchored_suffixes(
    texts: RaggedArray,
    ranks: np.ndarray,
    variants: np.ndarray,
    geometry: WindowGeometry,
) -> Iterator[SuffixBatch]:
    """Assign every window of the texts to exactly one suffix, scanning in chunks of bounded size."""
    window, reach = geometry.window, geometry.reach
    for chunk_start in range(0, len(texts.values) - window + 1, _SCAN_BYTES):
        chunk = texts.values[chunk_start : chunk_start + _SCAN_BYTES + window - 1]
        anchors = _find_minimizers(chunk, geometry)
        text_offsets = texts.offsets - chunk_start
        is_run_start = np.concatenate([[True], anchors[1:] != anchors[:-1]])
        is_run_start[
            text_offsets[(text_offsets >= 0) & (text_offsets < len(is_run_start))]
        ] = True

        run_starts = np.flatnonzero(is_run_start)
        text_indices = np.searchsorted(text_offsets, run_starts, "right") - 1
        run_ends = np.minimum(
            np.append(run_starts[1:], len(is_run_start)) - 1,
            text_offsets[text_indices + 1] - window,
        )
        in_one_text = run_starts <= run_ends
        run_starts = run_starts[in_one_text]
        run_ends = run_ends[in_one_text]
        text_indices = text_indices[in_one_text]
        run_anchors = anchors[run_starts].astype(np.int64)

        locations = np.empty(len(run_anchors), _LOCATION_DTYPE)
        locations["rank"], locations["variant"], locations["anchor"] = (
            ranks[text_indices],
            variants[text_indices],
            run_anchors - text_offsets[text_indices],
        )
        locations["before"], locations["after"] = (
            run_anchors - run_starts,
            run_ends + window - run_anchors,
        )
        yield SuffixBatch(
            geometry,
            locations,
            sliding_window_view(np.pad(chunk, reach), reach + window)[run_anchors],
        )


def find_duplicate_windows(suffixes: SuffixBatch) -> np.ndarray:
    """Flag the windows of :meth:`SuffixBatch.has_window` that also occur in a lower-ranked document in this batch."""
    reach = suffixes.geometry.reach
    locations = suffixes.places
    extents = [
        _to_byte_matrix(locations["before"]),
        _to_byte_matrix(locations["after"]),
    ]
    sort_keys = np.hstack(
        [suffixes.contexts[:, reach:], suffixes.contexts[:, :reach], *extents]
    )
    order, lcp = multikey_quicksort(sort_keys)

    # Deduplicate suffixes by context, so that individual windows are compared for only one representative per group.
    is_group_start = lcp < sort_keys.shape[1]
    min_ranks = np.minimum.reduceat(
        locations["rank"][order], np.flatnonzero(is_group_start)
    )
    distinct = suffixes.take(order[is_group_start])
    is_duplicate = _compare_windows(
        distinct, min_ranks, _find_candidate_windows(distinct, lcp[is_group_start])
    )

    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    is_duplicate_context = locations["rank"] > min_ranks[group_ids]
    return is_duplicate[group_ids] | (
        is_duplicate_context[:, None] & suffixes.has_window()
    )


def _find_candidate_windows(
    sorted_suffixes: SuffixBatch, lcp: np.ndarray
) -> np.ndarray:
    """Flag the windows that fit, on each side of the anchor, within the longest match with another suffix."""
    geometry = sorted_suffixes.geometry
    forward_match = _max_neighbour_lcp(lcp)
    shared_lead_rows = np.flatnonzero(forward_match >= geometry.lead)
    backward_order, backward_lcp = multikey_quicksort(
        sorted_suffixes.contexts[shared_lead_rows, geometry.window - 1 :: -1]
    )
    rows = shared_lead_rows[backward_order]
    backward_match = _max_neighbour_lcp(backward_lcp) - geometry.lead

    offsets = np.arange(geometry.reach + 1)
    is_candidate = np.zeros((len(sorted_suffixes), len(offsets)), bool)
    is_candidate[rows] = (offsets <= backward_match[:, None]) & (
        geometry.window - offsets <= forward_match[rows, None]
    )
    return is_candidate & sorted_suffixes.has_window()


def _compare_windows(
    suffixes: SuffixBatch, ranks: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Flag duplicate candidates. Equal windows have equal anchor offsets, so a few offsets can be sorted at a time."""
    is_duplicate = np.zeros_like(is_candidate)
    candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
    for offset_slice in bounded_slices(
        is_candidate[candidate_rows].sum(axis=0), _WINDOWS_PER_SORT
    ):
        rows, offsets = np.nonzero(is_candidate[candidate_rows, offset_slice])
        rows = candidate_rows[rows]
        offsets = offsets + offset_slice.start
        order, lcp = multikey_quicksort(suffixes.windows(rows, offsets))
        rows = rows[order]
        offsets = offsets[order]
        is_group_start = lcp < suffixes.geometry.window
        min_ranks = np.minimum.reduceat(ranks[rows], np.flatnonzero(is_group_start))
        is_duplicate[rows, offsets] = (
            ranks[rows] > min_ranks[np.cumsum(is_group_start) - 1]
        )
    return is_duplicate


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return each sorted string's longest common prefix (LCP) length with any other; a neighbour always attains it."""
    return np.maximum(lcp, np.roll(lcp, -1))


def _find_minimizers(data: np.ndarray, geometry: WindowGeometry) -> np.ndarray:
    """Return the position of the lead with the smallest hash in each window. Ties go to the leftmost."""
    hashes = data.astype(np.uint32)
    for step in _doubling_steps(geometry.lead):
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 15)) * np.uint32(
            0x9E3779B1
        ) + hashes[step:]
    hash_and_position = (hashes * np.uint32(0x85EBCA6B)).astype(
        np.uint64
    ) << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(geometry.reach + 1):
        hash_and_position = np.minimum(
            hash_and_position[:-step], hash_and_position[step:]
        )
    return hash_and_position.astype(np.uint32)


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts at which to combine an array with itself to aggregate ``width`` consecutive elements."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        yield step
        covered += step


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return np.frombuffer(values.tobytes(), np.uint8).reshape(
        len(values), values.itemsize
    )
