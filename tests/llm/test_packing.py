"""Tests that sequence packing preserves all tokens, fills sequences and groups similar documents."""

from __future__ import annotations

import random
import struct
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from courselens.llm import queries
from courselens.llm.hilbert import hilbert_keys
from courselens.llm.packing import assemble_sequences, pack_documents
from tests.brute_force import group_by_key
from tests.llm.corpus import documents, random_text
from tests.support import read_table_rows


def _sort_and_validate_pieces(pieces_df, sequence_length):
    """Return the pieces in packing order, asserting that they are contiguous and never cross a sequence boundary."""
    sorted_pieces = sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    position = 0
    for piece in sorted_pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length
    return sorted_pieces


@pytest.mark.parametrize("dimensions, bits", [(2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip(spark, library_ids, tiny_tasks):
    rng = random.Random(3)
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, random_text(rng, 20_000)),
        (5, "again"),
        *[(4, "again")] * 5,
    ]
    pieces = _sort_and_validate_pieces(
        pack_documents(documents(spark, rows), sequence_length=96), 96
    )
    reassembled = [
        (doc_id, [token for piece in doc_pieces for token in piece.ids])
        for (doc_id, _), doc_pieces in group_by_key(
            pieces, lambda piece: (piece.doc_id, piece.copy)
        ).items()
    ]
    assert sorted(reassembled, key=str) == sorted(
        ((doc_id, [*library_ids(text), 0]) for doc_id, text in rows), key=str
    )
    assert [piece.copy for piece in pieces] == sorted(piece.copy for piece in pieces)
    assert pack_documents(documents(spark, [])).collect() == []


def test_adjacent_documents_share_a_topic_regardless_of_partitioning(spark):
    rng = random.Random(4)
    topics = [
        ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(12)]
        for _ in range(8)
    ]
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(rng.choices(topics[doc_id % 8], k=300)))
            for doc_id in range(160)
        ],
    )
    pieces = _sort_and_validate_pieces(pack_documents(docs_df), 1024)
    topic_order = [piece.doc_id % 8 for piece in pieces if piece.start == 0]
    assert sum(a == b for a, b in pairwise(topic_order)) > 0.75 * len(topic_order)
    assert (
        _sort_and_validate_pieces(pack_documents(docs_df.coalesce(1)), 1024) == pieces
    )


@pytest.mark.parametrize("words, padded", [(19, 4), (20, 16)])
def test_short_sequence_is_padded_unless_length_is_a_power_of_two(spark, words, padded):
    pieces_df = pack_documents(
        documents(spark, [(1, " a" * words)]), sequence_length=16
    )
    full, last = (
        assemble_sequences(pieces_df, 16, pad_id=9).orderBy("sequence_id").collect()
    )
    assert (full.n_tokens, len(full.input_ids), full.offsets) == (16, 16, [0])
    assert (
        last.input_ids[words - 16 :] == [0] + [9] * (padded - last.n_tokens)
        and len(last.input_ids) == padded
    )


def test_checksums_on_sample_data(spark, sample_dir, library_ids):
    tokens_by_doc = {
        row[0]: [*library_ids(row[1]), 0]
        for row in read_table_rows(sample_dir, "documents")
    }
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in _sort_and_validate_pieces(
        queries.curve_packing(spark, sample_dir), 1024
    ):
        piece_tokens = tokens_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_tokens)
        )
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
