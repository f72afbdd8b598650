"""Tests that rank-synchronous BPE merging produces the same token IDs and counts as the tokenizers library."""

from __future__ import annotations

import os
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselens.llm import queries
from courselens.llm.bpe import Encoder, Vocabulary
from courselens.llm.corpus import default_tokenizer_path
from courselens.llm.token_counts import count_tokens
from tests.llm.corpus import documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, executed_plan, read_table_rows

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u3000",
    "\x1c",
    "\0",
    "a",
    "é",
    "中",
    "1",
    "٣",
    "!",
    "😀",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Vocabulary.load(default_tokenizer_path()))


def _ids(encoder, texts):
    encoded = [chunk.ids() for chunk in encoder.encode(pa.array(texts, pa.string()))]
    return [
        ids.values[start:end].tolist()
        for ids in encoded
        for start, end in pairwise(ids.offsets)
    ]


def test_contractions_whitespace_and_special_tokens_at_text_boundaries(
    encoder, library_ids
):
    rng = random.Random(1)
    fragments = [*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "<|end", "oftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(5000)]
    assert _ids(encoder, texts) == list(map(library_ids, texts))


def test_encodes_very_long_word(encoder, library_ids):
    word = "".join(random.Random(2).choices("etaoinshrdlu", k=30_000))
    assert _ids(encoder, [word]) == [library_ids(word)]


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(st.none() | st.text(max_size=40), min_size=1))
def test_encodes_arbitrary_unicode(encoder, library_ids, texts):
    assert _ids(encoder, texts) == list(map(library_ids, texts))


def test_overlapping_pairs_merge_left_to_right(encoder, library_ids):
    texts = [
        unit * count for unit in ("a", "=", "0", " ", "ab") for count in range(1, 70)
    ]
    assert _ids(encoder, texts) == list(map(library_ids, texts))


def test_edge_case_rows_preserve_input_columns(spark, library_ids):
    long_text = random_text(random.Random(2), 3000) * 100
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a <|endoftext|>"),
        (3, "a <|endoftext|>"),
        (4, long_text),
    ]
    counts = [len(library_ids(text)) for _, text in rows]
    expected = [
        (*row, len((row[1] or "").encode()), count, count > 2)
        for row, count in zip(with_conflicting_columns(rows), counts)
    ]
    assert_same_rows(count_tokens(documents(spark, rows), limit=2), expected)
    assert count_tokens(documents(spark, [])).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, library_ids):
    # The input is deliberately invalid UTF-8.
    (row,) = (
        count_tokens(spark.sql("SELECT CAST(X'61FF62' AS string) AS text"))
        .select("n_tokens")
        .collect()
    )
    assert row.n_tokens == len(library_ids("a\ufffdb"))


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_counts_sample_data_without_a_shuffle(spark, sample_dir, library_ids):
    counts_df = queries.token_counts(spark, sample_dir)
    sizes = [
        (row[0], len(row[1].encode()), len(library_ids(row[1])))
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(counts_df, [(*row, row[2] > 1024) for row in sizes])
    assert "Exchange" not in executed_plan(counts_df)
