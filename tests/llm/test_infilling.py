"""Tests for the wavelet matrix and the fill-in-the-middle transformation."""

from __future__ import annotations

import hashlib
import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from courselens.llm import queries
from courselens.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from courselens.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    random_text,
    documents_from_bytes,
)
from tests.support import assert_same_rows, physical_plan

UNIT_PATTERNS = {
    "character": r"(?s).",
    "word": r"(?a)(?=[\s\S])\S*[^\S\n]*\n?",
    "line": r"[^\n]*\n|[^\n]+",
}


def _expected_infilling(doc_id, text, config):
    digest = hashlib.sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[config.unit], text or "")
    if (
        not text
        or any(sentinel in text for sentinel in config.sentinels)
        or draws[2] % 100 >= config.percent
    ):
        return len(units), "plain", None, None, text or ""
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = "".join(units[:start]), "".join(units[end:]), "".join(units[start:end])
    segments = {
        key: sentinel + part
        for key, sentinel, part in zip("psm", config.sentinels, parts)
    }
    form = "spm" if draws[3] % 100 < config.suffix_first_percent else "psm"
    return (
        len(units),
        form,
        len(parts[0]),
        len(parts[2]),
        "".join(map(segments.get, form)),
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 7), max_size=200),
    st.sets(st.integers(0, 7), min_size=1),
    st.randoms(),
)
def test_wavelet_count_and_locate_match_linear_scan(symbols, targets, rng):
    index = WaveletMatrix(np.array(symbols, np.uint8), levels=3)
    ranges = [sorted(rng.randint(0, len(symbols)) for _ in "ab") for _ in range(8)]
    hits = [
        [i for i in range(start, end) if symbols[i] in targets] + [end]
        for start, end in ranges
    ]
    skips = [rng.randrange(len(positions)) for positions in hits]
    assert index.count(targets, *np.array(ranges).T).tolist() == [
        len(positions) - 1 for positions in hits
    ]
    located = index.locate(targets, *np.array(ranges).T, np.array(skips))
    assert located.tolist() == [positions[skip] for positions, skip in zip(hits, skips)]


@pytest.mark.parametrize(
    "how",
    [
        InfillingConfig(),
        InfillingConfig("word", 100, 50, 7),
        InfillingConfig("line", 50, 100, 2, ("<|pre|>", "<|suf|>", "⟨m⟩")),
    ],
)
def test_edge_cases_match_reference_and_round_trip(spark, how):
    rng = random.Random(1)
    # Synthetic fragments that put partial sentinels, whitespace and multi-byte characters at the split points.
    fragments = [
        "<",
        "P>",
        "<S",
        ">",
        "M",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "é",
        "中",
        "\U0001d11e",
        "\xa0",
        "\0",
        "ab",
    ]
    rows = [
        (i - 50, "".join(rng.choices(fragments, k=rng.randrange(12))))
        for i in range(400)
    ]
    rows += [
        (400, None),
        (None, "no id at all"),
        (401, "a <M> b"),
        *[(402, "twice\nover")] * 2,
    ]
    rows.append((2**62, "\n".join([random_text(rng, 500)] * 700)))
    infilled_df = fill_in_middle(
        documents(spark, rows).withColumns({"form": lit(0), "cuts": lit(0)}), how
    )
    restored_col = restore_text(col("output"), col("form"), how)
    result_df = infilled_df.select(
        "doc_id",
        "text",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        "output",
        restored_col,
    )
    assert_same_rows(
        result_df,
        [(*row, *_expected_infilling(*row, how), row[1] or "") for row in rows],
    )
    assert (
        infilled_df.columns[2 : 2 + len(CONFLICTING_COLUMNS)] == CONFLICTING_COLUMNS
        and infilled_df.filter("cuts != 0").isEmpty()
    )


def test_invalid_utf8_becomes_replacement_characters(spark):
    # Synthetic texts, deliberately corrupted.
    rows = list(
        enumerate([b"\x80start", b"in \xff\xfe between", b"cut short \xe4\xb8"] * 10)
    )
    infilled_df = fill_in_middle(documents_from_bytes(spark, rows))
    result_df = infilled_df.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output"
    )
    decoded_rows = [(doc_id, data.decode(errors="replace")) for doc_id, data in rows]
    assert_same_rows(
        result_df,
        [
            (row[0], *_expected_infilling(*row, InfillingConfig()))
            for row in decoded_rows
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "mistake",
    [
        {"unit": "page"},
        {"sentinels": ("<a>", "<a>", "c")},
        {"sentinels": ("##", "b", "c")},
    ],
)
def test_rejects_unknown_unit_and_ambiguous_sentinels(mistake):
    with pytest.raises(ValueError):
        InfillingConfig(**mistake)


def test_query_matches_sql_without_shuffle(spark, sample_dir):
    result_df = queries.infilled_texts(spark, sample_dir)
    table = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    assert_same_rows(
        result_df, table.query("documents", queries.INFILLED_TEXTS_SQL).fetchall()
    )
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 1
    )
