"""Synthetic documents and single-machine reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import random
import struct
from collections.abc import Iterable, Sequence
from itertools import groupby

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from courselens.llm.multiset_hash import NUM_LANES
from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Names of the operators' internal columns, which may collide with columns in a user's table.
CONFLICTING_COLUMNS = [
    "row",
    "rank",
    "key",
    "variant",
    "content",
    "tokens",
    "block",
    "root",
    "position",
    "bytes",
    "a.b",
]
PYTHON_PLAN_NODES = ("EvalPython", "InArrow", "InPandas")


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["an", "the", "ré", "ing", "ßo", "ul", "中", "er", "ko", "mi"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a multi-partition DataFrame from the rows, adding columns with conflicting names."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})
    )


def documents_from_bytes(
    spark: SparkSession, rows: Iterable[tuple[int, bytes]]
) -> DataFrame:
    """Create a documents DataFrame whose text column holds the given bytes, which need not be valid UTF-8."""
    return documents(spark, rows, "doc_id bigint, text binary").withColumn(
        "text", col("text").cast("string")
    )


def with_conflicting_columns(rows: Iterable[tuple]) -> list[tuple]:
    return [(*row, *["mine"] * len(CONFLICTING_COLUMNS)) for row in rows]


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def sum_hash_lanes(text: str | None) -> list[int]:
    digests = [
        hashlib.sha256(line.encode()).digest()
        for line in (text or "").splitlines()
        if line
    ]
    seeds = [
        xxhash.xxh64_intdigest(struct.pack("<i", lane), 42) for lane in range(NUM_LANES)
    ]
    return [
        sum(
            struct.unpack_from(">h", xxhash.xxh64_digest(digest, seed))[0]
            for digest in digests
        )
        for seed in seeds
    ]


def repeated_spans(
    rows: Sequence[tuple], ngram_size: int
) -> list[list[tuple[int, int]]]:
    """Return, for each row, the spans covered by byte n-grams that also occur in a document with a smaller ID."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text, *_ in rows
    ]
    min_rank_by_ngram = {}
    for rank, data in sorted(ranked_docs):
        for offset in range(len(data) - ngram_size + 1):
            min_rank_by_ngram.setdefault(data[offset : offset + ngram_size], rank)

    def find_spans(rank: float, data: bytes) -> list[tuple[int, int]]:
        covered = bytearray(len(data))
        for offset in range(len(data) - ngram_size + 1):
            if min_rank_by_ngram[data[offset : offset + ngram_size]] < rank:
                covered[offset : offset + ngram_size] = b"\1" * ngram_size
        runs = [
            list(group)
            for is_covered, group in groupby(range(len(data)), covered.__getitem__)
            if is_covered
        ]
        return [(run[0], run[-1] + 1) for run in runs]

    return [find_spans(*document) for document in ranked_docs]


def split_around_spans(
    text: str | None, spans: Sequence[tuple[int, int]]
) -> list[bytes]:
    data = (text or "").encode()
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]
