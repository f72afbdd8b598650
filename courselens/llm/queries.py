"""Queries that run the corpus operators on full tables in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    expr,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from courselens.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from courselens.llm.chat import format_chats
from courselens.llm.corpus import read_corpus, text_or_empty
from courselens.llm.infilling import fill_in_middle, restore_text
from courselens.llm.licenses import COMMON_NOTICES, distinct_labels, scan_licenses
from courselens.llm.mixing import mix_sources
from courselens.llm.one_bit_search import build_index, search
from courselens.llm.packing import pack_documents
from courselens.llm.ragged import RaggedArray
from courselens.llm.simhash import near_duplicate_groups
from courselens.llm.suffix_dedup import find_duplicate_spans, bytes_outside_spans
from courselens.llm.token_counts import count_tokens
from courselens.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from courselens.sources.scratch import materialize_as_parquet


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 1,024-token context window."""
    counts_df = count_tokens(read_corpus(spark, data_dir, "documents"))
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus to the same size with temperature-flattened source weights, at most four epochs each."""
    return mix_sources(read_corpus(spark, data_dir, "documents"))


def one_bit_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product, excluding itself, of each embedding with an id divisible by 20."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0"), k=20
    )


def curve_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces_df = pack_documents(read_corpus(spark, data_dir, "documents"))
    checksum = _ids_crc32(col("ids")).alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations for training, dropping duplicates and prefixes of other conversations."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates an earlier one, and a digest of the remaining bytes."""
    spans_df = find_duplicate_spans(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )
    return spans_df.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
        ).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(text_or_empty(), col("spans")), 256).alias(
            "kept_sha256"
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the held-out test split."""
    scored_df = score_toxicity(
        read_corpus(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out a third of the labels."""
    labels_df = read_corpus(spark, data_dir, "labels")
    return train_toxicity_model(
        read_corpus(spark, data_dir, "documents"), labels_df.filter(~_is_held_out())
    )


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    infilled_df = fill_in_middle(read_corpus(spark, data_dir, "documents"))
    restored = restore_text(col("output"), col("form"))
    digests = [
        sha2("output", 256).alias("output_sha256"),
        sha2(restored, 256).alias("restored_sha256"),
    ]
    return infilled_df.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )


INFILLED_TEXTS_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, length(body) AS n,
           [('0x' || substr(sha256('1:' || doc_id), start, 8))::BIGINT FOR start IN [1, 9, 17, 25]] AS draws
    FROM documents
), cut AS (
    SELECT *, least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
           greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
           CASE WHEN n = 0 OR regexp_matches(body, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           '<P>' || substr(body, 1, low) AS p, '<S>' || substr(body, high + 1) AS s,
           '<M>' || substr(body, low + 1, high - low) AS m
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE body END) AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the word positions of the four most common notices."""
    scanned_df = scan_licenses(read_corpus(spark, data_dir, "documents"))
    common_findings = F.filter(
        "findings", lambda finding: finding["phrase"].isin(*COMMON_NOTICES)
    )
    return scanned_df.withColumn("common", common_findings).select(
        "doc_id",
        "n_words",
        size("common").cast("long").alias("n_base"),
        array_min("common.word").alias("first_word"),
        array_max("common.word").alias("last_word"),
        array_join(distinct_labels(col("common")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


# Covers only the first six columns of license_scan; the rest also depend on tags that SQL cannot evaluate.
COMMON_NOTICES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place, unnest(words) AS word FROM split
), ahead AS (
    SELECT doc_id, place,
           concat_ws(' ', word, lead(word) OVER later, lead(word, 2) OVER later, lead(word, 3) OVER later, '') AS run
    FROM placed WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    FROM ahead JOIN (VALUES ('gnu general public license ', 'gpl'), ('apache license ', 'apache'), ('cc by ', 'cc-by'),
                            ('mit license ', 'mit')) AS notices (phrase, label) ON starts_with(run, phrase)
)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM split) LEFT JOIN found USING (doc_id)
GROUP BY ALL
"""


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by corpus frequency."""
    tokenizers = TokenizerPair.load()
    count_cols = ["n_a", "n_b", "n_groups"]
    aligned_df = align_tokens(
        read_corpus(spark, data_dir, "documents"),
        tokenizers,
        [*count_cols, "groups", "links"],
    )
    hashed_df = aligned_df.select(
        "doc_id",
        *count_cols,
        "links",
        expr("if(groups = '', '', sha2(groups, 256)) groups_sha256"),
    )
    materialized_df = materialize_as_parquet(hashed_df, "aligned")
    scored_df = score_links(
        materialized_df, count_links(materialized_df, tokenizers), tokenizers
    )
    return scored_df.select(
        "doc_id", *count_cols, "n_links", "n_best", "count_sum", "groups_sha256"
    )


def _is_held_out() -> Column:
    return F.crc32(col("doc_id").cast("string")) % 3 == 1


def _ids_crc32(ids: Column) -> Column:
    @arrow_udf("long")
    def crc32(id_lists: pa.Array) -> pa.Array:
        pieces = RaggedArray.of_lists(id_lists)
        token_ids = pieces.values.astype("<u4")
        return pa.array(
            [
                zlib.crc32(token_ids[start:end])
                for start, end in pairwise(pieces.offsets)
            ],
            pa.int64(),
        )

    return crc32(ids)
