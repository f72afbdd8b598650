"""Near-duplicate detection with SimHash (Charikar, 2002), which maps similar texts to similar 64-bit fingerprints.

Texts are read once and only fingerprints are shuffled. Fingerprints are deduplicated before the search, so a text
that makes up a third of the corpus costs no more to search than any other.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    struct,
    to_json,
    xxhash64,
)

from courselens.llm.corpus import wrap_rows, id_rank, unwrap_rows
from courselens.llm.hamming_trie import find_hamming_edges
from courselens.operators.components import find_connected_components
from courselens.operators.joins import lookup_join
from courselens.sources.scratch import materialize_as_parquet

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_DOCUMENT_KEY_COLUMNS = ["rank", "content"]


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's fingerprint as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only ASCII letters are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle; a null text, or one without words, has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(value.as_py() or b"", shingle_words)
                for value in texts
            ],
            pa.int64(),
        )

    return fingerprints(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Groups are the connected components of fingerprints linked by a Hamming distance of at most ``max_distance``.
    The component id is the group's smallest ``doc_id``, or null if all are null. Texts without words are treated as
    duplicates of each other. Duplicate input rows are preserved, and other columns are ignored.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    component_ids_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(members_df, component_ids_df, ["root"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`: the smallest id, with all its columns.

    Ties on id are broken by a hash of the text.
    """
    members_df = _assign_components(docs, shingle_words, max_distance)
    versions_df = members_df.groupBy("root", id_rank().alias("rank"), "content").agg(
        count("*").alias("repeats")
    )
    min_keys_df = versions_df.groupBy("root").agg(
        F.min(struct(*_DOCUMENT_KEY_COLUMNS, "repeats")).alias("head")
    )
    canonical_df = materialize_as_parquet(min_keys_df.select("head.*"), "heads")
    keyed_df = wrap_rows(docs, rank=id_rank(), content=xxhash64("text"))
    if canonical_df.filter("repeats > 1").isEmpty():
        return unwrap_rows(
            lookup_join(keyed_df, canonical_df, _DOCUMENT_KEY_COLUMNS, "left_semi")
        )
    # The window sort is only needed when a canonical key matches several rows and one must be picked.
    row_number = F.row_number().over(
        Window.partitionBy(*_DOCUMENT_KEY_COLUMNS).orderBy(xxhash64(to_json("row")))
    )
    deduplicated_df = keyed_df.withColumn("repetition", row_number).filter(
        "repetition = 1"
    )
    return unwrap_rows(
        deduplicated_df.join(canonical_df, _DOCUMENT_KEY_COLUMNS, "left_semi")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Label each document with ``root``, the smallest fingerprint in its connected component."""
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize_as_parquet(
        docs.select("doc_id", xxhash64("text").alias("content"), fingerprint),
        "fingerprints",
    )
    distinct_df = materialize_as_parquet(
        fingerprints_df.select("fingerprint").distinct(), "fingerprints"
    )
    roots_df = find_connected_components(
        find_hamming_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return lookup_join(fingerprints_df, roots_df, ["fingerprint"]).withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0).tobytes(), "big", signed=True)
