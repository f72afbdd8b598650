"""A positional n-gram index over the search entries, which avoids a full scan for each search.

A *gram* is 2, 4 or 8 bytes of an entry's upper-cased text, and a *posting* records one occurrence of it. A query is
split into *tiles*: grams of the largest width that fits in the query. An entry contains the query if and only if it
has all of the tiles at the same relative offsets, so the original texts are never compared.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from courselens.operators.joins import lookup_join, apply_bloom_filter
from courselens.operators.search import (
    GRAM_WIDTHS,
    RESULTS_SHOWN,
    distinct_queries,
    gram_width,
)
from courselens.settings import SHUFFLE_PARTITIONS
from courselens.sources import clustered
from courselens.sources.scratch import materialize, materialize_as_parquet

# Rebuild an entry's text from its matched grams. Gaps are padded with an invalid UTF-8 byte, so no match can span one.
_ASSEMBLED_TEXT_SQL = """aggregate(sort_array(found), X'', (laid, tile) ->
    if(tile.position + length(tile.gram) <= length(laid), laid, rpad(laid, tile.position, X'FF') || tile.gram))"""
_CANDIDATE_SUBSTRINGS_SQL = """array_distinct(flatten(transform(proposals, tile -> transform(tile.shapes, shape ->
    CAST(substring(laid, tile.position - shape.offset + 1, shape.size) AS string)))))"""


class StoredIndex(NamedTuple):
    """The three index tables, each clustered by its first column.

    Attributes:
        entries: the output of :func:`~courselens.operators.search.search_index`.
        postings: ``gram``, ``entry_no`` and ``position``.
        grams: each ``gram`` and its ``frequency`` (number of postings).
    """

    entries: DataFrame
    postings: DataFrame
    grams: DataFrame


def build_postings(entries: DataFrame) -> DataFrame:
    """Return one row per gram occurrence in each entry, with its byte position."""
    return (
        entries.selectExpr("entry_no", "CAST(upper(text) AS binary) AS bytes")
        .withColumn("position", expr("explode(sequence(0, length(bytes)))"))
        .withColumn("width", explode(lit(list(GRAM_WIDTHS))))
        .filter("position + width <= length(bytes)")
        .selectExpr(
            "substring(bytes, position + 1, width) AS gram", "entry_no", "position"
        )
    )


def search_postings(
    index: StoredIndex, terms: DataFrame, k: int = RESULTS_SHOWN
) -> DataFrame:
    """Return the same rows as :func:`~courselens.operators.search.search_top_k`, using the query tiles' postings.

    A query's rarest tile is the anchor that determines its candidate start positions. Queries that share an anchor are
    not joined to its postings individually: the anchor carries only their distinct ``shapes`` (offset and size). Each
    entry's text is partially rebuilt from its matched tiles, and the candidate substrings that equal a query are its
    matches. The work per entry is therefore bounded by its length, regardless of the number of queries.
    """
    queries = distinct_queries(terms)
    tiles = materialize(_explode_query_tiles(queries))
    frequencies = lookup_join(
        tiles, clustered.filter_by_keys(index.grams, tiles, "gram"), ["gram"]
    ).fillna({"frequency": 0})
    rarest_tiles = frequencies.groupBy("query").agg(
        F.min(struct("frequency", "offset", "gram")).alias("tile")
    )
    shapes = expr(
        "collect_set(struct(tile.offset, octet_length(query) AS size)) AS shapes"
    )
    anchors = materialize_as_parquet(
        rarest_tiles.filter("tile.frequency > 0").groupBy("tile.gram").agg(shapes),
        "proposers",
    )

    anchor_match = when(isnotnull("shapes"), struct("position", "shapes"))
    substrings = (
        lookup_join(
            clustered.filter_by_keys(index.postings, tiles, "gram"), anchors, ["gram"]
        )
        .repartition(SHUFFLE_PARTITIONS.of(terms.sparkSession), "entry_no")
        .groupBy("entry_no")
        .agg(
            collect_list(struct("position", "gram")).alias("found"),
            collect_list(anchor_match).alias("proposals"),
        )
        .withColumn("laid", expr(_ASSEMBLED_TEXT_SQL))
        .selectExpr("entry_no", f"explode({_CANDIDATE_SUBSTRINGS_SQL}) AS query")
    )
    candidates = apply_bloom_filter(
        *[df.withColumn("hash", xxhash64("query")) for df in (substrings, queries)],
        "hash",
    )
    # Spark also applies this limit before the shuffle, so each task shuffles at most k rows for a frequent substring.
    rank = row_number().over(Window.partitionBy("hash", "query").orderBy("entry_no"))
    top_candidates = candidates.select("query", rank.alias("place"), "entry_no").filter(
        f"place <= {k}"
    )
    hits = materialize(top_candidates.join(queries, "query", "left_semi"))
    return lookup_join(
        hits,
        clustered.filter_by_keys(index.entries.drop("dept"), hits, "entry_no"),
        ["entry_no"],
    )


def _explode_query_tiles(queries: DataFrame) -> DataFrame:
    """Explode each ``query`` into one row per tile. Tiles are contiguous, except that the last shifts left to fit."""
    offsets = expr(
        "transform(sequence(0, length(bytes) - 1, width), at -> least(at, length(bytes) - width))"
    )
    return (
        queries.withColumn("bytes", col("query").cast("binary"))
        .withColumn("width", gram_width(length("bytes")))
        .withColumn("offset", explode(offsets))
        .selectExpr(
            *queries.columns, "offset", "substring(bytes, offset + 1, width) AS gram"
        )
    )
