"""Convert chat logs into training texts using only Spark SQL.

A service that logs every request stores the conversation again on each new turn, so early turns would be
overrepresented in training. To deduplicate these snapshots, each turn gets a rolling hash of the conversation up to
that turn. An anti-join then drops any conversation whose full hash matches a proper prefix of another, before
rendering. Deduplication uses only digests; the texts are shuffled once, for rendering.

Input rows have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows with a null ``conv_id``
are dropped and duplicate rows count once. A null role defaults to ``unknown`` and a null text to the empty string.
Turns are ordered by turn number, which may have gaps, with nulls first and ties broken by digest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    bit_xor,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    flatten,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from courselens.operators.joins import lookup_join
from courselens.operators.windows import (
    WindowAggregate,
    with_window_aggregates,
    running_count,
)
from courselens.sources.scratch import freeing_shuffles, materialize_as_parquet

_TURN_KEY_COLUMNS = ["conv_id", "turn", "digest"]
_DIGEST_BYTES = 16
_PREFIX_HASH_COLUMNS = ["prefix_high", "prefix_low"]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters before a turn's role, between its role and text, and after its text, plus the role to train on.

    The defaults are the ChatML markers.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


CHAT_ML = ChatTemplate()


def format_chats(
    log_df: DataFrame, template: ChatTemplate = CHAT_ML, turns_per_part: int = 1000
) -> DataFrame:
    """Render the conversations that are not a prefix of a longer one, keeping the smallest id among duplicates.

    Texts are not truncated or modified. An empty log produces no rows. So that no task has to collect an entire
    conversation, transcripts longer than ``turns_per_part`` turns are split across rows. These parts are slices of
    one text, not standalone examples; :func:`merge_transcript_parts` gives the same transcripts for any part size.

    Returns:
        ``conv_id``; the zero-based ``part``; ``copies``, the number of times the full conversation was logged; the
        part's ``n_turns`` and ``text``; ``trained_spans``, the zero-based, end-exclusive ``(start, end)`` code point
        ranges of the trained role's texts and closing markers; ``has_markers``, set if a turn contains template
        markers and could be parsed as several turns; the part's ``offset`` in its transcript; and ``is_last``.
    """
    turns_df = _add_turn_digests(log_df)
    template_length = len(template.opening + template.separator + template.closing)
    part_index = expr(f"(position - 1) DIV {turns_per_part}")
    with freeing_shuffles(log_df.sparkSession):
        prefixes_df = _compute_prefix_hashes(
            turns_df.withColumn(
                "size", length("role") + length("text") + template_length
            )
        )
        # Few turns fall beyond the first part, so this lookup table is rarely large enough to force a shuffle of the texts.
        overflow_turns_df = prefixes_df.select(
            *_TURN_KEY_COLUMNS, part_index.alias("part"), "offset"
        ).filter("part > 0")
        part_lookup_df = materialize_as_parquet(
            overflow_turns_df.hint("rebalance"), "continued-turns"
        )
    exploded_df = _find_maximal_conversations(prefixes_df).withColumn(
        "part", explode(sequence(lit(0), part_index))
    )
    parts_df = exploded_df.select(
        "conv_id", "copies", "part", (col("part") == part_index).alias("is_last")
    )

    part_turns_df = lookup_join(turns_df, part_lookup_df, _TURN_KEY_COLUMNS).fillna(
        0, ["part", "offset"]
    )
    sorted_turns = sort_array(
        collect_set(struct("turn", "digest", "role", "text"))
    ).alias("turns")
    grouped_df = (
        part_turns_df.join(parts_df, ["conv_id", "part"])
        .groupBy(parts_df.columns)
        .agg(sorted_turns, expr("min(offset) offset"))
    )
    n_turns = size("turns").alias("n_turns")
    return grouped_df.select(
        "conv_id",
        "part",
        "copies",
        n_turns,
        *_render_transcript_columns(template),
        "offset",
        "is_last",
    )


def merge_transcript_parts(chats_df: DataFrame) -> DataFrame:
    """Merge the parts from :func:`format_chats` into one row per transcript, which must fit in one task's memory."""
    spans_sql = "transform(trained_spans, span -> struct(int(span.start + offset) AS start, int(span.end + offset) AS end))"
    sorted_parts = sort_array(
        collect_list(struct("part", "text", expr(spans_sql).alias("spans")))
    )
    return chats_df.groupBy("conv_id", "copies").agg(
        F.sum("n_turns").alias("n_turns"),
        array_join(sorted_parts["text"], "").alias("text"),
        flatten(sorted_parts["spans"]).alias("trained_spans"),
        bool_or("has_markers").alias("has_markers"),
    )


def _add_turn_digests(log_df: DataFrame) -> DataFrame:
    turns_df = log_df.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", "role", "text"
    )
    digest = substring(
        unhex(sha2(concat_ws(":", length("role"), "role", "text"), 256)),
        1,
        _DIGEST_BYTES,
    )
    return turns_df.fillna({"role": "unknown", "text": ""}).withColumn("digest", digest)


def _compute_prefix_hashes(turns_df: DataFrame) -> DataFrame:
    """Hash each prefix as the XOR of its turns' (position, digest) hashes, so the work can be partitioned by range."""
    digests_df = materialize_as_parquet(
        turns_df.select(*_TURN_KEY_COLUMNS, "size").distinct(), "turn-digests"
    )
    numbered_df = with_window_aggregates(
        digests_df,
        ["conv_id"],
        position=running_count("turn", "digest"),
        length=running_count(),
    )
    rolling_hashes = {
        name: WindowAggregate(
            bit_xor, xxhash64(lit(name), "position", "digest"), ("position",)
        )
        for name in _PREFIX_HASH_COLUMNS
    }
    positions_df = materialize_as_parquet(numbered_df, "turn-positions")
    prefixes_df = with_window_aggregates(
        positions_df,
        ["conv_id"],
        **rolling_hashes,
        end=WindowAggregate(F.sum, "size", ("position",)),
    )
    return materialize_as_parquet(
        prefixes_df.withColumn("offset", expr("end - size")).drop("end", "size"),
        "prefixes",
    )


def _find_maximal_conversations(prefixes_df: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of another. Both join sides are deduplicated to avoid skew on common prefixes."""
    join_keys = ["position", *_PREFIX_HASH_COLUMNS]
    by_full_hash = prefixes_df.filter("position = length").groupBy(*join_keys)
    deduplicated_df = by_full_hash.agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("copies")
    )
    return deduplicated_df.join(
        prefixes_df.filter("position < length").select(*join_keys).distinct(),
        join_keys,
        "left_anti",
    )


def _render_transcript_columns(template: ChatTemplate) -> list[Column]:
    def render_header(turn: Column) -> Column:
        return concat(lit(template.opening), turn["role"], lit(template.separator))

    def render_body(turn: Column) -> Column:
        return concat(turn["text"], lit(template.closing))

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(render_header(turn))
        end = start + length(render_body(turn))
        appended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn["role"] == template.trained_role, appended_spans).otherwise(
            acc["spans"]
        )
        return struct(end.alias("length"), spans.alias("spans"))

    def contains_marker(turn: Column) -> Column:
        markers = [
            marker.strip() or marker for marker in (template.opening, template.closing)
        ]
        checks = [("role", template.separator), *product(("role", "text"), markers)]
        return reduce(
            or_,
            [turn[field].contains(marker) for field, marker in checks if marker],
            lit(False),
        )

    initial_acc = expr(
        "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
    )
    return [
        array_join(
            transform(
                "turns", lambda turn: concat(render_header(turn), render_body(turn))
            ),
            "",
        ).alias("text"),
        aggregate("turns", initial_acc, accumulate_spans)["spans"].alias(
            "trained_spans"
        ),
        exists("turns", contains_marker).alias("has_markers"),
    ]
