"""Homomorphic document fingerprints over multisets of paragraphs, in pure Spark SQL.

Each paragraph is hashed to a wide vector, and a fingerprint is the lane-wise sum of these vectors modulo 2**32,
following Bellare and Micciancio (1997). Fingerprints are therefore independent of paragraph order and can be updated
incrementally: inserting or deleting a paragraph is an addition or subtraction that does not reread the document. The
vectors have small signed entries, so a fingerprint is also a random projection that supports similarity estimation.

Fingerprints are arrays of 128 integers. They detect accidental changes but do not resist adversarial collisions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

NUM_LANES = 128
_ENTRY_BITS = 16
_LANE_BITS = 32
_LANE_DIGITS = _LANE_BITS // 4


def fingerprint(text: Column) -> Column:
    """Compute a text's fingerprint, treating each non-empty line as a paragraph. Null and empty texts give all zeros."""

    def add_paragraph(acc: Column, digest: Column) -> Column:
        return transform(
            acc,
            lambda total, lane: total
            + shiftright(xxhash64(lane, digest), 64 - _ENTRY_BITS),
        )

    paragraphs = array_remove(split(coalesce(text, lit("")), r"[\r\n]+"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))
    zeros = array_repeat(lit(0).cast("long"), NUM_LANES)
    return transform(aggregate(digests, zeros, add_paragraph), _wrap_to_signed)


def add(left: Column, right: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``right`` into ``left``."""
    return zip_with(left, right, lambda a, b: _wrap_to_signed(a.cast("long") + b))


def subtract(left: Column, right: Column) -> Column:
    """Return the fingerprint after deleting the paragraphs of ``right`` from ``left``."""
    return zip_with(left, right, lambda a, b: _wrap_to_signed(a.cast("long") - b))


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """Estimate the paragraph-level Jaccard similarity, from 0 to 1, with a standard error of about 0.05.

    Returns exactly 1 for equal fingerprints, including those of two empty texts, and 0 if only one text is empty.
    Paragraphs must match exactly, so any edit to a single-paragraph text makes it score like an unrelated text.
    """

    def dot(a: Column, b: Column) -> Column:
        return aggregate(
            zip_with(a, b, lambda x, y: x.cast("double") * y),
            lit(0.0),
            lambda total, x: total + x,
        )

    intersection = dot(left, right)
    estimate = greatest(
        intersection / (dot(left, left) + dot(right, right) - intersection), lit(0.0)
    )
    return when(left == right, 1.0).otherwise(least(estimate, lit(1.0)))


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as 1,024 lowercase hex digits."""
    hex_lanes = transform(
        lanes,
        lambda lane: lpad(F.hex(pmod(lane, lit(2**_LANE_BITS))), _LANE_DIGITS, "0"),
    )
    return lower(array_join(hex_lanes, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint encoded by :func:`to_hex`."""
    hex_lanes = regexp_extract_all(hex_string, lit(f".{{{_LANE_DIGITS}}}"), 0)
    return transform(
        hex_lanes, lambda lane: _wrap_to_signed(conv(lane, 16, 10).cast("long"))
    )


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed independently from each row's text with no shuffle."""
    return docs.withColumn("fingerprint", fingerprint(col("text")))


def combine_fingerprints(fingerprints_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate to one ``fingerprint`` per group, to verify that two copies of a corpus match however they are split."""
    lane_sums = [
        coalesce(F.sum(col("fingerprint")[lane]), lit(0)) for lane in range(NUM_LANES)
    ]
    return fingerprints_df.groupBy(*by).agg(
        array(*map(_wrap_to_signed, lane_sums)).alias("fingerprint")
    )


def _wrap_to_signed(total: Column) -> Column:
    """Reduce a value modulo 2**32 to a signed 32-bit integer."""
    return shiftright(shiftleft(total, 64 - _LANE_BITS), 64 - _LANE_BITS).cast("int")
