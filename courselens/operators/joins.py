"""Skew-resistant joins for data in which one course, instructor or page accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from courselens.settings import MAX_BROADCAST_BYTES, SHUFFLE_PARTITIONS
from courselens.sources.scratch import materialize_as_parquet

# One bucket per bit of a long, so that a set of salts fits in a bitmask.
_SALT_BUCKETS = 64
# Size of one Bloom filter word in a broadcast table.
_BYTES_PER_WORD = 48


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, using null-safe equality.

    Adaptive query execution (AQE) splits a skewed partition into multiple tasks, but only if both sides of the join
    come directly from a shuffle and no downstream step relies on the join's partitioning. That does not hold in the
    common case of a table aggregated on the join key. Also joining on an internal hash column ensures both conditions.

    When AQE skew handling is unavailable, as in streaming queries, the lookup table is broadcast if it is within the
    size limit. Otherwise the join key is salted.

    Args:
        on: the join key columns, which must have the same types on both sides.
        how: 'left', 'inner', 'left_semi' or 'left_anti'.
    """
    key_aliases = {key: f"_table_{key}" for key in on}
    left = df.withColumn("_row_hash", xxhash64(*on))
    right = lookup_df.withColumn("_table_hash", xxhash64(*on)).withColumnsRenamed(
        key_aliases
    )
    if not _is_skew_join_enabled(df):
        left, right = (
            (left, broadcast(right))
            if _fits_broadcast(lookup_df)
            else _salt_join_inputs(left, right)
        )
    join_condition = " AND ".join(
        [
            "_row_hash = _table_hash",
            *(f"`{key}` <=> `{key_aliases[key]}`" for key in on),
        ]
    )
    return left.join(right, expr(join_condition), how).drop(
        "_row_hash", "_table_hash", *key_aliases.values()
    )


def join_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
    having: str,
    id_col: str,
    how: str = "left",
) -> DataFrame:
    """Join each row to its group's aggregates, for the groups that satisfy the ``having`` condition.

    Rows are salted by ``id_col``. Each group records its rows' salts in a bitmask and is replicated only for those
    salts, so a skewed group is spread across tasks without inflating the many groups of one or two rows.
    """
    salted = df.withColumn("_salt", pmod(F.hash(id_col), lit(_SALT_BUCKETS)))
    groups = (
        salted.groupBy(*group_cols)
        .agg(*aggregates, expr("bit_or(shiftleft(1L, _salt)) AS _drawn"))
        .filter(having)
    )
    all_salts = expr(f"explode(sequence(0, {_SALT_BUCKETS - 1}))")
    replicated = (
        groups.withColumn("_salt", all_salts)
        .filter("getbit(_drawn, _salt) = 1")
        .drop("_drawn")
    )
    return lookup_join(salted, replicated, [*group_cols, "_salt"], how).drop("_salt")


def apply_bloom_filter(df: DataFrame, keys: DataFrame, hash_col: str) -> DataFrame:
    """Drop most rows whose 64-bit hash is not in ``keys``, without shuffling ``df``. Matching rows are always kept.

    Each key sets two bits in a Bloom filter whose size is capped by ``MAX_BROADCAST_BYTES``, regardless of the number
    of keys.
    """
    num_words = max(1, MAX_BROADCAST_BYTES.of(df.sparkSession) // _BYTES_PER_WORD)
    word_index = pmod(hash_col, lit(num_words)).alias("_word")
    bitmask = expr(
        f"shiftleft(1L, int({hash_col} >> 58)) | shiftleft(1L, int({hash_col} >> 52))"
    )
    bloom_filter = keys.groupBy(word_index).agg(bit_or(bitmask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "_word")
    return joined.filter(bitmask.bitwiseAND(col("_bits")) == bitmask).select(df.columns)


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = 500
) -> DataFrame:
    """Inner join on keys that may be skewed on both sides, where a single key can produce a very large output.

    AQE detects skew from input size and misses this case. The rows of such a key are therefore hashed into buckets of
    about ``tile_rows`` on each side, and each bucket pair (tile) becomes its own join key. Both sides are read twice.
    """

    def count_buckets(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.groupBy(*on)
            .agg(ceil(count("*") / tile_rows).alias(count_col))
            .filter(col(count_col) > 1)
        )

    bucket_counts = materialize_as_parquet(
        count_buckets(left, "_left").join(
            count_buckets(right, "_right"), list(on), "full"
        ),
        "tiles",
    )

    def assign_tiles(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> DataFrame:
        return (
            lookup_join(df, bucket_counts, on)
            .fillna(1, [bucket_col, other_bucket_col])
            .withColumn(bucket_col, pmod(xxhash64(*df.columns), col(bucket_col)))
            .withColumn(
                other_bucket_col, expr(f"explode(sequence(0L, {other_bucket_col} - 1))")
            )
            .repartition(SHUFFLE_PARTITIONS.of(df.sparkSession), *on, "_left", "_right")
        )

    joined = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left").hint("merge"), [*on, "_left", "_right"]
    )
    return joined.drop("_left", "_right")


def _salt_join_inputs(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Salt the key hash of each left row, and replicate each right row once per salt."""
    row_salt = pmod(F.hash(*left.columns), lit(_SALT_BUCKETS))
    salted_hashes = transform(
        sequence(lit(0), lit(_SALT_BUCKETS - 1)),
        lambda salt: xxhash64("_table_hash", salt),
    )
    return (
        left.withColumn("_row_hash", xxhash64("_row_hash", row_salt)),
        right.withColumn("_table_hash", explode(salted_hashes)).hint("merge"),
    )


def _is_skew_join_enabled(df: DataFrame) -> bool:
    conf_keys = ("spark.sql.adaptive.enabled", "spark.sql.adaptive.skewJoin.enabled")
    return not df.isStreaming and all(
        df.sparkSession.conf.get(key).lower() == "true" for key in conf_keys
    )


def _fits_broadcast(df: DataFrame) -> bool:
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES.of(df.sparkSession)
