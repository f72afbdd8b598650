"""Parquet tables clustered by a single key for fast lookups.

Each file holds one key range in small, sorted row groups. Min/max statistics prune nearly all row groups for a point
lookup, and a Bloom filter does the same for scattered or absent keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from courselens.operators.joins import lookup_join
from courselens.settings import LOOKUP_GROUP_ROWS

# Up to this many keys are pushed down as an IN filter. Above it, a semi join gives the same rows with a full scan.
_MAX_PUSHDOWN_KEYS = 1000


def write_clustered(df: DataFrame, path: str, key: str, *sort_cols: str) -> DataFrame:
    """Write the rows clustered by ``key`` and read them back. ``sort_cols`` let a hot key span several files."""
    parquet_options = {
        "parquet.block.row.count.limit": LOOKUP_GROUP_ROWS.of(df.sparkSession),
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        # Parquet omits the Bloom filter for dictionary-encoded columns.
        f"parquet.enable.dictionary#{key}": "false",
    }
    df.repartitionByRange(key, *sort_cols).sortWithinPartitions(
        key, *sort_cols
    ).write.options(**parquet_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def filter_by_keys(table: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a clustered table whose key is in ``lookup_df``, which may be evaluated twice."""
    keys = lookup_df.select(key).dropna().distinct()
    key_values = [value for (value,) in keys.take(_MAX_PUSHDOWN_KEYS + 1)]
    return (
        table.filter(col(key).isin(key_values))
        if len(key_values) <= _MAX_PUSHDOWN_KEYS
        else lookup_join(table, keys, [key], "left_semi")
    )
