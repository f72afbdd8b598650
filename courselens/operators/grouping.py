"""Aggregation on high-cardinality keys, with task sizes that are independent of the table size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, pmod, when, xxhash64, zeroifnull

from courselens.settings import MAX_TASK_ROWS, SHUFFLE_PARTITIONS, ConfigurableLimit

# Expected number of sampled rows per ``MAX_TASK_ROWS`` input rows.
_SAMPLES_PER_TASK = 200
# Above this partition count, shuffle write tasks buffer their rows in memory to sort them.
_BYPASS_MERGE_THRESHOLD = ConfigurableLimit(
    "spark.shuffle.sort.bypassMergeThreshold", 200
)


def choose_partition_count(spark: SparkSession, row_count: float) -> int:
    """Return a multiple of the shuffle partitions that targets ``MAX_TASK_ROWS`` per task, or up to 2x to avoid a sort."""
    shuffle_partitions = SHUFFLE_PARTITIONS.of(spark)
    multiplier = max(
        1, math.ceil(row_count / MAX_TASK_ROWS.of(spark) / shuffle_partitions)
    )
    bypass_multiplier = _BYPASS_MERGE_THRESHOLD.of(spark) // shuffle_partitions
    return shuffle_partitions * (
        bypass_multiplier
        if bypass_multiplier < multiplier <= 2 * bypass_multiplier
        else multiplier
    )


def aggregate_in_slices(
    df: DataFrame,
    group_cols: Sequence[str],
    partition_cols: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Compute ``df.groupBy(*group_cols).agg(*aggregates)``, optimized for groups that mostly have one or two rows.

    Map-side aggregation of such rows saves nothing and holds every key of an input split in memory, so the rows are
    first hash-partitioned by ``partition_cols``, a subset of ``group_cols``. A sample determines the partition count
    and detects hot keys that would skew a partition; only those keys are aggregated before the shuffle. The input is
    read more than once, so pass a materialized DataFrame.
    """
    spark = df.sparkSession
    key_hash = xxhash64(*partition_cols)
    max_task_rows = MAX_TASK_ROWS.of(spark)
    fraction = min(1.0, _SAMPLES_PER_TASK / max_task_rows)
    hash_counts = (
        df.select(*partition_cols)
        .sample(fraction, 0)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    hash_if_hot = when(col("count") > max_task_rows * fraction / 2, col("hash"))
    sample_size, hot_hashes = hash_counts.agg(
        zeroifnull(F.sum("count")), collect_list(hash_if_hot)
    ).first()

    num_partitions = choose_partition_count(spark, sample_size / fraction)
    non_skewed = (
        (df.filter(~key_hash.isin(hot_hashes)) if hot_hashes else df)
        .withColumn("_slice", pmod(key_hash, num_partitions).cast("int"))
        .repartitionById(num_partitions, "_slice")
        .groupBy("_slice", *group_cols)
        .agg(*aggregates)
        .drop("_slice")
    )
    return (
        non_skewed.union(
            df.filter(key_hash.isin(hot_hashes)).groupBy(*group_cols).agg(*aggregates)
        )
        if hot_hashes
        else non_skewed
    )
