"""Skew-safe window functions and row numbering that never process an unbounded group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from courselens.operators.joins import lookup_join
from courselens.settings import MAX_GROUP_ROWS
from courselens.sources.scratch import materialize, write_with_metrics

# The frequency sketch gives exact row counts as long as its capacity covers every partition.
_MAX_PARTITIONS = 1_000_000
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate with SQL's default frame.

    Attributes:
        combine: ``F.sum``, ``F.min`` or ``F.max``: an aggregate that can be applied to its own partial results.
        value: the column or expression to aggregate.
        order: the sort columns (ascending, nulls first). The frame extends through the current row and its
            ties. If empty, the frame is the whole group.
    """

    combine: Callable[[Column | str], Column]
    value: Column | str
    order: tuple[str, ...] = ()


def running_count(*order_cols: str) -> WindowAggregate:
    """Build a running count: the row number if the ordering has no ties, or the group size if there is no ordering."""
    return WindowAggregate(F.sum, lit(1), order_cols)


def fits_one_task(spark: SparkSession, row_count: int) -> bool:
    """Return whether the row count is low enough that no group of the rows, or of their aggregates, needs splitting."""
    return row_count <= MAX_GROUP_ROWS.of(spark)


def materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize the DataFrame and check, in the same pass, whether it fits in a single task."""
    materialized_df, metrics = write_with_metrics(df, materialize)
    return materialized_df, fits_one_task(df.sparkSession, metrics["count"])


def materialize_with_window_aggregates(
    df: DataFrame, group_cols: Sequence[str], **windows: WindowAggregate
) -> DataFrame:
    """Materialize the DataFrame, then apply :func:`with_window_aggregates`."""
    materialized_df, is_small = materialize_and_check_size(df)
    return with_window_aggregates(materialized_df, group_cols, is_small, **windows)


def with_window_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    known_small: bool = False,
    **windows: WindowAggregate,
) -> DataFrame:
    """Add a column for each window aggregate, partitioned by ``group_cols``.

    Groups of up to ``MAX_GROUP_ROWS`` rows use a plain window. Larger groups are range-partitioned and processed in
    parallel. The input is read more than once, so pass a stored or materialized DataFrame. If ``group_cols`` is
    empty, all rows form one group and are materialized here. Pass the flag from :func:`materialize_and_check_size`
    as ``known_small`` to skip skew detection and materialization for small inputs.
    """
    if known_small:
        return _apply_plain_windows(df, group_cols, windows)
    if not group_cols:
        return materialize_with_window_aggregates(
            df.withColumn("_all", lit(0)), ["_all"], **windows
        ).drop("_all")
    max_rows = MAX_GROUP_ROWS.of(df.sparkSession)
    hot_keys_df = (
        df.groupBy(*group_cols)
        .agg(count("*").alias("_size"))
        .filter(f"_size > {max_rows}")
        .drop("_size")
    )
    if hot_keys_df.isEmpty():
        return _apply_plain_windows(df, group_cols, windows)
    hot_keys_df = materialize(hot_keys_df)
    unskewed_df = _apply_plain_windows(
        lookup_join(df, hot_keys_df, group_cols, "left_anti"), group_cols, windows
    )
    return unskewed_df.unionByName(
        _apply_skewed_windows(
            materialize(lookup_join(df, hot_keys_df, group_cols, "left_semi")),
            group_cols,
            windows,
        )
    )


def number_rows(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    known_small: bool = False,
) -> DataFrame:
    """Add consecutive row numbers. The ordering must have no ties. With ``known_small``, a single task is used."""
    if known_small:
        return df.coalesce(1).withColumn(
            output_col,
            F.row_number().over(Window.orderBy(*order_cols)) + expr(f"{start - 1}L"),
        )
    return number_and_count(df, order_cols, output_col, start)[0]


def number_and_count(
    df: DataFrame, order_cols: Sequence[Column | str], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Return the numbered rows and the total row count.

    Each sorted range partition is numbered by its own task. Partition sizes are collected as observed metrics
    during the write and determine each partition's starting offset.
    """
    partitioned_df, metrics = write_with_metrics(
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {
                "_range": spark_partition_id(),
                "_id": monotonically_increasing_id() % 2**_ROW_BITS,
            }
        ),
        materialize,
        sizes=expr(f"approx_top_k(_range, {_MAX_PARTITIONS}, {_MAX_PARTITIONS})"),
    )
    row_number = _partition_offset(dict(metrics["sizes"]), start) + col("_id")
    return (
        partitioned_df.withColumn(output_col, row_number).drop("_range", "_id"),
        metrics["count"],
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of an integer column over all preceding rows. The ordering must have no ties.

    Uses range partitioning like :func:`number_rows`, and collects one total per partition to the driver.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_cols).withColumn("_range", spark_partition_id())
    )
    offset = _partition_offset(
        dict(partitioned_df.groupBy("_range").agg(F.sum(value_col)).collect()), 0
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.withColumn(
        output_col, offset + F.sum(value_col).over(running_window) - col(value_col)
    ).drop("_range")


def _partition_offset(totals: dict[int, int], initial: int) -> Column:
    offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))),
        initial=initial,
    )
    return expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")


def _apply_plain_windows(
    df: DataFrame, group_cols: Sequence[str], windows: dict[str, WindowAggregate]
) -> DataFrame:
    group_window = Window.partitionBy(*group_cols)
    return df.withColumns(
        {
            name: agg.combine(agg.value).over(group_window.orderBy(*agg.order))
            for name, agg in windows.items()
        }
    )


def _apply_skewed_windows(
    df: DataFrame, group_cols: Sequence[str], windows: dict[str, WindowAggregate]
) -> DataFrame:
    """Pre-aggregate to one row per group and sort key, so that ties cannot cause skew, then join the results back."""
    result_df = df
    for order_cols in dict.fromkeys(agg.order for agg in windows.values()):
        same_order_windows = {
            name: agg for name, agg in windows.items() if agg.order == order_cols
        }
        partials_df = df.groupBy(*group_cols, *order_cols).agg(
            *[
                agg.combine(agg.value).alias(name)
                for name, agg in same_order_windows.items()
            ]
        )
        result_df = lookup_join(
            result_df,
            (
                _parallel_prefix_scan(
                    partials_df, group_cols, order_cols, same_order_windows
                )
                if order_cols
                else partials_df
            ),
            [*group_cols, *order_cols],
        )
    return result_df


def _parallel_prefix_scan(
    partials_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    windows: dict[str, WindowAggregate],
) -> DataFrame:
    """Compute running aggregates in parallel, seeding each range partition with the aggregate of the preceding ones."""
    partitioned_df = materialize(
        partials_df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        partitioned_df.groupBy(*group_cols, "_range")
        .agg(*[agg.combine(name).alias(name) for name, agg in windows.items()])
        .withColumns(
            {
                name: agg.combine(name).over(preceding_window)
                for name, agg in windows.items()
            }
        )
    )
    running_window = Window.partitionBy(*group_cols, "_range").orderBy(
        "_is_step", *order_cols
    )
    return (
        partitioned_df.withColumn("_is_step", lit(True))
        .unionByName(
            seed_df.withColumn("_is_step", lit(False)), allowMissingColumns=True
        )
        .withColumns(
            {
                name: agg.combine(name).over(running_window)
                for name, agg in windows.items()
            }
        )
        .filter("_is_step")
        .drop("_range", "_is_step")
    )
