"""Distributed row numbers and running totals over a global sort order.

An unpartitioned window runs in a single task. This module instead range-partitions the data with a
sort, processes each partition independently, and combines only the per-partition totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.columns import create_local_df
from riskloom.workspace import checkpoint


def _sort_into_partitions(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    # Break ties by source partition ID so that a large run of duplicates can span partitions.
    sorted_df = df.orderBy(*order_by, F.spark_partition_id())
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    # The sort resamples its range boundaries on every run, so checkpoint the result before it is read twice.
    return checkpoint(sorted_df.withColumns(position_cols))


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort ``df`` and add ``output_col`` with consecutive row numbers starting at 1."""
    sorted_df = _sort_into_partitions(df, order_by)
    if sorted_df.rdd.getNumPartitions() <= 1:
        return sorted_df.select(*df.columns, (F.col("_position") + 1).alias(output_col))
    partition_stats_df = sorted_df.groupBy("_slice").agg(
        F.min("_position").alias("first"), F.count("*").alias("rows")
    )
    partition_stats = sorted(partition_stats_df.collect())
    starts = accumulate((stats.rows for stats in partition_stats), initial=1)
    offsets = [
        (stats["_slice"], start - stats.first)
        for stats, start in zip(partition_stats, starts)
    ]
    # The broadcast is bounded at one row per partition and avoids reshuffling the sorted rows.
    joined_df = sorted_df.join(
        F.broadcast(
            create_local_df(df.sparkSession, offsets, "_slice int, _shift long")
        ),
        "_slice",
    )
    return joined_df.select(
        *df.columns, (F.col("_position") + F.col("_shift")).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group running total (including the current row) and a group total for each of ``value_cols``.

    The new columns are ``<column>_running`` and ``<column>_total``. Groups may be of any size;
    ``group_col`` and ``value_cols`` must not contain nulls.
    """
    sorted_df = _sort_into_partitions(df, [group_col, *order_by])
    partition_window = Window.partitionBy(group_col, "_slice")
    running_window = partition_window.orderBy("_position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    if sorted_df.rdd.getNumPartitions() <= 1:
        return sorted_df.coalesce(1).select(
            *df.columns,
            *(
                F.sum(name).over(running_window).alias(f"{name}_running")
                for name in value_cols
            ),
            *(
                F.sum(name).over(partition_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )

    group_window = Window.partitionBy(group_col)
    partition_sums = sorted_df.groupBy(group_col, "_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = partition_sums.select(
        group_col,
        "_slice",
        *(
            (F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)).alias(
                f"{name}_carried"
            )
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    local_totals = sorted_df.withColumns(
        {f"{name}_local": F.sum(name).over(running_window) for name in value_cols}
    )
    return local_totals.join(offsets_df, [group_col, "_slice"]).select(
        *df.columns,
        *(
            (F.col(f"{name}_carried") + F.col(f"{name}_local")).alias(f"{name}_running")
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with row numbers starting at 1 within each group. Groups may be of any size."""
    numbered_df = with_running_totals(
        df.withColumn("_one", F.lit(1)), group_col, order_by, ["_one"]
    )
    return numbered_df.select(*df.columns, F.col("_one_running").alias(output_col))
