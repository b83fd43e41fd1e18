"""Deduplication that keeps the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key, with nulls sorting lowest.

    This uses an aggregate rather than a window: partial aggregation before the shuffle handles
    arbitrary key skew, and the same code works on streams. If set, ``count_col`` names an extra
    column with the number of input rows per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    latest_df = df.groupBy(*keys).agg(
        latest_row.alias("_winner"), F.count("*").alias("_rows")
    )
    columns = [name if name in keys else f"_winner.{name}" for name in df.columns]
    if count_col:
        columns.append(F.col("_rows").alias(count_col))
    return latest_df.select(*columns)


def pack_with_sort_keys(value: Column, *order_by: Column | str) -> Column:
    """Build a struct of the sort keys and value, so that ``max(...)["value"]`` is the latest non-null value."""
    return F.when(value.isNotNull(), F.struct(*order_by, value.alias("value")))
