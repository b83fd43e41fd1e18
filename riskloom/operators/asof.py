"""As-of (point-in-time) aggregation: aggregate each key's facts strictly before a given timestamp.

Joining every probe to all earlier facts for its key is quadratic in the rows per key. Instead, probes
and facts are unioned into one timeline, and each probe takes the running aggregates at its position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.operators.columns import union_all
from riskloom.operators.joins import HotKeys, skew_join
from riskloom.workspace import materialize


@dataclass(frozen=True)
class Measures:
    """Fact columns to aggregate with sum or max. Both ignore nulls and support partial aggregation."""

    sums: Sequence[str]
    maxima: Sequence[str]

    @property
    def names(self) -> list[str]:
        """The names of all measure columns."""
        return [*self.sums, *self.maxima]

    def _merge(self, name: str) -> Column:
        return F.sum(name) if name in self.sums else F.max(name)

    def merged(self) -> list[Column]:
        """Return an aggregate expression for each measure, aliased to its column name."""
        return [self._merge(name).alias(name) for name in self.names]

    def merged_over(self, window: WindowSpec) -> dict[str, Column]:
        """Return each measure's aggregate over ``window``, keyed by column name."""
        return {name: self._merge(name).over(window) for name in self.names}


def aggregate_as_of(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    measures: Measures,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add to each probe the aggregated measures of facts with the same key and a strictly earlier ``time_col``.

    Both DataFrames must have the ``key`` and ``time_col`` columns. The measures are null for a probe with a
    null timestamp or no earlier facts. Facts with a null timestamp are ignored.
    """
    if hot is None:
        hot = HotKeys(probes.select(key).union(facts.select(key)), [key])
    facts = facts.select(key, time_col, *measures.names)
    if not hot:
        return _aggregate_single_window(probes, facts, key, time_col, measures)
    is_hot = hot.matches()
    non_hot_df = _aggregate_single_window(
        probes.filter(~is_hot), facts.filter(~is_hot), key, time_col, measures
    )
    return non_hot_df.unionByName(
        _aggregate_bucketed_by_day(
            probes.filter(is_hot), facts.filter(is_hot), key, time_col, measures
        )
    )


def _aggregate_single_window(
    probes: DataFrame, facts: DataFrame, key: str, time_col: str, measures: Measures
) -> DataFrame:
    """Aggregate with one shuffle and one sorted pass, for keys whose rows fit in a single task."""
    payload_cols = [name for name in probes.columns if name not in (key, time_col)]
    timeline = union_all(
        [probes.select(key, time_col, F.struct(*payload_cols).alias("_probe")), facts]
    )
    is_fact = F.col("_probe").isNull()
    # Null timestamps sort first for probes and last for facts; on ties, probes sort before facts.
    sort_keys = (
        is_fact & F.col(time_col).isNull(),
        F.asc_nulls_first(time_col),
        is_fact,
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregated_df = timeline.withColumns(measures.merged_over(running_window)).filter(
        ~is_fact
    )
    return aggregated_df.select(key, time_col, "_probe.*", *measures.names).select(
        *probes.columns, *measures.names
    )


def _aggregate_bucketed_by_day(
    probes: DataFrame, facts: DataFrame, key: str, time_col: str, measures: Measures
) -> DataFrame:
    """Aggregate keys of any size: each window partition holds one row per day or per timestamp within a day.

    Rows are first pre-aggregated by timestamp. Each day's timeline then starts with a row that carries
    forward the totals of all earlier days, so a key's days can be processed independently.
    """
    events = union_all(
        [facts, probes.select(key, time_col, F.lit(True).alias("_asked"))]
    )
    preaggregated_df = materialize(
        events.groupBy(key, time_col).agg(
            F.max("_asked").alias("_asked"), *measures.merged()
        )
    )
    timestamp_totals = preaggregated_df.filter(F.isnotnull(time_col)).withColumn(
        "_day", F.col(time_col).cast("date")
    )

    daily_totals = timestamp_totals.groupBy(key, "_day").agg(
        F.max("_asked").alias("_asked"), *measures.merged()
    )
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_totals = (
        daily_totals.withColumns(measures.merged_over(prior_days_window))
        .filter("_asked")
        .drop("_asked")
    )

    day_window = Window.partitionBy(key, "_day").orderBy(F.asc_nulls_first(time_col))
    prior_rows_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    aggregated_df = (
        union_all([timestamp_totals, opening_totals])
        .withColumns(measures.merged_over(prior_rows_window))
        .filter("_asked")
    )
    return skew_join(
        probes, aggregated_df.select(key, time_col, *measures.names), on=[key, time_col]
    )
