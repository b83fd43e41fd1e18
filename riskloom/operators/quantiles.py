"""Exact quantiles for columns of any size, without a full sort.

Spark's exact ``percentile`` collects all distinct values of a column in one task. This module first
builds a log-scale histogram to locate the bin containing each target rank. Each subsequent scan
splits only those bins into about 1,000 sub-bins, until a bin is small enough to group by value.
A million rows take two scans and a trillion take four. Only bin counts are shuffled and collected,
and their number does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import finite
from riskloom.operators.columns import create_local_df

QUARTILES = (0.25, 0.5, 0.75)

_BINS_PER_LOG_UNIT = 64
# Ensures that ln(x) + _LOG_OFFSET > 0 for every positive double x.
_LOG_OFFSET = 746
_REFINEMENT_BINS = 1024
_SMALL_BIN_ROWS = 16_384


class _Bin(NamedTuple):
    """A histogram bin with ``rows`` values in ``[low, high]``. ``below`` counts the values less than ``low``."""

    column: str
    low: float
    high: float
    below: int
    rows: int


def _find_bin_for_rank(
    rank: int, column: str, histogram: pd.DataFrame, rank_offset: int = 0
) -> _Bin:
    counts = histogram["rows"].to_numpy()
    cumulative_counts = rank_offset + counts.cumsum()
    idx = int(np.searchsorted(cumulative_counts, rank, side="right"))
    low = float(histogram["low"].iat[idx])
    high = float(histogram["high"].iat[idx])
    return _Bin(
        column, low, high, int(cumulative_counts[idx] - counts[idx]), int(counts[idx])
    )


def _histograms(
    values_df: DataFrame, group_col: str, bin_expr: Column
) -> dict[int, pd.DataFrame]:
    bins_df = values_df.groupBy(group_col, bin_expr.alias("bin")).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("rows"),
    )
    return dict(
        iter(
            bins_df.drop("bin")
            .toArrow()
            .to_pandas()
            .sort_values("low")
            .groupby(group_col)
        )
    )


class SortedColumns:
    """Order statistics for the finite values of numeric columns. ``rows`` is the table's row count.

    The table is scanned several times, so materialize it first if it is expensive to compute.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        small_bin_rows: int = _SMALL_BIN_ROWS,
    ):
        self._df = df
        self._small_bin_rows = small_bin_rows
        value = F.col("value")
        log_bin = F.ceil((F.log(F.abs(value)) + _LOG_OFFSET) * _BINS_PER_LOG_UNIT)
        signed_bin = (
            F.when(value > 0, log_bin).when(value < 0, -log_bin).when(value == 0, 0)
        )
        histograms = (
            _histograms(self._values(columns), "column_no", signed_bin)
            if columns
            else {}
        )
        self.rows = int(histograms[0]["rows"].sum()) if histograms else 0
        finite_histograms = {
            columns[idx]: histogram.dropna() for idx, histogram in histograms.items()
        }
        self._histograms = {
            column: histogram
            for column, histogram in finite_histograms.items()
            if len(histogram)
        }

    def _values(self, columns: Sequence[str]) -> DataFrame:
        exploded = F.posexplode(F.array(*columns)).alias("column_no", "value")
        return self._df.select(exploded).withColumn(
            "value", finite(F.col("value").cast("double"))
        )

    def count(self, column: str) -> int:
        """Return the number of finite values in a column."""
        return (
            int(self._histograms[column]["rows"].sum())
            if column in self._histograms
            else 0
        )

    def extremes(self, column: str) -> tuple[float, float]:
        """Return the minimum and maximum of a column, which must have at least one finite value."""
        histogram = self._histograms[column]
        return float(histogram["low"].iat[0]), float(histogram["high"].iat[-1])

    def at_ranks(
        self, ranks: Mapping[str, Iterable[int]]
    ) -> dict[str, dict[int, float]]:
        """Return the values at the given zero-based ranks, keyed by column and rank."""
        bins = {
            (column, rank): _find_bin_for_rank(rank, column, self._histograms[column])
            for column, target_ranks in ranks.items()
            for rank in target_ranks
        }
        while unresolved_bins := sorted(
            {bin_ for bin_ in bins.values() if bin_.low < bin_.high}
        ):
            refined_histograms = dict(
                zip(unresolved_bins, self._refine(unresolved_bins), strict=True)
            )
            for (column, rank), bin_ in bins.items():
                if bin_ in refined_histograms:
                    bins[column, rank] = _find_bin_for_rank(
                        rank, column, refined_histograms[bin_], bin_.below
                    )
        values = {column: {} for column in ranks}
        for (column, rank), bin_ in bins.items():
            values[column][rank] = bin_.low
        return values

    def _refine(self, bins: Sequence[_Bin]) -> list[pd.DataFrame]:
        columns = sorted({bin_.column for bin_ in bins})
        ranges_df = create_local_df(
            self._df.sparkSession,
            [
                (idx, columns.index(bin_.column), bin_.low, bin_.high, bin_.rows)
                for idx, bin_ in enumerate(bins)
            ],
            "range_no int, column_no int, start double, end double, size long",
        )
        value = F.col("value")
        start = F.col("start")
        end = F.col("end")
        # There is at most one range per target rank, so the broadcast size is bounded.
        in_range_df = (
            self._values(columns)
            .join(F.broadcast(ranges_df), "column_no")
            .where(value.between(start, end))
        )
        equal_width_bin = F.floor((value - start) / (end - start) * _REFINEMENT_BINS)
        refined_bin = F.when(F.col("size") <= self._small_bin_rows, value).otherwise(
            equal_width_bin
        )
        histograms = _histograms(in_range_df, "range_no", refined_bin)
        return [histograms[idx] for idx in range(len(bins))]

    def quantiles(self, probabilities: Sequence[float]) -> dict[str, list[float]]:
        """Return linearly interpolated quantiles for each column that has finite values."""
        positions = {
            column: [p * (self.count(column) - 1) for p in probabilities]
            for column in self._histograms
        }
        values = self.at_ranks(
            {column: bracketing_ranks(targets) for column, targets in positions.items()}
        )
        return {
            column: [interpolate(values[column], pos) for pos in targets]
            for column, targets in positions.items()
        }


def bracketing_ranks(positions: Iterable[float]) -> set[int]:
    """Return the floor and ceiling ranks that :func:`interpolate` needs for these positions."""
    return {
        rank
        for position in positions
        for rank in (math.floor(position), math.ceil(position))
    }


def interpolate(values: Mapping[int, float], position: float) -> float:
    """Linearly interpolate the value at a fractional position from the two nearest ranks."""
    lower = values[math.floor(position)]
    upper = values[math.ceil(position)]
    weight = position % 1
    return lower if lower == upper else (1 - weight) * lower + weight * upper
