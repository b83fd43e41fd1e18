"""Fit imputation and scaling parameters for numeric columns on training data."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.quantiles import SortedColumns, interpolate, bracketing_ranks


class Scale(NamedTuple):
    """Fitted centring and scaling parameters. Both are ``None`` if there were no values to fit on."""

    centre: float | None
    spread: float | None

    def apply(self, value: Column) -> Column:
        """Return ``(value - centre) / spread``."""
        return (value - F.lit(self.centre).cast("double")) / F.lit(self.spread).cast(
            "double"
        )


def fit_medians(train_df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, or 0 if it has no finite values."""
    medians = SortedColumns(train_df, columns).quantiles([0.5])
    return {name: medians.get(name, [0.0])[0] for name in columns}


class _ImputedColumn(NamedTuple):
    """Maps ranks in a median-imputed column to positions in the original column.

    Imputed values all sort to the middle, so each rank maps to either the median or a rank in the
    original column. This avoids a second set of scans to compute the quartiles after imputation.
    """

    rows: int
    present: int

    @property
    def median_position(self) -> float:
        return (self.present - 1) / 2

    @property
    def quartile_positions(self) -> tuple[float, float]:
        return 0.25 * (self.rows - 1), 0.75 * (self.rows - 1)

    def unfilled_position(self, imputed_rank: int) -> float:
        missing_count = self.rows - self.present
        midpoint = self.present // 2
        if imputed_rank < midpoint:
            return imputed_rank
        return (
            self.median_position
            if imputed_rank < midpoint + missing_count
            else imputed_rank - missing_count
        )

    def ranks_needed(self) -> set[int]:
        original_positions = map(
            self.unfilled_position, bracketing_ranks(self.quartile_positions)
        )
        return bracketing_ranks([self.median_position, *original_positions])

    def scale(self, values: dict[int, float]) -> Scale:
        ranks = bracketing_ranks(self.quartile_positions)
        imputed_values = {
            rank: interpolate(values, self.unfilled_position(rank)) for rank in ranks
        }
        q1, q3 = (
            interpolate(imputed_values, position)
            for position in self.quartile_positions
        )
        return Scale(interpolate(values, self.median_position), (q3 - q1) or 1.0)


def fit_robust_scales(train_df: DataFrame, columns: Sequence[str]) -> dict[str, Scale]:
    """Fit each column's exact median and its interquartile range (IQR) after median imputation.

    An IQR of 0 is replaced with 1, and a column with no finite values is centred on 0.
    """
    order_stats = SortedColumns(train_df, columns)
    imputed = {
        name: _ImputedColumn(order_stats.rows, order_stats.count(name))
        for name in columns
        if order_stats.count(name)
    }
    values = order_stats.at_ranks(
        {name: column.ranks_needed() for name, column in imputed.items()}
    )
    return {
        name: imputed[name].scale(values[name]) if name in imputed else Scale(0.0, 1.0)
        for name in columns
    }


def fit_standard_and_minmax_scales(
    train_df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[Scale, Scale]]:
    """Fit standard (mean, population stddev) and min-max (minimum, range) scaling parameters per column.

    Constant columns use a divisor of 1.
    """
    numeric_df = train_df.select(*(F.col(name).cast("double") for name in columns))
    stats = numeric_df.agg(
        *(
            F.array(F.avg(name), F.stddev_pop(name), F.min(name), F.max(name)).alias(
                name
            )
            for name in columns
        )
    ).first()
    scales = {}
    for name, (mean, stddev, low, high) in stats.asDict().items():
        unit_scale = Scale(low, 1.0)
        scales[name] = (
            (unit_scale, unit_scale)
            if low == high
            else (Scale(mean, stddev or 1.0), Scale(low, high - low))
        )
    return scales
