"""Box plot statistics, histograms and kernel density estimates, computed without sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import zero_if_null
from riskloom.operators.columns import create_local_df, unpivot_numeric
from riskloom.operators.quantiles import QUARTILES, SortedColumns

_IQR_FENCE_MULTIPLIER = 1.5
# Beyond this many bandwidths, the normal density underflows to 0 in double precision.
_KERNEL_CUTOFF = 39
_NEGLIGIBLE_DENSITY = 1e-12


class BoxPlotStats(NamedTuple):
    """A column's exact quartiles and Tukey fences as constant expressions, null if the column has no values."""

    column: str
    q1: Column
    median: Column
    q3: Column

    @classmethod
    def of(cls, df: DataFrame, column: str) -> BoxPlotStats:
        """Compute the quartiles of ``column``."""
        quartiles = (
            SortedColumns(df, [column]).quantiles(QUARTILES).get(column, [None] * 3)
        )
        return cls(column, *(F.lit(value).cast("double") for value in quartiles))

    @property
    def lower_fence(self) -> Column:
        """Values strictly below this are outliers."""
        return self.q1 - _IQR_FENCE_MULTIPLIER * (self.q3 - self.q1)

    @property
    def upper_fence(self) -> Column:
        """Values strictly above this are outliers."""
        return self.q3 + _IQR_FENCE_MULTIPLIER * (self.q3 - self.q1)

    def outliers(self, df: DataFrame) -> DataFrame:
        """Return the rows outside the fences."""
        return df.filter(
            ~F.col(self.column).between(self.lower_fence, self.upper_fence)
        )

    def statistics(self, df: DataFrame) -> DataFrame:
        """Return one row with the quartiles, whiskers (min and max within the fences) and outlier counts."""
        value = F.col(self.column)
        return df.agg(
            F.count(value).alias("value_count"),
            self.q1.alias("q1"),
            self.median.alias("median"),
            self.q3.alias("q3"),
            F.min(F.when(value >= self.lower_fence, value)).alias("whisker_low"),
            F.max(F.when(value <= self.upper_fence, value)).alias("whisker_high"),
            F.count_if(value < self.lower_fence).alias("outliers_low"),
            F.count_if(value > self.upper_fence).alias("outliers_high"),
        )


def _bin_index(
    value: Column, low: Column | float, width: Column | float, num_bins: Column
) -> Column:
    return F.least(num_bins - 1, F.floor(F.try_divide(value - low, F.lit(width))))


def class_histogram(
    df: DataFrame, column: str, label_col: str, num_bins: int
) -> DataFrame:
    """Compute per-class histograms over shared equal-width bins, including empty ones. Each density integrates to 1."""
    values_df = df.filter(F.isnotnull(column))
    low, high = values_df.agg(
        zero_if_null(F.min(column)), zero_if_null(F.max(column))
    ).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (high - low) / num_bins
    bin_no = _bin_index(F.col(column), low, width, F.lit(num_bins)).cast("int")
    bin_counts = values_df.groupBy(label_col, bin_no.alias("bin_no")).count()
    class_counts = bin_counts.groupBy(label_col).agg(
        F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias("counts"),
        F.sum("count").alias("size"),
    )
    row_count = zero_if_null(F.try_element_at("counts", "bin_no"))
    return class_counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1)))
    ).select(
        label_col,
        "bin_no",
        (low + F.col("bin_no") * width).alias("bin_low"),
        F.lit(width).alias("bin_width"),
        row_count.alias("row_count"),
        F.try_divide(row_count, F.col("size") * width).alias("density"),
    )


def class_density(
    df: DataFrame, column: str, label_col: str, num_points: int
) -> DataFrame:
    """Estimate Gaussian kernel densities for classes 0 and 1 on a shared grid, using Scott's bandwidth.

    Rows are pre-aggregated by value, and each kernel is evaluated only at grid points within its
    cutoff. Classes with fewer than two distinct values are omitted.
    """
    values_df = df.filter(F.isnotnull(column) & F.col(label_col).isin(0, 1)).select(
        label_col, F.col(column).alias("value")
    )
    class_stats = (
        values_df.groupBy(label_col)
        .agg(F.count("*"), F.stddev_samp("value"), F.min("value"), F.max("value"))
        .collect()
    )
    low = min((row[3] for row in class_stats), default=0.0)
    span = max((row[4] for row in class_stats), default=0.0) - low
    kernels_df = create_local_df(
        df.sparkSession,
        [
            (label, size, stddev * size**-0.2)
            for label, size, stddev, minimum, maximum in class_stats
            if minimum < maximum
        ],
        f"{label_col} int, size long, bandwidth double",
    )

    last_index = F.lit(num_points - 1)
    bandwidth = F.col("bandwidth")
    x = low + F.col("point_no") * span / last_index

    def get_grid_position(offset: Column) -> Column:
        return F.least(
            F.greatest((F.col("value") + offset - low) / span * last_index, F.lit(0)),
            last_index,
        )

    cutoff = _KERNEL_CUTOFF * bandwidth
    grid_indices = F.sequence(
        F.floor(get_grid_position(-cutoff)).cast("int"),
        F.ceil(get_grid_position(cutoff)).cast("int"),
    )
    distance = (x - F.col("value")) / bandwidth
    kernel_sums = (
        values_df.groupBy(label_col, "value")
        .count()
        .join(F.broadcast(kernels_df), label_col)
        .withColumn("point_no", F.explode(grid_indices))
        .groupBy(label_col, "point_no")
        .agg(F.sum(F.col("count") * F.exp(-0.5 * distance * distance)).alias("mass"))
    )
    density = F.col("mass") / (F.col("size") * bandwidth * math.sqrt(2 * math.pi))
    grid_df = kernels_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), last_index))
    )
    return grid_df.join(kernel_sums, [label_col, "point_no"], "left").select(
        label_col,
        "point_no",
        x.alias("x"),
        "bandwidth",
        F.when(density >= _NEGLIGIBLE_DENSITY, density).otherwise(0.0).alias("density"),
    )


def automatic_bin_count(size: int, span: float, iqr: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, or 1 for a constant column."""
    if span == 0:
        return 1
    return math.ceil(
        max(math.log2(size) + 1, span * size ** (1 / 3) / (2 * iqr) if iqr else 0)
    )


def automatic_histograms(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute histograms per column and class with automatic bin widths, omitting empty bins.

    Each column's density integrates to 1 across all classes combined.
    """
    sorted_columns = SortedColumns(df, columns)
    bin_specs = []
    for name, (q1, q3) in sorted_columns.quantiles([0.25, 0.75]).items():
        low, high = sorted_columns.extremes(name)
        num_bins = automatic_bin_count(sorted_columns.count(name), high - low, q3 - q1)
        bin_specs.append(
            (
                name,
                sorted_columns.count(name),
                low,
                (high - low) / num_bins or 1.0,
                float(num_bins),
            )
        )
    bin_specs_df = create_local_df(
        df.sparkSession,
        bin_specs,
        "column_name string, size long, low double, bin_width double, bins double",
    )

    width = F.col("bin_width")
    bin_no = _bin_index(F.col("value"), F.col("low"), width, F.floor("bins"))
    values_df = unpivot_numeric(df, columns, "column_name", keep=[label_col]).join(
        F.broadcast(bin_specs_df), "column_name"
    )
    bin_counts = values_df.groupBy(
        "column_name", "size", "low", "bin_width", label_col, bin_no.alias("bin_no")
    ).count()
    return bin_counts.select(
        "column_name",
        label_col,
        "bin_no",
        (F.col("low") + F.col("bin_no") * width).alias("bin_low"),
        "bin_width",
        F.col("count").alias("row_count"),
        (F.col("count") / (F.col("size") * width)).alias("density"),
    )
