"""Seeded samples, splits and folds of exact size that do not depend on row order or partitioning.

Each row gets a deterministic pseudorandom value derived from its key. Ranking each class by that
value and splitting at given ranks yields random splits of exact size. Only the values at the split
boundaries are looked up, so split assignment is a column expression and the table is never shuffled.

Keys must be unique and labels 0 or 1. The random values have 53 bits. Colliding keys land in the same
split, which shifts a boundary by one row with a probability of about 1e-4 at a trillion rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numbers import flag, deterministic_uniform
from riskloom.operators.quantiles import SortedColumns
from riskloom.settings import SEED

ClassCounts = tuple[int, int]

# This margin keeps the probability of too few candidate rows below 1e-30 for any sample size.
_EXTRA_CANDIDATES = 100


def sample_rows(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform sample of ``size`` rows (all rows if there are fewer), numbered from 1 in ``draw_no``."""
    rand = deterministic_uniform(seed, key)
    # orderBy + limit sends each partition's top rows to one task. Pre-filter on the random value so
    # that task receives about twice the sample size, regardless of the partition count.
    candidates_df = df.filter(
        rand < (2 * size + _EXTRA_CANDIDATES) / max(df.count(), 1)
    )
    sample_df = candidates_df.orderBy(rand, key).limit(size)
    return sample_df.select(
        F.row_number().over(Window.orderBy(rand, key)).alias("draw_no"), "*"
    )


def _split_index(
    df: DataFrame,
    key: str,
    label: str,
    get_boundaries: Callable[[ClassCounts], Sequence[ClassCounts]],
    seed: int,
) -> Column:
    """Return each row's split index: the number of split boundaries at or before it.

    ``get_boundaries(class_counts)`` returns the rank of each boundary in both classes.
    """
    rand = deterministic_uniform(seed, key)
    classes = {"negative": F.col(label) == 0, "positive": F.col(label) == 1}
    rand_by_class = df.select(
        *(F.when(mask, rand).alias(name) for name, mask in classes.items())
    )
    order_stats = SortedColumns(rand_by_class, list(classes))
    boundaries = get_boundaries(
        (order_stats.count("negative"), order_stats.count("positive"))
    )
    ranks = {
        name: [b[idx] for b in boundaries if b[idx] < order_stats.count(name)]
        for idx, name in enumerate(classes)
    }
    thresholds = order_stats.at_ranks(ranks)
    indicators = (
        flag(mask & (rand >= thresholds[name][rank]))
        for name, mask in classes.items()
        for rank in ranks[name]
    )
    return sum(indicators, F.lit(0))


def _allocate_proportionally(
    class_counts: ClassCounts, fraction: Fraction
) -> ClassCounts:
    """Return the per-class row counts for a split containing ``fraction`` of all rows, rounded up."""
    split_size = math.ceil(sum(class_counts) * fraction)
    positive_count = (
        round(Fraction(split_size * class_counts[1], sum(class_counts)))
        if split_size
        else 0
    )
    return split_size - positive_count, positive_count


def stratified_split_mask(
    df: DataFrame, key: str, label: str, fraction: Fraction, seed: int = SEED
) -> Column:
    """Return a boolean column that selects a stratified ``fraction`` of the rows in ``df``, rounded up."""
    return (
        _split_index(
            df,
            key,
            label,
            lambda counts: [_allocate_proportionally(counts, fraction)],
            seed,
        )
        == 0
    )


def stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold`` column. Fold sizes differ by at most one, both per class and overall."""

    def get_boundaries(class_counts: ClassCounts) -> list[ClassCounts]:
        # Assign the remainder of the negatives to the first folds and that of the positives to the last folds.
        negative_counts = [
            (class_counts[0] + n_folds - 1 - fold) // n_folds
            for fold in range(n_folds - 1)
        ]
        positive_counts = [
            (class_counts[1] + fold) // n_folds for fold in range(n_folds - 1)
        ]
        return list(
            zip(accumulate(negative_counts), accumulate(positive_counts), strict=True)
        )

    return df.withColumn("fold", _split_index(df, key, label, get_boundaries, seed))


def nested_subsets(
    df: DataFrame, key: str, label: str, percents: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Add ``size_pct`` such that ``size_pct <= p`` selects a stratified ``p`` percent of the rows, rounded up."""
    subset_percents = sorted({*percents, 100})

    def get_boundaries(class_counts: ClassCounts) -> list[ClassCounts]:
        return [
            _allocate_proportionally(class_counts, Fraction(percent, 100))
            for percent in subset_percents
        ]

    return df.withColumn(
        "size_pct",
        F.lit(subset_percents)[_split_index(df, key, label, get_boundaries, seed)],
    )
