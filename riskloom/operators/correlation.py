"""Spearman rank correlation using pairwise-complete observations."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators.columns import create_local_df, union_named, unpivot_numeric
from riskloom.operators.joins import HotKeys, skew_join
from riskloom.operators.ordering import with_running_totals
from riskloom.workspace import materialize_partitions


def _centred_ranks(numeric_df: DataFrame) -> DataFrame:
    """Compute ``counts`` and centred average ``ranks`` per column and distinct value.

    Both arrays have one entry per paired column, because that column's nulls determine which rows are
    ranked. Counting for all pairs in one aggregation ranks each column once instead of once per pair.
    """
    pair_cols = [f"with_{index}" for index in range(len(numeric_df.columns))]
    flagged_df = numeric_df.withColumns(
        dict(zip(pair_cols, map(F.isnotnull, numeric_df.columns), strict=True))
    )
    long_df = unpivot_numeric(
        flagged_df, numeric_df.columns, "column_name", keep=pair_cols
    )
    counts = long_df.groupBy("column_name", "value").agg(
        *(F.count_if(name).alias(name) for name in pair_cols)
    )
    ranks = (
        F.col(f"{name}_running") - (F.col(name) + F.col(f"{name}_total")) / 2
        for name in pair_cols
    )
    totals = with_running_totals(counts, "column_name", ["value"], pair_cols)
    return totals.select(
        "column_name",
        "value",
        F.array(*pair_cols).alias("counts"),
        F.array(*ranks).alias("ranks"),
    )


def _sums_of_squares(
    ranks: Mapping[str, DataFrame],
) -> dict[tuple[str, str], tuple[int, float]]:
    """Return the row count and the first column's sum of squared ranks for each ordered column pair."""
    columns = list(ranks)
    ranks_df = union_named(ranks, "column_name")
    exploded_df = ranks_df.select(
        "column_name", "counts", F.posexplode("ranks").alias("partner", "rank")
    )
    weight = F.col("counts")[F.col("partner")]
    sums = exploded_df.groupBy("column_name", "partner").agg(
        F.sum(weight), F.sum(weight * F.col("rank") * F.col("rank"))
    )
    return {
        (name, columns[other_index]): (count, squares)
        for name, other_index, count, squares in sums.collect()
    }


def _sums_of_products(
    numeric_df: DataFrame, ranks: Mapping[str, DataFrame]
) -> dict[tuple[str, str], float]:
    """Return the sum of rank products for each pair of distinct columns."""
    columns = numeric_df.columns
    ranked_df = numeric_df
    for name, ranks_df in ranks.items():
        lookup_df = ranks_df.select(
            F.col("value").alias(name), F.col("ranks").alias(f"{name}_ranks")
        )
        ranked_df = skew_join(
            ranked_df,
            lookup_df,
            on=[name],
            hot=HotKeys(numeric_df, [name]),
            spread_by=columns,
        )
    pairs = list(combinations(columns, 2))
    products = (
        F.col(f"{a}_ranks")[columns.index(b)] * F.col(f"{b}_ranks")[columns.index(a)]
        for a, b in pairs
    )
    sums = dict(zip(pairs, ranked_df.agg(*map(F.sum, products)).first(), strict=True))
    return sums | {(b, a): total for (a, b), total in sums.items()}


def spearman(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``rho`` for each ordered column pair; ``rho`` is null if either is constant."""
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    ranks = materialize_partitions(_centred_ranks(numeric_df), "column_name", columns)
    squares, products = run_concurrently(
        df.sparkSession,
        lambda: _sums_of_squares(ranks),
        lambda: _sums_of_products(numeric_df, ranks),
    )

    def correlate_pair(a: str, b: str) -> tuple[str, str, int, float | None]:
        (pair_count, squares_a), (_, squares_b) = squares.get(
            (a, b), (0, 0.0)
        ), squares.get((b, a), (0, 0.0))
        if not (squares_a and squares_b):
            return a, b, pair_count, None
        return (
            a,
            b,
            pair_count,
            1.0 if a == b else products[a, b] / math.sqrt(squares_a * squares_b),
        )

    rows = [correlate_pair(a, b) for a in columns for b in columns]
    return create_local_df(
        df.sparkSession,
        rows,
        "column_a string, column_b string, pair_count long, rho double",
    )
