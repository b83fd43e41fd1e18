"""Population stability index (PSI) for measuring each column's distribution drift from a baseline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import flag, floor_double, divide_or_zero
from riskloom.operators.columns import create_local_df, union_all
from riskloom.operators.quantiles import SortedColumns
from riskloom.workspace import materialize

NUM_BINS = 10
MIN_BIN_SHARE = 0.0001

_MISSING, _UNSEEN = "missing", "unseen"


def _round_to_millionths(column: str) -> Column:
    """Scale to a whole number of millionths so that floating-point summation error does not affect binning."""
    return floor_double(F.col(column).cast("double") * 1e6 + 0.5)


def _compute_decile_edges(
    baseline_df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, list[float]]:
    sorted_columns = SortedColumns(
        baseline_df.select(
            *(_round_to_millionths(name).alias(name) for name in numeric_cols)
        ),
        numeric_cols,
    )
    counts = {name: sorted_columns.count(name) for name in numeric_cols}
    ranks = {
        name: [
            (decile * count - 1) // NUM_BINS for decile in range(1, NUM_BINS) if count
        ]
        for name, count in counts.items()
    }
    values = sorted_columns.at_ranks(ranks)
    return {name: [values[name][rank] for rank in ranks[name]] for name in numeric_cols}


def _count_by_bin(
    df: DataFrame,
    bin_edges: Mapping[str, list[float]],
    categorical_cols: Sequence[str],
    *keys: str,
) -> DataFrame:
    row_count = F.count("*").alias("rows")
    count_dfs = []
    if bin_edges:
        binned_df = (
            _bin_numeric_columns(df, bin_edges, keys)
            .groupBy(*keys, "column_no", "value")
            .agg(row_count)
        )
        name = F.lit(list(bin_edges))[F.col("column_no")].alias("column_name")
        count_dfs.append(
            binned_df.select(*keys, name, F.col("value").cast("string"), "rows")
        )
    if categorical_cols:
        categorical_df = df.select(
            *keys, *(F.col(name).cast("string") for name in categorical_cols)
        )
        long_df = categorical_df.unpivot(
            list(keys), list(categorical_cols), "column_name", "value"
        )
        count_dfs.append(long_df.groupBy(*keys, "column_name", "value").agg(row_count))
    bin_label = F.coalesce(F.concat(F.lit("="), "value"), F.lit(_MISSING)).alias("bin")
    return union_all(count_dfs).select(*keys, "column_name", bin_label, "rows")


def _bin_numeric_columns(
    df: DataFrame, bin_edges: Mapping[str, list[float]], keys: Sequence[str]
) -> DataFrame:
    """Unpivot numeric columns to ``column_no`` and ``value``, the bin index (number of edges below the input).

    The edges are joined to the unpivoted rows so that one short compiled expression handles all columns.
    """
    edge_cols = [f"cut{index}" for index in range(1, NUM_BINS)]
    edge_rows = [
        (index, *(edges or [None] * len(edge_cols)))
        for index, edges in enumerate(bin_edges.values())
    ]
    edges_df = create_local_df(
        df.sparkSession,
        edge_rows,
        "column_no int" + "".join(f", {name} double" for name in edge_cols),
    )
    values = F.array(*(F.col(name).cast("double") for name in bin_edges))
    long_df = df.select(*keys, F.posexplode(values).alias("column_no", "number"))
    scaled_df = long_df.withColumn("number", _round_to_millionths("number")).join(
        F.broadcast(edges_df), "column_no"
    )
    bin_index = sum(flag(F.col(name) < F.col("number")) for name in edge_cols)
    return scaled_df.select(
        *keys, "column_no", F.when(F.isnotnull("number"), bin_index).alias("value")
    )


def _psi_term(recent_share: Column, baseline_share: Column) -> Column:
    q, p = (
        F.greatest(share, F.lit(MIN_BIN_SHARE))
        for share in (recent_share, baseline_share)
    )
    return (q - p) * F.log(q / p)


def population_stability_index(
    baseline_df: DataFrame,
    recent_df: DataFrame,
    period_col: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute ``row_count``, ``missing_count`` and ``psi`` per period of ``recent_df`` and ``column_name``.

    Numeric columns are binned at the baseline deciles. Categorical columns get one bin per baseline value
    and one for unseen values. Nulls get their own bin. PSI is null if the baseline is empty. ``period_col``
    must be a low-cardinality date column. Both inputs are read several times, so materialize them first.
    """
    bin_edges = _compute_decile_edges(baseline_df, numeric_cols)
    baseline_count = baseline_df.count()
    baseline_share = divide_or_zero(F.col("rows"), F.lit(baseline_count)).alias(
        "expected"
    )
    expected_df = materialize(
        _count_by_bin(baseline_df, bin_edges, categorical_cols).select(
            "column_name", "bin", baseline_share
        )
    )
    is_known = F.isnotnull("expected") | (F.col("bin") == _MISSING)
    observed_df = (
        _count_by_bin(recent_df, bin_edges, categorical_cols, period_col)
        .join(expected_df, ["column_name", "bin"], "left")
        .groupBy(
            period_col,
            "column_name",
            F.when(is_known, F.col("bin")).otherwise(_UNSEEN).alias("bin"),
            "expected",
        )
        .agg(F.sum("rows").alias("rows"))
    )
    # Compute PSI as if every recent bin were empty, then correct it for the non-empty bins.
    # This avoids cross joining the periods with all baseline bins.
    empty_bin_term = _psi_term(F.lit(0.0), F.col("expected"))
    initial_psi_df = expected_df.groupBy("column_name").agg(
        F.sum(empty_bin_term).alias("start")
    )
    period_counts = create_local_df(
        recent_df.sparkSession,
        recent_df.groupBy(period_col).count().collect(),
        f"{period_col} date, row_count long",
    )
    corrections_df = (
        observed_df.join(F.broadcast(period_counts), period_col)
        .groupBy(period_col, "column_name", "row_count")
        .agg(
            F.sum(F.when(F.col("bin") == _MISSING, F.col("rows")).otherwise(0)).alias(
                "missing_count"
            ),
            F.sum(
                _psi_term(F.col("rows") / F.col("row_count"), F.col("expected"))
                - empty_bin_term
            ).alias("correction"),
        )
    )
    psi = F.abs(F.col("start") + F.col("correction")).alias("psi")
    return corrections_df.join(initial_psi_df, "column_name", "left").select(
        period_col, "column_name", "row_count", "missing_count", psi
    )
