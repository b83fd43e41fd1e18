"""Data profiling for named tables. Multi-table profiles are returned in long format with a ``table_name`` column."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from riskloom.concurrency import map_concurrently
from riskloom.functions.dates import epoch_seconds
from riskloom.functions.numbers import zero_if_null
from riskloom.operators.columns import (
    explode_records,
    columns_of_type,
    union_all,
    union_named,
)
from riskloom.operators.quantiles import QUARTILES, SortedColumns
from riskloom.workspace import materialize

Tables = Mapping[str, DataFrame]
Ranges = Mapping[str, tuple[float, float]]

_TYPE_NAMES = {
    TimestampNTZType: "timestamp",
    StringType: "text",
    IntegralType: "integer",
    FractionalType: "float",
}
# A KLL sketch of this size has a rank error of about 0.04% and uses 200 KB.
_QUANTILE_SKETCH_SIZE = 8192
# 2**15 registers give a standard error of 0.6% in 16 KB.
_CARDINALITY_SKETCH_BITS = 15
_SKETCH_MERGE_TASKS = 512


def _profile_tables(
    tables: Tables, profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_named({name: profile(df) for name, df in tables.items()}, "table_name")


def _aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute one row of aggregates per column in a single scan, even if the table is empty."""
    return df.select(
        explode_records(
            {"column_name": F.lit(name), **build_aggs(name)} for name in columns
        )
    )


def _type_name(data_type: DataType) -> str:
    return next(
        (
            name
            for type_cls, name in _TYPE_NAMES.items()
            if isinstance(data_type, type_cls)
        ),
        data_type.simpleString(),
    )


def column_overview(tables: Tables) -> DataFrame:
    """Return each column's data type and null percentage, with its table's row and column counts."""

    def profile(df: DataFrame) -> DataFrame:
        def build_aggs(name: str) -> dict[str, Column]:
            return {
                "data_type": F.lit(_type_name(df.schema[name].dataType)),
                "column_count": F.lit(len(df.columns)),
                "row_count": F.count("*"),
                "present_count": F.count(name),
            }

        return _aggregate_columns(df, df.columns, build_aggs)

    null_count = F.col("row_count") - F.col("present_count")
    return _profile_tables(tables, profile).withColumn(
        "missing_pct", F.try_divide(100 * null_count, "row_count")
    )


def describe(tables: Tables) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles of numeric and timestamp (epoch seconds) columns."""
    spark = next(iter(tables.values())).sparkSession
    summaries = map_concurrently(spark, _describe_table, tables.values())
    return union_named(dict(zip(tables, summaries, strict=True)), "table_name")


def _describe_table(df: DataFrame) -> DataFrame:
    ts_columns = columns_of_type(df, TimestampNTZType)
    columns = columns_of_type(df, NumericType, TimestampNTZType)
    numeric_df = df.select(
        *(
            (epoch_seconds(F.col(name)) if name in ts_columns else F.col(name))
            .cast("double")
            .alias(name)
            for name in columns
        )
    )
    if ts_columns:
        # Timestamps are usually parsed from strings. Materialize to avoid costly reparsing on every scan.
        numeric_df = materialize(numeric_df)
    quartiles = SortedColumns(numeric_df, columns).quantiles(QUARTILES)

    def build_aggs(name: str) -> dict[str, Column]:
        q1, median, q3 = (
            F.lit(value).cast("double") for value in quartiles.get(name, [None] * 3)
        )
        return {
            "value_count": F.count(name),
            "mean": F.avg(name),
            "std": (
                F.lit(None).cast("double")
                if name in ts_columns
                else F.stddev_samp(name)
            ),
            "min_value": F.min(name),
            "q1": q1,
            "median": median,
            "q3": q3,
            "max_value": F.max(name),
        }

    return _aggregate_columns(numeric_df, columns, build_aggs)


def cardinality(tables: Tables) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""

    def build_aggs(name: str) -> dict[str, Column]:
        return {"distinct_count": F.count_distinct(name)}

    return _profile_tables(
        tables, lambda df: _aggregate_columns(df, df.columns, build_aggs)
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Return a single row with the total row count and the count and percentage of exact duplicates."""
    counts_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    row_count = zero_if_null(F.sum("_copies"))
    duplicate_count = row_count - F.count("*")
    return counts_df.agg(
        row_count.alias("row_count"),
        duplicate_count.alias("duplicate_rows"),
        F.try_divide(100 * duplicate_count, row_count).alias("duplicate_pct"),
    )


def count_duplicates(df: DataFrame, key: str) -> tuple[int, int]:
    """Return the total and duplicate counts of :func:`repeated_rows`, given a non-null, mostly unique key.

    Shuffles only the keys, then compares full rows for duplicate keys only.
    """
    key_counts = df.groupBy(key).count()
    n_rows, n_keys = key_counts.agg(zero_if_null(F.sum("count")), F.count("*")).first()
    if n_rows == n_keys:
        return n_rows, 0
    return (
        n_rows,
        repeated_rows(df.join(key_counts.filter(F.col("count") > 1), key, "left_semi"))
        .first()
        .duplicate_rows,
    )


def duplicate_summary(tables: Tables) -> DataFrame:
    """Apply :func:`repeated_rows` to each table."""
    return _profile_tables(tables, repeated_rows)


def missing_together(tables: Tables) -> DataFrame:
    """Count rows by null pattern, i.e. the exact set of columns that are null."""

    def profile(df: DataFrame) -> DataFrame:
        null_pattern = F.concat_ws(
            ",", *(F.when(F.isnull(name), name) for name in df.columns)
        )
        return df.groupBy(null_pattern.alias("missing_columns")).agg(
            F.count("*").alias("row_count")
        )

    # The number of patterns is bounded by the columns, not the rows, so this window stays small.
    total_rows = F.sum("row_count").over(Window.partitionBy("table_name"))
    return _profile_tables(tables, profile).withColumn(
        "share", F.col("row_count") / total_rows
    )


def _build_sketches(
    df: DataFrame,
    columns: Sequence[str],
    build_sketch: Callable[[str], Column],
    merge: Callable[[str], Column],
) -> DataFrame:
    """Compute ``value_count`` and ``sketch`` for each column.

    Each input partition produces a sketch. A two-stage merge avoids sending them all to a single task.
    """
    partials = (
        F.struct(
            F.count(name).alias("values"), build_sketch(name).alias("sketch")
        ).alias(name)
        for name in columns
    )
    partial_df = df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_TASKS).agg(*partials)

    def build_aggs(name: str) -> dict[str, Column]:
        return {
            "value_count": zero_if_null(F.sum(f"{name}.values")),
            "sketch": merge(f"{name}.sketch"),
        }

    return _aggregate_columns(partial_df, columns, build_aggs)


def estimate_quantiles(tables: Tables, percentiles: Sequence[int]) -> DataFrame:
    """Estimate quantiles of the numeric columns in a single scan using KLL sketches."""

    def build_sketch(name: str) -> Column:
        return F.kll_sketch_agg_double(
            F.col(name).cast("double"), _QUANTILE_SKETCH_SIZE
        )

    def profile(df: DataFrame) -> DataFrame:
        merge = partial(F.kll_merge_agg_double, k=_QUANTILE_SKETCH_SIZE)
        return _build_sketches(
            df, columns_of_type(df, NumericType), build_sketch, merge
        )

    def estimate(pct: int) -> dict[str, Column]:
        quantile = F.when(
            F.col("value_count") > 0,
            F.kll_sketch_get_quantile_double("sketch", F.lit(pct / 100)),
        )
        return {
            "pct": F.lit(pct),
            "value_count": F.col("value_count"),
            "estimate": quantile,
        }

    return _profile_tables(tables, profile).select(
        "table_name", "column_name", explode_records(map(estimate, percentiles))
    )


def estimate_cardinality(tables: Tables) -> DataFrame:
    """Estimate each column's distinct count in a single scan using HyperLogLog sketches."""

    def build_sketch(name: str) -> Column:
        # Hash the values first because the HLL sketch does not support doubles and ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _CARDINALITY_SKETCH_BITS
        )

    sketches_df = _profile_tables(
        tables,
        lambda df: _build_sketches(df, df.columns, build_sketch, F.hll_union_agg),
    )
    return sketches_df.withColumn(
        "distinct_estimate", F.hll_sketch_estimate("sketch")
    ).drop("sketch")


def range_counts(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Count the in-range, null, below-range and above-range values per column. Bounds are inclusive."""

    def build_aggs(name: str) -> dict[str, Column]:
        value, (low, high) = F.col(name), ranges[name]
        return {
            "valid_count": F.count_if(value.between(low, high)),
            "missing_count": F.count_if(value.isNull()),
            "below_count": F.count_if(value < low),
            "above_count": F.count_if(value > high),
        }

    return _aggregate_columns(df, list(ranges), build_aggs)


def rows_out_of_range(df: DataFrame, ranges: Ranges) -> DataFrame:
    """Return the rows that fail a range check, listing the failing columns in ``offending_columns``."""
    violations = [
        F.when(~F.col(name).between(*bounds), name) for name, bounds in ranges.items()
    ]
    invalid_df = df.filter(F.coalesce(*violations).isNotNull())
    return invalid_df.withColumn(
        "offending_columns", F.array_compact(F.array(*violations))
    )


def key_coverage(
    tables: Tables, key: str, table_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Report join key coverage, by row and by distinct key, in both directions for each table pair.

    Counts all tables per key in a single shuffle, which avoids join skew from hot keys.
    """
    table_names = sorted({name for pair in table_pairs for name in pair})
    tagged_keys = union_all(
        tables[name].select(key, F.lit(True).alias(name)) for name in table_names
    )
    key_counts = tagged_keys.groupBy(key).agg(
        *(F.count(name).alias(name) for name in table_names)
    )

    def build_aggs(source: str, target: str) -> dict[str, Column]:
        source_count = F.col(source)
        is_source_key = F.isnotnull(key) & (source_count > 0)
        is_matched = F.col(target) > 0
        return {
            "from_table": F.lit(source),
            "to_table": F.lit(target),
            "row_count": zero_if_null(F.sum(source_count)),
            "null_key_rows": zero_if_null(F.sum(F.when(F.isnull(key), source_count))),
            "unmatched_rows": zero_if_null(
                F.sum(F.when(is_source_key & ~is_matched, source_count))
            ),
            "distinct_keys": F.count_if(is_source_key),
            "matched_keys": F.count_if(is_source_key & is_matched),
        }

    stats_df = key_counts.select(
        explode_records(
            build_aggs(*names) for pair in table_pairs for names in (pair, pair[::-1])
        )
    )
    return stats_df.withColumn(
        "coverage", F.try_divide("matched_keys", "distinct_keys")
    )
