"""Vocabulary fitting and encoding for categorical columns.

A free-text column can have as many distinct values as rows, so a vocabulary is stored as a DataFrame
and applied with a join. Values are collected to the driver only when each one becomes a column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import flag
from riskloom.operators.columns import create_local_df
from riskloom.operators.joins import HotKeys, skew_join
from riskloom.operators.ordering import with_group_row_number
from riskloom.sources.formats import write_parquet
from riskloom.workspace import materialize

# No table format supports more columns than this in practice.
MAX_DUMMY_COLUMNS = 250_000

_VOCABULARY_SCHEMA = "value string, row_count long, code int, column_name string"


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``value`` and ``row_count`` per distinct value of the string columns, including null."""
    long_df = df.unpivot([], list(columns), "column_name", "value")
    return long_df.groupBy("column_name", "value").agg(F.count("*").alias("row_count"))


def _count_non_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return value_counts(df, columns).filter(F.isnotnull("value"))


def fit_modes(train_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each column with non-null values, breaking ties by the smallest value."""
    mode = F.min_by("value", F.struct(-F.col("row_count"), "value"))
    return dict(
        _count_non_null_values(train_df, columns)
        .groupBy("column_name")
        .agg(mode)
        .collect()
    )


def fill_nulls(df: DataFrame, fill_values: Mapping[str, str]) -> DataFrame:
    """Replace nulls in the given columns with their fill values."""
    return df.fillna(dict(fill_values)) if fill_values else df


class CategoryStats(NamedTuple):
    """A column's cardinality and the code of its mode, with ties broken by the smallest code."""

    size: int = 0
    mode_code: int | None = None


class Vocabulary:
    """The distinct training values of string columns, indexed from 0 per column in code-point order."""

    def __init__(self, vocabulary_df: DataFrame, shapes: Mapping[str, CategoryStats]):
        self._table = vocabulary_df
        self.shapes = dict(shapes)

    @classmethod
    def learn(cls, train_df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        """Fit a vocabulary on ``columns``. Only one row per column is collected to the driver."""
        if not columns:
            return cls(
                create_local_df(train_df.sparkSession, [], _VOCABULARY_SCHEMA), {}
            )
        indexed_df = with_group_row_number(
            _count_non_null_values(train_df, columns), "column_name", ["value"], "code"
        )
        vocabulary_df = materialize(
            indexed_df.withColumn("code", (F.col("code") - 1).cast("int"))
        )
        mode = F.min_by("code", F.struct(-F.col("row_count"), "code"))
        stats = {
            row[0]: CategoryStats(*row[1:])
            for row in vocabulary_df.groupBy("column_name")
            .agg(F.count("*"), mode)
            .collect()
        }
        return cls(
            vocabulary_df, {name: stats.get(name, CategoryStats()) for name in columns}
        )

    def save(self, path: str) -> None:
        """Write the vocabulary table to Parquet. The caller must persist ``shapes`` separately."""
        write_parquet(self._table, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, shapes: Mapping[str, Sequence[int]]
    ) -> Vocabulary:
        """Load a vocabulary written by :meth:`save`."""
        return cls(
            spark.read.schema(_VOCABULARY_SCHEMA).parquet(path),
            {name: CategoryStats(*stats) for name, stats in shapes.items()},
        )

    def entries(self) -> DataFrame:
        """Return each ``column_name`` and ``value`` with its ``position`` across all columns and ``is_mode``."""
        offsets = accumulate((stats.size for stats in self.shapes.values()), initial=0)
        column_offsets = [
            (name, offset, stats.mode_code)
            for (name, stats), offset in zip(self.shapes.items(), offsets)
        ]
        column_offsets = create_local_df(
            self._table.sparkSession,
            column_offsets,
            "column_name string, start int, mode_code int",
        )
        return self._table.join(F.broadcast(column_offsets), "column_name").selectExpr(
            "column_name",
            "value",
            "start + code AS position",
            "code = mode_code AS is_mode",
        )

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each column; it is null for a null or unseen value."""
        # All columns share one lookup table so that Spark broadcasts or shuffles it only once.
        codes_df = self._table.select(F.concat_ws("=", "column_name", "value"), "code")
        encoded_df = df
        for name in self.shapes:
            join_key = F.concat(F.lit(f"{name}="), name).alias("_entry")
            lookup_df = codes_df.toDF("_entry", f"{name}_code")
            hot_keys = HotKeys(df.select(join_key), ["_entry"])
            encoded_df = skew_join(
                encoded_df.select("*", join_key), lookup_df, on=["_entry"], hot=hot_keys
            ).drop("_entry")
        return encoded_df

    def filled_code(self, column: str) -> Column:
        """Return a column's code, imputing null values with the mode. Requires :meth:`with_codes`."""
        return F.when(F.isnull(column), self.shapes[column].mode_code).otherwise(
            F.col(f"{column}_code")
        )

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Add ``indicators`` (concatenated one-hot arrays) and ``unseen_count`` (number of all-zero encodings).

        Nulls are imputed with the column's mode.
        """
        one_hot_arrays = (
            _one_hot_array(self.filled_code(name), stats.size)
            for name, stats in self.shapes.items()
        )
        unseen_count = sum(
            (flag(self.filled_code(name).isNull()) for name in self.shapes), F.lit(0)
        )
        return self.with_codes(df).withColumns(
            {"indicators": F.concat(*one_hot_arrays), "unseen_count": unseen_count}
        )


def _one_hot_array(code: Column, size: int) -> Column:
    def zeros(length: Column | int) -> Column:
        return F.array_repeat(F.lit(0), length)

    return F.coalesce(
        F.concat(zeros(code), F.array(F.lit(1)), zeros(size - 1 - code)), zeros(size)
    )


def dummy_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return each column's levels for dummy encoding in code-point order, dropping the first (reference) level."""
    level_rows = sorted(
        _count_non_null_values(df, columns).limit(MAX_DUMMY_COLUMNS + 1).collect()
    )
    if len(level_rows) > MAX_DUMMY_COLUMNS:
        raise ValueError(
            f"{', '.join(columns)} hold over {MAX_DUMMY_COLUMNS:,} values, too many for a column each."
        )
    return {
        name: [row.value for row in level_rows if row.column_name == name][1:]
        for name in columns
    }


def with_dummy_columns(df: DataFrame, levels: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each categorical column with 0/1 dummy columns named ``<column>_<value>``.

    Names may differ only in case; writing or reading such a table requires ``spark.sql.caseSensitive``.
    """
    passthrough_cols = [name for name in df.columns if name not in levels]
    positions = {
        name: F.array_position(F.lit(list(values)), F.col(name))
        for name, values in levels.items()
        if values
    }
    # There may be thousands of indicators, and SQL strings are much faster to pass to Spark than Column objects.
    dummy_exprs = {
        f"{name}_{value}": f"int(`{name}` <=> {position}L)"
        for name, values in levels.items()
        for position, value in enumerate(values, start=1)
    }
    return (
        df.withColumns(positions)
        .selectExpr(*(f"`{name}`" for name in passthrough_cols), *dummy_exprs.values())
        .toDF(*passthrough_cols, *dummy_exprs)
    )


def active_dummies(levels: Mapping[str, Sequence[str]]) -> Column:
    """Return the names of a row's dummy columns that equal 1. Only valid for the data ``levels`` was fitted on."""
    names = [
        F.when(F.col(name) >= values[0], F.concat(F.lit(f"{name}_"), name))
        for name, values in levels.items()
        if values
    ]
    return F.array_compact(F.array(*names).cast("array<string>"))
