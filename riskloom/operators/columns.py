"""Helpers for selecting, converting and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, StringType, StructType

from riskloom.functions.dates import parse_date
from riskloom.functions.numbers import finite
from riskloom.functions.text import CategoryNormalizer, fold

_UNBOUNDED_PARTITIONS = 2**31 - 1


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns that match any of ``types``, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {name: finite(F.col(name)) for name in columns_of_type(df, DoubleType)}
    )


def parse_dates(df: DataFrame, *columns: str) -> DataFrame:
    """Parse date strings into timestamps. Columns that are already parsed are left unchanged."""
    string_cols = [
        name for name in columns if isinstance(df.schema[name].dataType, StringType)
    ]
    return df.withColumns({name: parse_date(F.col(name)) for name in string_cols})


def normalize_labels(
    df: DataFrame, normalizers: Mapping[str, CategoryNormalizer]
) -> DataFrame:
    """Map the given categorical columns to their canonical values, skipping columns missing from ``df``."""
    present_cols = [name for name in df.columns if name in normalizers]
    # Apply ``fold`` in a separate projection so Spark evaluates it once per value rather than once per reference.
    folded_df = df.withColumns({name: fold(F.col(name)) for name in present_cols})
    return folded_df.withColumns(
        {name: normalizers[name].standard_form(F.col(name)) for name in present_cols}
    )


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without changing or shuffling the rows.

    Spark fuses operators into one Java method, and the JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    return df.coalesce(_UNBOUNDED_PARTITIONS)


def explode_records(records: Iterable[Mapping[str, Column]]) -> Column:
    """Return an expression that explodes each input row into one row per record, with the record keys as columns."""
    structs = [
        F.struct(*(value.alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], variable_col: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null value: the ``keep`` columns, the column name in ``variable_col``, and ``value``."""
    cast_df = df.select(*keep, *(F.col(column).cast("double") for column in columns))
    return cast_df.unpivot(list(keep), list(columns), variable_col, "value").where(
        F.col("value").isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_named(dfs: Mapping[str | int, DataFrame], key_col: str) -> DataFrame:
    """Union DataFrames, adding a leading ``key_col`` column that holds each DataFrame's key."""
    return union_all(
        df.select(F.lit(key).alias(key_col), "*") for key, df in dfs.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation. Using Arrow avoids starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with no rows that Spark's optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)
