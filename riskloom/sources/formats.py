"""Write tables as CSV or Parquet and read them back with an explicit schema."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Markers that external systems use for missing numeric values, in lower case.
_NULL_MARKERS = ("nan", "na", "n/a", "null", "none")

# Strings may contain line breaks and multiline CSV is not splittable, so cap the file size.
_CSV_ROWS_PER_FILE = 500_000
# The files are not splittable anyway, so gzip does not reduce parallelism.
_CSV_COMPRESSION = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with gzipped CSV with a header. Nulls become empty fields and empty strings become ``""``."""
    writer = df.write.options(
        **_CSV_DIALECT,
        **_CSV_COMPRESSION,
        lineSep="\n",
        maxRecordsPerFile=_CSV_ROWS_PER_FILE,
    )
    writer.csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv` losslessly. Fail on a header mismatch or malformed record."""
    # Spark reads an unquoted empty field as the null marker. A unique marker keeps "" distinct from null.
    null_marker = uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_DIALECT, lineSep="\n", multiLine=True, nullValue=null_marker
    )
    return reader.csv(path, schema, enforceSchema=False, mode="FAILFAST")


def read_external_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    place_as: str | None = None,
) -> DataFrame:
    """Read external CSV with one record per line and empty fields as null. Infer types if no schema is given.

    With a schema, columns are matched by name and extra columns are ignored. Missing or duplicate columns,
    inconsistent headers across part files, malformed records and unparseable numbers raise an error.
    ``place_as`` names an extra sort key column that orders records by file name and line.
    """
    reader = spark.read.options(**_CSV_DIALECT)
    sort_key = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    extra_columns = [sort_key.alias(place_as)] if place_as else []
    if schema is None:
        return reader.csv(path, inferSchema=True).select("*", *extra_columns)
    header = csv_columns(spark, path) or schema.names
    if missing_columns := [name for name in schema.names if name not in header]:
        raise ValueError(
            f"The header of {path} lacks or repeats {', '.join(missing_columns)}."
        )
    string_schema = StructType([StructField(name, StringType()) for name in header])
    return reader.csv(path, string_schema, enforceSchema=False, mode="FAILFAST").select(
        *map(_cast_field, schema), *extra_columns
    )


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    # Tools without a nullable integer type write 3 as 3.0.
    candidates = (raw_value, F.regexp_replace(raw_value, r"\.0+$", ""))
    cast_error = F.raise_error(
        F.concat(F.lit(f"Column {field.name} holds the unreadable value "), raw_value)
    )
    value = F.coalesce(
        *(candidate.try_cast(field.dataType) for candidate in candidates), cast_error
    )
    return F.when(~F.lower(raw_value).isin(*_NULL_MARKERS), value).alias(field.name)


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from a CSV table's header."""
    return spark.read.options(**_CSV_DIALECT).csv(path).columns


def parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from a Parquet table's footer."""
    return spark.read.parquet(path).columns


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads the written table."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path)
