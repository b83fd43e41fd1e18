"""Readers that load the raw tables in a data directory with their declared schemas.

A table is ``<name>.parquet`` or ``<name>.csv``, either a single file or a directory of part files. NaN
and infinite values are converted to null on read, so downstream steps do not need to handle them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import nullify_non_finite
from riskloom.operators.ordering import with_row_number
from riskloom.sources import files, formats
from riskloom.sources.schemas import FEED_SCHEMAS, RAW_TABLE_SCHEMAS, REQUEST_ID


class SourceTables(NamedTuple):
    """The four source tables used to build applicant features."""

    applicants: DataFrame
    credit_history: DataFrame
    mobile_money_transactions: DataFrame
    partners_metadata: DataFrame


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a raw table, preferring Parquet when both formats exist."""
    for extension in ("parquet", "csv"):
        path = f"{data_dir}/{name}.{extension}"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table."""
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        return nullify_non_finite(
            spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(path)
        )
    if name != "applicants":
        return nullify_non_finite(
            formats.read_external_csv(spark, path, RAW_TABLE_SCHEMAS[name])
        )
    # Derive arrival order from file name and line position, so it does not depend on Spark's input splits.
    positioned_df = formats.read_external_csv(
        spark, path, FEED_SCHEMAS[name], place_as="_place"
    )
    return nullify_non_finite(
        with_row_number(positioned_df, ["_place"], "source_seq").select(
            *RAW_TABLE_SCHEMAS[name].names
        )
    )


def get_table_fingerprints(
    spark: SparkSession, data_dir: str, *names: str
) -> list[str]:
    """Return a fingerprint per raw table that changes whenever the table is overwritten or appended to."""
    return [
        files.fingerprint(spark, resolve_table_path(spark, data_dir, name))
        for name in names
    ]


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several raw tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def read_sources(spark: SparkSession, data_dir: str) -> SourceTables:
    """Read the four source tables."""
    return SourceTables(**read_tables(spark, data_dir, *SourceTables._fields))


def read_requests(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read distinct scoring requests (retries are exact duplicates), optionally only ``request_id`` and ``columns``."""
    requests = read_table(spark, data_dir, "scoring_requests")
    return (requests.select(REQUEST_ID, *columns) if columns else requests).distinct()


def find_missing_columns(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the declared columns missing from a raw table. The Parquet reader would silently fill them with nulls."""
    path = resolve_table_path(spark, data_dir, name)
    if path.endswith(".parquet"):
        expected_schema, actual_columns = RAW_TABLE_SCHEMAS[
            name
        ], formats.parquet_columns(spark, path)
    else:
        expected_schema, actual_columns = FEED_SCHEMAS.get(
            name, RAW_TABLE_SCHEMAS[name]
        ), formats.csv_columns(spark, path)
    return [column for column in expected_schema.names if column not in actual_columns]
