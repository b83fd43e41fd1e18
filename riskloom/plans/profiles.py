"""Jobs that profile the source tables column by column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import profiling
from riskloom.plans.inputs import read_normalized
from riskloom.sources.tables import SourceTables, read_tables

ESTIMATED_PERCENTS = (1, 25, 50, 75, 99)


def _read_normalized_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    return {
        name: read_normalized(spark, data_dir, name).drop("source_seq")
        for name in names or SourceTables._fields
    }


def _read_large_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    tables = read_tables(
        spark, data_dir, "applicants", "credit_history", "mobile_money_transactions"
    )
    return {name: df.drop("source_seq") for name, df in tables.items()}


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source table's row and column counts, and each column's data type and null percentage."""
    return profiling.column_overview(_read_normalized_tables(spark, data_dir))


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and quartiles for each numeric and date column."""
    return profiling.describe(_read_normalized_tables(spark, data_dir))


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each column."""
    return profiling.cardinality(_read_normalized_tables(spark, data_dir))


def profile_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows in each source table."""
    return profiling.duplicate_summary(_read_normalized_tables(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count application and credit rows for each combination of null columns."""
    return profiling.missing_together(
        _read_normalized_tables(spark, data_dir, "applicants", "credit_history")
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles and tail percentiles of each raw numeric column in a single scan."""
    return profiling.estimate_quantiles(
        _read_large_raw_tables(spark, data_dir), ESTIMATED_PERCENTS
    )


def approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column in a single scan, without shuffling the values."""
    return profiling.estimate_cardinality(_read_large_raw_tables(spark, data_dir))
