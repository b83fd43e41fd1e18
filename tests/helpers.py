"""Test helpers for comparing results, running DuckDB queries and injecting job failures."""

import math
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom import settings
from riskloom.sources import files
from riskloom.sources.schemas import RAW_TABLE_SCHEMAS

LARGE_DATA_SETTINGS = {
    settings.HOT_KEY_ROWS.key: "20",
    settings.BROADCAST_BYTES.key: "-1",
    settings.NEIGHBOUR_CELL_ROWS.key: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


class Stop(Exception):
    """Raised to simulate a job crash."""


def fail_before_commit(path_substring):
    """Return a patch that fails a job after its data write, before it commits metadata matching ``path_substring``."""
    original_write_note = files.write_note

    def write_or_fail(spark, path, metadata):
        if metadata and path_substring in path:
            raise Stop
        original_write_note(spark, path, metadata)

    return mock.patch.object(files, "write_note", write_or_fail)


def run_sql(sql, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in RAW_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def as_arrow(table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def as_pandas(table):
    return as_arrow(table).to_pandas()


def collect_rows(table):
    """Collect a DataFrame or Arrow table into a list of tuples."""
    return list(
        zip(*(column.to_pylist() for column in as_arrow(table).columns), strict=True)
    )


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance):
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two lists of tuples match within ``tolerance``, ignoring row order."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"\n   got {actual_row}\nwanted {expected_row}"


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that two tables have the same column names, types and rows, ignoring row order."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert [_describe_field(field) for field in actual.schema] == [
        _describe_field(field) for field in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected), tolerance)


def _describe_field(field):
    return field.name, (
        f"list of {field.type.value_type}"
        if pa.types.is_list(field.type)
        else str(field.type)
    )


def rank_sum_auc(pdf, score_col="probability", label_col="defaut_paiement"):
    """Compute ROC AUC from a pandas DataFrame using the rank-sum formula."""
    num_positives = pdf[label_col].sum()
    rank_sum = pdf[score_col].rank()[pdf[label_col] == 1].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(pdf) - num_positives)
    )
