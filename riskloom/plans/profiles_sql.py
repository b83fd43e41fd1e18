"""DuckDB reference queries for the exact (non-approximate) jobs in :mod:`riskloom.plans.profiles`."""

from riskloom.plans.shared_sql import (
    ACCOUNTS,
    FEED_COLUMN_TYPES,
    NORMALIZED_APPLICANTS,
    NORMALIZED_CREDITS,
    union_all,
)

_TABLES = {
    "applicants": f"(SELECT * EXCLUDE (source_seq) FROM {NORMALIZED_APPLICANTS})",
    "credit_history": NORMALIZED_CREDITS,
    "mobile_money_transactions": ACCOUNTS,
    "partners_metadata": "(SELECT * FROM partners_metadata)",
}
_TYPE_NAMES = {
    "VARCHAR": "text",
    "BIGINT": "integer",
    "INTEGER": "integer",
    "DOUBLE": "float",
}
_TYPES = {
    table: {
        name: "timestamp" if name.startswith("date_") else _TYPE_NAMES[sql_type]
        for name, sql_type in schema.items()
    }
    for table, schema in FEED_COLUMN_TYPES.items()
} | {
    "partners_metadata": dict.fromkeys(["partenaire_id", "nom", "type", "pays"], "text")
    | dict.fromkeys(["seuil_score", "volume_mensuel"], "integer")
}
_COLUMNS = [
    (table, column, dtype)
    for table, schema in _TYPES.items()
    for column, dtype in schema.items()
]
_TABLE_CTES = "WITH " + ", ".join(
    f"readable_{table} AS MATERIALIZED {query}" for table, query in _TABLES.items()
)

COLUMN_OVERVIEW = _TABLE_CTES + union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{dtype}' AS data_type,
           {len(_TYPES[table])} AS column_count,
           count(*) AS row_count, count({column}) AS present_count,
           100 * (row_count - present_count) / nullif(row_count, 0) AS missing_pct
    FROM readable_{table}
    """ for table, column, dtype in _COLUMNS)

SUMMARY_STATISTICS = _TABLE_CTES + union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(x) AS value_count, avg(x) AS mean,
           {"NULL::DOUBLE" if dtype == "timestamp" else "stddev_samp(x)"} AS std, min(x) AS min_value,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
           max(x) AS max_value
    FROM (SELECT {f"epoch({column})" if dtype == "timestamp" else column}::DOUBLE AS x FROM readable_{table})
    """ for table, column, dtype in _COLUMNS if dtype != "text")

DISTINCT_COUNTS = _TABLE_CTES + union_all(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(DISTINCT {column}) AS distinct_count
    FROM readable_{table}
    """ for table, column, _ in _COLUMNS)

DUPLICATE_COUNTS = _TABLE_CTES + union_all(f"""
    SELECT '{table}' AS table_name, row_count, row_count - distinct_rows AS duplicate_rows,
           100 * duplicate_rows / nullif(row_count, 0) AS duplicate_pct
    FROM (SELECT count(*) AS row_count,
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM readable_{table})) AS distinct_rows
          FROM readable_{table})
    """ for table in _TABLES)


def _missing_patterns_sql(table: str) -> str:
    null_column_exprs = ", ".join(
        f"CASE WHEN {column} IS NULL THEN '{column}' END" for column in _TYPES[table]
    )
    return f"""
    SELECT '{table}' AS table_name, concat_ws(',', {null_column_exprs}) AS missing_columns, count(*) AS row_count,
           count(*) / (SELECT count(*) FROM {table}) AS share
    FROM {_TABLES[table]}
    GROUP BY 2
    """


MISSING_PATTERNS = union_all(
    map(_missing_patterns_sql, ["applicants", "credit_history"])
)
