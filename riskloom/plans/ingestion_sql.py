"""DuckDB SQL equivalents of :mod:`riskloom.plans.ingestion`."""

from riskloom.plans.shared_sql import FEED_COLUMN_TYPES, union_all

_PARSED_LINES = r"""(
    SELECT file_id, feed, line_no, line,
           [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT file_id, feed, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
          FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
                FROM csv_deliveries))
    WHERE line <> ''
)"""


def _is_valid_sql(field: str, sql_type: str) -> str:
    if sql_type == "DOUBLE":
        return (
            rf"regexp_full_match({field}, '|NaN|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        )
    return rf"({field} = '' OR regexp_full_match({field}, '[+-]?\d+') AND try_cast({field} AS {sql_type}) IS NOT NULL)"


def _cast_field_sql(field: str, sql_type: str) -> str:
    cast_expr = f"try_cast(nullif({field}, '') AS {sql_type})"
    return (
        f"CASE WHEN isfinite({cast_expr}) THEN {cast_expr} END"
        if sql_type == "DOUBLE"
        else cast_expr
    )


def _validated_lines_sql(feed: str) -> str:
    types = FEED_COLUMN_TYPES[feed].values()
    numeric_fields = {
        f"fields[{i}]": sql_type
        for i, sql_type in enumerate(types, start=1)
        if sql_type != "VARCHAR"
    }
    valid_condition = " AND ".join(
        _is_valid_sql(field, sql_type) for field, sql_type in numeric_fields.items()
    )
    return f"""(
        SELECT *, CASE WHEN len(fields) <> {len(types)} THEN 'wrong_field_count'
                       WHEN {valid_condition} THEN 'accepted' ELSE 'bad_number' END AS outcome
        FROM {_PARSED_LINES}
        WHERE feed = '{feed}' AND line_no > 1
    )"""


def accepted_rows_sql(feed: str) -> str:
    """Build a query that returns a feed's valid lines as typed rows."""
    columns = enumerate(FEED_COLUMN_TYPES[feed].items(), start=1)
    select_exprs = (
        _cast_field_sql(f"fields[{i}]", sql_type) + f' AS "{name}"'
        for i, (name, sql_type) in columns
    )
    return f"SELECT file_id, {', '.join(select_exprs)} FROM {_validated_lines_sql(feed)} WHERE outcome = 'accepted'"


DELIVERED_APPLICANTS = accepted_rows_sql("applicants")

LINE_RECONCILIATION = union_all(f"""
    SELECT file_id, feed, count(outcome) AS data_lines, count(*) FILTER (outcome = 'accepted') AS accepted,
           count(*) FILTER (outcome = 'wrong_field_count') AS wrong_field_count,
           count(*) FILTER (outcome = 'bad_number') AS bad_number
    FROM csv_deliveries LEFT JOIN {_validated_lines_sql(feed)} USING (file_id, feed)
    WHERE feed = '{feed}'
    GROUP BY file_id, feed
    """ for feed in FEED_COLUMN_TYPES)

REJECTED_LINES = union_all(f"""
    SELECT file_id, feed, line_no::INTEGER AS line_no, line AS raw_line, outcome AS reason
    FROM {_validated_lines_sql(feed)}
    WHERE outcome <> 'accepted'
    """ for feed in FEED_COLUMN_TYPES)

INFERRED_TYPES = rf"""
WITH header AS (
    SELECT file_id, len(fields) AS width, unnest(fields) AS column_name,
           generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM {_PARSED_LINES} WHERE line_no = 1
), cells AS (
    SELECT h.file_id, column_no, column_name, nullif(nullif(fields[column_no], ''), 'NaN') AS field
    FROM header h LEFT JOIN {_PARSED_LINES} l ON l.file_id = h.file_id AND line_no > 1 AND len(fields) = width
)
SELECT file_id, column_no, column_name,
       CASE WHEN count(field) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(field, '-?\d+')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '-?\d+(\.\d+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(field) AS present_count
FROM cells
GROUP BY file_id, column_no, column_name
"""
