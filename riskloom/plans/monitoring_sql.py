"""DuckDB SQL equivalent of :func:`riskloom.plans.monitoring.monthly_input_drift`."""

from pyspark.sql.types import NumericType

from riskloom.credit.features import FLAG_COLUMNS
from riskloom.ml.models import LEAKY_COLUMNS
from riskloom.plans.history_sql import REQUEST_FEATURES
from riskloom.plans.stages_sql import FEATURE_TABLE
from riskloom.sources.schemas import FEATURES_SCHEMA, LABEL

_UNPIVOT_STRUCTS = ", ".join(
    (
        f"{{column_name: '{field.name}', number: floor({field.name}::DOUBLE * 1000000 + 0.5), category: NULL}}"
        if isinstance(field.dataType, NumericType) and field.name not in FLAG_COLUMNS
        else f"{{column_name: '{field.name}', number: NULL, category: {field.name}::VARCHAR}}"
    )
    for field in FEATURES_SCHEMA
    if field.name not in (*LEAKY_COLUMNS, LABEL)
)

INPUT_DRIFT = f"""
WITH training AS MATERIALIZED (
    SELECT unnest([{_UNPIVOT_STRUCTS}], recursive := true) FROM ({FEATURE_TABLE}) WHERE defaut_paiement IN (0, 1)
), requests AS MATERIALIZED (
    SELECT last_day(sent_at) AS month_end, unnest([{_UNPIVOT_STRUCTS}], recursive := true)
    FROM ({REQUEST_FEATURES}) JOIN (SELECT DISTINCT request_id, sent_at FROM scoring_requests) USING (request_id)
), learned AS (
    SELECT column_name, seen, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT column_name, list(number ORDER BY number) FILTER (number IS NOT NULL) AS sorted,
                 list(DISTINCT category) AS seen
          FROM training GROUP BY column_name)
), shares AS MATERIALIZED (
    SELECT month_end, column_name,
           CASE WHEN number IS NOT NULL THEN coalesce(len([cut FOR cut IN cuts IF cut < number]), 0)::VARCHAR
                WHEN category IS NULL THEN 'missing'
                WHEN list_contains(seen, category) THEN '=' || category ELSE 'unseen' END AS bin,
           greatest(count(*) / sum(count(*)) OVER (PARTITION BY month_end, column_name), 0.0001) AS share
    FROM (FROM requests UNION ALL BY NAME FROM training) LEFT JOIN learned USING (column_name)
    GROUP BY 1, 2, 3
), months AS (
    SELECT month_end, column_name, count(*) AS request_count,
           count(*) - count(number) - count(category) AS missing_count
    FROM requests GROUP BY 1, 2
), terms AS (
    SELECT m.*, coalesce(recent.share, 0.0001) AS q, coalesce(baseline.share, 0.0001) AS p
    FROM months m JOIN (SELECT DISTINCT column_name, bin FROM shares) USING (column_name)
    LEFT JOIN shares recent USING (month_end, column_name, bin)
    LEFT JOIN (SELECT column_name, bin, share FROM shares WHERE month_end IS NULL) baseline USING (column_name, bin)
)
SELECT month_end, column_name, request_count, missing_count,
       CASE WHEN EXISTS (FROM training) THEN sum((q - p) * ln(q / p)) END AS psi
FROM terms GROUP BY 1, 2, 3, 4
"""
