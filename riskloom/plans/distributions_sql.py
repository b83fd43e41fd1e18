"""DuckDB reference queries for the exact results of :mod:`riskloom.plans.distributions`."""

from collections.abc import Iterable

from riskloom.plans.history_sql import LIFETIME_TOTALS
from riskloom.plans.shared_sql import (
    ACCOUNTS,
    APPLICANTS,
    FORM_DOUBLE_COLUMNS,
    LATEST_APPLICATIONS,
    union_all,
)


def _unpivot_sql(columns: Iterable[str]) -> str:
    return union_all(
        f"SELECT source_seq, defaut_paiement, '{name}' AS column_name, {name}::DOUBLE AS v FROM {APPLICANTS}"
        for name in columns
    )


INCOME_BOX = f"""
WITH incomes AS (
    SELECT revenu_mensuel_xaf AS v, quantile_cont(v, 0.25) OVER () AS a, quantile_cont(v, 0.75) OVER () AS b
    FROM {APPLICANTS}
)
SELECT count(v) AS value_count, max(a) AS q1, median(v) AS median, max(b) AS q3,
       min(v) FILTER (v >= a - 1.5 * (b - a)) AS whisker_low, max(v) FILTER (v <= b + 1.5 * (b - a)) AS whisker_high,
       count(*) FILTER (v < a - 1.5 * (b - a)) AS outliers_low, count(*) FILTER (v > b + 1.5 * (b - a)) AS outliers_high
FROM incomes
"""

_DEBT_RATIOS = f"""(
    SELECT defaut_paiement, ratio_endettement AS v, min(v) OVER () AS least_value, max(v) OVER () AS greatest_value
    FROM {APPLICANTS}
    WHERE defaut_paiement IN (0, 1) AND ratio_endettement IS NOT NULL
)"""

DEBT_RATIO_HISTOGRAM = f"""
WITH spans AS (
    SELECT *, CASE WHEN least_value = greatest_value THEN 0.5 ELSE 0 END AS margin,
           least_value - margin AS lo, (greatest_value + margin - lo) / 40 AS bin_width,
           unnest(range(40))::INTEGER AS bin_no
    FROM {_DEBT_RATIOS}
)
SELECT defaut_paiement, bin_no, lo + bin_no * bin_width AS bin_low, bin_width,
       count(*) FILTER (least(39, floor((v - lo) / bin_width)) = bin_no) AS row_count,
       row_count / (count(*) * bin_width) AS density
FROM spans
GROUP BY defaut_paiement, bin_no, lo, bin_width
"""

DEBT_RATIO_DENSITY = f"""
WITH kernels AS (
    SELECT *, stddev_samp(v) OVER by_class * pow(count(*) OVER by_class, -0.2) AS bandwidth
    FROM {_DEBT_RATIOS}
    WINDOW by_class AS (PARTITION BY defaut_paiement)
    QUALIFY min(v) OVER by_class < max(v) OVER by_class
), visits AS (
    SELECT *, least_value + point_no * (greatest_value - least_value) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INTEGER AS point_no FROM kernels)
), heights AS (
    SELECT defaut_paiement, point_no, x, bandwidth,
           avg(exp(-pow((x - v) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS height
    FROM visits
    GROUP BY defaut_paiement, point_no, x, bandwidth
)
SELECT * EXCLUDE (height), CASE WHEN height < 1e-12 THEN 0 ELSE height END AS density FROM heights
"""

NUMERIC_HISTOGRAMS = f"""
WITH cells AS (
    SELECT * FROM ({_unpivot_sql(FORM_DOUBLE_COLUMNS)}) WHERE v IS NOT NULL AND defaut_paiement IN (0, 1)
), spreads AS (
    SELECT column_name, count(*) AS n, min(v) AS lo, max(v) - min(v) AS r,
           quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM cells
    GROUP BY column_name
), layouts AS (
    SELECT *, CASE WHEN r = 0 THEN 1 ELSE ceil(greatest(log2(n) + 1, r * pow(n, 1 / 3) / nullif(2 * iqr, 0))) END AS k,
           CASE WHEN r = 0 THEN 1 ELSE r / k END AS bin_width
    FROM spreads
), placed AS (
    SELECT *, least(k - 1, floor((v - lo) / bin_width))::BIGINT AS bin_no FROM cells JOIN layouts USING (column_name)
)
SELECT column_name, defaut_paiement, bin_no, lo + bin_no * bin_width AS bin_low, bin_width,
       count(*) AS row_count, count(*) / (n * bin_width) AS density
FROM placed
GROUP BY column_name, defaut_paiement, bin_no, lo, bin_width, n
"""

_CORRELATION_COLUMNS = [
    "age",
    "defaut_paiement",
    "nb_credits_actifs",
    *FORM_DOUBLE_COLUMNS,
]

RANK_CORRELATIONS = f"""
WITH cells AS (
    SELECT * FROM ({_unpivot_sql(_CORRELATION_COLUMNS)}) WHERE v IS NOT NULL
), ranked AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           rank() OVER (PARTITION BY column_a, column_b ORDER BY a.v)
               + (count(*) OVER (PARTITION BY column_a, column_b, a.v) - 1) / 2 AS rank_a,
           rank() OVER (PARTITION BY column_a, column_b ORDER BY b.v)
               + (count(*) OVER (PARTITION BY column_a, column_b, b.v) - 1) / 2 AS rank_b
    FROM cells a JOIN cells b USING (source_seq)
), all_pairs AS (
    SELECT column_a, unnest({_CORRELATION_COLUMNS}) AS column_b FROM (SELECT unnest({_CORRELATION_COLUMNS}) AS column_a)
)
SELECT column_a, column_b, count(rank_a) AS pair_count,
       CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b) THEN corr(rank_a, rank_b) END AS rho
FROM all_pairs LEFT JOIN ranked USING (column_a, column_b)
GROUP BY column_a, column_b
"""

RISK_GRID = union_all(
    f"""
    SELECT '{view}' AS view_name, floor({x})::BIGINT AS x_cell, floor({y})::BIGINT AS y_cell,
           count(*) AS points, avg(defaut_paiement) AS default_rate
    FROM {from_clause}
    WHERE {x} IS NOT NULL AND {y} IS NOT NULL
    GROUP BY 2, 3
    """
    for view, from_clause, x, y in [
        (
            "income_debt",
            APPLICANTS,
            "revenu_mensuel_xaf / 100000",
            "ratio_endettement / 0.125",
        ),
        (
            "tenure_mobile",
            f"{APPLICANTS} JOIN credit_history USING (applicant_id)",
            "anciennete_emploi / 6",
            "mobile_money_score / 5",
        ),
        (
            "inflow_outflow",
            f"(SELECT *, NULL::INTEGER AS defaut_paiement FROM {ACCOUNTS})",
            "volume_entrant_xaf / 50000",
            "volume_sortant_xaf / 50000",
        ),
        (
            "debt_borrowed",
            f"{APPLICANTS} JOIN ({LIFETIME_TOTALS}) USING (source_seq)",
            "ratio_endettement / 0.125",
            "montant_total_emprunte / 500000",
        ),
    ]
)

MOBILE_FLOW_OUTLIERS = f"""
WITH ratios AS (
    SELECT applicant_id, revenu_mensuel_xaf, volume_entrant_xaf + volume_sortant_xaf AS volume_mm_total,
           volume_mm_total / revenu_mensuel_xaf AS ratio_volume_mm_revenu
    FROM {LATEST_APPLICATIONS} JOIN {ACCOUNTS} USING (applicant_id)
    WHERE revenu_mensuel_xaf > 0
), quartiles AS (
    SELECT *, quantile_cont(ratio_volume_mm_revenu, [0.25, 0.75]) OVER () AS q FROM ratios
)
SELECT * EXCLUDE (q), q[2] + 1.5 * (q[2] - q[1]) AS upper_fence
FROM quartiles
WHERE ratio_volume_mm_revenu > upper_fence
"""
