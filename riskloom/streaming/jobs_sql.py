"""DuckDB reference queries for the output of :mod:`riskloom.streaming.jobs` after all input is processed."""

from riskloom.plans.decisions_sql import ELIGIBILITY
from riskloom.plans.history_sql import CURRENT_CREDITS, LIFETIME_MEASURES
from riskloom.plans.ingestion_sql import accepted_rows_sql
from riskloom.plans.shared_sql import (
    NORMALIZED_APPLICANTS,
    REQUESTS,
    normalize_category_sql,
    parse_date_sql,
)

DELIVERED_CREDITS = f"""
SELECT * REPLACE ({parse_date_sql("date_credit")} AS date_credit, {normalize_category_sql("statut_final")} AS statut_final)
FROM ({accepted_rows_sql("credit_history")})
"""

MONTHLY_RATES_BY_COUNTRY = f"""
SELECT last_day(date_demande) AS month_end, pays,
       count(defaut_paiement) AS demandes, avg(defaut_paiement) AS taux_default
FROM {NORMALIZED_APPLICANTS}
WHERE date_demande IS NOT NULL
GROUP BY 1, 2
"""

CURRENT_CREDIT_TOTALS = f"SELECT applicant_id, {LIFETIME_MEASURES} FROM ({CURRENT_CREDITS}) GROUP BY applicant_id"

DAILY_DECISIONS = f"""
SELECT sent_at::DATE AS request_day, e.partenaire_id, count(*) AS requests,
       count(*) FILTER (reason = 'accepted') AS accepted, count(*) FILTER (reason = 'minor') AS minor,
       count(*) FILTER (reason = 'over_indebted') AS over_indebted,
       count(*) FILTER (reason = 'below_threshold') AS below_threshold
FROM ({ELIGIBILITY}) e JOIN {REQUESTS} USING (request_id)
GROUP BY 1, 2
"""
