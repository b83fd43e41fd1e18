"""DuckDB SQL equivalents of :mod:`riskloom.plans.history`, using plain joins between applications and credits."""

from riskloom.plans.shared_sql import (
    ACCOUNTS,
    CREDIT_REPORTS,
    CREDITS,
    PARSED_APPLICANTS,
    PARSED_CREDITS,
    LATEST_APPLICATIONS,
    NORMALIZED_APPLICANTS,
    NORMALIZED_CREDITS,
    REQUESTS,
    parse_date_sql,
)
from riskloom.plans.stages_sql import (
    feature_table_sql,
    prior_history_sql,
    clean_rows_sql,
    add_features_sql,
)

_LENDER = "p.nom, p.type, p.pays AS pays_y, p.seuil_score, p.volume_mensuel"

PRIOR_CREDIT_SUMMARY = prior_history_sql(LATEST_APPLICATIONS, "applicant_id")

HISTORY_AT_OWN_DATE = f"""
SELECT source_seq, applicant_id, date_demande, h.* EXCLUDE (source_seq)
FROM {PARSED_APPLICANTS} LEFT JOIN ({prior_history_sql(PARSED_APPLICANTS, "source_seq")}) h USING (source_seq)
"""

SORTED_PRIOR_CREDITS = f"""
SELECT row_number() OVER (ORDER BY c.applicant_id, date_credit, credit_id) AS row_no, c.*, date_demande, {_LENDER}
FROM {PARSED_CREDITS} c
JOIN {LATEST_APPLICATIONS} a ON a.applicant_id = c.applicant_id AND date_credit < date_demande
LEFT JOIN partners_metadata p ON p.partenaire_id = c.partenaire_id
"""

LIFETIME_MEASURES = """
    count(credit_id) AS nb_credits_passes, coalesce(sum(nb_retards), 0)::BIGINT AS total_retards_passes,
    coalesce(max(jours_retard_max), 0) AS max_jours_retard_absolu,
    coalesce(sum(montant_xaf), 0) AS montant_total_emprunte
"""

LIFETIME_TOTALS = f"""
SELECT source_seq, applicant_id, {LIFETIME_MEASURES}
FROM applicants LEFT JOIN {CREDITS} USING (applicant_id)
GROUP BY source_seq, applicant_id
"""

LAST_STATUS = f"""
SELECT source_seq, applicant_id, coalesce(statut_final, 'Nouveau Client') AS last_status
FROM applicants LEFT JOIN (SELECT * FROM {NORMALIZED_CREDITS} WHERE statut_final IS NOT NULL) USING (applicant_id)
QUALIFY row_number() OVER (PARTITION BY source_seq ORDER BY date_credit DESC NULLS LAST, credit_id DESC) = 1
"""

SUBMISSIONS_WITH_CREDITS = f"""
SELECT a.* RENAME (pays AS pays_x), c.* EXCLUDE (applicant_id)
FROM {NORMALIZED_APPLICANTS} a JOIN {NORMALIZED_CREDITS} c ON c.applicant_id = a.applicant_id
"""

SUBMISSIONS_WITH_CREDITS_AND_LENDERS = f"""
SELECT j.*, {_LENDER} FROM ({SUBMISSIONS_WITH_CREDITS}) j JOIN partners_metadata p ON p.partenaire_id = j.partenaire_id
"""

_DATED_REQUESTS = f"(SELECT * REPLACE ({parse_date_sql('date_demande')} AS date_demande) FROM {REQUESTS})"

REQUEST_FEATURES = add_features_sql(clean_rows_sql(f"""
        SELECT r.* EXCLUDE (sent_at, partenaire_id) RENAME (pays AS pays_x),
               h.* EXCLUDE (request_id), m.* EXCLUDE (applicant_id)
        FROM {_DATED_REQUESTS} r
        LEFT JOIN ({prior_history_sql(_DATED_REQUESTS, "request_id")}) h ON h.request_id = r.request_id
        LEFT JOIN {ACCOUNTS} m ON m.applicant_id = r.applicant_id
        """))

CUTOFF_AUDIT = f"""
SELECT CASE WHEN a.applicant_id IS NULL THEN 'unknown_applicant'
            WHEN date_demande IS NULL THEN 'undated_application'
            WHEN date_credit IS NULL THEN 'undated_credit'
            WHEN date_credit < date_demande THEN 'prior'
            WHEN date_credit = date_demande THEN 'at_cutoff'
            ELSE 'after_cutoff' END AS outcome,
       count(*) AS credit_rows, count(DISTINCT c.applicant_id) AS applicant_count,
       coalesce(sum(montant_xaf), 0) AS total_amount
FROM {PARSED_CREDITS} c LEFT JOIN {LATEST_APPLICATIONS} a ON a.applicant_id = c.applicant_id
GROUP BY 1
"""

CURRENT_CREDITS = f"""
SELECT * EXCLUDE (reported_at),
       CASE WHEN update_id IS NULL THEN 'kept'
            WHEN bool_or(update_id IS NULL) OVER (PARTITION BY applicant_id, credit_id) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM (SELECT * FROM {CREDITS} UNION ALL BY NAME SELECT * FROM {CREDIT_REPORTS})
WINDOW newest_first AS (PARTITION BY applicant_id, credit_id ORDER BY reported_at DESC NULLS LAST, update_id DESC)
QUALIFY row_number() OVER newest_first = 1
"""

REFRESHED_FEATURES = f"""
SELECT *, applicant_id IN (SELECT applicant_id FROM credit_updates) AS refreshed
FROM ({feature_table_sql(f"({CURRENT_CREDITS})")})
"""
