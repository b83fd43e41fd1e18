"""DuckDB reference queries for :mod:`riskloom.plans.segments`."""

from riskloom.plans.history_sql import LAST_STATUS
from riskloom.plans.shared_sql import (
    APPLICANTS,
    PARSED_APPLICANTS,
    NORMALIZED_APPLICANTS,
    NORMALIZED_CREDITS,
    union_all,
)

DEFAULT_RATE_BY_COUNTRY = f"""
SELECT pays, count(defaut_paiement) AS applications, avg(defaut_paiement) AS default_rate,
       (row_number() OVER (ORDER BY default_rate DESC NULLS LAST, pays NULLS LAST))::INTEGER AS rate_rank
FROM {NORMALIZED_APPLICANTS}
GROUP BY pays
"""

DEFAULT_RATE_FIRST_TIME = f"""
SELECT historique_credit IS NULL AS first_time, count(defaut_paiement) AS applications,
       avg(defaut_paiement) AS default_rate,
       (SELECT avg(defaut_paiement) FROM applicants) AS overall_rate
FROM {APPLICANTS}
GROUP BY 1
"""


def _outcome_shares_sql(relation: str, group_column: str) -> str:
    return f"""
    SELECT {group_column}, count(*) AS applications,
           100 * avg(1 - defaut_paiement) AS repaid_pct, 100 * avg(defaut_paiement) AS default_pct
    FROM {relation}
    WHERE defaut_paiement IN (0, 1) AND {group_column} IS NOT NULL
    GROUP BY {group_column}
    """


DEFAULT_SHARE_BY_SECTOR = _outcome_shares_sql(NORMALIZED_APPLICANTS, "secteur_activite")
DEFAULT_SHARE_BY_LAST_STATUS = _outcome_shares_sql(
    f"applicants JOIN ({LAST_STATUS}) USING (source_seq)", "last_status"
)

CLASS_BALANCE = """
SELECT defaut_paiement, count(*) AS row_count, count(*) / (SELECT count(*) FROM applicants) AS share,
       CASE WHEN defaut_paiement IN (0, 1) THEN
           (SELECT count(*) / count(DISTINCT defaut_paiement) FROM applicants WHERE defaut_paiement IN (0, 1))
           / count(*)
       END AS balanced_weight,
       CASE WHEN defaut_paiement = 1 THEN (SELECT count(*) FROM applicants WHERE defaut_paiement = 0) / count(*) END
           AS positive_weight
FROM applicants
GROUP BY defaut_paiement
"""

CATEGORY_COUNTS = union_all(
    f"""
    SELECT '{column}' AS column_name, {column} AS category, count(*) AS row_count,
           CASE WHEN {column} IS NOT NULL
                THEN row_number() OVER (ORDER BY {column} IS NULL, count(*) DESC, {column}) END::INTEGER
               AS count_rank
    FROM {relation}
    GROUP BY {column}
    """
    for relation, column in [
        (NORMALIZED_APPLICANTS, "secteur_activite"),
        (NORMALIZED_CREDITS, "statut_final"),
    ]
)

MONTHLY_DEFAULT_RATE = f"""
WITH calendar AS (
    SELECT last_day(unnest(generate_series(
               date_trunc('month', min(date_demande)), max(date_demande), INTERVAL 1 MONTH)))
               AS month_end
    FROM {PARSED_APPLICANTS}
)
SELECT month_end, count(defaut_paiement) AS demandes, avg(defaut_paiement) AS taux_default
FROM calendar LEFT JOIN {PARSED_APPLICANTS} ON last_day(date_demande) = month_end
GROUP BY month_end
"""

LENDER_PORTFOLIO = f"""
SELECT partenaire_id, nom, type, pays, count(credit_id) AS credit_rows, count(DISTINCT applicant_id) AS borrowers,
       coalesce(sum(montant_xaf), 0) AS total_amount, coalesce(sum(nb_retards), 0)::BIGINT AS late_instalments,
       max(jours_retard_max) AS worst_delay, avg((statut_final = 'Defaut')::INTEGER) AS default_share
FROM partners_metadata LEFT JOIN {NORMALIZED_CREDITS} USING (partenaire_id)
GROUP BY partenaire_id, nom, type, pays
"""
