"""DuckDB reference queries for the rule-based jobs in :mod:`riskloom.plans.decisions`."""

from riskloom.plans.shared_sql import (
    NORMALIZED_FORM_CATEGORIES,
    LATEST_APPLICATIONS,
    REQUESTS,
)

ELIGIBILITY = f"""
WITH decided AS (
    SELECT request_id, partenaire_id, seuil_score,
           CASE WHEN age < 18 THEN 'minor' WHEN ratio_endettement > 1 THEN 'over_indebted'
                WHEN historique_credit < seuil_score THEN 'below_threshold' ELSE 'accepted' END AS reason,
           age + ratio_endettement + historique_credit + seuil_score IS NOT NULL AS fully_checked
    FROM {REQUESTS} LEFT JOIN partners_metadata USING (partenaire_id)
)
SELECT request_id, partenaire_id, seuil_score, reason = 'accepted' AS eligible, reason, fully_checked FROM decided
"""

THRESHOLD_BACKTEST = f"""
WITH population AS (SELECT * FROM {LATEST_APPLICATIONS} WHERE defaut_paiement IN (0, 1) AND historique_credit IS NOT NULL),
     admissible AS (SELECT * FROM population WHERE (age < 18 OR ratio_endettement > 1) IS NOT TRUE)
SELECT partenaire_id, seuil_score, count(applicant_id) AS accepted,
       count(*) FILTER (defaut_paiement = 1) AS accepted_defaults,
       accepted / (SELECT nullif(count(*), 0) FROM population) AS acceptance_rate,
       accepted_defaults / nullif(accepted, 0) AS default_rate
FROM partners_metadata LEFT JOIN admissible ON historique_credit >= seuil_score
GROUP BY partenaire_id, seuil_score
"""

REFUSALS_BY_SEGMENT = f"""
SELECT ['country_sector', 'country', 'sector', 'total'][1 + grouping(pays, secteur_activite)] AS breakdown,
       pays, secteur_activite, count(*) AS applicant_count, count(*) FILTER (defaut_paiement = 1) AS defaulters,
       count(*) FILTER (is_refused) AS refused,
       count(*) FILTER (is_refused AND defaut_paiement = 1) AS refused_defaulters,
       refused_defaulters / nullif(defaulters, 0) AS defaulter_refusal_rate
FROM (SELECT * REPLACE ({NORMALIZED_FORM_CATEGORIES}),
             age < 18 OR ratio_endettement > 1 OR historique_credit < 572 AS is_refused
      FROM {LATEST_APPLICATIONS} WHERE defaut_paiement IN (0, 1))
GROUP BY CUBE (pays, secteur_activite)
"""
