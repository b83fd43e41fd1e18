"""DuckDB reference queries for the output tables of the collect, clean and features stages."""

from riskloom.plans.shared_sql import (
    ACCOUNTS,
    CREDITS,
    PARSED_APPLICANTS,
    LATEST_APPLICATIONS,
    normalize_category_sql,
    parse_date_sql,
)


def _last_non_null_sql(column: str) -> str:
    return f"first({column} ORDER BY date_credit DESC, credit_id DESC) FILTER ({column} IS NOT NULL)"


def prior_history_sql(
    applications: str, key_column: str, credits: str = CREDITS
) -> str:
    """Build a query that aggregates prior credits by ``key_column``, omitting applications that have none."""
    return f"""
    SELECT a.{key_column}, coalesce(sum(montant_xaf), 0) AS total_montant_xaf, avg(montant_xaf) AS avg_credit_xaf,
           coalesce(sum(nb_retards), 0)::BIGINT AS total_retards, max(jours_retard_max) AS max_retard,
           count(*) AS nb_credit, {_last_non_null_sql("c.statut_final")} AS statut_final,
           {_last_non_null_sql("p.nom")} AS nom, {_last_non_null_sql("p.type")} AS type,
           {_last_non_null_sql("p.pays")} AS pays_y, {_last_non_null_sql("p.seuil_score")} AS seuil_score,
           {_last_non_null_sql("p.volume_mensuel")} AS volume_mensuel,
           floor(min(epoch(date_demande) - epoch(date_credit)) / 86400)::BIGINT AS jours_depuis_dernier_credit
    FROM {applications} a
    JOIN (SELECT * REPLACE ({parse_date_sql("date_credit")} AS date_credit) FROM {credits}) c
      ON c.applicant_id = a.applicant_id AND date_credit < date_demande
    LEFT JOIN partners_metadata p ON p.partenaire_id = c.partenaire_id
    GROUP BY a.{key_column}
    """


def _join_sources_sql(applications: str, credits: str) -> str:
    return f"""
    SELECT a.* RENAME (pays AS pays_x), h.* EXCLUDE (applicant_id), m.* EXCLUDE (applicant_id)
    FROM {applications} a
    LEFT JOIN ({prior_history_sql(LATEST_APPLICATIONS, "applicant_id", credits)}) h ON h.applicant_id = a.applicant_id
    LEFT JOIN {ACCOUNTS} m ON m.applicant_id = a.applicant_id
    """


def clean_rows_sql(merged_query: str) -> str:
    """Build a query that clips or nullifies invalid values, normalizes categories and adds missing-value flags."""
    country_expr = normalize_category_sql("pays_x", "pays", "WHEN 'rca' THEN 'CAF'")
    operator_expr = normalize_category_sql(
        "operateur", more_aliases="WHEN 'mtnmomo' THEN 'MTN' WHEN 'mixte' THEN 'Mixte'"
    )
    return f"""
    SELECT * REPLACE (
               CASE WHEN age < 18 THEN 18 WHEN age > 75 THEN 75 ELSE age END AS age,
               CASE WHEN ratio_endettement < 0 THEN 0 ELSE ratio_endettement END AS ratio_endettement,
               CASE WHEN revenu_mensuel_xaf >= 0 THEN revenu_mensuel_xaf END AS revenu_mensuel_xaf,
               {country_expr} AS pays_x, {operator_expr} AS operateur, {normalize_category_sql("zone")} AS zone,
               {normalize_category_sql("secteur_activite")} AS secteur_activite, {normalize_category_sql("statut_final")} AS statut_final),
           (nb_transactions_mois IS NULL)::INTEGER AS nb_transactions_mois_missing,
           (jours_depuis_dernier_credit IS NULL)::INTEGER AS jours_depuis_dernier_credit_missing,
           (nb_credit IS NULL)::INTEGER AS nb_credit_missing,
           (max_retard IS NULL)::INTEGER AS max_retard_missing,
           (anciennete_compte_mois IS NULL)::INTEGER AS anciennete_compte_mois_missing,
           (anciennete_emploi IS NULL)::INTEGER AS anciennete_emploi_missing
    FROM ({merged_query})
    """


def add_features_sql(cleaned_query: str) -> str:
    """Build a query that adds the twelve derived features to the cleaned rows."""
    return f"""
    SELECT *, historique_credit IS NULL AS flag_primo_demandeur,
           volume_entrant_xaf - volume_sortant_xaf AS solde_flux_mm,
           volume_entrant_xaf / nullif(volume_sortant_xaf, 0) AS ratio_flux_mm,
           volume_entrant_xaf + volume_sortant_xaf AS volume_mm_total,
           volume_mm_total / nullif(revenu_mensuel_xaf, 0) AS ratio_volume_mm_revenu,
           CASE WHEN anciennete_compte_mois > -1 THEN regularite_score * ln(1 + anciennete_compte_mois) END
               AS score_regularite_pondere,
           total_retards / nb_credit AS taux_retard_credit,
           avg_credit_xaf / nullif(revenu_mensuel_xaf, 0) AS montant_moyen_credit_sur_revenu,
           total_montant_xaf / nullif(revenu_mensuel_xaf, 0) AS montant_total_credit_sur_revenu,
           ln(1 + revenu_mensuel_xaf) AS log_revenu_mensuel_xaf,
           1 / (1 + jours_depuis_dernier_credit) AS anciennete_credit_normalisee,
           coalesce(ratio_endettement > 1, false)::INTEGER AS flag_surendette
    FROM ({cleaned_query})
    """


def _cleaned_table_sql(credits: str) -> str:
    return clean_rows_sql(
        _join_sources_sql(
            f"(SELECT * EXCLUDE (source_seq, submissions) FROM {LATEST_APPLICATIONS})",
            credits,
        )
    )


def feature_table_sql(credits: str) -> str:
    """Build the feature table query using the given ``credits`` relation."""
    return add_features_sql(_cleaned_table_sql(credits))


MERGED_APPLICATIONS = _join_sources_sql(PARSED_APPLICANTS, CREDITS)
CLEANED_APPLICATIONS = _cleaned_table_sql(CREDITS)
FEATURE_TABLE = feature_table_sql(CREDITS)
