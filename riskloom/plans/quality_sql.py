"""DuckDB reference queries for :mod:`riskloom.plans.quality`."""

from riskloom.plans.shared_sql import (
    LATEST_APPLICATIONS,
    RAW_TABLE_QUERIES,
    normalize_category_sql,
    parse_date_sql,
    union_all,
)

VALUE_RANGE_COUNTS = union_all(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) FILTER ({column} BETWEEN {lower_bound} AND {upper_bound}) AS valid_count,
           count(*) - count({column}) AS missing_count,
           count(*) FILTER ({column} < {lower_bound}) AS below_count,
           count(*) FILTER ({column} > {upper_bound}) AS above_count
    FROM {RAW_TABLE_QUERIES[table]}
    """
    for table, column, lower_bound, upper_bound in [
        ("applicants", "age", 18, 75),
        ("applicants", "revenu_mensuel_xaf", 0, 3000000),
        ("applicants", "anciennete_emploi", 0, 120),
        ("applicants", "ratio_endettement", 0, 3),
        ("applicants", "historique_credit", 300, 850),
        ("applicants", "nb_credits_actifs", 0, 8),
        ("applicants", "mobile_money_score", 0, 100),
        ("applicants", "defaut_paiement", 0, 1),
        ("credit_history", "montant_xaf", 50000, 5000000),
        ("credit_history", "duree_mois", 3, 36),
        ("credit_history", "nb_retards", 0, 7),
        ("credit_history", "jours_retard_max", 0, 119),
        ("mobile_money_transactions", "nb_transactions_mois", 2, 59),
        ("mobile_money_transactions", "volume_entrant_xaf", 300, 1100000),
        ("mobile_money_transactions", "volume_sortant_xaf", 200, 1000000),
        ("mobile_money_transactions", "regularite_score", 0, 100),
        ("mobile_money_transactions", "anciennete_compte_mois", 1, 84),
    ]
)

KEY_COVERAGE = union_all(
    f"""
    SELECT '{source}' AS from_table, '{target}' AS to_table, count(*) AS row_count,
           count(*) - count(s.{join_key}) AS null_key_rows, count(s.{join_key}) - count(t.{join_key}) AS unmatched_rows,
           count(DISTINCT s.{join_key}) AS distinct_keys, count(DISTINCT t.{join_key}) AS matched_keys,
           matched_keys / nullif(distinct_keys, 0) AS coverage
    FROM {source} s LEFT JOIN (SELECT DISTINCT {join_key} FROM {target}) t ON s.{join_key} = t.{join_key}
    """
    for left_table, right_table, join_key in [
        ("applicants", "credit_history", "applicant_id"),
        ("applicants", "mobile_money_transactions", "applicant_id"),
        ("credit_history", "partners_metadata", "partenaire_id"),
    ]
    for source, target in [(left_table, right_table), (right_table, left_table)]
)

_DATE_COLUMNS = {"applicants": "date_demande", "credit_history": "date_credit"}

PARSED_DATES = union_all(
    f"SELECT '{table}' AS table_name, applicant_id, {column} AS raw_text, {parse_date_sql(column)} AS parsed_at FROM {table}"
    for table, column in _DATE_COLUMNS.items()
)

DATE_AUDIT = union_all(f"""
    SELECT '{table}' AS table_name, count(*) AS row_count, count(*) FILTER (parsed_at IS NULL) AS unparsed_count,
           count(*) FILTER ({column} IS NULL) AS null_text_count, min(parsed_at) AS earliest, max(parsed_at) AS latest
    FROM (SELECT {column}, {parse_date_sql(column)} AS parsed_at FROM {table})
    """ for table, column in _DATE_COLUMNS.items())

CATEGORY_SPELLINGS = union_all(
    f"""
    SELECT '{column}' AS column_name, raw_value, {normalize_category_sql("raw_value", column)} AS clean_value, row_count
    FROM (SELECT {column} AS raw_value, count(*) AS row_count FROM {table} GROUP BY 1)
    """
    for table, column in [
        ("applicants", "pays"),
        ("applicants", "secteur_activite"),
        ("applicants", "zone"),
        ("credit_history", "statut_final"),
        ("mobile_money_transactions", "operateur"),
    ]
)

LATEST_SUBMISSIONS = f"SELECT * FROM {LATEST_APPLICATIONS}"

BASIC_CLEANED_APPLICANTS = f"""
SELECT * EXCLUDE (source_seq, submissions) REPLACE (
           CASE WHEN revenu_mensuel_xaf >= 0 THEN revenu_mensuel_xaf END AS revenu_mensuel_xaf,
           CASE WHEN pays IN ('cameroun', 'cmr', 'Cameroun') THEN 'CMR'
                WHEN pays IN ('gab', 'Gabon') THEN 'GAB'
                WHEN pays IN ('cog', 'Congo', 'congo') THEN 'COG'
                WHEN pays IN ('caf', 'RCA') THEN 'CAF'
                WHEN pays IN ('tcd', 'Tchad', 'tchad') THEN 'TCD'
                WHEN pays IN ('gnq', 'Guinee Eq.') THEN 'GNQ'
                ELSE pays END AS pays),
       (historique_credit IS NULL)::INTEGER AS flag_primo,
       (mobile_money_score IS NULL)::INTEGER AS flag_no_mm
FROM {LATEST_APPLICATIONS}
WHERE age >= 18
"""
