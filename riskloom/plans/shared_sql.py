"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These modules import nothing from the Spark code, not even alias mappings or thresholds, so that a bug
in either implementation causes a result mismatch instead of being reproduced in both.
"""

from __future__ import annotations

from collections.abc import Iterable

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

# Per categorical column: alias mappings as CASE branches, and the casing (upper or capitalized) for unmapped values.
_CATEGORY_RULES = {
    "pays": (
        "WHEN 'cameroun' THEN 'CMR' WHEN 'congo' THEN 'COG' WHEN 'guinee eq.' THEN 'GNQ' "
        "WHEN 'tchad' THEN 'TCD' WHEN 'gabon' THEN 'GAB'",
        "upper",
    ),
    "operateur": (
        "WHEN 'orange money' THEN 'ORANGE' WHEN 'orangemoney' THEN 'ORANGE' WHEN 'multi-operateur' THEN 'Mixte' "
        "WHEN 'mtn momo' THEN 'MTN' WHEN 'mtmmomo' THEN 'MTN'",
        "upper",
    ),
    "secteur_activite": (
        "WHEN 'agri' THEN 'Agriculture' WHEN 'artisan' THEN 'Artisanat' WHEN 'services' THEN 'Service' "
        "WHEN 'negoce' THEN 'Commerce'",
        "capitalized",
    ),
    "zone": (
        "WHEN 'periurbain' THEN 'Peri-urbain' WHEN 'urban' THEN 'Urbain'",
        "capitalized",
    ),
    "statut_final": (
        "WHEN 'encours' THEN 'En_cours' WHEN 'actif' THEN 'En_cours' WHEN 'en cours' THEN 'En_cours' "
        "WHEN 'cloture' THEN 'Rembourse' WHEN 'impaye' THEN 'Defaut'",
        "capitalized",
    ),
}


def union_all(queries: Iterable[str]) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def _trim_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_date_sql(column: str) -> str:
    """Build an expression that parses a date string column into a timestamp."""
    text = _trim_sql(column)
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{9,}}') THEN
            CASE WHEN try_cast({text} AS BIGINT) < 253402300800 THEN make_timestamp({text}::BIGINT * 1000000) END
        WHEN regexp_matches({text}, '^0000|0000$') THEN NULL
        WHEN regexp_full_match({text}, '\d{{4}}[-/]\d\d?[-/]\d\d?')
            THEN coalesce(
                try_strptime({text}, '%Y-%m-%d'), try_strptime({text}, '%Y/%m/%d'), try_strptime({text}, '%Y/%d/%m'))
        WHEN regexp_full_match({text}, '\d\d?[-/]\d\d?[-/]\d{{4}}')
            THEN coalesce(try_strptime({text}, '%d/%m/%Y'), try_strptime({text}, '%d-%m-%Y'))
    END"""


def normalize_category_sql(
    column: str, category: str | None = None, more_aliases: str = ""
) -> str:
    """Build a category normalization expression. ``category`` selects the rule and defaults to the column name."""
    aliases, casing = _CATEGORY_RULES[category or column]
    key = f"lower({_trim_sql(column)})"
    fallback_expr = (
        f"upper({key})"
        if casing == "upper"
        else f"upper(substr({key}, 1, 1)) || substr({key}, 2)"
    )
    return f"CASE {key} WHEN '' THEN NULL {aliases} {more_aliases} ELSE {fallback_expr} END"


def _nullify_non_finite_sql(table: str, *double_columns: str) -> str:
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
        for name in double_columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


FORM_DOUBLE_COLUMNS = "revenu_mensuel_xaf anciennete_emploi ratio_endettement historique_credit mobile_money_score".split()

APPLICANTS = _nullify_non_finite_sql("applicants", *FORM_DOUBLE_COLUMNS)
REQUESTS = _nullify_non_finite_sql(
    "(SELECT DISTINCT * FROM scoring_requests)", *FORM_DOUBLE_COLUMNS
)
CREDITS = _nullify_non_finite_sql("credit_history", "montant_xaf", "jours_retard_max")
CREDIT_REPORTS = _nullify_non_finite_sql(
    "credit_updates", "montant_xaf", "jours_retard_max"
)
ACCOUNTS = _nullify_non_finite_sql(
    "mobile_money_transactions",
    "nb_transactions_mois",
    "volume_entrant_xaf",
    "volume_sortant_xaf",
    "regularite_score",
)

NORMALIZED_FORM_CATEGORIES = ", ".join(
    f'{normalize_category_sql(name)} AS "{name}"'
    for name in ("pays", "secteur_activite", "zone")
)

PARSED_APPLICANTS = f"(SELECT * REPLACE ({parse_date_sql('date_demande')} AS date_demande) FROM {APPLICANTS})"
NORMALIZED_APPLICANTS = (
    f"(SELECT * REPLACE ({NORMALIZED_FORM_CATEGORIES}) FROM {PARSED_APPLICANTS})"
)
PARSED_CREDITS = f"(SELECT * REPLACE ({parse_date_sql('date_credit')} AS date_credit) FROM {CREDITS})"
NORMALIZED_CREDITS = f"(SELECT * REPLACE ({normalize_category_sql('statut_final')} AS statut_final) FROM {PARSED_CREDITS})"

LATEST_APPLICATIONS = f"""(
    SELECT *, count(*) OVER (PARTITION BY applicant_id) AS submissions
    FROM {PARSED_APPLICANTS}
    QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY date_demande DESC NULLS LAST, source_seq DESC) = 1
)"""

# Column names and SQL types of the three large source tables, excluding source_seq.
FEED_COLUMN_TYPES = {
    "applicants": {
        "applicant_id": "VARCHAR",
        "age": "BIGINT",
        "pays": "VARCHAR",
        "secteur_activite": "VARCHAR",
        "revenu_mensuel_xaf": "DOUBLE",
        "anciennete_emploi": "DOUBLE",
        "ratio_endettement": "DOUBLE",
        "historique_credit": "DOUBLE",
        "nb_credits_actifs": "BIGINT",
        "mobile_money_score": "DOUBLE",
        "zone": "VARCHAR",
        "date_demande": "VARCHAR",
        "defaut_paiement": "INTEGER",
    },
    "credit_history": {
        "applicant_id": "VARCHAR",
        "credit_id": "VARCHAR",
        "montant_xaf": "DOUBLE",
        "duree_mois": "BIGINT",
        "nb_retards": "BIGINT",
        "jours_retard_max": "DOUBLE",
        "statut_final": "VARCHAR",
        "partenaire_id": "VARCHAR",
        "date_credit": "VARCHAR",
    },
    "mobile_money_transactions": {
        "applicant_id": "VARCHAR",
        "nb_transactions_mois": "DOUBLE",
        "volume_entrant_xaf": "DOUBLE",
        "volume_sortant_xaf": "DOUBLE",
        "regularite_score": "DOUBLE",
        "operateur": "VARCHAR",
        "anciennete_compte_mois": "BIGINT",
    },
}
RAW_TABLE_QUERIES = {
    "applicants": APPLICANTS,
    "credit_history": CREDITS,
    "mobile_money_transactions": ACCOUNTS,
}
