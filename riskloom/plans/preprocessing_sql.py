"""DuckDB reference queries for :mod:`riskloom.plans.preprocessing`. All statistics are computed from ``training``."""

from collections.abc import Callable, Iterable

from riskloom.plans.quality_sql import BASIC_CLEANED_APPLICANTS
from riskloom.plans.shared_sql import (
    APPLICANTS,
    NORMALIZED_FORM_CATEGORIES,
    REQUESTS,
    union_all,
)
from riskloom.plans.stages_sql import CLEANED_APPLICATIONS, FEATURE_TABLE

_NUMERIC_COLUMNS = """
    revenu_mensuel_xaf ratio_endettement anciennete_emploi historique_credit nb_credits_actifs mobile_money_score
""".split()
_CATEGORICAL_COLUMNS = ["pays", "secteur_activite", "zone"]


def _join_expressions(
    build_expr: Callable[[str], str], columns: Iterable[str], separator: str = ", "
) -> str:
    return separator.join(map(build_expr, columns))


def _median_sql(column: str) -> str:
    return f"(SELECT coalesce(median({column}::DOUBLE), 0) FROM training)"


def _iqr_sql(column: str) -> str:
    imputed_query = (
        f"SELECT coalesce({column}, {_median_sql(column)}) AS v FROM training"
    )
    return f"(SELECT coalesce(nullif(quantile_cont(v, 0.75) - quantile_cont(v, 0.25), 0), 1) FROM ({imputed_query}))"


def _robust_scale_sql(column: str) -> str:
    return f"(coalesce({column}, {_median_sql(column)}) - {_median_sql(column)}) / {_iqr_sql(column)}"


def _mode_sql(column: str) -> str:
    return f"(SELECT {column} FROM training WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def _vocabulary_sql(column: str) -> str:
    return f"(SELECT coalesce(list(DISTINCT {column} ORDER BY {column}), []) FROM training WHERE {column} IS NOT NULL)"


def _with_vocabularies_sql(relation: str) -> str:
    fitted_exprs = _join_expressions(
        lambda c: f"{_vocabulary_sql(c)} AS {c}_values, coalesce({c}, {_mode_sql(c)}) AS {c}_filled",
        _CATEGORICAL_COLUMNS,
    )
    return f"(SELECT *, {fitted_exprs} FROM {relation})"


def _one_hot_sql(column: str) -> str:
    return f"[(entry = {column}_filled)::INTEGER FOR entry IN {column}_values]"


def _requests_query_sql(select_list: str) -> str:
    return f"""
    WITH training AS MATERIALIZED (SELECT * REPLACE ({NORMALIZED_FORM_CATEGORIES}) FROM {APPLICANTS})
    SELECT request_id, {select_list}
    FROM {_with_vocabularies_sql(f"(SELECT * REPLACE ({NORMALIZED_FORM_CATEGORIES}) FROM {REQUESTS})")}
    """


def _standard_and_minmax_sql(column: str) -> str:
    def scale_sql(center: str, scale: str) -> str:
        divisor = f"(SELECT CASE WHEN min({column}) = max({column}) THEN 1 ELSE {scale} END FROM training)"
        return f"({column} - (SELECT {center} FROM training)) / {divisor}"

    standard_expr = scale_sql(f"avg({column})", f"stddev_pop({column})")
    minmax_expr = scale_sql(f"min({column})", f"max({column}) - min({column})")
    return f"{standard_expr} AS {column}_z, {minmax_expr} AS {column}_unit"


IMPUTED_NUMBERS = _requests_query_sql(
    _join_expressions(
        lambda c: f"coalesce({c}, {_median_sql(c)}) AS {c}_median, coalesce({c}, 0)::DOUBLE AS {c}_zero",
        _NUMERIC_COLUMNS,
    )
)
IMPUTED_CATEGORIES = _requests_query_sql(
    _join_expressions(lambda c: f'{c}_filled AS "{c}"', _CATEGORICAL_COLUMNS)
)
ROBUST_SCALED = _requests_query_sql(
    _join_expressions(lambda c: f"{_robust_scale_sql(c)} AS {c}", _NUMERIC_COLUMNS)
)
STANDARD_AND_MINMAX_SCALED = _requests_query_sql(
    _join_expressions(_standard_and_minmax_sql, _NUMERIC_COLUMNS)
)
ONE_HOT_INDICATORS = _requests_query_sql(
    f"{_join_expressions(_one_hot_sql, _CATEGORICAL_COLUMNS, ' || ')} AS indicators, "
    "(3 - coalesce(list_sum(indicators), 0))::INTEGER AS unseen_count"
)
CATEGORY_CODES = _requests_query_sql(
    _join_expressions(
        lambda c: f"list_position({c}_values, {c}) - 1 AS {c}_code",
        _CATEGORICAL_COLUMNS,
    )
)

_DUMMY_CATEGORIES = ["secteur_activite", "zone", "pays_x", "operateur", "statut_final"]
_DUMMY_NAMES = _join_expressions(
    lambda c: f"CASE WHEN {c} <> (SELECT min({c}) FROM training) THEN '{c}_' || {c} END",
    _DUMMY_CATEGORIES,
)

ACTIVE_DUMMIES = f"""
WITH training AS MATERIALIZED ({CLEANED_APPLICATIONS})
SELECT applicant_id, [name FOR name IN names IF name IS NOT NULL] AS active_indicators,
       (SELECT {_join_expressions(lambda c: f"greatest(count(DISTINCT {c}) - 1, 0)", _DUMMY_CATEGORIES, " + ")} FROM training)::INTEGER
           AS indicator_count
FROM (SELECT applicant_id, [{_DUMMY_NAMES}] AS names FROM training)
"""

FORM_VECTORS = f"""
WITH forms AS MATERIALIZED (SELECT * REPLACE ({NORMALIZED_FORM_CATEGORIES}) FROM ({BASIC_CLEANED_APPLICANTS})),
     training AS MATERIALIZED (SELECT * FROM forms WHERE defaut_paiement IN (0, 1))
SELECT applicant_id, defaut_paiement,
       [{_join_expressions(_robust_scale_sql, _NUMERIC_COLUMNS)}] || {_join_expressions(_one_hot_sql, _CATEGORICAL_COLUMNS, " || ")} || [flag_primo, flag_no_mm] AS features
FROM {_with_vocabularies_sql("forms")}
"""

_MODEL_NUMERIC_COLUMNS = """
    age revenu_mensuel_xaf anciennete_emploi ratio_endettement historique_credit nb_credits_actifs mobile_money_score
    total_montant_xaf avg_credit_xaf total_retards max_retard nb_credit seuil_score volume_mensuel
    jours_depuis_dernier_credit nb_transactions_mois volume_entrant_xaf volume_sortant_xaf regularite_score
    anciennete_compte_mois solde_flux_mm ratio_flux_mm volume_mm_total ratio_volume_mm_revenu score_regularite_pondere
    taux_retard_credit montant_moyen_credit_sur_revenu montant_total_credit_sur_revenu log_revenu_mensuel_xaf
    anciennete_credit_normalisee
""".split()
_MODEL_CATEGORICAL_COLUMNS = (
    "pays_x secteur_activite zone nom type pays_y operateur".split()
)
_MODEL_FLAG_COLUMNS = """
    nb_transactions_mois_missing jours_depuis_dernier_credit_missing nb_credit_missing max_retard_missing
    anciennete_compte_mois_missing anciennete_emploi_missing flag_primo_demandeur flag_surendette
""".split()


def _slots(position: int, column: str) -> str:
    if column in _MODEL_NUMERIC_COLUMNS:
        return f"SELECT {position}, '{column}', '{column}', 'numeric', {_median_sql(column)}, {_iqr_sql(column)}, NULL"
    if column in _MODEL_FLAG_COLUMNS:
        return f"SELECT {position}, '{column}', '{column}', 'flag', NULL, NULL, NULL"
    return f"""
    SELECT {position}, '{column}=' || v, '{column}', 'category', NULL, NULL, v = {_mode_sql(column)}
    FROM (SELECT unnest({_vocabulary_sql(column)}) AS v)
    """


VECTOR_SLOTS = f"""
WITH training AS MATERIALIZED (SELECT * FROM ({FEATURE_TABLE}) WHERE defaut_paiement IN (0, 1)),
     slots (place, slot_name, source_column, slot_kind, centre, spread, is_fill) AS (
         {union_all(_slots(*indexed_column) for indexed_column in enumerate(_MODEL_NUMERIC_COLUMNS + _MODEL_CATEGORICAL_COLUMNS + _MODEL_FLAG_COLUMNS))}
     )
SELECT (row_number() OVER (ORDER BY place, slot_name) - 1)::INTEGER AS slot_no, * EXCLUDE (place) FROM slots
"""
