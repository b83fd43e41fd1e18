"""DuckDB SQL equivalents of :mod:`riskloom.plans.evaluation`. ROC AUC is computed from rank sums."""

from riskloom.plans.shared_sql import APPLICANTS, union_all
from riskloom.plans.stages_sql import FEATURE_TABLE

_RISK_SIGNS = {
    "ratio_endettement": 1,
    "historique_credit": -1,
    "mobile_money_score": -1,
    "revenu_mensuel_xaf": -1,
}
_SCORE_NAMES = f"(SELECT unnest({list(_RISK_SIGNS)}) AS name)"
_SCORES = union_all(f"""
    SELECT '{name}' AS name, {name} AS threshold, {sign} * {name} AS risk, defaut_paiement AS y
    FROM {APPLICANTS} WHERE {name} IS NOT NULL AND defaut_paiement IN (0, 1)
    """ for name, sign in _RISK_SIGNS.items())


def _roc_auc_sql(names_sql: str, scores_sql: str) -> str:
    return f"""(
        SELECT name, count(*) FILTER (y = 1) AS positives, count(*) FILTER (y = 0) AS negatives,
               (sum(y * place) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
        FROM {names_sql} LEFT JOIN (
            SELECT *, rank() OVER (PARTITION BY name ORDER BY risk)
                          + (count(*) OVER (PARTITION BY name, risk) - 1) / 2 AS place
            FROM ({scores_sql})
        ) USING (name)
        GROUP BY name
    )"""


ROC_AREAS = (
    f"SELECT * RENAME (name AS score_name) FROM {_roc_auc_sql(_SCORE_NAMES, _SCORES)}"
)

_CUMULATIVE_COUNTS = f"""(
    SELECT *, sum(y) OVER riskier AS hits, sum(1 - y) OVER riskier AS false_alarms,
           sum(y) OVER (PARTITION BY name) AS positives, sum(1 - y) OVER (PARTITION BY name) AS negatives
    FROM ({_SCORES})
    WINDOW riskier AS (PARTITION BY name ORDER BY risk DESC)
)"""

AVERAGE_PRECISIONS = f"""
SELECT name AS score_name, count(y) AS row_count, avg(y) AS base_rate,
       avg(hits / (hits + false_alarms)) FILTER (y = 1) AS average_precision
FROM {_SCORE_NAMES} LEFT JOIN {_CUMULATIVE_COUNTS} USING (name)
GROUP BY name
"""

THRESHOLD_CURVES = f"""
SELECT DISTINCT name AS score_name, threshold, hits::BIGINT AS tp, false_alarms::BIGINT AS fp,
       tp / (tp + fp) AS "precision",
       coalesce(tp / nullif(positives, 0), 0) AS recall, coalesce(fp / nullif(negatives, 0), 0) AS false_positive_rate
FROM {_CUMULATIVE_COUNTS}
"""

CONFUSION_CELLS = union_all(
    f"""
    SELECT '{rule}' AS rule_name, {actual} AS actual, {predicted} AS predicted, count(*) AS row_count
    FROM {APPLICANTS} WHERE defaut_paiement = {actual} AND ({condition})::INTEGER = {predicted}
    """
    for rule, condition in [
        ("low_score", "historique_credit < 572"),
        ("over_indebted", "ratio_endettement > 1"),
    ]
    for actual in (0, 1)
    for predicted in (0, 1)
)

CLASS_REPORT = f"""
WITH classes AS (
    SELECT rule_name, label::VARCHAR AS class_name, sum(row_count) FILTER (actual = label) AS support,
           sum(row_count) FILTER (actual = label AND predicted = label) AS hits,
           coalesce(hits / nullif(sum(row_count) FILTER (predicted = label), 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(sum(row_count) FILTER (actual = predicted) / nullif(sum(row_count), 0), 0) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS label FROM ({CONFUSION_CELLS}))
    GROUP BY rule_name, label
)
SELECT rule_name, class_name, p AS "precision", r AS recall, f AS f1, support::BIGINT AS support, accuracy FROM classes
UNION ALL
SELECT rule_name, 'macro', avg(p), avg(r), avg(f), sum(support)::BIGINT, accuracy
FROM classes GROUP BY rule_name, accuracy
UNION ALL
SELECT rule_name, 'weighted',
       sum(p * support) / greatest(sum(support), 1), sum(r * support) / greatest(sum(support), 1),
       sum(f * support) / greatest(sum(support), 1), sum(support)::BIGINT, accuracy
FROM classes GROUP BY rule_name, accuracy
"""

_FEATURES = """
    flag_primo_demandeur solde_flux_mm ratio_flux_mm volume_mm_total ratio_volume_mm_revenu score_regularite_pondere
    taux_retard_credit montant_moyen_credit_sur_revenu montant_total_credit_sur_revenu log_revenu_mensuel_xaf
    anciennete_credit_normalisee flag_surendette
""".split()
_FEATURE_VALUES = union_all(f"""
    SELECT '{name}' AS name, floor({name}::DOUBLE * 1000000 + 0.5) AS risk, defaut_paiement AS y
    FROM labelled WHERE {name} IS NOT NULL
    """ for name in _FEATURES)

FEATURE_RANKING = f"""
WITH labelled AS MATERIALIZED (SELECT * FROM ({FEATURE_TABLE}) WHERE defaut_paiement IN (0, 1))
SELECT name AS feature_name, positives + negatives AS row_count, roc_auc, greatest(roc_auc, 1 - roc_auc) AS separation,
       (row_number() OVER (ORDER BY separation DESC NULLS LAST, name))::INTEGER AS feature_rank
FROM {_roc_auc_sql(f"(SELECT unnest({_FEATURES}) AS name)", _FEATURE_VALUES)}
"""
