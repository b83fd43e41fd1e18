"""Schemas of the raw tables and of all intermediate tables passed between pipeline stages.

Column names are in French, as in the lenders' files. Monetary amounts are in XAF.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

APPLICANT_ID = "applicant_id"
LENDER_ID = "partenaire_id"
REQUEST_ID = "request_id"
LABEL = "defaut_paiement"
DATE_COLUMNS = {"applicants": "date_demande", "credit_history": "date_credit"}

_TEXT = StringType()
_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FORM_FIELDS = dict(
    applicant_id=_TEXT,
    age=_LONG,
    pays=_TEXT,
    secteur_activite=_TEXT,
    revenu_mensuel_xaf=_DOUBLE,
    anciennete_emploi=_DOUBLE,
    ratio_endettement=_DOUBLE,
    historique_credit=_DOUBLE,
    nb_credits_actifs=_LONG,
    mobile_money_score=_DOUBLE,
    zone=_TEXT,
    date_demande=_TEXT,
)
_CREDIT_FIELDS = dict(
    applicant_id=_TEXT,
    credit_id=_TEXT,
    montant_xaf=_DOUBLE,
    duree_mois=_LONG,
    nb_retards=_LONG,
    jours_retard_max=_DOUBLE,
    statut_final=_TEXT,
    partenaire_id=_TEXT,
    date_credit=_TEXT,
)
_ACCOUNT_FIELDS = dict(
    nb_transactions_mois=_DOUBLE,
    volume_entrant_xaf=_DOUBLE,
    volume_sortant_xaf=_DOUBLE,
    regularite_score=_DOUBLE,
    operateur=_TEXT,
    anciennete_compte_mois=_LONG,
)

RAW_TABLE_SCHEMAS = {
    "applicants": _schema(source_seq=_LONG, **_FORM_FIELDS, defaut_paiement=_INT),
    "credit_history": _schema(**_CREDIT_FIELDS),
    "mobile_money_transactions": _schema(applicant_id=_TEXT, **_ACCOUNT_FIELDS),
    "partners_metadata": _schema(
        partenaire_id=_TEXT,
        nom=_TEXT,
        type=_TEXT,
        pays=_TEXT,
        seuil_score=_LONG,
        volume_mensuel=_LONG,
    ),
    "scoring_requests": _schema(
        request_id=_LONG, sent_at=_TIMESTAMP, partenaire_id=_TEXT, **_FORM_FIELDS
    ),
    "credit_updates": _schema(
        update_id=_LONG, reported_at=_TIMESTAMP, **_CREDIT_FIELDS
    ),
    "csv_deliveries": _schema(
        file_id=_LONG, feed=_TEXT, file_name=_TEXT, csv_text=_TEXT
    ),
}

# Schemas of delivered CSV files. They have no source_seq, since line order gives the arrival order.
FEED_SCHEMAS = {
    "applicants": _schema(**_FORM_FIELDS, defaut_paiement=_INT),
    "credit_history": RAW_TABLE_SCHEMAS["credit_history"],
    "mobile_money_transactions": RAW_TABLE_SCHEMAS["mobile_money_transactions"],
}

# After joining applicants to lenders, pays_x is the applicant's country and pays_y is the lender's.
_PARSED_FORM_FIELDS = {
    "pays_x" if name == "pays" else name: dtype for name, dtype in _FORM_FIELDS.items()
} | {"date_demande": _TIMESTAMP}
_HISTORY_FIELDS = dict(
    total_montant_xaf=_DOUBLE,
    avg_credit_xaf=_DOUBLE,
    total_retards=_LONG,
    max_retard=_DOUBLE,
    nb_credit=_LONG,
    statut_final=_TEXT,
    nom=_TEXT,
    type=_TEXT,
    pays_y=_TEXT,
    seuil_score=_LONG,
    volume_mensuel=_LONG,
    jours_depuis_dernier_credit=_LONG,
)
_MERGED_FIELDS = dict(
    **_PARSED_FORM_FIELDS, defaut_paiement=_INT, **_HISTORY_FIELDS, **_ACCOUNT_FIELDS
)
_MISSING_FLAG_FIELDS = dict(
    nb_transactions_mois_missing=_INT,
    jours_depuis_dernier_credit_missing=_INT,
    nb_credit_missing=_INT,
    max_retard_missing=_INT,
    anciennete_compte_mois_missing=_INT,
    anciennete_emploi_missing=_INT,
)
_DERIVED_FIELDS = dict(
    flag_primo_demandeur=_BOOLEAN,
    solde_flux_mm=_DOUBLE,
    ratio_flux_mm=_DOUBLE,
    volume_mm_total=_DOUBLE,
    ratio_volume_mm_revenu=_DOUBLE,
    score_regularite_pondere=_DOUBLE,
    taux_retard_credit=_DOUBLE,
    montant_moyen_credit_sur_revenu=_DOUBLE,
    montant_total_credit_sur_revenu=_DOUBLE,
    log_revenu_mensuel_xaf=_DOUBLE,
    anciennete_credit_normalisee=_DOUBLE,
    flag_surendette=_INT,
)

HISTORY_COLUMNS = tuple(_HISTORY_FIELDS)
MISSING_FLAG_COLUMNS = tuple(_MISSING_FLAG_FIELDS)
DERIVED_COLUMNS = tuple(_DERIVED_FIELDS)

MERGED_SCHEMA = _schema(source_seq=_LONG, **_MERGED_FIELDS)
CLEANED_SCHEMA = _schema(**_MERGED_FIELDS, **_MISSING_FLAG_FIELDS)
FEATURES_SCHEMA = _schema(**_MERGED_FIELDS, **_MISSING_FLAG_FIELDS, **_DERIVED_FIELDS)
SPLITS_SCHEMA = _schema(
    **_MERGED_FIELDS, **_MISSING_FLAG_FIELDS, **_DERIVED_FIELDS, split=_TEXT
)
SCORES_SCHEMA = _schema(
    request_id=_LONG,
    applicant_id=_TEXT,
    nb_credit=_LONG,
    ratio_flux_mm=_DOUBLE,
    model=_TEXT,
    probability=_DOUBLE,
    prediction=_INT,
)
