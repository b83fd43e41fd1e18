"""Feature engineering: join the source tables, clean the values and derive the model features.

Training rows and scoring requests both go through ``clean_values`` and ``derive_features``, which
prevents training-serving skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.credit import history, spellings
from riskloom.credit.applications import (
    ADULT_AGE,
    get_latest_submissions,
    non_negative_income,
)
from riskloom.credit.rules import is_over_indebted
from riskloom.functions.numbers import clamp, finite, flag
from riskloom.operators.columns import (
    break_codegen_stage,
    normalize_labels,
    parse_dates,
)
from riskloom.operators.joins import HotKeys, skew_join, prune_to_keys
from riskloom.sources.schemas import (
    APPLICANT_ID,
    FEATURES_SCHEMA,
    MISSING_FLAG_COLUMNS,
    LABEL,
    LENDER_ID,
    MERGED_SCHEMA,
    REQUEST_ID,
)
from riskloom.sources.tables import SourceTables

MAX_AGE = 75
FLAG_COLUMNS = (*MISSING_FLAG_COLUMNS, "flag_primo_demandeur", "flag_surendette")


def join_sources(sources: SourceTables) -> DataFrame:
    """Join each submission to its applicant's prior credit summary, latest lender and mobile money account."""
    submissions = parse_dates(sources.applicants, "date_demande").withColumnRenamed(
        "pays", "pays_x"
    )
    summary = history.summarize_prior_credits(
        submissions, sources.credit_history, sources.partners_metadata
    )
    accounts = sources.mobile_money_transactions
    joined = skew_join(
        submissions, summary, accounts, on=[APPLICANT_ID], spread_by=["source_seq"]
    )
    return joined.select(*MERGED_SCHEMA.names)


def clean_values(df: DataFrame) -> DataFrame:
    """Clamp or null out implausible values, normalize categories and add missing-value indicators."""
    cleaned = df.withColumns(
        {
            "age": clamp(F.col("age"), ADULT_AGE, MAX_AGE),
            "ratio_endettement": clamp(F.col("ratio_endettement"), 0),
            "revenu_mensuel_xaf": non_negative_income(),
            **{
                name: F.isnull(name.removesuffix("_missing")).cast("int")
                for name in MISSING_FLAG_COLUMNS
            },
        }
    )
    return normalize_labels(cleaned, spellings.MODEL_NORMALIZERS)


def _clean_values_with_codegen_barrier(df: DataFrame) -> DataFrame:
    """Apply :func:`clean_values` in its own codegen stage.

    If fused with the upstream joins and downstream features, the generated code would run uncompiled.
    """
    return break_codegen_stage(clean_values(break_codegen_stage(df)))


def clean_and_deduplicate(df: DataFrame) -> DataFrame:
    """Return one cleaned row per applicant, so that no applicant leaks across a train/test split."""
    return clean_values(get_latest_submissions(df).drop("source_seq"))


def derive_features(cleaned: DataFrame) -> DataFrame:
    """Add the twelve risk features. Undefined values are null, except in the two flag columns."""
    income = F.col("revenu_mensuel_xaf")
    inflow = F.col("volume_entrant_xaf")
    outflow = F.col("volume_sortant_xaf")
    total_volume = inflow + outflow
    feature_exprs = {
        "solde_flux_mm": inflow - outflow,
        "ratio_flux_mm": F.try_divide(inflow, outflow),
        "volume_mm_total": total_volume,
        "ratio_volume_mm_revenu": F.try_divide(total_volume, income),
        "score_regularite_pondere": F.col("regularite_score")
        * F.log1p("anciennete_compte_mois"),
        "taux_retard_credit": F.try_divide("total_retards", "nb_credit"),
        "montant_moyen_credit_sur_revenu": F.try_divide("avg_credit_xaf", income),
        "montant_total_credit_sur_revenu": F.try_divide("total_montant_xaf", income),
        "log_revenu_mensuel_xaf": F.log1p(income),
        "anciennete_credit_normalisee": F.try_divide(
            F.lit(1), F.col("jours_depuis_dernier_credit") + 1
        ),
    }
    return cleaned.withColumns(
        {
            "flag_primo_demandeur": F.isnull("historique_credit"),
            **{name: finite(expr) for name, expr in feature_exprs.items()},
            "flag_surendette": flag(is_over_indebted()),
        }
    )


def build_cleaned_table(sources: SourceTables) -> DataFrame:
    """Return the same result as ``clean_and_deduplicate(join_sources(sources))``, deduplicating before the joins."""
    latest = get_latest_submissions(sources.applicants).withColumnRenamed(
        "pays", "pays_x"
    )
    summary = history.summarize_prior_credits(
        sources.applicants, sources.credit_history, sources.partners_metadata
    )
    joined = latest.join(summary, APPLICANT_ID, "left").join(
        sources.mobile_money_transactions, APPLICANT_ID, "left"
    )
    return _clean_values_with_codegen_barrier(joined.drop("source_seq"))


def build_feature_table(sources: SourceTables) -> DataFrame:
    """Build one feature row per applicant in a single query plan, without writing intermediate files."""
    return derive_features(build_cleaned_table(sources))


def request_features(
    requests: DataFrame,
    credits: DataFrame,
    accounts: DataFrame,
    lenders: DataFrame,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Compute point-in-time features for deduplicated requests, as of each request's date.

    Pass the precomputed hot applicant keys of ``credits`` as ``busy`` to avoid detecting them on every call.
    """
    submissions = requests.drop("sent_at", LENDER_ID).withColumnRenamed(
        "pays", "pays_x"
    )
    applicant_ids = submissions.select(APPLICANT_ID)
    hot_keys = (
        history.find_hot_applicants(submissions, credits)
        if busy is None
        else HotKeys(applicant_ids, [APPLICANT_ID], known=busy)
    )
    with_history = history.with_point_in_time_history(
        submissions, prune_to_keys(credits, applicant_ids), lenders, hot_keys
    )
    joined = skew_join(
        with_history,
        prune_to_keys(accounts, applicant_ids),
        on=[APPLICANT_ID],
        hot=hot_keys,
        spread_by=[REQUEST_ID],
    )
    return derive_features(_clean_values_with_codegen_barrier(joined)).select(
        REQUEST_ID, *(name for name in FEATURES_SCHEMA.names if name != LABEL)
    )
