"""Point-in-time and lifetime aggregations of each borrower's credit history.

Model features use only credits dated strictly before the application. This prevents data leakage
from outcomes that were unknown at decision time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.credit import spellings
from riskloom.credit.applications import get_application_cutoffs
from riskloom.functions.dates import elapsed_days
from riskloom.functions.numbers import finite, flag, zero_if_null
from riskloom.operators.asof import Measures, aggregate_as_of
from riskloom.operators.columns import normalize_labels, parse_dates
from riskloom.operators.joins import HotKeys, skew_join
from riskloom.operators.latest import pack_with_sort_keys
from riskloom.sources.schemas import APPLICANT_ID, HISTORY_COLUMNS, LENDER_ID

LIFETIME_COLUMNS = (
    "nb_credits_passes",
    "total_retards_passes",
    "max_jours_retard_absolu",
    "montant_total_emprunte",
)

_MEASURES = Measures(
    sums=("credits", "amount", "known_amounts", "late_instalments"),
    maxima=("worst_delay", "last_date", "last_status", "last_lender"),
)


def with_lender(df: DataFrame, lenders: DataFrame, how: str = "left") -> DataFrame:
    """Join the lender columns to each row, renaming the lender's country to ``pays_y``."""
    return skew_join(
        df, lenders.withColumnRenamed("pays", "pays_y"), on=[LENDER_ID], how=how
    )


def with_cutoff(credits: DataFrame, cutoffs: DataFrame, how: str) -> DataFrame:
    """Parse the credit dates and join to ``cutoffs``, which must have one row per applicant."""
    parsed = parse_dates(credits, "date_credit")
    return skew_join(
        parsed, cutoffs, on=[APPLICANT_ID], how=how, spread_by=["credit_id"]
    )


def get_prior_credits(submissions: DataFrame, credits: DataFrame) -> DataFrame:
    """Return credits dated strictly before the borrower's latest application, along with its ``date_demande``."""
    is_prior = F.col("date_credit") < F.col("date_demande")
    # The coalesce stops Spark from inferring IsNotNull filters, which would parse every date a second time.
    return with_cutoff(credits, get_application_cutoffs(submissions), "inner").filter(
        F.coalesce(is_prior, F.lit(False))
    )


def _build_credit_facts(
    credits: DataFrame, lenders: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Project each credit to a fact row with the columns that ``_MEASURES`` aggregates."""
    joined = with_lender(
        credits, lenders.select(LENDER_ID, F.col(LENDER_ID).alias("known_lender"))
    )
    return joined.select(
        APPLICANT_ID,
        *passthrough_cols,
        F.lit(1).alias("credits"),
        F.col("montant_xaf").alias("amount"),
        flag(F.isnotnull("montant_xaf")).alias("known_amounts"),
        F.col("nb_retards").alias("late_instalments"),
        F.col("jours_retard_max").alias("worst_delay"),
        F.col("date_credit").alias("last_date"),
        pack_with_sort_keys(F.col("statut_final"), "date_credit", "credit_id").alias(
            "last_status"
        ),
        pack_with_sort_keys(F.col("known_lender"), "date_credit", "credit_id").alias(
            "last_lender"
        ),
    )


def _derive_history_columns(totals: DataFrame, lenders: DataFrame) -> DataFrame:
    """Derive the twelve history columns from the aggregated facts.

    Lender rows contain no nulls, so the latest non-null value of each lender column comes from the latest
    known lender. Only the lender ID is aggregated, and the other columns are joined afterwards.
    """
    passthrough_cols = [name for name in totals.columns if name not in _MEASURES.names]
    has_history = F.isnotnull("credits")
    summary = totals.select(
        *passthrough_cols,
        F.when(has_history, finite(zero_if_null(F.col("amount")))).alias(
            "total_montant_xaf"
        ),
        finite(F.try_divide("amount", "known_amounts")).alias("avg_credit_xaf"),
        F.when(has_history, zero_if_null(F.col("late_instalments"))).alias(
            "total_retards"
        ),
        F.col("worst_delay").alias("max_retard"),
        F.col("credits").alias("nb_credit"),
        F.col("last_status.value").alias("statut_final"),
        F.col("last_lender.value").alias(LENDER_ID),
        elapsed_days(F.col("last_date"), F.col("date_demande")).alias(
            "jours_depuis_dernier_credit"
        ),
    )
    return with_lender(summary, lenders).select(*passthrough_cols, *HISTORY_COLUMNS)


def summarize_prior_credits(
    submissions: DataFrame, credits: DataFrame, lenders: DataFrame
) -> DataFrame:
    """Return one row of history columns per applicant with a credit before their latest application."""
    facts = _build_credit_facts(
        get_prior_credits(submissions, credits), lenders, "date_demande"
    )
    totals = facts.groupBy(APPLICANT_ID).agg(
        F.max("date_demande").alias("date_demande"), *_MEASURES.merged()
    )
    return _derive_history_columns(totals, lenders).drop("date_demande")


def find_hot_applicants(submissions: DataFrame, credits: DataFrame) -> HotKeys:
    """Find skewed applicant keys, such as pooled accounts, with too many submissions and credits for one task."""
    return HotKeys(
        submissions.select(APPLICANT_ID).union(credits.select(APPLICANT_ID)),
        [APPLICANT_ID],
    )


def with_point_in_time_history(
    submissions: DataFrame,
    credits: DataFrame,
    lenders: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add the history columns to each submission, computed as of its ``date_demande``."""
    hot_keys = (
        find_hot_applicants(submissions, credits) if hot_keys is None else hot_keys
    )
    facts = _build_credit_facts(
        parse_dates(credits, "date_credit"), lenders
    ).withColumn("date_demande", F.col("last_date"))
    totals = aggregate_as_of(
        parse_dates(submissions, "date_demande"),
        facts,
        APPLICANT_ID,
        "date_demande",
        _MEASURES,
        hot_keys,
    )
    return _derive_history_columns(totals, lenders)


def compute_lifetime_totals(credits: DataFrame) -> DataFrame:
    """Aggregate each borrower's credit count, late instalments, maximum delay and amount borrowed over all dates."""
    totals = credits.groupBy(APPLICANT_ID).agg(
        F.count("*").alias("nb_credits_passes"),
        F.sum("nb_retards").alias("total_retards_passes"),
        F.max("jours_retard_max").alias("max_jours_retard_absolu"),
        F.sum("montant_xaf").alias("montant_total_emprunte"),
    )
    return totals.fillna(0, LIFETIME_COLUMNS)


def with_lifetime_totals(submissions: DataFrame, credits: DataFrame) -> DataFrame:
    """Add the lifetime totals to each submission, defaulting to zero for new clients."""
    joined = skew_join(
        submissions,
        compute_lifetime_totals(credits),
        on=[APPLICANT_ID],
        spread_by=["source_seq"],
    )
    return joined.fillna(0, LIFETIME_COLUMNS)


def with_last_status(
    submissions: DataFrame, credits: DataFrame, undated_wins: bool = False
) -> DataFrame:
    """Add ``last_status``, the applicant's latest non-null credit status after normalization.

    Null credit dates are treated as oldest, or as newest if ``undated_wins`` is set.
    """
    normalized = normalize_labels(
        parse_dates(credits, "date_credit"), spellings.STANDARD_NORMALIZERS
    )
    date = F.col("date_credit")
    sort_keys = [date.isNull(), date] if undated_wins else [date]
    latest_status = F.max(
        pack_with_sort_keys(F.col("statut_final"), *sort_keys, "credit_id")
    )["value"]
    statuses = normalized.groupBy(APPLICANT_ID).agg(latest_status.alias("last_status"))
    joined = skew_join(
        submissions, statuses, on=[APPLICANT_ID], spread_by=["source_seq"]
    )
    return joined.fillna(spellings.NEW_CLIENT, "last_status")
