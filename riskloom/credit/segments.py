"""Default and rejection metrics by country, sector, month and lender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.credit import rules, spellings
from riskloom.credit.applications import filter_labelled
from riskloom.functions.dates import month_end
from riskloom.functions.numbers import zero_if_null
from riskloom.operators.columns import (
    explode_records,
    normalize_labels,
    parse_dates,
    create_local_df,
    union_all,
)
from riskloom.sources.schemas import APPLICANT_ID, LABEL, LENDER_ID

_SEGMENT_COLUMNS = ("pays", "secteur_activite")
_GROUPING_SETS = {
    "country_sector": _SEGMENT_COLUMNS,
    "country": ("pays",),
    "sector": ("secteur_activite",),
    "total": (),
}


def compute_default_rates(submissions: DataFrame, group_col: Column | str) -> DataFrame:
    """Compute the labelled ``applications`` count and ``default_rate`` per group, including the null group."""
    return submissions.groupBy(group_col).agg(
        F.count(LABEL).alias("applications"), F.avg(LABEL).alias("default_rate")
    )


def compute_outcome_percentages(submissions: DataFrame, group_col: str) -> DataFrame:
    """Compute the labelled ``applications`` count and the repaid and defaulted percentages per non-null group."""
    repaid_pct, default_pct = (
        100 * F.count_if(F.col(LABEL) == outcome) / F.count("*") for outcome in (0, 1)
    )
    percentages = (
        filter_labelled(submissions)
        .groupBy(group_col)
        .agg(
            F.count(group_col).alias("applications"),
            repaid_pct.alias("repaid_pct"),
            default_pct.alias("default_pct"),
        )
    )
    # Filter on the count: a predicate on the group column would be pushed down and re-evaluate its normalization.
    return percentages.filter(F.col("applications") > 0)


def compute_monthly_default_rates(
    submissions: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute monthly labelled application counts and default rates, excluding null dates. Supports streaming."""
    with_month = parse_dates(submissions, "date_demande").withColumn(
        "month_end", month_end(F.col("date_demande"))
    )
    rates = with_month.groupBy("month_end", *group_cols).agg(
        F.count(LABEL).alias("demandes"),
        F.avg(LABEL).alias("taux_default"),
        F.count("month_end").alias("_dated"),
    )
    # Filter on the count: a predicate on the month would be pushed down and parse every date twice.
    return rates.filter(F.col("_dated") > 0).drop("_dated")


def summarize_lender_portfolios(credits: DataFrame, lenders: DataFrame) -> DataFrame:
    """Summarize portfolio size, delinquency and default rate for every lender."""
    portfolios = (
        normalize_labels(credits, spellings.STANDARD_NORMALIZERS)
        .groupBy(LENDER_ID)
        .agg(
            F.count("*").alias("credit_rows"),
            F.count_distinct(APPLICANT_ID).alias("borrowers"),
            F.sum("montant_xaf").alias("total_amount"),
            F.sum("nb_retards").alias("late_instalments"),
            F.max("jours_retard_max").alias("worst_delay"),
            F.avg((F.col("statut_final") == spellings.DEFAULTED).cast("int")).alias(
                "default_share"
            ),
        )
    )
    joined = lenders.select(LENDER_ID, "nom", "type", "pays").join(
        portfolios, LENDER_ID, "left"
    )
    return joined.fillna(
        0, ["credit_rows", "borrowers", "total_amount", "late_instalments"]
    )


def summarize_rejections(applicants: DataFrame) -> DataFrame:
    """Count the labelled applicants and defaulters that the rules would reject at the mean lender threshold.

    Results are grouped by country and sector, by country only and by sector only, plus a grand total.
    """
    is_rejected = (
        rules.reason(
            rules.knock_out(), F.col("historique_credit"), rules.MEAN_LENDER_THRESHOLD
        )
        != "accepted"
    )
    has_defaulted = F.col(LABEL) == 1
    count_exprs = {
        "applicant_count": F.count("*"),
        "defaulters": F.count_if(has_defaulted),
        "refused": F.count_if(is_rejected),
        "refused_defaulters": F.count_if(is_rejected & has_defaulted),
    }
    normalized = normalize_labels(
        filter_labelled(applicants), spellings.STANDARD_NORMALIZERS
    )
    segment_counts = normalized.groupBy(*_SEGMENT_COLUMNS).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )

    # Unlike cube(), this expands pre-aggregated rows instead of input rows and returns a total even for empty input.
    grouping_keys = explode_records(
        {
            "breakdown": F.lit(breakdown),
            **{
                name: F.when(F.lit(name in group_cols), F.col(name))
                for name in _SEGMENT_COLUMNS
            },
        }
        for breakdown, group_cols in _GROUPING_SETS.items()
    )
    empty_total = create_local_df(
        segment_counts.sparkSession, [("total",)], "breakdown string"
    )
    expanded = union_all(
        [segment_counts.select(grouping_keys, *count_exprs), empty_total]
    )
    totals = expanded.groupBy("breakdown", *_SEGMENT_COLUMNS).agg(
        *(zero_if_null(F.sum(name)).alias(name) for name in count_exprs)
    )
    return totals.withColumn(
        "defaulter_refusal_rate", F.try_divide("refused_defaulters", "defaulters")
    )
