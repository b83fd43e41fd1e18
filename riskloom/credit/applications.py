"""Deduplication, label filtering and basic cleaning of credit applications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.credit import spellings
from riskloom.functions.numbers import flag
from riskloom.functions.text import map_values
from riskloom.operators.columns import parse_dates
from riskloom.operators.latest import latest_per_key
from riskloom.sources.schemas import APPLICANT_ID, LABEL

ADULT_AGE = 18

# Application form columns used by the form-only models, in feature vector order.
FORM_NUMERIC_COLUMNS = (
    "revenu_mensuel_xaf",
    "ratio_endettement",
    "anciennete_emploi",
    "historique_credit",
    "nb_credits_actifs",
    "mobile_money_score",
)
FORM_CATEGORICAL_COLUMNS = ("pays", "secteur_activite", "zone")
FORM_FLAG_COLUMNS = ("flag_primo", "flag_no_mm")


def filter_labelled(df: DataFrame) -> DataFrame:
    """Keep rows with a valid label: 1 (defaulted) or 0 (repaid)."""
    return df.filter(F.col(LABEL).isin(0, 1))


def get_latest_submissions(
    submissions: DataFrame, count_as: str | None = None, undated_wins: bool = False
) -> DataFrame:
    """Return each applicant's latest submission with its date parsed, breaking ties by highest ``source_seq``.

    Null dates are treated as oldest, because an undated submission would leave the applicant with no
    cutoff and therefore no credit history. Set ``undated_wins`` to treat them as newest instead.
    """
    date = F.col("date_demande")
    sort_keys = [date.isNull(), date] if undated_wins else [date]
    return latest_per_key(
        parse_dates(submissions, "date_demande"),
        [APPLICANT_ID],
        [*sort_keys, "source_seq"],
        count_as,
    )


def get_application_cutoffs(submissions: DataFrame) -> DataFrame:
    """Return each applicant's latest ``date_demande``, or null if none of their submissions has a date."""
    parsed = parse_dates(submissions, "date_demande")
    return parsed.groupBy(APPLICANT_ID).agg(F.max("date_demande").alias("date_demande"))


def non_negative_income() -> Column:
    """Return the declared income, treating negative values as data entry errors and setting them to null."""
    income = F.col("revenu_mensuel_xaf")
    return F.when(income >= 0, income)


def apply_basic_cleaning(applicants: DataFrame) -> DataFrame:
    """The short recipe: latest submission, adults only, no negative income, country codes, coverage flags."""
    adults = (
        get_latest_submissions(applicants)
        .filter(F.col("age") >= ADULT_AGE)
        .drop("source_seq")
    )
    return adults.withColumns(
        {
            "revenu_mensuel_xaf": non_negative_income(),
            "pays": F.coalesce(
                map_values(F.col("pays"), spellings.BASIC_COUNTRY_CODES), "pays"
            ),
            "flag_primo": flag(F.isnull("historique_credit")),
            "flag_no_mm": flag(F.isnull("mobile_money_score")),
        }
    )
