"""Lending decision rules: knock-out criteria and lender score thresholds.

A rule is skipped when its input is null, so first-time applicants are not rejected for having no score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.credit.applications import ADULT_AGE
from riskloom.credit.history import with_lender
from riskloom.functions.numbers import floor_double
from riskloom.operators.columns import union_all
from riskloom.operators.ordering import with_running_totals
from riskloom.sources.schemas import LABEL, LENDER_ID, REQUEST_ID

MAX_DEBT_RATIO = 1
MEAN_LENDER_THRESHOLD = 572
WORST_POINTS, BEST_POINTS = 300, 850
REASONS = ("accepted", "minor", "over_indebted", "below_threshold")


def is_over_indebted() -> Column:
    """Return whether the debt-to-income ratio exceeds ``MAX_DEBT_RATIO``."""
    return F.col("ratio_endettement") > MAX_DEBT_RATIO


def knock_out() -> Column:
    """Return the knock-out reason that applies to all lenders, or null. Requires the declared, unclamped age."""
    return F.when(F.col("age") < ADULT_AGE, "minor").when(
        is_over_indebted(), "over_indebted"
    )


def reason(knock_out_reason: Column, score: Column, threshold: Column | int) -> Column:
    """Return the first applicable rejection reason, or ``accepted`` if there is none."""
    return F.coalesce(
        knock_out_reason,
        F.when(score < threshold, "below_threshold").otherwise("accepted"),
    )


def points(probability: Column) -> Column:
    """Map a probability of default linearly onto the lenders' score scale, with 0 giving the best score."""
    return F.round(BEST_POINTS - probability * (BEST_POINTS - WORST_POINTS)).cast("int")


def decide_on_form(requests: DataFrame, lenders: DataFrame) -> DataFrame:
    """Add the lender's ``seuil_score`` and a decision ``reason`` based on the application form's credit score."""
    with_threshold = with_lender(requests, lenders.select(LENDER_ID, "seuil_score"))
    return with_threshold.withColumn(
        "reason", reason(knock_out(), F.col("historique_credit"), F.col("seuil_score"))
    )


def decide_on_model(
    requests: DataFrame, scores: DataFrame, lenders: DataFrame
) -> DataFrame:
    """Apply the lending rules to deduplicated requests, converting their ``probability`` in ``scores`` to points."""
    with_threshold = with_lender(requests, lenders.select(LENDER_ID, "seuil_score"))
    criteria = with_threshold.select(
        REQUEST_ID, "seuil_score", knock_out().alias("knock_out")
    )
    model_scores = scores.select(
        REQUEST_ID, "probability", points(F.col("probability")).alias("points")
    )
    scored = model_scores.join(criteria, REQUEST_ID)
    decisions = scored.withColumn(
        "reason", reason(F.col("knock_out"), F.col("points"), F.col("seuil_score"))
    )
    return decisions.withColumn("eligible", F.col("reason") == "accepted")


def backtest_thresholds(population: DataFrame, lenders: DataFrame) -> DataFrame:
    """Backtest each lender's threshold against a labelled population with credit scores.

    To avoid a cross join, applicants are counted per integer score and unioned with the thresholds.
    Running totals in descending score order then give the counts at or above each threshold.
    """
    is_eligible = knock_out().isNull()
    score_counts = population.groupBy(
        floor_double(F.col("historique_credit")).alias("score")
    ).agg(
        F.count("*").alias("people"),
        F.count_if(is_eligible).alias("accepted"),
        F.count_if(is_eligible & (F.col(LABEL) == 1)).alias("defaults"),
    )
    count_cols = ["people", "accepted", "defaults"]
    thresholds = lenders.select(
        LENDER_ID, "seuil_score", F.col("seuil_score").cast("double").alias("score")
    )
    combined = (
        union_all([score_counts, thresholds])
        .fillna(0, count_cols)
        .withColumn("everyone", F.lit(True))
    )
    totals = with_running_totals(
        combined,
        "everyone",
        [F.desc("score"), F.asc_nulls_first(LENDER_ID)],
        count_cols,
    )
    return totals.filter(F.isnotnull(LENDER_ID)).select(
        LENDER_ID,
        "seuil_score",
        F.col("accepted_running").alias("accepted"),
        F.col("defaults_running").alias("accepted_defaults"),
        F.try_divide("accepted_running", "people_total").alias("acceptance_rate"),
        F.try_divide("defaults_running", "accepted_running").alias("default_rate"),
    )
