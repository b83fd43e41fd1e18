"""Jobs that evaluate how well individual columns, features and baseline rules predict default."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.credit import rules
from riskloom.credit.applications import filter_labelled
from riskloom.credit.features import build_feature_table
from riskloom.functions.numbers import floor_double, divide_or_zero
from riskloom.operators import metrics
from riskloom.operators.columns import create_local_df, unpivot_numeric
from riskloom.sources.schemas import DERIVED_COLUMNS, LABEL
from riskloom.sources.tables import read_sources, read_table

# Application columns used as risk scores: +1 if higher values are riskier, -1 if lower values are.
RISK_DIRECTIONS = {
    "ratio_endettement": 1,
    "historique_credit": -1,
    "mobile_money_score": -1,
    "revenu_mensuel_xaf": -1,
}

# Compare features to six decimal places so that floating-point error does not break ties.
_FEATURE_RESOLUTION = 1_000_000


def _orient_to_risk(value: str) -> Column:
    """Negate the scores where lower is riskier. Applying this twice restores the original value."""
    inverted_scores = [
        name for name, direction in RISK_DIRECTIONS.items() if direction < 0
    ]
    return F.when(
        F.col("score_name").isin(inverted_scores), 0 - F.col(value)
    ).otherwise(F.col(value))


def _read_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    submissions = filter_labelled(read_table(spark, data_dir, "applicants"))
    scores = unpivot_numeric(
        submissions, list(RISK_DIRECTIONS), "score_name", keep=[LABEL]
    )
    return scores.withColumn("risk", _orient_to_risk("value"))


def _ranking_metrics_by_score(
    scores: DataFrame, group: str, names: Iterable[str]
) -> DataFrame:
    """Return ranking metrics and ``row_count`` for each score in ``names``, including scores with no rows."""
    score_names = create_local_df(
        scores.sparkSession, [(name,) for name in names], f"{group} string"
    )
    score_metrics = score_names.join(
        metrics.ranking_metrics(scores, group, "risk", LABEL), group, "left"
    )
    filled_metrics = score_metrics.fillna(0, ["positives", "negatives"])
    return filled_metrics.withColumn(
        "row_count", F.col("positives") + F.col("negatives")
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each risk score."""
    score_metrics = _ranking_metrics_by_score(
        _read_risk_scores(spark, data_dir), "score_name", RISK_DIRECTIONS
    )
    return score_metrics.select("score_name", "positives", "negatives", "roc_auc")


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average precision of each risk score, with the base rate as the random-classifier baseline."""
    score_metrics = _ranking_metrics_by_score(
        _read_risk_scores(spark, data_dir), "score_name", RISK_DIRECTIONS
    )
    base_rate = F.try_divide("positives", "row_count")
    return score_metrics.select(
        "score_name", "row_count", base_rate.alias("base_rate"), "average_precision"
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC and precision-recall curves of each risk score, using every distinct value as a threshold."""
    tp, fp = F.col("tp"), F.col("fp")
    return metrics.score_curve(
        _read_risk_scores(spark, data_dir), "score_name", "risk", LABEL
    ).select(
        "score_name",
        _orient_to_risk("risk").alias("threshold"),
        tp,
        fp,
        divide_or_zero(tp, tp + fp).alias("precision"),
        divide_or_zero(tp, F.col("positives_total")).alias("recall"),
        divide_or_zero(fp, F.col("negatives_total")).alias("false_positive_rate"),
    )


def _rule_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline_rules = {
        "low_score": F.col("historique_credit") < rules.MEAN_LENDER_THRESHOLD,
        "over_indebted": rules.is_over_indebted(),
    }
    return metrics.confusion_counts(
        read_table(spark, data_dir, "applicants"), LABEL, baseline_rules, "rule_name"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of each baseline rule: low credit score and over-indebtedness."""
    return metrics.confusion_cells(_rule_confusion_counts(spark, data_dir), "rule_name")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, with their averages, for both baseline rules."""
    return metrics.class_report(_rule_confusion_counts(spark, data_dir), "rule_name")


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the twelve derived features by univariate ROC AUC, using ``max(AUC, 1 - AUC)`` to ignore direction."""
    applicants = filter_labelled(build_feature_table(read_sources(spark, data_dir)))
    feature_values = unpivot_numeric(
        applicants, DERIVED_COLUMNS, "feature_name", keep=[LABEL]
    )
    scores = feature_values.withColumn(
        "risk", floor_double(F.col("value") * _FEATURE_RESOLUTION + 0.5)
    )
    separation = F.greatest("roc_auc", 1 - F.col("roc_auc"))
    rank_window = Window.orderBy(separation.desc_nulls_last(), "feature_name")
    return _ranking_metrics_by_score(scores, "feature_name", DERIVED_COLUMNS).select(
        "feature_name",
        "row_count",
        "roc_auc",
        separation.alias("separation"),
        F.row_number().over(rank_window).alias("feature_rank"),
    )
