"""Jobs that score new applications, make credit decisions and backtest the rules on historical applications."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.credit import rules, segments
from riskloom.credit.applications import filter_labelled
from riskloom.ml.classifiers import Logistic
from riskloom.ml.experiments import fit_on_train_split
from riskloom.ml.models import DefaultModel, build_full_preprocessor
from riskloom.ml.splits import with_split
from riskloom.plans.inputs import (
    enrich_requests,
    read_distinct_requests,
    load_labelled_features,
    read_latest_submissions,
)
from riskloom.sources.formats import write_parquet
from riskloom.sources.schemas import LABEL, LENDER_ID, REQUEST_ID, SCORES_SCHEMA
from riskloom.sources.tables import read_requests, read_table
from riskloom.workspace import resolve_output_dir

log = logging.getLogger(__name__)

_RULE_INPUTS = ("age", "ratio_endettement", "historique_credit")


def load_scoring_model(
    spark: SparkSession, data_dir: str, folder: str, model_dir: str | None
) -> DefaultModel:
    """Load the model from ``model_dir`` if given, otherwise the best trained model saved in ``folder``.

    If neither is available, fall back to a logistic regression. It is trained once and saved to
    ``fallback_model``, separately from the model selected during training.
    """
    best_path = f"{folder}/best_model"
    fallback_path = f"{folder}/fallback_model"
    if model_dir or DefaultModel.is_saved(spark, best_path):
        return DefaultModel.load(spark, model_dir or best_path)
    log.warning(
        "%s holds no trained model; scoring with the logistic regression in %s.",
        best_path,
        fallback_path,
    )
    if not DefaultModel.is_saved(spark, fallback_path):
        features_df = with_split(load_labelled_features(spark, data_dir))
        fit_on_train_split(
            features_df, Logistic(), build_full_preprocessor(features_df)
        ).save(spark, fallback_path)
    return DefaultModel.load(spark, fallback_path)


def score_requests(enriched_df: DataFrame, model: DefaultModel) -> DataFrame:
    """Score feature-enriched requests and return the ``SCORES_SCHEMA`` columns."""
    return (
        model.score(enriched_df)
        .withColumn("model", F.lit(model.name))
        .select(*SCORES_SCHEMA.names)
    )


def batch_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write and return each new application's probability of default, as predicted by a saved model."""
    output_path = resolve_output_dir(spark, out_dir)
    model = load_scoring_model(spark, data_dir, output_path, model_dir)
    enriched_df = enrich_requests(read_distinct_requests(spark, data_dir), data_dir)
    return write_parquet(score_requests(enriched_df, model), f"{output_path}/scores")


def score_and_decide_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write and return a decision for each new application, based on the rules and the model's credit score."""
    output_path = resolve_output_dir(spark, out_dir)
    requests = read_distinct_requests(spark, data_dir)
    scores = score_requests(
        enrich_requests(requests, data_dir),
        load_scoring_model(spark, data_dir, output_path, model_dir),
    )
    decisions = rules.decide_on_model(
        requests, scores, read_table(spark, data_dir, "partners_metadata")
    )
    return write_parquet(decisions, f"{output_path}/decisions")


def eligibility_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each new application against the knock-out rules and its lender's threshold.

    ``fully_checked`` is false if any rule input or the threshold is null.
    """
    requests = read_requests(spark, data_dir, LENDER_ID, *_RULE_INPUTS)
    decisions = rules.decide_on_form(
        requests, read_table(spark, data_dir, "partners_metadata")
    )
    has_nulls = F.greatest(*(F.isnull(name) for name in (*_RULE_INPUTS, "seuil_score")))
    is_eligible = F.col("reason") == "accepted"
    return decisions.select(
        REQUEST_ID,
        LENDER_ID,
        "seuil_score",
        is_eligible.alias("eligible"),
        "reason",
        (~has_nulls).alias("fully_checked"),
    )


def lender_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each lender's threshold on historical applicants and return the acceptance and default rates."""
    population = filter_labelled(
        read_latest_submissions(spark, data_dir, LABEL, *_RULE_INPUTS)
    ).filter(F.isnotnull("historique_credit"))
    return rules.backtest_thresholds(
        population, read_table(spark, data_dir, "partners_metadata")
    )


def refusal_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many defaulters the current rules would reject by country, by sector, by both and overall."""
    return segments.summarize_rejections(
        read_latest_submissions(
            spark, data_dir, LABEL, "pays", "secteur_activite", *_RULE_INPUTS
        )
    )
