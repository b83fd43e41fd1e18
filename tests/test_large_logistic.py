"""Tests for logistic regression on the large-dataset code path. All test data is synthetic."""

from unittest import mock

import numpy as np
import pytest

from riskloom.ml import models, newton
from riskloom.ml.classifiers import Logistic
from riskloom.ml.models import DefaultModel, TrainingSet
from riskloom.ml.preprocessing import Preprocessor
from riskloom.operators.columns import create_local_df
from riskloom.plans import training
from riskloom.plans.decisions import batch_score_requests
from riskloom.plans.monitoring import evaluate_saved_model
from riskloom.streaming.jobs import stream_score_requests
from tests.helpers import as_pandas, assert_same_table
from tests.test_models import balanced_logistic_fit, with_intercept

SCHEMA = "applicant_id string, defaut_paiement int, amount double, colour string, shape string, flag boolean"


@pytest.fixture(autouse=True)
def large_fits(monkeypatch):
    """Force the large-dataset code path, and fail if vectors are materialized or the L-BFGS fallback is used."""
    monkeypatch.setattr(Logistic, "MAX_ROWWISE_ROWS", 0)
    monkeypatch.setattr(
        models,
        "_laid_out",
        mock.Mock(side_effect=AssertionError("The vectors were stored.")),
    )
    monkeypatch.setattr(
        Logistic,
        "_by_lbfgs",
        mock.Mock(side_effect=AssertionError("The fit did not settle.")),
    )


def test_fit_matches_reference_solution_on_full_dataset(spark, tmp_path):
    rng = np.random.default_rng(0)
    records = [
        (
            str(i),
            int(rng.logistic() + 1 < amount),
            amount if i % 7 else None,
            *rng.choice([*"abc", None], 2),
            i < 99,
        )
        for i, amount in enumerate(rng.standard_cauchy(1500).tolist())
    ]
    df = create_local_df(spark, records, SCHEMA)
    training_set = TrainingSet.prepare(
        df, Preprocessor(["amount"], ["colour", "shape"], ["flag"]), only_for=Logistic()
    )
    model = training_set.fit(Logistic())

    scoring_df = create_local_df(
        spark, [*records, ("unseen", 0, 1.0, "new", None, None)], SCHEMA
    )
    design = with_intercept(
        [
            row.features.toArray()
            for row in model.preprocessing.transform(scoring_df).collect()
        ]
    )
    coefficients, _ = balanced_logistic_fit(
        design[:-1], np.array([record[1] for record in records])
    )
    expected = (1 + np.tanh(design @ coefficients / 2)) / 2
    assert as_pandas(model.score(scoring_df)).probability.to_numpy() == pytest.approx(
        expected, abs=1e-6
    )
    model.save(spark, str(tmp_path))
    assert_same_table(
        DefaultModel.load(spark, str(tmp_path)).score(scoring_df),
        model.score(scoring_df),
        tolerance=0,
    )


def test_loss_stats_are_summed_across_many_partitions(spark):
    count = 4 * spark.sparkContext.defaultParallelism + 1
    stats_rdd = spark.sparkContext.parallelize(
        [newton._LossStats(1, 2, 3, 4)] * count, count
    )
    assert newton._reduce_loss_stats(stats_rdd) == (
        count,
        2 * count,
        3 * count,
        4 * count,
    )


def test_cross_validation_does_not_materialize_vectors(spark, awkward_dir):
    assert (
        as_pandas(training.cross_validate_model(spark, awkward_dir))
        .roc_auc.between(0, 1)
        .sum()
        == 5
    )


def test_fallback_model_evaluation_does_not_materialize_vectors(
    spark, awkward_dir, tmp_path
):
    (total,) = (
        evaluate_saved_model(spark, awkward_dir, str(tmp_path))
        .where("breakdown = 'total'")
        .collect()
    )
    assert total.model == "logistic_regression" and 0 <= total.roc_auc <= 1


def test_missing_value_strategy_comparison_does_not_materialize_training_vectors(
    spark, awkward_dir
):
    models._laid_out.side_effect = None
    comparison = as_pandas(
        training.compare_missing_value_handling(spark, awkward_dir)
    ).set_index("strategy")
    assert comparison.roc_auc[["median", "zero"]].between(0, 1).all()
    assert not any(all(call.args[1]) for call in models._laid_out.call_args_list)


def test_holdout_model_does_not_materialize_vectors(spark, awkward_dir):
    scores = as_pandas(training.logistic_regression_holdout(spark, awkward_dir))
    assert (
        set(scores.split) == {"train", "test"}
        and scores.probability.between(0, 1).all()
    )


def test_streaming_scores_match_batch_without_materializing_vectors(
    spark, awkward_dir, tmp_path
):
    streaming_scores = stream_score_requests(spark, awkward_dir, str(tmp_path))
    assert_same_table(
        streaming_scores, batch_score_requests(spark, awkward_dir, str(tmp_path))
    )
