"""Tests for tree-based training jobs on the large-dataset code path."""

from dataclasses import replace
from unittest import mock

import pytest

from riskloom.ml import classifiers, experiments, models
from riskloom.plans import training
from tests import helpers


@pytest.fixture(autouse=True)
def from_blocks(monkeypatch):
    """Force the large-dataset code path, and fail if a training set is materialized as vectors."""
    for classifier in classifiers.CLASSIFIERS.values():
        monkeypatch.setattr(type(classifier), "MAX_ROWWISE_ROWS", 0, raising=False)
    monkeypatch.setattr(
        models,
        "_laid_out",
        mock.Mock(side_effect=AssertionError("The vectors were stored.")),
    )


def test_feature_importance_ranks_known_predictors_in_top_five(spark, sample_dir):
    forest = replace(experiments.IMPORTANCE_FOREST, trees=20)
    ranking = helpers.as_pandas(
        training.cv_feature_importance(spark, sample_dir, forest)
    )
    assert {"ratio_endettement", "historique_credit"} <= set(ranking.slot_name[:5])
    assert len(ranking) == 15 and 0 < ranking.mean_importance.sum() <= 1


def test_feature_selection_works_with_training_row_limit(spark, awkward_dir):
    forest = replace(experiments.IMPORTANCE_FOREST, trees=3, max_fit_rows=50)
    selected = helpers.as_pandas(training.select_features(spark, awkward_dir, forest))
    (feature_names,) = set(map(tuple, selected.slot_names))
    assert len(set(feature_names)) == 15 and set(selected.slot_values.map(len)) == {15}


def test_quick_start_model_generalizes_to_holdout_set(spark, sample_dir):
    boosting = replace(
        training.QUICK_START_CLASSIFIER, rounds=10, max_depth=3, learning_rate=0.3
    )
    scores = helpers.as_pandas(training.quick_start_model(spark, sample_dir, boosting))
    assert (
        scores.probability.between(0, 1).all()
        and helpers.rank_sum_auc(scores[scores.split == "test"]) >= 0.80
    )


def test_leaderboard_tunes_and_ranks_four_models(spark, tiny_dir, tmp_path):
    boosting = classifiers.Boosting(rounds=2, max_depth=2)
    candidates = (
        classifiers.Ridge(),
        classifiers.Forest(trees=10, max_depth=5),
        boosting,
    )
    leaderboard = helpers.as_pandas(
        training.model_leaderboard(
            spark, tiny_dir, str(tmp_path), candidates, [boosting]
        )
    )
    assert (
        sorted(leaderboard.model_rank) == [1, 2, 3, 4]
        and leaderboard.mean_auc.min() > 0.6
    )
