"""Tests for full-size tree ensembles, evaluated on the holdout set."""

import math

import pytest

from riskloom.plans import training
from tests.helpers import as_pandas, rank_sum_auc

pytestmark = pytest.mark.slow


def assert_valid_scores(scores):
    assert scores.applicant_id.is_unique
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    test_scores = scores[scores.split == "test"]
    assert len(test_scores) == math.ceil(len(scores) / 5)
    assert rank_sum_auc(test_scores) >= 0.80


@pytest.mark.parametrize(
    "job",
    [
        training.random_forest_holdout,
        training.gradient_boosting_holdout,
        training.quick_start_model,
    ],
)
def test_model_generalizes_to_holdout_set(spark, sample_dir, job):
    assert_valid_scores(as_pandas(job(spark, sample_dir)))
