"""Tests for the limit on concurrent trials."""

import threading
import time
from unittest import mock

import pytest

from riskloom.ml import experiments
from riskloom.ml.classifiers import Boosting, ClassSizes


@pytest.mark.parametrize(("rows", "at_once"), [(1_000, 6), (10**7, 2), (10**9, 1)])
def test_trial_concurrency_is_limited_by_cached_data_size(spark, rows, at_once):
    training_set = mock.Mock(
        sizes=ClassSizes(rows, 0), preprocessing=mock.Mock(size=100)
    )
    thread_ids = set()
    barrier = threading.Barrier(at_once, timeout=30)

    def fake_fit(training, classifier):
        thread_ids.add(threading.get_ident())
        barrier.wait()
        time.sleep(0.1)
        return mock.Mock()

    with mock.patch.object(
        experiments.TrainingSet, "prepare", return_value=training_set
    ):
        with mock.patch.object(experiments.Trial, "fit", fake_fit):
            trials = experiments.run_trials(
                spark.range(1).selectExpr("'fit' AS split"), [Boosting()] * 6
            )
    assert (len(trials), len(thread_ids)) == (6, at_once)
