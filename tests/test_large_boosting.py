"""Tests for gradient-boosted trees trained on binned blocks."""

from dataclasses import replace

import numpy as np
import pytest
from riskloom.ml.classifiers import Boosting
from riskloom.ml.models import TrainingSet
from tests.tree_samples import applicants, make_vector_and_entry_datasets, scores


def test_sampling_depends_on_seed_but_not_row_order(spark):
    df = applicants(spark, 1_000, 0)
    classifier = Boosting(rounds=2, max_depth=2)
    _, entry_set = make_vector_and_entry_datasets(df)
    shuffled_set = TrainingSet.unstored(
        df.repartition(3), entry_set.preprocessing, entry_set.sizes
    )
    baseline_scores = scores(entry_set.fit(classifier), df)
    assert scores(shuffled_set.fit(classifier), df).equals(baseline_scores)
    assert not scores(entry_set.fit(replace(classifier, seed=1)), df).equals(
        baseline_scores
    )
