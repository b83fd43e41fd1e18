"""Tests for random forests trained on binned blocks."""

from dataclasses import replace

import numpy as np
import pytest
from riskloom.ml.classifiers import Forest
from riskloom.ml.models import TrainingSet
from tests.helpers import assert_same_table, rank_sum_auc
from tests.tree_samples import applicants, make_vector_and_entry_datasets, scores


def test_subsampling_does_not_trigger_preprocessing(spark):
    vector_set, entry_set = make_vector_and_entry_datasets(applicants(spark, 500, 0))
    unreadable_set = replace(
        entry_set, vectors=entry_set.vectors.filter("raise_error(applicant_id) IS NULL")
    )
    expected = vector_set.at_most(100)
    assert unreadable_set.at_most(100).sizes == expected.sizes
    assert_same_table(
        entry_set.at_most(100).vectors.select("applicant_id"),
        expected.vectors.select("applicant_id"),
    )
