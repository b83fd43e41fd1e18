"""Tests that Spark's generated methods for feature computation stay within the JVM's JIT size limit."""

import re

import pytest

from riskloom.credit.features import build_feature_table
from riskloom.ml.models import TrainingSet, count_class_sizes, build_full_preprocessor
from riskloom.ml.preprocessing import FEATURES
from riskloom.ml.splits import filter_splits, with_folds, with_split
from riskloom.plans.inputs import (
    enrich_requests,
    read_distinct_requests,
    load_labelled_features,
)
from riskloom.session import spark_settings
from riskloom.sources.tables import read_sources

MAX_JIT_METHOD_BYTES = 8000
SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.mark.parametrize("rows", ["applicants", "requests"])
def test_feature_codegen_stays_within_jit_limit(spark, awkward_dir, capsys, rows):
    with spark_settings(spark, SHUFFLE_JOIN_SETTINGS):
        if rows == "applicants":
            build_feature_table(read_sources(spark, awkward_dir)).explain("codegen")
        else:
            enrich_requests(
                read_distinct_requests(spark, awkward_dir), awkward_dir
            ).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert max(method_sizes) <= MAX_JIT_METHOD_BYTES, str(method_sizes)


def test_fold_preprocessing_codegen_stays_within_jit_limit(spark, awkward_dir, capsys):
    df = with_folds(
        filter_splits(with_split(load_labelled_features(spark, awkward_dir)), "train")
    ).filter("fold != 0")
    training_set = TrainingSet.unstored(
        df, build_full_preprocessor(df).fit(df), count_class_sizes(df)
    ).at_most(50)
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        training_set.vectors.drop(FEATURES).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert max(method_sizes) <= MAX_JIT_METHOD_BYTES, str(method_sizes)
