"""Tests for scoring new applications and making credit decisions with a saved model."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.ml.models import DefaultModel
from riskloom.plans import decisions, monitoring
from riskloom.plans.decisions_sql import ELIGIBILITY
from riskloom.plans.history_sql import REQUEST_FEATURES
from riskloom.plans.inputs import enrich_requests, load_labelled_features
from riskloom.sources.tables import read_requests
from tests.helpers import as_pandas, assert_same_table, rank_sum_auc, run_sql


@pytest.fixture(scope="module")
def model_dir(spark, sample_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("model")
    decisions.load_scoring_model(spark, sample_dir, str(out_dir), None)
    assert not (out_dir / "best_model").exists()
    return f"{out_dir}/fallback_model"


@pytest.mark.parametrize(
    "folder", ["sample_dir", "awkward_dir", "bare_dir", "empty_dir"]
)
def test_every_request_is_scored_on_its_own_features(spark, model_dir, request, folder):
    data_dir = request.getfixturevalue(folder)
    scores = decisions.batch_score_requests(spark, data_dir, model_dir=model_dir)
    features = spark.createDataFrame(run_sql(REQUEST_FEATURES, data_dir))
    expected = (
        DefaultModel.load(spark, model_dir)
        .score(features)
        .withColumn("model", F.lit("logistic_regression"))
    )
    assert_same_table(scores, expected.select(*scores.columns), tolerance=1e-6)
    assert all(
        0 <= row.probability <= 1 and row.prediction == (row.probability > 0.5)
        for row in scores.collect()
    )


def test_risk_increases_with_debt_ratio_and_decreases_with_credit_score(
    spark, sample_dir, model_dir
):
    scores = as_pandas(
        decisions.batch_score_requests(spark, sample_dir, model_dir=model_dir)
    )
    ranks = scores.merge(
        as_pandas(run_sql(REQUEST_FEATURES, sample_dir)), on="request_id"
    ).rank(numeric_only=True)
    assert ranks.probability.corr(ranks.ratio_endettement) > 0.2
    assert ranks.probability.corr(ranks.historique_credit) < -0.2


def test_score_is_independent_of_other_requests(spark, awkward_dir, model_dir):
    model = DefaultModel.load(spark, model_dir)
    requests = read_requests(spark, awkward_dir)
    in_subset = F.col("request_id") < 20
    scores = decisions.score_requests(
        enrich_requests(requests.where(in_subset), awkward_dir), model
    )
    assert_same_table(
        scores,
        decisions.score_requests(enrich_requests(requests, awkward_dir), model).where(
            in_subset
        ),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_knock_out_rules_take_precedence_over_threshold(
    spark, model_dir, bare_dir, tmp_path, request, folder
):
    data_dir = request.getfixturevalue(folder)
    decisions.score_and_decide_requests(spark, bare_dir, str(tmp_path), model_dir)
    result = as_pandas(
        decisions.score_and_decide_requests(spark, data_dir, str(tmp_path), model_dir)
    )
    result = result.set_index("request_id").sort_index()
    eligibility = (
        as_pandas(run_sql(ELIGIBILITY, data_dir)).set_index("request_id").sort_index()
    )

    assert result.seuil_score.equals(eligibility.seuil_score)
    assert result.knock_out.equals(
        eligibility.reason.where(
            eligibility.reason.isin(["minor", "over_indebted"]), None
        )
    )
    threshold_reason = np.where(
        result.points < result.seuil_score, "below_threshold", "accepted"
    )
    assert (
        result.reason
        == result.knock_out.where(result.knock_out.notna(), threshold_reason)
    ).all()
    assert (result.eligible == (result.reason == "accepted")).all()
    assert (
        result.points.between(300, 850).all()
        and result.sort_values("probability").points.is_monotonic_decreasing
    )


def test_raises_when_model_dir_has_no_saved_model(spark, bare_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="no completely saved model"):
        decisions.batch_score_requests(spark, bare_dir, model_dir=str(tmp_path))


def test_evaluation_metrics_match_saved_test_scores(
    spark, sample_dir, model_dir, tmp_path
):
    report = monitoring.evaluate_saved_model(
        spark, sample_dir, str(tmp_path), model_dir
    ).collect()
    scores = pq.read_table(tmp_path / "test_scores").to_pandas().assign(total=None)
    scores.flag_primo_demandeur = scores.flag_primo_demandeur.map(
        {True: "true", False: "false"}
    )
    segments = {
        (breakdown, segment if isinstance(segment, str) else None): group
        for breakdown, column in {"total": "total", **monitoring.BREAKDOWNS}.items()
        for segment, group in scores.groupby(column, dropna=False)
    }
    assert (
        len(scores) == math.ceil(load_labelled_features(spark, sample_dir).count() / 5)
        and rank_sum_auc(scores) >= 0.80
    )
    assert len(report) == len(segments)
    for metrics in report:
        group = segments[metrics.breakdown, metrics.segment]
        predicted, actual = group.probability > 0.5, group.defaut_paiement == 1
        confusion_counts = [
            (a & b).sum() for a in (predicted, ~predicted) for b in (actual, ~actual)
        ]
        assert [metrics.test_rows, metrics.tp, metrics.fp, metrics.fn, metrics.tn] == [
            len(group),
            *confusion_counts,
        ]
        assert metrics.roc_auc == (
            pytest.approx(rank_sum_auc(group)) if actual.nunique() == 2 else None
        )
