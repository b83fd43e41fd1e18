"""Test the physical plan properties that determine whether a job scales to large tables."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from riskloom import settings
from riskloom.credit.features import build_feature_table
from riskloom.ml.splits import with_folds, with_split
from riskloom.operators import asof
from riskloom.plans import evaluation, history, profiles, quality, segments
from riskloom.plans.inputs import load_form_table
from riskloom.session import spark_settings
from riskloom.sources.tables import read_sources
from tests.helpers import get_executed_plan

# Prefix of the first regex tried when parsing a date.
DATE_PARSING_MARKER = r"\A[12]\d{3}-"


@pytest.fixture
def only_lenders_are_small(spark):
    with spark_settings(
        spark,
        {
            settings.BROADCAST_BYTES.key: "8000",
            "spark.sql.autoBroadcastJoinThreshold": "8000",
        },
    ):
        yield


def count_shuffles(df):
    return len(re.findall(r"Exchange (hash|range)partitioning", get_executed_plan(df)))


def get_scanned_columns(df):
    with spark_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
        scans = re.findall(r"ReadSchema: struct<(.*)>", get_executed_plan(df))
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        (segments.default_share_by_sector, [{"secteur_activite", "defaut_paiement"}]),
        (
            evaluation.classification_report,
            [{"ratio_endettement", "historique_credit", "defaut_paiement"}],
        ),
        (quality.date_audit, [{"date_demande"}, {"date_credit"}]),
        (
            history.lifetime_credit_totals,
            [
                {"source_seq", "applicant_id"},
                {"applicant_id", "montant_xaf", "nb_retards", "jours_retard_max"},
            ],
        ),
    ],
)
def test_tables_are_scanned_once_with_column_pruning(spark, sample_dir, job, scans):
    assert get_scanned_columns(job(spark, sample_dir)) == scans


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (profiles.profile_columns, 0),
        (quality.latest_submission, 1),
        (history.point_in_time_history, 1),
        (history.prior_credit_summary, 2),
        (history.request_features, 2),
    ],
)
def test_job_reuses_partitioning_across_steps(
    spark, sample_dir, only_lenders_are_small, job, expected
):
    assert count_shuffles(job(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("job", "most"), [(history.point_in_time_history, 6), (history.request_features, 8)]
)
def test_hot_key_filter_is_pushed_down_and_shuffles_are_bounded(
    spark, sample_dir, only_lenders_are_small, job, most
):
    with spark_settings(
        spark,
        {
            settings.HOT_KEY_ROWS.key: "1000",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        with mock.patch.object(
            asof, "materialize", wraps=asof.materialize
        ) as materialize_spy:
            result_df = job(spark, sample_dir)
        (hot_key_scan,) = re.findall(
            "FileScan.*credit_history.*",
            get_executed_plan(*materialize_spy.call_args.args),
        )
    assert "EqualTo(applicant_id,FIN-0000-0000)" in hot_key_scan
    assert sum("montant_xaf" in scan for scan in get_scanned_columns(result_df)) == 1
    assert count_shuffles(result_df) <= most


def test_feature_table_shuffles_each_input_once(
    spark, sample_dir, only_lenders_are_small
):
    # The inputs are the submissions, their cutoffs, the credits and the accounts.
    assert count_shuffles(build_feature_table(read_sources(spark, sample_dir))) == 4


def test_large_tables_are_not_broadcast(spark, sample_dir, as_if_large):
    assert "Broadcast" not in get_executed_plan(
        build_feature_table(read_sources(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "job", [history.prior_credit_summary, history.point_in_time_history]
)
def test_each_date_column_is_parsed_once(spark, sample_dir, job):
    with spark_settings(spark, {"spark.sql.debug.maxToStringFields": "200"}):
        assert get_executed_plan(job(spark, sample_dir)).count(DATE_PARSING_MARKER) == 2


def test_splits_and_folds_need_no_shuffle(spark, tiny_dir):
    assert (
        count_shuffles(
            with_folds(
                with_split(load_form_table(spark, tiny_dir)).filter(
                    F.col("split") == "train"
                )
            )
        )
        == 0
    )
