"""Tests for credit history invariants not covered by the SQL comparisons. All test data is synthetic."""

import logging
import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from riskloom.credit import features, history
from riskloom.credit.applications import get_latest_submissions
from riskloom.plans import history as jobs
from riskloom.plans import history_sql
from riskloom.sources.tables import read_sources
from riskloom.streaming import jobs as streams
from riskloom.streaming import jobs_sql as streams_sql
from tests import awkward_data
from tests.helpers import Stop, assert_same_table, run_sql, fail_before_commit


@pytest.fixture
def one_borrower(spark, tmp_path):
    def make_credit(number, date, **fields):
        return {
            "applicant_id": "A",
            "credit_id": f"C-{number}",
            "date_credit": date,
            **fields,
        }

    def make_lender(lender_id, name):
        return dict(
            partenaire_id=lender_id,
            nom=name,
            type="banque",
            pays="CMR",
            seuil_score=500,
            volume_mensuel=1,
        )

    tables = {
        "applicants": [
            {"source_seq": 1, "applicant_id": "A", "date_demande": "1709600400"},
            {"source_seq": 2, "applicant_id": "A", "date_demande": "inconnue"},
        ],
        "credit_history": [
            make_credit(1, "2023-01-01", statut_final="defaut", partenaire_id="P1"),
            make_credit(2, "1709593200", partenaire_id="P2"),
            make_credit(
                3,
                "1709600400",
                statut_final="actif",
                montant_xaf=1.0,
                partenaire_id="P1",
            ),
            make_credit(
                4,
                "2025-01-01",
                statut_final="actif",
                montant_xaf=2.0,
                partenaire_id="P1",
            ),
            make_credit(
                5, None, statut_final="cloture", montant_xaf=4.0, partenaire_id="P1"
            ),
        ],
        "partners_metadata": [make_lender("P1", "Older"), make_lender("P2", "Newer")],
    }
    return read_sources(spark, awkward_data.write_tables(tmp_path, tables))


def test_features_use_only_credits_strictly_before_application(one_borrower):
    row = features.build_feature_table(one_borrower).first()
    assert row.date_demande == datetime(2024, 3, 5, 1)
    assert (
        row.nb_credit,
        row.total_montant_xaf,
        row.avg_credit_xaf,
        row.max_retard,
    ) == (2, 0.0, None, None)
    assert (row.statut_final, row.nom) == ("Defaut", "Newer")
    assert (row.jours_depuis_dernier_credit, row.anciennete_credit_normalisee) == (
        0,
        1.0,
    )


@pytest.mark.parametrize(
    ("undated_wins", "submission", "status"),
    [(False, 1, "En_cours"), (True, 2, "Rembourse")],
)
def test_null_dates_rank_last_unless_prioritized(
    one_borrower, undated_wins, submission, status
):
    applicants, credits, *_ = one_borrower
    assert (
        get_latest_submissions(applicants, undated_wins=undated_wins).first().source_seq
        == submission
    )
    assert (
        history.with_last_status(applicants, credits, undated_wins).first().last_status
        == status
    )


def test_request_features_match_training_features_for_latest_submission(
    spark, awkward_dir
):
    sources = read_sources(spark, awkward_dir)
    requests = get_latest_submissions(sources.applicants).withColumnRenamed(
        "source_seq", "request_id"
    )
    enriched_df = features.request_features(requests, *sources[1:])
    assert_same_table(
        enriched_df.drop("request_id"),
        features.build_feature_table(sources).drop("defaut_paiement"),
    )


@pytest.mark.parametrize("job", [jobs.prior_credit_summary, jobs.point_in_time_history])
def test_lost_shuffle_output_is_recomputed_with_same_salts(
    spark, awkward_dir, as_if_large, job
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()

    def get_shuffle_ids():
        return set(tracker.shuffleStatuses().keys().mkString(" ").split())

    result = job(spark, awkward_dir)
    existing_shuffle_ids = get_shuffle_ids()
    expected = result.toArrow()
    new_shuffle_ids = get_shuffle_ids() - existing_shuffle_ids
    assert new_shuffle_ids
    for shuffle_id in new_shuffle_ids:
        tracker.unregisterMapOutput(
            int(shuffle_id), 0, spark_env.blockManager().blockManagerId()
        )
    assert_same_table(result, expected)


def test_prior_credits_are_written_in_order_and_previewed(
    spark, awkward_dir, tmp_path, as_if_large, caplog
):
    with caplog.at_level(logging.INFO, logger="riskloom"):
        row_count = jobs.sorted_prior_credits(spark, awkward_dir, str(tmp_path)).count()
    parts = sorted(tmp_path.glob("prior_credits/part-*"))
    assert len(parts) > 1
    assert [
        n for part in parts for n in pq.read_table(part)["row_no"].to_pylist()
    ] == list(range(1, row_count + 1))
    assert [
        record.args["row_no"]
        for record in caplog.records
        if record.name == jobs.__name__
    ] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("job", "stop_at", "sql"),
    [
        (jobs.upsert_credit_history, "credits/_commits", history_sql.CURRENT_CREDITS),
        (
            jobs.refresh_feature_table,
            "features/_commits",
            history_sql.REFRESHED_FEATURES,
        ),
    ],
    ids=["credits", "features"],
)
def test_handles_out_of_order_replayed_and_interrupted_updates(
    spark, awkward_dir, tmp_path, job, stop_at, sql
):
    tables = awkward_data.make_edge_case_tables()
    updates = tables["credit_updates"]
    random.Random(5).shuffle(updates)
    first_batch_dir, second_batch_dir = (
        awkward_data.write_tables(
            tmp_path / f"data{batch}", tables | {"credit_updates": updates[batch::2]}
        )
        for batch in (0, 1)
    )
    out_dir = str(tmp_path / "out")

    job(spark, first_batch_dir, out_dir)
    with fail_before_commit(stop_at), pytest.raises(Stop):
        job(spark, second_batch_dir, out_dir)
    expected = run_sql(sql, awkward_dir)
    assert_same_table(job(spark, second_batch_dir, out_dir), expected)
    assert_same_table(job(spark, first_batch_dir, out_dir), expected)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.upsert_credit_history, history_sql.CURRENT_CREDITS),
        (jobs.refresh_feature_table, history_sql.REFRESHED_FEATURES),
        (streams.stream_credit_totals, streams_sql.CURRENT_CREDIT_TOTALS),
    ],
    ids=["credits", "features", "totals"],
)
def test_rerun_updates_stored_table_with_new_source_rows(
    spark, awkward_dir, tmp_path, job, sql
):
    tables = awkward_data.make_edge_case_tables()
    partial_tables = {
        name: tables[name][::2] for name in ("applicants", "credit_history")
    }
    data_dir = awkward_data.write_tables(tmp_path / "data", tables | partial_tables)
    out_dir = str(tmp_path / "out")
    job(spark, data_dir, out_dir)
    for name in partial_tables:
        awkward_data.write_rows(f"{data_dir}/{name}.parquet", name, tables[name])
    assert_same_table(job(spark, data_dir, out_dir), run_sql(sql, awkward_dir))
