"""Test that streaming jobs match batch results regardless of input batching, ordering and interruptions."""

import os
import random
import re
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from riskloom import settings
from riskloom.plans import decisions, quality_sql
from riskloom.session import spark_settings
from riskloom.streaming import jobs, jobs_sql
from tests import awkward_data
from tests.helpers import (
    assert_same_table,
    get_executed_plan,
    run_sql,
    fail_before_commit,
)

SMALL_BATCHES_AND_BUCKETS = {
    settings.STREAM_BATCH_BYTES.key: "1",
    settings.BUCKET_BYTES.key: "3000",
    "spark.sql.shuffle.partitions": "3",
}


def run_with_interruptions(spark, job, source_table, stop_at, base_dir):
    """Stream a table's shuffled rows as four files over three runs, failing the second run mid-batch."""
    tables = awkward_data.make_edge_case_tables()
    rows = tables.pop(source_table)
    random.Random(11).shuffle(rows)
    data_dir = f"{base_dir}/data"
    out_dir = f"{base_dir}/out"
    for name, static_rows in tables.items():
        awkward_data.write_rows(f"{data_dir}/{name}.parquet", name, static_rows)

    def write_input_file(index):
        path = f"{data_dir}/{source_table}.parquet/{index}.parquet"
        awkward_data.write_rows(path, source_table, rows[index::4])
        return path

    with spark_settings(spark, SMALL_BATCHES_AND_BUCKETS):
        write_input_file(0)
        first_result = job(spark, data_dir, out_dir).toArrow()
        write_input_file(1)
        with fail_before_commit(stop_at), pytest.raises(
            StreamingQueryException, match="Stop"
        ):
            job(spark, data_dir, out_dir)
        write_input_file(2)
        # Simulate a late-arriving file that was copied with its original modification time.
        os.utime(write_input_file(3), (1e9, 1e9))
        final_result = job(spark, data_dir, out_dir).toArrow()
    assert len(first_result) and first_result != final_result
    return final_result


@pytest.mark.parametrize(
    ("job", "streamed", "stop_at", "sql"),
    [
        (
            jobs.stream_ingest_credit_csv,
            "csv_deliveries",
            "_commits",
            jobs_sql.DELIVERED_CREDITS,
        ),
        (
            jobs.stream_latest_submission,
            "applicants",
            "_commits",
            quality_sql.LATEST_SUBMISSIONS,
        ),
        (
            jobs.stream_monthly_default_rate,
            "applicants",
            "_commits",
            jobs_sql.MONTHLY_RATES_BY_COUNTRY,
        ),
        (
            jobs.stream_credit_totals,
            "credit_updates",
            "/totals/_commits",
            jobs_sql.CURRENT_CREDIT_TOTALS,
        ),
        (
            jobs.stream_lender_daily_decisions,
            "scoring_requests",
            "_commits",
            jobs_sql.DAILY_DECISIONS,
        ),
    ],
    ids=[
        "credit files",
        "latest submission",
        "monthly rates",
        "credit totals",
        "daily decisions",
    ],
)
def test_interrupted_stream_matches_batch_result(
    spark, awkward_dir, tmp_path, job, streamed, stop_at, sql
):
    assert_same_table(
        run_with_interruptions(spark, job, streamed, stop_at, tmp_path),
        run_sql(sql, awkward_dir),
    )


def test_streaming_scores_match_batch_scores(spark, awkward_dir, tmp_path):
    streaming_scores = run_with_interruptions(
        spark, jobs.stream_score_requests, "scoring_requests", "_commits", tmp_path
    )
    batch_scores = decisions.batch_score_requests(
        spark, awkward_dir, model_dir=f"{tmp_path}/out/fallback_model"
    )
    assert_same_table(streaming_scores, batch_scores)


def test_small_batch_prunes_buckets_and_cleans_up_scratch_tables(spark, tmp_path):
    tables = awkward_data.make_edge_case_tables()
    (hot_applicant_id, _), *_ = Counter(
        credit["applicant_id"] for credit in tables["credit_history"]
    ).most_common()
    for index, request in enumerate(tables.pop("scoring_requests")[:2]):
        request = request | {"request_id": index, "applicant_id": hot_applicant_id}
        awkward_data.write_rows(
            f"{tmp_path}/scoring_requests.parquet/{index}.parquet",
            "scoring_requests",
            [request],
        )
    for name, rows in tables.items():
        awkward_data.write_rows(f"{tmp_path}/{name}.parquet", name, rows)
    decisions.load_scoring_model(spark, str(tmp_path), f"{tmp_path}/out", None)
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(shared_dir.glob("*scratch*"))

    with spark_settings(
        spark, SMALL_BATCHES_AND_BUCKETS | {settings.HOT_KEY_ROWS.key: "20"}
    ):
        with mock.patch.object(
            jobs, "request_features", wraps=jobs.request_features
        ) as features_spy:
            assert (
                jobs.stream_score_requests(
                    spark, str(tmp_path), f"{tmp_path}/out"
                ).count()
                == 2
            )
    (_, credits_df, accounts_df, _, first_hot_keys), (*_, second_hot_keys) = (
        call.args for call in features_spy.call_args_list
    )
    assert first_hot_keys and first_hot_keys is second_hot_keys
    for lookup_df in (credits_df, accounts_df):
        assert re.search(
            r"PartitionFilters: \[.*bucket#\w+ = \d+", get_executed_plan(lookup_df)
        )
    assert credits_df.count() < len(tables["credit_history"])
    assert set(shared_dir.glob("*scratch*")) == scratch_before


@pytest.mark.parametrize(
    "job",
    [
        jobs.stream_ingest_credit_csv,
        jobs.stream_credit_totals,
        jobs.stream_latest_submission,
        jobs.stream_score_requests,
    ],
)
def test_batch_replay_after_missing_checkpoint_commit_is_idempotent(
    spark, awkward_dir, tmp_path, job
):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    commit_files = list(tmp_path.glob("*/_progress/commits/*0*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    assert_same_table(job(spark, awkward_dir, str(tmp_path)), first_result)


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    def write_input_file(source_seq):
        submission = {
            "source_seq": source_seq,
            "applicant_id": "A",
            "date_demande": f"2024-01-0{source_seq}",
        }
        awkward_data.write_rows(tmp_path / "upload", "applicants", [submission])
        os.renames(
            tmp_path / "upload",
            tmp_path / "applicants.parquet" / f"{source_seq}.parquet",
        )

    write_input_file(1)
    with spark_settings(
        spark, {settings.STREAM_POLL_SECONDS.key: "1"}
    ), ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            jobs.stream_latest_submission, spark, str(tmp_path), str(tmp_path / "out")
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            write_input_file(2)
            query.processAllAvailable()
        finally:
            query.stop()
        assert [
            (row.source_seq, row.submissions) for row in future.result().collect()
        ] == [(2, 2)]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, bare_dir, tmp_path
):
    jobs.stream_latest_submission(spark, bare_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in Path(tmp_path, "current_applications/_progress/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
