"""Streaming jobs. Each processes the available input files and returns its output table.

Rerunning a job with the same ``out_dir`` resumes from its checkpoint and picks up new files. Results
are independent of arrival order, micro-batch boundaries and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.credit import rules, spellings
from riskloom.credit.applications import get_latest_submissions
from riskloom.credit.features import request_features
from riskloom.credit.history import compute_lifetime_totals
from riskloom.credit.segments import compute_monthly_default_rates
from riskloom.credit.updates import recompute_affected_totals
from riskloom.operators.columns import normalize_labels
from riskloom.operators.joins import HotKeys
from riskloom.plans.decisions import score_requests, load_scoring_model
from riskloom.plans.inputs import sync_bucketed_copy, sync_credit_store
from riskloom.sources.deliveries import DeliveryStore
from riskloom.sources.schemas import APPLICANT_ID, LENDER_ID, REQUEST_ID, SCORES_SCHEMA
from riskloom.sources.stored import AppendOnlyTables, KeyedTable
from riskloom.sources.tables import get_table_fingerprints, read_table
from riskloom.streaming.runner import (
    deduplicate_stream,
    upsert_streaming_aggregate,
    read_stream,
    run_stream,
)
from riskloom.workspace import cached, resolve_output_dir


def stream_ingest_credit_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest each delivered credit file exactly once into a typed table with parsed dates and normalized statuses."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/credit_deliveries"
    store = DeliveryStore(
        spark, job_dir, feeds=["credit_history"], prepare=spellings.make_readable
    )
    run_stream(
        read_stream(spark, data_dir, "csv_deliveries"),
        job_dir,
        lambda deliveries, _: store.load(deliveries),
    )
    return store.rows("credit_history")


def stream_latest_submission(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest submission per applicant. A late-arriving older submission never overwrites a newer one."""
    latest_submissions = get_latest_submissions(
        read_stream(spark, data_dir, "applicants"), count_as="submissions"
    )
    return upsert_streaming_aggregate(
        latest_submissions,
        f"{resolve_output_dir(spark, out_dir)}/current_applications",
        [APPLICANT_ID],
    )


def stream_monthly_default_rate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain application counts and default rates by event-time month and country, including late data."""
    submissions = normalize_labels(
        read_stream(spark, data_dir, "applicants"), spellings.STANDARD_NORMALIZERS
    )
    rates = compute_monthly_default_rates(submissions, "pays")
    return upsert_streaming_aggregate(
        rates,
        f"{resolve_output_dir(spark, out_dir)}/monthly_rates",
        ["month_end", "pays"],
    )


def stream_credit_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each borrower's lifetime totals as lenders add and correct credit records."""
    job_dir = f"{resolve_output_dir(spark, out_dir)}/credit_totals"
    credits = sync_credit_store(spark, data_dir, f"{job_dir}/credits")
    initial_totals = compute_lifetime_totals(credits.read())
    history_fingerprints = get_table_fingerprints(spark, data_dir, "credit_history")
    totals = KeyedTable(
        spark, f"{job_dir}/totals", initial_totals.schema, [APPLICANT_ID]
    )
    if totals.basis() != history_fingerprints:
        totals.replace(initial_totals, history_fingerprints)

    def apply_updates(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as updates:
            credits.merge(updates)
            totals.upsert(
                recompute_affected_totals(credits.read(near=updates), updates)
            )

    run_stream(read_stream(spark, data_dir, "credit_updates"), job_dir, apply_updates)
    return totals.read()


def stream_lender_daily_decisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply decision rules to incoming requests and maintain daily request and rejection counts per lender."""
    lenders = read_table(spark, data_dir, "partners_metadata")
    evaluated_requests = rules.decide_on_form(
        read_stream(spark, data_dir, "scoring_requests"), lenders
    )
    decisions = evaluated_requests.select(
        REQUEST_ID,
        F.col("sent_at").cast("date").alias("request_day"),
        LENDER_ID,
        "reason",
    )
    reason_counts = (
        F.count_if(F.col("reason") == reason).alias(reason) for reason in rules.REASONS
    )
    grouped_decisions = deduplicate_stream(decisions, REQUEST_ID).groupBy(
        "request_day", LENDER_ID
    )
    daily_counts = grouped_decisions.agg(F.count("*").alias("requests"), *reason_counts)
    return upsert_streaming_aggregate(
        daily_counts,
        f"{resolve_output_dir(spark, out_dir)}/daily_decisions",
        ["request_day", LENDER_ID],
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each request once as it arrives, with the same features and saved model as the batch job.

    Credits and accounts are bucketed once up front, so each micro-batch reads only the buckets for its applicants.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    model = load_scoring_model(spark, data_dir, base_dir, model_dir)
    job_dir = f"{base_dir}/live_scores"
    output_tables = AppendOnlyTables(spark, job_dir)
    lenders = read_table(spark, data_dir, "partners_metadata")
    credits = sync_bucketed_copy(spark, data_dir, "credit_history", job_dir)
    accounts = sync_bucketed_copy(spark, data_dir, "mobile_money_transactions", job_dir)
    hot_keys = HotKeys(credits.read(), [APPLICANT_ID])

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be fully consumed so that its keys are committed to the deduplication state.
        with cached(batch_df) as requests:
            if batch_id >= output_tables.batches():
                feature_sources = (
                    credits.read(near=requests),
                    accounts.read(near=requests),
                    lenders,
                )
                output_tables.append(
                    {
                        "scores": score_requests(
                            request_features(requests, *feature_sources, hot_keys),
                            model,
                        )
                    }
                )

    run_stream(
        deduplicate_stream(
            read_stream(spark, data_dir, "scoring_requests"), REQUEST_ID
        ),
        job_dir,
        score_batch,
    )
    return output_tables.read("scores", SCORES_SCHEMA)
