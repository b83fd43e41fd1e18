"""Jobs that join applications to credit history and apply incremental credit updates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.credit import features, history
from riskloom.credit.applications import get_application_cutoffs
from riskloom.credit.updates import recompute_affected_features
from riskloom.functions.numbers import zero_if_null
from riskloom.operators.joins import many_to_many_join
from riskloom.operators.ordering import with_row_number
from riskloom.plans.inputs import (
    sync_credit_store,
    enrich_requests,
    read_distinct_requests,
    read_normalized,
)
from riskloom.sources.formats import write_parquet
from riskloom.sources.schemas import APPLICANT_ID, FEATURES_SCHEMA, RAW_TABLE_SCHEMAS
from riskloom.sources.stored import KeyedTable
from riskloom.sources.tables import (
    SourceTables,
    get_table_fingerprints,
    read_sources,
    read_table,
)
from riskloom.workspace import resolve_output_dir

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5

_LENDER_COLUMNS = ("nom", "type", "pays_y", "seuil_score", "volume_mensuel")


def _read_submissions_and_credits(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    submissions = read_table(spark, data_dir, "applicants").select(
        "source_seq", APPLICANT_ID, "date_demande"
    )
    return submissions, read_table(spark, data_dir, "credit_history")


def prior_credit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each applicant's credits before their latest application: totals, last known status and lender."""
    lenders = read_table(spark, data_dir, "partners_metadata")
    return history.summarize_prior_credits(
        *_read_submissions_and_credits(spark, data_dir), lenders
    )


def point_in_time_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's credit history as of its application date, to avoid leaking future data."""
    lenders = read_table(spark, data_dir, "partners_metadata")
    return history.with_point_in_time_history(
        *_read_submissions_and_credits(spark, data_dir), lenders
    )


def sorted_prior_credits(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export pre-application credits with lender details, numbered in applicant and date order."""
    prior_credits = history.get_prior_credits(
        *_read_submissions_and_credits(spark, data_dir)
    )
    with_lenders = history.with_lender(
        prior_credits, read_table(spark, data_dir, "partners_metadata")
    )
    numbered = with_row_number(
        with_lenders, [APPLICANT_ID, "date_credit", "credit_id"], "row_no"
    )
    export_df = numbered.select(
        "row_no",
        *RAW_TABLE_SCHEMAS["credit_history"].names,
        "date_demande",
        *_LENDER_COLUMNS,
    )
    written_df = write_parquet(
        export_df, f"{resolve_output_dir(spark, out_dir)}/prior_credits"
    )
    for row in (
        written_df.filter(F.col("row_no") <= PREVIEW_ROWS)
        .orderBy("row_no")
        .take(PREVIEW_ROWS)
    ):
        log.info("Prior credit %s", row.asDict())
    return written_df


def lifetime_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission with the applicant's lifetime credit totals, which are zero for new clients."""
    submissions, credits = _read_submissions_and_credits(spark, data_dir)
    return history.with_lifetime_totals(submissions, credits).select(
        "source_seq", APPLICANT_ID, *history.LIFETIME_COLUMNS
    )


def last_credit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission with the applicant's latest credit status, defaulting to the new-client label."""
    submissions, credits = _read_submissions_and_credits(spark, data_dir)
    return history.with_last_status(submissions, credits).select(
        "source_seq", APPLICANT_ID, "last_status"
    )


def applicant_credit_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join submissions to credits on applicant ID, including credits with an unknown lender."""
    return _join_submissions(
        spark, data_dir, read_normalized(spark, data_dir, "credit_history")
    )


def applicant_credit_lender_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the credit-level analysis table by inner joining submissions, credits and lenders."""
    credits = read_normalized(spark, data_dir, "credit_history")
    with_lenders = history.with_lender(
        credits, read_table(spark, data_dir, "partners_metadata"), "inner"
    )
    return _join_submissions(
        spark, data_dir, with_lenders.select(*credits.columns, *_LENDER_COLUMNS)
    )


def _join_submissions(
    spark: SparkSession, data_dir: str, credits: DataFrame
) -> DataFrame:
    submissions = read_normalized(spark, data_dir, "applicants").withColumnRenamed(
        "pays", "pays_x"
    )
    joined = many_to_many_join(
        submissions,
        credits,
        on=[APPLICANT_ID],
        left_id="source_seq",
        right_id="credit_id",
    )
    return joined.select(
        *submissions.columns,
        *(name for name in credits.columns if name != APPLICANT_ID),
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features for each scoring request, using the same logic as training."""
    return enrich_requests(read_distinct_requests(spark, data_dir), data_dir)


def credit_cutoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all credits by cutoff outcome: included in prior history, or the reason for exclusion."""
    submissions, credits = _read_submissions_and_credits(spark, data_dir)
    cutoffs = get_application_cutoffs(submissions).withColumn("is_known", F.lit(True))
    credit_date = F.col("date_credit")
    cutoff = F.col("date_demande")
    outcome = (
        F.when(F.isnull("is_known"), "unknown_applicant")
        .when(cutoff.isNull(), "undated_application")
        .when(credit_date.isNull(), "undated_credit")
        .when(credit_date < cutoff, "prior")
        .when(credit_date == cutoff, "at_cutoff")
        .otherwise("after_cutoff")
    )
    return (
        history.with_cutoff(credits, cutoffs, "left")
        .groupBy(outcome.alias("outcome"))
        .agg(
            F.count("*").alias("credit_rows"),
            F.count_distinct(APPLICANT_ID).alias("applicant_count"),
            zero_if_null(F.sum("montant_xaf")).alias("total_amount"),
        )
    )


def upsert_credit_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert lender updates into the credit store and return the latest version of each credit."""
    credit_store = sync_credit_store(
        spark, data_dir, f"{resolve_output_dir(spark, out_dir)}/credits"
    )
    credit_store.merge(read_table(spark, data_dir, "credit_updates"))
    return credit_store.read()


def refresh_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored feature table, recomputing only applicants with credit updates.

    The table is fully rebuilt first if a source table or the credit store has changed since the last write.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    sources = read_sources(spark, data_dir)
    updates = read_table(spark, data_dir, "credit_updates")
    credit_store = sync_credit_store(spark, data_dir, f"{output_dir}/credits")
    schema = StructType(list(FEATURES_SCHEMA)).add("refreshed", "boolean")
    feature_table = KeyedTable(
        spark, f"{output_dir}/current_features", schema, [APPLICANT_ID]
    )
    fingerprints = get_table_fingerprints(spark, data_dir, *SourceTables._fields)
    if feature_table.basis() != [*fingerprints, credit_store.version()]:
        updated_ids = (
            credit_store.read()
            .filter(F.isnotnull("update_id"))
            .select(APPLICANT_ID, F.lit(True).alias("refreshed"))
        )
        rebuilt = features.build_feature_table(
            sources._replace(credit_history=credit_store.read())
        )
        flagged = rebuilt.join(updated_ids.distinct(), APPLICANT_ID, "left").fillna(
            False, "refreshed"
        )
        feature_table.replace(flagged, [*fingerprints, credit_store.version()])
    credit_store.merge(updates)
    recomputed = recompute_affected_features(
        sources._replace(credit_history=credit_store.read(near=updates)), updates
    )
    feature_table.upsert(
        recomputed.withColumn("refreshed", F.lit(True)),
        [*fingerprints, credit_store.version()],
    )
    return feature_table.read()
