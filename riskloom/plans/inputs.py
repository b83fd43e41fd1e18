"""Helpers that load and prepare input tables shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.credit import spellings
from riskloom.credit.applications import (
    filter_labelled,
    get_latest_submissions,
    apply_basic_cleaning,
)
from riskloom.credit.features import build_feature_table, request_features
from riskloom.credit.updates import CreditStore
from riskloom.operators.columns import normalize_labels
from riskloom.operators.joins import estimate_size_bytes
from riskloom.sources.schemas import APPLICANT_ID, DATE_COLUMNS
from riskloom.sources.stored import KeyedTable
from riskloom.sources.tables import (
    get_table_fingerprints,
    read_requests,
    read_sources,
    read_table,
    read_tables,
)
from riskloom.workspace import materialize


def read_normalized(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a source table for exploration, parsing dates and normalizing categories for submissions and credits.

    No rows are dropped: resubmissions, duplicates and implausible values are retained.
    """
    df = read_table(spark, data_dir, table_name)
    return spellings.make_readable(df) if table_name in DATE_COLUMNS else df


def read_latest_submissions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """``applicant_id`` and the named columns of each applicant's latest submission; no others are read."""
    submissions = read_table(spark, data_dir, "applicants").select(
        APPLICANT_ID, "source_seq", "date_demande", *columns
    )
    return get_latest_submissions(submissions).select(APPLICANT_ID, *columns)


def read_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated scoring requests, materialized because building features reads them several times."""
    return materialize(read_requests(spark, data_dir))


def enrich_requests(requests: DataFrame, data_dir: str) -> DataFrame:
    """Build features for deduplicated requests from the credit, mobile-money and lender tables in ``data_dir``."""
    table_names = ("credit_history", "mobile_money_transactions", "partners_metadata")
    return request_features(
        requests, *read_tables(requests.sparkSession, data_dir, *table_names).values()
    )


def load_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows of the feature table, materialized for reuse during training."""
    return materialize(
        filter_labelled(build_feature_table(read_sources(spark, data_dir)))
    )


def load_form_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicants after basic cleaning and category normalization, materialized for reuse during training."""
    return materialize(
        normalize_labels(
            apply_basic_cleaning(read_table(spark, data_dir, "applicants")),
            spellings.STANDARD_NORMALIZERS,
        )
    )


def sync_credit_store(
    spark: SparkSession, data_dir: str, store_dir: str
) -> CreditStore:
    """Return the credit store at ``store_dir``, synced with the credit history in ``data_dir``."""
    history = read_table(spark, data_dir, "credit_history")
    return CreditStore(
        spark,
        store_dir,
        history,
        get_table_fingerprints(spark, data_dir, "credit_history"),
    )


def sync_bucketed_copy(
    spark: SparkSession, data_dir: str, table_name: str, store_dir: str
) -> KeyedTable:
    """Return a bucketed copy of a raw table for applicant lookups, rebuilding it if the source has changed."""
    source_df = read_table(spark, data_dir, table_name)
    fingerprint = get_table_fingerprints(spark, data_dir, table_name)
    bucketed_table = KeyedTable(
        spark, f"{store_dir}/{table_name}", source_df.schema, [APPLICANT_ID]
    )
    if bucketed_table.basis() != fingerprint:
        bucketed_table.replace(source_df, fingerprint, estimate_size_bytes(source_df))
    return bucketed_table
