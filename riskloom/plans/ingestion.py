"""Jobs that ingest CSV files delivered by lenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently
from riskloom.credit.features import build_feature_table
from riskloom.operators.columns import union_all
from riskloom.operators.latest import latest_per_key
from riskloom.sources.deliveries import DeliveryStore, infer_column_types
from riskloom.sources.formats import write_parquet
from riskloom.sources.schemas import APPLICANT_ID, FEATURES_SCHEMA, FEED_SCHEMAS
from riskloom.sources.tables import read_sources, read_table
from riskloom.workspace import resolve_output_dir

# Both columns are null for existing source rows. Nulls sort first, so those rows precede all ingested rows.
_LINE_KEY = ("file_id", "line_no")


def ingest_applicant_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load application CSV files into a typed table, quarantine malformed lines, and return the valid rows."""
    store = DeliveryStore(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/applicant_deliveries",
        feeds=["applicants"],
    )
    store.load(read_table(spark, data_dir, "csv_deliveries"))
    return store.rows("applicants")


def _load_all_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> DeliveryStore:
    store = DeliveryStore(spark, f"{resolve_output_dir(spark, out_dir)}/deliveries")
    store.load(read_table(spark, data_dir, "csv_deliveries"))
    return store


def load_csv_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new files into one typed table per feed and return accepted and rejected line counts per file."""
    return _load_all_feeds(spark, data_dir, out_dir).accounts()


def rejected_csv_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new files and return each quarantined line with its location and reason, for the lender to correct."""
    return _load_all_feeds(spark, data_dir, out_dir).rejected()


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types to help detect schema drift."""
    return infer_column_types(read_table(spark, data_dir, "csv_deliveries"))


def csv_deliveries_to_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge new files into a stored copy of the sources by column name, then build and write the feature table.

    Ingested rows are ordered after existing rows, by file and line. Submissions and credits are appended, while
    mobile-money rows are deduplicated to the latest per applicant. Each output row includes the ``file_id`` and
    ``line_no`` of its submission.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    sources = read_sources(spark, data_dir)
    store = DeliveryStore(spark, f"{output_dir}/named_deliveries", by_name=True)
    store.load(read_table(spark, data_dir, "csv_deliveries"))

    def merge_feed(feed: str) -> tuple[str, DataFrame]:
        df = union_all([getattr(sources, feed), store.rows(feed)])
        if feed == "mobile_money_transactions":
            df = latest_per_key(df, [APPLICANT_ID], _LINE_KEY)
        return feed, write_parquet(
            df if feed == "applicants" else df.drop(*_LINE_KEY),
            f"{output_dir}/sources/{feed}",
        )

    merged_sources = sources._replace(
        **dict(map_concurrently(spark, merge_feed, FEED_SCHEMAS))
    )
    sequenced_applicants = merged_sources.applicants.withColumn(
        "source_seq", F.struct(*_LINE_KEY, "source_seq")
    )
    feature_table = build_feature_table(
        merged_sources._replace(applicants=sequenced_applicants)
    )
    with_lineage = feature_table.select(
        *FEATURES_SCHEMA.names, *(F.col(name).cast("long") for name in _LINE_KEY)
    )
    return write_parquet(with_lineage, f"{output_dir}/delivered_features")
