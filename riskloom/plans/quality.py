"""Data quality jobs that validate the raw tables and report the results of cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently
from riskloom.credit import spellings
from riskloom.credit.applications import get_latest_submissions, apply_basic_cleaning
from riskloom.functions.dates import parse_date
from riskloom.functions.text import fold
from riskloom.operators import profiling
from riskloom.operators.columns import union_all, union_named
from riskloom.operators.encoding import value_counts
from riskloom.sources.formats import write_parquet
from riskloom.sources.schemas import APPLICANT_ID, DATE_COLUMNS, LENDER_ID
from riskloom.sources.tables import read_sources, read_table, read_tables
from riskloom.workspace import resolve_output_dir

# Inclusive bounds for each numeric column, taken from the data dictionary.
VALID_RANGES = {
    "applicants": {
        "age": (18, 75),
        "revenu_mensuel_xaf": (0, 3_000_000),
        "anciennete_emploi": (0, 120),
        "ratio_endettement": (0, 3),
        "historique_credit": (300, 850),
        "nb_credits_actifs": (0, 8),
        "mobile_money_score": (0, 100),
        "defaut_paiement": (0, 1),
    },
    "credit_history": {
        "montant_xaf": (50_000, 5_000_000),
        "duree_mois": (3, 36),
        "nb_retards": (0, 7),
        "jours_retard_max": (0, 119),
    },
    "mobile_money_transactions": {
        "nb_transactions_mois": (2, 59),
        "volume_entrant_xaf": (300, 1_100_000),
        "volume_sortant_xaf": (200, 1_000_000),
        "regularite_score": (0, 100),
        "anciennete_compte_mois": (1, 84),
    },
}


def validate_value_ranges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the values within and outside their documented ranges, and quarantine out-of-range rows."""
    tables = read_tables(spark, data_dir, *VALID_RANGES)
    quarantine_dir = f"{resolve_output_dir(spark, out_dir)}/out_of_range"

    def quarantine_invalid_rows(name: str) -> None:
        write_parquet(
            profiling.rows_out_of_range(tables[name], VALID_RANGES[name]),
            f"{quarantine_dir}/{name}",
        )

    map_concurrently(spark, quarantine_invalid_rows, tables)
    counts_by_table = {
        name: profiling.range_counts(df, VALID_RANGES[name])
        for name, df in tables.items()
    }
    return union_named(counts_by_table, "table_name")


def key_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity: orphan credits and accounts, unknown lenders, and applicant history coverage."""
    tables = read_sources(spark, data_dir)._asdict()
    table_pairs_by_key = {
        APPLICANT_ID: [
            ("applicants", "credit_history"),
            ("applicants", "mobile_money_transactions"),
        ],
        LENDER_ID: [("credit_history", "partners_metadata")],
    }
    return union_all(
        profiling.key_coverage(tables, join_key, pairs)
        for join_key, pairs in table_pairs_by_key.items()
    )


def _read_parsed_dates(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name).select(
            APPLICANT_ID,
            F.col(column).alias("raw_text"),
            parse_date(F.col(column)).alias("parsed_at"),
        )
        for name, column in DATE_COLUMNS.items()
    }


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw string and parsed timestamp for every application and credit date."""
    return union_named(_read_parsed_dates(spark, data_dir), "table_name")


def date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and unparseable dates and report the range of parsed dates for each table."""
    agg_exprs = (
        F.count("*").alias("row_count"),
        (F.count("*") - F.count("parsed_at")).alias("unparsed_count"),
        (F.count("*") - F.count("raw_text")).alias("null_text_count"),
        F.min("parsed_at").alias("earliest"),
        F.max("parsed_at").alias("latest"),
    )
    audits_by_table = {
        name: df.agg(*agg_exprs)
        for name, df in _read_parsed_dates(spark, data_dir).items()
    }
    return union_named(audits_by_table, "table_name")


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values, normalized values and counts for the five categorical columns, to verify the alias mappings."""
    tables = read_tables(
        spark, data_dir, "applicants", "credit_history", "mobile_money_transactions"
    ).values()
    counts_df = union_all(
        value_counts(
            df, [name for name in df.columns if name in spellings.STANDARD_NORMALIZERS]
        )
        for df in tables
    )
    lookup_key = fold(F.col("value"))
    normalized_exprs = {
        name: normalizer.standard_form(lookup_key)
        for name, normalizer in spellings.STANDARD_NORMALIZERS.items()
    }
    clean_value = F.coalesce(
        *(
            F.when(F.col("column_name") == name, expr)
            for name, expr in normalized_exprs.items()
        )
    )
    return counts_df.select(
        "column_name",
        F.col("value").alias("raw_value"),
        clean_value.alias("clean_value"),
        "row_count",
    )


def latest_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's latest application and submission count."""
    return get_latest_submissions(
        read_table(spark, data_dir, "applicants"), count_as="submissions"
    )


def quick_clean_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adult applicants after basic cleaning, which requires only the applicants table."""
    return apply_basic_cleaning(read_table(spark, data_dir, "applicants"))
