"""Jobs that compute distributions and correlations of the numeric applicant features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType

from riskloom.credit.applications import filter_labelled
from riskloom.credit.history import with_lifetime_totals
from riskloom.operators.columns import explode_records, columns_of_type
from riskloom.operators.correlation import spearman
from riskloom.operators.distributions import (
    BoxPlotStats,
    automatic_histograms,
    class_density,
    class_histogram,
)
from riskloom.operators.sampling import sample_rows
from riskloom.plans.inputs import read_latest_submissions
from riskloom.sources.formats import write_parquet
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.sources.tables import read_table
from riskloom.workspace import materialize, resolve_output_dir

HISTOGRAM_BINS = 40
DENSITY_POINTS = 200
SAMPLE_SIZE = 5000

# Bin width for each column in the risk grids.
CELL_WIDTHS = {
    "revenu_mensuel_xaf": 100_000,
    "ratio_endettement": 0.125,
    "anciennete_emploi": 6,
    "mobile_money_score": 5,
    "volume_entrant_xaf": 50_000,
    "volume_sortant_xaf": 50_000,
    "montant_total_emprunte": 500_000,
}


def income_box_statistics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the quartiles, whiskers and outlier counts of declared income, and write the outliers to Parquet."""
    incomes = read_table(spark, data_dir, "applicants").select(
        "source_seq", "revenu_mensuel_xaf"
    )
    box_stats = BoxPlotStats.of(incomes, "revenu_mensuel_xaf")
    write_parquet(
        box_stats.outliers(incomes),
        f"{resolve_output_dir(spark, out_dir)}/income_outliers",
    )
    return box_stats.statistics(incomes)


def debt_ratio_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debt ratio histograms for defaulters and non-defaulters, with shared bins and per-class normalization."""
    submissions = filter_labelled(read_table(spark, data_dir, "applicants"))
    return class_histogram(submissions, "ratio_endettement", LABEL, HISTOGRAM_BINS)


def debt_ratio_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of the debt ratio for defaulters and non-defaulters."""
    return class_density(
        read_table(spark, data_dir, "applicants"),
        "ratio_endettement",
        LABEL,
        DENSITY_POINTS,
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class histograms for each continuous field on the application form."""
    submissions = filter_labelled(read_table(spark, data_dir, "applicants"))
    return automatic_histograms(
        submissions, columns_of_type(submissions, DoubleType), LABEL
    )


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise Spearman correlations of the numeric application fields, including the label."""
    submissions = read_table(spark, data_dir, "applicants").drop("source_seq")
    return spearman(submissions, columns_of_type(submissions, NumericType))


def _grid_point(
    view_name: str, x: str, y: str, weight: Column, label: Column
) -> dict[str, Column]:
    x_cell, y_cell = (F.floor(F.col(name) / CELL_WIDTHS[name]) for name in (x, y))
    return {
        "view_name": F.lit(view_name),
        "x_cell": x_cell,
        "y_cell": y_cell,
        "weight": weight,
        "label": label,
    }


def bivariate_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin four feature pairs into 2D grids of counts and default rates, so they can be plotted without sampling."""
    unit_weight = F.lit(1).cast("long")
    label = F.col(LABEL)
    submission_views = [
        _grid_point(
            "income_debt", "revenu_mensuel_xaf", "ratio_endettement", unit_weight, label
        ),
        # Weight each submission by its credit count to avoid fanning out to one row per credit.
        _grid_point(
            "tenure_mobile",
            "anciennete_emploi",
            "mobile_money_score",
            F.col("nb_credits_passes"),
            label,
        ),
        _grid_point(
            "debt_borrowed",
            "ratio_endettement",
            "montant_total_emprunte",
            unit_weight,
            label,
        ),
    ]
    null_label = F.lit(None).cast("int")
    account_view = _grid_point(
        "inflow_outflow",
        "volume_entrant_xaf",
        "volume_sortant_xaf",
        unit_weight,
        null_label,
    )

    credits = read_table(spark, data_dir, "credit_history")
    submissions = with_lifetime_totals(
        read_table(spark, data_dir, "applicants"), credits
    )
    accounts = read_table(spark, data_dir, "mobile_money_transactions")
    points = submissions.select(explode_records(submission_views)).union(
        accounts.select(explode_records([account_view]))
    )
    weight = F.col("weight")
    default_rate = F.try_divide(
        F.sum(weight * F.col("label")), F.sum(F.when(F.isnotnull("label"), weight))
    )
    return (
        points.dropna(subset=["x_cell", "y_cell"])
        .filter(weight > 0)
        .groupBy("view_name", "x_cell", "y_cell")
        .agg(F.sum(weight).alias("points"), default_rate.alias("default_rate"))
    )


def mobile_flow_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applicants with unusually high mobile-money turnover for their declared income, a possible fraud signal."""
    income = F.col("revenu_mensuel_xaf")
    turnover = (F.col("volume_entrant_xaf") + F.col("volume_sortant_xaf")).alias(
        "volume_mm_total"
    )
    accounts = (
        read_table(spark, data_dir, "mobile_money_transactions")
        .select(APPLICANT_ID, turnover)
        .dropna()
    )
    joined_df = (
        read_latest_submissions(spark, data_dir, "revenu_mensuel_xaf")
        .filter(income > 0)
        .join(accounts, APPLICANT_ID)
    )
    ratios_df = materialize(
        joined_df.withColumn(
            "ratio_volume_mm_revenu", F.col("volume_mm_total") / income
        )
    )
    with_threshold_df = ratios_df.withColumn(
        "upper_fence", BoxPlotStats.of(ratios_df, "ratio_volume_mm_revenu").upper_fence
    )
    return with_threshold_df.filter(
        F.col("ratio_volume_mm_revenu") > F.col("upper_fence")
    )


def sample_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, reproducible sample of submissions for a scatter plot of income against debt ratio."""
    columns = (
        "source_seq",
        APPLICANT_ID,
        "revenu_mensuel_xaf",
        "ratio_endettement",
        LABEL,
    )
    return sample_rows(
        read_table(spark, data_dir, "applicants").select(*columns),
        "source_seq",
        SAMPLE_SIZE,
    )


def sample_mobile_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small, reproducible sample of mobile-money accounts for a scatter plot of inflow against outflow."""
    accounts = read_table(spark, data_dir, "mobile_money_transactions")
    return sample_rows(
        accounts.select(APPLICANT_ID, "volume_entrant_xaf", "volume_sortant_xaf"),
        APPLICANT_ID,
        SAMPLE_SIZE,
    )
