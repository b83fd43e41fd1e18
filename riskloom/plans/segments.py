"""Jobs that report application volumes and default rates by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.credit import segments
from riskloom.credit.history import with_last_status
from riskloom.operators.columns import union_all
from riskloom.operators.encoding import value_counts
from riskloom.operators.ordering import with_row_number, with_group_row_number
from riskloom.operators.rates import fill_missing_months, label_balance
from riskloom.plans.inputs import read_normalized
from riskloom.sources.schemas import LABEL
from riskloom.sources.tables import read_table

CATEGORY_COUNT_COLUMNS = {
    "applicants": "secteur_activite",
    "credit_history": "statut_final",
}


def default_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by default rate. Submissions with a null country form a separate group."""
    rates_df = segments.compute_default_rates(
        read_normalized(spark, data_dir, "applicants"), "pays"
    )
    ranked_df = with_row_number(
        rates_df,
        [F.desc_nulls_last("default_rate"), F.asc_nulls_last("pays")],
        "rate_rank",
    )
    return ranked_df.withColumn("rate_rank", F.col("rate_rank").cast("int"))


def default_rate_first_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates for applicants with and without a credit score, along with the overall rate."""
    submissions_df = read_table(spark, data_dir, "applicants")
    grouped = submissions_df.groupBy(F.isnull("historique_credit").alias("first_time"))
    counts_df = grouped.agg(
        F.count(LABEL).alias("applications"), F.sum(LABEL).alias("defaults")
    )
    total_defaults, total_applications = (
        F.sum(name).over(Window.partitionBy()) for name in ("defaults", "applications")
    )
    return counts_df.select(
        "first_time",
        "applications",
        F.try_divide("defaults", "applications").alias("default_rate"),
        F.try_divide(total_defaults, total_applications).alias("overall_rate"),
    )


def default_share_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of repaid and defaulted applications in each business sector."""
    return segments.compute_outcome_percentages(
        read_normalized(spark, data_dir, "applicants"), "secteur_activite"
    )


def default_share_by_last_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of repaid and defaulted applications by the status of the applicant's latest credit."""
    credits_df = read_table(spark, data_dir, "credit_history")
    submissions_df = with_last_status(
        read_table(spark, data_dir, "applicants"), credits_df
    )
    return segments.compute_outcome_percentages(submissions_df, "last_status")


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution and the class weights that correct for class imbalance."""
    return label_balance(read_table(spark, data_dir, "applicants"), LABEL)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct sectors and credit statuses by frequency. Nulls are counted but not ranked."""
    counts_df = union_all(
        value_counts(read_normalized(spark, data_dir, table), [column])
        for table, column in CATEGORY_COUNT_COLUMNS.items()
    )
    ranked_df = with_group_row_number(
        counts_df,
        "column_name",
        [F.isnull("value"), F.desc("row_count"), "value"],
        "place",
    )
    count_rank = F.when(F.isnotnull("value"), F.col("place").cast("int"))
    return ranked_df.select(
        "column_name",
        F.col("value").alias("category"),
        "row_count",
        count_rank.alias("count_rank"),
    )


def monthly_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly application counts and default rates. Empty months are included to expose gaps in the data."""
    monthly_df = segments.compute_monthly_default_rates(
        read_table(spark, data_dir, "applicants")
    )
    return fill_missing_months(monthly_df, "month_end").fillna(0, "demandes")


def lender_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each lender's portfolio: size, borrower count, delinquency and share of defaulted credits."""
    lenders_df = read_table(spark, data_dir, "partners_metadata")
    return segments.summarize_lender_portfolios(
        read_table(spark, data_dir, "credit_history"), lenders_df
    )
