"""The whole exploratory analysis as one job."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently
from riskloom.operators.columns import union_named
from riskloom.plans import distributions, profiles, quality, segments
from riskloom.plans.inputs import read_normalized
from riskloom.sources.formats import write_parquet
from riskloom.sources.schemas import DATE_COLUMNS
from riskloom.workspace import cached, resolve_output_dir

# The longest first, so that they do not end up running alone.
REPORTS = (
    distributions.spearman_matrix,
    profiles.profile_describe,
    profiles.profile_cardinality,
    profiles.profile_duplicates,
    segments.default_share_by_last_status,
    distributions.bivariate_risk_grid,
    distributions.numeric_histograms,
    distributions.income_box_statistics,
    distributions.debt_ratio_density,
    distributions.debt_ratio_histogram,
    profiles.profile_columns,
    profiles.missing_patterns,
    quality.date_audit,
    segments.category_counts,
    segments.monthly_default_rate,
    segments.default_rate_by_country,
    segments.default_share_by_sector,
    segments.default_rate_first_time,
    segments.class_balance,
    distributions.sample_applications,
)


def exploratory_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the twenty tables behind the exploratory profiles and charts to ``reports/``, and return their sizes."""
    folder = resolve_output_dir(spark, out_dir)
    reports = {report.__name__: report for report in REPORTS}
    reports["income_box_statistics"] = partial(
        distributions.income_box_statistics, out_dir=folder
    )

    def write(name: str) -> DataFrame:
        written = write_parquet(
            reports[name](spark, data_dir), f"{folder}/reports/{name}"
        )
        return written.agg(
            F.count("*").alias("row_count"),
            F.lit(len(written.columns)).alias("column_count"),
        )

    with ExitStack() as stack:
        # Spark finds the cached plans inside the reports, so dates and categories are cleaned once for all.
        shared = [
            cached(read_normalized(spark, data_dir, name)) for name in DATE_COLUMNS
        ]
        map_concurrently(spark, stack.enter_context, shared)
        sizes = map_concurrently(spark, write, reports)
    return union_named(dict(zip(reports, sizes, strict=True)), "report")
