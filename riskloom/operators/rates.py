"""Binary label distributions: overall, by group and by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.workspace import checkpoint


def label_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the count and share of each label value, including null, with class weights that balance 0 and 1."""
    counts_df = df.groupBy(label).agg(F.count("*").alias("row_count"))
    row_count = F.col("row_count")
    label_value = F.col(label)
    window = Window.partitionBy()
    class_count = F.when(label_value.isin(0, 1), row_count)
    negative_count = F.sum(F.when(label_value == 0, row_count).otherwise(0)).over(
        window
    )
    return counts_df.withColumns(
        {
            "share": row_count / F.sum(row_count).over(window),
            "balanced_weight": F.sum(class_count).over(window)
            / (F.count(class_count).over(window) * class_count),
            "positive_weight": F.when(label_value == 1, negative_count / row_count),
        }
    )


def fill_missing_months(monthly_df: DataFrame, month_end_col: str) -> DataFrame:
    """Add a row of nulls for each missing month between the first and last month."""
    monthly_df = checkpoint(monthly_df)
    first = F.min(month_end_col)
    last = F.max(month_end_col)
    period_df = monthly_df.agg(
        first.alias("first"), F.months_between(last, first).cast("int").alias("months")
    )
    offsets_df = period_df.select(
        "first", F.explode(F.sequence(F.lit(0), "months")).alias("offset")
    )
    calendar_df = offsets_df.select(
        F.last_day(F.add_months("first", "offset")).alias(month_end_col)
    )
    return calendar_df.join(monthly_df, month_end_col, "left")
