"""Exact classification metrics for several named scores or rules at once. Labels are 0 or 1.

MLlib's evaluators handle one score per pass, downsample their curves by default, and interpolate the
precision-recall curve. This module aggregates rows to counts per distinct score and derives the
metrics from the running totals of those counts.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import zero_if_null, divide_or_zero
from riskloom.operators.columns import explode_records
from riskloom.operators.ordering import with_running_totals

# Maps each confusion matrix cell to its (actual, predicted) labels.
CONFUSION_MATRIX_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
SUMMARY_METRICS = ("precision", "recall", "f1", "roc_auc", "average_precision")


def score_curve(
    df: DataFrame, group_col: str, score_col: str, label_col: str
) -> DataFrame:
    """Return label counts per group and distinct score, where higher scores indicate label 1.

    ``positives`` and ``negatives`` count the rows with that score, ``tp`` and ``fp`` count the rows at
    or above it, and ``positives_total`` and ``negatives_total`` cover the whole group.
    """
    counts = (
        df.filter(F.isnotnull(score_col))
        .groupBy(group_col, score_col)
        .agg(
            F.count_if(F.col(label_col) == 1).alias("positives"),
            F.count_if(F.col(label_col) == 0).alias("negatives"),
        )
    )
    totals = with_running_totals(
        counts, group_col, [F.desc(score_col)], ["positives", "negatives"]
    )
    return totals.withColumnsRenamed(
        {"positives_running": "tp", "negatives_running": "fp"}
    )


def _curve_aggregates() -> list[Column]:
    positives = F.col("positives").cast("double")
    negatives_below = F.col("negatives_total") - F.col("fp") + F.col("negatives") / 2
    precision = F.try_divide("tp", F.col("tp") + F.col("fp"))
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        F.try_divide(
            F.sum(positives * negatives_below), F.sum(positives) * F.sum("negatives")
        ).alias("roc_auc"),
        F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    ]


def ranking_metrics(
    df: DataFrame, group_col: str, score_col: str, label_col: str
) -> DataFrame:
    """Compute ``positives``, ``negatives``, ``roc_auc`` (ties count as half) and ``average_precision`` per group."""
    return (
        score_curve(df, group_col, score_col, label_col)
        .groupBy(group_col)
        .agg(*_curve_aggregates())
    )


def probability_metrics(
    df: DataFrame, group_col: str, score_col: str, label_col: str, threshold: float
) -> DataFrame:
    """Compute ranking metrics, confusion counts, precision, recall and F1. Scores above ``threshold`` predict 1."""
    prediction = (F.col(score_col) > threshold).cast("int")
    cells = {
        cell: zero_if_null(
            F.sum(
                F.when(
                    prediction == predicted,
                    F.col("positives" if actual else "negatives"),
                )
            )
        )
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    }
    threshold_metrics = cells | class_metrics(cells["tp"], cells["fp"], cells["fn"])
    curve_df = score_curve(df, group_col, score_col, label_col)
    return curve_df.groupBy(group_col).agg(
        *_curve_aggregates(),
        *(value.alias(name) for name, value in threshold_metrics.items()),
    )


def class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    """Return precision, recall and F1 for one class. A metric is 0 when its denominator is 0."""
    return {
        "precision": divide_or_zero(tp, tp + fp),
        "recall": divide_or_zero(tp, tp + fn),
        "f1": divide_or_zero(2 * tp, 2 * tp + fp + fn),
    }


def confusion_counts(
    df: DataFrame, label_col: str, predictions: Mapping[str, Column], name_col: str
) -> DataFrame:
    """Compute the confusion matrix of each named boolean prediction in one scan, ignoring null predictions."""

    def count_outcomes(prediction: Column) -> dict[str, Column]:
        return {
            cell: F.count_if(
                (F.col(label_col) == actual) & (prediction == bool(predicted))
            )
            for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
        }

    return df.select(
        explode_records(
            {name_col: F.lit(rule), **count_outcomes(prediction)}
            for rule, prediction in predictions.items()
        )
    )


def confusion_cells(counts: DataFrame, name_col: str) -> DataFrame:
    """Unpivot the output of :func:`confusion_counts` to one row per actual and predicted label."""
    cells = (
        {
            "actual": F.lit(actual),
            "predicted": F.lit(predicted),
            "row_count": F.col(cell),
        }
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    )
    return counts.select(name_col, explode_records(cells))


def class_report(counts: DataFrame, name_col: str) -> DataFrame:
    """Compute per-class metrics, macro and weighted averages, and accuracy from :func:`confusion_counts` output."""
    tp, fp, fn, tn = (F.col(cell) for cell in CONFUSION_MATRIX_CELLS)
    negatives = tn + fp
    positives = tp + fn
    total = tn + fp + tp + fn
    neg_metrics = class_metrics(tn, fn, fp)
    pos_metrics = class_metrics(tp, fp, fn)
    macro = {
        metric: (neg_metrics[metric] + pos_metrics[metric]) / 2
        for metric in pos_metrics
    }
    weighted = {
        metric: divide_or_zero(
            neg_metrics[metric] * negatives + pos_metrics[metric] * positives, total
        )
        for metric in pos_metrics
    }
    report = {
        "0": (neg_metrics, negatives),
        "1": (pos_metrics, positives),
        "macro": (macro, total),
        "weighted": (weighted, total),
    }
    records = (
        {"class_name": F.lit(name), **metrics, "support": support}
        for name, (metrics, support) in report.items()
    )
    return counts.select(
        name_col,
        explode_records(records),
        divide_or_zero(tp + tn, total).alias("accuracy"),
    )
