"""Jobs that monitor a saved model's performance and input drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.ml.models import evaluate, build_full_preprocessor
from riskloom.ml.splits import filter_splits, with_split
from riskloom.operators.drift import population_stability_index
from riskloom.operators.metrics import CONFUSION_MATRIX_CELLS, SUMMARY_METRICS
from riskloom.plans.decisions import load_scoring_model
from riskloom.plans.inputs import (
    enrich_requests,
    read_distinct_requests,
    load_labelled_features,
)
from riskloom.sources.formats import write_parquet
from riskloom.sources.schemas import APPLICANT_ID, LABEL, REQUEST_ID
from riskloom.workspace import materialize, resolve_output_dir

BREAKDOWNS = {
    "country": "pays_x",
    "sector": "secteur_activite",
    "first_time": "flag_primo_demandeur",
}


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write and return a saved model's test metrics, overall and by country, sector and first-time status."""
    output_dir = resolve_output_dir(spark, out_dir)
    model, dataset = run_concurrently(
        spark,
        lambda: load_scoring_model(spark, data_dir, output_dir, model_dir),
        lambda: with_split(load_labelled_features(spark, data_dir)),
    )
    predictions = model.score(filter_splits(dataset, "test")).select(
        APPLICANT_ID, LABEL, "probability", *BREAKDOWNS.values()
    )
    test_scores = write_parquet(predictions, f"{output_dir}/test_scores")
    segments = {"total": F.lit(None)} | {
        name: F.col(column) for name, column in BREAKDOWNS.items()
    }
    group_keys = (
        F.struct(F.lit(name).alias("breakdown"), value.cast("string").alias("segment"))
        for name, value in segments.items()
    )
    metrics = evaluate(
        test_scores.withColumn("group", F.explode(F.array(*group_keys))), "group"
    )
    test_rows = (F.col("positives") + F.col("negatives")).alias("test_rows")
    report_df = metrics.select(
        "group.*",
        F.lit(model.name).alias("model"),
        test_rows,
        *CONFUSION_MATRIX_CELLS,
        *SUMMARY_METRICS,
    )
    return write_parquet(report_df, f"{output_dir}/evaluation")


def monthly_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of requests against training data, per month and model input."""

    def load_request_features() -> DataFrame:
        requests = read_distinct_requests(spark, data_dir)
        request_months = requests.select(
            REQUEST_ID, F.last_day(F.col("sent_at").cast("date")).alias("month_end")
        )
        return materialize(
            enrich_requests(requests, data_dir).join(request_months, REQUEST_ID)
        )

    training, current = run_concurrently(
        spark, lambda: load_labelled_features(spark, data_dir), load_request_features
    )
    preprocessor = build_full_preprocessor(training)
    drift = population_stability_index(
        training,
        current,
        "month_end",
        preprocessor.numbers,
        [*preprocessor.categories, *preprocessor.flags],
    )
    return drift.withColumnRenamed("row_count", "request_count")
