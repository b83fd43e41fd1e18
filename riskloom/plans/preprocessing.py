"""Jobs that impute, scale and encode columns.

The first six fit on all historical submissions and transform the scoring requests.
Requests never affect the fitted statistics or vocabularies.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.credit import features, spellings
from riskloom.credit.applications import (
    FORM_CATEGORICAL_COLUMNS,
    FORM_NUMERIC_COLUMNS,
    filter_labelled,
)
from riskloom.ml.models import build_form_preprocessor, build_full_preprocessor
from riskloom.ml.preprocessing import FEATURES
from riskloom.operators import encoding, scaling
from riskloom.operators.columns import normalize_labels
from riskloom.plans.inputs import load_form_table, load_labelled_features
from riskloom.session import spark_settings
from riskloom.sources.formats import write_parquet
from riskloom.sources.schemas import APPLICANT_ID, LABEL, REQUEST_ID
from riskloom.sources.tables import read_requests, read_sources, read_table
from riskloom.workspace import materialize, resolve_output_dir

DUMMY_CATEGORIES = ("secteur_activite", "zone", "pays_x", "operateur", "statut_final")


def _filled(name: str, value: float) -> Column:
    return F.coalesce(F.col(name).cast("double"), F.lit(value))


def _read_with_clean_categories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    training = read_table(spark, data_dir, "applicants")
    requests = read_requests(spark, data_dir, *FORM_CATEGORICAL_COLUMNS)
    return normalize_labels(training, spellings.STANDARD_NORMALIZERS), normalize_labels(
        requests, spellings.STANDARD_NORMALIZERS
    )


def impute_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric request values using two strategies: the training median and zero."""
    medians = scaling.fit_medians(
        read_table(spark, data_dir, "applicants"), FORM_NUMERIC_COLUMNS
    )
    imputed_columns = (
        _filled(name, fill_value).alias(f"{name}_{strategy}")
        for name, median in medians.items()
        for strategy, fill_value in (("median", median), ("zero", 0.0))
    )
    return read_requests(spark, data_dir, *FORM_NUMERIC_COLUMNS).select(
        REQUEST_ID, *imputed_columns
    )


def impute_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical request values with the training mode."""
    training, requests = _read_with_clean_categories(spark, data_dir)
    return encoding.fill_nulls(
        requests, encoding.fit_modes(training, FORM_CATEGORICAL_COLUMNS)
    )


def robust_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric request columns, then scale by the training median and IQR to limit the effect of outliers."""
    scalers = scaling.fit_robust_scales(
        read_table(spark, data_dir, "applicants"), FORM_NUMERIC_COLUMNS
    )
    scaled_columns = (
        scaler.apply(_filled(name, scaler.centre)).alias(name)
        for name, scaler in scalers.items()
    )
    return read_requests(spark, data_dir, *FORM_NUMERIC_COLUMNS).select(
        REQUEST_ID, *scaled_columns
    )


def standard_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-score and min-max scaled versions of the numeric request columns, using training statistics."""
    scalers = scaling.fit_standard_and_minmax_scales(
        read_table(spark, data_dir, "applicants"), FORM_NUMERIC_COLUMNS
    )
    scaled_columns = (
        scaler.apply(F.col(name)).alias(f"{name}_{suffix}")
        for name, (standard, minmax) in scalers.items()
        for suffix, scaler in (("z", standard), ("unit", minmax))
    )
    return read_requests(spark, data_dir, *FORM_NUMERIC_COLUMNS).select(
        REQUEST_ID, *scaled_columns
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each request's categorical columns into a single vector, using the training vocabulary."""
    training, requests = _read_with_clean_categories(spark, data_dir)
    encoded = encoding.Vocabulary.learn(
        training, FORM_CATEGORICAL_COLUMNS
    ).with_indicators(requests)
    return encoded.select(REQUEST_ID, "indicators", "unseen_count")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request's categorical columns as indices into the sorted training vocabulary."""
    training, requests = _read_with_clean_categories(spark, data_dir)
    encoded = encoding.Vocabulary.learn(training, FORM_CATEGORICAL_COLUMNS).with_codes(
        requests
    )
    return encoded.select(
        REQUEST_ID, *(f"{name}_code" for name in FORM_CATEGORICAL_COLUMNS)
    )


def dummy_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned table with five categorical columns dummy-encoded, and return each row's active indicators."""
    cleaned = materialize(features.build_cleaned_table(read_sources(spark, data_dir)))
    levels = encoding.dummy_levels(cleaned, DUMMY_CATEGORIES)
    with spark_settings(spark, {"spark.sql.caseSensitive": "true"}):
        write_parquet(
            encoding.with_dummy_columns(cleaned, levels),
            f"{resolve_output_dir(spark, out_dir)}/dummy_encoded",
        )
    indicator_count = F.lit(sum(map(len, levels.values())))
    return cleaned.select(
        APPLICANT_ID,
        encoding.active_dummies(levels).alias("active_indicators"),
        indicator_count.alias("indicator_count"),
    )


def quick_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each applicant's feature vector for the form-only models: scaled numerics, one-hot categories and flags."""
    forms = load_form_table(spark, data_dir)
    vectors = build_form_preprocessor().fit(filter_labelled(forms)).transform(forms)
    return vectors.select(
        APPLICANT_ID, LABEL, vector_to_array(FEATURES).alias(FEATURES)
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the full model's preprocessor, and return each feature vector slot with its fitted parameters."""
    training = load_labelled_features(spark, data_dir)
    model = build_full_preprocessor(training).fit(training)
    model.save(spark, f"{resolve_output_dir(spark, out_dir)}/preprocessing")
    return model.slots()
