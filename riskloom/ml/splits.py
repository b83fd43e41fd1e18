"""Stratified train, validation and test splits, and cross-validation folds, of the applicants."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.credit.applications import filter_labelled
from riskloom.operators.sampling import stratified_folds, stratified_split_mask
from riskloom.sources.schemas import APPLICANT_ID, LABEL

TEST_FRACTION = Fraction(1, 5)
VALIDATION_FRACTION = Fraction(1, 5)
NUM_FOLDS = 5


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Return the rows whose ``split`` is in ``split_names``."""
    return df.filter(F.col("split").isin(*split_names))


def build_split_column(applicants: DataFrame) -> Column:
    """Build the ``split`` column for labelled applicants: ``test`` for a stratified 20%, otherwise ``train``."""
    is_test = stratified_split_mask(
        filter_labelled(applicants), APPLICANT_ID, LABEL, TEST_FRACTION
    )
    return F.when(is_test, "test").otherwise("train").alias("split")


def with_split(applicants: DataFrame) -> DataFrame:
    """Return the labelled applicants with a ``split`` column."""
    return filter_labelled(applicants).select("*", build_split_column(applicants))


def with_validation(df: DataFrame) -> DataFrame:
    """Split the ``train`` rows into ``validation`` (a stratified 20%) and ``fit``. Test rows are unchanged."""
    is_validation = stratified_split_mask(
        filter_splits(df, "train"), APPLICANT_ID, LABEL, VALIDATION_FRACTION
    )
    split_col = (
        F.when(F.col("split") == "test", "test")
        .when(is_validation, "validation")
        .otherwise("fit")
    )
    return df.withColumn("split", split_col)


def with_folds(applicants: DataFrame, num_folds: int = NUM_FOLDS) -> DataFrame:
    """Return the labelled applicants with a stratified ``fold`` column."""
    return stratified_folds(filter_labelled(applicants), APPLICANT_ID, LABEL, num_folds)
