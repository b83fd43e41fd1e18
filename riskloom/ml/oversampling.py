"""Oversample defaulters by interpolating between them and their nearest neighbours (SMOTE; Chawla et al., 2002)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import deterministic_uniform
from riskloom.ml.classifiers import ClassSizes
from riskloom.ml.models import TrainingSet
from riskloom.ml.preprocessing import FEATURES
from riskloom.operators.columns import union_all
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.settings import SEED
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.workspace import checkpoint

NUM_NEIGHBOURS = 5


def copies_per_defaulter(sizes: ClassSizes) -> int:
    """Return the maximum number of synthetic rows per defaulter that keeps positives from outnumbering negatives."""
    return max(sizes.negatives // sizes.positives - 1, 0) if sizes.positives >= 2 else 0


def generate_synthetic_defaulters(
    training_set: TrainingSet, seed: int = SEED
) -> DataFrame:
    """Generate rows by interpolating a random fraction ``gap`` from each defaulter to one of its nearest defaulters."""
    defaulters = training_set.vectors.filter(F.col(LABEL) == 1)
    points = defaulters.select(
        F.col(APPLICANT_ID).alias("base_id"), vector_to_array(FEATURES).alias("base")
    )
    copy_numbers = F.array_remove(
        F.sequence(F.lit(0), F.lit(copies_per_defaulter(training_set.sizes))), 0
    )
    copies = nearest_neighbours(points, "base_id", "base", NUM_NEIGHBOURS).withColumn(
        "copy_no", F.explode(copy_numbers)
    )

    neighbour_draw, gap = (
        deterministic_uniform(seed, F.lit(salt), "base_id", "copy_no")
        for salt in ("neighbour", "gap")
    )
    neighbour = F.col("neighbours")[(neighbour_draw * F.size("neighbours")).cast("int")]
    sampled_df = copies.withColumns({"neighbour": neighbour, "gap": gap})
    interpolated = F.zip_with(
        "base",
        "neighbour.vector",
        lambda base, other: base + F.col("gap") * (other - base),
    )
    neighbour_id = F.col("neighbour.key").alias("neighbour_id")
    return sampled_df.select(
        "base_id", "copy_no", neighbour_id, "gap", interpolated.alias(FEATURES)
    )


def oversample(training_set: TrainingSet, seed: int = SEED) -> TrainingSet:
    """Return the training set with synthetic defaulters appended."""
    arrays_df = generate_synthetic_defaulters(training_set, seed)
    synthetic_df = arrays_df.select(
        F.lit(1).alias(LABEL), array_to_vector(FEATURES).alias(FEATURES)
    )
    negatives, positives = training_set.sizes
    sizes = ClassSizes(
        negatives, positives * (1 + copies_per_defaulter(training_set.sizes))
    )
    return replace(
        training_set,
        vectors=union_all([training_set.vectors, checkpoint(synthetic_df)]),
        sizes=sizes,
    )
