"""Training, scoring and persistence for a classifier together with its preprocessing."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskloom import settings
from riskloom.concurrency import run_concurrently
from riskloom.credit.applications import (
    FORM_CATEGORICAL_COLUMNS,
    FORM_FLAG_COLUMNS,
    FORM_NUMERIC_COLUMNS,
)
from riskloom.credit.features import FLAG_COLUMNS
from riskloom.functions.numbers import flag
from riskloom.ml.classifiers import Classifier, ClassSizes, default_probability
from riskloom.ml.ensembles import TreeEnsemble
from riskloom.ml.preprocessing import (
    FEATURES,
    INDICATORS,
    MEASURES,
    Preprocessor,
    PreprocessorModel,
)
from riskloom.operators.columns import columns_of_type
from riskloom.operators.metrics import probability_metrics
from riskloom.operators.sampling import stratified_split_mask
from riskloom.sources import files
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.sources.stored import CommitLog
from riskloom.workspace import checkpoint

THRESHOLD = 0.5

# Excluded from model inputs: the identifier, the date, and the credit statuses that leak the label.
LEAKY_COLUMNS = (
    "applicant_id",
    "date_demande",
    "statut_final",
    "dernier_statut_credit",
)
_METADATA_COLUMNS = (LABEL, "split", "fold", "size_pct")
_MEMBER_OUTPUT_COLUMNS = ("rawPrediction", "probability", "prediction")


def build_full_preprocessor(
    features_df: DataFrame, zero_filled: Sequence[str] = ()
) -> Preprocessor:
    """Build a preprocessor for all usable features, inferring numeric and categorical columns from the schema."""
    input_df = features_df.drop(*LEAKY_COLUMNS, *_METADATA_COLUMNS, *FLAG_COLUMNS)
    flags = [name for name in features_df.columns if name in FLAG_COLUMNS]
    return Preprocessor(
        columns_of_type(input_df, NumericType),
        columns_of_type(input_df, StringType),
        flags,
        zero_filled,
    )


def build_form_preprocessor() -> Preprocessor:
    """Build a preprocessor for the eleven application form fields only."""
    return Preprocessor(
        FORM_NUMERIC_COLUMNS, FORM_CATEGORICAL_COLUMNS, FORM_FLAG_COLUMNS
    )


def count_class_sizes(df: DataFrame) -> ClassSizes:
    """Count the rows in each class."""
    return ClassSizes(
        *df.agg(F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)).first()
    )


@dataclass(frozen=True)
class DefaultModel:
    """A fitted credit default classifier with its preprocessing. Averages the probabilities of its member models."""

    name: str
    preprocessing: PreprocessorModel
    members: list[Model | TreeEnsemble]

    @property
    def _trees(self) -> TreeEnsemble | None:
        """The sole member if it is a :class:`TreeEnsemble` trained on binned blocks, otherwise ``None``."""
        return self.members[0] if isinstance(self.members[0], TreeEnsemble) else None

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of default and the 0/1 ``prediction``."""
        return self._with_probability(df).withColumn(
            "prediction", flag(F.col("probability") > THRESHOLD)
        )

    def _with_probability(self, df: DataFrame) -> DataFrame:
        if self._trees:
            scored_df = self.preprocessing.with_entries(df).withColumn(
                "probability", self._trees.probability()
            )
            return scored_df.drop(FEATURES, MEASURES, INDICATORS)
        votes_df = self.preprocessing.transform(df).withColumn("_votes", F.lit(0.0))
        for member in self.members:
            probability_sum = F.col("_votes") + default_probability(member)
            votes_df = (
                member.transform(votes_df)
                .withColumn("_votes", probability_sum)
                .drop(*_MEMBER_OUTPUT_COLUMNS)
            )
        return votes_df.withColumn(
            "probability", F.col("_votes") / len(self.members)
        ).drop("_votes", FEATURES)

    def member_settings(self) -> dict[str, object]:
        """Return the hyperparameters of the first member model."""
        if self._trees:
            return dict(self._trees.settings)
        params = self.members[0].extractParamMap().items()
        return {
            param.name: value
            for param, value in params
            if not param.name.endswith("Col")
        }

    def decision_scores(self, df: DataFrame) -> DataFrame:
        """Add a ridge model's ``decision_score``, which is positive where it predicts a default."""
        (member,) = self.members
        return member.transform(self.preprocessing.transform(df)).withColumnRenamed(
            "prediction", "decision_score"
        )

    def coefficients(self) -> DataFrame:
        """Return a linear model's ``coefficient`` per ``term``: the intercept, then the features in vector order."""
        (member,) = self.members
        coefs_df = self.preprocessing.named(member.coefficients.toArray())
        intercept_df = coefs_df.sparkSession.range(1).select(
            F.lit(-1), F.lit("intercept"), F.lit(member.intercept)
        )
        return (
            coefs_df.union(intercept_df)
            .orderBy("slot_no")
            .drop("slot_no")
            .toDF("term", "coefficient")
        )

    def importances(self) -> DataFrame:
        """Return a tree model's impurity-based feature importances as one ``value`` per ``slot_name``."""
        if self._trees:
            return self.preprocessing.named(np.array(self._trees.importances))
        return self.preprocessing.named(
            np.mean([member.featureImportances.toArray() for member in self.members], 0)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the current version in ``folder``.

        The model is written to a new subfolder before it is committed. The previous version therefore
        stays current if the save is interrupted, and jobs that have already loaded it are unaffected.
        """
        version = f"model-{uuid.uuid4().hex}"
        self.preprocessing.save(spark, f"{folder}/{version}/preprocessing")
        if self._trees:
            self._trees.save(spark, f"{folder}/{version}/trees")
        else:
            PipelineModel(self.members).save(f"{folder}/{version}/classifier")
        CommitLog(spark, folder).append({"name": self.name, "version": version})

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether ``folder`` contains a committed model."""
        return bool(CommitLog(spark, folder).last().note)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DefaultModel:
        """Load the latest committed model version."""
        metadata = CommitLog(spark, folder).last().note
        if not metadata:
            raise FileNotFoundError(f"{folder} holds no completely saved model.")
        path = f"{folder}/{metadata['version']}"
        preprocessing = PreprocessorModel.load(spark, f"{path}/preprocessing")
        if files.exists(spark, f"{path}/trees"):
            return cls(
                metadata["name"],
                preprocessing,
                [TreeEnsemble.load(spark, f"{path}/trees")],
            )
        return cls(
            metadata["name"],
            preprocessing,
            PipelineModel.load(f"{path}/classifier").stages,
        )


def evaluate(scored_df: DataFrame, group: str) -> DataFrame:
    """Compute classification metrics for scored, labelled rows, grouped by the ``group`` column."""
    return probability_metrics(scored_df, group, "probability", LABEL, THRESHOLD)


def _laid_out(vectors: DataFrame, sizes: ClassSizes) -> DataFrame:
    """Repartition and sort by applicant ID, then checkpoint, because MLlib samples rows by position.

    This keeps each tree's sample deterministic regardless of input order or executor loss.
    """
    num_partitions = sizes.partitions(
        settings.FIT_PARTITION_ROWS.get(vectors.sparkSession)
    )
    return checkpoint(
        vectors.repartition(num_partitions, APPLICANT_ID).sortWithinPartitions(
            APPLICANT_ID
        )
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, with the preprocessing fitted on these rows only.

    If the vectors are not materialized, ``outcomes`` provides applicant IDs and labels without the preprocessing joins.
    """

    preprocessing: PreprocessorModel
    vectors: DataFrame
    sizes: ClassSizes
    outcomes: DataFrame | None = None

    @classmethod
    def prepare(
        cls,
        df: DataFrame,
        preprocessor: Preprocessor,
        only_for: Classifier | Sequence[Classifier] | None = None,
    ) -> TrainingSet:
        """Fit and apply the preprocessor once, for reuse across classifiers.

        If every classifier in ``only_for`` reads its input once, the vectors are neither shuffled nor checkpointed.
        """
        preprocessing, sizes = run_concurrently(
            df.sparkSession, lambda: preprocessor.fit(df), lambda: count_class_sizes(df)
        )
        has_measures = preprocessing.numbers or preprocessing.flags
        classifiers = [only_for] if isinstance(only_for, Classifier) else only_for
        if (
            classifiers
            and has_measures
            and all(clf.reads_once(sizes, preprocessing.size) for clf in classifiers)
        ):
            return cls.unstored(df, preprocessing, sizes)
        vectors = preprocessing.transform(df).select(APPLICANT_ID, LABEL, FEATURES)
        return cls(preprocessing, _laid_out(vectors, sizes), sizes)

    @classmethod
    def unstored(
        cls, df: DataFrame, preprocessing: PreprocessorModel, sizes: ClassSizes
    ) -> TrainingSet:
        """Build a lazy training set with unassembled features, for classifiers that cache their own packed copy."""
        features_df = preprocessing.with_entries(df).select(
            APPLICANT_ID, LABEL, FEATURES, MEASURES, INDICATORS
        )
        return cls(preprocessing, features_df, sizes, df.select(APPLICANT_ID, LABEL))

    def at_most(self, max_rows: int | None) -> TrainingSet:
        """Return a seeded, stratified sample of ``max_rows`` rows, or this set if it is within the limit."""
        if max_rows is None or self.sizes.rows <= max_rows:
            return self
        labels_df = self.vectors if self.outcomes is None else self.outcomes
        sample_mask = stratified_split_mask(
            labels_df, APPLICANT_ID, LABEL, Fraction(max_rows, self.sizes.rows)
        )
        sample_df = self.vectors.filter(sample_mask)
        sizes = count_class_sizes(labels_df.filter(sample_mask))
        return TrainingSet(
            self.preprocessing,
            sample_df if MEASURES in sample_df.columns else _laid_out(sample_df, sizes),
            sizes,
        )

    def fit(self, classifier: Classifier) -> DefaultModel:
        """Train a classifier."""
        if not self.sizes.rows:
            raise ValueError("There are no labelled rows to train on.")
        train_set = self.at_most(classifier.max_fit_rows)
        weight = F.lit(list(classifier.class_weights(self.sizes)))[F.col(LABEL)]
        examples = train_set.vectors.withColumns(
            {"label": F.col(LABEL).cast("double"), "weight": weight}
        )
        examples = (
            examples.drop(LABEL)
            if MEASURES in examples.columns
            else examples.drop(APPLICANT_ID, LABEL)
        )
        return DefaultModel(
            classifier.name,
            self.preprocessing,
            classifier.fit(examples, train_set.sizes),
        )
