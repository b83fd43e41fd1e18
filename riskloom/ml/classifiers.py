"""Credit default classifiers: hyperparameters, class weights and training logic."""

from __future__ import annotations

import math
import warnings
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently
from riskloom.ml.boosting import Schedule, boost_trees
from riskloom.ml.ensembles import TreeEnsemble
from riskloom.ml.forest import grow_forest
from riskloom.ml.forest_growth import Rules
from riskloom.ml.newton import MAX_SLOTS, minimise_log_loss
from riskloom.ml.preprocessing import FEATURES, MEASURES, vector_size
from riskloom.settings import SEED

EQUAL_WEIGHTS = (1.0, 1.0)

# Merging one more partition's statistics costs about as much as scanning this many rows.
_PARTITION_OVERHEAD_ROWS = 2_000


class ConvergenceWarning(UserWarning):
    """Warning issued when a solver stops before converging."""


class ClassSizes(NamedTuple):
    """Training row counts for the negative (repaid) and positive (defaulted) classes."""

    negatives: int
    positives: int

    @property
    def rows(self) -> int:
        """Total number of training rows."""
        return self.negatives + self.positives

    def partitions(self, max_rows: int) -> int:
        """Return a partition count that balances the scan and merge costs of each training iteration.

        The count is independent of cluster size, so a seeded fit gives the same model on any cluster.
        """
        optimal_partitions = math.sqrt(self.rows / _PARTITION_OVERHEAD_ROWS)
        return math.ceil(max(1, optimal_partitions, self.rows / max_rows))

    @property
    def balanced_weights(self) -> tuple[float, float]:
        """Row weights that give each class half of the total weight."""
        return (
            (self.rows / (2 * self.negatives), self.rows / (2 * self.positives))
            if all(self)
            else EQUAL_WEIGHTS
        )

    @property
    def imbalance(self) -> float:
        """Ratio of negative to positive rows, or 1 if either class is empty."""
        return self.negatives / self.positives if all(self) else 1.0


def default_probability(model: Model) -> Column:
    """Return the probability of default from a fitted model's output columns. A ridge score of 0 maps to 0.5."""
    if isinstance(model, LinearRegressionModel):
        return 0.5 + F.atan("prediction") / math.pi
    return (
        vector_to_array("probability")[1]
        if model.hasParam("probabilityCol")
        else F.col("prediction")
    )


def _detach_summary(model: Model, spark: SparkSession) -> Model:
    """Detach a model's training summary.

    The summary references the session and would be serialized with every scoring task. In Spark 4.1 that fails
    once the session has run an ``Observation``.
    """
    model._java_obj.setSummary(spark._jvm.scala.Option.empty())
    return model


def _get_class_weights(examples: DataFrame) -> tuple[float, float]:
    """Read the class weights from the ``weight`` column, as they may have been computed before subsampling."""
    weight_by_label = dict(examples.groupBy("label").max("weight").collect())
    return weight_by_label.get(0, 1.0), weight_by_label.get(1, 1.0)


class Classifier(ABC):
    """Base class for classifier configurations. If set, ``max_fit_rows`` caps the number of training rows."""

    name: ClassVar[str]
    max_fit_rows: int | None = None

    def reads_once(self, sizes: ClassSizes, num_features: int) -> bool:
        """Return whether a fit of this size needs only one pass over the unassembled features, in any row order."""
        return False

    @abstractmethod
    def class_weights(self, sizes: ClassSizes) -> tuple[float, float]:
        """Return the row weights for labels 0 and 1."""

    @abstractmethod
    def fit(self, examples: DataFrame, sizes: ClassSizes) -> list[Model | TreeEnsemble]:
        """Fit on ``features``, ``label`` and ``weight``, returning member models whose probabilities are averaged."""


@dataclass(frozen=True)
class Logistic(Classifier):
    """Logistic regression minimising the weighted sum of log losses plus half the sum of the squared coefficients.

    Newton's method converges in about twenty passes over the data. L-BFGS needs hundreds, because
    the features are collinear and heavy-tailed, so it is only used as a fallback.
    The solvers share the ``max_iterations`` budget. Either result is checked against the gradient of the loss,
    and a :class:`ConvergenceWarning` is issued if it has not converged.

    Above ``MAX_ROWWISE_ROWS``, where scan time outweighs job overhead, a training set that
    was prepared only for this model uses the Newton solver in :mod:`riskloom.ml.newton`.
    """

    name: ClassVar[str] = "logistic_regression"
    # MLlib solves normal equations for at most this many features.
    MAX_NEWTON_FEATURES: ClassVar[int] = 4096
    MAX_NEWTON_STEPS: ClassVar[int] = 50
    MAX_ROWWISE_ROWS: ClassVar[int] = 100_000
    PENALTY_PRECISION: ClassVar[float] = 1e-3
    GRADIENT_TOLERANCE: ClassVar[float] = 5e-3

    balanced: bool = True
    max_iterations: int = 1000

    def class_weights(self, sizes: ClassSizes) -> tuple[float, float]:
        return sizes.balanced_weights if self.balanced else EQUAL_WEIGHTS

    def reads_once(self, sizes: ClassSizes, num_features: int) -> bool:
        return (
            all(sizes)
            and sizes.rows > self.MAX_ROWWISE_ROWS
            and num_features <= MAX_SLOTS
        )

    def fit(self, examples: DataFrame, sizes: ClassSizes) -> list[Model]:
        model, iterations = None, 0
        if MEASURES in examples.columns:
            result = minimise_log_loss(
                examples,
                sizes.rows,
                min(self.MAX_NEWTON_STEPS, self.max_iterations // 2),
            )
            if result.settled and result.gradient <= self.GRADIENT_TOLERANCE:
                return [_build_logistic_model(result.terms)]
            iterations = result.steps
        elif all(sizes) and vector_size(examples) <= self.MAX_NEWTON_FEATURES:
            model, iterations = self._by_newton(examples, sizes)
        model = model or self._by_lbfgs(
            examples, sizes, self.max_iterations - iterations
        )
        if (
            all(sizes)
            and not (gradient := _relative_gradient(model, examples))
            <= self.GRADIENT_TOLERANCE
        ):
            message = f"The fit did not converge in {self.max_iterations} iterations (gradient {gradient:.2g})."
            warnings.warn(message, ConvergenceWarning, stacklevel=2)
        return [model]

    def _by_newton(
        self, examples: DataFrame, sizes: ClassSizes
    ) -> tuple[Model | None, int]:
        """Return the Newton fit (``None`` unless it converges within half the budget) and the iterations used."""
        # This solver multiplies its penalty by the sum of weight * p * (1 - p), which depends on the solution.
        # The dependence is weak, so a first fit from an initial guess estimates the divisor for the next.
        curvature, total_steps = sizes.rows / 8, 0
        while (
            max_steps := min(
                self.MAX_NEWTON_STEPS, self.max_iterations // 2 - total_steps
            )
        ) > 0:
            model = GeneralizedLinearRegression(
                family="binomial",
                weightCol="weight",
                regParam=1 / curvature,
                maxIter=max_steps,
            ).fit(examples)
            num_steps = model.summary.numIterations
            total_steps += num_steps
            if num_steps >= max_steps:
                break
            scored_df = _detach_summary(model, examples.sparkSession).transform(
                examples
            )
            prev_curvature = curvature
            (curvature,) = scored_df.selectExpr(
                "sum(weight * prediction * (1 - prediction))"
            ).first()
            if math.isclose(curvature, prev_curvature, rel_tol=self.PENALTY_PRECISION):
                return model, total_steps
        return None, total_steps

    def _by_lbfgs(
        self, examples: DataFrame, sizes: ClassSizes, max_iterations: int
    ) -> Model:
        # This solver averages the losses over the total weight, which is the number of rows under either weighting.
        solver = LogisticRegression(
            family="binomial",
            weightCol="weight",
            regParam=1 / sizes.rows,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-10,
        )
        return _detach_summary(solver.fit(examples), examples.sparkSession)


def _build_logistic_model(params: np.ndarray) -> Model:
    """Build an MLlib model from coefficients followed by the intercept. PySpark has no public API for this."""
    java_args = LogisticRegression().uid, Vectors.dense(params[:-1]), float(params[-1])
    java_class = "org.apache.spark.ml.classification.LogisticRegressionModel"
    return LogisticRegressionModel(
        LogisticRegressionModel._new_java_obj(java_class, *java_args)
    )


def _relative_gradient(model: Model, examples: DataFrame) -> float:
    """Return the largest absolute component of the loss gradient, each scaled by the magnitude of its terms."""
    error = F.col("weight") * F.abs(default_probability(model) - F.col("label"))
    errors_df = (
        model.transform(examples)
        .select("label", FEATURES, error.alias("error"))
        .filter(F.col("error") > 0)
    )
    summary = Summarizer.metrics("sum", "normL1").summary(
        F.col(FEATURES), F.col("error")
    )
    gradient = np.append(model.coefficients.toArray(), 0.0)
    scale = np.abs(gradient) + 1
    for label, feature_stats, error_sum in (
        errors_df.groupBy("label").agg(summary, F.sum("error")).collect()
    ):
        gradient += (1 - 2 * label) * np.append(
            feature_stats["sum"].toArray(), error_sum
        )
        scale += np.append(feature_stats["normL1"].toArray(), error_sum)
    return float(np.max(np.abs(gradient) / scale))


@dataclass(frozen=True)
class Ridge(Classifier):
    """Ridge classifier minimising squared errors on +1/-1 labels plus ``penalty`` times the squared coefficients."""

    name: ClassVar[str] = "ridge"
    # The normal equations need only one pass, so training sets larger than this are not materialized.
    MAX_ROWWISE_ROWS: ClassVar[int] = 100_000

    penalty: float = 1.0

    def class_weights(self, sizes: ClassSizes) -> tuple[float, float]:
        return EQUAL_WEIGHTS

    def reads_once(self, sizes: ClassSizes, num_features: int) -> bool:
        return sizes.rows > self.MAX_ROWWISE_ROWS and num_features <= MAX_SLOTS

    def fit(self, examples: DataFrame, sizes: ClassSizes) -> list[Model]:
        # MLlib averages the errors and divides its penalty by the standard deviation of the label.
        label_std = 2 * math.sqrt(sizes.negatives * sizes.positives) / sizes.rows
        reg_param = self.penalty * label_std / sizes.rows
        solver = LinearRegression(
            regParam=reg_param, standardization=False, maxIter=1000, tol=1e-12
        )
        model = solver.fit(examples.withColumn("label", 2 * F.col("label") - 1))
        if model.summary.totalIterations >= solver.getMaxIter():
            warnings.warn(
                "The ridge fit did not converge.", ConvergenceWarning, stacklevel=2
            )
        return [_detach_summary(model, examples.sparkSession)]


@dataclass(frozen=True)
class Forest(Classifier):
    """Random forest with the same hyperparameters at any data size. MLlib supports a maximum depth of 30.

    Fully grown trees scale with the row count, and the whole forest is held in memory and sent to every
    scoring task. ``max_fit_rows`` limits its size: larger training sets are reduced to a seeded, stratified
    sample of that many rows. Preprocessing and class weights still use all rows. ``None`` disables the limit.

    MLlib processes all new nodes of a forest on one thread, so deep trees train about three times as
    fast in concurrent sub-forests. Above ``MAX_ROWWISE_ROWS`` even that takes minutes, so
    :mod:`riskloom.ml.forest` trains the trees instead, with the same rules but its own random sampling.
    """

    name: ClassVar[str] = "random_forest"
    MAX_ROWWISE_ROWS: ClassVar[int] = 20_000

    trees: int = 300
    max_depth: int = 30
    min_leaf_rows: int = 2
    max_fit_rows: int | None = 250_000
    max_groves: int = 10
    balanced: bool = True
    seed: int = SEED

    def class_weights(self, sizes: ClassSizes) -> tuple[float, float]:
        return sizes.balanced_weights if self.balanced else EQUAL_WEIGHTS

    def reads_once(self, sizes: ClassSizes, num_features: int) -> bool:
        return sizes.rows > self.MAX_ROWWISE_ROWS and self.grows_from_blocks(
            num_features
        )

    def grows_from_blocks(self, num_features: int) -> bool:
        """Return whether :mod:`riskloom.ml.forest` supports this depth and number of features."""
        return self.max_depth > 0 and num_features <= MAX_SLOTS

    def groves(self) -> list[RandomForestClassifier]:
        """Split the forest into equally sized sub-forest estimators."""
        num_subforests = math.gcd(self.trees, self.max_groves)
        return [
            RandomForestClassifier(
                weightCol="weight",
                numTrees=self.trees // num_subforests,
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                featureSubsetStrategy="sqrt",
                cacheNodeIds=True,
                # MLlib adds the partition index to the seed, so space the sub-forest seeds far apart.
                seed=self.seed + (index << 32),
            )
            for index in range(num_subforests)
        ]

    def fit(self, examples: DataFrame, sizes: ClassSizes) -> list[Model | TreeEnsemble]:
        if MEASURES in examples.columns:
            rules = Rules(
                self.trees,
                self.max_depth,
                self.min_leaf_rows,
                _get_class_weights(examples),
                self.seed % 2**64,
            )
            return [grow_forest(examples, sizes.rows, rules)]
        binary_df = examples.withMetadata(
            "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
        )
        return map_concurrently(
            examples.sparkSession,
            lambda subforest: subforest.fit(binary_df),
            self.groves(),
        )


@dataclass(frozen=True)
class Boosting(Classifier):
    """Gradient-boosted trees with logistic loss. ``positive_weight`` defaults to the negative-to-positive ratio.

    Above ``MAX_ROWWISE_ROWS``, where scan time outweighs job overhead, :mod:`riskloom.ml.boosting`
    is used instead of MLlib, with the same rules but its own random sampling.
    """

    name: ClassVar[str] = "gradient_boosting"
    MAX_ROWWISE_ROWS: ClassVar[int] = 100_000

    rounds: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    row_share: float = 0.8
    column_share: float = 0.8
    positive_weight: float | None = None
    seed: int = SEED

    def class_weights(self, sizes: ClassSizes) -> tuple[float, float]:
        return 1.0, self.positive_weight or sizes.imbalance

    def reads_once(self, sizes: ClassSizes, num_features: int) -> bool:
        return sizes.rows > self.MAX_ROWWISE_ROWS and num_features <= MAX_SLOTS

    def estimator(self) -> GBTClassifier:
        """Build the MLlib estimator for these hyperparameters."""
        return GBTClassifier(
            weightCol="weight",
            maxIter=self.rounds,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.column_share)),
            seed=self.seed,
        )

    def fit(self, examples: DataFrame, sizes: ClassSizes) -> list[Model | TreeEnsemble]:
        if MEASURES in examples.columns:
            params = (
                self.rounds,
                self.max_depth,
                self.learning_rate,
                self.row_share,
                self.column_share,
            )
            return [
                boost_trees(
                    examples,
                    sizes.rows,
                    Schedule(*params, self.class_weights(sizes), self.seed % 2**64),
                )
            ]
        return [self.estimator().fit(examples)]


# Classifiers that the training stage compares by default.
CANDIDATE_CLASSIFIERS = (Logistic(), Forest(), Boosting())
CLASSIFIERS = {
    classifier.name: classifier for classifier in (*CANDIDATE_CLASSIFIERS, Ridge())
}


def apply_settings(
    classifiers: Sequence[Classifier], settings: Mapping[str, Mapping[str, object]]
) -> list[Classifier]:
    """Apply hyperparameter overrides keyed by classifier name, e.g. ``{"gradient_boosting": {"max_depth": 4}}``."""
    if unknown := sorted(set(settings) - set(CLASSIFIERS)):
        raise ValueError(
            f"There are settings for {', '.join(unknown)}, but the models are {', '.join(CLASSIFIERS)}."
        )
    return [
        replace(classifier, **settings.get(classifier.name, {}))
        for classifier in classifiers
    ]
