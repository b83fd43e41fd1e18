"""Model comparison, cross-validation and hyperparameter tuning.

Each model's preprocessing is fitted on its own training rows to prevent leakage from the evaluation
data. Independent fits run concurrently, because each is a long chain of short Spark
jobs. Input DataFrames are read many times, so materialize them first.
"""

from __future__ import annotations

import itertools
import random
import threading
from collections.abc import Iterable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently
from riskloom.ml.classifiers import Boosting, Classifier, ClassSizes, Forest, Logistic
from riskloom.ml.models import (
    LEAKY_COLUMNS,
    DefaultModel,
    TrainingSet,
    count_class_sizes,
    evaluate,
    build_full_preprocessor,
)
from riskloom.ml.oversampling import oversample
from riskloom.ml.preprocessing import Preprocessor
from riskloom.ml.run_log import Run
from riskloom.ml.splits import NUM_FOLDS, VALIDATION_FRACTION, filter_splits, with_folds
from riskloom.operators.columns import create_local_df, union_all, union_named
from riskloom.operators.sampling import nested_subsets
from riskloom.settings import CONCURRENT_FIT_BYTES, SEED
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.workspace import checkpoint

TARGET_AUC = 0.80
LEARNING_CURVE_PERCENTS = (10, 25, 50, 75, 100)
BOOSTING_SEARCH_SPACE = {
    "rounds": (30, 60, 100),
    "max_depth": (2, 3, 4),
    "learning_rate": (0.05, 0.1, 0.2),
}

IMPORTANCE_FOREST = Forest(trees=100, min_leaf_rows=1, max_groves=2, balanced=False)

_BINNED_SLOT_BYTES = 4


@dataclass(frozen=True)
class Trial:
    """A fitted model with its classifier configuration, class counts and metrics by ``split``."""

    classifier: Classifier
    sizes: ClassSizes
    model: DefaultModel
    metrics: Mapping[str, Row]

    @classmethod
    def fit(cls, train_set: TrainingSet, classifier: Classifier) -> Trial:
        """Fit a classifier without evaluating it."""
        return cls(classifier, train_set.sizes, train_set.fit(classifier), {})

    def measured_on(self, df: DataFrame) -> Trial:
        """Evaluate the model on labelled rows and return a copy of the trial with those metrics."""
        return replace(
            self,
            metrics={
                row["split"]: row
                for row in evaluate(self.model.score(df), "split").collect()
            },
        )

    def metric(self, split: str, name: str) -> float | None:
        """Return a metric for a split, or ``None`` if it is undefined or the split was not evaluated."""
        return self.metrics[split][name] if split in self.metrics else None

    def rows(self, split: str) -> int:
        """Return the number of evaluated rows in a split."""
        return (self.metric(split, "positives") or 0) + (
            self.metric(split, "negatives") or 0
        )

    def as_run(self, table_columns: Sequence[str]) -> Run:
        """Build the run log entry, given the columns of the table that the model was trained on."""
        preprocessing = self.model.preprocessing
        params = {
            "model_name": self.model.name,
            "seed": SEED,
            "validation_size": float(VALIDATION_FRACTION),
            "fit_rows": self.sizes.rows,
            "classifier_rows": min(
                self.sizes.rows, self.classifier.max_fit_rows or self.sizes.rows
            ),
            "numeric_features": len(preprocessing.numbers),
            "categorical_features": len(preprocessing.vocabulary.shapes),
            "flag_features": len(preprocessing.flags),
            "dropped_columns": ",".join(
                name for name in LEAKY_COLUMNS if name in table_columns
            ),
        }
        if isinstance(self.classifier, Boosting):
            params["positive_weight"] = self.classifier.class_weights(self.sizes)[1]
        effective_params = {"members": len(self.model.members)} | {
            f"member.{name}": value
            for name, value in self.model.member_settings().items()
        }
        metrics = {
            f"{split}_{name}": value
            for split, row in self.metrics.items()
            for name, value in row.asDict().items()
            if name != "split"
        }
        return Run(
            self.model.name, params, asdict(self.classifier) | effective_params, metrics
        )


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest validation ROC AUC; ties go to the earliest."""
    return max(trials, key=lambda trial: trial.metric("validation", "roc_auc") or 0.0)


def run_trials(df: DataFrame, classifiers: Iterable[Classifier]) -> list[Trial]:
    """Fit each classifier on the ``fit`` split and evaluate it on the ``validation`` split."""
    classifiers = list(classifiers)
    train_set = TrainingSet.prepare(
        filter_splits(df, "fit"), build_full_preprocessor(df), only_for=classifiers
    )

    def run_trial(classifier: Classifier) -> Trial:
        return Trial.fit(train_set, classifier).measured_on(
            filter_splits(df, "validation")
        )

    # Limit concurrency: each tree fit caches its own binned copy, which is reread at every level if it spills to disk.
    bytes_per_fit = max(
        1, train_set.sizes.rows * train_set.preprocessing.size * _BINNED_SLOT_BYTES
    )
    max_concurrency = max(1, CONCURRENT_FIT_BYTES.get(df.sparkSession) // bytes_per_fit)
    return map_concurrently(df.sparkSession, run_trial, classifiers, max_concurrency)


def fit_on_train_split(
    df: DataFrame, classifier: Classifier, preprocessor: Preprocessor
) -> DefaultModel:
    """Fit the preprocessor and classifier on the ``train`` split only."""
    return TrainingSet.prepare(
        filter_splits(df, "train"), preprocessor, only_for=classifier
    ).fit(classifier)


def compute_fold_metrics(
    features_df: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Compute metrics per ``model`` and ``fold``, fitting the preprocessor and model on the other folds only."""
    df = with_folds(features_df)
    spark = features_df.sparkSession
    # One deep forest saturates the cluster, and five concurrent fits would need five times the memory.
    forest_lock = threading.Lock()

    def score_fold(fold: int) -> DataFrame:
        is_holdout = F.col("fold") == fold
        train_set = TrainingSet.prepare(
            df.filter(~is_holdout),
            build_full_preprocessor(df),
            only_for=[*classifiers.values()],
        )

        def fit(classifier: Classifier) -> DefaultModel:
            # Fitting five deep MLlib forests sequentially takes minutes even on a small table.
            if isinstance(classifier, Forest) and classifier.grows_from_blocks(
                train_set.preprocessing.size
            ):
                lazy_train_set = TrainingSet.unstored(
                    df.filter(~is_holdout), train_set.preprocessing, train_set.sizes
                )
                return lazy_train_set.fit(classifier)
            return train_set.fit(classifier)

        def fit_and_score(name: str) -> DataFrame:
            with (
                forest_lock if isinstance(classifiers[name], Forest) else nullcontext()
            ):
                scored_df = fit(classifiers[name]).score(df.filter(is_holdout))
                run_key = F.struct(F.lit(name).alias("model"), "fold").alias("run")
                return checkpoint(scored_df.select(run_key, LABEL, "probability"))

        return union_all(map_concurrently(spark, fit_and_score, classifiers))

    metrics_df = evaluate(
        union_all(map_concurrently(spark, score_fold, range(NUM_FOLDS))), "run"
    )
    return metrics_df.select("run.*", "*").drop("run")


def cross_validate(features_df: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each fold's out-of-fold metrics and whether the mean ROC AUC meets the target."""
    fold_metrics_df = compute_fold_metrics(features_df, {classifier.name: classifier})
    global_window = Window.partitionBy()
    fold_rows = F.col("positives") + F.col("negatives")
    mean_auc = F.avg("roc_auc").over(global_window)
    return fold_metrics_df.select(
        "fold",
        "model",
        fold_rows.alias("fold_rows"),
        F.col("positives").alias("fold_defaults"),
        F.sum(fold_rows).over(global_window).alias("total_rows"),
        "roc_auc",
        "f1",
        mean_auc.alias("mean_auc"),
        F.stddev_pop("roc_auc").over(global_window).alias("std_auc"),
        F.coalesce(mean_auc >= TARGET_AUC, F.lit(False)).alias("meets_target"),
    )


def build_leaderboard(fold_metrics_df: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`compute_fold_metrics` to one row per model, ranked by mean ROC AUC."""
    summary_df = fold_metrics_df.groupBy("model").agg(
        F.sum(F.col("positives") + F.col("negatives")).alias("total_rows"),
        F.sort_array(F.collect_list(F.struct("fold", "roc_auc"))).roc_auc.alias(
            "fold_aucs"
        ),
        F.avg("roc_auc").alias("mean_auc"),
        F.stddev_pop("roc_auc").alias("std_auc"),
        F.avg("f1").alias("mean_f1"),
    )
    meets_target = F.coalesce(F.col("mean_auc") >= TARGET_AUC, F.lit(False))
    rank = F.row_number().over(Window.orderBy(F.desc("mean_auc"), "model"))
    return summary_df.withColumns({"meets_target": meets_target, "model_rank": rank})


def select_top_features(
    train_df: DataFrame, top_k: int, forest: Forest = IMPORTANCE_FOREST
) -> list[Row]:
    """Return the name and importance of the ``top_k`` features by mean forest importance across folds.

    Vocabularies differ between folds, so features are matched by name and missing ones count as 0.
    """
    df = with_folds(train_df)

    def compute_importances(fold: int) -> DataFrame:
        train_set = TrainingSet.prepare(
            df.filter(F.col("fold") != fold),
            build_full_preprocessor(df),
            only_for=forest,
        )
        return train_set.fit(forest).importances()

    importances_df = union_all(
        map_concurrently(df.sparkSession, compute_importances, range(NUM_FOLDS))
    )
    means_df = importances_df.groupBy("slot_name").agg(
        (F.sum("value") / NUM_FOLDS).alias("mean_importance")
    )
    return (
        means_df.orderBy(F.desc("mean_importance"), "slot_name").limit(top_k).collect()
    )


def sample_boosting_settings(
    num_samples: int,
    search_space: Mapping[str, Sequence[float]] = BOOSTING_SEARCH_SPACE,
    seed: int = SEED,
) -> list[Boosting]:
    """Sample distinct hyperparameter combinations for a random search."""
    combinations = random.Random(seed).sample(
        list(itertools.product(*search_space.values())), num_samples
    )
    return [
        Boosting(**dict(zip(search_space, values, strict=True)))
        for values in combinations
    ]


def learning_curve(
    df: DataFrame, percents: Sequence[int] = LEARNING_CURVE_PERCENTS
) -> DataFrame:
    """Compute the logistic model's training and validation ROC AUC for nested subsets of the ``fit`` split."""
    fit_df = nested_subsets(filter_splits(df, "fit"), APPLICANT_ID, LABEL, percents)
    validation_df = filter_splits(df, "validation")
    validation_sizes = count_class_sizes(validation_df)

    def evaluate_subset(percent: int) -> tuple:
        subset_df = fit_df.filter(F.col("size_pct") <= percent)
        train_set = TrainingSet.prepare(
            subset_df, build_full_preprocessor(df), only_for=Logistic()
        )
        aucs = (None, None)
        if all(train_set.sizes) and all(validation_sizes):
            trial = Trial.fit(train_set, Logistic()).measured_on(
                union_all([subset_df, validation_df])
            )
            aucs = (
                trial.metric("fit", "roc_auc"),
                trial.metric("validation", "roc_auc"),
            )
        return percent, train_set.sizes.rows, validation_sizes.rows, *aucs

    schema = "size_pct int, train_rows long, validation_rows long, train_auc double, validation_auc double"
    return create_local_df(
        df.sparkSession,
        map_concurrently(df.sparkSession, evaluate_subset, percents),
        schema,
    )


def compare_imbalance_strategies(
    df: DataFrame, preprocessor: Preprocessor
) -> DataFrame:
    """Compare the logistic model's test metrics with no rebalancing, class weights and SMOTE oversampling."""
    train_set = TrainingSet.prepare(filter_splits(df, "train"), preprocessor)
    test_df = filter_splits(df, "test")
    unweighted = Logistic(balanced=False)
    balanced = Logistic()
    strategies = {
        "none": lambda: train_set.fit(unweighted),
        "balanced": lambda: train_set.fit(balanced),
        "smote": lambda: oversample(train_set).fit(unweighted),
    }
    scored_dfs = map_concurrently(
        df.sparkSession, lambda fit: fit().score(test_df), strategies.values()
    )
    return evaluate(
        union_named(dict(zip(strategies, scored_dfs, strict=True)), "strategy"),
        "strategy",
    )


def compare_imputation_strategies(df: DataFrame) -> DataFrame:
    """Compare the logistic model's test metrics with median fill, zero fill and dropping rows with numeric nulls."""
    train_df = filter_splits(df, "train")
    numeric_columns = build_full_preprocessor(df).numbers
    num_test_rows = filter_splits(df, "test").count()
    metric_names = ("roc_auc", "average_precision", "precision", "recall", "f1")
    strategies = {
        "median": (train_df, build_full_preprocessor(df)),
        "zero": (train_df, build_full_preprocessor(df, zero_filled=numeric_columns)),
        "drop": (train_df.dropna(subset=numeric_columns), build_full_preprocessor(df)),
    }

    def evaluate_strategy(strategy: str) -> tuple:
        train_set = TrainingSet.prepare(*strategies[strategy], only_for=Logistic())
        metrics = [None] * len(metric_names)
        if all(train_set.sizes):
            trial = Trial.fit(train_set, Logistic()).measured_on(
                filter_splits(df, "test")
            )
            metrics = [trial.metric("test", name) for name in metric_names]
        fill_values = [feature.fill for feature in train_set.preprocessing.numbers]
        return strategy, train_set.sizes.rows, num_test_rows, fill_values, *metrics

    schema = (
        "strategy string, train_rows long, test_rows long, fill_values array<double>"
    )
    schema += "".join(f", {name} double" for name in metric_names)
    return create_local_df(
        df.sparkSession,
        map_concurrently(df.sparkSession, evaluate_strategy, strategies),
        schema,
    )
