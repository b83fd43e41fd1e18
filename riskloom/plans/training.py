"""Jobs that train, validate and tune credit default models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.credit.applications import FORM_NUMERIC_COLUMNS, filter_labelled
from riskloom.ml import experiments
from riskloom.ml.classifiers import (
    CLASSIFIERS,
    Boosting,
    Classifier,
    Forest,
    Logistic,
    Ridge,
)
from riskloom.ml.experiments import IMPORTANCE_FOREST
from riskloom.ml.models import (
    TrainingSet,
    build_form_preprocessor,
    build_full_preprocessor,
)
from riskloom.ml.oversampling import generate_synthetic_defaulters
from riskloom.ml.preprocessing import FEATURES, Preprocessor
from riskloom.ml.run_log import Run, log_runs
from riskloom.ml.splits import (
    NUM_FOLDS,
    filter_splits,
    with_folds,
    with_split,
    with_validation,
)
from riskloom.operators.columns import create_local_df
from riskloom.operators.metrics import CONFUSION_MATRIX_CELLS, SUMMARY_METRICS
from riskloom.plans.inputs import (
    load_form_table,
    load_labelled_features,
    read_latest_submissions,
)
from riskloom.settings import SEED
from riskloom.sources import files
from riskloom.sources.formats import write_parquet
from riskloom.sources.schemas import APPLICANT_ID, LABEL
from riskloom.workspace import materialize, resolve_output_dir

NUM_TOP_FEATURES = 15
TUNING_TRIALS = tuple(experiments.sample_boosting_settings(6))
LEADERBOARD_CLASSIFIERS = (Ridge(), Forest(), Boosting())
# 7.3 is the documented ratio of non-defaulters to defaulters.
QUICK_START_CLASSIFIER = Boosting(row_share=1.0, column_share=1.0, positive_weight=7.3)

_SCORED_COLUMNS = (APPLICANT_ID, LABEL, "split", "probability", "prediction")


def _fit_and_score(
    df: DataFrame, classifier: Classifier, preprocessor: Preprocessor
) -> DataFrame:
    """Fit on the training split and score all rows. If that split is empty, every probability is 0.5."""
    training_set = TrainingSet.prepare(
        filter_splits(df, "train"), preprocessor, only_for=classifier
    )
    if not training_set.sizes.rows:
        return df.withColumns(
            {"probability": F.lit(0.5), "prediction": F.lit(0)}
        ).select(*_SCORED_COLUMNS)
    return training_set.fit(classifier).score(df).select(*_SCORED_COLUMNS)


def score_with_holdout(
    spark: SparkSession,
    data_dir: str,
    classifier: Classifier,
    zero_filled: Sequence[str] = (),
) -> DataFrame:
    """Fit a classifier on the training split of the feature table and score both splits.

    Missing values are imputed with 0 in the ``zero_filled`` columns and with the median in other numeric columns.
    """
    split_df = with_split(load_labelled_features(spark, data_dir))
    return _fit_and_score(
        split_df, classifier, build_full_preprocessor(split_df, zero_filled)
    )


def logistic_regression_holdout(
    spark: SparkSession, data_dir: str, zero_filled: Sequence[str] = ()
) -> DataFrame:
    """Score all labelled applicants with a class-balanced logistic regression fitted on the training split."""
    return score_with_holdout(spark, data_dir, Logistic(), zero_filled)


def random_forest_holdout(
    spark: SparkSession, data_dir: str, classifier: Forest = Forest()
) -> DataFrame:
    """Score all labelled applicants with a class-balanced random forest fitted on the training split."""
    return score_with_holdout(spark, data_dir, classifier)


def gradient_boosting_holdout(
    spark: SparkSession, data_dir: str, classifier: Boosting = Boosting()
) -> DataFrame:
    """Score all labelled applicants with boosted trees fitted on the training split, upweighting defaulters."""
    return score_with_holdout(spark, data_dir, classifier)


def quick_start_model(
    spark: SparkSession, data_dir: str, classifier: Classifier = QUICK_START_CLASSIFIER
) -> DataFrame:
    """Fit a minimal model (boosted trees by default) on eleven application form fields and score both splits."""
    return _fit_and_score(
        with_split(load_form_table(spark, data_dir)),
        classifier,
        build_form_preprocessor(),
    )


def _publish_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Fit the scorecard and write its coefficients. Return the coefficients and the scored applicants."""
    labelled_df = filter_labelled(load_form_table(spark, data_dir))
    training_set = TrainingSet.prepare(labelled_df, build_form_preprocessor())
    if all(training_set.sizes):
        model = training_set.fit(Logistic())
        coefficients_df = model.coefficients()
        scored_df = model.score(labelled_df)
    else:
        # With a single class the loss has no minimum, so there is nothing to publish.
        coefficients_df = create_local_df(spark, [], "term string, coefficient double")
        scored_df = labelled_df.limit(0).withColumn(
            "probability", F.lit(None).cast("double")
        )
    return (
        write_parquet(
            coefficients_df, f"{resolve_output_dir(spark, out_dir)}/scorecard"
        ),
        scored_df,
    )


def logistic_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score all labelled applicants with an explainable logistic model on form fields and write its coefficients."""
    _, scored_df = _publish_scorecard(spark, data_dir, out_dir)
    return scored_df.select(APPLICANT_ID, LABEL, "probability")


def scorecard_coefficients(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the scorecard's intercept and coefficients: each form feature's effect on the log-odds of default."""
    coefficients_df, _ = _publish_scorecard(spark, data_dir, out_dir)
    return coefficients_df


def ridge_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision scores of a baseline linear ridge classifier fitted on the application form fields."""
    forms_df = load_form_table(spark, data_dir)
    model = TrainingSet.prepare(
        filter_labelled(forms_df), build_form_preprocessor()
    ).fit(Ridge())
    return model.decision_scores(forms_df).select(APPLICANT_ID, LABEL, "decision_score")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled applicant to one of five shuffled, stratified cross-validation folds."""
    return with_folds(materialize(read_latest_submissions(spark, data_dir, LABEL)))


def cross_validate_model(
    spark: SparkSession, data_dir: str, model: str = Logistic.name
) -> DataFrame:
    """Cross-validate a model against the acceptance threshold: a mean ROC AUC of 0.80 over five folds."""
    return experiments.cross_validate(
        load_labelled_features(spark, data_dir), CLASSIFIERS[model]
    )


def cv_feature_importance(
    spark: SparkSession, data_dir: str, forest: Forest = IMPORTANCE_FOREST
) -> DataFrame:
    """Return the top 15 features by random forest importance, averaged over five folds of the training split."""
    top_features = experiments.select_top_features(
        filter_splits(with_split(load_labelled_features(spark, data_dir)), "train"),
        NUM_TOP_FEATURES,
        forest,
    )
    ranked_rows = [
        (rank, *feature) for rank, feature in enumerate(top_features, start=1)
    ]
    return create_local_df(
        spark,
        ranked_rows,
        "importance_rank int, slot_name string, mean_importance double",
    )


def select_features(
    spark: SparkSession, data_dir: str, forest: Forest = IMPORTANCE_FOREST
) -> DataFrame:
    """Return the top 15 features for all labelled applicants, fitting selection and scaling on the training split."""
    split_df = with_split(load_labelled_features(spark, data_dir))
    train_df = filter_splits(split_df, "train")
    top_features, fitted_preprocessor = run_concurrently(
        spark,
        lambda: experiments.select_top_features(train_df, NUM_TOP_FEATURES, forest),
        lambda: build_full_preprocessor(split_df).fit(train_df),
    )
    top_names = [name for name, _ in top_features]
    indices = dict(
        fitted_preprocessor.slots()
        .filter(F.col("slot_name").isin(top_names))["slot_name", "slot_no"]
        .collect()
    )
    slicer = VectorSlicer(
        inputCol=FEATURES,
        outputCol="chosen",
        indices=[indices[name] for name in top_names],
    )
    names = F.lit(top_names).alias("slot_names")
    values = vector_to_array("chosen").alias("slot_values")
    return slicer.transform(fitted_preprocessor.transform(split_df)).select(
        APPLICANT_ID, LABEL, "split", names, values
    )


def _run_tuning_trials(
    df: DataFrame, output_path: str, candidates: Sequence[Boosting]
) -> list[experiments.Trial]:
    """Run and log the trials, and save the best hyperparameters in the format the staged pipeline accepts."""
    trials = experiments.run_trials(df, candidates)
    log_runs(
        df.sparkSession,
        f"{output_path}/run_log",
        [trial.as_run(df.columns) for trial in trials],
    )
    best_classifier = experiments.select_best_trial(trials).classifier
    files.write_note(
        df.sparkSession,
        f"{output_path}/best_settings.json",
        {best_classifier.name: asdict(best_classifier)},
    )
    return trials


def tune_boosting(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    candidates: Sequence[Boosting] = TUNING_TRIALS,
) -> DataFrame:
    """Tune boosting with a seeded random search. Only the best model is saved and evaluated on the test split."""
    split_df = with_validation(with_split(load_labelled_features(spark, data_dir)))
    output_path = resolve_output_dir(spark, out_dir)
    trials = _run_tuning_trials(split_df, output_path, candidates)
    best_trial = experiments.select_best_trial(trials)
    test_auc = best_trial.measured_on(filter_splits(split_df, "test")).metric(
        "test", "roc_auc"
    )
    best_trial.model.save(spark, f"{output_path}/tuned_model")

    def build_trial_row(trial_no: int, trial: experiments.Trial) -> tuple:
        params = (
            trial.classifier.rounds,
            trial.classifier.max_depth,
            trial.classifier.learning_rate,
        )
        validation_stats = trial.rows("validation"), trial.metric(
            "validation", "roc_auc"
        )
        return (
            trial_no,
            *params,
            trial.sizes.rows,
            *validation_stats,
            trial is best_trial,
            test_auc if trial is best_trial else None,
        )

    return create_local_df(
        spark,
        [
            build_trial_row(trial_no, trial)
            for trial_no, trial in enumerate(trials, start=1)
        ],
        "trial int, rounds int, max_depth int, learning_rate double, fit_rows long, validation_rows long, "
        "validation_auc double, is_best boolean, test_auc double",
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    classifiers: Sequence[Classifier] = LEADERBOARD_CLASSIFIERS,
    candidates: Sequence[Boosting] = TUNING_TRIALS,
) -> DataFrame:
    """Tune boosting, then rank ridge, forest, boosting and tuned boosting on the same five folds, logging every run."""
    features_df = load_labelled_features(spark, data_dir)
    output_path = resolve_output_dir(spark, out_dir)
    tuned_classifier = experiments.select_best_trial(
        _run_tuning_trials(
            with_validation(with_split(features_df)), output_path, candidates
        )
    ).classifier
    classifiers_by_name = {
        classifier.name: classifier for classifier in classifiers
    } | {"tuned_boosting": tuned_classifier}
    fold_metrics_df = materialize(
        experiments.compute_fold_metrics(features_df, classifiers_by_name)
    )
    metrics = {name: {} for name in classifiers_by_name}
    for row in fold_metrics_df.collect():
        metrics[row.model] |= {
            f"fold_{row.fold}_{name}": row[name] for name in SUMMARY_METRICS
        }
    runs = (
        Run(
            name,
            {"model_name": name, "seed": SEED, "folds": NUM_FOLDS},
            asdict(classifier),
            metrics[name],
        )
        for name, classifier in classifiers_by_name.items()
    )
    log_runs(spark, f"{output_path}/run_log", runs)
    return write_parquet(
        experiments.build_leaderboard(fold_metrics_df), f"{output_path}/leaderboard"
    )


def compare_missing_value_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression metrics when missing numeric values are median-imputed, zero-imputed or dropped."""
    return experiments.compare_imputation_strategies(
        with_split(load_labelled_features(spark, data_dir))
    )


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logistic regression ROC AUC by training set size, to show whether more data would help."""
    return experiments.learning_curve(
        with_validation(with_split(load_labelled_features(spark, data_dir)))
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate class-balancing SMOTE samples from the scaled numeric form fields, each with its two source defaulters."""
    return generate_synthetic_defaulters(
        TrainingSet.prepare(
            filter_labelled(load_form_table(spark, data_dir)),
            Preprocessor(FORM_NUMERIC_COLUMNS),
        )
    )


def compare_imbalance_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well logistic regression detects defaulters with no class balancing, class weights and SMOTE."""
    split_df = with_split(load_form_table(spark, data_dir))
    metrics_df = experiments.compare_imbalance_strategies(
        split_df, Preprocessor(FORM_NUMERIC_COLUMNS)
    )
    test_row_count = (F.col("positives") + F.col("negatives")).alias("test_rows")
    return metrics_df.select(
        "strategy", test_row_count, *CONFUSION_MATRIX_CELLS, *SUMMARY_METRICS
    )
