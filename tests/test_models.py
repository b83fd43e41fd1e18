"""Test models against NumPy reference solutions, and check holdout performance and data leakage."""

import inspect
import json
import math
from dataclasses import replace
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from riskloom.ml import experiments
from riskloom.ml.classifiers import (
    Boosting,
    ClassSizes,
    ConvergenceWarning,
    Forest,
    Logistic,
    Ridge,
)
from riskloom.ml.models import (
    DefaultModel,
    TrainingSet,
    build_form_preprocessor,
    build_full_preprocessor,
)
from riskloom.ml.preprocessing import Preprocessor, PreprocessorModel
from riskloom.ml.splits import filter_splits, with_split
from riskloom.operators.columns import create_local_df
from riskloom.plans import preprocessing, training
from riskloom.plans.inputs import load_form_table, load_labelled_features
from riskloom.plans.preprocessing_sql import FORM_VECTORS
from riskloom.plans.shared_sql import LATEST_APPLICATIONS
from tests import awkward_data
from tests.helpers import (
    Stop,
    as_pandas,
    assert_same_table,
    rank_sum_auc,
    run_sql,
    fail_before_commit,
)

pytestmark = pytest.mark.filterwarnings(
    "error::riskloom.ml.classifiers.ConvergenceWarning"
)

SIZES = ["small", "full size"]
SMALL_SEARCH_SPACE = {
    "rounds": (4, 8),
    "max_depth": (2, 3),
    "learning_rate": (0.3, 0.5),
}
SMALL_TRIALS = experiments.sample_boosting_settings(6, SMALL_SEARCH_SPACE)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def awkward_rows(spark, awkward_dir):
    return with_split(load_labelled_features(spark, awkward_dir))


def build_form_vectors(data_dir):
    forms = as_pandas(run_sql(FORM_VECTORS, data_dir)).set_index("applicant_id")
    return forms, forms[forms.defaut_paiement.isin([0, 1])]


def with_intercept(vectors):
    return np.column_stack([np.ones(len(vectors)), np.stack(list(vectors))])


def penalty_matrix(design):
    return np.diag([0.0] + [1.0] * (design.shape[1] - 1))


def balanced_logistic_fit(design, labels):
    """Minimise class-balanced, L2-regularised log loss by Newton's method; return coefficients and probabilities."""
    weights = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    penalty = penalty_matrix(design)
    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        probability = (1 + np.tanh(design @ coefs / 2)) / 2
        gradient = design.T @ (weights * (probability - labels)) + penalty @ coefs
        coefs -= np.linalg.solve(
            design.T * (weights * probability * (1 - probability)) @ design + penalty,
            gradient,
        )
    assert np.abs(gradient).max() < 1e-3
    return coefs, probability


class TestPreprocessing:
    TRAINING = [
        (1.0, None, "b", "x", True),
        (2.0, 5.0, "a", "x", False),
        (3.0, 7.0, "", "x", None),
    ]
    SCHEMA = "amount double, debts double, colour string, shape string, flag boolean"

    @pytest.fixture
    def model(self, spark):
        df = create_local_df(
            spark, [*self.TRAINING, (10.0, 1.0, "b", None, True)], self.SCHEMA
        )
        return Preprocessor(
            ["amount", "debts"], ["colour", "shape"], ["flag"], zero_filled=["debts"]
        ).fit(df)

    def test_slots_are_named_in_vector_order(self, model):
        names = [
            "amount",
            "debts",
            "colour=",
            "colour=a",
            "colour=b",
            "shape=x",
            "flag",
        ]
        assert [slot[:2] for slot in sorted(model.slots().collect())] == list(
            enumerate(names)
        )
        assert model.numbers == [("amount", 2.5, 2.5, 3.0), ("debts", 0.0, 3.0, 4.75)]

    def test_imputes_nulls_and_encodes_unseen_categories_as_zeros(
        self, spark, model, either_size
    ):
        df = create_local_df(
            spark,
            [(None, None, None, None, None), (8.5, 12.5, "new", "new", True)],
            self.SCHEMA,
        )
        vectors = [
            row.features.toArray().tolist() for row in model.transform(df).collect()
        ]
        assert sorted(vectors) == [[0, -3 / 4.75, 0, 0, 1, 1, 0], [2, 2, 0, 0, 0, 0, 1]]

    def test_encodes_high_cardinality_column(self, spark):
        df = spark.range(260_000).select(
            "id", F.format_string("sector %06d", "id").alias("sector")
        )
        model = Preprocessor(categories=["sector"]).fit(df)
        assert (
            model.slots()
            .where("slot_name = format_string('sector=sector %06d', slot_no)")
            .count()
            == 260_000
        )
        vector = model.transform(df.where("id = 259999")).first().features
        assert (vector.size, vector.indices.tolist()) == (260_000, [259_999])

    def test_dummy_columns_may_differ_only_in_case(self, spark, tmp_path):
        sectors = ["Agriculture", "\N{LATIN SMALL LIGATURE FI}nance", "finance"]
        forms = [
            {"source_seq": n, "applicant_id": str(n), "secteur_activite": name}
            for n, name in enumerate(sectors)
        ]
        preprocessing.dummy_encode(
            spark,
            awkward_data.write_tables(tmp_path, {"applicants": forms}),
            str(tmp_path),
        )
        written = (
            pq.read_table(tmp_path / "dummy_encoded")
            .sort_by("applicant_id")
            .to_pydict()
        )
        assert (
            written["secteur_activite_FInance"],
            written["secteur_activite_Finance"],
        ) == ([0, 1, 0], [0, 0, 1])

    def test_saved_preprocessor_output_matches_slot_metadata(
        self, spark, awkward_dir, awkward_rows, tmp_path
    ):
        slots = sorted(
            preprocessing.fit_preprocessor(spark, awkward_dir, str(tmp_path)).collect()
        )

        def get_expected_value(row, slot):
            value = row[slot.source_column]
            if slot.slot_kind == "category":
                return (
                    slot.is_fill
                    if value is None
                    else slot.slot_name == f"{slot.source_column}={value}"
                )
            if slot.slot_kind == "numeric":
                return 0 if value is None else (value - slot.centre) / slot.spread
            return value

        for row in (
            PreprocessorModel.load(spark, f"{tmp_path}/preprocessing")
            .transform(awkward_rows)
            .collect()
        ):
            assert row.features.toArray().tolist() == [
                get_expected_value(row, slot) for slot in slots
            ]


class TestLinearModels:
    def test_scorecard_matches_reference_solution(self, spark, data_dir, tmp_path):
        scored = as_pandas(
            training.logistic_scorecard(spark, data_dir, str(tmp_path))
        ).set_index("applicant_id")
        _, forms = build_form_vectors(data_dir)
        coefs, probability = balanced_logistic_fit(
            with_intercept(forms.features), forms.defaut_paiement.to_numpy()
        )
        assert len(scored) == len(forms)
        assert scored.probability[forms.index].to_numpy() == pytest.approx(
            probability, rel=0.01
        )
        scorecard = pq.read_table(tmp_path / "scorecard")
        assert scorecard["term"].to_pylist()[:2] == ["intercept", "revenu_mensuel_xaf"]
        assert scorecard["coefficient"].to_pylist() == pytest.approx(coefs, abs=0.01)
        assert_same_table(
            training.scorecard_coefficients(spark, data_dir), scorecard, tolerance=1e-6
        )

    @pytest.mark.parametrize("limit", ["MAX_NEWTON_FEATURES", "MAX_NEWTON_STEPS"])
    def test_fallback_solver_matches_newton(self, spark, tiny_dir, monkeypatch, limit):
        newton_df = training.logistic_scorecard(spark, tiny_dir)
        monkeypatch.setattr(Logistic, limit, 2)
        assert_same_table(
            training.logistic_scorecard(spark, tiny_dir), newton_df, tolerance=0.005
        )

    def test_solvers_share_max_iterations_and_warn_on_non_convergence(
        self, spark, tiny_dir
    ):
        training_set = TrainingSet.prepare(
            with_split(load_form_table(spark, tiny_dir)), build_form_preprocessor()
        )
        with mock.patch.object(
            Logistic, "_by_lbfgs", autospec=True, side_effect=Logistic._by_lbfgs
        ) as lbfgs_spy:
            with pytest.warns(
                ConvergenceWarning, match="did not converge in 5 iterations"
            ):
                training_set.fit(Logistic(max_iterations=5))
        assert lbfgs_spy.call_args.args[-1] == 3

    def test_scorecard_is_empty_for_single_class(self, spark, bare_dir):
        scored_df = training.logistic_scorecard(spark, bare_dir)
        assert (scored_df.columns, scored_df.count()) == (
            ["applicant_id", "defaut_paiement", "probability"],
            0,
        )

    def test_ridge_matches_normal_equations(self, spark, data_dir):
        scores = (
            as_pandas(training.ridge_baseline(spark, data_dir))
            .set_index("applicant_id")
            .decision_score
        )
        all_forms, labelled_forms = build_form_vectors(data_dir)
        design = with_intercept(labelled_forms.features)
        target = 2 * labelled_forms.defaut_paiement.to_numpy() - 1
        coefs = np.linalg.solve(
            design.T @ design + penalty_matrix(design), design.T @ target
        )
        assert len(scores) == len(all_forms)
        assert scores[all_forms.index].to_numpy() == pytest.approx(
            with_intercept(all_forms.features) @ coefs, abs=1e-6
        )

    def test_ridge_on_a_single_class_predicts_that_class(self, spark, bare_dir):
        assert {
            row.decision_score
            for row in training.ridge_baseline(spark, bare_dir).collect()
        } == {-1.0}

    def test_full_logistic_model_matches_reference_and_generalizes(
        self, spark, sample_dir
    ):
        scored = as_pandas(
            training.logistic_regression_holdout(spark, sample_dir)
        ).set_index("applicant_id")
        assert rank_sum_auc(scored[scored.split == "test"]) >= 0.80
        assert (scored.prediction == (scored.probability > 0.5)).all()

        train_df = filter_splits(
            with_split(load_labelled_features(spark, sample_dir)), "train"
        )
        vectors_df = build_full_preprocessor(train_df).fit(train_df).transform(train_df)
        keys, labels, features = zip(
            *vectors_df["applicant_id", "defaut_paiement", "features"].collect(),
            strict=True,
        )
        design = with_intercept([vector.toArray() for vector in features])
        _, probability = balanced_logistic_fit(design, np.array(labels))
        assert scored.probability[list(keys)].to_numpy() == pytest.approx(
            probability, abs=0.001
        )


# A few trees are enough to check these invariants; test_full_size evaluates the full-size ensembles.
@pytest.mark.parametrize(
    "classifier",
    [Logistic(), Forest(trees=4), Boosting(rounds=3)],
    ids=lambda clf: clf.name,
)
class TestEveryClassifier:
    def test_fit_is_independent_of_test_rows_and_row_order(
        self, awkward_rows, classifier
    ):
        is_test = F.col("split") == "test"
        overrides = {
            "defaut_paiement": 1 - F.col("defaut_paiement"),
            "revenu_mensuel_xaf": 1e12,
            "zone": "Lunaire",
        }
        corrupted_df = awkward_rows.withColumns(
            {
                name: F.when(is_test, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )
        scored_dfs = [
            experiments.fit_on_train_split(
                df, classifier, build_full_preprocessor(df)
            ).score(awkward_rows)
            for df in (awkward_rows, corrupted_df.repartition(5))
        ]
        assert_same_table(*scored_dfs)

    def test_scores_are_unchanged_after_reload_and_failed_overwrite(
        self, spark, awkward_rows, tmp_path, classifier
    ):
        model = experiments.fit_on_train_split(
            awkward_rows, classifier, build_full_preprocessor(awkward_rows)
        )
        model.save(spark, str(tmp_path))
        loaded = DefaultModel.load(spark, str(tmp_path))
        assert loaded.name == classifier.name
        assert_same_table(
            loaded.score(awkward_rows), model.score(awkward_rows), tolerance=0
        )
        assert as_pandas(loaded.score(awkward_rows)).probability.between(0, 1).all()

        with fail_before_commit("_commits"), pytest.raises(Stop):
            replace(model, name="successor").save(spark, str(tmp_path))
        loaded_after_failure = DefaultModel.load(spark, str(tmp_path))
        assert loaded_after_failure.name == classifier.name
        assert_same_table(
            loaded_after_failure.score(awkward_rows),
            model.score(awkward_rows),
            tolerance=0,
        )

    def test_fit_accepts_single_class_and_rejects_empty_input(
        self, spark, bare_dir, classifier
    ):
        df = load_form_table(spark, bare_dir)
        model = TrainingSet.prepare(df, build_form_preprocessor()).fit(classifier)
        assert {row.prediction for row in model.score(df).collect()} == {0}
        with pytest.raises(ValueError, match="no labelled rows"):
            TrainingSet.prepare(df.limit(0), build_form_preprocessor()).fit(classifier)


def get_parameter_default(job, parameter):
    return inspect.signature(job).parameters[parameter].default


class TestTreeModels:
    @pytest.mark.parametrize("rows", [1_000, 10**9])
    @pytest.mark.parametrize(
        ("job", "parameter", "trees", "leaf_rows", "weights"),
        [
            (training.random_forest_holdout, "classifier", 300, 2, (0.625, 2.5)),
            (training.cv_feature_importance, "forest", 100, 1, (1, 1)),
            (training.select_features, "forest", 100, 1, (1, 1)),
        ],
    )
    def test_forest_params_are_independent_of_row_count(
        self, spark, rows, job, parameter, trees, leaf_rows, weights
    ):
        forest = get_parameter_default(job, parameter)
        sizes = ClassSizes(4 * rows // 5, rows // 5)
        with mock.patch.object(
            RandomForestClassifier, "fit", lambda estimator, dataset: estimator
        ):
            subforests = forest.fit(spark.range(1).toDF("label"), sizes)
        assert sum(rf.getNumTrees() for rf in subforests) == trees
        assert [rf.getSeed() for rf in subforests] == [
            42 + i * 2**32 for i in range(forest.max_groves)
        ]
        assert {
            (rf.getMaxDepth(), rf.getMinInstancesPerNode()) for rf in subforests
        } == {(30, leaf_rows)}
        assert {rf.getWeightCol() for rf in subforests} == {
            "weight"
        } and forest.class_weights(sizes) == weights

    @pytest.mark.parametrize(
        ("job", "share", "weight"),
        [
            (training.gradient_boosting_holdout, 0.8, 4),
            (training.quick_start_model, 1.0, 7.3),
        ],
    )
    def test_boosting_default_params(self, spark, job, share, weight):
        boosting = get_parameter_default(job, "classifier")
        expected = {
            "maxIter": 300,
            "maxDepth": 6,
            "stepSize": 0.05,
            "seed": 42,
            "weightCol": "weight",
        }
        expected |= {"subsamplingRate": share, "featureSubsetStrategy": str(share)}
        assert {
            name: boosting.estimator().getOrDefault(name) for name in expected
        } == expected
        assert boosting.class_weights(ClassSizes(80, 20)) == (1, weight)

    def test_max_fit_rows_preserves_class_proportions_and_weights(self, awkward_rows):
        training_set = TrainingSet.prepare(awkward_rows, Preprocessor(["age"]))
        with mock.patch.object(Forest, "fit") as mock_fit:
            training_set.fit(Forest(max_fit_rows=50))
        positives = round(50 * training_set.sizes.positives / training_set.sizes.rows)
        negative_weight, positive_weight = training_set.sizes.balanced_weights
        counts = mock_fit.call_args.args[0].groupBy("label", "weight").count().collect()
        assert sorted(map(tuple, counts)) == [
            (0, negative_weight, 50 - positives),
            (1, positive_weight, positives),
        ]

    @pytest.mark.parametrize(
        ("job", "small"),
        [
            (
                training.random_forest_holdout,
                {"trees": 30, "max_depth": 8, "max_groves": 2, "max_fit_rows": 7000},
            ),
            (
                training.gradient_boosting_holdout,
                {"rounds": 10, "max_depth": 3, "learning_rate": 0.3},
            ),
            (
                training.quick_start_model,
                {"rounds": 10, "max_depth": 3, "learning_rate": 0.3},
            ),
        ],
    )
    def test_small_model_scores_every_labelled_row_and_generalizes(
        self, spark, sample_dir, empty_dir, job, small
    ):
        scored = as_pandas(
            job(
                spark,
                sample_dir,
                replace(get_parameter_default(job, "classifier"), **small),
            )
        )
        labelled = run_sql(
            f"SELECT applicant_id FROM {LATEST_APPLICATIONS} WHERE defaut_paiement IN (0, 1)",
            sample_dir,
        )
        assert len(scored) == len(
            build_form_vectors(sample_dir)[1]
            if job is training.quick_start_model
            else labelled
        )
        assert (
            scored.probability.between(0, 1).all()
            and rank_sum_auc(scored[scored.split == "test"]) >= 0.80
        )
        empty_df = job(spark, empty_dir)
        assert empty_df.columns == list(scored) and empty_df.isEmpty()


class TestOversampling:
    def test_smote_interpolates_between_nearest_defaulters(self, spark, data_dir):
        synthetic = as_pandas(training.smote_oversample(spark, data_dir))
        _, forms = build_form_vectors(data_dir)
        defaulters = forms.features[forms.defaut_paiement == 1].map(
            lambda vector: vector[:6]
        )
        points = np.stack(list(defaulters))
        num_copies = (forms.defaut_paiement == 0).sum() // len(defaulters) - 1
        expected_keys = [
            (base, copy_no)
            for base in sorted(defaulters.index)
            for copy_no in range(1, num_copies + 1)
        ]
        assert (
            num_copies >= 1
            and sorted(zip(synthetic.base_id, synthetic.copy_no, strict=True))
            == expected_keys
        )
        for row in synthetic.itertuples():
            base, neighbour = defaulters[row.base_id], defaulters[row.neighbour_id]
            fifth_nearest = np.sort(np.linalg.norm(points - base, axis=1))[5]
            assert (
                row.neighbour_id != row.base_id
                and np.linalg.norm(neighbour - base) <= fifth_nearest + 1e-9
            )
            assert 0 <= row.gap <= 1 and np.allclose(
                row.features, base + row.gap * (neighbour - base)
            )

    def test_smote_is_independent_of_spatial_partitioning(
        self, spark, sample_dir, request
    ):
        single_cell_result = training.smote_oversample(spark, sample_dir).toArrow()
        request.getfixturevalue("as_if_large")
        assert_same_table(
            training.smote_oversample(spark, sample_dir),
            single_cell_result,
            tolerance=0,
        )

    def test_smote_is_empty_without_defaulters(self, spark, bare_dir):
        assert training.smote_oversample(spark, bare_dir).count() == 0

    def test_imbalance_handling_improves_recall(self, spark, sample_dir):
        results = as_pandas(
            training.compare_imbalance_handling(spark, sample_dir)
        ).set_index("strategy")
        assert sorted(results.index) == ["balanced", "none", "smote"]
        assert set(results.test_rows) == {
            math.ceil(len(build_form_vectors(sample_dir)[1]) / 5)
        }
        assert (
            results[["tp", "fp", "fn", "tn"]].sum(axis=1) == results.test_rows
        ).all()
        assert results.roc_auc.min() >= 0.80
        assert (
            results.recall["none"] + 0.2 < results.recall[["balanced", "smote"]].min()
        )


class TestExperiments:
    def test_each_labelled_applicant_is_in_one_fold(self, spark, awkward_dir):
        folds = training.stratified_folds(spark, awkward_dir).toArrow()
        query = f"SELECT applicant_id, defaut_paiement FROM {LATEST_APPLICATIONS} WHERE defaut_paiement IN (0, 1)"
        assert_same_table(folds.drop_columns("fold"), run_sql(query, awkward_dir))
        assert np.ptp(np.bincount(folds["fold"], minlength=5)) <= 1

    def test_cross_validation_meets_target_auc(self, spark, sample_dir):
        folds = as_pandas(training.cross_validate_model(spark, sample_dir))
        assert sorted(folds.fold) == [0, 1, 2, 3, 4]
        assert np.ptp(folds.fold_rows) <= 1 and np.ptp(folds.fold_defaults) <= 1
        assert set(folds.total_rows) == {folds.fold_rows.sum()}
        assert folds.mean_auc.tolist() == pytest.approx([folds.roc_auc.mean()] * 5)
        assert folds.std_auc.tolist() == pytest.approx([folds.roc_auc.std(ddof=0)] * 5)
        assert (
            folds.meets_target.all()
            and folds.mean_auc[0] >= 0.80
            and folds.std_auc[0] < 0.05
        )

    def test_validation_fold_does_not_leak_into_training(self, awkward_rows):
        # The labels in awkward_rows are random; a deep forest would reach an AUC near 1 on its own training rows.
        assert (
            experiments.cross_validate(awkward_rows, Forest(trees=11)).first().mean_auc
            < 0.7
        )

    @pytest.mark.parametrize(
        "size",
        [{"trees": 9, "max_depth": 6}, pytest.param({}, marks=pytest.mark.slow)],
        ids=SIZES,
    )
    def test_known_predictive_features_rank_high_and_are_selected(
        self, spark, sample_dir, size
    ):
        forest = replace(experiments.IMPORTANCE_FOREST, **size)
        ranking = as_pandas(training.cv_feature_importance(spark, sample_dir, forest))
        assert ranking.importance_rank.tolist() == list(range(1, 16))
        assert (
            ranking.mean_importance.is_monotonic_decreasing
            and 0 < ranking.mean_importance.sum() <= 1
        )
        assert {"ratio_endettement", "historique_credit"} <= set(ranking.slot_name[:5])

        selected = as_pandas(
            training.select_features(spark, sample_dir, forest)
        ).set_index("applicant_id")
        assert set(map(tuple, selected.slot_names)) == {tuple(ranking.slot_name)}
        features = as_pandas(load_labelled_features(spark, sample_dir)).set_index(
            "applicant_id"
        )
        raw = features.ratio_endettement[selected.index]
        imputed = raw.fillna(raw[selected.split == "train"].median())
        q1, median, q3 = imputed[selected.split == "train"].quantile([0.25, 0.5, 0.75])
        values = np.stack(list(selected.slot_values))[
            :, list(ranking.slot_name).index("ratio_endettement")
        ]
        assert values == pytest.approx((imputed.to_numpy() - median) / (q3 - q1))

    def test_each_strategy_imputes_from_its_own_training_rows(self, spark, sample_dir):
        results = as_pandas(
            training.compare_missing_value_handling(spark, sample_dir)
        ).set_index("strategy")
        df = with_split(load_labelled_features(spark, sample_dir))
        numeric = as_pandas(
            filter_splits(df, "train").select(*build_full_preprocessor(df).numbers)
        )
        assert results.train_rows[["median", "zero", "drop"]].tolist() == [
            *[len(numeric)] * 2,
            len(numeric.dropna()),
        ]
        assert results.fill_values["median"] == pytest.approx(
            numeric.median().to_numpy()
        )
        assert results.fill_values["drop"] == pytest.approx(
            numeric.dropna().median().to_numpy()
        )
        assert results.fill_values["zero"].tolist() == [0] * 30
        assert (
            set(results.test_rows) == {filter_splits(df, "test").count()}
            and results.roc_auc.min() >= 0.80
        )

    def test_validation_auc_does_not_degrade_with_more_training_data(
        self, spark, sample_dir
    ):
        curve = as_pandas(training.learning_curve(spark, sample_dir)).set_index(
            "size_pct"
        )
        fit_rows = curve.train_rows[100]
        assert curve.train_rows.to_dict() == {
            pct: math.ceil(fit_rows * pct / 100) for pct in (10, 25, 50, 75, 100)
        }
        assert curve.validation_auc[100] >= max(0.80, curve.validation_auc[10] - 0.01)
        assert curve.train_auc[10] > curve.train_auc[100]

    def test_learning_curve_auc_is_null_without_defaulters(self, spark, bare_dir):
        curve = training.learning_curve(spark, bare_dir).collect()
        assert [(row.train_auc, row.validation_auc) for row in curve] == [
            (None, None)
        ] * 5
