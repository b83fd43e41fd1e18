"""Test the generic operators against NumPy, pandas and brute-force reference implementations."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import cells, encoding, metrics, neighbours, sampling, scaling
from riskloom.operators.asof import Measures, aggregate_as_of
from riskloom.operators.columns import create_local_df
from riskloom.operators.correlation import spearman
from riskloom.operators.joins import HotKeys, skew_join, many_to_many_join
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.ordering import with_row_number, with_running_totals
from riskloom.operators.profiling import count_duplicates
from riskloom.operators.quantiles import SortedColumns
from riskloom.session import spark_settings
from tests.helpers import as_pandas, assert_same_rows, collect_rows


def make_double_df(spark, **columns):
    doubles = (
        [None if value is None else float(value) for value in values]
        for values in columns.values()
    )
    rows = zip(*doubles, strict=True)
    return create_local_df(spark, rows, ", ".join(f"{name} double" for name in columns))


def make_skewed_keys(spark, num_rows=3000):
    """Return ``id`` and ``key`` columns, with one hot key in a third of the rows and nulls in a tenth of the rest."""
    key = F.when(F.col("id") % 3 == 0, -1).when(
        F.col("id") % 10 != 1, F.col("id") % 500
    )
    return spark.range(0, num_rows, numPartitions=4).withColumn("key", key)


def make_labelled_keys(spark, negatives, positives):
    return spark.range(negatives + positives).withColumn(
        "label", (F.col("id") >= negatives).cast("int")
    )


class TestQuantiles:
    @pytest.mark.parametrize("small_bin_rows", [0, 16_384])
    def test_quantiles_are_exact_across_distributions(self, spark, small_bin_rows):
        rng, size = np.random.default_rng(1), 4001
        columns = {
            "normal": rng.normal(size=size),
            "narrow": 1.7e9 + rng.random(size),
            "wide": rng.choice([-1, 1], size) * 10.0 ** rng.uniform(-320, 307, size),
            "tied": np.where(
                rng.random(size) < 0.4, 1.0, 1 + rng.normal(size=size) / 1000
            ),
            "adjacent": 1 + rng.integers(0, 3, size) * 2.0**-52,
        }
        probabilities = [0, 0.0001, 0.25, 0.5, 0.777, 1]
        actual = SortedColumns(
            make_double_df(spark, **columns), list(columns), small_bin_rows
        ).quantiles(probabilities)
        for name, values in columns.items():
            assert actual[name] == pytest.approx(
                np.quantile(values, probabilities), rel=1e-14, abs=0
            )

    def test_ignores_nulls_and_nans(self, spark):
        sorted_cols = SortedColumns(
            make_double_df(spark, x=[1, 2, 3, 10, None, math.nan], y=[None] * 6),
            ["y", "x"],
        )
        assert (sorted_cols.rows, sorted_cols.count("x"), sorted_cols.count("y")) == (
            6,
            4,
            0,
        )
        assert sorted_cols.quantiles([0.5]) == {"x": [2.5]}

    def test_robust_scales_match_median_imputed_column(self, spark):
        rng, size = np.random.default_rng(2), 14
        columns = {
            f"gaps_{nulls}": [*rng.normal(size=size - nulls), *[None] * nulls]
            for nulls in range(size)
        }
        scales = scaling.fit_robust_scales(
            make_double_df(spark, **columns), list(columns)
        )
        for name, values in columns.items():
            median = np.median([value for value in values if value is not None])
            q1, q3 = np.quantile(
                [median if value is None else value for value in values], [0.25, 0.75]
            )
            assert scales[name] == pytest.approx((median, (q3 - q1) or 1))


@pytest.mark.usefixtures("either_size")
class TestAtEitherSize:
    def test_rows_are_numbered_in_order(self, spark):
        numbered = as_pandas(
            with_row_number(
                make_skewed_keys(spark), [F.desc_nulls_last("key"), "id"], "row_no"
            )
        )
        assert numbered.row_no.tolist() == list(range(1, 3001))
        assert (
            numbered.id.tolist()
            == numbered.sort_values(["key", "id"], ascending=[False, True]).id.tolist()
        )

    def test_running_totals_accumulate_across_partitions(self, spark):
        df = spark.range(2000).withColumns(
            {"group": F.col("id") % 7 == 0, "amount": F.col("id") % 5}
        )
        totals = as_pandas(
            with_running_totals(df, "group", [F.desc("id")], ["amount"])
        ).sort_values("id", ascending=False)
        assert totals.amount_running.equals(totals.groupby("group").amount.cumsum())
        assert totals.amount_total.equals(
            totals.groupby("group").amount.transform("sum")
        )

    @pytest.mark.parametrize("how", ["left", "inner"])
    def test_skew_join_matches_plain_join(self, spark, how):
        left_df = make_skewed_keys(spark)
        right_df = spark.range(-1, 300).select(F.col("id").alias("key"), -F.col("id"))
        joined_df = skew_join(left_df, right_df, on=["key"], how=how, spread_by=["id"])
        assert_same_rows(
            collect_rows(joined_df), collect_rows(left_df.join(right_df, "key", how))
        )

    def test_many_to_many_join_handles_hot_keys_on_both_sides(self, spark):
        left_keys = [1] * 40 + [2] * 30 + [3, 4, None]
        right_keys = [1, 1] + [2] * 30 + [3] * 40 + [4, 5, None]
        left_df = create_local_df(spark, enumerate(left_keys), "a long, key long")
        right_df = create_local_df(spark, enumerate(right_keys), "b long, key long")
        joined_df = many_to_many_join(left_df, right_df, ["key"], "a", "b").select(
            "key", "a", "b"
        )
        assert_same_rows(
            collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
        )

    def test_aggregate_as_of_includes_only_strictly_earlier_facts(self, spark):
        rng = random.Random(3)
        timestamps = [
            None,
            *(datetime(2024, 1, 1) + timedelta(hours=8 * step) for step in range(20)),
        ]

        def generate_rows(count):
            return [
                (rng.choice([0, 1, rng.randrange(60)]), rng.choice(timestamps), i)
                for i in range(count)
            ]

        probes = generate_rows(200)
        facts = [
            (*fact, rng.choice([None, rng.randrange(100)]))
            for fact in generate_rows(300)
        ]
        result_df = aggregate_as_of(
            create_local_df(spark, probes, "key long, at timestamp_ntz, probe long"),
            create_local_df(
                spark, facts, "key long, at timestamp_ntz, amount long, peak long"
            ),
            "key",
            "at",
            Measures(sums=["amount"], maxima=["peak"]),
        )

        def get_expected_row(key, as_of, probe_id):
            prior_facts = [
                fact
                for fact in facts
                if fact[0] == key and as_of and fact[1] and fact[1] < as_of
            ]
            peak = max(
                (fact[3] for fact in prior_facts if fact[3] is not None), default=None
            )
            return (
                key,
                as_of,
                probe_id,
                sum(fact[2] for fact in prior_facts) if prior_facts else None,
                peak,
            )

        assert_same_rows(
            collect_rows(result_df), [get_expected_row(*probe) for probe in probes]
        )

    def test_nearest_neighbours_match_brute_force(self, spark):
        rng = np.random.default_rng(4)
        points = np.column_stack(
            [
                rng.normal(size=(1500, 3)),
                rng.integers(0, 3, 1500),
                rng.exponential(5, 1500) ** 2,
            ]
        )
        points[:500] = points[0]
        df = create_local_df(
            spark, enumerate(points.tolist()), "id long, point array<double>"
        )
        actual = nearest_neighbours(df, "id", "point", 5).collect()
        assert sorted(row.id for row in actual) == list(range(1500))
        for row in actual:
            distances = np.linalg.norm(points - points[row.id], axis=1)
            keys = [neighbour.key for neighbour in row.neighbours]
            assert len({row.id, *keys}) == 6
            assert distances[keys] == pytest.approx(np.sort(distances)[1:6], abs=1e-9)
            assert [row.point, *(n.vector for n in row.neighbours)] == points[
                [row.id, *keys]
            ].tolist()


class TestSkew:
    def test_detects_hot_keys(self, spark, as_if_large):
        df = make_skewed_keys(spark)
        assert {
            row.key for row in df.where(HotKeys(df, ["key"]).matches()).collect()
        } == {-1, None}

    def test_skew_join_splits_hot_key_across_partitions(self, spark, as_if_large):
        right_df = spark.range(-1, 500).withColumnRenamed("id", "key")
        with spark_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
            joined_df = skew_join(
                make_skewed_keys(spark, 9000), right_df, on=["key"], spread_by=["id"]
            )
            partition_sizes = Counter(
                collect_rows(joined_df.select(F.spark_partition_id()))
            )
        assert max(partition_sizes.values()) < 2 * 9000 / 16

    def test_row_number_splits_duplicate_keys_across_partitions(
        self, spark, as_if_large
    ):
        df = spark.range(0, 3000, numPartitions=12).select(F.lit("same").alias("key"))
        numbered = as_pandas(
            with_row_number(df, ["key"], "row_no").withColumn(
                "task", F.spark_partition_id()
            )
        )
        assert numbered.row_no.tolist() == list(range(1, 3001))
        assert numbered.task.value_counts().max() <= 1500

    def test_skew_join_rejects_join_type_unsafe_for_salting(self, spark):
        with pytest.raises(ValueError, match="full"):
            skew_join(spark.range(1), spark.range(1), on=["id"], how="full")

    def test_kd_tree_bounds_cell_size_for_near_duplicate_points(self):
        rng = np.random.default_rng(5)
        points = np.column_stack([rng.normal(size=(6000, 3)), rng.random(6000) * 1e-12])
        points[:2000, :3] = 0
        tree = cells.KDTree(points, least=6, most=100)
        cell_sizes = Counter(tree.cell_of(points)).values()
        assert 6 <= min(cell_sizes) and max(cell_sizes) <= 100
        assert (
            max(
                len(queries)
                for _, queries in tree.cells_within(
                    points, cells.enclosing_radii(points, 6)
                )
            )
            < 500
        )


class TestSampling:
    @pytest.mark.parametrize(
        "sizes", [(88, 12), (1001, 137), (3, 1), (7, 0), (0, 1), (0, 0)]
    )
    def test_stratified_split_has_exact_size_and_class_proportions(self, spark, sizes):
        df = make_labelled_keys(spark, *sizes)
        split_df = df.where(
            sampling.stratified_split_mask(df, "id", "label", Fraction(1, 5))
        )
        counts = Counter(row.label for row in split_df.collect())
        expected = math.ceil(sum(sizes) / 5)
        assert counts.total() == expected
        assert all(
            abs(counts[label] * sum(sizes) - expected * n) <= sum(sizes) / 2
            for label, n in enumerate(sizes)
        )

    @pytest.mark.parametrize("sizes", [(103, 14), (101, 11), (104, 9), (2, 2), (0, 6)])
    def test_fold_sizes_differ_by_at_most_one_row(self, spark, sizes):
        folds = as_pandas(
            sampling.stratified_folds(
                make_labelled_keys(spark, *sizes), "id", "label", 5
            )
        )
        for subset in (folds, folds[folds.label == 0], folds[folds.label == 1]):
            counts = np.bincount(subset.fold, minlength=5)
            assert len(counts) == 5 and np.ptp(counts) <= 1

    def test_subsets_are_nested_and_stratified(self, spark):
        subsets = as_pandas(
            sampling.nested_subsets(
                make_labelled_keys(spark, 871, 130), "id", "label", [10, 25, 75]
            )
        )
        for percent in (10, 25, 75, 100):
            subset = subsets[subsets.size_pct <= percent]
            assert len(subset) == math.ceil(1001 * percent / 100)
            assert abs(subset.label.sum() - len(subset) * 130 / 1001) <= 0.5

    def test_sampling_depends_on_seed_and_not_on_partitioning(self, spark):
        df = make_labelled_keys(spark, 900, 100)

        def run_sampling(input_df, seed):
            folds_df = sampling.stratified_folds(input_df, "id", "label", 5, seed)
            return sorted(collect_rows(folds_df)), sorted(
                collect_rows(sampling.sample_rows(input_df, "id", 50, seed))
            )

        assert run_sampling(df, 42) == run_sampling(
            df.orderBy(F.desc("id")).repartition(7), 42
        )
        assert all(
            a != b
            for a, b in zip(run_sampling(df, 42), run_sampling(df, 43), strict=True)
        )


def test_probability_metrics_handle_tied_scores(spark):
    rows = [("s", 0, 0.1), ("s", 0, 0.5), ("s", 1, 0.5), ("s", 1, 0.9)]
    scores_df = create_local_df(spark, rows, "g string, y int, p double")
    actual = metrics.probability_metrics(
        scores_df, "g", "p", "y", threshold=0.5
    ).first()
    assert actual.roc_auc == 0.875
    assert actual.average_precision == pytest.approx((1 + 2 / 3) / 2)
    assert (actual.tp, actual.fp, actual.fn, actual.tn) == (1, 0, 1, 2)
    assert (actual.precision, actual.recall, actual.f1) == pytest.approx(
        (1, 0.5, 2 / 3)
    )


def test_spearman_ranks_pairwise_complete_rows(spark):
    matrix = spearman(
        make_double_df(spark, x=[1, 2, 2, 4], y=[1, 3, 2, None]), ["x", "y"]
    )
    rho = math.sqrt(3) / 2
    assert_same_rows(
        collect_rows(matrix),
        [
            ("x", "x", 4, 1.0),
            ("x", "y", 3, rho),
            ("y", "x", 3, rho),
            ("y", "y", 3, 1.0),
        ],
    )


def test_dummy_encoding_rejects_too_many_levels(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_DUMMY_COLUMNS", 10)
    with pytest.raises(ValueError, match="too many"):
        encoding.dummy_levels(
            spark.range(11).select(F.col("id").cast("string")), ["id"]
        )


def test_multi_pass_partitioning_keeps_cells_small_and_neighbours_exact(
    spark, as_if_large, monkeypatch
):
    points = np.random.default_rng(0).lognormal(size=(3000, 3))
    df = create_local_df(
        spark, enumerate(points.tolist()), "key long, position array<double>"
    )
    monkeypatch.setattr(neighbours, "_MAX_CELLS_PER_DIVISION", 4)
    cell_sizes = np.bincount(neighbours.fit_kd_tree(df, 4).cell_of(points))
    assert 4 <= cell_sizes[cell_sizes > 0].min() and cell_sizes.max() < 150
    for row in nearest_neighbours(df.toDF("id", "point"), "id", "point", 3).collect():
        nearest = np.argsort(np.square(points - points[row.id]).sum(axis=1))[1:4]
        assert [neighbour.key for neighbour in row.neighbours] == nearest.tolist()


def test_only_identical_rows_count_as_duplicates(spark):
    df = create_local_df(
        spark, [("a", None), ("a", None), ("a", 1), ("b", 1)], "key string, value int"
    )
    assert (
        count_duplicates(df, "key"),
        count_duplicates(df.where("value = 1"), "key"),
    ) == ((4, 1), (2, 0))
