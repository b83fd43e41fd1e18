"""Test features, distributions and the backtest against hand-calculated values. All rows are synthetic."""

import math

from riskloom.credit.features import derive_features
from riskloom.credit.rules import backtest_thresholds
from riskloom.operators.columns import create_local_df
from riskloom.operators.distributions import (
    automatic_histograms,
    class_density,
    class_histogram,
)
from riskloom.sources.schemas import CLEANED_SCHEMA, DERIVED_COLUMNS
from tests.helpers import assert_same_rows, collect_rows


def make_labelled_values(spark, negatives, positives):
    return create_local_df(
        spark,
        [*((x, 0) for x in negatives), *((x, 1) for x in positives)],
        "x double, y int",
    )


def test_derived_features(spark):
    base_row = {
        "historique_credit": 600.0,
        "ratio_endettement": 1.5,
        "revenu_mensuel_xaf": 200.0,
        "volume_entrant_xaf": 300.0,
        "volume_sortant_xaf": 100.0,
        "regularite_score": 10.0,
        "anciennete_compte_mois": 7,
        "total_retards": 6,
        "nb_credit": 4,
        "avg_credit_xaf": 250.0,
        "total_montant_xaf": 1000.0,
        "jours_depuis_dernier_credit": 9,
    }
    zero_denominator_row = base_row | {
        "revenu_mensuel_xaf": 0.0,
        "volume_sortant_xaf": 0.0,
        "ratio_endettement": 1.0,
    }
    df = spark.createDataFrame([base_row, zero_denominator_row, {}], CLEANED_SCHEMA)
    expected = [
        (
            False,
            200.0,
            3.0,
            400.0,
            2.0,
            10 * math.log(8),
            1.5,
            1.25,
            5.0,
            math.log(201),
            0.1,
            1,
        ),
        (
            False,
            300.0,
            None,
            300.0,
            None,
            10 * math.log(8),
            1.5,
            None,
            None,
            0.0,
            0.1,
            0,
        ),
        (True, *[None] * 10, 0),
    ]
    assert_same_rows(
        collect_rows(derive_features(df).select(*DERIVED_COLUMNS)), expected
    )


def test_histogram_integrates_to_one_per_class_and_includes_max_in_last_bin(spark):
    histogram_df = class_histogram(
        make_labelled_values(spark, [0, 1, 1, 2], [4]), "x", "y", 2
    )
    expected = [
        (0, 0, 0, 2, 3, 0.375),
        (0, 1, 2, 2, 1, 0.125),
        (1, 0, 0, 2, 0, 0),
        (1, 1, 2, 2, 1, 0.5),
    ]
    assert sorted(collect_rows(histogram_df)) == expected


def test_kernel_density_of_two_points(spark):
    # Scott's rule: bandwidth = stddev / n**(1/5), with sample stddev = sqrt(2) and n = 2.
    bandwidth = 2**0.3
    kernel_values = [
        math.exp(-0.5 * (distance / bandwidth) ** 2)
        / (bandwidth * math.sqrt(2 * math.pi))
        for distance in range(3)
    ]
    edge_density = (kernel_values[0] + kernel_values[2]) / 2
    expected = [
        (0, 0, 0.0, bandwidth, edge_density),
        (0, 1, 1.0, bandwidth, kernel_values[1]),
        (0, 2, 2.0, bandwidth, edge_density),
    ]
    assert_same_rows(
        collect_rows(
            class_density(make_labelled_values(spark, [0, 2], [1]), "x", "y", 3)
        ),
        expected,
    )


def test_automatic_binning_uses_sturges_when_it_yields_more_bins(spark):
    # For eight values, Sturges' rule gives 4 bins; the Freedman-Diaconis rule gives 3 with an IQR of 3.5.
    histogram_df = automatic_histograms(
        make_labelled_values(spark, [0, 1, 2, 3, 4], [5, 6, 8]), ["x"], "y"
    )
    counts = {(0, 0): 2, (0, 1): 2, (0, 2): 1, (1, 2): 1, (1, 3): 2}
    assert sorted(collect_rows(histogram_df)) == [
        ("x", label, bin_index, 2 * bin_index, 2, count, count / 16)
        for (label, bin_index), count in counts.items()
    ]


def test_backtest_applies_inclusive_threshold_and_knockout_rules(spark):
    applicants = [
        (30, 0.2, 499.9, 0),
        (30, 1.0, 500.0, 1),
        (30, 0.2, 700.0, 0),
        (17, 0.2, 800.0, 0),
        (30, 1.1, 800.0, 1),
    ]
    schema = "age long, ratio_endettement double, historique_credit double, defaut_paiement int"
    lenders_df = create_local_df(
        spark,
        [("A", 500), ("B", 501), ("C", 900)],
        "partenaire_id string, seuil_score long",
    )
    expected = [
        ("A", 500, 2, 1, 0.4, 0.5),
        ("B", 501, 1, 0, 0.2, 0.0),
        ("C", 900, 0, 0, 0.0, None),
    ]
    assert (
        sorted(
            collect_rows(
                backtest_thresholds(
                    create_local_df(spark, applicants, schema), lenders_df
                )
            )
        )
        == expected
    )
