"""Tests for text quality statistics and decision list learning."""

import random

from pyspark.sql import functions as F

from riskloom.llm.decision_list import (
    Condition,
    DecisionList,
    Rule,
    learn_decision_list,
)
from riskloom.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from riskloom.operators.columns import create_local_df
from tests.helpers import get_executed_plan, collect_rows
from tests.llm.samples import (
    collect_by_id,
    make_corpus,
    make_corpus_with_edge_case_ids,
    generate_text,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_statistics_match_expected_counts(spark):
    cases = {
        None: (0, 0, 0, 0, 0),
        "": (0, 0, 0, 0, 0),
        " \n \n\x0b": (0, 0, 0, 0, 0),
        "é😀 x <#>": (2, 7, 3, 0, 0),
        "a\na\nA\na \n\n\na": (5, 5, 0, 2, 0),
        "a b c x a\tb\nc": (7, 7, 0, 0, 6),
        "la la la": (3, 6, 0, 0, 0),
        "la la la la x": (5, 9, 0, 0, 4),
        "la " * 50_000: (50_000, 100_000, 0, 0, 50_000),
    }
    actual_df = (
        compute_text_statistics(make_corpus(spark, list(cases)))
        .orderBy("doc_id")
        .select(*COUNT_COLUMNS)
    )
    assert collect_rows(actual_df) == list(cases.values())


def test_base_rules_at_threshold_boundaries(spark):
    distinct_words = [f"w{index}" for index in range(50)]
    word_lists = [
        distinct_words[:49],
        distinct_words,
        ["la"] * 25 + distinct_words[:25],
        ["la"] * 26 + distinct_words[:24],
    ]
    rows_by_id = collect_by_id(
        apply_quality_rules(
            compute_text_statistics(make_corpus(spark, map(" ".join, word_lists))),
            DecisionList(()),
        )
    )
    assert [rows_by_id[doc_id]["kept"] for doc_id in range(4)] == [
        False,
        True,
        True,
        False,
    ]


def test_quality_rules_avoid_udfs_and_shuffles_and_preserve_edge_case_rows(spark):
    docs = make_corpus_with_edge_case_ids(spark, "a b")
    rules = DecisionList((Rule((Condition("n_words", True, 1.0),)),))
    result_df = apply_quality_rules(
        compute_text_statistics(docs.withColumn("words", F.lit(0))), rules
    )
    assert not any(
        node in get_executed_plan(result_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert [row.rule for row in result_df.collect()] == ["n_words > 1.0"] * 3 + [
        None
    ] + ["n_words > 1.0"] * 2


def test_sequential_covering_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = random.Random(0)
    points = [
        (
            rng.random(),
            rng.uniform(-5, 5),
            rng.choice([rng.random(), None, float("nan")]),
        )
        for _ in range(6000)
    ]
    ground_truth = [
        (*point, point[0] > 0.6 and point[1] <= -1 or point[0] <= 0.1)
        for point in points
    ]
    noisy_rows = [
        (*row[:3], row[3] != (rng.random() < 0.03)) for row in ground_truth[:4000]
    ]
    schema = "x double, y double, noise double, bad boolean"
    model = learn_decision_list(
        create_local_df(spark, noisy_rows, schema).coalesce(2),
        ["x", "y", "noise"],
        F.col("bad"),
    )
    misclassified_df = create_local_df(spark, ground_truth[4000:], schema).filter(
        model.first_match().isNotNull() != F.col("bad")
    )
    assert misclassified_df.count() < 0.02 * 2000
    assert {
        frozenset(condition[:2] for condition in rule.conditions)
        for rule in model.rules[:2]
    } == {
        frozenset({("x", True), ("y", False)}),
        frozenset({("x", False)}),
    }


def test_learned_rules_reject_unlabelled_low_quality_documents(spark):
    texts = [
        generate_text(seed, 60).replace(" ", "### " if seed % 4 == 0 else " ")
        for seed in range(120)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)] + [
        (0, 1),
        (None, 0),
        (81, None),
    ]
    statistics_df = compute_text_statistics(make_corpus(spark, texts))
    rules = learn_quality_rules(
        statistics_df, create_local_df(spark, labels, "doc_id long, quality int")
    )
    rows_by_id = collect_by_id(apply_quality_rules(statistics_df, rules))
    assert [doc_id for doc_id in range(120) if not rows_by_id[doc_id]["kept"]] == list(
        range(0, 120, 4)
    )


def test_empty_or_single_class_training_data_yields_no_rules(spark):
    labels = create_local_df(
        spark, [(doc_id, 0) for doc_id in range(9)], "doc_id long, quality int"
    )
    for texts in ([], [generate_text(seed, 60) for seed in range(9)]):
        assert learn_quality_rules(
            compute_text_statistics(make_corpus(spark, texts)), labels
        ) == DecisionList(())
