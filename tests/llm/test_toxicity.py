"""Tests for the bidirectional GRU and the toxicity classifier trained on document-level labels."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.gru import BidirectionalGRU
from riskloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from riskloom.llm.window_classifier import WindowClassifier
from riskloom.operators.columns import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_corpus_with_edge_case_ids,
    generate_text,
)

# Synthetic placeholders for real insults.
INSULTS = ("grobnik", "quaxwit", "flubhead")


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 120).split()
    for _ in range(2):
        words.insert(
            rng.randrange(120),
            rng.choice(INSULTS) + rng.choice(["", "s", "ish", "ery"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        generate_toxic_text(seed) if seed % 5 == 0 else generate_text(seed, 120)
        for seed in range(300)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(302)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    return make_corpus(spark, [*texts, None, ""]), create_local_df(
        spark, labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGRU(
        *(
            rng.normal(0, 0.5, array.shape)
            for array in BidirectionalGRU.random(3, 2, rng)
        )
    )
    embeddings = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1]
    weights = rng.normal(size=3)
    gradients, d_embeddings = network.backward(
        network.forward(embeddings, mask)[1], weights
    )
    for array, gradient in zip(
        (*network, embeddings), (*gradients, d_embeddings), strict=True
    ):
        for index in np.ndindex(array.shape):
            base_loss = network.forward(embeddings, mask)[0] @ weights
            array[index] += 1e-7
            numerical_gradient = (
                network.forward(embeddings, mask)[0] @ weights - base_loss
            ) / 1e-7
            array[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-5)


def test_padding_does_not_affect_gru_output():
    rng = np.random.default_rng(0)
    network = BidirectionalGRU.random(3, 4, rng)
    embeddings = rng.normal(size=(6, 1, 3))
    padded_output, _ = network.forward(embeddings, np.arange(6)[:, None] < 2)
    assert padded_output == pytest.approx(
        network.forward(embeddings[:2], np.ones((2, 1), bool))[0]
    )


def test_classifies_held_out_texts(model):
    assert (
        model.score(pa.array([generate_toxic_text(seed) for seed in range(1000, 1100)]))
        >= 0.5
    ).mean() >= 0.97
    assert (
        model.score(pa.array([generate_text(seed, 400) for seed in range(2000, 2100)]))
        < 0.5
    ).all()


def test_detects_unseen_spelling_variants_anywhere_in_long_text(model):
    words = generate_text("long", 5000).split()
    positions = (0, 79, 80, 95, 96, 2500, 5000)
    texts = [
        " ".join([*words[:position], "GROBNIKKEN!", "Quaxwitted", *words[position:]])
        for position in positions
    ]
    assert (model.score(pa.array([*texts, " ".join(words)])) >= 0.5).tolist() == [
        True
    ] * len(positions) + [False]


def test_scores_edge_case_texts_and_filters_rows_independently(spark, model):
    scores = collect_by_id(
        make_corpus(spark, EDGE_CASE_TEXTS, partitions=8).withColumn(
            "score", score_toxicity(model)
        )
    )
    assert [scores[doc_id]["score"] for doc_id in range(3)] == [0, 0, 0]
    assert all(0 <= row["score"] < 0.5 for row in scores.values())
    docs = make_corpus_with_edge_case_ids(spark, generate_toxic_text(0))
    assert drop_toxic(docs, model).collect() == docs.filter("text IS NULL").collect()
    assert drop_toxic(make_corpus(spark, []), model).isEmpty()


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs, labels = training
    with mock.patch.object(WindowClassifier, "fit") as mock_fit:
        for partitioned_df in (docs, docs.repartition(5)):
            train_toxicity_model(partitioned_df, labels, max_texts_per_class=10)
        train_toxicity_model(docs, labels, max_bytes_per_class=3000)
    (texts, is_toxic), (repartitioned_texts, _), (byte_limited_texts, _) = (
        call.args[:2] for call in mock_fit.call_args_list
    )
    assert texts == repartitioned_texts and len(texts) == 20 and is_toxic.sum() == 10
    assert (
        4000
        < sum(len(text.encode()) for text in byte_limited_texts.to_pylist())
        <= 6000
    )


def test_model_trained_without_labelled_texts_predicts_non_toxic(spark, training):
    assert (
        train_toxicity_model(make_corpus(spark, []), training[1]).score(
            pa.array([generate_toxic_text(0)])
        )
        < 0.5
    )
