"""Tests for the log-frequency Bloom filter and the n-gram language model backed by it."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom import workspace
from riskloom.llm import language_model
from riskloom.llm.frequency_filter import (
    MAX_LEVEL,
    FrequencyFilter,
    build_block,
    quantise,
    dequantise,
)
from riskloom.llm.language_model import (
    CONTEXT_WEIGHT,
    score_documents,
    train_language_model,
)
from tests.helpers import assert_same_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_corpus_with_edge_case_ids,
    generate_text,
    split_words,
)


def generate_markov_text(seed, length):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, words = random.Random(seed), [0]
    for _ in range(length):
        words.append((7 * words[-1] + rng.randrange(3)) % 50)
    return " ".join(f"w{word}" for word in words)


TRAINING = [
    *EDGE_CASE_TEXTS,
    generate_markov_text("long", 20_000),
    generate_text(0, 500),
    *(generate_markov_text(seed, 60) for seed in range(40)),
]
FLUENT_TEXT = generate_markov_text("held out", 200)
TEXTS_TO_SCORE = [
    FLUENT_TEXT,
    " ".join(random.Random(0).sample(FLUENT_TEXT.split(), 201)),
    "never seen",
    generate_text(1, 100),
    *TRAINING,
]


def is_training_doc():
    return F.col("doc_id") >= len(TEXTS_TO_SCORE) - len(TRAINING)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_corpus(spark, TRAINING))


@pytest.fixture(scope="module")
def scores(spark, model):
    return score_documents(
        make_corpus(spark, TEXTS_TO_SCORE), model, in_training=is_training_doc()
    )


def test_frequency_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = rng.zipf(1.8, 40_000) - 1
    block = build_block(keys, counts)
    level_errors = FrequencyFilter(block, np.array([len(block)])).levels(
        keys, np.full(40_000, MAX_LEVEL)
    ) - quantise(counts)
    assert level_errors.min() == 0 and (level_errors > 0).mean() < 0.02
    assert block.nbytes < 6 * np.count_nonzero(counts)


def test_quantisation_error_is_within_25_percent():
    counts = np.array([*range(2000), 10**12])
    assert dequantise(quantise(counts)) == pytest.approx(counts, rel=0.25)


def test_unigram_baseline_uses_exact_counts(model, scores):
    counts = Counter(token for text in TRAINING for token in [*split_words(text), None])
    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for doc_id, row in collect_by_id(scores).items():
        tokens = [*split_words(TEXTS_TO_SCORE[doc_id]), None]
        expected_score = sum(
            math.log10(
                (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
            )
            for token in tokens
        )
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["base_score"] == pytest.approx(expected_score, rel=1e-11)


def test_scores_approximate_reference_implementation(scores):
    def extract_ngrams(text):
        tokens = (None, *split_words(text), None)
        return [
            [tokens[end - n : end] for n in (1, 2, 3) if n <= end]
            for end in range(2, len(tokens) + 1)
        ]

    counts = Counter(
        ngram
        for text in TRAINING
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    )
    quantised_counts = Counter(
        {ngram: dequantise(quantise(count)) for ngram, count in counts.items()}
    )
    leave_one_out_counts = quantised_counts - Counter(quantised_counts.keys())
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    for doc_id, row in collect_by_id(scores).items():
        expected_score = 0
        ngram_counts = (
            leave_one_out_counts
            if TEXTS_TO_SCORE[doc_id] in TRAINING
            else quantised_counts
        )
        for unigram, *higher_order_ngrams in extract_ngrams(TEXTS_TO_SCORE[doc_id]):
            probability = (
                ngram_counts[unigram] + len(unigram_counts) / (len(unigram_counts) + 1)
            ) / (sum(unigram_counts) + len(unigram_counts))
            for ngram in higher_order_ngrams:
                if ngram_counts[ngram[:-1]]:
                    probability += CONTEXT_WEIGHT * (
                        ngram_counts[ngram] / ngram_counts[ngram[:-1]] - probability
                    )
            expected_score += math.log10(probability)
        assert row["score"] == pytest.approx(expected_score, rel=0.02)


def test_held_out_text_scores_above_shuffled_text_and_baseline(scores):
    fluent, shuffled = (collect_by_id(scores)[doc_id] for doc_id in (0, 1))
    assert (
        fluent["score"] > fluent["base_score"] == pytest.approx(shuffled["base_score"])
    )
    assert fluent["score"] > 0.5 * shuffled["score"]


def test_singleton_ngrams_score_above_unseen_ngrams(spark, model):
    counts = Counter(word for text in TRAINING for word in split_words(text))
    words = split_words(generate_text(0, 500))
    singleton_trigram = next(
        trigram
        for trigram in zip(words, words[1:], words[2:])
        if all(counts[word] == 1 for word in trigram)
    )
    rows_by_id = collect_by_id(
        score_documents(
            make_corpus(
                spark,
                [
                    " ".join(singleton_trigram),
                    " ".join(singleton_trigram[::-1]),
                    "not ever seen",
                ],
            ),
            model,
        )
    )
    original_score, reversed_score, unseen_score = (
        rows_by_id[doc_id]["score"] for doc_id in range(3)
    )
    assert original_score > reversed_score + 3 and reversed_score > unseen_score


def test_scores_are_unchanged_with_broadcast_disabled(
    spark, model, scores, as_if_large
):
    docs = make_corpus(spark, TEXTS_TO_SCORE)
    actual_df = score_documents(
        docs,
        model,
        max_broadcast_bytes=0,
        max_broadcast_words=1,
        in_training=is_training_doc(),
    )
    assert_same_table(actual_df, scores)


def test_non_broadcast_scoring_does_not_materialize_a_row_per_ngram(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_TOKENS_PER_BLOCK", 5_000)
    docs = make_corpus(spark, TEXTS_TO_SCORE)
    model = train_language_model(make_corpus(spark, TRAINING))
    expected_df = score_documents(docs, model, in_training=is_training_doc())
    original_write = workspace._write_scratch
    row_counts = []

    def write_and_count(*args):
        path = original_write(*args)
        row_counts.append(pq.read_table(path).num_rows)
        return path

    monkeypatch.setattr(language_model, "PORTION_BYTES", 10_000)
    monkeypatch.setattr(workspace, "_write_scratch", write_and_count)
    assert_same_table(
        score_documents(
            docs, model, max_broadcast_bytes=0, in_training=is_training_doc()
        ),
        expected_df,
    )
    assert model.blocks > 1 and max(row_counts) < model.tokens / 100


def test_handles_edge_case_ids_and_empty_input(spark, model):
    untrained_scores_df = score_documents(
        make_corpus_with_edge_case_ids(spark, "a b"),
        train_language_model(make_corpus(spark, [])),
    )
    assert sorted(map(tuple, untrained_scores_df.collect())) == [
        (doc_id, 3, 0, 0.0, 0.0) for doc_id in (-7, 2, 2**40)
    ]
    assert score_documents(make_corpus(spark, []), model).isEmpty()
