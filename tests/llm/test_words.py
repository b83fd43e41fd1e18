"""Tests for batched word tokenization, shingling and sliding-window hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import chunk_by_size
from riskloom.llm.hashing import minimizers, window_hashes
from riskloom.llm.words import (
    split_normalized_words,
    split_lowercase_words,
    overlap,
    build_shingle_sets,
    word_spans,
)
from tests.llm.samples import build_shingles, split_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉ😀 \n\x0b\x1c \x00", max_size=40), min_size=1, max_size=5
)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_spans_match_regex_tokenization(texts):
    batch = pa.array(["skipped", *texts], pa.string())[1:]
    words, (starts, ends) = split_lowercase_words(batch), word_spans(batch)
    expected = [(text, word) for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == [
        word for _, word in expected
    ]
    for (text, word), start, end in zip(expected, starts, ends, strict=True):
        assert text.encode()[start:end].lower() == word.encode()


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_hashed_shingle_overlap_matches_set_intersection(texts, width):
    hashed_shingles = build_shingle_sets(
        split_lowercase_words(pa.array(texts, pa.string())), width
    ).each()
    raw_shingles = [build_shingles(split_words(text), width) for text in texts]
    assert [overlap(a, b) for a in hashed_shingles for b in hashed_shingles] == [
        len(a & b) for a in raw_shingles for b in raw_shingles
    ]


def test_normalized_words_ignore_case_and_punctuation():
    words = split_normalized_words(pa.array(["«École», | X-1!"]))
    assert words.vocabulary.take(words.codes).to_pylist() == ["école", "x1"]


@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 9), st.integers(1, 9))
@settings(deadline=None)
def test_equal_windows_have_equal_hashes_and_minimizers_pick_leftmost_minimum(
    values, width, span
):
    hashes = window_hashes(np.array(values, np.uint8), width)
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    expected = [
        start + np.argmin(hashes[start : start + span] >> 32)
        for start in range(len(hashes) - span + 1)
    ]
    assert minimizers(hashes, span).tolist() == expected


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([3, 3, 0, 20, 5, 2]), 6)) == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]
