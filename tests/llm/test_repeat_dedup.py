"""Tests for maximal repeat detection with an enhanced suffix array and exact substring deduplication."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.repeat_dedup import mark_repeats, remove_repeats, repeat_groups
from riskloom.llm.spans import remaining_bytes, remaining_text
from riskloom.llm.suffix_array import find_maximal_repeats
from tests.helpers import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_corpus_with_edge_case_ids,
    apply_random_edits,
    get_segments_outside_spans,
    generate_text,
    find_repeated_spans,
)

STRINGS = st.lists(
    st.lists(st.sampled_from([0, 0, 0, 97, 255]), min_size=9, max_size=24).map(bytes),
    min_size=1,
)


def brute_force_maximal_repeats(strings, copy_counts, min_length):
    occurrences_by_substring = defaultdict(list)
    for string_id, string in enumerate(strings):
        for copy_id in range(copy_counts[string_id]):
            for start in range(len(string)):
                for end in range(start + min_length, len(string) + 1):
                    left_context, right_context = string[start - 1 : start] or (
                        string_id,
                        copy_id,
                    ), string[end : end + 1] or (string_id, copy_id)
                    occurrences_by_substring[string[start:end]].append(
                        ((string_id, start), left_context, right_context)
                    )
    return sorted(
        (len(substring), sorted({position for position, _, _ in occurrences}))
        for substring, occurrences in occurrences_by_substring.items()
        if len({left_context for _, left_context, _ in occurrences}) > 1
        and len({right_context for _, _, right_context in occurrences}) > 1
    )


@given(STRINGS, st.integers(1, 9), st.randoms())
@settings(deadline=None)
def test_finds_all_maximal_repeats_and_their_occurrences(strings, min_length, rng):
    copy_counts = [rng.choice([1, 1, 2]) for _ in strings]
    data = np.frombuffer(b"".join(strings), np.uint8)
    lengths = np.array([len(string) for string in strings])
    repeats = find_maximal_repeats(data, lengths, np.array(copy_counts), min_length)
    positions = iter(
        zip(repeats.strings.tolist(), repeats.offsets.tolist(), strict=True)
    )
    actual = [
        (length, sorted(next(positions) for _ in range(n_occurrences)))
        for length, n_occurrences in zip(*repeats[:2], strict=True)
    ]
    assert sorted(actual) == brute_force_maximal_repeats(
        strings, copy_counts, min_length
    )


def assert_matches_brute_force(spark, texts, min_length, shard_suffixes):
    marked_df = mark_repeats(make_corpus(spark, texts), min_length, shard_suffixes)
    rows_by_id = collect_by_id(
        marked_df.withColumns({"bytes": remaining_bytes(), "rest": remaining_text()})
    )
    for doc_id, spans in find_repeated_spans(
        dict(enumerate(texts)), min_length
    ).items():
        segments = get_segments_outside_spans(texts[doc_id], spans)
        assert rows_by_id[doc_id]["removed_spans"] == spans
        assert rows_by_id[doc_id]["bytes"] == b"".join(segments)
        assert rows_by_id[doc_id]["rest"] == (
            texts[doc_id]
            and "".join(segment.decode(errors="ignore") for segment in segments)
        )


@pytest.mark.parametrize("shard_suffixes", [200_000, 300])
def test_removed_spans_match_brute_force(spark, shard_suffixes):
    passage = generate_text("passage", 40)
    long_text = generate_text("long", 20_000)
    min_length_text = "".join(random.Random(0).choices("abcdefgh", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        apply_random_edits(long_text[:9000], 30, 0),
        *[generate_text("copy", 50)] * 30,
    ]
    texts += [
        f"{generate_text(seed, seed)} {passage} {generate_text(-seed, 20)}"
        for seed in range(40)
    ]
    texts += [
        f"<{min_length_text}>",
        min_length_text[:99],
        min_length_text[:50],
        min_length_text[50:],
        min_length_text,
        f"é{min_length_text}é",
        f"©{min_length_text}è",
    ]
    assert_matches_brute_force(spark, texts, 100, shard_suffixes)


def test_dense_overlapping_repeats_with_skewed_anchors(spark, as_if_large):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, 13, 400)


def test_long_repeat_forms_single_group_with_all_occurrences(spark):
    text = "".join(random.Random(0).choices("abcdefgh", k=1000))
    groups_df = repeat_groups(
        make_corpus(spark, [f"1{text}2", text, text, f"33{text}4{text}5"])
    )
    positions = [(0, 1), (1, 0), (2, 0), (3, 2), (3, 1003)]
    assert sorted(collect_rows(groups_df)) == [
        (0, 1, 1000, 5, *position) for position in positions
    ]


def test_remove_repeats_preserves_schema_and_drops_emptied_documents(spark):
    text = generate_text(1, 40)
    docs = make_corpus_with_edge_case_ids(spark, text).withColumn("n_chars", F.lit(0))
    docs = docs.withColumn(
        "text", F.concat("text", F.when(F.col("doc_id") == 2, " énd").otherwise(""))
    )
    deduplicated_df = remove_repeats(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(collect_rows(deduplicated_df)) == [
        (-7, text, *range(9), 0),
        (2, " énd", *range(9), 4),
    ]


def test_remove_repeats_handles_empty_input(spark):
    assert remove_repeats(make_corpus(spark, [])).isEmpty()
