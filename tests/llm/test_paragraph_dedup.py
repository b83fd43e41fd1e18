"""Tests for paragraph- and passage-level deduplication."""

import random
from unittest import mock

from riskloom.llm import passages
from riskloom.llm.paragraph_dedup import mark_repeated_paragraphs
from riskloom.llm.spans import remaining_text
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_corpus_with_edge_case_ids,
    apply_random_edits,
    generate_text,
    build_shingles,
    cluster_by_jaccard,
    split_words,
)


def collect_deduplicated_texts(docs, **kwargs):
    marked_df = mark_repeated_paragraphs(docs, **kwargs)
    return {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(
            marked_df.withColumn("text", remaining_text())
        ).items()
    }


def test_line_dedup_matches_brute_force(spark):
    # Variants differ in length, so pairs straddle the similarity threshold. They are too short to match as passages.
    rng = random.Random(0)
    docs = [
        [generate_text(rng.randrange(25), rng.randint(4, 15)) for _ in range(2)]
        for _ in range(70)
    ]
    lines = {
        (doc_id, line_number): line
        for doc_id, doc in enumerate(docs)
        for line_number, line in enumerate(doc)
    }
    canonical_keys = cluster_by_jaccard(
        {
            key: build_shingles(split_words(line))
            for key, line in lines.items()
            if line.count(" ") >= 5
        }
    )
    expected_lines = {
        key: line if canonical_keys.get(key, key) == key else ""
        for key, line in lines.items()
    }
    actual = collect_deduplicated_texts(
        make_corpus(spark, map("\n".join, docs)), min_words=6, recall=0.99999
    )
    assert actual == {
        doc_id: f"{expected_lines[doc_id, 0]}\n{expected_lines[doc_id, 1]}"
        for doc_id in range(70)
    }


def test_removes_near_duplicates_and_copied_passages_and_preserves_unique_text(
    spark, as_if_large
):
    paragraph = generate_text("paragraph", 200)
    passage = " ".join(f"p{index}" for index in range(51))
    short_line = generate_text("s", 19)
    contexts = {
        100 + seed: (generate_text(seed, 90), generate_text(1000 + seed, 70 * seed))
        for seed in range(1, 31)
    }
    texts = dict(enumerate(EDGE_CASE_TEXTS[:-1])) | {
        key: f"{prefix} {passage} {suffix}"
        for key, (prefix, suffix) in contexts.items()
    }
    texts |= {
        50: f"{short_line}\nfirst\n{paragraph}\nagain\n{paragraph}",
        51: f"second\n{apply_random_edits(paragraph, 3, 0)}\nthird\n{short_line}",
        52: generate_text("long", 40_000),
    }
    actual = collect_deduplicated_texts(make_corpus(spark, texts))
    assert actual.pop(50) == f"{short_line}\nfirst\n{paragraph}\nagain\n"
    assert actual.pop(51) == f"second\n\nthird\n{short_line}"
    for doc_id, (before, after) in list(contexts.items())[1:]:
        text = actual.pop(doc_id)
        assert text.startswith(before) and text.endswith(after)
        assert not set(text.split()) & set(passage.split())
    assert actual == {doc_id: texts[doc_id] for doc_id in actual}


def make_numbered_words(prefix, count):
    return [f"{prefix}_{index}" for index in range(count)]


def embed_in_unique_text(doc_id, words):
    return " ".join(
        [
            *make_numbered_words(f"before{doc_id}", 150),
            " ".join(words),
            *make_numbered_words(f"after{doc_id}", 150),
        ]
    )


def test_fully_removes_short_and_edited_duplicates_and_keeps_dissimilar_passages(spark):
    # Each case: (passage length, words deleted mid-copy, words inserted mid-copy, whether the copy is removed).
    cases = [(length, 0, 0, length >= 20) for length in (19, 20, 25, 30, 40)]
    cases += [
        (51, 1, 1, True),
        (60, 1, 1, True),
        (39, 1, 1, True),
        (35, 0, 1, True),
        (60, 3, 0, True),
    ]
    cases += [(38, 1, 1, False), (34, 0, 1, False)]
    texts, expected = {}, {}
    for case_id, (length, n_deleted, n_inserted, is_duplicate) in enumerate(cases * 5):
        words = make_numbered_words(f"passage{case_id}", length)
        edited_words = [
            *words[: length // 2],
            *make_numbered_words("new", n_inserted),
            *words[length // 2 + n_deleted :],
        ]
        texts |= {
            case_id: embed_in_unique_text(case_id, words),
            1000 + case_id: embed_in_unique_text(1000 + case_id, edited_words),
        }
        expected |= {
            case_id: texts[case_id],
            1000
            + case_id: embed_in_unique_text(
                1000 + case_id, [] if is_duplicate else edited_words
            ),
        }
    first_passage = make_numbered_words("one", 200)
    second_passage = make_numbered_words("other", 200)
    texts[2000] = expected[2000] = embed_in_unique_text(
        2000, [*first_passage, *second_passage]
    )
    for doc_id, unique_words in {
        2001: make_numbered_words("own", 20),
        2002: ["\nheading\n"],
    }.items():
        texts[doc_id], expected[doc_id] = embed_in_unique_text(
            doc_id, [*first_passage, *unique_words, *second_passage]
        ), embed_in_unique_text(doc_id, ["", *unique_words, ""])
    assert collect_deduplicated_texts(make_corpus(spark, texts)) == expected


def test_removes_exact_repeats_with_periodic_text_or_earlier_partial_matches(spark):
    passage = make_numbered_words("passage", 55)
    repeat_unit = make_numbered_words("refrain", 30)
    fragments = [passage[start : start + 19] for start in range(37)]
    retained_passages = [
        *fragments,
        passage,
        ["la"] * 17,
        ["la"] * 30,
        ["ho", "hum", "ha"] * 10,
    ]
    removal_cases = [
        (passage, []),
        (passage[9:29], []),
        (["la"] * 296, []),
        (["ho", "hum", "ha"] * 40, []),
    ]
    removal_cases += [
        (repeat_unit * 4, [*repeat_unit, ""]),
        (["na"] * 100, [*["na"] * 20, ""]),
    ]
    cases = list(
        enumerate([*zip(retained_passages, retained_passages), *removal_cases])
    )
    actual = collect_deduplicated_texts(
        make_corpus(
            spark, [embed_in_unique_text(doc_id, words) for doc_id, (words, _) in cases]
        )
    )
    assert actual == {
        doc_id: embed_in_unique_text(doc_id, expected_words)
        for doc_id, (_, expected_words) in cases
    }


def test_handles_edge_case_ids_column_name_collisions_and_empty_input(spark):
    text = generate_text(1, 40)
    assert collect_deduplicated_texts(make_corpus_with_edge_case_ids(spark, text)) == {
        -7: text,
        2: "",
        2**40: "",
    }
    assert collect_deduplicated_texts(make_corpus(spark, [])) == {}


def test_large_corpus_is_aligned_in_batches(spark):
    texts = {
        doc_id: f"{generate_text(doc_id, 30)} {generate_text(f'shared {doc_id % 15}', 60)} {generate_text(100 + doc_id, 30)}"
        for doc_id in range(45)
    }
    docs = make_corpus(spark, texts)
    original_join = passages.bulk_join
    pair_counts = []

    def collect_shared_spans():
        shared_df = passages.shared_passages(docs, passages.Similarity(), 20)
        return {row.doc_id: sorted(row.spans) for row in shared_df.collect()}

    def count_and_join(pairs_df, *args, **kwargs):
        pair_counts.append(pairs_df.count())
        return original_join(pairs_df, *args, **kwargs)

    with mock.patch.object(passages, "bulk_join", count_and_join):
        single_batch_spans = collect_shared_spans()
        with mock.patch.object(passages, "_WAVE_BYTES", 1):
            assert (
                collect_shared_spans() == single_batch_spans
                and len(single_batch_spans) == 45
            )
    total_pairs, *batch_sizes = pair_counts
    assert sum(batch_sizes) == total_pairs and max(batch_sizes) < 0.6 * total_pairs
