"""Tests for detecting and removing benchmark contamination."""

import random
import re

import pytest

from riskloom.llm.decontamination import drop_contaminated, mark_contaminated
from riskloom.operators.columns import create_local_df
from tests.helpers import get_executed_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_corpus_with_edge_case_ids,
    generate_text,
    build_shingles,
    split_words,
)

# Synthetic benchmark questions of widely varying length.
BENCHMARK_ITEMS = [
    (size, generate_text(f"item {size}", size)) for size in (3, 5, 8, 14, 24, 60, 300)
]
BENCHMARK_SCHEMA = "item_id long, text string"


def build_normalized_shingles(text, width=5):
    return build_shingles(
        [
            normalized
            for word in split_words(text)
            if (normalized := re.sub(r"\W", "", word.lower()))
        ],
        width,
    )


@pytest.mark.parametrize("block_bytes", [10**6, 2500])
def test_matches_agree_with_brute_force(spark, block_bytes):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, BENCHMARK_ITEMS[0][1]]
    for seed in range(140):
        words = BENCHMARK_ITEMS[seed % 7][1].split()
        excerpt = words[
            : 4 + round((len(words) - 4) * rng.choice([0.5, 0.7, 0.75, 1, 1]))
        ]
        filler = generate_text(seed, rng.choice([0, 10, 300, 5000]))
        texts.append(
            f"{filler} {rng.choice([' ', ', ', ' | ']).join(excerpt).replace('a', 'A')} {filler}"
        )
    words = BENCHMARK_ITEMS[-1][1].split()
    texts.append(
        f"{' '.join(words[:150])} {generate_text('between', 50_000)} {' '.join(words[150:])}"
    )
    benchmark = create_local_df(
        spark,
        [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[3], (1, None), (2, " ")],
        BENCHMARK_SCHEMA,
    )
    actual = collect_by_id(
        mark_contaminated(make_corpus(spark, texts), benchmark, block_bytes=block_bytes)
    )
    item_shingles = {
        item_id: build_normalized_shingles(text) for item_id, text in BENCHMARK_ITEMS
    }
    for doc_id, text in enumerate(texts):
        doc_shingles = {
            width: build_normalized_shingles(text, width) for width in (3, 5)
        }
        containment_scores = {
            size: len(shingles & doc_shingles[min(size, 5)]) / len(shingles)
            for size, shingles in item_shingles.items()
        }
        expected = [
            {"item_id": item_id, "containment": score}
            for item_id, score in containment_scores.items()
            if score >= 0.75
        ]
        assert (actual[doc_id]["matches"], actual[doc_id]["contaminated"]) == (
            expected,
            bool(expected),
        )
    assert actual[len(texts) - 1]["contaminated"]


def test_detects_items_shorter_than_shingle_width(spark):
    # Synthetic benchmark answers of one to four words.
    items = {1: "Quorx", 2: "blue wug", 3: "three green blickets", 4: "the dax is tall"}
    benchmark = create_local_df(spark, items.items(), BENCHMARK_SCHEMA)
    texts = {
        size: f"{generate_text(size, 3000)} {item.upper()}, {generate_text(9, 30 * (size - 1))}"
        for size, item in items.items()
    }
    docs = make_corpus(
        spark,
        texts | {5: "quorxes wug blue three green", 6: "blickets the dax is not tall"},
    )
    actual = {
        doc_id: row["matches"]
        for doc_id, row in collect_by_id(mark_contaminated(docs, benchmark)).items()
    }
    assert actual == {
        size: [{"item_id": size, "containment": 1.0}] for size in items
    } | {5: [], 6: []}
    assert set(collect_by_id(drop_contaminated(docs, benchmark))) == {5, 6}


def test_drop_contaminated_preserves_clean_rows_without_shuffle(spark):
    docs = make_corpus_with_edge_case_ids(
        spark, BENCHMARK_ITEMS[3][1]
    ).withColumnRenamed("size", "matches")
    clean_docs = drop_contaminated(
        docs, create_local_df(spark, [(None, BENCHMARK_ITEMS[3][1])], BENCHMARK_SCHEMA)
    )
    assert clean_docs.collect() == docs.filter("text IS NULL").collect()
    assert "Exchange" not in get_executed_plan(clean_docs)


def test_empty_tables(spark):
    assert drop_contaminated(
        make_corpus(spark, EDGE_CASE_TEXTS),
        create_local_df(spark, [], BENCHMARK_SCHEMA),
    ).count() == len(EDGE_CASE_TEXTS)
    assert mark_contaminated(
        make_corpus(spark, []),
        create_local_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    ).isEmpty()
