"""Tests for finding the first occurrence of each repeated anchor and extending seed matches into passages."""

import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import sightings
from riskloom.llm.alignment import Alignment
from riskloom.llm.arrays import flatten_list_array, parent_indices, expand_ranges
from riskloom.llm.linking import Similarity
from riskloom.llm.words import split_lowercase_words, hash_words_with_spans
from riskloom.operators.columns import create_local_df
from tests.llm.samples import EDGE_CASE_TEXTS


def collect_occurrences(spark, anchors_by_doc, buckets):
    def flatten_anchors(anchor_lists, doc_ids):
        anchors, counts = flatten_list_array(anchor_lists)
        return anchors, doc_ids.take(parent_indices(counts)), expand_ranges(0, counts)

    anchors_df = create_local_df(
        spark,
        zip(anchors_by_doc.values(), anchors_by_doc),
        "landmarks array<long>, doc_id long",
    ).repartition(3)
    rows = sightings.sightings(anchors_df, flatten_anchors, buckets).collect()
    return {
        row.doc_id: np.frombuffer(row.seen, sightings.OCCURRENCE_DTYPE).tolist()
        for row in rows
    }


@pytest.mark.parametrize("buckets", [1, 50])
def test_repeated_anchors_map_to_first_occurrence(spark, buckets):
    rng = random.Random(0)
    positions_by_anchor = defaultdict(list)
    expected = defaultdict(list)
    anchors_by_doc = {
        doc_id: rng.choices(range(400), k=rng.randrange(30))
        for doc_id in [2**40, *range(20, -20, -1)]
    }
    for doc_id, anchors in anchors_by_doc.items():
        for start, anchor in enumerate(anchors):
            positions_by_anchor[anchor].append((doc_id, start))
    for repeat_positions in (
        positions for positions in positions_by_anchor.values() if len(positions) > 1
    ):
        for doc_id, start in repeat_positions:
            expected[doc_id].append(
                (start, *min(repeat_positions), len(repeat_positions) > 2)
            )
    assert collect_occurrences(spark, anchors_by_doc, buckets) == {
        doc_id: sorted(occurrences) for doc_id, occurrences in expected.items()
    }


def test_frequent_anchor_is_sent_to_its_bucket_once_per_chunk(spark):
    with mock.patch.object(
        sightings, "materialize", side_effect=sightings.materialize
    ) as mock_materialize:
        occurrences = collect_occurrences(
            spark, {doc_id: [7] * 1000 for doc_id in range(30)}, 4
        )
    assert occurrences == {
        doc_id: [(start, 0, 0, True) for start in range(1000)] for doc_id in range(30)
    }
    assert tuple(
        mock_materialize.call_args.args[0]
        .agg(F.count("*"), F.max(F.length("entries")))
        .first()
    ) == (3, 24)


@pytest.mark.parametrize("hit", [100, 611, 612, 2500, 4588, 5099])
def test_alignment_extends_any_seed_match_to_full_passage(hit):
    source = np.arange(5300)
    target = -np.arange(1, 5201)
    target[100:5100] = source[200:5200]
    alignment = Alignment(target, source, np.zeros(5204, int), None, Similarity(), 20)
    assert list(alignment.passages(np.array([[hit, hit + 100]]))) == [
        (100, 5104, 200, 5204)
    ]


def test_word_hashes_match_with_and_without_vocabulary_across_word_lengths():
    # Build synthetic words from random characters.
    rng = random.Random(0)
    synthetic_texts = [
        " ".join("".join(rng.choices("aZ9~\0\xe9", k=word_length)) for _ in range(50))
        for word_length in range(40)
    ]
    for texts in ([], [None], [*EDGE_CASE_TEXTS, *synthetic_texts]):
        texts = pa.array(texts, pa.string())
        actual = hash_words_with_spans(texts)[0]
        expected = split_lowercase_words(texts)
        assert actual.hashes().tolist() == expected.hashes().tolist()
        assert actual.counts.tolist() == expected.counts.tolist()
