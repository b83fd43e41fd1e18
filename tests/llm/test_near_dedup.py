"""Tests for min-max hash signatures, connected components and near-duplicate grouping."""

import random
from itertools import pairwise
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import linking
from riskloom.llm.components import connected_components
from riskloom.llm.minhash import (
    Banding,
    min_max_signatures,
    min_signatures,
    build_sketches,
)
from riskloom.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from riskloom.llm.words import ShingleSets
from riskloom.operators.columns import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    find_connected_components,
    make_corpus,
    make_corpus_with_edge_case_ids,
    apply_random_edits,
    generate_text,
    build_shingles,
    cluster_by_jaccard,
    split_words,
)


def test_min_max_signatures_are_unbiased_with_lower_variance_than_minhash():
    # Two three-element sets that share two elements have a Jaccard similarity of 0.5.
    elements = (
        np.random.default_rng(0).integers(2**63, size=(20_000, 4)).astype(np.uint64)
    )
    left, right = (
        ShingleSets(subset.ravel(), np.full(20_000, 3))
        for subset in (elements[:, :3], elements[:, 1:])
    )
    min_max_estimates, minhash_estimates = (
        (signature_fn(left, 32) == signature_fn(right, 32)).mean(axis=0)
        for signature_fn in (min_max_signatures, min_signatures)
    )
    assert min_max_estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert min_max_estimates.var() < 0.8 * minhash_estimates.var()


def test_tuning_picks_most_selective_banding_that_meets_target_recall():
    banding = Banding.tuned(0.75, 0.9999, 288)
    assert banding.collision_chance(0.75) >= 0.9999
    assert (
        Banding(288 // (banding.rows + 1), banding.rows + 1).collision_chance(0.75)
        < 0.9999
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.9999, 8)


def test_bitmap_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    elements = (
        np.random.default_rng(0).integers(2**63, size=(200, 350)).astype(np.uint64)
    )
    shingle_sets = (
        ShingleSets(subset.ravel(), np.full(200, 300))
        for subset in (elements[:, :300], elements[:, 50:])
    )
    left, right = (
        build_sketches(sets, min_signatures(sets, 1), Banding(1, 1), 32)[2]
        .flatten()
        .to_numpy()
        for sets in shingle_sets
    )
    hamming_distances = (
        np.bitwise_count((left ^ right).view(np.uint64)).reshape(200, 32).sum(axis=1)
    )
    assert hamming_distances.max() <= 100 and hamming_distances.mean() > 93


@pytest.mark.parametrize("task_bytes", [1, 10**6])
def test_connected_components_on_path_star_and_random_graphs(spark, task_bytes):
    rng = random.Random(1)
    path_nodes = rng.sample(range(-30, 30), 60)
    random_edges = [
        (rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(50)
    ]
    edges = [
        *pairwise(path_nodes),
        *((199, leaf) for leaf in range(100, 199)),
        *random_edges,
        *random_edges,
    ]
    rng.shuffle(edges)
    actual = connected_components(
        create_local_df(spark, edges, "a long, b long"), task_bytes
    ).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_near_duplicate_groups_match_brute_force(spark, either_size):
    original = generate_text("original", 100)
    long_text = generate_text("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "",
        long_text,
        apply_random_edits(long_text, 200, 0),
        *[generate_text("copy", 30)] * 40,
    ]
    # These variants straddle the similarity threshold, so many buckets remain unresolved after their first pivot.
    texts += [apply_random_edits(original, 1 + seed % 4, seed) for seed in range(60)]
    texts += [
        generate_text("edge", 104),
        generate_text("edge", 79),
        generate_text("short of it", 104),
        generate_text("short of it", 78),
    ]
    random.Random(0).shuffle(texts)
    shingles_by_id = {
        doc_id: build_shingles(split_words(text)) for doc_id, text in enumerate(texts)
    }
    assert collect_by_id(find_near_duplicate_groups(make_corpus(spark, texts))) == {
        doc_id: {
            "doc_id": doc_id,
            "n_shingles": len(shingles_by_id[doc_id]),
            "component_id": component_id,
            "kept": component_id == doc_id,
        }
        for doc_id, component_id in cluster_by_jaccard(shingles_by_id).items()
    }


def test_single_bucket_is_resolved_exactly_without_all_pairs_comparison(spark):
    near_duplicates = [
        apply_random_edits(generate_text("crowd", 200), 1, seed) for seed in range(300)
    ]
    texts = [
        generate_text("stranger", 200),
        *near_duplicates,
        generate_text("pair", 200),
        apply_random_edits(generate_text("pair", 200), 1, 0),
    ]
    docs = make_corpus(spark, texts).toDF("id", "text")
    sketches_df = docs.withColumns(
        {"size": F.lit(196), "fingerprint": F.md5("text"), "bitmap": F.lit([0])}
    )
    pair_counts = []
    original_map = linking.map_portions

    def count_and_compare(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_map(pairs_df, *args)

    with mock.patch.object(linking, "map_portions", count_and_compare):
        single_bucket_df = sketches_df.withColumn("buckets", F.lit([7]))
        components_df = linking.link_near_duplicates(
            single_bucket_df, lambda ids: docs, linking.Similarity()
        )
    assert dict(components_df.collect()) == dict.fromkeys(range(2, 301), 1) | {302: 301}
    assert sum(pair_counts) < len(texts) ** 2 / 4


def test_dedup_keeps_one_row_per_group_and_preserves_columns_with_edge_case_ids(spark):
    docs = make_corpus_with_edge_case_ids(spark, generate_text(1, 20))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert deduplicated_df.collect() == docs.filter("doc_id = -7").take(1)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).isEmpty()
