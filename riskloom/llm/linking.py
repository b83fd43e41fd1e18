"""Cluster signature collisions into verified near-duplicate groups without an all-pairs comparison per bucket.

The result is the same as comparing every pair in every bucket. These optimizations reduce the cost:

* Identical shingle sets are deduplicated to one representative.
* Bucket members are compared with a few pivots, which are then removed from the bucket.
* Members of the same component are never compared, and a bucket is resolved once all its members are connected.
* Later pivots are sampled from outside the bucket's largest component, and their number grows with each pass.
* A bitmap filter in the join prunes nearly all pairs below the threshold, with no false negatives.

A bucket of a million near duplicates therefore costs about a million comparisons, spread over many tasks. Only
members that remain unconnected have their bitmap compared with every other member of their bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_portions
from riskloom.llm.components import connected_components
from riskloom.llm.corpus import bulk_join
from riskloom.llm.words import (
    SHINGLE_WORDS,
    ShingleSets,
    overlap,
    hash_words_with_spans,
    build_shingle_sets,
)
from riskloom.operators.joins import skew_join, prefilter_by_keys
from riskloom.workspace import materialize, materialized

_PIVOT_GROWTH_FACTOR = 64


class Similarity(NamedTuple):
    """Similarity settings. Two texts match if the Jaccard similarity of their word shingles is at least ``threshold``."""

    threshold: float = 0.75
    shingle_words: int = SHINGLE_WORDS

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build the shingle sets of the ASCII-lowercased texts."""
        return build_shingle_sets(hash_words_with_spans(texts)[0], self.shingle_words)

    def is_reached[Count: (np.ndarray, Column)](
        self, intersection_size: Count, total: Count
    ) -> Count:
        """Check whether ``intersection_size / total`` meets the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection_size * ratio.denominator >= total * ratio.numerator


def _find_bucket_collisions(items: DataFrame) -> DataFrame:
    entries = items.select("id", F.explode("buckets").alias("bucket"))
    bucket_stats = entries.groupBy("bucket").agg(
        F.min("id").alias("smallest"), F.count("*").alias("members")
    )
    shared_buckets = materialize(
        bucket_stats.filter(F.col("members") > 1).drop("members")
    )
    return bulk_join(entries, shared_buckets, on=["bucket"], spread_by=["id"])


@materialized
def link_near_duplicates(
    items: DataFrame,
    texts_of: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    collisions: Callable[[DataFrame], DataFrame] = _find_bucket_collisions,
) -> DataFrame:
    """Map each ``id`` to ``component``, the minimum id in its connected component, omitting the minimum itself.

    ``items`` is a materialized table of unique ids and their sketches. ``texts_of`` takes a materialized table
    of ids and returns ``id`` and ``text``; it is called only for colliding items. ``collisions`` takes items
    and returns ``bucket``, ``id`` and the bucket's ``smallest`` id for all buckets with multiple members.
    """
    items = items.filter(F.col("size") > 0)
    groups = _group_identical_sets(items)
    distinct_items = skew_join(items, groups, on=["id"]).filter(F.isnull("component"))
    members = _get_shared_bucket_members(distinct_items, collisions)
    if members.isEmpty():
        return groups
    texts = materialize(texts_of(materialize(members.select("id").distinct())))
    pivots_per_bucket, unresolved_texts = 1, texts
    while not members.isEmpty():
        edges = _verify_candidate_pairs(members, unresolved_texts, similarity)
        if not edges.isEmpty():
            groups = connected_components(groups.union(edges))
        pivots_per_bucket *= _PIVOT_GROWTH_FACTOR
        members = _get_unresolved_bucket_members(
            members.filter(~F.col("pivot")), groups, pivots_per_bucket
        )
        # Larger corpora need more passes, so prefilter to avoid reshuffling all texts on each one.
        unresolved_texts = prefilter_by_keys(texts, members.select("id"))
    return groups


@materialized
def _group_identical_sets(items: DataFrame) -> DataFrame:
    fingerprints = items.select("id", "fingerprint")
    counts = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("component"), F.count("*").alias("items")
    )
    duplicates = materialize(counts.filter(F.col("items") > 1).drop("items"))
    labelled = skew_join(
        fingerprints, duplicates, on=["fingerprint"], how="inner", spread_by=["id"]
    )
    return labelled.filter(F.col("id") != F.col("component")).select("id", "component")


@materialized
def _get_shared_bucket_members(
    items: DataFrame, collisions: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the members of all multi-member buckets, marking each bucket's smallest id as the initial pivot."""
    is_pivot = (F.col("id") == F.col("smallest")).alias("pivot")
    members = collisions(items).join(items.select("id", "size", "bitmap"), "id")
    return members.select(
        "bucket", "id", "size", "bitmap", F.col("id").alias("component"), is_pivot
    )


@materialized
def _get_unresolved_bucket_members(
    members: DataFrame, groups: DataFrame, pivots_per_bucket: int
) -> DataFrame:
    """Return the members of buckets spanning multiple components, with about ``pivots_per_bucket`` new pivots each."""
    labelled = skew_join(members.drop("component", "pivot"), groups, on=["id"])
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    component_sizes = labelled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component")).component.alias("largest"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    unresolved_buckets = materialize(bucket_stats.filter(F.col("outsiders") > 0))
    is_sampled = F.pmod(F.xxhash64("id"), F.col("outsiders")) < pivots_per_bucket
    is_pivot = (F.col("component") != F.col("largest")) & is_sampled
    unresolved_members = skew_join(
        labelled, unresolved_buckets, on=["bucket"], how="inner", spread_by=["id"]
    )
    return unresolved_members.withColumn("pivot", is_pivot).select(*members.columns)


def _passes_bitmap_filter(similarity: Similarity, bitmap_words: int) -> Column:
    """Build a prefilter with no false negatives: each differing bitmap bit implies an element missing from one set."""
    size = F.col("size")
    other_size = F.col("other_size")
    hamming_sql = " + ".join(
        f"bit_count(bitmap[{word}] ^ other_bitmap[{word}])"
        for word in range(bitmap_words)
    )
    min_difference = F.greatest(F.expr(hamming_sql), F.abs(size - other_size))
    return similarity.is_reached(
        size + other_size - min_difference, size + other_size + min_difference
    )


@materialized
def _verify_candidate_pairs(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return same-bucket pivot-member pairs from different components whose full shingle sets meet the threshold."""
    member_cols = ("id", "size", "bitmap", "component")
    pivots = members.filter("pivot").select(
        "bucket", *(F.col(name).alias(f"other_{name}") for name in member_cols)
    )
    candidates = bulk_join(members, pivots, on=["bucket"], spread_by=["id"])
    (bitmap_words,) = members.select(F.size("bitmap")).first()
    candidates = candidates.filter(
        (F.col("component") != F.col("other_component"))
        & _passes_bitmap_filter(similarity, bitmap_words)
    )
    pair_cols = F.greatest("id", "other_id").alias("id"), F.least(
        "id", "other_id"
    ).alias("other_id")
    pairs = materialize(candidates.select(*pair_cols).distinct())
    pairs = bulk_join(
        pairs, texts.toDF("other_id", "other_text"), on=["other_id"], spread_by=["id"]
    )
    pairs = bulk_join(pairs, texts, on=["id"], spread_by=["other_id"])

    def verify_batch(
        left_texts: pa.Array,
        right_texts: pa.Array,
        left_ids: pa.Array,
        right_ids: pa.Array,
    ):
        left = similarity.sets(left_texts)
        right = similarity.sets(right_texts)
        intersection_sizes = np.fromiter(
            map(overlap, left.each(), right.each()), np.int64
        )
        is_match = similarity.is_reached(
            intersection_sizes, left.sizes + right.sizes - intersection_sizes
        )
        return left_ids.filter(is_match), right_ids.filter(is_match)

    return map_portions(
        pairs.select("text", "other_text", "id", "other_id"),
        verify_batch,
        "id long, other_id long",
    )
