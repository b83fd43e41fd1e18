"""Benchmark decontamination using MinHash containment search, partitioned by set size.

A short item has a tiny Jaccard similarity with a long document that contains it, so no single signature
length suits all pairs. As in LSH Ensemble (Zhu et al., 2016), sets are partitioned by size, and the
signature length is tuned for each partition from its size bounds. Signatures use one-permutation
hashing: the hash range is split into bins, and each set keeps its minimum per bin. A signature of any
length thus costs one pass over the set, and whole documents are sketched rather than windows. An item
and a document that collide in a bin form a candidate pair, which is verified on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_list_array,
    index_in,
    offsets,
    parent_indices,
    expand_ranges,
)
from riskloom.llm.batches import computed_column
from riskloom.llm.linking import Similarity
from riskloom.llm.words import (
    ShingleSets,
    split_normalized_words,
    overlap,
    build_shingle_sets,
)
from riskloom.workspace import materialize

RECALL = 0.999999
BLOCK_BYTES = 16 << 20

_MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"


def _assign_size_partitions(sizes: np.ndarray) -> np.ndarray:
    """Assign each size to the partition ``p`` for which ``2 ** (p - 1) <= size < 2 ** p``."""
    return np.frexp(sizes)[1]


def _compute_hash_separations(sets: ShingleSets) -> np.ndarray:
    """Return the XOR of each hash with the next smaller hash in its set.

    A hash is the minimum of its bin if and only if this value is at least the bin width, a power of two.
    """
    separations = sets.hashes ^ np.roll(sets.hashes, 1)
    separations[offsets(sets.sizes)[:-1][sets.sizes > 0]] = np.iinfo(np.uint64).max
    return separations


def _compute_bin_widths(
    document_partitions: np.ndarray,
    item_partition: int,
    threshold: float,
    recall: float,
) -> np.ndarray:
    """Return the largest bin widths at which a contained item of this partition collides with probability ``recall``.

    A shared shingle fails to collide if an unshared one precedes it in its bin. With ``b`` bins and
    ``u`` unshared shingles, that probability is below ``u / 2b``. An item is missed only if all of
    its shared shingles fail to collide.
    """
    min_shared = math.ceil(threshold * 2 ** (item_partition - 1))
    max_unshared = 2.0**document_partitions + 2.0**item_partition
    num_bins = max_unshared / (2 * (1 - recall) ** (1 / min_shared))
    return np.uint64(1) << (64 - np.clip(np.ceil(np.log2(num_bins)), 1, 64)).astype(
        np.uint64
    )


class _SizePartition(NamedTuple):
    """Inverted index for one size partition, mapping each distinct hash to its items and its separation in each."""

    number: int
    hashes: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    separations: np.ndarray


class ContainmentIndex:
    """Index over a block of benchmark items, holding their shingle sets and their signatures of every length."""

    def __init__(
        self,
        item_ids: pa.Array,
        texts: pa.Array,
        containment: Similarity,
        recall: float,
    ):
        self._item_ids = item_ids
        self._containment = containment
        self._recall = recall
        self._sets = sets = build_shingle_sets(
            split_normalized_words(texts), containment.shingle_words
        )
        items = parent_indices(sets.sizes)
        separations = _compute_hash_separations(sets)
        partition_ids = _assign_size_partitions(sets.sizes)[items]
        hash_order = np.argsort(sets.hashes)
        self._partitions = []
        for partition_id in np.unique(partition_ids).tolist():
            entries = hash_order[partition_ids[hash_order] == partition_id]
            hashes, counts = np.unique(sets.hashes[entries], return_counts=True)
            self._partitions.append(
                _SizePartition(
                    partition_id,
                    hashes,
                    offsets(counts),
                    items[entries],
                    separations[entries],
                )
            )

    def _candidates(self, documents: ShingleSets) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (document, item) index pairs whose signatures collide in a bin."""
        doc_indices = parent_indices(documents.sizes)
        separations = _compute_hash_separations(documents)
        size_partitions = _assign_size_partitions(documents.sizes)
        threshold = self._containment.threshold
        pairs = [np.empty(0, np.int64)]
        for partition in self._partitions:
            bin_widths = _compute_bin_widths(
                size_partitions, partition.number, threshold, self._recall
            )[doc_indices]
            minima = np.flatnonzero(separations >= bin_widths)
            slots = index_in(documents.hashes[minima], partition.hashes)
            minima = minima[slots >= 0]
            slots = slots[slots >= 0]
            counts = partition.bounds[slots + 1] - partition.bounds[slots]
            minima = np.repeat(minima, counts)
            entries = expand_ranges(partition.bounds[slots], counts)
            is_collision = partition.separations[entries] >= bin_widths[minima]
            pairs.append(
                doc_indices[minima[is_collision]] << 32
                | partition.items[entries[is_collision]]
            )
        return np.divmod(np.unique(np.concatenate(pairs)), 1 << 32)

    def search(self, texts: pa.Array) -> pa.ListArray:
        """Return the benchmark items contained in each text, with their exact containment scores."""
        sets = build_shingle_sets(
            split_normalized_words(texts), self._containment.shingle_words
        )
        doc_indices, item_indices = self._candidates(sets)
        doc_hashes = sets.each()
        bounds = offsets(self._sets.sizes)
        item_hashes = (
            self._sets.hashes[bounds[i] : bounds[i + 1]] for i in item_indices
        )
        shared_counts = np.fromiter(
            map(overlap, item_hashes, (doc_hashes[i] for i in doc_indices)), np.int64
        )
        item_sizes = self._sets.sizes[item_indices]
        is_match = self._containment.is_reached(shared_counts, item_sizes)
        fields = self._item_ids.take(item_indices[is_match]), pa.array(
            shared_counts[is_match] / item_sizes[is_match]
        )
        matches = pa.StructArray.from_arrays(fields, ["item_id", "containment"])
        return to_list_array(
            matches, np.bincount(doc_indices[is_match], minlength=len(texts))
        )


def _blocks(items: DataFrame, block_bytes: int, seed: int = 0) -> Iterator[pa.Table]:
    """Collect items in blocks, checking each size first. Only a single-item block can exceed ``block_bytes``."""
    count, total_bytes = items.agg(
        F.count("*"), F.sum(F.octet_length("text") + 8)
    ).first()
    if count <= 1 or total_bytes <= block_bytes:
        yield items.toArrow()
        return
    num_buckets = math.ceil(1.25 * total_bytes / block_bytes)
    for bucket in range(num_buckets):
        in_bucket = (
            F.pmod(F.xxhash64(F.lit(seed), "item_id", "text"), F.lit(num_buckets))
            == bucket
        )
        yield from _blocks(items.filter(in_bucket), block_bytes, seed + 1)


def _build_indexes(
    block: pa.Table, containment: Similarity, recall: float
) -> Iterator[ContainmentIndex]:
    """Build one index per shingle length in the block. Items shorter than a shingle use their word count."""
    item_ids, texts = (column.combine_chunks() for column in block.columns)
    shingle_lengths = np.minimum(
        split_normalized_words(texts).counts, containment.shingle_words
    )
    for length in np.unique(shingle_lengths[shingle_lengths > 0]).tolist():
        mask = shingle_lengths == length
        index_containment = containment._replace(shingle_words=length)
        yield ContainmentIndex(
            item_ids.filter(mask), texts.filter(mask), index_containment, recall
        )


def _with_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: Similarity,
    recall: float,
    block_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, along with its benchmark ``matches``."""
    items = (
        benchmark.filter(F.col("text").isNotNull())
        .select(F.col("item_id").cast("long"), "text")
        .distinct()
    )
    results = docs.select(
        F.struct("*").alias("row"), F.array().cast(_MATCHES_TYPE).alias("matches")
    )
    for block_number, block in enumerate(_blocks(items, block_bytes)):
        # Materialize between blocks so that only one block's indexes are in memory at a time.
        results = materialize(results) if block_number else results
        indexes = _build_indexes(block, containment, recall)
        match_columns = (
            computed_column(["row.text"], index.search, _MATCHES_TYPE)
            for index in indexes
        )
        results = results.withColumn(
            "matches", F.sort_array(F.concat("matches", *match_columns))
        )
    return results


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: Similarity = Similarity(),
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``matches`` (``item_id`` and ``containment``, sorted ascending) and ``contaminated`` to every document.

    A document contains an item of ``benchmark`` (``item_id``, ``text``) if the fraction of the item's
    shingles found anywhere in its text meets the threshold, ignoring case and punctuation. There are no
    false positives, and each match is found with probability at least ``recall``. Items are indexed in
    blocks of ``block_bytes`` of text; each block takes one pass over the documents and no shuffle.

    Items and documents whose text is null or has no words match nothing. An item shorter than a shingle
    matches documents that contain all its words consecutively. Duplicate items count once. Each document
    row is evaluated independently and in full. Existing ``matches`` and ``contaminated`` columns are replaced.
    """
    results = _with_matches(
        docs.drop("matches", "contaminated"),
        benchmark,
        containment,
        recall,
        block_bytes,
    )
    return results.select(
        "row.*", "matches", (F.size("matches") > 0).alias("contaminated")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    containment: Similarity = Similarity(),
    recall: float = RECALL,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` would flag, preserving all input columns."""
    results = _with_matches(docs, benchmark, containment, recall, block_bytes)
    return results.filter(F.size("matches") == 0).select("row.*")
