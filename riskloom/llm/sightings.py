"""Map each occurrence of a repeated landmark (a 64-bit fingerprint) to its first occurrence in the corpus.

Landmarks occur every few words, so they are shuffled as packed binary records rather than one row each. Each chunk
of texts deduplicates its landmarks, hash-partitions them into buckets, and propagates the lookup results to its
other occurrences. This limits skew: a bucket receives at most one entry per chunk for a landmark, however frequent.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    parent_indices,
    run_starts,
    sums,
)
from riskloom.llm.batches import Arrays, map_portions
from riskloom.llm.hashing import mix64
from riskloom.operators.joins import estimate_size_bytes
from riskloom.workspace import materialize, materialized

# ``crowded`` is true if the landmark occurs more than twice.
OCCURRENCE_DTYPE = np.dtype(
    [("start", "<i4"), ("source", "<i8"), ("origin", "<i4"), ("crowded", "?")]
)

_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i4")])
_ENTRY_DTYPE = np.dtype(
    [("landmark", "<u8"), *_POSITION_DTYPE.descr, ("places", "<i4")]
)
_LOOKUP_RESULT_DTYPE = np.dtype(
    [("doc_id", "<i8"), *OCCURRENCE_DTYPE.descr, ("places", "<i4")]
)

_TEXT_BYTES_PER_BUCKET = 8 << 20
# Cap the estimate, as Spark treats tables of unknown size as huge. Only the shuffle partition count can override it.
_MAX_ESTIMATED_BUCKETS = 1 << 14


def estimate_bucket_count(texts: DataFrame) -> int:
    """Estimate how many buckets are needed for each to fit in one task without leaving tasks idle."""
    shuffle_partitions = int(
        texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        2 * shuffle_partitions,
        min(
            estimate_size_bytes(texts) // _TEXT_BYTES_PER_BUCKET, _MAX_ESTIMATED_BUCKETS
        ),
    )


@materialized
def sightings(
    texts: DataFrame, landmarks_of: Callable[..., Arrays], buckets: int
) -> DataFrame:
    """Return the occurrences of repeated landmarks for each ``doc_id``.

    The ``seen`` column holds one packed ``OCCURRENCE_DTYPE`` record per occurrence, sorted by ``start``.
    ``landmarks_of`` takes the columns of ``texts``, which has one row per document, and returns the
    64-bit landmark, document id and start offset of every occurrence.
    """
    schema = "portion long, bucket long, entries binary, others binary"
    blocks = materialize(
        map_portions(texts, partial(_pack_by_bucket, landmarks_of, buckets), schema)
    )
    by_bucket = blocks.drop("others").groupBy("bucket")
    lookup_results = by_bucket.applyInArrow(
        _resolve_first_occurrences, "portion long, bucket long, answers binary"
    )
    duplicates = blocks.drop("entries").filter(F.length("others") > 0)
    by_chunk = lookup_results.unionByName(duplicates, allowMissingColumns=True).groupBy(
        "portion"
    )
    return by_chunk.applyInArrow(_expand_occurrences, "doc_id long, seen binary")


def unpack_records(
    binary_array: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat record array and a record count per value. Nulls have no records."""
    data, lengths = flatten_binary_array(binary_array)
    return data.view(dtype), lengths // dtype.itemsize


def packed(dtype: np.dtype, counts: np.ndarray, *fields: np.ndarray) -> pa.Array:
    """Pack ``fields`` into a binary array in which value ``i`` holds ``counts[i]`` records."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return to_binary_array(records.view(np.uint8), counts * dtype.itemsize)


def _pack_by_bucket(
    landmarks_of: Callable[..., Arrays], buckets: int, *columns: pa.Array
) -> Arrays:
    """For each bucket, pack every landmark's first occurrence in this chunk and, in the same order, its duplicates."""
    landmarks, doc_ids, starts = map(np.asarray, landmarks_of(*columns))
    # Rehash the landmarks: they may have been selected for their small hashes, which would skew the buckets.
    landmarks = mix64(landmarks.view(np.uint64))
    order = np.lexsort((starts, doc_ids, landmarks))
    group_starts = run_starts(landmarks[order])
    first_idx = order[group_starts]
    duplicate_idx = np.delete(order, group_starts)
    counts = np.diff(group_starts, append=len(order))
    bucket_ids = ((landmarks[first_idx] >> 32) * buckets >> 32).view(np.int64)
    block_starts = run_starts(bucket_ids)
    sizes = np.diff(block_starts, append=len(bucket_ids))
    entries = packed(
        _ENTRY_DTYPE,
        sizes,
        landmarks[first_idx],
        doc_ids[first_idx],
        starts[first_idx],
        counts,
    )
    duplicates = packed(
        _POSITION_DTYPE,
        sums(counts - 1, sizes),
        doc_ids[duplicate_idx],
        starts[duplicate_idx],
    )
    # Each document belongs to exactly one chunk, so any document id in the chunk can serve as the chunk id.
    return (
        np.repeat(doc_ids[:1], len(block_starts)),
        bucket_ids[block_starts],
        entries,
        duplicates,
    )


def _resolve_first_occurrences(blocks: pa.Table) -> pa.Table:
    """Return one bucket's entries for repeated landmarks, in input order, each with its global first occurrence."""
    entries, sizes = unpack_records(blocks["entries"].combine_chunks(), _ENTRY_DTYPE)
    codes = pa.array(entries["landmark"]).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, entries["places"])
    is_repeated = totals[codes] > 1
    codes, (doc_ids, starts, counts) = codes[is_repeated], (
        entries[name][is_repeated] for name in _ENTRY_DTYPE.names[1:]
    )
    first_doc_ids, first_starts = np.full((2, len(totals)), np.iinfo(np.int64).max)
    np.minimum.at(first_doc_ids, codes, doc_ids)
    in_first_doc = doc_ids == first_doc_ids[codes]
    np.minimum.at(
        first_starts, codes[in_first_doc], starts[in_first_doc].astype(np.int64)
    )
    sizes = sums(is_repeated, sizes)
    results = packed(
        _LOOKUP_RESULT_DTYPE,
        sizes,
        doc_ids,
        starts,
        first_doc_ids[codes],
        first_starts[codes],
        totals[codes] > 2,
        counts,
    )
    return (
        blocks.select(["portion", "bucket"])
        .append_column("answers", results)
        .filter(sizes > 0)
    )


def _expand_occurrences(blocks: pa.Table) -> pa.Table:
    """Propagate one chunk's lookup results to all of its occurrences and group them by document."""
    blocks = blocks.sort_by("bucket")
    results, _ = unpack_records(
        blocks["answers"].combine_chunks(), _LOOKUP_RESULT_DTYPE
    )
    duplicates, _ = unpack_records(blocks["others"].combine_chunks(), _POSITION_DTYPE)
    doc_ids, starts = (
        np.concatenate([results[name], duplicates[name]])
        for name in _POSITION_DTYPE.names
    )
    encoded_doc_ids = pa.array(doc_ids).dictionary_encode()
    doc_idx = encoded_doc_ids.indices.to_numpy().astype(np.int64)
    order = np.argsort(doc_idx << 32 | starts)
    result_idx = np.concatenate(
        [np.arange(len(results)), parent_indices(results["places"] - 1)]
    )[order]
    occurrences = packed(
        OCCURRENCE_DTYPE,
        np.bincount(doc_idx),
        starts[order],
        *(results[name][result_idx] for name in OCCURRENCE_DTYPE.names[1:]),
    )
    return pa.table({"doc_id": encoded_doc_ids.dictionary, "seen": occurrences})
