"""Remove paragraphs that are exact or near duplicates of an earlier paragraph in the corpus.

Candidate pairs are generated with MinHash LSH and verified by exact Jaccard similarity. Only the earliest
paragraph in each connected component is kept.

A paragraph is one line. However, web text often embeds a shared passage in the middle of a line, where the
surrounding text lowers the similarity. A first pass therefore finds passages that occur in two locations.
The later occurrence is removed, and both are included in the comparison as separate paragraphs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    gather_ranges,
    offsets,
    parent_indices,
    expand_ranges,
)
from riskloom.llm.batches import map_portions
from riskloom.llm.corpus import join_document_results, deduplicate_by_doc_id
from riskloom.llm.linking import Similarity, link_near_duplicates
from riskloom.llm.minhash import SKETCH_SCHEMA, Banding, min_signatures, build_sketches
from riskloom.llm.passages import shared_passages
from riskloom.llm.sightings import (
    OCCURRENCE_DTYPE,
    estimate_bucket_count,
    sightings,
    unpack_records,
)
from riskloom.llm.spans import merge_spans, group_spans_by_document, with_removed_spans
from riskloom.llm.words import (
    HashedWords,
    line_bounds,
    hash_words_with_spans,
    build_shingle_sets,
)
from riskloom.operators.joins import skew_join
from riskloom.workspace import materialize, materialized

MIN_WORDS = 20
RECALL = 0.99
PERMUTATIONS = 64
MIN_PASSAGE_WORDS = 16

_BITMAP_WORDS = 8


def mark_repeated_paragraphs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    min_words: int = MIN_WORDS,
    recall: float = RECALL,
    permutations: int = PERMUTATIONS,
    min_passage_words: int = MIN_PASSAGE_WORDS,
) -> DataFrame:
    """Add ``removed_spans``: the byte ranges of paragraphs that match an earlier one, directly or transitively.

    Paragraphs are ordered by document id, then by position. Those shorter than ``min_words`` are skipped.
    The bands are tuned to find a pair exactly at the threshold with probability ``recall``; identical
    paragraphs are always found, and there are no false positives.
    Use :func:`~riskloom.llm.spans.remaining_text` to get the deduplicated text.

    A passage that is not a line must meet both ``min_words`` and ``min_passage_words``. It extends from its first
    shared shingle to its last, across edits that are shorter than that minimum and contain no complete line.

    A null, empty or short text has no spans, and long texts are not truncated. Null and duplicate ids are
    handled by :func:`~riskloom.llm.corpus.deduplicate_by_doc_id`. An existing ``removed_spans`` column is
    replaced, other columns are preserved, and empty input returns no rows.
    """
    docs = deduplicate_by_doc_id(docs)
    banding = Banding.tuned(similarity.threshold, recall, permutations)
    texts = docs.select("doc_id", "text")
    passage_words = max(min_words, min_passage_words)
    return with_removed_spans(
        docs,
        _find_duplicate_paragraph_spans(
            texts, similarity, min_words, passage_words, banding
        ),
    )


@materialized
def _find_duplicate_paragraph_spans(
    texts: DataFrame,
    similarity: Similarity,
    min_words: int,
    passage_words: int,
    banding: Banding,
) -> DataFrame:
    paragraphs = _sketch_paragraphs(
        texts, similarity, min_words, passage_words, banding
    )
    spans = paragraphs.select("id", "doc_id", "start", "end")
    find_collisions = partial(
        _find_packed_collisions, estimate_bucket_count(paragraphs)
    )
    groups = link_near_duplicates(
        paragraphs,
        partial(_extract_paragraph_texts, texts, spans),
        similarity,
        find_collisions,
    )
    roots = groups.select(F.col("component").alias("id"), "component").distinct()
    members = materialize(spans.join(groups.union(roots), "id"))
    earliest = materialize(
        members.groupBy("component").agg(
            F.min(F.struct("doc_id", "start", "end")).alias("kept")
        )
    )
    joined = skew_join(
        members, earliest, on=["component"], how="inner", spread_by=["id"]
    )
    # A line and a passage may cover the same words, so a span that overlaps the kept one is not its duplicate.
    duplicates = joined.filter(
        (F.col("doc_id") != F.col("kept.doc_id"))
        | (F.col("start") >= F.col("kept.end"))
    )
    removed = duplicates.select("doc_id", "start", "end").union(
        paragraphs.filter("repeat").select("doc_id", "start", "end")
    )
    return group_spans_by_document(merge_spans(removed, "doc_id"))


@materialized
def _sketch_paragraphs(
    texts: DataFrame,
    similarity: Similarity,
    min_words: int,
    passage_words: int,
    banding: Banding,
) -> DataFrame:
    def sketch_chunk(texts: pa.Array, ids: pa.Array, passage_lists: pa.ListArray):
        words, word_starts, word_ends = hash_words_with_spans(texts)
        doc_idx = parent_indices(words.counts)
        start, end, is_duplicate = _find_paragraph_bounds(
            texts, words, word_starts, passage_lists
        )
        is_long_enough = end - start >= min_words
        start = start[is_long_enough]
        end = end[is_long_enough]
        is_duplicate = is_duplicate[is_long_enough]
        paragraphs = HashedWords(
            gather_ranges(words.values, start, end - start), end - start
        )
        sets = build_shingle_sets(paragraphs, similarity.shingle_words)
        sketches = build_sketches(
            sets,
            min_signatures(sets, banding.bands * banding.rows),
            banding,
            _BITMAP_WORDS,
        )
        return (
            ids.take(doc_idx[start]),
            word_starts[start],
            word_ends[end - 1],
            is_duplicate,
            *sketches,
        )

    joined = join_document_results(
        texts, shared_passages(texts, similarity, passage_words)
    ).select("text", "doc_id", "spans")
    paragraphs = map_portions(
        joined,
        sketch_chunk,
        f"doc_id long, start int, end int, repeat boolean, {SKETCH_SCHEMA}",
    )
    return paragraphs.withColumn("id", F.monotonically_increasing_id())


def _find_packed_collisions(parts: int, paragraphs: DataFrame) -> DataFrame:
    """Find paragraphs that share an LSH bucket without exploding to one row per paragraph and band."""

    def flatten_buckets(bucket_lists: pa.ListArray, ids: pa.Array):
        buckets, counts = flatten_list_array(bucket_lists)
        return buckets, ids.take(parent_indices(counts)), expand_ranges(0, counts)

    def unpack_members(occurrence_lists: pa.Array, ids: pa.Array):
        records, counts = unpack_records(occurrence_lists, OCCURRENCE_DTYPE)
        return (
            ids.take(parent_indices(counts)),
            records["source"].copy(),
            records["origin"].copy(),
        )

    occurrences = sightings(paragraphs.select("buckets", "id"), flatten_buckets, parts)
    members = map_portions(
        occurrences.select("seen", "doc_id"),
        unpack_members,
        "id long, smallest long, band int",
    )
    # A bucket is identified by its first member's id and band index.
    return members.select(
        F.xxhash64("smallest", "band").alias("bucket"), "id", "smallest"
    )


def _find_paragraph_bounds(
    texts: pa.Array,
    words: HashedWords,
    word_starts: np.ndarray,
    passage_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each line's and passage's ``[start, end)`` range in the flattened words, and a known-duplicate flag."""
    lines, (passages, passage_counts) = line_bounds(
        texts, words, word_starts
    ), flatten_list_array(passage_lists)
    start, end, is_duplicate = (
        field.to_numpy(zero_copy_only=False) for field in passages.flatten()
    )
    doc_offsets = np.repeat(offsets(words.counts)[:-1], passage_counts)
    passages = (doc_offsets + start) << 32 | (doc_offsets + end)
    paragraphs = np.union1d(lines[:-1] << 32 | lines[1:], passages)
    return *np.divmod(paragraphs, 1 << 32), np.isin(paragraphs, passages[is_duplicate])


def _extract_paragraph_texts(
    texts: DataFrame, places: DataFrame, ids: DataFrame
) -> DataFrame:
    def slice_texts(texts: pa.Array, span_lists: pa.ListArray):
        data, lengths = flatten_binary_array(texts)
        spans, span_counts = flatten_list_array(span_lists)
        ids, starts, ends = (field.to_numpy() for field in spans.flatten())
        content = gather_ranges(
            data, np.repeat(offsets(lengths)[:-1], span_counts) + starts, ends - starts
        )
        return ids, to_binary_array(content, ends - starts).view(pa.string())

    requested_spans = places.join(ids, "id", "left_semi")
    spans_by_doc = requested_spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("id", "start", "end")).alias("places")
    )
    joined = join_document_results(texts, materialize(spans_by_doc), how="inner")
    return map_portions(
        joined.select("text", "places"), slice_texts, "id long, text string"
    )
