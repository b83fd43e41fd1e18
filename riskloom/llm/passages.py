"""Find passages that are exact or near duplicates of an earlier passage, at any position within a line.

Anchors, short word n-grams selected by content alone, pair each occurrence with an earlier one. Only the
words around these hits are shuffled, and aligning them yields the passages.

If an anchor occurs more than twice, its first occurrence may lie outside the passage that the others share.
Every nearby n-gram of the minimum passage length is therefore also an anchor, so every exact duplicate has a hit.
"""

from __future__ import annotations

from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.alignment import Alignment, min_matching_run_length
from riskloom.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_binary_array,
    flatten_list_array,
    gather_ranges,
    offsets,
    parent_indices,
    expand_ranges,
    run_starts,
)
from riskloom.llm.batches import map_portions
from riskloom.llm.corpus import join_document_results, bulk_join
from riskloom.llm.hashing import minimizers, window_hashes
from riskloom.llm.linking import Similarity
from riskloom.llm.sightings import (
    OCCURRENCE_DTYPE,
    estimate_bucket_count,
    packed,
    sightings,
    unpack_records,
)
from riskloom.llm.words import HashedWords, line_bounds, hash_words_with_spans
from riskloom.operators.columns import union_all
from riskloom.operators.joins import skew_join, estimate_size_bytes, prefilter_by_keys
from riskloom.workspace import materialize, materialized

ANCHOR_WORDS = 8

# Excerpt bounds are rounded to multiples of this, so that many copies of a passage share a few source excerpts.
_EXCERPT_STEP = 32
# Joining excerpts needs nearly three times their size in storage, so a large corpus is aligned in several passes.
_WAVE_BYTES = 96 << 20
_MAX_PASSES = 3
_LINE_START_BIT = np.uint64(1)
_LATER_RANGE = ["doc_id", "start", "end"]
_SOURCE_RANGE = ["source", "origin", "origin_end"]
_SOURCE_SCHEMA = "source long, origin int, origin_end int"
_ALIGNED_SCHEMA = f"doc_id long, start int, end int, {_SOURCE_SCHEMA}, opens_line boolean, closes_line boolean"
_PASSAGE_SPANS_SCHEMA = "doc_id long, start int, end int, repeat boolean"
_HITS_SCHEMA = "doc_id long, source long, hits binary, min_start int, max_start int, min_origin int, max_origin int"
_HIT_DTYPE = np.dtype([("start", "<i4"), ("origin", "<i4")])


@materialized
def shared_passages(
    texts: DataFrame, similarity: Similarity, min_words: int
) -> DataFrame:
    """Return ``spans`` per ``doc_id``: the word ranges of duplicate passages (flagged ``repeat``) and their sources."""
    min_words = max(min_words, similarity.shingle_words)
    aligned = _find_aligned_passages(texts, similarity, min_words)
    span_cols = _LATER_RANGE
    source_cols = _SOURCE_RANGE
    # When many documents contain a passage, some also share an adjacent word by chance.
    margins = list(product(range(similarity.shingle_words), repeat=2))
    aligned = _snap_to_common_boundaries(aligned, margins)
    by_source = F.sort_array(
        F.collect_list(
            F.struct(*source_cols, "start", "end", "opens_line", "closes_line")
        )
    )
    aligned = (
        aligned.groupBy("doc_id")
        .agg(by_source.alias("passages"))
        .select("passages", "doc_id")
    )
    spans = map_portions(
        aligned, partial(_emit_passage_and_source_spans, margins), _PASSAGE_SPANS_SCHEMA
    )
    spans = spans.groupBy(span_cols).agg(F.max("repeat").alias("repeat"))
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", "repeat")).alias("spans")
    )


@materialized
def _find_aligned_passages(
    texts: DataFrame, similarity: Similarity, min_words: int
) -> DataFrame:
    """Return every passage with its source. Each pass over a subset of documents frees its disk before the next."""
    pairs = _find_candidate_pairs(texts, similarity, min_words)
    later_ranges = pairs.select(*_LATER_RANGE, F.lit(True).alias("is_later"))
    excerpts = _extract_excerpts(
        texts, later_ranges.union(pairs.select(*_SOURCE_RANGE, F.lit(False)))
    )
    later, sources = (
        excerpts.filter(side).select(*_LATER_RANGE, "words")
        for side in ("is_later", "is_source")
    )
    sources = sources.toDF(*_SOURCE_RANGE, "source_words")
    n_passes = min(estimate_size_bytes(excerpts) // _WAVE_BYTES + 1, _MAX_PASSES)
    results = []
    for pass_idx in range(n_passes):
        in_pass = F.pmod(F.xxhash64("doc_id"), F.lit(n_passes)) == pass_idx
        pass_sources = (
            sources
            if n_passes == 1
            else prefilter_by_keys(
                sources, pairs.filter(in_pass).select(*_SOURCE_RANGE)
            )
        )
        results.append(
            _align_pairs(
                pairs.filter(in_pass),
                later.filter(in_pass),
                pass_sources,
                similarity,
                min_words,
            )
        )
    return union_all(results)


@materialized
def _align_pairs(
    pairs: DataFrame,
    later_words: DataFrame,
    source_words: DataFrame,
    similarity: Similarity,
    min_words: int,
) -> DataFrame:
    joined = materialize(pairs.join(later_words, _LATER_RANGE))
    joined = bulk_join(joined, source_words, on=_SOURCE_RANGE, spread_by=["doc_id"])
    word_cols = F.concat("words", "source_words").alias("both"), F.length(
        "words"
    ).alias("size")
    joined = joined.select(*word_cols, "doc_id", "start", "source", "origin", "hits")
    return map_portions(
        joined, partial(_align_chunk, similarity, min_words), _ALIGNED_SCHEMA
    )


def _select_anchors(width: int, spacing: int, texts: pa.Array, ids: pa.Array):
    """Select minimizers: the ``width``-word n-gram with the smallest hash in each window of ``spacing`` n-grams."""
    words, _, _ = hash_words_with_spans(texts)
    bounds = offsets(words.counts)
    hashes = window_hashes(words.hashes(), width)
    windows = expand_ranges(
        bounds[:-1], np.maximum(words.counts - (width + spacing - 2), 0)
    )
    window_minimizers = minimizers(hashes, spacing)[windows]
    positions = window_minimizers[run_starts(window_minimizers)]
    doc_idx = np.searchsorted(bounds, positions, "right") - 1
    return (
        hashes[positions].view(np.int64),
        ids.take(doc_idx),
        positions - bounds[doc_idx],
    )


def _hash_ngrams_in_spans(
    width: int, texts: pa.Array, ids: pa.Array, span_lists: pa.ListArray
):
    """Hash every ``width``-word n-gram that starts within one of the spans."""
    words, _, _ = hash_words_with_spans(texts)
    doc_idx, starts, counts = _clip_spans(words, span_lists, width)
    doc_idx = np.repeat(doc_idx, counts)
    positions = expand_ranges(starts, counts)
    return (
        window_hashes(words.hashes(), width)[positions].view(np.int64),
        ids.take(doc_idx),
        positions - offsets(words.counts)[doc_idx],
    )


@materialized
def _find_frequent_anchor_spans(seen: DataFrame, spacing: int) -> DataFrame:
    """Return, per document, the possible start ranges of passages whose first anchor occurs more than twice."""

    def merge_windows(sighting_lists: pa.Array, ids: pa.Array):
        records, record_counts = unpack_records(sighting_lists, OCCURRENCE_DTYPE)
        doc_idx = parent_indices(record_counts)[records["crowded"]]
        end = records["start"][records["crowded"]] + 1
        is_boundary = np.ones(len(end) + 1, bool)
        is_boundary[1:-1] = (np.diff(doc_idx) > 0) | (np.diff(end) > spacing)
        bounds = np.maximum(end[is_boundary[:-1]] - spacing, 0), end[is_boundary[1:]]
        unique_doc_idx, counts = np.unique(doc_idx[is_boundary[1:]], return_counts=True)
        return ids.take(unique_doc_idx), to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), counts
        )

    return map_portions(
        seen.select("seen", "doc_id"),
        merge_windows,
        "doc_id long, spans array<struct<start: int, end: int>>",
    )


def _collect_hits(sighting_lists: pa.Array, ids: pa.Array):
    """Return sorted hits (anchor occurrences after the first) and their min/max positions per document and source."""
    records, record_counts = unpack_records(sighting_lists, OCCURRENCE_DTYPE)
    doc_id = np.repeat(ids.to_numpy(), record_counts)
    hit_idx = np.flatnonzero(
        (doc_id != records["source"]) | (records["start"] != records["origin"])
    )
    position_key = (
        records["start"][hit_idx].astype(np.int64) << 32 | records["origin"][hit_idx]
    )
    hit_idx = hit_idx[
        np.lexsort((position_key, records["source"][hit_idx], doc_id[hit_idx]))
    ]
    doc_id, (source, start, origin) = doc_id[hit_idx], (
        records[name][hit_idx] for name in ("source", "start", "origin")
    )
    group_starts = np.union1d(run_starts(doc_id), run_starts(source))
    extrema = (
        reducer.reduceat(values, group_starts)
        for values in (start, origin)
        for reducer in (np.minimum, np.maximum)
    )
    return (
        doc_id[group_starts],
        source[group_starts],
        packed(_HIT_DTYPE, np.diff(group_starts, append=len(hit_idx)), start, origin),
        *extrema,
    )


@materialized
def _find_candidate_pairs(
    texts: DataFrame, similarity: Similarity, min_words: int
) -> DataFrame:
    """Return each document-source pair's ``hits`` and the word range a passage around them can cover on each side."""
    min_run = min_matching_run_length(similarity, min_words)
    n_buckets = estimate_bucket_count(texts)
    width = max(min(ANCHOR_WORDS, min_run), similarity.shingle_words)
    spacing = max(min_run - width + 1, 1)
    anchors = sightings(
        texts.select("text", "doc_id"),
        partial(_select_anchors, width, spacing),
        n_buckets,
    )
    frequent_spans = join_document_results(
        texts, _find_frequent_anchor_spans(anchors, spacing), how="inner"
    ).select("text", "doc_id", "spans")
    ngrams = sightings(
        frequent_spans, partial(_hash_ngrams_in_spans, min_words), n_buckets
    ).toDF("doc_id", "runs")
    occurrences = F.concat("seen", F.coalesce("runs", F.lit(b""))).alias("both")
    pairs = map_portions(
        anchors.join(ngrams, "doc_id", "left").select(occurrences, "doc_id"),
        _collect_hits,
        _HITS_SCHEMA,
    )
    # A matching run without an anchor is too short to offset the preceding edit, so the hits bound a passage's extent.
    padding = 2 * min_run * (F.length("hits") / _HIT_DTYPE.itemsize + 1) + min_words

    def pad_range(start: str, end: str) -> list[Column]:
        start_step = F.greatest(
            F.floor((F.col(f"min_{start}") - padding) / _EXCERPT_STEP), F.lit(0)
        )
        end_step = F.ceil((F.col(f"max_{start}") + padding) / _EXCERPT_STEP)
        return [
            (start_step * _EXCERPT_STEP).cast("int").alias(start),
            (end_step * _EXCERPT_STEP).cast("int").alias(end),
        ]

    return pairs.select(
        "doc_id",
        "source",
        "hits",
        *pad_range("start", "end"),
        *pad_range("origin", "origin_end"),
    )


def _clip_spans(
    words: HashedWords, span_lists: pa.ListArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's document index, flattened word offset and number of ``width``-word n-grams starting in it."""
    spans, span_counts = flatten_list_array(span_lists)
    doc_idx = parent_indices(span_counts)
    ngram_counts = np.maximum(words.counts - width + 1, 0)[doc_idx]
    start, end = (
        np.clip(field.to_numpy(), 0, ngram_counts) for field in spans.flatten()[:2]
    )
    return doc_idx, offsets(words.counts)[doc_idx] + start, end - start


@materialized
def _extract_excerpts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Return the hashed ``words`` in each distinct range. The lowest bit marks the first word of a line."""

    def slice_word_hashes(texts: pa.Array, ids: pa.Array, span_lists: pa.ListArray):
        words, word_starts, _ = hash_words_with_spans(texts)
        hashes = words.hashes() & ~_LINE_START_BIT
        hashes[line_bounds(texts, words, word_starts)[:-1]] |= _LINE_START_BIT
        doc_idx, span_starts, counts = _clip_spans(words, span_lists, 1)
        excerpts = to_binary_array(
            gather_ranges(hashes, span_starts, counts).view(np.uint8), 8 * counts
        )
        return ids.take(doc_idx), *span_lists.flatten().flatten(), excerpts

    side_flags = F.bool_or("is_later").alias("is_later"), F.bool_or(
        ~F.col("is_later")
    ).alias("is_source")
    distinct_ranges = wanted.groupBy("doc_id", "start", "end").agg(*side_flags)
    spans = F.sort_array(
        F.collect_list(F.struct("start", "end", "is_later", "is_source"))
    ).alias("spans")
    joined = join_document_results(
        texts, materialize(distinct_ranges.groupBy("doc_id").agg(spans)), how="inner"
    )
    schema = "doc_id long, start int, end int, is_later boolean, is_source boolean, words binary"
    return map_portions(
        joined.select("text", "doc_id", "spans"), slice_word_hashes, schema
    )


def _align_chunk(
    similarity: Similarity, min_words: int, both: pa.Array, *columns: pa.Array
):
    (data, lengths), (hits, hit_counts) = flatten_binary_array(both), unpack_records(
        columns[-1], _HIT_DTYPE
    )
    hashes = data.view(np.uint64)
    overlap = similarity.shingle_words - 1
    is_line_start = (hashes & _LINE_START_BIT).astype(bool)
    shingles = window_hashes(hashes >> 1, overlap + 1)
    line_numbers = np.cumsum(is_line_start)
    hits = np.column_stack([hits["start"], hits["origin"]])
    bounds = offsets(lengths // 8).tolist()
    hit_bounds = offsets(hit_counts).tolist()
    rows = []
    for pair_idx, (size, doc_id, start, source, origin) in enumerate(
        zip(*(column.tolist() for column in columns[:-1]))
    ):
        pair_start = bounds[pair_idx]
        split = bounds[pair_idx] + size // 8
        pair_end = bounds[pair_idx + 1]
        later = shingles[pair_start : split - overlap]
        earlier = shingles[split : pair_end - overlap]
        same_doc_offset = start - origin if doc_id == source else None
        alignment = Alignment(
            later,
            earlier,
            line_numbers[pair_start:split],
            same_doc_offset,
            similarity,
            min_words,
        )
        pair_hits = hits[hit_bounds[pair_idx] : hit_bounds[pair_idx + 1]] - (
            start,
            origin,
        )
        for later_start, later_end, source_start, source_end in alignment.passages(
            pair_hits
        ):
            line_flags = (
                is_line_start[pair_start + later_start],
                pair_start + later_end == split
                or is_line_start[pair_start + later_end],
            )
            rows.append(
                (
                    doc_id,
                    start + later_start,
                    start + later_end,
                    source,
                    origin + source_start,
                    origin + source_end,
                    *line_flags,
                )
            )
    return np.array(rows, np.int64).reshape(-1, 8).T


def _snap_to_common_boundaries(
    aligned: DataFrame, margins: list[tuple[int, int]]
) -> DataFrame:
    """Trim mid-line passage boundaries by one of the margins if the trimmed source range has more copies."""

    def compute_trims(range_lists: pa.ListArray, sources: pa.Array):
        rows = []
        for source, ranges in zip(sources.tolist(), range_lists):
            copy_counts = {
                (start, end): count
                for start, end, count in map(dict.values, ranges.as_py())
            }
            for start, end in copy_counts:
                trimmed_counts = [
                    copy_counts.get((start + left, end - right), 0)
                    for left, right in margins
                ]
                if max(trimmed_counts) > copy_counts[start, end]:
                    rows.append(
                        (
                            source,
                            start,
                            end,
                            *margins[trimmed_counts.index(max(trimmed_counts))],
                        )
                    )
        return np.array(rows, np.int64).reshape(-1, 5).T

    source_cols = ["source", "origin", "origin_end"]
    range_counts = aligned.groupBy(source_cols).count()
    by_source = range_counts.groupBy("source").agg(
        F.collect_list(F.struct("origin", "origin_end", "count")).alias("ranges")
    )
    trims = materialize(
        map_portions(
            by_source.select("ranges", "source"),
            compute_trims,
            f"{_SOURCE_SCHEMA}, before int, after int",
        )
    )
    start = F.col("start") + F.zeroifnull(F.when(~F.col("opens_line"), F.col("before")))
    end = F.col("end") - F.zeroifnull(F.when(~F.col("closes_line"), F.col("after")))
    return skew_join(aligned, trims, on=source_cols, spread_by=["doc_id"]).withColumns(
        {"start": start, "end": end}
    )


def _emit_passage_and_source_spans(
    margins: list[tuple[int, int]], passage_lists: pa.ListArray, ids: pa.Array
):
    """Emit each passage and its source, unless it only adds a mid-line margin to a passage with an earlier source."""
    rows = []
    for doc_id, passages in zip(ids.tolist(), passage_lists):
        emitted = set()
        for source, origin, origin_end, start, end, opens_line, closes_line in map(
            dict.values, passages.as_py()
        ):
            trimmed = (
                (
                    start if opens_line else start + left,
                    end if closes_line else end - right,
                )
                for left, right in margins
            )
            if emitted.isdisjoint(trimmed):
                emitted.add((start, end))
                rows += [
                    (doc_id, start, end, True),
                    (source, origin, origin_end, False),
                ]
    return np.array(rows, np.int64).reshape(-1, 4).T
