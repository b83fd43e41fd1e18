"""Exact substring deduplication: find repeats of a minimum length across a corpus with a sharded suffix array.

1. Each window of ``min_bytes`` selects a shorter substring as its anchor (a minimizer), based only on
   content. Consecutive windows that select the same anchor position form a segment.
2. Identical windows have identical anchors, so a segment with a unique anchor cannot contain a repeat.
   Only the remaining segments are extracted from the texts.
3. Segments are deduplicated and partitioned into shards by a key that identical windows share.
   Segments with a frequent anchor are split further so that no hot key is too large for one task.
4. Each shard sorts its suffixes and emits its maximal repeats with all their occurrences.
5. Long repeats are found as fragments across multiple shards, and the fragments are then merged.

Hashes are only used to route the work; windows are compared for equality byte by byte.
"""

from __future__ import annotations

import math
from typing import NamedTuple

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
    run_starts,
    sums,
)
from riskloom.llm.batches import arrow_schema, to_record_batch, map_portions
from riskloom.llm.corpus import bulk_join, deduplicate_by_doc_id
from riskloom.llm.hashing import minimizers, window_hashes
from riskloom.llm.spans import (
    merge_spans,
    group_spans_by_document,
    with_removed_spans,
    remove_spans,
)
from riskloom.llm.suffix_array import find_maximal_repeats
from riskloom.operators.columns import union_all
from riskloom.workspace import materialize, materialized

MIN_BYTES = 100
SUFFIXES_PER_SHARD = 200_000

_HASHING_CHUNK_BYTES = 1 << 17
_REPEAT_GROUP_SCHEMA = (
    "first_doc_id long, first_start int, length int, n_occurrences long"
)
_OCCURRENCE_SCHEMA = f"{_REPEAT_GROUP_SCHEMA}, doc_id long, start int, key long, segment_id long, offset int, fills_copies boolean"


class _SegmentLayout(NamedTuple):
    """Parameters for grouping windows into segments. A window's lead is the byte offset of its anchor within it."""

    window: int
    shard_suffixes: int

    @property
    def anchor(self) -> int:
        return 1 << max(0, (self.window // 3).bit_length() - 1)

    @property
    def leads(self) -> int:
        return self.window - self.anchor + 1

    def anchors(self, texts: pa.Array, doc_ids: pa.Array):
        """Return the anchor hash, document id, anchor position, and minimum and maximum lead of each segment."""
        data, lengths = flatten_binary_array(texts)
        doc_offsets = offsets(lengths)
        hashes = window_hashes(data, self.anchor)
        window_starts = expand_ranges(
            doc_offsets[:-1], np.maximum(lengths - self.window + 1, 0)
        )
        minimizer_pos = minimizers(hashes, self.leads)[window_starts]
        first_window_idx = run_starts(minimizer_pos)
        anchor_pos = minimizer_pos[first_window_idx]
        run_lengths = np.diff(first_window_idx, append=len(minimizer_pos))
        doc_idx = np.searchsorted(doc_offsets, anchor_pos, "right") - 1
        max_lead = anchor_pos - window_starts[first_window_idx]
        return (
            hashes[anchor_pos].view(np.int64),
            doc_ids.take(doc_idx),
            anchor_pos - doc_offsets[doc_idx],
            max_lead - run_lengths + 1,
            max_lead,
        )

    def segments(self, texts: pa.Array, doc_ids: pa.Array, anchor_lists: pa.ListArray):
        """Extract each segment with the offset and length of its core, the bytes hashed into its partition key.

        Leads are grouped into bins of ``bin_width``, and the core is the substring common to all windows in
        a bin. More frequent anchors get narrower bins, so each key has at most ``shard_suffixes`` windows
        or, at the minimum width of 2, segments that differ only in their first and last bytes.
        """
        data, lengths = flatten_binary_array(texts)
        anchors, anchors_per_doc = flatten_list_array(anchor_lists)
        anchor_pos, min_lead, max_lead, frequency = (
            field.to_numpy() for field in anchors.flatten()
        )
        bin_width = np.minimum(
            np.maximum(self.shard_suffixes // frequency, 2), self.leads
        )
        n_bins = max_lead // bin_width - min_lead // bin_width + 1
        anchor_idx = parent_indices(n_bins)
        bin_min = expand_ranges(min_lead // bin_width, n_bins) * bin_width[anchor_idx]
        bin_max = np.minimum(bin_min + bin_width[anchor_idx], self.leads) - 1
        min_lead = np.maximum(min_lead[anchor_idx], bin_min)
        max_lead = np.minimum(max_lead[anchor_idx], bin_max)
        doc_idx = parent_indices(anchors_per_doc)[anchor_idx]
        starts = anchor_pos[anchor_idx] - max_lead
        sizes = self.window + max_lead - min_lead
        segments = to_binary_array(
            gather_ranges(data, offsets(lengths)[doc_idx] + starts, sizes), sizes
        )
        return (
            doc_ids.take(doc_idx),
            starts,
            segments,
            max_lead - bin_min,
            self.window - (bin_max - bin_min),
        )


@materialized
def repeat_groups(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_suffixes: int = SUFFIXES_PER_SHARD,
) -> DataFrame:
    """Return one row per occurrence (``doc_id``, ``start``) of each maximal repeat of at least ``min_bytes`` UTF-8 bytes.

    A repeat is identified by ``first_doc_id``, ``first_start`` and ``length``, and has ``n_occurrences`` rows.
    A substring that also occurs elsewhere is reported as a separate repeat, and the longer repeat may be
    split into the fragments on either side of it. Edge cases are handled as in :func:`mark_repeats`.
    """
    layout = _SegmentLayout(min_bytes, shard_suffixes)
    segments = _extract_segments(deduplicate_by_doc_id(docs), layout)
    start = F.col("start")
    shift = F.col("shift")
    fragment_keys = ["first_doc_id", "first_start", "length"]
    occurrences = _propagate_to_copies(
        _find_repeats_in_shards(segments, layout), segments
    )
    occurrences = materialize(
        occurrences.withColumns(
            {"shift": start - F.col("first_start"), "end": start + F.col("length")}
        )
    )
    # Merge fragments that overlap and whose occurrences have the same positions relative to the first occurrence.
    patterns = materialize(
        occurrences.groupBy(*fragment_keys).agg(
            F.bit_xor(F.xxhash64("doc_id", "shift")).alias("pattern")
        )
    )
    fragments = bulk_join(
        occurrences, patterns, on=fragment_keys, spread_by=["doc_id", "start"]
    )
    merged = merge_spans(
        fragments, "doc_id", "first_doc_id", "shift", "pattern", "n_occurrences"
    )
    first_start = (start - shift).alias("first_start")
    length = (F.col("end") - start).alias("length")
    return merged.select(
        "first_doc_id", first_start, length, "n_occurrences", "doc_id", "start"
    )


def mark_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_suffixes: int = SUFFIXES_PER_SHARD,
) -> DataFrame:
    """Add ``removed_spans``: the byte ranges covered by substrings of ``min_bytes`` that have an earlier occurrence.

    An earlier occurrence is in a document with a smaller id, or at a smaller offset in the same document;
    the two may overlap. Matching runs on the original input and never crosses document boundaries.
    ``shard_suffixes`` controls the shard size and does not affect the result.

    Null, empty and short texts have no spans, and long texts are not truncated. Null and duplicate ids are
    handled by :func:`~riskloom.llm.corpus.deduplicate_by_doc_id`. Other columns are preserved, except that
    an existing ``removed_spans`` is replaced. Empty input produces no rows.
    """
    docs = deduplicate_by_doc_id(docs)
    return with_removed_spans(
        docs, _find_repeated_spans(docs, _SegmentLayout(min_bytes, shard_suffixes))
    )


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    shard_suffixes: int = SUFFIXES_PER_SHARD,
) -> DataFrame:
    """Remove the spans that :func:`mark_repeats` reports, using :func:`~riskloom.llm.spans.remove_spans`."""
    docs = deduplicate_by_doc_id(docs)
    return remove_spans(
        docs, _find_repeated_spans(docs, _SegmentLayout(min_bytes, shard_suffixes))
    )


@materialized
def _find_repeated_spans(docs: DataFrame, layout: _SegmentLayout) -> DataFrame:
    segments = _extract_segments(docs, layout)
    repeats = _find_repeats_in_shards(segments, layout)
    # Later copies of a segment are removed entirely, so nested repeats only matter for the first copy.
    occurrences = union_all(
        [
            repeats.filter("NOT fills_copies"),
            _propagate_to_copies(repeats.filter("fills_copies"), segments),
        ]
    )
    duplicates = occurrences.filter("doc_id != first_doc_id OR start != first_start")
    spans = duplicates.select(
        "doc_id", "start", (F.col("start") + F.col("length")).alias("end")
    )
    return group_spans_by_document(merge_spans(spans, "doc_id"))


def _propagate_to_copies(occurrences: DataFrame, segments: DataFrame) -> DataFrame:
    """Propagate occurrences from the first copy of each segment to all of its copies."""
    positions = segments.select(
        "key", F.xxhash64("segment").alias("segment_id"), "doc_id", "start"
    )
    joined = bulk_join(
        positions,
        occurrences.drop("doc_id", "start"),
        on=["key", "segment_id"],
        spread_by=["doc_id", "start"],
    )
    start = (F.col("start") + F.col("offset")).alias("start")
    return joined.select(
        "first_doc_id", "first_start", "length", "n_occurrences", "doc_id", start
    )


@materialized
def _find_repeated_anchors(docs: DataFrame, layout: _SegmentLayout) -> DataFrame:
    """Return the anchors that occur more than once in the corpus, grouped by document."""
    schema = "anchor long, doc_id long, at int, least int, most int"
    anchors = materialize(
        map_portions(
            docs.select("text", "doc_id"), layout.anchors, schema, _HASHING_CHUNK_BYTES
        )
    )
    repeated = bulk_join(
        anchors,
        _count_repeated_anchors(anchors),
        on=["anchor"],
        spread_by=["doc_id", "at"],
    )
    return repeated.groupBy("doc_id").agg(
        F.collect_list(F.struct("at", "least", "most", "count")).alias("anchors")
    )


@materialized
def _count_repeated_anchors(anchors: DataFrame) -> DataFrame:
    return anchors.groupBy("anchor").count().filter(F.col("count") > 1)


@materialized
def _extract_segments(docs: DataFrame, layout: _SegmentLayout) -> DataFrame:
    docs_with_anchors = docs.select("doc_id", "text").join(
        _find_repeated_anchors(docs, layout), "doc_id"
    )
    schema = "doc_id long, start int, segment binary, core_offset int, core_length int"
    segments = map_portions(
        docs_with_anchors.select("text", "doc_id", "anchors"),
        layout.segments,
        schema,
        _HASHING_CHUNK_BYTES,
    )
    core = F.substring("segment", F.col("core_offset") + 1, F.col("core_length"))
    return segments.select(F.xxhash64(core).alias("key"), "segment", "doc_id", "start")


@materialized
def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    first = F.min(F.struct("doc_id", "start")).alias("first")
    copies = F.count("*").alias("copies")
    return (
        segments.groupBy("key", "segment")
        .agg(first, copies)
        .select("key", "segment", "first.*", "copies")
    )


@materialized
def _find_repeats_in_shards(segments: DataFrame, layout: _SegmentLayout) -> DataFrame:
    """Return one row per occurrence of a maximal repeat in the first copy of a segment.

    ``fills_copies`` is true if the occurrence covers an entire segment that has duplicates.
    """
    distinct_segments = _deduplicate_segments(segments)
    schema = arrow_schema(_OCCURRENCE_SCHEMA)

    def scan_shard(shard: pa.Table) -> pa.Table:
        keys, segment_ids, doc_ids, starts, copies = (
            shard[name].to_numpy()
            for name in ("key", "segment_id", "doc_id", "start", "copies")
        )
        data, sizes = flatten_binary_array(shard["segment"].combine_chunks())
        repeats = find_maximal_repeats(data, sizes, copies, layout.window)
        segment_idx = repeats.strings
        repeat_idx = parent_indices(repeats.sizes)
        doc_ids = doc_ids[segment_idx]
        starts = starts[segment_idx] + repeats.offsets
        first_idx = np.lexsort((starts, doc_ids, repeat_idx))[
            offsets(repeats.sizes)[repeat_idx]
        ]
        lengths = repeats.lengths[repeat_idx]
        n_occurrences = sums(copies[segment_idx], repeats.sizes)[repeat_idx]
        fills_copies = (lengths == sizes[segment_idx]) & (copies[segment_idx] > 1)
        occurrence_columns = (
            doc_ids,
            starts,
            keys[segment_idx],
            segment_ids[segment_idx],
            repeats.offsets,
            fills_copies,
        )
        return pa.table(
            to_record_batch(
                (
                    doc_ids[first_idx],
                    starts[first_idx],
                    lengths,
                    n_occurrences,
                    *occurrence_columns,
                ),
                schema,
            )
        )

    (n_suffixes,) = distinct_segments.agg(
        F.sum(F.length("segment") - (layout.window - 1))
    ).first()
    shard_id = F.pmod(
        "key", F.lit(math.ceil((n_suffixes or 1) / layout.shard_suffixes))
    )
    sharded = distinct_segments.withColumns(
        {"segment_id": F.xxhash64("segment"), "shard": shard_id}
    )
    return sharded.groupBy("shard").applyInArrow(scan_shard, _OCCURRENCE_SCHEMA)
