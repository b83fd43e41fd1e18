"""Utilities for merging byte spans and removing them from document text. A span's ``end`` is exclusive."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.arrays import (
    to_binary_array,
    flatten_binary_array,
    flatten_list_array,
    offsets,
    expand_ranges,
    sums,
)
from riskloom.llm.batches import computed_column
from riskloom.llm.corpus import join_document_results

REMOVED_SPANS = "removed_spans"


def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans (``start``, ``end``) per key. Each key must belong to a single document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    marked = spans.withColumn(
        "opens",
        F.when(F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")),
    )
    merged_start = F.max("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        marked.withColumn("start", merged_start)
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"))
    )


def group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with its distinct spans in the ``spans`` array, sorted ascending."""
    span = F.struct(
        F.col("start").cast("int").alias("start"), F.col("end").cast("int").alias("end")
    )
    return spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def with_removed_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add the materialized output of :func:`group_spans_by_document` as ``removed_spans``, empty for unmatched rows."""
    docs = docs.drop(REMOVED_SPANS)
    joined = join_document_results(docs, spans.toDF("doc_id", REMOVED_SPANS))
    return joined.select(
        docs["*"], F.coalesce(REMOVED_SPANS, F.array()).alias(REMOVED_SPANS)
    )


def removed_bytes() -> Column:
    """Return the number of bytes covered by ``removed_spans``."""
    return F.aggregate(
        REMOVED_SPANS,
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def remaining_bytes() -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``removed_spans``. Null text yields empty bytes."""
    return computed_column(
        ["text", REMOVED_SPANS],
        partial(_remove_span_bytes, whole_characters=False),
        "binary",
    )


def remaining_text() -> Column:
    """Return ``text`` without ``removed_spans``, dropping partially covered characters. Nulls are preserved."""
    remaining = computed_column(
        ["text", REMOVED_SPANS],
        partial(_remove_span_bytes, whole_characters=True),
        "binary",
    )
    return F.when(F.col("text").isNotNull(), remaining.cast("string"))


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans``, the materialized output of :func:`group_spans_by_document`, from the texts.

    All columns are preserved. Documents left empty or whitespace-only by the removal are dropped.
    If an ``n_chars`` column is present, it is recomputed for the modified texts.
    """
    marked = with_removed_spans(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("row")),
        spans,
    )
    is_modified = F.size(REMOVED_SPANS) > 0
    row = F.col("row")
    cleaned = marked.withColumn("text", remaining_text()).filter(
        ~is_modified | F.col("text").rlike(r"\S")
    )
    columns = {name: row[name] for name in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_modified, length).otherwise(row.n_chars)
    return cleaned.select(*(value.alias(name) for name, value in columns.items()))


def _remove_span_bytes(
    texts: pa.Array, span_lists: pa.ListArray, whole_characters: bool
) -> pa.Array:
    data, lengths = flatten_binary_array(texts)
    spans, counts = flatten_list_array(span_lists)
    starts, ends = (field.to_numpy() for field in spans.flatten())
    keep_mask = np.ones(len(data), bool)
    keep_mask[
        expand_ranges(np.repeat(offsets(lengths)[:-1], counts) + starts, ends - starts)
    ] = False
    if whole_characters:
        non_final_idx = np.flatnonzero(data[1:] & 0xC0 == 0x80)
        # A UTF-8 character has at most three continuation bytes, so three passes propagate a removal to all its bytes.
        for _ in range(3):
            split_idx = non_final_idx[
                keep_mask[non_final_idx] != keep_mask[non_final_idx + 1]
            ]
            keep_mask[split_idx] = keep_mask[split_idx + 1] = False
    return to_binary_array(data[keep_mask], sums(keep_mask, lengths))
