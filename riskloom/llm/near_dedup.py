"""Near-duplicate document detection using LSH on min-max signatures, verified against the full shingle sets."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_portions
from riskloom.llm.corpus import join_document_results, deduplicate_by_doc_id
from riskloom.llm.linking import Similarity, link_near_duplicates
from riskloom.llm.minhash import (
    SKETCH_SCHEMA,
    Banding,
    min_max_signatures,
    build_sketches,
)
from riskloom.workspace import materialize, materialized

RECALL = 0.9999
PERMUTATIONS = 144

_BITMAP_WORDS = 32


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    recall: float = RECALL,
    permutations: int = PERMUTATIONS,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept`` per ``doc_id``.

    There are no false positives. A pair exactly at the threshold is found with probability ``recall``, more
    similar pairs with higher probability, and identical sets always. Each of the ``permutations`` yields two
    signature values; more permutations make the bands more selective.

    A null, empty or blank text has no shingles, matches nothing and is kept. A text shorter than a shingle
    counts as one shingle, and long texts are not truncated. Null and duplicate ids are handled by
    :func:`~riskloom.llm.corpus.deduplicate_by_doc_id`. Other columns are ignored, and empty input returns no rows.
    """
    return _compute_duplicate_groups(
        deduplicate_by_doc_id(docs), similarity, recall, permutations
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    recall: float = RECALL,
    permutations: int = PERMUTATIONS,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicate_groups` group, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = (
        _compute_duplicate_groups(docs, similarity, recall, permutations)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return join_document_results(docs, duplicates, how="left_anti").select(docs["*"])


@materialized
def _compute_duplicate_groups(
    docs: DataFrame, similarity: Similarity, recall: float, permutations: int
) -> DataFrame:
    banding = Banding.tuned(similarity.threshold, recall, 2 * permutations)

    def sketch_chunk(texts: pa.Array, ids: pa.Array):
        sets = similarity.sets(texts)
        return ids, *build_sketches(
            sets,
            min_max_signatures(sets, banding.bands * banding.rows),
            banding,
            _BITMAP_WORDS,
        )

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sketches = materialize(
        map_portions(
            texts.select("text", "id"), sketch_chunk, f"id long, {SKETCH_SCHEMA}"
        )
    )
    groups = link_near_duplicates(
        sketches,
        lambda ids: join_document_results(texts, ids, "id", "left_semi"),
        similarity,
    )
    return sketches.join(groups, "id", "left").select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"),
        F.col("component").isNull().alias("kept"),
    )
