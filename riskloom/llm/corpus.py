"""Helpers for reading, joining and deduplicating corpus tables.

A corpus has an integer ``doc_id`` column and a ``text`` column, and may have any other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import skew_join, is_broadcastable
from riskloom.workspace import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def join_document_results(
    docs: DataFrame, results: DataFrame, on: str = "doc_id", how: str = "left"
) -> DataFrame:
    """Join documents with a narrow, materialized table of per-document results.

    The results are broadcast when small enough, which avoids shuffling the text.
    """
    return docs.join(
        F.broadcast(results) if is_broadcastable(results) else results, on, how
    )


def bulk_join(
    left: DataFrame, right: DataFrame, on: list[str], spread_by: list[str]
) -> DataFrame:
    """Inner join two tables that both scale with the corpus, salting the hot keys of ``left``.

    ``right`` can be over ten times larger in memory than on disk, so it is broadcast only if it fits
    within the session's ``autoBroadcastJoinThreshold``.
    """
    threshold = (
        left.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return skew_join(
        left, right, on=on, how="inner", spread_by=spread_by, broadcast_bytes=threshold
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by operators that compare documents.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one whose
    text sorts last is kept. If there are no duplicates, this only costs a scan of the id column.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = materialize(duplicate_ids)
    sort_key = F.struct("text", F.to_json(F.struct("*")))
    duplicates = docs.join(duplicate_ids, "doc_id", "left_semi")
    duplicates = duplicates.select(
        "doc_id", F.struct("*").alias("row"), sort_key.alias("rank")
    )
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(F.max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .select(docs["*"])
        .unionByName(deduplicated)
    )
