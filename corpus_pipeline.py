"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination and tokenization.

Each stage writes its output as Parquet to shared storage, and the next stage reads it from there. All
stages except the last preserve the schema of ``documents``.

Null or empty text passes all filters and produces no token IDs. From the second stage on, rows with a
null ID are dropped and rows that share an ID count as one document. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.jobs import PIECE_MODEL_FILE, tokenizer_path
from riskloom.llm.near_dedup import drop_near_duplicates
from riskloom.llm.pieces import PieceModel
from riskloom.llm.repeat_dedup import remove_repeats
from riskloom.llm.toxicity import drop_toxic, train_toxicity_model
from riskloom.workspace import materialized


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``labels`` and drop the documents it flags."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_exact_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated 100-byte substrings after their first occurrence and drop documents that become empty."""
    return remove_repeats(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as its n-best SentencePiece segmentations and check that the best one round-trips."""
    return PieceModel.load(tokenizer_path(PIECE_MODEL_FILE)).encode_documents(docs)


STAGES = [
    ("toxicity", filter_toxic),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_exact_repeats),
    ("decontamination", decontaminate),
    ("sentencepiece", encode_pieces),
]


@materialized
def _run_stages(spark: SparkSession, sf_dir: str, stages: int) -> DataFrame:
    """Materialize the first ``stages`` stages, deleting each intermediate output once the next is written."""
    docs = (
        _run_stages(spark, sf_dir, stages - 1)
        if stages > 1
        else read_corpus_table(spark, sf_dir, "documents")
    )
    _, stage_fn = STAGES[stages - 1]
    return stage_fn(spark, docs, sf_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized corpus."""
    return _run_stages(spark, sf_dir, len(STAGES))
