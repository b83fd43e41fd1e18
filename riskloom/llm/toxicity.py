"""Toxicity filtering: train a recurrent network on a bounded sample of labelled texts and score sliding windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import computed_column
from riskloom.llm.window_classifier import ClassifierConfig, WindowClassifier
from riskloom.operators.columns import create_local_df
from riskloom.settings import SEED
from riskloom.workspace import materialize, scratch_scope

THRESHOLD = 0.5
MAX_TEXTS_PER_CLASS = 3_000
MAX_BYTES_PER_CLASS = 6 << 20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ClassifierConfig = ClassifierConfig(),
    max_texts_per_class: int = MAX_TEXTS_PER_CLASS,
    max_bytes_per_class: int = MAX_BYTES_PER_CLASS,
    seed: int = SEED,
) -> WindowClassifier:
    """Train a classifier on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Distinct texts are sampled from each class in a seeded order, without truncation, up to
    ``max_texts_per_class`` and ``max_bytes_per_class``. These limits bound the data collected to the driver.
    The sample depends on the content of the texts, not on row order or partitioning.

    Null ids, texts and labels are ignored. Texts are deduplicated and count as toxic if any copy is labelled toxic.
    If either class is missing, the model predicts a constant score, which is below 0.5 unless all texts were toxic.
    """
    valid_labels = labels.filter(F.col("toxic").cast("int").isin(0, 1))
    key = F.xxhash64(F.lit(seed), "text").alias("key")
    texts = docs.select("doc_id", "text").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    labelled = texts.select("doc_id", key, F.octet_length("text").alias("size")).join(
        doc_labels, "doc_id"
    )
    with scratch_scope():
        deduped = materialize(
            labelled.groupBy("key", "size").agg(F.max("toxic").alias("toxic"))
        )
        class_counts = dict(deduped.groupBy("toxic").count().collect())
        sampled_keys = [
            (key, label)
            for label in (0, 1)
            for key in _sample_keys(
                deduped.filter(F.col("toxic") == label),
                max_texts_per_class,
                max_bytes_per_class,
            )
        ]
    sampled_keys_df = F.broadcast(
        create_local_df(docs.sparkSession, sampled_keys, "key long, toxic int")
    )
    sample = (
        texts.select(key, "text")
        .join(sampled_keys_df, "key")
        .distinct()
        .toArrow()
        .sort_by("key")
    )
    is_toxic = np.asarray(sample["toxic"]) == 1
    odds = (class_counts.get(1, 0) + 0.5) / (class_counts.get(0, 0) + 1)
    return WindowClassifier.fit(
        sample["text"].cast(pa.string()).combine_chunks(), is_toxic, odds, config, seed
    )


def _sample_keys(candidates: DataFrame, max_texts: int, max_bytes: int) -> list[int]:
    keys = []
    for row in candidates.orderBy("key").limit(max_texts).collect():
        if row.size <= max_bytes:
            keys.append(row.key)
            max_bytes -= row.size
    return keys


def score_toxicity(model: WindowClassifier, text: Column | str = "text") -> Column:
    """Return the maximum toxicity score, from 0 to 1, over all sliding windows of a text of any length.

    The text is the model's only input. A null text, or one without letters or digits, scores 0.
    """
    return computed_column([text], model.score, "double")


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores below ``threshold``, with all columns. Rows are scored independently."""
    return docs.filter(score_toxicity(model) < threshold)
