"""Corpus jobs. Each runs one operator with default settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.corpus import read_corpus_table
from riskloom.llm.decontamination import mark_contaminated
from riskloom.llm.language_model import score_documents, train_language_model
from riskloom.llm.near_dedup import find_near_duplicate_groups
from riskloom.llm.paragraph_dedup import mark_repeated_paragraphs
from riskloom.llm.pieces import PieceModel
from riskloom.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from riskloom.llm.repeat_dedup import mark_repeats
from riskloom.llm.spans import (
    REMOVED_SPANS,
    remaining_bytes,
    remaining_text,
    removed_bytes,
)
from riskloom.llm.token_store import TokenStore
from riskloom.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from riskloom.llm.url_filter import find_hosts_with_keywords, apply_url_rules
from riskloom.operators.columns import create_local_df
from riskloom.workspace import materialize, resolve_output_dir

PIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# Static URL rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_holdout(num_buckets: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_buckets == 0


def _removal_summary_columns() -> list[Column]:
    return [
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        removed_bytes().alias("n_removed"),
        F.size(REMOVED_SPANS).cast("long").alias("n_spans"),
    ]


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles overlap by at least 75%, keeping the first in each group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the base rules and threshold rules learned from the quality labels."""
    statistics = materialize(compute_text_statistics(_read_texts(spark, data_dir)))
    rules = learn_quality_rules(
        statistics, read_corpus_table(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(statistics, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rule"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding 20% of the ids out of training for evaluation."""
    docs = _read_texts(spark, data_dir)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout(5))
    )
    scored = docs.select(
        "doc_id", _is_holdout(5).alias("held_out"), score_toxicity(model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def paragraph_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and copied passages that are near duplicates of earlier ones from each document."""
    marked = mark_repeated_paragraphs(_read_texts(spark, data_dir))
    return marked.select(
        "doc_id",
        *_removal_summary_columns(),
        REMOVED_SPANS,
        remaining_text().alias("text"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the static URL rules, falling back to spam keywords in the hostname."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    verdicts = apply_url_rules(
        pages, rules, materialize(find_hosts_with_keywords(pages))
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocked_host")


def exact_repeat_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing every 100-byte substring that also occurs at an earlier position."""
    marked = mark_repeats(_read_texts(spark, data_dir))
    return marked.select(
        "doc_id",
        *_removal_summary_columns(),
        F.sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model and a unigram baseline, both trained on 90% of the ids."""
    docs = _read_texts(spark, data_dir)
    model = train_language_model(docs.filter(~_is_holdout(10)))
    held_out = _is_holdout(10).alias("held_out")
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    scores = score_documents(docs, model, in_training=~_is_holdout(10))
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def piece_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as its top three SentencePiece segmentations and check that the best one round-trips."""
    return PieceModel.load(
        tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    ).encode_documents(_read_texts(spark, data_dir))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per document, the benchmark items that have at least 75% of their five-word shingles in the document."""
    marked = mark_contaminated(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return marked.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.col("matches.item_id").alias("item_ids"),
        F.zeroifnull(F.array_max("matches.containment")).alias("containment"),
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as wavelet-matrix shards of token ids and read back each document's offset from the files."""
    path = f"{resolve_output_dir(spark, out_dir)}/token_store"
    tokenizer = tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    store = TokenStore.write(_read_texts(spark, data_dir), path, tokenizer, END_ID)
    return store.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
