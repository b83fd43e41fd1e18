"""End-to-end tests for the corpus jobs and pipeline."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import jobs, jobs_sql
from riskloom.operators.columns import create_local_df
from tests.helpers import assert_same_table
from tests.llm.samples import (
    collect_by_id,
    make_corpus,
    apply_random_edits,
    get_segments_outside_spans,
    generate_text,
    find_repeated_spans,
    build_shingles,
    cluster_by_jaccard,
    split_words,
)
from tests.llm.test_toxicity import generate_toxic_text


def read_column_by_id(data_dir, table, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(tiny_dir):
    return read_column_by_id(tiny_dir, "documents", "text")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.url_verdicts, jobs_sql.URL_VERDICTS_SQL),
        (jobs.quality_verdicts, jobs_sql.QUALITY_COUNTS_SQL),
        (jobs.language_model_scores, jobs_sql.UNIGRAM_SCORES_SQL),
    ],
    ids=["urls", "quality", "unigrams"],
)
def test_exact_columns_match_reference_sql(spark, tiny_dir, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{tiny_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(job(spark, tiny_dir).select(*expected.schema.names), expected)


def test_near_duplicate_documents(spark, tiny_dir, texts):
    actual = collect_by_id(jobs.near_duplicate_documents(spark, tiny_dir))
    expected = cluster_by_jaccard(
        {doc_id: build_shingles(split_words(text)) for doc_id, text in texts.items()}
    )
    assert {doc_id: row["component_id"] for doc_id, row in actual.items()} == expected


def test_toxicity_scores_on_held_out_labels(spark, sample_dir):
    scores = collect_by_id(jobs.toxicity_scores(spark, sample_dir))
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in scores.items()
    )
    is_correct = [
        scores[doc_id]["predicted"] == label
        for doc_id, label in labels.items()
        if scores[doc_id]["held_out"]
    ]
    assert np.mean(is_correct) >= 0.95


def test_exact_repeat_removals(spark, tiny_dir, texts):
    actual = collect_by_id(jobs.exact_repeat_removals(spark, tiny_dir))
    for doc_id, spans in find_repeated_spans(texts, 100).items():
        original_size = len(texts[doc_id].encode())
        deduped_bytes = b"".join(get_segments_outside_spans(texts[doc_id], spans))
        expected = [
            doc_id,
            original_size,
            original_size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        ]
        assert list(actual[doc_id].values()) == expected


def test_stored_token_ids(spark, tiny_dir, texts):
    actual = collect_by_id(jobs.stored_token_ids(spark, tiny_dir))
    offset = 0
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path(jobs.TOKENIZER_FILE))
    for doc_id, text in sorted(texts.items()):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        assert list(actual[doc_id].values()) == [
            doc_id,
            offset,
            len(token_ids),
            zlib.crc32(token_ids),
        ]
        offset += len(token_ids)


def write_data_dir(spark, data_dir, docs, labels, benchmark_items):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    benchmark_item = generate_text("question", 12)
    passage = generate_text("passage", 60)
    texts = {
        doc_id: (
            generate_toxic_text(doc_id)
            if doc_id % 5 == 0
            else generate_text(doc_id, 120)
        )
        for doc_id in range(200)
    }
    clean_texts = {doc_id: text for doc_id, text in texts.items() if doc_id % 5} | {
        200: None,
        201: "",
        202: f"<{passage}>",
    }
    texts |= clean_texts | {
        300: generate_toxic_text("unlabelled"),
        301: texts[1],
        302: apply_random_edits(texts[2], 1, 0),
        303: f"{generate_text(303, 90)}[{passage}]",
        304: f"{generate_text(304, 3000)} {benchmark_item}",
    }
    invalid_id_docs = create_local_df(
        spark, [(None, "no id"), (3, texts[3])], "doc_id long, text string"
    )
    docs = (
        make_corpus(spark, texts)
        .union(invalid_id_docs)
        .selectExpr("*", "string(NULL) AS lang", "0 AS score", "0 AS matches")
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    encoded = collect_by_id(
        corpus_pipeline.run(
            spark, write_data_dir(spark, tmp_path, docs, labels, [(0, benchmark_item)])
        )
    )
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=jobs.tokenizer_path(jobs.PIECE_MODEL_FILE)
    )
    decoded = {doc_id: tokenizer.decode(row["ids"]) for doc_id, row in encoded.items()}
    assert decoded == clean_texts | {200: "", 303: f"{generate_text(303, 90)}[]"}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_dir(spark, tmp_path, make_corpus(spark, []), [], [])
    ).isEmpty()
