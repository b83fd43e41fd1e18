"""Tests for n-best SentencePiece segmentation and decoding."""

import pytest
import sentencepiece

from riskloom.llm.jobs import PIECE_MODEL_FILE, tokenizer_path
from riskloom.llm.pieces import PieceModel
from riskloom.operators.columns import create_local_df
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_corpus_with_edge_case_ids,
    generate_text,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(PIECE_MODEL_FILE)
    )


def enumerate_segmentations(processor, text):
    if not text:
        return [[]]
    prefixes = [
        ([processor.piece_to_id(text[:end])], end) for end in range(1, len(text) + 1)
    ]
    if prefixes[0][0] == [processor.unk_id()]:
        prefixes[0] = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in text[0].encode()
        ], 1
    known_prefixes = [
        (ids, end) for ids, end in prefixes if ids != [processor.unk_id()]
    ]
    return [
        ids + suffix_ids
        for ids, end in known_prefixes
        for suffix_ids in enumerate_segmentations(processor, text[end:])
    ]


@pytest.mark.parametrize("n_best", [1, 3, 12])
def test_n_best_segmentations_match_brute_force(spark, model, library, n_best):
    texts = [
        "a",
        "therein",
        "to be or not to",
        "an an an an",
        "aaaaaaaaa",
        "   x  y ",
        "é\n𒀀b",
        "1",
    ]
    texts += [generate_text(seed, 5)[:18] for seed in range(25)]
    rows_by_id = collect_by_id(
        make_corpus(spark, texts).withColumn("ranked", model.encode("text", n_best))
    )
    for doc_id, text in enumerate(texts):
        segmentations = enumerate_segmentations(library, library.normalize(text))
        all_scores = {tuple(ids): model.log_probability(ids) for ids in segmentations}
        n_best_scores = {
            tuple(entry["ids"]): entry["score"]
            for entry in rows_by_id[doc_id]["ranked"]
        }
        assert (
            list(n_best_scores.values())
            == sorted(all_scores.values(), reverse=True)[:n_best]
        )
        assert n_best_scores.items() <= all_scores.items()


def test_segmentations_round_trip_through_model_and_sentencepiece(
    spark, model, library
):
    texts = [
        *EDGE_CASE_TEXTS,
        " lead",
        "trail  ",
        "a▁b",
        "<s> <0x41> <unk>",
        generate_text("long", 30_000),
    ]
    for doc_id, row in collect_by_id(
        model.encode_documents(make_corpus(spark, texts, partitions=8))
    ).items():
        assert row["restored"] and row["n_tokens"] == len(row["ids"])
        for entry in [row, *row["alternatives"]]:
            assert library.decode(entry["ids"]) == (texts[doc_id] or "")
            assert entry["score"] == model.log_probability(entry["ids"])


def test_decode_accepts_sentencepiece_ids_and_skips_special_and_invalid_ids(
    spark, model, library
):
    text = "  Größe 😀\tof it"
    rows = [
        (library.encode(text, add_bos=True, add_eos=True),),
        (None,),
        ([None, -1, 0, 10**6],),
    ]
    decoded_df = create_local_df(spark, rows, "ids array<int>").select(
        model.decode("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == [text, "", ""]


def test_encodes_every_row_regardless_of_doc_id(spark, model):
    docs = make_corpus_with_edge_case_ids(spark, "a b")
    assert [row.doc_id for row in model.encode_documents(docs).collect()] == [
        row.doc_id for row in docs.collect()
    ]
    assert model.encode_documents(make_corpus(spark, [])).isEmpty()
