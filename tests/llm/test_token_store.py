"""Tests for wavelet matrices and the token store built on them."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from riskloom.llm.jobs import TOKENIZER_FILE, tokenizer_path
from riskloom.llm.token_ids import TokenEncoder
from riskloom.llm.token_store import TokenStore
from riskloom.llm.wavelet_matrix import WaveletMatrix
from tests.helpers import collect_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_corpus_with_edge_case_ids,
    generate_text,
)

FRAGMENTS = [
    *"aJÉß.,",
    "Σ",
    "İ",
    "é",
    "́",
    "'s",
    "'",
    "7",
    "~",
    "#",
    " ",
    "\n",
    " ",
    "\x1c",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    ("length", "ids_below"), [(0, 1), (1, 1), (512, 2), (1025, 50), (5000, 70_000)]
)
def test_access_rank_and_select_match_raw_sequence(length, ids_below):
    ids = np.random.default_rng(length).integers(ids_below, size=length)
    matrix = WaveletMatrix.of(ids)
    ends = np.arange(length + 1)
    assert matrix.ids().tolist() == matrix.access(ends[:-1]).tolist() == ids.tolist()
    for token in {0, 1, ids_below, 2**20, -1, *ids[:5].tolist()}:
        assert matrix.rank(np.full(length + 1, token), ends).tolist() == [
            0,
            *np.cumsum(ids == token),
        ]
        assert matrix.positions(token).tolist() == np.flatnonzero(ids == token).tolist()


@pytest.mark.parametrize("bits", [8, 9, 16, 17, 32])
def test_long_sequence_round_trips_across_id_bit_widths(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=2**17 + bits % 2)
    matrix = WaveletMatrix.of(ids)
    sample_positions = np.arange(0, len(ids), 97)
    assert np.array_equal(matrix.ids(), ids)
    assert np.array_equal(matrix.access(sample_positions), ids[sample_positions])


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return TokenEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        [len(token_ids) for token_ids in expected],
    )


def test_store_returns_documents_tokens_counts_and_occurrences(
    spark, tmp_path, as_if_large
):
    texts = [
        *EDGE_CASE_TEXTS,
        "#!# x",
        generate_text("long", 20_000),
        *(generate_text(seed, 100) for seed in range(30)),
    ]
    texts = {(index * 37) % 101 - 50: text for index, text in enumerate(texts)}
    reference_tokenizer, token_stream, expected_docs = (
        Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE)),
        [],
        [],
    )
    for doc_id, text in sorted(texts.items()):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected_docs.append(
            (doc_id, len(token_stream), len(ids), np.array(ids, "<u4").tobytes())
        )
        token_stream += [(token, doc_id, offset) for offset, token in enumerate(ids)]
    eos_occurrences = [
        (position, *entry[1:])
        for position, entry in enumerate(token_stream)
        if entry[0] == 2
    ]

    TokenStore.write(
        make_corpus(spark, texts),
        str(tmp_path),
        tokenizer_path(TOKENIZER_FILE),
        2,
        shard_text_bytes=8000,
    )
    store = TokenStore(spark, str(tmp_path))
    shard_files = list(tmp_path.glob("shards/*.parquet"))
    assert len(shard_files) == store.manifest().count() > 3
    assert sum(file.stat().st_size for file in shard_files) < 2 * len(token_stream)
    assert sorted(collect_rows(store.documents())) == expected_docs
    assert sorted(collect_rows(store.tokens(900, 9000))) == [
        (position, token_stream[position][0]) for position in range(900, 9000)
    ]
    assert sorted(collect_rows(store.occurrences(2))) == eos_occurrences
    assert dict(store.counts([2, 2, 10**6]).collect()) == {
        2: len(eos_occurrences),
        10**6: 0,
    }


def test_write_handles_edge_case_ids_and_empty_input_and_rejects_existing_path(
    spark, tmp_path
):
    tokenizer_file = tokenizer_path(TOKENIZER_FILE)
    store = TokenStore.write(
        make_corpus_with_edge_case_ids(spark, "a b"),
        f"{tmp_path}/odd",
        tokenizer_file,
        2,
    )
    assert sorted(collect_rows(store.documents().drop("ids"))) == [
        (-7, 0, 3),
        (2, 3, 3),
        (2**40, 6, 3),
    ]
    empty_store = TokenStore.write(
        make_corpus(spark, []), f"{tmp_path}/empty", tokenizer_file, 2
    )
    assert empty_store.documents().isEmpty() and empty_store.tokens(0, 5).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(make_corpus(spark, []), store.path, tokenizer_file, 2)
