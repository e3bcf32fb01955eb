"""Test that BPE token ids and decoded texts match the `tokenizers` package."""

import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    sort_rows,
    make_document_rows,
    make_edge_case_rows,
    generate_prose,
)
from tillstar.llm.bpe import Encoder, Vocabulary, decode_documents, encode_documents

EDGE_CASE_TEXTS = (
    "It's 2024, isn't it? 'S 'LL ''s ...!!! aaaaaaa aaaaaaaa hahahahaha",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| word</w>",
    " ́ 가 ǅ ½ Ⅷ ² ᠎ ​ ﻿ Ɤ \U0001e4d0\U00016e40",
)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.load(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def test_encode_and_decode_match_reference_tokenizer(
    documents, rng, vocabulary, library
):
    long_word = "".join(rng.choices("etaoinshr", k=5_000))
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, long_word, *(generate_prose(rng) for _ in range(20))]
    ) + make_edge_case_rows(rng, 100)
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text, *_ in rows
    ]
    expected = [
        (row[0], ids, library.decode(ids, False))
        for row, ids in zip(rows, expected_ids)
    ]
    encoded_df = encode_documents(documents(rows), vocabulary, decoded=True)
    assert sort_rows(encoded_df.collect()) == sort_rows(expected)
    decoded = sort_rows(decode_documents(encoded_df, vocabulary).collect())
    assert decoded == sort_rows((doc_id, text) for doc_id, _, text in expected)
    if vocabulary.decodes_bytes:
        assert decoded == sort_rows((doc_id, text or "") for doc_id, text, *_ in rows)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.text("ae't s\n.1Σ́"), min_size=1, max_size=5))
def test_ids_match_reference_tokenizer_for_arbitrary_text(vocabulary, library, texts):
    encoded = Encoder(vocabulary).distinct_chunks(pa.array(texts))
    chunks_by_text, ids_by_chunk = (part.to_pylist() for part in encoded)
    for text, chunk_indices in zip(texts, chunks_by_text):
        expected = library.encode(text, add_special_tokens=False).ids
        assert [
            token for index in chunk_indices for token in ids_by_chunk[index]
        ] == expected


def test_decode_skips_null_and_unknown_ids(frame, vocabulary, library):
    encoded_df = frame(
        "doc_id long, ids array<long>", (1, None), (2, [500, None, -1, 2**40, 127])
    )
    expected = {1: "", 2: library.decode([500, 127])}
    assert dict(decode_documents(encoded_df, vocabulary).collect()) == expected


def test_rejects_unsupported_tokenizer_config(path, tmp_path):
    config = json.loads(path.read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        Vocabulary.load(tmp_path / "other.json")


def test_handles_empty_input_and_null_text(documents, vocabulary):
    assert encode_documents(documents([]), vocabulary, decoded=True).collect() == []
    null_text_df = encode_documents(
        documents(make_document_rows([None])), vocabulary, decoded=True
    )
    assert null_text_df.collect() == [(0, [], "")]
