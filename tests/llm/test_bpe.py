"""Tests that per-word and tree-merged BPE encoding match tokenizing the full text."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from laneledger.llm.bpe import (
    EncodedText,
    merge_encodings,
    decode_documents,
    encode_documents,
)
from laneledger.llm.vocabulary import BYTE_LEVEL_FILE, WORD_LEVEL_FILE, Vocabulary
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    build_corpus,
    generate_prose,
    build_documents_df,
    read_sample_texts,
)

ATOMS = [*" \n\t,.'!1aAsẹ́́  가Σİ漢👩", "'ll", "the", "<|endoftext|>"]
RUNS = st.builds(
    str.__mul__, st.sampled_from(ATOMS), st.sampled_from([1, 1, 1, 1, 2, 3, 37, 150])
)
TRICKY_TEXTS = st.lists(RUNS, max_size=40).map("".join)


@pytest.fixture(scope="module", params=[WORD_LEVEL_FILE, BYTE_LEVEL_FILE])
def path(request) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], request.param))


@pytest.fixture(scope="module")
def vocabulary(path) -> Vocabulary:
    return Vocabulary(Path(path).read_text("utf-8"))


@settings(max_examples=500, deadline=None)
@given(st.lists(TRICKY_TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [vocabulary.encode_one(text) for text in texts]


@settings(max_examples=1000, deadline=None)
@given(TRICKY_TEXTS, TRICKY_TEXTS)
@example("a" + "̖" * 500, "́ b")
@example("x " * 40 + "<|endof", "text|>" + " y" * 40)
@example("a" * 1001, "a" * 1003)
def test_merged_encodings_match_full_text_encoding(vocabulary, left, right):
    encodings = [
        EncodedText(text, np.array(vocabulary.encode_one(text), np.int32))
        for text in (left, right)
    ]
    merged = merge_encodings(*encodings, vocabulary.encode_one)
    assert merged.ids.tolist() == vocabulary.encode_one(left + right)


@pytest.mark.parametrize("leaf_size", [101, 32_768])
def test_encode_and_decode_match_reference_tokenizer(
    spark, sample_dir, path, leaf_size
):
    long_word = (
        generate_prose(1, 8000).replace(" ", "").replace(".", "").replace(",", "")
    )
    texts = [
        *read_sample_texts(sample_dir)[:150],
        *EDGE_CASE_TEXTS,
        long_word,
        "ab" * 3001,
        " " * 999 + "x",
    ]
    encoded_df = encode_documents(
        build_corpus(spark, texts), path, leaf_size, round_trip=True
    )
    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    expected = [
        (ids, tokenizer.decode(ids, skip_special_tokens=False)) for ids in expected_ids
    ]
    assert collect_by_doc_id(encoded_df, "ids", "decoded") == expected
    assert (
        collect_by_doc_id(decode_documents(encoded_df, path), "ids", "decoded")
        == expected
    )


def test_rows_with_duplicate_doc_ids_are_encoded_separately(spark, vocabulary, path):
    texts = [generate_prose(1, 90), generate_prose(1, 90), generate_prose(2, 90)]
    encoded_df = encode_documents(
        build_documents_df(spark, [(1, text) for text in texts]), path, 100
    )
    assert sorted(collect_by_doc_id(encoded_df, "ids")) == sorted(
        map(vocabulary.encode_one, texts)
    )


def test_decode_skips_null_and_unknown_token_ids(spark, path):
    rows = [(0, None), (1, []), (2, [None, 0, -5, 10**6])]
    decoded_df = decode_documents(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), path
    )
    assert collect_by_doc_id(decoded_df, "decoded") == ["", "", "!"]


def test_empty_table(spark):
    assert decode_documents(encode_documents(build_corpus(spark, []))).collect() == []
