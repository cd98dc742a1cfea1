"""Test best-fit packing against a linear search, and document reconstruction after packing."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from laneledger.llm import packing
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    build_corpus,
    generate_prose,
    build_documents_df,
    read_sample_texts,
)


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_assigns_each_chunk_to_tightest_bin(case):
    capacity, lengths = case
    free_space = []
    for length, bin_index, offset in zip(lengths, *packing.best_fit(lengths, capacity)):
        if all(space < length for space in free_space):
            free_space.append(capacity)
        assert (
            free_space[bin_index]
            == min(space for space in free_space if space >= length)
            == capacity - offset
        )
        free_space[bin_index] -= length


def test_sequences_contain_every_token_once_with_little_padding(spark, sample_dir):
    texts = [
        *read_sample_texts(sample_dir),
        *EDGE_CASE_TEXTS,
        generate_prose(1, 50_000),
        " a" * 2047,
        " a" * 2048,
    ]
    packed_df = packing.pack_documents(build_corpus(spark, texts))
    documents = defaultdict(list)
    sequences = defaultdict(bytes)
    chunks = packed_df.collect()
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(documents[chunk.doc_id])
        assert chunk.length == min(2048, chunk.doc_tokens - chunk.start)
        documents[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert 4 * chunk.offset == len(sequences[chunk.sequence_id])
        sequences[chunk.sequence_id] += chunk.ids

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert documents == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in enumerate(encodings)
    }
    sequence_lengths = np.array([len(ids) // 4 for ids in sequences.values()])
    assert sequence_lengths.max() == 2048 and sequence_lengths.mean() > 0.99 * 2048
    assembled = packing.assemble_sequences(packed_df).collect()
    assert {row.sequence_id: row.ids for row in assembled} == sequences


def test_packing_of_ties_and_duplicate_rows_is_independent_of_partitioning(spark):
    docs_df = build_documents_df(
        spark, [(n % 150, " a" * (n % 50)) for n in range(200)]
    )

    def collect_packed_chunks(n_partitions: int) -> list:
        chunks_df = packing.chunk_documents(
            docs_df.repartition(n_partitions), length=32
        )
        return sorted(
            packing.assign_pieces_to_sequences(chunks_df, pools=3, length=32).collect()
        )

    chunks = collect_packed_chunks(1)
    assert chunks == collect_packed_chunks(5)
    assert sum(chunk.length for chunk in chunks) == sum(n % 50 + 1 for n in range(200))
    assert len({(chunk.sequence_id, chunk.offset) for chunk in chunks}) == len(chunks)


def test_empty_table(spark):
    assert packing.pack_documents(build_corpus(spark, [])).isEmpty()
