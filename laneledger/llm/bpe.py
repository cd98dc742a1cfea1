"""Byte-pair encoding and decoding of arbitrarily long texts, using a tree merge.

A long text is recursively split in half, ignoring word boundaries, and the leaves are encoded in
separate tasks. The encodings are then merged pairwise up the tree. Tokens near a split may be
wrong, so a window around each boundary is re-encoded and doubled until both of its ends match the
halves' encodings. The window can grow to cover both halves, so a merge never has to approximate.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    LOT_BYTES,
    split_batches,
    split_batches_by_group,
    list_array,
    lengths_to_offsets,
    run_offsets,
)
from laneledger.llm.corpus import text_key, select_texts
from laneledger.llm.vocabulary import WORD_LEVEL_FILE, broadcast_vocabulary

LEAF_SIZE = 32_768
INITIAL_WINDOW_SIZE = 32
# Number of tokens that must match on each side of the span that a merge changes.
MIN_MATCHING_TOKENS = 3

ENCODED_SCHEMA = "doc_id long, ids array<int>"
LEAF_SCHEMA = "doc_id long, text_key long, leaf int, text string"


class EncodedText(NamedTuple):
    """A text and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    leaf_size: int = LEAF_SIZE,
    round_trip: bool = False,
) -> DataFrame:
    """Return `doc_id` and the token `ids` of each full text, without adding special tokens.

    With `round_trip`, also add the `decoded` column of `decode_documents` in the same pass.

    A text of up to `leaf_size` bytes is a single leaf and isn't shuffled. A null or empty text has
    no token ids. Duplicate rows and rows sharing a `doc_id` each produce an output row. Rows with a
    null `doc_id` and all other columns are dropped.
    """
    vocabulary = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, WORD_LEVEL_FILE
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "doc_id": doc_id,
                        "text_key": key,
                        "leaf": np.int32(index),
                        "text": leaf,
                    }
                    for doc_id, key, text in map(dict.values, rows)
                    for index, leaf in enumerate(split_into_leaves(text, leaf_size))
                ]
            )

    def encode_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield batch.append_column("ids", vocabulary().encode(batch["text"]))

    def maybe_add_decoded(batch: pa.RecordBatch) -> pa.RecordBatch:
        return (
            batch.append_column("decoded", vocabulary().decode(batch["ids"]))
            if round_trip
            else batch
        )

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            maybe_add_decoded(batch.drop_columns("text"))
            for batch in encode_leaves(batches)
        )

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        window_size = max(
            [
                INITIAL_WINDOW_SIZE,
                *(2 * len(token) for token in vocabulary().added_tokens),
            ]
        )
        for batch in split_batches_by_group(batches, ["doc_id", "text_key"], "text"):
            yield maybe_add_decoded(
                _merge_document_leaves(batch, vocabulary().encode_one, window_size)
            )

    schema = f"{ENCODED_SCHEMA}, decoded string" if round_trip else ENCODED_SCHEMA
    texts = select_texts(docs)
    is_long = F.octet_length("text") > leaf_size
    encoded_long_texts = (
        texts.filter(is_long)
        .select("doc_id", text_key(), "text")
        .mapInArrow(split_documents, LEAF_SCHEMA)
        .repartition("doc_id", "leaf")
        .mapInArrow(encode_leaves, f"{LEAF_SCHEMA}, ids array<int>")
        .repartition("doc_id", "text_key")
        .sortWithinPartitions("doc_id", "text_key", "leaf")
        .mapInArrow(merge_leaves, schema)
    )
    return (
        texts.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .unionByName(encoded_long_texts)
    )


def decode_documents(
    encoded: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add a `decoded` column with the text decoded from `ids`, including special tokens.

    Null or unknown ids are skipped, and a null array decodes to an empty string.
    """
    vocabulary = broadcast_vocabulary(
        encoded.sparkSession, tokenizer_path, WORD_LEVEL_FILE
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"ids": ids})], "ids", LOT_BYTES // 4)
        return pa.concat_arrays(
            [vocabulary().decode(batch["ids"]) for batch in batches]
        )

    ids = F.coalesce("ids", F.array()).cast("array<int>")
    return encoded.withColumn("decoded", decode(ids))


def split_into_leaves(text: str, leaf_size: int) -> list[str]:
    """Split `text` in half repeatedly until no leaf exceeds `leaf_size` characters."""
    num_leaves = 1 << max(0, (len(text) - 1) // leaf_size).bit_length()
    offsets = [len(text) * index // num_leaves for index in range(num_leaves + 1)]
    return [text[start:end] for start, end in pairwise(offsets)]


def merge_encodings(
    left: EncodedText,
    right: EncodedText,
    encode: Callable[[str], list[int]],
    window_size: int = INITIAL_WINDOW_SIZE,
) -> EncodedText:
    """Merge the encodings of two adjacent texts by re-encoding a window around their boundary."""
    while True:
        tail = left.text[-window_size:]
        head = right.text[:window_size]
        window_ids = encode(tail + head)
        left_overlap = _agreement(left.ids, tail, left.text, encode(tail), window_ids)
        right_overlap = _agreement(
            right.ids[::-1],
            head[::-1],
            right.text,
            encode(head)[::-1],
            window_ids[::-1],
        )
        if (
            left_overlap
            and right_overlap
            and left_overlap.settled + right_overlap.settled <= len(window_ids)
        ):
            middle_ids = np.array(
                window_ids[
                    left_overlap.settled : len(window_ids) - right_overlap.settled
                ],
                np.int32,
            )
            ids = [
                left.ids[: left_overlap.kept],
                middle_ids,
                right.ids[len(right.ids) - right_overlap.kept :],
            ]
            return EncodedText(left.text + right.text, np.concatenate(ids))
        window_size *= 2


class _TokenOverlap(NamedTuple):
    """The number of ids retained from one side (`kept`) and window ids they cover (`settled`)."""

    kept: int
    settled: int


def _agreement(
    ids: np.ndarray,
    edge_text: str,
    text: str,
    edge_ids: list[int],
    window_ids: list[int],
) -> _TokenOverlap | None:
    """Return the overlap between one side of a merge and the window, or None if they don't match.

    `edge_text` is this side's part of the window, and `edge_ids` is its encoding in isolation.
    `edge_text` and all id sequences must be ordered towards the boundary.
    """
    if len(edge_text) == len(text):
        return _TokenOverlap(0, 0)
    # A combining mark can compose with a base character across any number of other marks.
    if unicodedata.category(edge_text[0]).startswith("M"):
        return None
    prefix_length = next(
        (
            i
            for i, (edge_id, window_id) in enumerate(zip(edge_ids, window_ids))
            if edge_id != window_id
        ),
        min(len(edge_ids), len(window_ids)),
    )
    overlap = edge_ids[prefix_length - MIN_MATCHING_TOKENS :]
    if prefix_length < MIN_MATCHING_TOKENS or ids[-len(overlap) :].tolist() != overlap:
        return None
    return _TokenOverlap(len(ids) - len(edge_ids) + prefix_length, prefix_length)


def _merge_document_leaves(
    batch: pa.RecordBatch, encode: Callable[[str], list[int]], window_size: int
) -> pa.RecordBatch:
    doc_ids, leaf_indices, row_indices, merged_ids = (
        batch["doc_id"],
        batch["leaf"].to_numpy(),
        [],
        [],
    )
    for start, end in pairwise(
        run_offsets(doc_ids.to_numpy(), batch["text_key"].to_numpy())
    ):
        num_copies = np.count_nonzero(leaf_indices[start:end] == 0)
        level = [
            EncodedText(batch["text"][row].as_py(), batch["ids"][row].values.to_numpy())
            for row in range(start, end, num_copies)
        ]
        while len(level) > 1:
            level = [
                merge_encodings(*pair, encode, window_size)
                for pair in batched(level, 2)
            ]
        row_indices += [start] * num_copies
        merged_ids += [level[0].ids] * num_copies
    ids = list_array(
        np.concatenate(merged_ids),
        lengths_to_offsets([len(token_ids) for token_ids in merged_ids]),
    )
    return pa.record_batch({"doc_id": doc_ids.take(row_indices), "ids": ids})
