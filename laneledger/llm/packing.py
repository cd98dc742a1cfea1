"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (ICML 2024). A document is split only
if it exceeds the sequence length. Pieces are hash-partitioned into pools of bounded size, and each
pool is packed by one task. Each pool is a representative sample of piece lengths, so packing pools
independently loses little efficiency.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laneledger.llm.arrays import (
    binary_array,
    split_batches,
    get_lengths,
    lengths_to_offsets,
    ranges,
    lengths_to_run_ids,
)
from laneledger.llm.corpus import select_texts
from laneledger.llm.vocabulary import BYTE_LEVEL_FILE, broadcast_vocabulary

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 1
POOL_TOKENS = 24_000_000
# Per-document overhead when sizing pools, which also bounds the number of pieces in a pool.
ROW_TOKENS = 64

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Return the pieces from `chunk_documents`, each assigned a `sequence_id` and `offset`.

    Null or empty text produces a single separator, and long text is never truncated. Duplicate rows
    are each packed. Length ties are broken by the smaller id, so the result doesn't depend on
    partitioning. Rows with a null id and all other columns are dropped.
    """
    pieces = chunk_documents(docs, tokenizer_path, length, separator_id)
    return assign_pieces_to_sequences(pieces, count_pools(docs), length)


def count_pools(docs: DataFrame, pool_tokens: int = POOL_TOKENS) -> int:
    """Return the pool count for about `pool_tokens` each, at a worst case of one token per byte."""
    (max_tokens,) = (
        select_texts(docs)
        .agg(F.sum(F.octet_length("text").cast("long") + ROW_TOKENS))
        .first()
    )
    return (max_tokens or 0) // pool_tokens + 1


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    length: int = SEQUENCE_LENGTH,
    separator_id: int = SEPARATOR_ID,
) -> DataFrame:
    """Tokenize each document, append a separator, and split into full pieces plus a remainder.

    Each piece has its `start` offset in the document, its `length`, the document's total token
    count as `doc_tokens`, and its token `ids` as little-endian 32-bit integers.
    """
    vocabulary = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, BYTE_LEVEL_FILE
    )

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            encoded = vocabulary().encode(batch["text"])
            ids = np.insert(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:], separator_id
            )
            doc_tokens = get_lengths(encoded) + 1
            n_pieces = -(-doc_tokens // length)
            doc_indices = lengths_to_run_ids(n_pieces)
            starts = ranges(0, n_pieces) * length
            lengths = np.minimum(doc_tokens[doc_indices] - starts, length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "ids": binary_array(
                        ids.astype("<i4", copy=False), lengths_to_offsets(lengths)
                    ),
                }
            )

    return select_texts(docs).mapInArrow(tokenize_and_chunk, PIECE_SCHEMA)


def assign_pieces_to_sequences(
    pieces: DataFrame, pools: int, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Add `sequence_id` and `offset` to `pieces`. Requires `doc_id`, `start` and `length`."""
    pieces = pieces.drop("sequence_id", "offset")

    def pack_pool(key, pool):
        sort_keys = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        pool = pool.drop_columns("sequence_id").sort_by(sort_keys)
        windows, offsets = best_fit(pool["length"].to_numpy().tolist(), length)
        packed = pool.append_column(
            "sequence_id", pa.array(windows * pools + key[0].as_py())
        )
        return packed.append_column("offset", pa.array(offsets))

    # The pool id is also the id of the pool's first sequence.
    pooled_df = pieces.withColumn(
        "sequence_id", F.pmod(F.xxhash64("doc_id", "start"), F.lit(pools))
    )
    schema = (
        StructType([*pieces.schema]).add("sequence_id", "long").add("offset", "long")
    )
    return pooled_df.groupBy("sequence_id").applyInArrow(pack_pool, schema.toNullable())


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded token `ids`, `doc_ids` and their `offsets`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Apply best-fit bin packing in input order and return each piece's window and offset."""
    open_windows = _OpenWindows(capacity)
    n_windows = 0
    windows, offsets = np.empty((2, len(lengths)), np.int64)
    for i, length in enumerate(lengths):
        if not 0 < length <= capacity:
            raise ValueError(
                f"A piece of {length} tokens doesn't suit sequences of {capacity}"
            )
        window, free_space = open_windows.take_tightest(length) or (n_windows, capacity)
        n_windows = max(n_windows, window + 1)
        windows[i], offsets[i] = window, capacity - free_space
        if free_space > length:
            open_windows.put(window, free_space - length)
    return windows, offsets


class _OpenWindows:
    """Open windows bucketed by free space, with a segment tree of counts for best-fit lookup."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def put(self, window: int, free_space: int) -> None:
        self._with_room[free_space].append(window)
        self._count(free_space, 1)

    def take_tightest(self, required_space: int) -> tuple[int, int] | None:
        node = self._leaves + required_space
        while not self._counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (not self._counts[2 * node])
        free_space = node - self._leaves
        self._count(free_space, -1)
        return self._with_room[free_space].pop(), free_space

    def _count(self, free_space: int, delta: int) -> None:
        node = self._leaves + free_space
        while node:
            self._counts[node] += delta
            node //= 2
