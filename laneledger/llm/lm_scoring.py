"""Score documents by how well a language model trained on the corpus would compress them.

The first pass counts all byte n-grams and words. `context_tree` converts the n-gram counts to
probabilities, and the word counts provide a unigram baseline. The second pass sums the log
probabilities for each document.

The model grows with the corpus, so it is kept as a DataFrame. Only the most frequent entries, up
to a fixed limit, are broadcast. The rest are looked up with a join, which keeps scores exact and
avoids skew because the hot keys were broadcast. Document text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    LOT_BYTES,
    ODD_MULTIPLIER,
    split_batches,
    list_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_offsets,
    run_sums,
)
from laneledger.llm.context_tree import MAX_DEPTH, iter_byte_ngrams, predict_bytes
from laneledger.llm.corpus import text_or_empty
from laneledger.llm.words import split_words
from laneledger.runtime import checkpoint

DEPTH = 5
# Additive smoothing for the unigram baseline, applied to both seen and unseen words.
SMOOTHING = 0.1
# At 16 bytes per entry, this limits the broadcast part of the model to 32 MB.
MAX_BROADCAST_ENTRIES = 2_000_000
# Number of hash buckets used to break ties between entries of similar frequency.
TIE_BREAK_BUCKETS = 64
# Approximate number of counts a task buffers before flushing them.
MAX_BUFFERED_COUNTS = 3_000_000
# Words never contain whitespace, so a space is a safe end-of-text token.
END_TOKEN = b" "

# N-gram keys are positive. Word keys are negative and contain 62 bits of the word's hash.
_WORD_BITS = np.uint64(3 << 62)
_SCORE_SUMS_SCHEMA = "score double, word_score double, n_known long"
_PARTIAL_SCORES_SCHEMA = (
    f"doc_id long, held_out boolean, n_bytes long, n_tokens long, {_SCORE_SUMS_SCHEMA}, "
    "rare array<struct<key: long, times: long>>"
)


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = DEPTH,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Score all documents with a `depth`-byte context model trained on those not `held_out`.

    `score` is the log10 probability of the text's `n_bytes` UTF-8 bytes plus an end marker, after
    lower-casing ASCII letters. `bits_per_byte` is the mean code length of those symbols.
    `base_score` is the log10 probability of its `n_tokens` tokens (words plus the end marker) under
    a smoothed unigram model trained on `train_tokens` tokens. `n_known` counts the document's
    tokens seen in training. Words are compared as 62-bit hashes. `broadcast_entries` affects only
    execution, not the results.

    Null or empty text is scored as just the end marker, and long texts are scored in full. With no
    training data, every symbol costs eight bits. A null `held_out` is treated as false. Duplicate
    rows and rows sharing an id each count in training and are scored separately. Rows with a null
    id and all other columns are dropped. Empty input produces an empty DataFrame.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be 0 to {MAX_DEPTH}")
    texts = docs.filter(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        F.lit(held_out).eqNullSafe(True).alias("held_out"),
        text_or_empty().alias("text"),
    )
    counts_df = checkpoint(count_entries(texts, depth))
    words_df = counts_df.filter("key < 0").withColumn(
        "log10_p", F.log10(F.col("count") + SMOOTHING)
    )
    model = checkpoint(
        predict_bytes(counts_df.filter("key >= 0"), depth).unionByName(words_df)
    )
    vocab_df = words_df.filter(F.col("count") > 0)
    train_tokens, vocab_size = vocab_df.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    log_denominator = math.log10(train_tokens + SMOOTHING * (vocab_size + 1))

    return _sum_log_probabilities(texts, model, depth, broadcast_entries).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("word_score") - F.col("n_tokens") * log_denominator).alias("base_score"),
        "score",
        "n_bytes",
        (-F.col("score") / math.log10(2) / (F.col("n_bytes") + 1)).alias(
            "bits_per_byte"
        ),
    )


def count_entries(texts: DataFrame, depth: int) -> DataFrame:
    """Count each n-gram and word `key` across all texts (`uses`) and training texts (`count`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches, "text"):
            held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            for keys, row_idx in _iter_entry_keys(batch["text"], depth):
                buffer.append(
                    np.unique(keys << 1 | held_out[row_idx], return_counts=True)
                )
                if sum(len(counts) for _, counts in buffer) > MAX_BUFFERED_COUNTS:
                    buffer = [_merge_counts(buffer)]
                    if len(buffer[0][1]) > MAX_BUFFERED_COUNTS // 2:
                        yield _build_count_batch(*buffer.pop())
        if buffer:
            yield _build_count_batch(*_merge_counts(buffer))

    partial_df = texts.mapInArrow(count_partition, "key long, uses long, count long")
    return partial_df.groupBy("key").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )


def _iter_entry_keys(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of (keys, source row indices), first for tokens and then for byte n-grams."""
    texts = pc.ascii_lower(texts)
    vocabulary, word_ids, offsets = split_words(texts)
    vocab_bytes = [
        *vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        END_TOKEN,
    ]
    hashes = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64) | _WORD_BITS
    )
    token_ids = np.insert(word_ids, offsets[1:], len(vocabulary))
    row_idx = lengths_to_run_ids(np.diff(offsets) + 1)
    for start in range(0, len(token_ids), LOT_BYTES):
        chunk = slice(start, start + LOT_BYTES)
        yield hashes.view(np.int64)[token_ids[chunk]], row_idx[chunk]
    for ngrams, row_idx in iter_byte_ngrams(texts, depth):
        yield ngrams.view(np.int64), row_idx


def _merge_counts(
    partials: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partials, strict=True))
    order = np.argsort(keys, kind="stable")
    offsets = run_offsets(keys[order])
    return keys[order[offsets[:-1]]], run_sums(counts[order], offsets)


def _build_count_batch(flagged_keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Build a batch of counts from sorted keys whose lowest bit is the held-out flag."""
    offsets = run_offsets(flagged_keys >> 1)
    return pa.record_batch(
        {
            "key": flagged_keys[offsets[:-1]] >> 1,
            "uses": run_sums(counts, offsets),
            "count": run_sums(counts * (1 - (flagged_keys & 1)), offsets),
        }
    )


def _sum_log_probabilities(
    texts: DataFrame, model: DataFrame, depth: int, broadcast_entries: int
) -> DataFrame:
    """Sum `log10_p` for each document, separately for its n-grams and its tokens."""
    is_hot_key = _build_hot_key_filter(model, broadcast_entries)
    hot_entries = model.filter(is_hot_key).select("key", "log10_p").toArrow()
    lookup_bc = texts.sparkSession.sparkContext.broadcast(
        _HashLookup.arrays(*map(np.array, hot_entries))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = None
        for batch in split_batches(batches, "text"):
            lookup = lookup or _HashLookup(*lookup_bc.value)
            yield _score_common_entries(batch, lookup, depth)

    hot_scores_df = texts.mapInArrow(score_partition, _PARTIAL_SCORES_SCHEMA)
    partial_df = checkpoint(
        hot_scores_df.withColumn("row", F.monotonically_increasing_id())
    )
    weighted_log_prob = F.col("times") * F.col("log10_p")
    is_word = F.col("key") < 0
    rare_scores_df = (
        partial_df.select("row", F.inline("rare"))
        .join(model.filter(~is_hot_key), "key")
        .groupBy("row")
        .agg(
            F.sum(F.when(~is_word, weighted_log_prob)).alias("more_score"),
            F.sum(F.when(is_word, weighted_log_prob)).alias("more_word_score"),
            F.sum(F.when(is_word & (F.col("count") > 0), F.col("times"))).alias(
                "more_n_known"
            ),
        )
    )
    sum_cols = ("score", "word_score", "n_known")
    return partial_df.join(rare_scores_df, "row", "left").withColumns(
        {name: F.col(name) + F.zeroifnull(f"more_{name}") for name in sum_cols}
    )


def _build_hot_key_filter(model: DataFrame, limit: int) -> Column:
    """Build a predicate for the most frequent entries, matching close to but at most `limit`."""
    rank = F.floor(4 * F.log2("uses")) * TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64("key"), F.lit(TIE_BREAK_BUCKETS)
    )
    rank_counts = sorted(model.groupBy(rank).count().collect(), reverse=True)
    totals = accumulate(count for _, count in rank_counts)
    excluded = [
        row[0] for row, total in zip(rank_counts, totals, strict=True) if total > limit
    ]
    return rank > max(excluded, default=-1)


class _HashLookup:
    """A lookup table of sorted key hashes, bucketed by their high bits."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray) -> None:
        self._scrambled, self._values = hashes, values
        bucket_bits = len(hashes).bit_length() + 1
        self._shift = np.uint64(64 - bucket_bits)
        bucket_sizes = np.bincount((hashes >> self._shift).view(np.int64))
        self._starts = lengths_to_offsets(bucket_sizes).astype(np.int32)

    @staticmethod
    def arrays(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted hashes and their values, with a final NaN sentinel to stop probing."""
        hashes = keys.view(np.uint64) * ODD_MULTIPLIER
        order = np.argsort(hashes)
        return np.append(hashes[order], ~np.uint64(0)), np.append(values[order], np.nan)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or NaN if the key is missing."""
        hashes = keys.view(np.uint64) * ODD_MULTIPLIER
        positions = self._starts[(hashes >> self._shift).view(np.int64)].astype(np.intp)
        values = self._values[positions]
        pending = np.flatnonzero(self._scrambled[positions] != hashes)
        while len(pending):
            values[pending] = np.nan
            pending = pending[self._scrambled[positions[pending]] < hashes[pending]]
            positions[pending] += 1
            values[pending] = self._values[positions[pending]]
            pending = pending[self._scrambled[positions[pending]] != hashes[pending]]
        return values


def _score_common_entries(
    batch: pa.RecordBatch, lookup: _HashLookup, depth: int
) -> pa.RecordBatch:
    """Compute partial document scores from `lookup`, collecting the missing keys in `rare`."""
    score, word_score = np.zeros((2, len(batch)))
    n_tokens, n_known = np.zeros((2, len(batch)), np.int64)
    rare_counts = []
    for keys, row_idx in _iter_entry_keys(batch["text"], depth):
        log10_p = lookup.get(keys)
        missing = np.flatnonzero(np.isnan(log10_p))
        rare_counts.append(_count_distinct_pairs(row_idx[missing], keys[missing]))
        log10_p[missing] = 0
        sums = np.bincount(row_idx, log10_p, len(batch))
        if keys[0] >= 0:
            score += sums
        else:
            word_score += sums
            n_tokens += np.bincount(row_idx, minlength=len(batch))
            n_known += np.bincount(row_idx[log10_p > 0], minlength=len(batch))

    row_idx, keys, counts = map(np.concatenate, zip(*rare_counts, strict=True))
    order = np.argsort(row_idx, kind="stable")
    entries = pa.StructArray.from_arrays([keys[order], counts[order]], ["key", "times"])
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
            "n_tokens": n_tokens,
            "score": score,
            "word_score": word_score,
            "n_known": n_known,
            "rare": list_array(
                entries, lengths_to_offsets(np.bincount(row_idx, minlength=len(batch)))
            ),
        }
    )


def _count_distinct_pairs(
    row_idx: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((keys, row_idx))
    offsets = run_offsets(row_idx[order], keys[order])
    return row_idx[order[offsets[:-1]]], keys[order[offsets[:-1]]], np.diff(offsets)
