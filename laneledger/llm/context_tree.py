"""Context-tree weighting over bytes, trained on n-gram counts rather than a sequential stream.

See Willems, Shtarkov and Tjalkens, "The Context-Tree Weighting Method: Basic Properties" (1995). A
byte is modelled as eight binary decisions. A *node* is one decision, conditioned on the preceding
bits and some context bytes, and has a Krichevsky-Trofimov (KT) estimate. Its weighted probability
is the mean of the KT probability of its observations and the product of the weighted probabilities
of its children, whose contexts are one byte longer. This mixes the estimates of all depths,
weighted by how well each fits the data.

These probabilities depend only on counts, not on the order of observations, so the tree is stored
as one table per depth: evidence is aggregated bottom-up, and mixtures are propagated top-down. Each
step groups by parent context, which bounds a group to 256 children with 256 byte values each,
however frequent the context is.

An n-gram is packed into an integer: the predicted byte takes the lowest eight bits, and the context
sits above it, with the most recent byte in the most significant position.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    LOT_BYTES,
    binary_array,
    get_bytes_and_offsets,
    sliding_uint64_words,
    split_batches_by_group,
    lengths_to_run_ids,
    run_offsets,
    run_sums,
)
from laneledger.runtime import checkpoint

BITS = 8
MAX_DEPTH = 6
# Sentinel byte that never occurs in UTF-8. It pads a text's initial context and marks its end.
BORDER = b"\xff"

_LEVEL = "key long, count long, nodes binary"
_MIXTURES = "key long, nodes binary"


def iter_byte_ngrams(
    texts: pa.Array, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram and text index of every byte and end-of-text marker, in bounded chunks."""
    padded = pc.binary_join_element_wise(
        BORDER * depth, texts.cast(pa.binary()), BORDER, b""
    )
    data, offsets = get_bytes_and_offsets(padded)
    for start in range(0, len(data) - depth, LOT_BYTES):
        end = min(start + LOT_BYTES, len(data) - depth)
        ngrams = sliding_uint64_words(data[start : end + depth])[: end - start] << 8
        ngrams &= np.uint64(256 ** (depth + 1) - 1)
        ngrams |= data[start + depth : end + depth]
        text_starts, text_ends = (
            np.clip(bounds, start, end) for bounds in (offsets, offsets[1:] - depth)
        )
        valid_counts = text_ends - text_starts[:-1]
        cross_text_counts = text_starts[1:] - text_ends
        is_within_text = np.tile([True, False], len(valid_counts)).repeat(
            np.c_[valid_counts, cross_text_counts].ravel()
        )
        yield ngrams[is_within_text], lengths_to_run_ids(valid_counts)


def predict_bytes(ngrams: DataFrame, depth: int) -> DataFrame:
    """Add `log10_p`, the log probability of each n-gram's predicted byte given its context.

    `ngrams` has one row per distinct n-gram (`key`), with its `count` in the training texts.
    N-grams that only need to be scored have a count of 0.
    """
    levels = [ngrams.withColumn("nodes", F.lit(b""))]
    for _ in range(depth):
        children = _with_parent_key(levels[-1].select("key", "count", "nodes"))
        levels.append(checkpoint(_map_by_parent(children, _sum_evidence, _LEVEL)))

    rows = _with_parent_key(levels.pop())
    while levels:
        mixtures = _map_by_parent(rows, _propagate_mixtures, _MIXTURES)
        rows = _with_parent_key(levels.pop()).unionByName(
            mixtures.withColumn("parent", F.shiftright("key", 8)),
            allowMissingColumns=True,
        )
    return _map_by_parent(
        rows, _predict, ngrams.schema.toNullable().add("log10_p", "double")
    )


class _PathNodes(NamedTuple):
    """The eight nodes on the path to each n-gram's predicted byte, with one array row per n-gram.

    `estimates` are the KT estimates for the n-gram's bit at each node. `weights` are their mixture
    weights relative to all deeper estimates. `evidence` is a node's log weighted probability,
    stored on only one of its n-grams.
    """

    estimates: np.ndarray
    weights: np.ndarray
    evidence: np.ndarray

    @classmethod
    def of(cls, level: pa.RecordBatch) -> _PathNodes:
        """Build from the sorted n-grams of complete contexts, with child evidence in `nodes`."""
        ngrams = level["key"].to_numpy()
        counts = level["count"].to_numpy()
        child_evidence = _unpack_matrix(level["nodes"], BITS)
        nodes = cls(*np.zeros((3, len(ngrams), BITS)))
        for bit, bounds in enumerate(_node_bounds(ngrams)):
            starts, sizes = bounds[:-1], np.diff(bounds)
            is_one = ngrams >> BITS - 1 - bit & 1
            ones = run_sums(counts * is_one, bounds)
            totals = run_sums(counts, bounds)
            same_bit_counts = np.where(
                is_one, ones.repeat(sizes), (totals - ones).repeat(sizes)
            )
            log_kt = _log_kt_estimate(totals - ones, ones)
            log_weighted = log_kt
            weights = np.ones(len(log_kt))
            if len(child_evidence):
                log_weighted = np.logaddexp(
                    log_kt, child_evidence[starts, bit]
                ) - math.log(2)
                weights = np.exp(-np.logaddexp(0, child_evidence[starts, bit] - log_kt))
            nodes.estimates[:, bit] = (same_bit_counts + 0.5) / (
                totals.repeat(sizes) + 1
            )
            nodes.weights[:, bit] = weights.repeat(sizes)
            nodes.evidence[starts, bit] = log_weighted
        return nodes


def _with_parent_key(level: DataFrame) -> DataFrame:
    return level.withColumn("parent", F.shiftright("key", 16))


def _map_by_parent(rows: DataFrame, func: Callable, schema: object) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(func, split_batches_by_group(batches, ["parent"], "nodes"))

    sorted_rows = rows.repartition("parent").sortWithinPartitions("parent", "key")
    return sorted_rows.mapInArrow(process_partition, schema)


def _sum_evidence(level: pa.RecordBatch) -> pa.RecordBatch:
    """Roll up to n-grams with one less context byte, summing each node's child evidence."""
    parents, parent_indices = np.unique(
        _shorten_context(level["key"].to_numpy()), return_inverse=True
    )
    counts = np.zeros(len(parents), np.int64)
    sums = np.empty((len(parents), BITS))
    np.add.at(counts, parent_indices, level["count"].to_numpy())
    evidence = _PathNodes.of(level).evidence
    for bit, bounds in enumerate(_node_bounds(parents)):
        ngram_evidence = np.bincount(parent_indices, evidence[:, bit])
        sums[:, bit] = np.add.reduceat(ngram_evidence, bounds[:-1]).repeat(
            np.diff(bounds)
        )
    return pa.record_batch(
        {"key": parents, "count": counts, "nodes": _pack_matrix(sums)}
    )


def _compute_mixtures(
    rows: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """Return one depth's n-grams, each bit's accumulated probability, and the remaining weight.

    Rows with a null count carry the mixtures of the parent level. The root has no such rows.
    """
    level = rows.filter(rows["count"].is_valid())
    parent_mixtures = rows.filter(rows["count"].is_null())
    nodes = _PathNodes.of(level)
    probs = 0.0
    remaining_weight = 1.0
    if len(parent_mixtures):
        parent_indices = np.searchsorted(
            parent_mixtures["key"].to_numpy(), _shorten_context(level["key"].to_numpy())
        )
        probs, remaining_weight = np.hsplit(
            _unpack_matrix(parent_mixtures["nodes"], 2 * BITS)[parent_indices], 2
        )
    return (
        level,
        probs + remaining_weight * nodes.weights * nodes.estimates,
        remaining_weight * (1 - nodes.weights),
    )


def _propagate_mixtures(rows: pa.RecordBatch) -> pa.RecordBatch:
    level, probs, remaining_weight = _compute_mixtures(rows)
    return pa.record_batch(
        {
            "key": level["key"],
            "nodes": _pack_matrix(np.hstack([probs, remaining_weight])),
        }
    )


def _predict(rows: pa.RecordBatch) -> pa.RecordBatch:
    level, probs, _ = _compute_mixtures(rows)
    log10_p = pa.array(np.log10(probs).sum(axis=1))
    return level.drop_columns(["nodes", "parent"]).append_column("log10_p", log10_p)


def _shorten_context(ngrams: np.ndarray) -> np.ndarray:
    return ngrams >> 16 << 8 | ngrams & 0xFF


def _node_bounds(ngrams: np.ndarray) -> list[np.ndarray]:
    """For each bit, return the run offsets of sorted `ngrams` that share all preceding bits."""
    return [run_offsets(ngrams >> BITS - bit) for bit in range(BITS)]


def _log_kt_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of any sequence with these counts."""
    values, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1], return_inverse=True
    )
    log_gamma = np.fromiter(map(math.lgamma, values), float)[inverse].reshape(3, -1)
    return log_gamma[0] + log_gamma[1] - log_gamma[2] - 2 * math.lgamma(0.5)


def _pack_matrix(rows: np.ndarray) -> pa.Array:
    return binary_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def _unpack_matrix(values: pa.Array, width: int) -> np.ndarray:
    return get_bytes_and_offsets(values)[0].view(np.float64).reshape(-1, width)
