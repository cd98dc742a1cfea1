"""Detect and collapse periodic runs (consecutively repeated word sequences) in text.

A run of period q matches itself shifted by q words, so it is a match on the *diagonal* of that lag.
Its minimum length guarantees an overlap of some k words, and hence a k-gram that occurs twice, q
words apart. These pairs are the *seeds*. Each seed is extended along its diagonal by comparing
words. Tracking the furthest position covered on each diagonal avoids extending a match twice.

Longer periods guarantee longer overlaps, so lags are processed in bands, each using the longest
k-gram guaranteed for that band. A k-gram as long as the period can't recur at a shorter lag within
the run, so only consecutive occurrences need pairing, and a match's lag is its smallest period. A
text of n words takes about O(n log n) time, however repetitive it is, and no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    ODD_MULTIPLIER,
    binary_array,
    get_bytes_and_offsets,
    split_batches,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    run_offsets,
)
from laneledger.llm.corpus import ASCII_SPACE, select_texts, text_or_empty
from laneledger.llm.words import split_words

RUN_FIELDS = ("start", "length", "period")
RESULT = (
    "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
    "collapsed string"
)
FIRST_STRIDE = 8


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Collapse each run to one period and return `doc_id`, `n_words`, `runs` and `collapsed`.

    A run has a `start` and `length` in words and its smallest `period`. Runs are maximal, span at
    least `min_words`, and repeat at least `min_repeats` times. They may overlap or nest, and are
    sorted by start and then period. A word is dropped if it lies in any run after that run's first
    period; the remaining words are joined by single spaces.

    Null or blank text has no words or runs. Long texts are searched in full, using up to 25 times
    their size in memory. Duplicate rows and ids each produce a result. Rows with a null id and all
    other columns are dropped, and empty input produces empty output.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _collapse_batch(batch, min_words, min_repeats)
            for batch in split_batches(batches, "text")
        )

    return select_texts(docs).mapInArrow(collapse_batches, RESULT)


def drop_periodic_runs(
    docs: DataFrame, min_words: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Remove the words that `collapse_periodic_runs` drops, along with their preceding whitespace.

    All other bytes of `text` are preserved, including line breaks, so text without runs is
    unchanged. Null text becomes empty, and long texts are searched in full. Other columns pass
    through regardless of name. Duplicate rows are each cleaned, rows with a null id are dropped,
    and empty input produces empty output.
    """
    if min_repeats < 2:
        raise ValueError("min_repeats must be at least 2")

    @F.arrow_udf("string")
    def clean_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [
                _remove_repeats(batch["text"], min_words, min_repeats)
                for batch in batches
            ]
        )

    return docs.filter(F.isnotnull("doc_id")).withColumn(
        "text", clean_texts(text_or_empty())
    )


def audit_runs(collapsed: DataFrame) -> DataFrame:
    """Return `n_runs`, the most repeated run and SHA-256 digests per `collapse_periodic_runs` row.

    Ties on repeat count go to the first run, and the run columns are null if there are no runs.
    `exponent_milli` is that run's repeat count in thousandths, rounded down.
    """

    def select_more_repeated(best: Column, run: Column) -> Column:
        has_more_repeats = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(has_more_repeats, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.concat(
            F.concat_ws(",", *[run[name] for name in RUN_FIELDS]), F.lit("\n")
        )

    best = F.aggregate("runs", F.get("runs", 0), select_more_repeated)
    return collapsed.withColumn("best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def find_runs(words: np.ndarray, min_words: int, min_repeats: int) -> np.ndarray:
    """Return (start, length, period) per run. The upper 32 bits of `words` hold the text index."""
    match_arrays = [np.empty((0, 3), np.int64)]
    for seeds, lags in _seeds_by_band(words, min_words, min_repeats):
        match_arrays += _extend_seeds(words, seeds, lags)
    matches = np.concatenate(match_arrays)
    runs = matches[matches[:, 1] >= np.maximum(min_words, min_repeats * matches[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse_batch(
    batch: pa.RecordBatch, min_words: int, min_repeats: int
) -> pa.RecordBatch:
    vocabulary, ids, offsets = split_words(batch["text"])
    text_indices = lengths_to_run_ids(np.diff(offsets))
    starts, lengths, periods = find_runs(
        text_indices << 32 | ids, min_words, min_repeats
    ).T

    start_counts, end_counts = (
        np.bincount(starts + n, minlength=len(ids) + 1) for n in (periods, lengths)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    retained_words = list_array(
        vocabulary.take(ids[keep_mask]), lengths_to_offsets(keep_mask)[offsets]
    )
    relative_starts = starts - offsets[text_indices[starts]]
    runs = pa.StructArray.from_arrays([relative_starts, lengths, periods], RUN_FIELDS)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": np.diff(offsets),
            "runs": list_array(runs, np.searchsorted(starts, offsets)),
            "collapsed": pc.binary_join(
                retained_words, pa.scalar(" ", vocabulary.type)
            ),
        }
    )


def _remove_repeats(texts: pa.Array, min_words: int, min_repeats: int) -> pa.Array:
    """Remove the bytes between the end of each run's first period and the end of the run."""
    _, ids, offsets = split_words(texts)
    words = lengths_to_run_ids(np.diff(offsets)) << 32 | ids
    starts, lengths, periods = find_runs(words, min_words, min_repeats).T
    if not len(starts):
        return texts

    data, byte_offsets = get_bytes_and_offsets(texts)
    is_space = np.isin(np.arange(256), list(ASCII_SPACE.encode()))[data]
    precedes_boundary = np.roll(is_space, -1)
    precedes_boundary[byte_offsets - 1] = True
    word_ends = np.flatnonzero(precedes_boundary & ~is_space) + 1
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    np.add.at(coverage_deltas, word_ends[starts + periods - 1], 1)
    np.subtract.at(coverage_deltas, word_ends[starts + lengths - 1], 1)
    keep_mask = np.cumsum(coverage_deltas, out=coverage_deltas)[:-1] == 0
    return binary_array(
        data[keep_mask], lengths_to_offsets(keep_mask)[byte_offsets]
    ).cast(texts.type)


def _seeds_by_band(
    words: np.ndarray, min_words: int, min_repeats: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each lag band, yield the positions and lags of k-grams that next recur within the band.

    A k-gram can only recur if its parts do, so each band hashes only the previous band's repeats.
    """
    hashes = words.astype(np.uint64)
    width = 1
    min_lag = 1
    is_repeated = np.ones(len(words), bool)
    while is_repeated.any():
        lags = range(min_lag, max(min_lag, min_words) + 1)
        overlap = min(max(min_words, min_repeats * lag) - lag for lag in lags)
        positions = np.flatnonzero(is_repeated[: max(len(words) - overlap + 1, 0)])
        steps = [*range(0, overlap - width, width), overlap - width]
        positions = positions[
            np.logical_and.reduce([is_repeated[positions + step] for step in steps])
        ]
        gram_hashes = np.full(len(positions), overlap, np.uint64)
        for step in steps:
            gram_hashes = mix64(gram_hashes * ODD_MULTIPLIER + hashes[positions + step])

        earlier, later = _find_next_occurrences(gram_hashes, positions)
        in_band = (later - earlier >= min_lag) & (later - earlier <= overlap)
        yield earlier[in_band], (later - earlier)[in_band]

        hashes[positions], width, min_lag = gram_hashes, overlap, overlap + 1
        is_repeated[:] = False
        is_repeated[earlier] = is_repeated[later] = True


def _find_next_occurrences(
    gram_hashes: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each position whose k-gram recurs, and the position of its next occurrence."""
    order = np.argsort(gram_hashes)
    counts = np.diff(run_offsets(gram_hashes[order]))
    order = order[np.repeat(counts > 1, counts)]
    order = order[np.lexsort((order, gram_hashes[order]))]
    matches_next = gram_hashes[order[1:]] == gram_hashes[order[:-1]]
    return places[order[:-1][matches_next]], places[order[1:][matches_next]]


def _extend_seeds(
    words: np.ndarray, seeds: np.ndarray, lags: np.ndarray
) -> Iterator[np.ndarray]:
    """Extend seeds into maximal matches, vectorised across the diagonals of all texts."""
    order = np.lexsort((seeds, lags))
    seeds, lags = seeds[order], lags[order]
    keys = lags * len(words) + seeds
    bounds = run_offsets(lags, words[seeds] >> 32)
    diagonal_lags = lags[bounds[:-1]]
    furthest_covered = seeds[bounds[:-1]] - 1
    diagonals = np.arange(len(diagonal_lags))
    while len(diagonals):
        covered_keys = (
            diagonal_lags[diagonals] * len(words) + furthest_covered[diagonals]
        )
        next_indices = np.searchsorted(keys, covered_keys, "right")
        on_diagonal = next_indices < bounds[diagonals + 1]
        diagonals = diagonals[on_diagonal]
        positions = seeds[next_indices[on_diagonal]]
        lag = diagonal_lags[diagonals]
        n_backward = _agreement(words, positions - 1, lag, -1)
        n_forward = _agreement(words, positions, lag, 1)
        furthest_covered[diagonals] = positions + n_forward
        yield np.c_[positions - n_backward, n_backward + n_forward + lag, lag]


def _agreement(
    words: np.ndarray, places: np.ndarray, lags: np.ndarray, sign: int
) -> np.ndarray:
    """Count consecutive words from each position that match the words one lag later.

    `sign` is the scan direction: 1 for forwards, -1 for backwards.
    """
    match_lengths = np.zeros(len(places), np.int64)
    active = np.arange(len(places))
    stride = FIRST_STRIDE
    while len(active):
        indices = places[active, None] + sign * (
            match_lengths[active, None] + np.arange(stride)
        )
        lagged_indices = indices + lags[active, None]
        is_match = (indices >= 0) & (lagged_indices < len(words))
        is_match &= words.take(indices, mode="clip") == words.take(
            lagged_indices, mode="clip"
        )
        all_match = is_match.all(axis=1)
        match_lengths[active] += np.where(all_match, stride, is_match.argmin(axis=1))
        active, stride = active[all_match], 2 * stride
    return match_lengths
