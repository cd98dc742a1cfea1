"""Suffix array construction (SA-IS) and the permuted LCP array for a single shard.

See Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(DCC 2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (CPM 2009).
A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. An S-type suffix
preceded by an L-type suffix is *leftmost S-type* (LMS).
"""

from __future__ import annotations

import numpy as np

from laneledger.llm.arrays import (
    sliding_uint64_words,
    lengths_to_offsets,
    ranges,
    run_sums,
)

# Below this batch size, a plain loop is faster than vectorized operations.
MIN_SCAN_BATCH_SIZE = 12
SEQUENTIAL_SCAN_STEPS = 96
MAX_SCAN_BATCH_SIZE = 1 << 15


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start position of every suffix of the bytes `data`, in lexicographic order."""
    symbols = np.zeros(len(data) + 1, np.int32)
    symbols[:-1] = data
    symbols[:-1] += 1
    return _sort_suffixes(symbols)[1:]


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in `order`, indexed by text position.

    Only suffixes whose preceding bytes differ are compared. For any other suffix, the longest
    common prefix (LCP) is one byte shorter than at the previous position.
    """
    size = len(data)
    predecessors = np.full(size, size, np.int32)
    predecessors[order[1:]] = order[:-1]
    preceding_bytes = np.concatenate([[-1], data]).astype(np.int16)
    starts = np.flatnonzero(preceding_bytes[:-1] != preceding_bytes[predecessors])

    words = sliding_uint64_words(data)
    match_ends = np.arange(size)
    left = starts
    right = predecessors[starts].astype(np.int64)
    while len(starts):
        steps = 8 * np.arange(
            max(1, min(size // 8, MAX_SCAN_BATCH_SIZE // len(starts)))
        )
        differences = words[np.minimum(left[:, None] + steps, size)]
        differences ^= words[np.minimum(right[:, None] + steps, size)]
        first_mismatch = (differences != 0).argmax(axis=1)
        difference = differences[np.arange(len(starts)), first_mismatch]
        equal_bytes = (
            steps[first_mismatch]
            + np.bitwise_count(~difference & (difference - 1)) // 8
        )
        equal_bytes[difference == 0] = 8 * len(steps)
        remaining_bytes = size - np.maximum(left, right)
        match_ends[starts] = left + np.minimum(equal_bytes, remaining_bytes)
        active = (difference == 0) & (equal_bytes < remaining_bytes)
        left = left + equal_bytes
        right = right + equal_bytes
        starts = starts[active]
        left = left[active]
        right = right[active]
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end in a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_starts = np.flatnonzero(is_lms)

    initial_order = _induced_sort(
        symbols, is_s_type, lms_starts[np.argsort(symbols[lms_starts])]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    ranks = _rank_lms_substrings(symbols, lms_starts, lms_order)
    if ranks.max() + 1 == len(ranks):
        return _induced_sort(symbols, is_s_type, lms_starts[lms_order])
    return _induced_sort(symbols, is_s_type, lms_starts[_sort_suffixes(ranks)])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes its last suffix's type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    run_is_s_type = (symbols[:-1] < symbols[1:])[run_ends]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive LMS positions. Equal substrings share a rank."""
    starts = lms_starts[order]
    lengths = (np.diff(lms_starts, append=lms_starts[-1]) + 1)[order]
    same_length = np.flatnonzero(lengths[1:] == lengths[:-1])
    lengths = lengths[same_length]
    left = ranges(starts[same_length], lengths)
    right = left + np.repeat(starts[same_length + 1] - starts[same_length], lengths)
    is_new = np.ones(len(order), bool)
    is_new[same_length + 1] = (
        run_sums(symbols[left] != symbols[right], lengths_to_offsets(lengths)) > 0
    )
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce the order of all suffixes from the order of the LMS suffixes in `seeds`."""
    max_symbol = symbols.max()
    l_counts, s_counts = (
        np.bincount(2 * symbols + is_s_type, minlength=2 * max_symbol + 2)
        .reshape(-1, 2)
        .T
    )
    s_counts[0] = 0
    l_suffixes = _induce_pass(symbols, ~is_s_type, l_counts, seeds)
    leftmost_l = l_suffixes[is_s_type[l_suffixes - 1]]
    s_suffixes = _induce_pass(
        max_symbol - symbols, is_s_type, s_counts[::-1], leftmost_l[::-1]
    )[::-1]

    is_s_slot = np.repeat(
        np.tile([False, True], max_symbol + 1), np.c_[l_counts, s_counts].ravel()
    )
    order = np.full(len(symbols), len(symbols) - 1, np.int32)
    order[1:][~is_s_slot], order[1:][is_s_slot] = l_suffixes, s_suffixes
    return order


def _induce_pass(
    symbols: np.ndarray, type_mask: np.ndarray, counts: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sort the suffixes selected by `type_mask` in one induction scan from `seeds`.

    `counts` is the number of selected suffixes starting with each symbol. Scanning a suffix appends
    the preceding suffix to its own bucket. All slots before the first empty one are final, so they
    are scanned as a single batch.
    """
    seed_slots = np.arange(len(seeds)) + np.cumsum(counts)[symbols[seeds]]
    heads = lengths_to_offsets(
        counts + np.bincount(symbols[seeds], minlength=len(counts))
    )
    queue = np.full(heads[-1], -1, np.int64)
    queue[seed_slots] = seeds
    prev_bucket = np.roll(np.where(type_mask, symbols, -1), 1)
    prev_bucket[0] = -1

    pos = 0
    lookahead = SEQUENTIAL_SCAN_STEPS
    indices = np.arange(MAX_SCAN_BATCH_SIZE)
    while pos < len(queue):
        batch = queue[pos : pos + lookahead]
        if batch[first_empty := batch.argmin()] < 0:
            batch = batch[:first_empty]
        if len(batch) < MIN_SCAN_BATCH_SIZE:
            _scan_sequentially(queue.data, heads.data, prev_bucket.data, pos)
            pos += SEQUENTIAL_SCAN_STEPS
            continue
        pos = pos + len(batch)
        lookahead = min(4 * len(batch) + 1024, MAX_SCAN_BATCH_SIZE)
        keys = (
            prev_bucket[batch].astype(np.int64) * MAX_SCAN_BATCH_SIZE
            + indices[: len(batch)]
        )
        keys.sort()
        keys = keys[keys.searchsorted(0) :]
        buckets = keys // MAX_SCAN_BATCH_SIZE
        ranks = indices[: len(keys)]
        run_starts = ranks.copy()
        run_starts[1:] *= buckets[1:] != buckets[:-1]
        slots = heads[buckets] + ranks - np.maximum.accumulate(run_starts)
        queue[slots] = batch[keys & (MAX_SCAN_BATCH_SIZE - 1)] - 1
        heads[buckets] = slots + 1
    return np.delete(queue, seed_slots)


def _scan_sequentially(
    queue: memoryview, heads: memoryview, prev_bucket: memoryview, start: int
) -> None:
    for suffix in queue[start : start + SEQUENTIAL_SCAN_STEPS]:
        if (bucket := prev_bucket[suffix]) >= 0:
            queue[heads[bucket]] = suffix - 1
            heads[bucket] += 1
