"""PartEnum signatures: any two sufficiently similar sets share at least one signature.

See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (VLDB 2006). Similar sets have
similar sizes, so each pair is matched in the size band of its smaller set, where it can differ in
at most k features. Each band hash-partitions the features into more than k / 2 groups, so at least
one group has at most one differing feature. Each group has three parts, and each pair of parts
gives a signature: the hash of the set's features in those parts. One of the three signatures
excludes the differing feature and therefore matches.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from laneledger.llm.arrays import (
    mix64,
    lengths_to_offsets,
    ranges,
    lengths_to_run_ids,
    run_offsets,
    run_sums,
)

PARTS = 3
# Fraction of extra groups above the minimum, so a set can skip its most frequent signatures.
SPARE_GROUP_RATIO = 0.25
MAX_SET_SIZE = 1 << 31


class SetSignatures(NamedTuple):
    """One entry per (set, size band) pair, with one row of signatures per group."""

    sets: np.ndarray
    max_differences: np.ndarray
    n_groups: np.ndarray
    signatures: np.ndarray


def compute_signatures(
    features: np.ndarray, offsets: np.ndarray, threshold: Fraction
) -> SetSignatures:
    """Compute signatures for sets of uniformly distributed 64-bit `features`.

    Empty sets have no signatures.
    """
    sizes = np.diff(offsets)
    upper_bounds = _band_upper_bounds(threshold)
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    first_bands = np.searchsorted(upper_bounds, min_match_sizes)
    n_bands = (np.searchsorted(upper_bounds, sizes) - first_bands + 1) * (sizes > 0)
    set_ids = lengths_to_run_ids(n_bands)
    bands = ranges(first_bands, n_bands)
    sizes = sizes[set_ids]
    upper_bounds = upper_bounds[bands]

    min_groups = (_max_differences(upper_bounds, upper_bounds, threshold) + 1) / 2
    n_groups = np.ceil(min_groups * (1 + SPARE_GROUP_RATIO)).astype(np.int64)
    part_offsets = lengths_to_offsets(PARTS * n_groups)
    entry_features = features[ranges(offsets[set_ids], sizes)]
    part_ids = (entry_features >> 33).view(np.int64) * np.repeat(
        PARTS * n_groups, sizes
    ) >> 31
    part_hashes = np.zeros(part_offsets[-1], np.uint64)
    np.add.at(
        part_hashes, part_ids + np.repeat(part_offsets[:-1], sizes), entry_features
    )

    part_hashes = part_hashes.reshape(-1, PARTS)
    subset_hashes = part_hashes.sum(axis=1, keepdims=True) - part_hashes
    subset_salts = mix64(ranges(bands << 40, PARTS * n_groups)).reshape(-1, PARTS)
    max_differences = _max_differences(sizes, upper_bounds, threshold)
    return SetSignatures(
        set_ids, max_differences, n_groups, mix64(subset_hashes + subset_salts)
    )


def select_probe_signatures(
    set_signatures: SetSignatures, counts: np.ndarray
) -> np.ndarray:
    """Return the flat indices of the signatures to probe, given their corpus `counts`.

    One differing feature changes at most two signatures in a group; changing the third requires
    another. Each entry selects its rarest signatures until changing them all would require more
    differences than the threshold allows. All sets use the same signature ordering, so both sets in
    a similar pair select their rarest shared signature. This skips most of the frequent signatures
    caused by boilerplate.
    """
    n_unique = (counts == 1).sum(axis=1)
    min_differences = run_sums(
        (n_unique > 0) + n_unique // PARTS, lengths_to_offsets(set_signatures.n_groups)
    )
    budget = set_signatures.max_differences - min_differences
    entry_ids = lengths_to_run_ids(set_signatures.n_groups)
    groups = np.flatnonzero((budget[entry_ids] >= 0) & (n_unique < PARTS))

    sort_keys = (
        counts[groups].astype(np.uint64) << 48 | set_signatures.signatures[groups] >> 16
    )
    costs = (sort_keys == sort_keys.min(axis=1, keepdims=True)) | (
        sort_keys == sort_keys.max(axis=1, keepdims=True)
    )
    rows, columns = np.nonzero(counts[groups] > 1)
    order = np.lexsort((sort_keys[rows, columns], entry_ids[groups[rows]]))
    rows, columns = rows[order], columns[order]
    entry_ids = entry_ids[groups[rows]]
    prefix_costs = lengths_to_offsets(costs[rows, columns])[:-1]
    entry_offsets = run_offsets(entry_ids)
    prefix_costs -= np.repeat(prefix_costs[entry_offsets[:-1]], np.diff(entry_offsets))
    return (groups[rows] * PARTS + columns)[prefix_costs <= budget[entry_ids]]


def _band_upper_bounds(threshold: Fraction) -> np.ndarray:
    """Return the maximum set size of each band.

    Bands are wide enough that only half of all sets need two bands.
    """
    upper_bounds = [1]
    growth = max(1 / threshold**2, Fraction(3, 2))
    while upper_bounds[-1] < MAX_SET_SIZE:
        upper_bounds.append(int((upper_bounds[-1] + 1) * growth))
    return np.array(upper_bounds)


def _max_differences(
    sizes: np.ndarray, upper_bounds: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the maximum Hamming distance from each set to a similar set matched in the band."""
    numerator, denominator = threshold.as_integer_ratio()
    max_match_sizes = np.where(
        sizes <= upper_bounds, sizes * denominator // numerator, upper_bounds
    )
    return (
        (sizes + max_match_sizes)
        * (denominator - numerator)
        // (denominator + numerator)
    )
