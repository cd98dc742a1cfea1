"""Scan an inverted list of vectors in blocks of dimensions, pruning candidates early.

See Gao and Long, "High-Dimensional Approximate Nearest Neighbor Search: with Reliable and Efficient
Distance Comparison Operations" (SIGMOD 2023), and for the layout Kuffo, Krippner and Boncz, "PDX"
(SIGMOD 2025). To enter a query's current top k, a candidate's unit vector must lie within some
radius of the query's. After a random rotation, the fraction of a squared distance that falls in
the first d of D dimensions is Beta(d / 2, (D - d) / 2). A candidate is pruned as soon as its
partial distance rejects the hypothesis that it lies within the radius.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from laneledger.llm.arrays import ranges, run_offsets

# While more than this fraction of pairs remains, a dense matrix product is faster than indexing.
DENSE_FRACTION = 0.1
# Tolerance for float32 rounding in the partial distances, so that ties aren't pruned.
ROUNDING_TOLERANCE = 1e-4
NO_ID = np.iinfo(np.int64).max


class VectorBatch(NamedTuple):
    """Vectors with their norms and rotated unit vectors, indexed by (block, vector, dimension)."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray

    def take(self, indices: np.ndarray) -> VectorBatch:
        """Return the vectors at `indices`."""
        return VectorBatch(
            self.ids[indices],
            self.originals[indices],
            self.norms[indices],
            self.blocks[:, indices],
        )


class TopKNeighbours:
    """Running top `k` per query, by descending score, ignoring scores below the query's minimum."""

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.ids = np.full(self.scores.shape, NO_ID)
        self.lists = np.full(self.scores.shape, -1)

    def offer(
        self, query_rows: np.ndarray, ids: np.ndarray, scores: np.ndarray, list_id: int
    ) -> None:
        """Merge candidates from the list `list_id` into the top k. Ties go to the smaller id."""
        affected_rows = np.unique(query_rows)
        k = self.ids.shape[1]
        list_ids = np.append(self.lists[affected_rows], np.full(len(ids), list_id))
        query_rows = np.append(np.repeat(affected_rows, k), query_rows)
        ids = np.append(self.ids[affected_rows], ids)
        scores = np.append(self.scores[affected_rows], scores)
        order = np.lexsort((-list_ids, ids, -scores, query_rows))
        top_k = order[
            ranges(run_offsets(query_rows[order])[:-1], np.full(len(affected_rows), k))
        ]
        for current, merged in (
            (self.ids, ids),
            (self.scores, scores),
            (self.lists, list_ids),
        ):
            current[affected_rows] = merged[top_k].reshape(-1, k)


def compute_pruning_thresholds(
    n_blocks: int, block_width: int, significance: float
) -> np.ndarray:
    """Return per block the cumulative distance fraction exceeded with probability `significance`."""
    thresholds = np.ones(n_blocks)
    grid = np.linspace(0, 1, 20_001)[1:-1]
    for n_scanned in range(1, n_blocks if significance else 0):
        a = n_scanned * block_width / 2
        b = (n_blocks - n_scanned) * block_width / 2
        log_density = (a - 1) * np.log(grid) + (b - 1) * np.log1p(-grid)
        cdf = np.cumsum(np.exp(log_density - log_density.max()))
        thresholds[n_scanned - 1] = grid[
            np.searchsorted(cdf, (1 - significance) * cdf[-1])
        ]
    return thresholds.astype(np.float32)


def prune_candidate_pairs(
    queries: VectorBatch,
    candidates: VectorBatch,
    min_scores: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of the pairs that pass every block's pruning test."""
    cosines = np.clip((min_scores / queries.norms)[:, None] / candidates.norms, -2, 2)
    radii = (2 - 2 * cosines).astype(np.float32)
    partial_dists = np.zeros_like(radii)
    active = queries.ids[:, None] != candidates.ids
    block_iter = zip(queries.blocks, candidates.blocks, thresholds, strict=True)
    for q_block, c_block, threshold in block_iter:
        partial_dists += (
            (q_block**2).sum(axis=1)[:, None]
            + (c_block**2).sum(axis=1)
            - 2 * (q_block @ c_block.T)
        )
        active &= partial_dists <= threshold * radii + ROUNDING_TOLERANCE
        if np.count_nonzero(active) < DENSE_FRACTION * active.size:
            break

    rows, columns = np.nonzero(active)
    partial_dists = partial_dists[rows, columns]
    radii = radii[rows, columns]
    for q_block, c_block, threshold in block_iter:
        diffs = q_block[rows] - c_block[columns]
        partial_dists += np.einsum("ij,ij->i", diffs, diffs)
        keep = partial_dists <= threshold * radii + ROUNDING_TOLERANCE
        rows = rows[keep]
        columns = columns[keep]
        partial_dists = partial_dists[keep]
        radii = radii[keep]
    return rows, columns


def inner_products(
    queries: VectorBatch,
    candidates: VectorBatch,
    query_rows: np.ndarray,
    candidate_rows: np.ndarray,
) -> np.ndarray:
    """Compute exact scores, summing in dimension order so that equal vectors tie exactly."""
    scores = np.zeros(len(query_rows))
    for query_dim, candidate_dim in zip(
        queries.originals.T, candidates.originals.T, strict=True
    ):
        scores += query_dim[query_rows] * candidate_dim[candidate_rows]
    return scores
