"""Approximate nearest neighbour search by inner product, with an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid, rotated, and stored in column
blocks. Lists are ordered by centroid proximity, concatenated, and split into evenly sized
*segments*. A large list therefore spans several segments, while the lists probed by one query fall
in only a few. A query first scans the segments of its nearest lists. The k-th best score found
there is the threshold for its remaining probes, which lets the scan prune most candidates early.

Queries are replicated in batches to each segment they probe; the replicas are shuffled once and
never persisted. Duplicate vectors are all indexed, but the scan skips those that cannot reach the
top k after tie-breaking by id, so a heavily duplicated vector costs no more than a few others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    split_batches,
    get_lengths,
    list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    lengths_to_run_ids,
    run_offsets,
)
from laneledger.llm.dimension_scan import (
    TopKNeighbours,
    VectorBatch,
    compute_pruning_thresholds,
    inner_products,
    prune_candidate_pairs,
)
from laneledger.runtime import broadcast_if_small, checkpoint

BLOCK_WIDTH = 16
# Maximum number of values in the centroid training sample: 32,768 vectors of 64 dimensions.
SAMPLE_VALUES = 1 << 21
SAMPLE_PER_LIST = 8
FITTING_PASSES = 8
# Number of queries searched exhaustively to tune the probe count.
PILOT_QUERIES = 256
# Approximate per-task limit on vector values, applied separately to the index and the queries.
VALUES_PER_TASK = 1 << 22
MIN_SEGMENTS = 16
INITIAL_PROBES = 3
# Maximum numbers of queries and vectors compared in a single scan.
QUERIES_PER_SCAN = 512
VECTORS_PER_SCAN = 2048

INDEX_SCHEMA = (
    "segment long, list long, ids binary, originals binary, norms binary, blocks binary, "
    "earlier_copies binary"
)
SEGMENT_LOAD_SCHEMA = "segment long, load long"
_PROBE_QUERY_TYPE = (
    "struct<vec_id: long, embedding: array<double>, floor: double, lists: array<long>>"
)
PROBE_SCHEMA = f"{SEGMENT_LOAD_SCHEMA}, visitors array<{_PROBE_QUERY_TYPE}>"
CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, list long"


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int = 20, recall: float = 0.97
) -> DataFrame:
    """Find each query's approximate `k` nearest `vectors`, excluding self-matches.

    Both inputs have `vec_id` and `embedding`; the result has `query_id, rank, vec_id, score`. The
    probe count is tuned to the target `recall`. Scores are exact double-precision inner products,
    with ties broken by the smaller id. A query with fewer than `k` candidates returns them all.

    Rows are ignored if the id or vector is null, or the vector is zero or contains a null or
    non-finite value. Shorter vectors are zero-padded. Duplicate rows are separate candidates, but
    queries are deduplicated by id, keeping the smallest vector. Other columns are dropped.
    """
    index = VectorIndex.build(vectors)
    return index.search(queries, k, index.probes_for(queries, k, recall))


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with an id and a finite, non-zero vector."""
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    return typed_df.filter(
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda v: v != 0)
    )


@dataclass(frozen=True)
class CoarseQuantiser:
    """A random rotation and the unit-norm centroid of each inverted list in the rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: pa.Table, dimensions: int, n_lists: int) -> CoarseQuantiser:
        """Fit spherical k-means on `sample`, initialising the centroids from its first rows."""
        width = -(-dimensions // BLOCK_WIDTH) * BLOCK_WIDTH
        rotation = np.linalg.qr(np.random.default_rng(0).normal(size=(width, width)))[0]
        points = np.hstack(cls(rotation, np.empty(0)).rotate(sample).blocks)
        centroids = np.unique(points[:n_lists], axis=0)
        for _ in range(FITTING_PASSES if len(points) else 0):
            sums = centroids * np.float32(1e-3)
            for chunk in np.array_split(points, len(points) // 1024 + 1):
                np.add.at(sums, (chunk @ centroids.T).argmax(axis=1), chunk)
            centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        return cls(rotation, centroids[_order_centroids_by_proximity(centroids)])

    @property
    def vectors_per_task(self) -> int:
        """Maximum number of vectors per task at this dimensionality."""
        return max(1, VALUES_PER_TASK // len(self.rotation))

    def rotate(self, rows: pa.Table | pa.RecordBatch) -> VectorBatch:
        """Normalise and rotate `rows` into a `VectorBatch`.

        Dimensions beyond the index width are truncated, since they cannot affect any score.
        """
        lengths = get_lengths(rows["embedding"])
        width = len(self.rotation)
        originals = np.zeros((len(rows), lengths.max(initial=width)))
        originals[lengths_to_run_ids(lengths), ranges(0, lengths)] = pc.list_flatten(
            rows["embedding"]
        )
        originals = originals[:, :width]
        norms = np.maximum(np.hypot.reduce(originals, axis=1), np.finfo(float).tiny)
        rotated = ((originals / norms[:, None]) @ self.rotation).astype(np.float32)
        blocks = np.stack(np.hsplit(rotated, width // BLOCK_WIDTH))
        return VectorBatch(rows["vec_id"].to_numpy(), originals, norms, blocks)

    def affinities(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield chunks of rows, each with its row-by-centroid cosine similarity matrix."""
        for batch in split_batches(batches, "embedding"):
            for start in range(0, len(batch), QUERIES_PER_SCAN):
                chunk = batch.slice(start, QUERIES_PER_SCAN)
                yield chunk, np.hstack(self.rotate(chunk).blocks) @ self.centroids.T


@dataclass(frozen=True)
class SegmentLayout:
    """Mapping from inverted lists of the given `sizes` to segments."""

    sizes: np.ndarray
    segment_vectors: int

    def segment_of(self, list_ids: np.ndarray, vec_ids: np.ndarray) -> np.ndarray:
        """Return each vector's segment by hashing its id to a position in the given list."""
        positions = mix64(vec_ids) % self.sizes[list_ids].astype(np.uint64)
        return (
            lengths_to_offsets(self.sizes)[list_ids] + positions.astype(np.int64)
        ) // self.segment_vectors

    def spans(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's first segment and the number of segments it spans."""
        offsets = lengths_to_offsets(self.sizes)
        starts = offsets[list_ids] // self.segment_vectors
        return starts, (offsets[list_ids + 1] - 1) // self.segment_vectors - starts + 1


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index of all valid vectors.

    Each `INDEX_SCHEMA` row holds up to `VECTORS_PER_SCAN` vectors from one list in one segment.
    """

    geometry: CoarseQuantiser
    layout: SegmentLayout
    lists: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_values: int = SAMPLE_VALUES,
        segment_vectors: int | None = None,
    ) -> VectorIndex:
        """Index all valid rows, fitting centroids on a sample of at most `sample_values` values."""
        vectors = filter_valid_vectors(vectors)
        count, dimensions = vectors.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sample = _sample_vectors(
            vectors, count, max(1, sample_values // (dimensions or 1))
        ).toArrow()
        n_lists = max(1, min(math.isqrt(count), len(sample) // SAMPLE_PER_LIST))
        quantiser = CoarseQuantiser.fit(sample, dimensions or 1, n_lists)

        def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, cosines in quantiser.affinities(batches):
                yield batch.append_column("list", pa.array(cosines.argmax(axis=1)))

        assigned_df = checkpoint(
            vectors.mapInArrow(assign_lists, f"{vectors.schema.toDDL()}, list long")
        )
        sizes = np.zeros(len(quantiser.centroids), np.int64)
        for list_id, size in assigned_df.groupBy("list").count().collect():
            sizes[list_id] = size
        target_size = max(count // MIN_SEGMENTS + 1, VECTORS_PER_SCAN)
        layout = SegmentLayout(
            sizes, segment_vectors or min(target_size, quantiser.vectors_per_task)
        )

        @F.arrow_udf("long")
        def assign_segment(list_ids: pa.Array, vec_ids: pa.Array) -> pa.Array:
            return pa.array(layout.segment_of(list_ids.to_numpy(), vec_ids.to_numpy()))

        def pack_segment(key, table):
            table = table.sort_by([("list", "ascending"), ("vec_id", "ascending")])
            rotated = quantiser.rotate(table)
            list_ids = table["list"].to_numpy()
            rows = [
                {"segment": key[0].as_py(), "list": list_ids[start], **packed}
                for start, end in pairwise(run_offsets(list_ids))
                for packed in _pack_index_rows(rotated.take(np.arange(start, end)))
            ]
            return pa.Table.from_pylist(rows)

        segmented_df = assigned_df.withColumn(
            "segment", assign_segment("list", "vec_id")
        )
        index_df = segmented_df.groupBy("segment").applyInArrow(
            pack_segment, INDEX_SCHEMA
        )
        return cls(quantiser, layout, checkpoint(index_df))

    def probes_for(self, queries: DataFrame, k: int, recall: float) -> int:
        """Estimate the probe count needed for `recall` from an exact search on sampled queries."""
        sample_df = checkpoint(
            _sort_by_hash(_deduplicate_queries(queries)).limit(PILOT_QUERIES)
        )
        full_scan_df = self._scan(
            sample_df, k, len(self.layout.sizes), significance=0, homes=None
        )
        ground_truth = _select_top_k(full_scan_df, k).collect()
        cosines = {
            query_id: query_cosines
            for batch, batch_cosines in self.geometry.affinities(
                sample_df.toArrow().to_batches()
            )
            for query_id, query_cosines in zip(
                batch["vec_id"].to_pylist(), batch_cosines, strict=True
            )
        }
        required_probes = [
            (cosines[r.query_id] >= cosines[r.query_id][r.list]).sum()
            for r in ground_truth
        ]
        return int(np.quantile(required_probes or [1], recall, method="higher"))

    def search(
        self, queries: DataFrame, k: int, n_probes: int, significance: float = 0.002
    ) -> DataFrame:
        """Return the top `k` neighbours from each query's `n_probes` nearest lists.

        More lists are probed if those contain too few vectors. `significance` bounds the
        probability that a single pruning test wrongly discards a candidate.
        """
        queries = checkpoint(_deduplicate_queries(queries))
        first_pass_df = checkpoint(
            _select_top_k(self._scan(queries, k, n_probes, significance, homes=True), k)
        )
        min_scores_df = first_pass_df.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        queries_with_min_score = queries.join(min_scores_df, "vec_id", "left")
        second_pass_df = self._scan(
            queries_with_min_score, k, n_probes, significance, homes=False
        )
        candidates_df = first_pass_df.drop("rank").unionByName(second_pass_df)
        return _select_top_k(candidates_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def loads(
        self, queries: DataFrame, k: int, n_probes: int, homes: bool | None = None
    ) -> DataFrame:
        """Count the queries routed to each `segment` as `load`. Expects valid query vectors."""
        loads_df = self._visits(queries, k, n_probes, homes, SEGMENT_LOAD_SCHEMA)
        return loads_df.groupBy("segment").agg(F.sum("load").alias("load"))

    def _visits(
        self, queries: DataFrame, k: int, n_probes: int, homes: bool | None, schema: str
    ) -> DataFrame:
        """Return one row per query batch and segment, with the lists each query probes there.

        `homes` selects each query's home segments, which its id hashes to in its nearest lists
        (True), the remaining segments (False), or both (None).
        """
        quantiser, layout = self.geometry, self.layout

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, cosines in quantiser.affinities(batches):
                ranked_lists = np.argsort(
                    np.where(layout.sizes > 0, -cosines, np.inf), kind="stable"
                )
                sizes = layout.sizes[ranked_lists]
                needs_candidates = np.cumsum(sizes, axis=1) - sizes <= k
                rows, ranks = np.nonzero(
                    (needs_candidates | (np.arange(sizes.shape[1]) < n_probes))
                    & (sizes > 0)
                )
                starts, counts = layout.spans(ranked_lists[rows, ranks])
                list_ids = np.repeat(ranked_lists[rows, ranks], counts)
                segments = ranges(starts, counts)
                rows = np.repeat(rows, counts)
                if homes is not None:
                    nearest_lists = ranked_lists[
                        :, : min(INITIAL_PROBES, np.count_nonzero(layout.sizes))
                    ]
                    home_segments = layout.segment_of(
                        nearest_lists, batch["vec_id"].to_numpy()[:, None]
                    )
                    mask = (home_segments[rows].T == segments).any(axis=0) == homes
                    rows = rows[mask]
                    list_ids = list_ids[mask]
                    segments = segments[mask]
                yield from _build_probe_batches(
                    batch if schema == PROBE_SCHEMA else None, rows, list_ids, segments
                )

        return queries.mapInArrow(route_queries, schema)

    def _scan(
        self,
        queries: DataFrame,
        k: int,
        n_probes: int,
        significance: float,
        homes: bool | None,
    ) -> DataFrame:
        """Return the top `k` candidates per query and segment that score at least `floor`.

        Hot segments are salted across multiple tasks to mitigate skew.
        """
        quantiser = self.geometry
        thresholds = compute_pruning_thresholds(
            len(quantiser.rotation) // BLOCK_WIDTH, BLOCK_WIDTH, significance
        )

        def scan_segment(probe_table, index_table):
            query_structs = pc.list_flatten(probe_table["visitors"]).combine_chunks()
            query_table = pa.Table.from_struct_array(query_structs)
            return _scan_segment(
                quantiser.rotate(query_table), query_table, index_table, k, thresholds
            )

        if "floor" not in queries.columns:
            queries = queries.withColumn("floor", F.lit(None).cast("double"))
        n_salts = F.ceil(F.col("load") / quantiser.vectors_per_task).alias("shifts")
        salt_counts_df = broadcast_if_small(
            self.loads(queries, k, n_probes, homes).select("segment", n_salts)
        )
        probes_df = self._visits(queries, k, n_probes, homes, PROBE_SCHEMA).join(
            salt_counts_df, "segment"
        )
        probes_df = probes_df.withColumn(
            "shift", F.pmod(F.xxhash64("visitors.vec_id"), "shifts")
        )
        index_df = self.lists.join(salt_counts_df, "segment").withColumn(
            "shift", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shifts") - 1))
        )
        probe_groups, index_groups = (
            df.drop("shifts").groupBy("segment", "shift")
            for df in (probes_df, index_df)
        )
        return probe_groups.cogroup(index_groups).applyInArrow(
            scan_segment, CANDIDATE_SCHEMA
        )


def _order_centroids_by_proximity(centroids: np.ndarray) -> list[int]:
    """Order centroids by greedy nearest-neighbour traversal, keeping clusters together."""
    order = []
    unvisited = np.ones(len(centroids), bool)
    while unvisited.any():
        cosines = centroids @ centroids[order[-1] if order else 0]
        order.append(int(np.where(unvisited, cosines, -np.inf).argmax()))
        unvisited[order[-1]] = False
    return order


def _build_probe_batches(
    queries: pa.RecordBatch | None,
    rows: np.ndarray,
    list_ids: np.ndarray,
    segments: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Group (query row, list, segment) probes into `PROBE_SCHEMA` batches.

    If `queries` is None, yield `SEGMENT_LOAD_SCHEMA` batches instead.
    """
    order = np.lexsort((rows, segments))
    rows = rows[order]
    list_ids = list_ids[order]
    segments = segments[order]
    query_offsets = run_offsets(segments, rows)
    segment_offsets = run_offsets(segments[query_offsets[:-1]])
    for first, last in pairwise(run_offsets(segment_offsets[:-1] // VECTORS_PER_SCAN)):
        segment_bounds = segment_offsets[first : last + 1]
        query_bounds = query_offsets[segment_offsets[first] : segment_offsets[last] + 1]
        batch = pa.record_batch(
            {
                "segment": segments[query_offsets[segment_bounds[:-1]]],
                "load": np.diff(segment_bounds),
            }
        )
        if queries is not None:
            probed_lists = list_array(
                list_ids[query_bounds[0] : query_bounds[-1]],
                query_bounds - query_bounds[0],
            )
            routed_queries = queries.take(rows[query_bounds[:-1]]).append_column(
                "lists", probed_lists
            )
            segment_queries = list_array(
                routed_queries.to_struct_array(), segment_bounds - segment_bounds[0]
            )
            batch = batch.append_column("visitors", segment_queries)
        yield batch


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _sort_by_hash(vectors: DataFrame) -> DataFrame:
    return vectors.orderBy(F.xxhash64("vec_id"), "embedding")


def _sample_vectors(vectors: DataFrame, count: int, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows independently of partitioning, filtering before the sort."""
    filtered_df = vectors.filter(
        F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1))) < max_rows + 1000
    )
    return _sort_by_hash(filtered_df).limit(max_rows)


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates_df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _pack_index_rows(vectors: VectorBatch) -> Iterator[dict[str, bytes]]:
    """Yield the binary `INDEX_SCHEMA` columns for one list's `vectors`, already sorted by id."""
    earlier_copies = _count_earlier_copies(vectors)
    with np.errstate(over="ignore"):
        originals_f32 = vectors.originals.astype(np.float32)
    if np.array_equal(originals_f32, vectors.originals):
        vectors = vectors._replace(originals=originals_f32)
    for start in range(0, len(vectors.ids), VECTORS_PER_SCAN):
        rows = np.arange(start, min(start + VECTORS_PER_SCAN, len(vectors.ids)))
        arrays = vectors.take(rows)._asdict() | {"earlier_copies": earlier_copies[rows]}
        yield {name: values.tobytes() for name, values in arrays.items()}


def _count_earlier_copies(vectors: VectorBatch) -> np.ndarray:
    """For each vector, count the distinct smaller ids that have an identical vector."""
    originals = np.ascontiguousarray(vectors.originals)
    group_ids = np.unique(
        originals.view(f"V{originals[0].nbytes}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((vectors.ids, group_ids))
    dense_ranks = lengths_to_run_ids(
        np.diff(run_offsets(group_ids[order], vectors.ids[order]))
    )
    counts = np.empty(len(order), np.int32)
    counts[order] = (
        dense_ranks - dense_ranks[run_offsets(group_ids[order])[group_ids[order]]]
    )
    return counts


def load_candidate_vectors(index_row: dict, k: int) -> VectorBatch:
    """Deserialise an `INDEX_SCHEMA` row, keeping only vectors that can reach a query's top `k`.

    Among identical vectors, the smallest `k` + 1 ids are kept, since one may be the query itself.
    """
    ids = np.frombuffer(index_row["ids"], np.int64)
    dtype = (
        np.float32
        if len(index_row["originals"]) == len(index_row["blocks"])
        else np.float64
    )
    vectors = VectorBatch(
        ids,
        np.frombuffer(index_row["originals"], dtype)
        .reshape(len(ids), -1)
        .astype(np.float64),
        np.frombuffer(index_row["norms"]),
        np.frombuffer(index_row["blocks"], np.float32).reshape(
            -1, len(ids), BLOCK_WIDTH
        ),
    )
    return vectors.take(
        np.flatnonzero(np.frombuffer(index_row["earlier_copies"], np.int32) <= k)
    )


def _scan_segment(
    queries: VectorBatch,
    query_table: pa.Table,
    index_table: pa.Table,
    k: int,
    thresholds: np.ndarray,
) -> pa.Table:
    top_k = TopKNeighbours(query_table["floor"].fill_null(-np.inf).to_numpy(), k)
    probe_rows = lengths_to_run_ids(get_lengths(query_table["lists"]))
    probed_lists = pc.list_flatten(query_table["lists"]).to_numpy()
    for index_row in index_table.sort_by(
        [("list", "ascending"), ("ids", "ascending")]
    ).to_pylist():
        candidates = load_candidate_vectors(index_row, k)
        if not len(candidates.ids):
            continue
        query_rows = probe_rows[probed_lists == index_row["list"]]
        for start in range(0, len(query_rows), QUERIES_PER_SCAN):
            batch_rows = query_rows[start : start + QUERIES_PER_SCAN]
            query_batch = queries.take(batch_rows)
            rows, columns = prune_candidate_pairs(
                query_batch, candidates, top_k.scores[batch_rows, -1], thresholds
            )
            scores = inner_products(query_batch, candidates, rows, columns)
            top_k.offer(
                batch_rows[rows], candidates.ids[columns], scores, index_row["list"]
            )
    is_filled = top_k.lists >= 0
    return pa.table(
        {
            "query_id": queries.ids[np.nonzero(is_filled)[0]],
            "vec_id": top_k.ids[is_filled],
            "score": top_k.scores[is_filled],
            "list": top_k.lists[is_filled],
        }
    )
