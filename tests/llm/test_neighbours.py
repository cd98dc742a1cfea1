"""Test nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from laneledger.llm.dimension_scan import (
    compute_pruning_thresholds,
    prune_candidate_pairs,
)
from laneledger.llm.neighbours import (
    VECTORS_PER_SCAN,
    CoarseQuantiser,
    VectorIndex,
    load_candidate_vectors,
    nearest_neighbours,
)
from laneledger.llm.queries import embedding_neighbours, read_table


def build_embeddings_table(points: np.ndarray) -> pa.Table:
    return pa.table({"vec_id": np.arange(len(points)), "embedding": list(points)})


def compute_recall(result_df, points: np.ndarray) -> float:
    actual = result_df.toArrow().sort_by(
        [("query_id", "ascending"), ("rank", "ascending")]
    )
    query_ids = np.arange(0, len(points), 20)
    assert actual["query_id"].to_pylist() == np.repeat(query_ids, 20).tolist()
    assert actual["rank"].to_pylist() == list(range(1, 21)) * len(query_ids)
    scores = np.array(
        [(points * points[query_id]).sum(axis=1) for query_id in query_ids]
    )
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    ids, actual_scores = (
        actual[name].to_numpy().reshape(-1, 20) for name in ("vec_id", "score")
    )
    np.testing.assert_allclose(
        actual_scores, np.take_along_axis(scores, ids, axis=1), rtol=1e-12
    )
    assert (np.lexsort((ids, -actual_scores)) == np.arange(20)).all()
    true_ids = np.argsort(-scores, kind="stable")[:, :20]
    return np.mean(
        [
            len({*retrieved} & {*expected}) / 20
            for retrieved, expected in zip(ids, true_ids)
        ]
    )


def test_recall_on_sample_embeddings(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings = read_table(spark, data_dir, "embeddings").toArrow().sort_by("vec_id")
    points = np.array(embeddings["embedding"].to_pylist())
    assert compute_recall(embedding_neighbours(spark, data_dir), points) >= 0.95


def test_recall_with_clusters_varying_norms_and_duplicate_skew(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(30, 50))[rng.integers(30, size=9000)] + rng.normal(
        size=(9000, 50)
    )
    points *= rng.lognormal(sigma=0.3, size=(9000, 1))
    points[::3] = 3 * points[0]
    vectors_df = spark.createDataFrame(build_embeddings_table(points))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    index = VectorIndex.build(vectors_df, 100_000, 500)

    segment_sizes = (
        index.lists.groupBy("segment").agg(F.sum(F.octet_length("ids") / 8)).collect()
    )
    assert sum(size for _, size in segment_sizes) == 9000
    assert max(size for _, size in segment_sizes) < 600
    n_probes = index.probes_for(queries_df, 20, 0.97)
    assert n_probes < len(index.layout.sizes) / 2
    assert compute_recall(index.search(queries_df, 20, n_probes), points) >= 0.93


def test_segments_per_query_grow_sublinearly_with_clustered_index_size(spark):
    def measure_segments_per_query(n_clusters: int) -> float:
        rng = np.random.default_rng(n_clusters)
        size = 400 * n_clusters
        points = (
            2 * rng.normal(size=(n_clusters, 32))[rng.integers(n_clusters, size=size)]
        )
        points += rng.normal(size=points.shape)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        vectors_df = spark.createDataFrame(build_embeddings_table(points))
        queries_df = vectors_df.filter("vec_id % 20 = 0")
        index = VectorIndex.build(vectors_df, 10**6, 400)
        n_probes = index.probes_for(queries_df, 20, 0.97)
        assert compute_recall(index.search(queries_df, 20, n_probes), points) >= 0.93
        return index.loads(queries_df, 20, n_probes).agg(F.sum("load")).first()[0] / (
            size / 20
        )

    small_index_visits = measure_segments_per_query(10)
    large_index_visits = measure_segments_per_query(40)
    assert large_index_visits < 1.5 * small_index_visits < 6


def test_indexes_all_duplicates_but_scans_only_tie_break_candidates(spark):
    # 0.1 is not exactly representable in single precision, and ID 0 appears five times.
    rows = [(vec_id, [0.1, 2.0]) for vec_id in [0] * 4 + list(range(5000))]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    index = VectorIndex.build(vectors_df, segment_vectors=10_000)

    index_rows = index.lists.toArrow().to_pylist()
    sizes = [len(row["ids"]) // 8 for row in index_rows]
    assert (sum(sizes), max(sizes)) == (5004, VECTORS_PER_SCAN)
    scanned_ids = np.concatenate(
        [load_candidate_vectors(row, 3).ids for row in index_rows]
    )
    assert sorted(scanned_ids) == [0, 0, 0, 0, 0, 1, 2, 3]

    actual = sorted(
        index.search(vectors_df.filter("vec_id IN (0, 4999)"), 3, 1).collect()
    )
    assert [row.vec_id for row in actual] == [1, 2, 3, 0, 0, 0]
    assert {row.score for row in actual} == {0.1 * 0.1 + 2.0 * 2.0}


def test_significance_level_bounds_pruning_of_borderline_candidates():
    points = np.random.default_rng(2).normal(size=(4001, 64))
    points[0], points[1:, 0] = np.eye(64)[0], 1.0
    rotated = CoarseQuantiser.fit(build_embeddings_table(points), 64, 1).rotate(
        build_embeddings_table(points)
    )
    query = rotated.take(np.arange(1))
    candidates = rotated.take(np.arange(1, 4001))

    def compute_retention_rate(min_score: float, significance: float) -> float:
        thresholds = compute_pruning_thresholds(4, 16, significance)
        return (
            len(
                prune_candidate_pairs(
                    query, candidates, np.array([min_score]), thresholds
                )[0]
            )
            / 4000
        )

    assert compute_retention_rate(1.0, 0) == 1
    assert 1 - 3 * 0.1 < compute_retention_rate(1.0, 0.1) < 1
    assert compute_retention_rate(1.1, 0) == 0


def test_handles_invalid_vectors_ties_and_few_candidates(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (-20, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *[(20 * n, vector) for n, vector in enumerate(invalid_vectors)],
    ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>"
    ).withColumns(
        {
            name: F.lit("x")
            for name in ("list", "segment", "score", "rank", "floor", "query_id")
        }
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    neighbours_df = embedding_neighbours(spark, str(tmp_path))
    assert sorted(neighbours_df.collect()) == [
        (-20, 1, 2, 2),
        (-20, 2, 3, 2),
        (-20, 3, 4, -1),
        (-20, 4, 4, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []
