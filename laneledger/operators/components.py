"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations is logarithmic in component size, and the edge count never increases.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.runtime import checkpoint

# Number of Arrow batches of edges merged at a time. Bounds memory usage per task.
BATCHES_PER_MERGE = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its root, `lower`, the smallest node in its component.

    `edges` has two columns of the same type, `node` and `lower`, where `lower` < `node`.
    """
    schema = edges.select("node", "lower").schema.toNullable()
    while True:
        edges = checkpoint(
            repartition_edges(edges).mapInArrow(_contract_partition, schema)
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(checkpoint(_large_star(edges)))


def repartition_edges(edges: DataFrame) -> DataFrame:
    """Range-partition distinct edges, colocating each node's but splitting high-degree nodes."""
    return edges.distinct().repartitionByRange("lower", "node")


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for nodes 0 to `num_nodes` - 1 of an in-memory graph."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Checkpoint so that AQE can split partitions skewed by high-degree nodes in the joins below.
    return checkpoint(edges.groupBy("node").agg(F.min("lower").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    joined_df = edges.join(min_neighbours, "lower", "left")
    return joined_df.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    child = F.when(F.col("lower") == F.col("lowest"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined_df = edges.join(_min_neighbours(edges), "node")
    return joined_df.select(child.alias("node"), F.col("lowest").alias("lower"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one smaller neighbour, which is a root."""
    endpoints = edges.select("node").unionByName(
        edges.select(F.col("lower").alias("node")).distinct()
    )
    return endpoints.groupBy("node").count().filter(F.col("count") > 1).isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars over the same nodes, saving most iterations."""
    for batch_group in batched(batches, BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(batch_group)
        nodes = (
            pa.chunked_array(edges["node"].chunks + edges["lower"].chunks)
            .unique()
            .sort()
        )
        endpoint_indices = [
            pc.index_in(edges[name], nodes).to_numpy() for name in ("node", "lower")
        ]
        roots = local_connected_components(len(nodes), *endpoint_indices)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(non_roots), "lower": nodes.take(roots[non_roots])}
        )
