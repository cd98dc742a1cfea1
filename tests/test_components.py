"""Tests for connected components on graphs that span multiple partitions."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from laneledger.operators.components import connected_components, repartition_edges
from laneledger.operators.overlaps import group_overlapping_files
from tests.builders import collect_sorted_rows, table, trip_rows

NAMES = [f"file-{i:04}" for i in range(1500)]


def shuffled_chain():
    return list(pairwise(random.Random(1).sample(NAMES, len(NAMES))))


def sparse_random():
    rng = random.Random(2)
    return [rng.sample(NAMES, 2) for _ in range(800)] * 2


def hub_with_the_largest_name():
    return [(name, NAMES[-1]) for name in NAMES[:-1]]


def brute_force_roots(edges) -> list[tuple[str, str]]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@pytest.mark.parametrize(
    "graph", [shuffled_chain, sparse_random, hub_with_the_largest_name]
)
def test_component_roots_match_brute_force(spark, set_conf, graph):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    edges_df = table(
        spark, "lower string, node string", [sorted(edge) for edge in graph()]
    )
    assert collect_sorted_rows(connected_components(edges_df)) == brute_force_roots(
        graph()
    )


def test_hub_edges_are_distributed_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    edges_df = table(
        spark, "lower string, node string", [(NAMES[0], name) for name in NAMES[1:]]
    )
    partition_counts_df = (
        repartition_edges(edges_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(collect_sorted_rows(partition_counts_df, "count")) < (len(NAMES) / 4,)
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (name, NAMES[0]) for name in NAMES[1:]
    ]


def test_overlap_grouping_ignores_placeholder_trip_ids(spark):
    file_trips = [
        ("c", 1),
        ("b", 1),
        ("b", 2),
        ("d", 2),
        ("a", 0),
        ("b", 0),
        ("a", None),
        ("e", None),
    ]
    trips_df = trip_rows(
        spark,
        *[{"source_file": name, "trip_id": trip_id} for name, trip_id in file_trips],
    )
    assert collect_sorted_rows(group_overlapping_files(trips_df)) == [
        ("a", "a", 1),
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
        ("e", "e", 1),
    ]
