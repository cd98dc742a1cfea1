"""Tests that every block receives corpus-wide counts with direct or multi-hop routing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from laneledger.llm import census
from laneledger.llm.arrays import mix64
from laneledger.llm.census import (
    QUESTIONS,
    DocumentBlocks,
    BucketRouting,
    build_count_requests,
    read_count_responses,
)
from tests.llm.samples import collect_by_doc_id


@pytest.mark.parametrize("buckets", [1, 2, 256, 257, 70_000, 16_000_000])
def test_routing_covers_buckets_with_bounded_fan_out_and_hops(buckets):
    _, fan_out, hops = BucketRouting.to(buckets, 256)
    assert fan_out <= 256 and hops <= 3
    assert buckets <= fan_out**hops <= 2 * buckets


def test_multi_hop_routing_matches_direct_with_fewer_request_rows(spark, monkeypatch):
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "'' AS text")

    def compute_counts(fan_out: int) -> tuple[int, list[tuple]]:
        monkeypatch.setattr(census, "FAN_OUT", fan_out)
        blocks = DocumentBlocks.of(docs_df, block_bytes=12_000)
        routing = blocks.routing

        def build_requests(block, documents):
            ids = documents["doc_id"].to_numpy()
            return build_count_requests(
                block, routing, mix64(np.sqrt(ids)), ids, np.ones(len(ids), bool)
            )

        def read_responses(block, documents, responses):
            counts = read_count_responses(
                responses, mix64(np.sqrt(documents["doc_id"].to_numpy()))
            )
            columns = [documents["doc_id"], *np.int64(counts)]
            return pa.table(columns, ["doc_id", "total", "owner"])

        requests_df = blocks.map(build_requests, QUESTIONS)
        responses_df = blocks.answer(requests_df)
        counts_df = blocks.map_with(
            responses_df, read_responses, "doc_id long, total long, owner long"
        )
        return requests_df.count() / routing.buckets, collect_by_doc_id(
            counts_df, "total", "owner"
        )

    (direct_rows, direct_counts), (multi_hop_rows, multi_hop_counts) = compute_counts(
        256
    ), compute_counts(3)
    keys = np.sqrt(np.arange(3000)).astype(int)
    assert [total for total, _ in direct_counts] == np.bincount(keys)[keys].tolist()
    assert multi_hop_counts == direct_counts
    assert multi_hop_rows <= 3 and direct_rows > 15
