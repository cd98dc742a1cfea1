"""Count billions of fingerprints across a corpus, shuffling about six bytes for each.

Documents are hash-partitioned into blocks of bounded size. Each block sends its distinct
fingerprints, packed into one row per bucket of the hash range, so even the most frequent one costs
a single entry per block. Each bucket aggregates them and responds to every block in request order.
The block then recomputes its fingerprints, which is cheaper than storing them, and looks up their
counts in the responses.

Sending a row from every block to every bucket would scale quadratically with the corpus, so no task
sends more than `FAN_OUT` rows. With more blocks than that, requests pass through *relays*, each of
which receives one range of buckets from a few senders and splits it into narrower ranges. Responses
return along the same route. Each relay holds about as much data as a block, and three hops support
sixteen million blocks.

Only 32 bits of a fingerprint are sent to its bucket, so two fingerprints occasionally collide and
are counted as one, consistently across blocks. Callers use the counts to find candidates, and then
verify those exactly.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from laneledger.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    get_lengths,
    mix64,
    lengths_to_offsets,
    ranges,
    run_offsets,
)

BLOCK_BYTES = 6 << 20
FAN_OUT = 256
# Per-document overhead, so that empty documents also count towards the block size.
ROW_BYTES = 100
MAX_TOTAL = np.iinfo(np.uint16).max

# When relayed, `block` and `bucket` identify ranges; `routes` holds each entry's block and bucket.
_ADDRESSED = "block int, bucket int, routes binary, fingerprints binary"
QUESTIONS = f"{_ADDRESSED}, weights binary, places binary"
HOLDER_QUESTIONS = f"{_ADDRESSED}, lowest binary, highest binary"
ANSWERS = (
    "block int, bucket int, asked long, shared binary, totals binary, owners binary"
)
_ENTRY_TYPES = {
    "routes": np.int64,
    "fingerprints": np.uint32,
    "weights": np.uint16,
    "places": np.uint16,
    "lowest": np.int64,
    "highest": np.int64,
}


class BucketRouting(NamedTuple):
    """A plan to reach `buckets` buckets in `hops` hops, each splitting a range `fan_out` ways."""

    buckets: int
    fan_out: int
    hops: int

    @classmethod
    def to(cls, buckets: int, max_fan_out: int) -> BucketRouting:
        """Choose the fewest hops, then the smallest fan-out, to balance the load across relays."""
        if max_fan_out < 2:
            raise ValueError("The fan-out must be at least 2")
        hops = next(hops for hops in count(1) if max_fan_out**hops >= buckets)
        return cls(
            buckets,
            next(fan_out for fan_out in count(2) if fan_out**hops >= buckets),
            hops,
        )


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned into a block per bucket and task. All passes reuse the shuffle."""

    rows: DataFrame
    routing: BucketRouting
    longest_text: int

    @classmethod
    def of(
        cls, texts: DataFrame, block_bytes: int = BLOCK_BYTES, weight: Column | int = 1
    ) -> DocumentBlocks:
        """Partition `texts` into blocks of about `block_bytes`, or smaller to keep all cores busy.

        Each text's size is multiplied by `weight` when choosing the number of blocks.
        """
        length = F.octet_length("text").cast("long")
        total_bytes, max_length = texts.agg(
            F.sum(length * weight + ROW_BYTES), F.max(length)
        ).first()
        cores = texts.sparkSession.sparkContext.defaultParallelism
        num_blocks = max((total_bytes or 0) // block_bytes + 1, 2 * cores)
        block = F.pmod(F.xxhash64(*texts.columns), F.lit(num_blocks)).cast("int")
        rows = texts.withColumn("block", block).repartitionById(num_blocks, "block")
        return cls(rows, BucketRouting.to(num_blocks, FAN_OUT), max_length or 0)

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func(block, documents)` to each block, with its documents sorted by id."""

        def process_block(key, documents):
            return func(key[0].as_py(), _sort_documents(documents))

        return self.rows.groupBy("block").applyInArrow(process_block, schema)

    def map_with(
        self,
        messages: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like `map`, but also pass `func` the rows of `messages` with the same `block`."""

        def process_cogroup(key, documents, block_messages):
            return func(key[0].as_py(), _sort_documents(documents), block_messages)

        cogrouped = self.rows.groupBy("block").cogroup(
            self._deliver(messages).groupBy("block")
        )
        return cogrouped.applyInArrow(process_cogroup, schema)

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return responses (`ANSWERS` schema), partitioned by block for reuse across passes."""
        return self._deliver(self._answer(requests, self.routing.hops))

    def _answer(self, requests: DataFrame, hops: int) -> DataFrame:
        """Return each sender's responses for requests that are `hops` hops from their buckets."""
        if hops == 1:
            buckets = self._deliver(requests, "bucket").groupBy("bucket")
            return buckets.applyInArrow(
                lambda bucket_requests: _aggregate_bucket(bucket_requests), ANSWERS
            )
        fan_out = self.routing.fan_out
        range_size = self.routing.fan_out ** (hops - 2)
        num_ranges = -(-self.routing.buckets // (fan_out * range_size))

        def group_by_relay(
            messages: DataFrame, sender_group_expr: str, range_expr: str
        ) -> GroupedData:
            relay = F.expr(f"int({sender_group_expr} * {num_ranges} + {range_expr})")
            return self._deliver(messages.withColumn("relay", relay), "relay").groupBy(
                "relay"
            )

        grouped_requests = group_by_relay(requests, f"(block div {fan_out})", "bucket")
        forwarded = grouped_requests.applyInArrow(
            lambda rows: _relay_requests(rows, fan_out, range_size), requests.schema
        )
        grouped_responses = group_by_relay(
            self._answer(forwarded, hops - 1), "block", f"(bucket div {fan_out})"
        )
        return grouped_requests.cogroup(grouped_responses).applyInArrow(
            lambda a, b: _relay_responses(a, b), ANSWERS
        )

    def _deliver(self, messages: DataFrame, partition_col: str = "block") -> DataFrame:
        return messages.repartitionById(self.routing.buckets, partition_col)


class FingerprintCounts(NamedTuple):
    """Each fingerprint's total weight across the corpus and, if that exceeds 1, its owner.

    The owner is a hash of one location where the fingerprint occurs. Fingerprints that co-occur in
    the same documents therefore share an owner, so callers can route whole runs to one task.
    """

    totals: np.ndarray
    owners: np.ndarray


def build_count_requests(
    block: int,
    routing: BucketRouting,
    fingerprints: np.ndarray,
    places: np.ndarray,
    weights: np.ndarray,
) -> pa.Table:
    """Build a block's count requests (`QUESTIONS` schema).

    `fingerprints` should be uniformly distributed. `places` holds their locations in the block.
    """
    order = np.argsort(fingerprints)
    run_starts = run_offsets(fingerprints[order])[:-1]
    return _route_requests(
        block,
        routing,
        fingerprints[order[run_starts]],
        weights=_saturated_sums(weights[order], run_starts),
        places=np.minimum.reduceat(places[order], run_starts).astype(np.uint16),
    )


def build_holder_requests(
    block: int, routing: BucketRouting, fingerprints: np.ndarray, holder_ids: np.ndarray
) -> pa.Table:
    """Build a block's requests to detect shared fingerprints (`HOLDER_QUESTIONS` schema).

    A fingerprint's total is 2 if it occurs with multiple distinct holder ids, and 1 otherwise. Its
    owner is a hash of its minimum and maximum holder id.
    """
    order = np.lexsort((holder_ids, fingerprints))
    offsets = run_offsets(fingerprints[order])
    first_indices = order[offsets[:-1]]
    last_indices = order[offsets[1:] - 1]
    return _route_requests(
        block,
        routing,
        fingerprints[first_indices],
        lowest=holder_ids[first_indices],
        highest=holder_ids[last_indices],
    )


def read_count_responses(
    responses: pa.Table, fingerprints: np.ndarray
) -> FingerprintCounts:
    """Return the counts for the `fingerprints` that a block requested. Omitted owners are 0."""
    totals, owners = _unpack_responses(responses)
    unique_fingerprints, inverse = np.unique(fingerprints, return_inverse=True)
    if len(unique_fingerprints) != len(totals):
        raise RuntimeError("The documents changed between two passes over them")
    return FingerprintCounts(totals[inverse], owners[inverse])


def _unpack_responses(responses: pa.Table) -> FingerprintCounts:
    responses = responses.sort_by("bucket")
    bitmap, offsets = get_bytes_and_offsets(responses["shared"])
    is_shared = np.unpackbits(bitmap)[
        ranges(8 * offsets[:-1], responses["asked"].to_numpy())
    ].view(bool)
    totals = np.ones(len(is_shared), np.uint16)
    owners = np.zeros(len(is_shared), np.uint32)
    totals[is_shared] = get_bytes_and_offsets(responses["totals"])[0].view(np.uint16)
    if len(owner_bytes := get_bytes_and_offsets(responses["owners"])[0]):
        owners[is_shared] = owner_bytes.view(np.uint32)
    return FingerprintCounts(totals, owners)


def _sort_documents(documents: pa.Table) -> pa.Table:
    return documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _route_requests(
    block: int,
    routing: BucketRouting,
    unique_fingerprints: np.ndarray,
    **payload: np.ndarray,
) -> pa.Table:
    buckets = (((unique_fingerprints >> 32) * routing.buckets) >> 32).astype(np.int64)
    routes = block << 32 | buckets if routing.hops > 1 else buckets[:0]
    entries = {
        "routes": routes,
        "fingerprints": unique_fingerprints.astype(np.uint32),
        **payload,
    }
    return _pack_requests(
        block, buckets // routing.fan_out ** (routing.hops - 1), entries
    )


def _pack_requests(
    sender: int, destinations: np.ndarray, entries: dict[str, np.ndarray]
) -> pa.Table:
    """Pack each run of entries with one destination into a row. Empty arrays give empty values."""
    offsets = run_offsets(destinations)
    packed = {
        name: binary_array(values, offsets.clip(max=len(values)))
        for name, values in entries.items()
    }
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, sender, np.int32),
            "bucket": destinations[offsets[:-1]].astype(np.int32),
            **packed,
        }
    )


def _entries(requests: pa.Table, name: str) -> np.ndarray:
    return get_bytes_and_offsets(requests[name])[0].view(_ENTRY_TYPES[name])


def _order_by_bucket(requests: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a relay's requests sorted by sender, and the indices that sort entries by bucket."""
    requests = requests.sort_by("block")
    return requests, np.argsort(
        _entries(requests, "routes").astype(np.uint32), kind="stable"
    )


def _relay_requests(requests: pa.Table, fan_out: int, range_size: int) -> pa.Table:
    requests, order = _order_by_bucket(requests)
    names = [name for name in requests.column_names if name in _ENTRY_TYPES]
    entries = {name: _entries(requests, name)[order] for name in names}
    destinations = entries["routes"].astype(np.uint32) // range_size
    return _pack_requests(
        requests["block"][0].as_py() // fan_out, destinations, entries
    )


def _relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
    requests, order = _order_by_bucket(requests)
    inverse_order = np.argsort(order)
    return _pack_responses(
        requests, *[values[inverse_order] for values in _unpack_responses(responses)]
    )


def _saturated_sums(weights: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    sums = np.add.reduceat(weights, firsts, dtype=np.int64)
    return np.minimum(sums, MAX_TOTAL).astype(np.uint16)


def _aggregate_bucket(requests: pa.Table) -> pa.Table:
    fingerprints = _entries(requests, "fingerprints")
    order = np.argsort(fingerprints)
    offsets = run_offsets(fingerprints[order])

    def aggregate_by_fingerprint(values: np.ndarray, reducer: Callable) -> np.ndarray:
        results = np.empty_like(values)
        results[order] = np.repeat(
            reducer(values[order], offsets[:-1]), np.diff(offsets)
        )
        return results

    if "weights" in requests.column_names:
        blocks = _entries(requests, "routes") >> 32
        if not len(blocks):
            blocks = np.repeat(
                requests["block"].to_numpy().astype(np.int64),
                _count_requested_fingerprints(requests),
            )
        owners = aggregate_by_fingerprint(
            blocks << 16 | _entries(requests, "places"), np.minimum.reduceat
        )
        totals = aggregate_by_fingerprint(
            _entries(requests, "weights"), _saturated_sums
        )
    else:
        min_holder = aggregate_by_fingerprint(
            _entries(requests, "lowest"), np.minimum.reduceat
        )
        max_holder = aggregate_by_fingerprint(
            _entries(requests, "highest"), np.maximum.reduceat
        )
        owners = mix64(min_holder).view(np.int64) ^ max_holder
        totals = (min_holder < max_holder) + np.uint16(1)
    return _pack_responses(requests, totals, mix64(owners).astype(np.uint32))


def _count_requested_fingerprints(requests: pa.Table) -> np.ndarray:
    return get_lengths(requests["fingerprints"]) // np.uint32().itemsize


def _pack_responses(
    requests: pa.Table, totals: np.ndarray, owners: np.ndarray
) -> pa.Table:
    request_sizes = _count_requested_fingerprints(requests)
    is_shared = totals > 1
    bitmap_offsets = lengths_to_offsets((request_sizes + 7) // 8)
    value_offsets = lengths_to_offsets(is_shared)[lengths_to_offsets(request_sizes)]
    bits = np.zeros(8 * bitmap_offsets[-1], bool)
    bits[ranges(8 * bitmap_offsets[:-1], request_sizes)] = is_shared
    return pa.table(
        {
            "block": requests["block"],
            "bucket": requests["bucket"],
            "asked": request_sizes,
            "shared": binary_array(np.packbits(bits), bitmap_offsets),
            "totals": binary_array(totals[is_shared], value_offsets),
            "owners": binary_array(owners[is_shared], value_offsets),
        }
    )
