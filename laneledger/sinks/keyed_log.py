"""An append table with an LSM-style index for key lookups without a full scan.

Every eight batches are compacted into a *run*, every eight runs into a larger run, and so on. Each
run is hash-partitioned by key into buckets of roughly fixed size. A few runs and uncompacted
batches therefore cover the whole table, and a lookup reads one bucket per run for each key. The
trade-off is write amplification: each row is rewritten once per level.

Runs are only an index. Reads fall back to the underlying data when a run is missing, and each
compaction attempt writes to its own folder. Compaction is therefore optional and safe to interrupt.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger import filesystem
from laneledger.sinks.incremental import AppendTable

FAN_IN = 8
ROWS_PER_BUCKET = 20_000

_RUN_MARK = "_merged_"


class _IndexRun(NamedTuple):
    path: str
    buckets: int


@dataclass(frozen=True, kw_only=True)
class KeyedLog(AppendTable):
    """An `AppendTable` whose batches are committed in order from 0, with lookups by `key`."""

    key: str

    def next_batch(self) -> int:
        """Return the number of committed batches, using exponential search to avoid a listing."""
        upper = 1
        while self.is_committed(upper - 1):
            upper *= 2
        return bisect_left(
            range(upper - 1),
            True,
            upper // 2,
            key=lambda batch: not self.is_committed(batch),
        )

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return count - 1 if (count := self.next_batch()) else None

    def find(self, keys: DataFrame) -> DataFrame:
        """Return the latest committed row for each matching key, including its `batch`.

        Only bucket IDs are collected to the driver, never the keys themselves.
        """
        runs, uncompacted_batches = self._cover(self._spans())
        bucket_aggs = [F.collect_set(self._bucket(run)) for run in runs]
        bucket_paths = [
            f"{run.path}/bucket={bucket}"
            for run, buckets in zip(
                runs, keys.agg(*bucket_aggs).first() if runs else (), strict=True
            )
            for bucket in buckets
        ]
        existing = [
            path for path in bucket_paths if filesystem.exists(self.output.spark, path)
        ]
        rows = self._read(existing, uncompacted_batches).join(
            keys, self.key, "left_semi"
        )
        latest_row = F.max_by(F.struct(*rows.columns), "batch").alias("newest")
        return rows.groupBy(self.key).agg(latest_row).select("newest.*")

    def merge(self) -> None:
        """Compact committed batches into runs wherever enough have accumulated."""
        for span in self._spans():
            if len(span) == 1 or self._run(span):
                continue
            source_runs, uncompacted_batches = self._cover([span])
            rows = self._read([run.path for run in source_runs], uncompacted_batches)
            folder = self._run_folder(span)
            attempt_id = uuid.uuid4().hex
            run = _IndexRun(
                f"{folder}/{attempt_id}", rows.count() // ROWS_PER_BUCKET + 1
            )
            bucketed = rows.withColumn("bucket", self._bucket(run)).hint(
                "rebalance", "bucket"
            )
            bucketed.write.partitionBy("bucket").parquet(run.path)
            filesystem.touch(
                self.output.spark, f"{folder}/{_RUN_MARK}{attempt_id}_{run.buckets}"
            )

    def _spans(self) -> Iterator[range]:
        """Yield the fewest run-aligned ranges that cover the committed batches, newest first."""
        stop, length = self.next_batch(), 1
        while stop:
            while stop % (length * FAN_IN) == 0:
                length *= FAN_IN
            yield range(stop - length, stop)
            stop -= length

    def _cover(self, spans: Iterable[range]) -> tuple[list[_IndexRun], list[int]]:
        """Return the largest existing runs within `spans` and the remaining uncompacted batches."""
        runs = []
        uncompacted_batches = []
        pending_spans = list(spans)
        while pending_spans:
            span = pending_spans.pop()
            if len(span) == 1:
                uncompacted_batches.append(span.start)
            elif run := self._run(span):
                runs.append(run)
            else:
                step = len(span) // FAN_IN
                pending_spans += [range(start, start + step) for start in span[::step]]
        return runs, uncompacted_batches

    def _run(self, span: range) -> _IndexRun | None:
        folder = self._run_folder(span)
        if not (
            markers := filesystem.list_matching_names(
                self.output.spark, folder, f"{_RUN_MARK}*"
            )
        ):
            return None
        attempt_id, num_buckets = markers[0].removeprefix(_RUN_MARK).split("_")
        return _IndexRun(f"{folder}/{attempt_id}", int(num_buckets))

    def _run_folder(self, span: range) -> str:
        return f"{self.output.path}/{self.name}_index/{span.start}-{span[-1]}"

    def _bucket(self, run: _IndexRun) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(run.buckets))

    def _read(self, folders: list[str], batches: list[int]) -> DataFrame:
        """Read and union the given run folders and batches."""
        rows = self.read_numbered(batches)
        if not folders:
            return rows
        reader = self.output.spark.read.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        return rows.unionByName(reader.parquet(*map(filesystem.literal_path, folders)))
