"""Persistent index of each trip's first row across all exports, updated incrementally."""

from __future__ import annotations

import datetime as dt
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laneledger.functions.codes import is_real_id
from laneledger.operators.periods import in_month
from laneledger.operators.trips import deduplicate_trips
from laneledger.rules import DEFAULT_RULES
from laneledger.runtime import (
    broadcast_if_small,
    checkpoint,
    own_checkpoints,
    run_concurrently,
)
from laneledger.sinks.incremental import AppendTable
from laneledger.sinks.outputs import OutputFolder
from laneledger.sources.feeds import Feed, get_file_layout

ADDED, REMOVED = "added", "removed"
# Each bucket covers 2 ** BUCKET_BITS consecutive trip IDs.
BUCKET_BITS = 10

_TRIP_SCHEMA = get_file_layout(Feed.TRIPS, DEFAULT_RULES).schema
_ROW_POSITION_COLUMNS = ["source_file", "row_ord"]


class Retraction(NamedTuple):
    """The `files` whose previously merged rows are retracted, and all `remaining` trip rows."""

    files: DataFrame
    remaining: DataFrame


class TripIndex:
    """Deduplication index that keeps each trip's first row, ordered by file name and row position.

    Null and 0 IDs keep one row per file. Storage is append-only: each batch appends its added and
    removed rows to two date-partitioned tables. These also serve as the change log for billing,
    and a monthly query reads only that month's partitions.

    A lookup table maps each ID bucket to the partitions that contain it. Trip IDs are roughly
    chronological, so a batch is compared with only a few days of rows, regardless of history
    size. IDs in any other order give the same result at a higher cost.

    A single marker commits a batch. An uncommitted batch is invisible to readers and is
    overwritten by the next one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        output = OutputFolder(spark, folder)
        schema = f"{_TRIP_SCHEMA}, date date"
        self._added = AppendTable(output, "first_rows", schema, by_date=True)
        self._removed = AppendTable(output, "displaced_rows", schema, by_date=True)
        self._buckets = AppendTable(output, "id_buckets", "bucket bigint, date date")
        self._files = AppendTable(output, "merged_files", "source_file string")

    def last_batch(self) -> int:
        """Return the last committed batch number, or 0 if there is none. Numbering starts at 1."""
        return self._files.last_batch() or 0

    def note(self) -> str:
        """Return the note committed with the last batch."""
        return self._files.note()

    def trips(self, month: dt.date | None = None) -> DataFrame:
        """Return deduplicated trips with all columns, optionally only those starting in `month`."""
        tables = [
            table.read(self._files.last_batch())
            for table in (self._added, self._removed)
        ]
        active = _active_rows(
            *[df.filter(in_month(month)) if month else df for df in tables]
        )
        return active.drop("batch", "date")

    def changes(self) -> DataFrame:
        """Return the change log: each row with its `batch` and `change` (`ADDED` or `REMOVED`)."""
        added, removed = (
            table.read(self._files.last_batch())
            .withColumn("change", F.lit(change))
            .drop("date")
            for table, change in ((self._added, ADDED), (self._removed, REMOVED))
        )
        return added.unionByName(removed)

    def merge(
        self,
        trip_files: DataFrame,
        retraction: Retraction | None = None,
        note: str = "",
    ) -> int:
        """Merge the rows of complete files as one batch and return the batch number.

        Previously merged files are skipped unless they are retracted. Each trip in a retracted
        file falls back to its next occurrence, the only case in which earlier files are read.
        """
        batch = self.last_batch() + 1
        merged = self._files.read(self._files.last_batch())
        if retraction:
            merged = merged.join(retraction.files, "source_file", "left_anti")
        new_files = (
            trip_files.select("source_file")
            .distinct()
            .join(merged, "source_file", "left_anti")
        )
        self._files.write(batch, new_files.hint("rebalance"))
        new_files = self._files.read_batches([batch])
        tables = (self._added, self._removed, self._buckets)
        if (
            retraction
            or not new_files.isEmpty()
            or any(table.has(batch) for table in tables)
        ):
            with own_checkpoints(self.spark):
                rows = trip_files.join(
                    broadcast_if_small(new_files), "source_file", "left_semi"
                )
                self._write(batch, *self._decide(rows, retraction))
        self._files.commit(batch, note)
        return batch

    def _decide(
        self, rows: DataFrame, retraction: Retraction | None
    ) -> tuple[DataFrame, ...]:
        """Return the rows to add to and remove from the index when merging `rows`."""
        columns = StructType.fromDDL(_TRIP_SCHEMA).names
        rows = rows.select(columns)
        retracted = rows.limit(0)
        if retraction:
            retracted_files = broadcast_if_small(retraction.files.select("source_file"))
            retracted = checkpoint(
                self.trips().join(retracted_files, "source_file", "left_semi")
            )
            retracted_ids = broadcast_if_small(
                retracted.filter(is_real_id("trip_id")).select("trip_id")
            )
            replacements = retraction.remaining.join(
                retracted_ids, "trip_id", "left_semi"
            )
            rows = rows.unionByName(replacements.select(columns))

        candidates = checkpoint(deduplicate_trips(rows, across_files=True))
        existing_rows = self._rows_near(candidates)
        if retraction:
            existing_rows = existing_rows.join(
                retracted_files, "source_file", "left_anti"
            )
        existing = F.col("holder")
        joined = candidates.join(
            existing_rows.select("trip_id", F.struct(*columns).alias("holder")),
            "trip_id",
            "left",
        )
        precedes_existing = F.struct(*_ROW_POSITION_COLUMNS) < F.struct(
            *[existing[name].alias(name) for name in _ROW_POSITION_COLUMNS]
        )
        upserts = checkpoint(joined.filter(existing.isNull() | precedes_existing))
        superseded = upserts.filter(existing.isNotNull()).select("holder.*")
        return upserts.drop("holder"), superseded.unionByName(retracted)

    def _rows_near(self, trips: DataFrame) -> DataFrame:
        """Read active index rows from only the partitions that share an ID bucket with `trips`."""
        buckets = trips.filter(is_real_id("trip_id")).select(_bucket()).distinct()
        bucket_lookup = self._buckets.read(self._files.last_batch())
        rows = self._added.read_folders(
            bucket_lookup.join(buckets, "bucket", "left_semi")
        )
        removed = self._removed.read(self._files.last_batch())
        return _active_rows(rows.filter(is_real_id("trip_id")), removed)

    def _write(self, batch: int, added: DataFrame, removed: DataFrame) -> None:
        date = F.col("entry_time").cast("date").alias("date")
        buckets = added.filter(is_real_id("trip_id")).select(_bucket(), date).distinct()
        writes = [
            partial(self._added.write, batch, added.select("*", date)),
            partial(self._removed.write, batch, removed.select("*", date)),
            partial(self._buckets.write, batch, buckets.hint("rebalance")),
        ]
        run_concurrently(self.spark, writes)


def _bucket() -> Column:
    return F.shiftright("trip_id", BUCKET_BITS).alias("bucket")


def _active_rows(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return the `added` rows that were not `removed` by a later batch."""
    same_row = [added[name] == removed[name] for name in _ROW_POSITION_COLUMNS]
    return added.join(
        removed, [*same_row, added["batch"] < removed["batch"]], "left_anti"
    )
