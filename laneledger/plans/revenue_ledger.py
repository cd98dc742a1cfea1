"""A persisted revenue report, updated incrementally as new trip files arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.functions.measures import REVENUE_TYPE, sum_money
from laneledger.operators import trips
from laneledger.plans.trip_index import ADDED, TripIndex
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import broadcast_if_small, checkpoint
from laneledger.sinks.incremental import AppendTable, SnapshotTable
from laneledger.sinks.outputs import OutputFolder

_REPORT_SCHEMA = (
    f"date date, direction string, revenue {REVENUE_TYPE}, first_revenue {REVENUE_TYPE}, "
    "last_merge bigint, entries bigint"
)


class RevenueLedger:
    """Daily revenue per direction, updated incrementally without reprocessing earlier files.

    Trips are deduplicated within each file, so revenue is additive across files. A merge records
    its files first and commits the report last; if it is interrupted in between, those files still
    count as new.

    If the rules deduplicate across files, the files are merged into a `TripIndex` instead. The
    report then applies the index's additions and removals since the last processed batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.rules = rules
        output = OutputFolder(spark, folder)
        self._report = SnapshotTable(output, "daily_revenue", _REPORT_SCHEMA)
        self._files = AppendTable(output, "merged_files", "source_file string")
        self._index = TripIndex(spark, f"{folder}/trip_index")

    def merge(self, trips_df: DataFrame) -> bool:
        """Merge complete trip files, skipping any already merged. Return False if nothing is new."""
        batch = self._report.next_batch()
        across_files = self.rules.dedup_across_files
        if batch and across_files != bool(self._report.note()):
            raise ValueError(
                "A ledger deduplicates across files from its first merge on, or never"
            )
        entries = (self._changed_trips if across_files else self._new_trips)(
            trips_df, batch
        )
        if entries is None:
            return False

        revenue, fare = sum_money("amount"), F.col("fare")
        deltas = (
            entries.withColumn(
                "amount", F.when(F.col("sign") > 0, fare).otherwise(-fare)
            )
            .groupBy("date", "direction")
            .agg(
                revenue.alias("revenue"),
                (revenue if batch == 0 else F.lit(None)).alias("first_revenue"),
                F.lit(batch).alias("last_merge"),
                F.sum("sign").alias("entries"),
            )
        )
        merged = (
            self._report.read_before(batch)
            .unionByName(deltas)
            .groupBy("date", "direction")
            .agg(
                sum_money("revenue").alias("revenue"),
                F.max("first_revenue").alias("first_revenue"),
                F.max("last_merge").alias("last_merge"),
                F.sum("entries").alias("entries"),
            )
        )
        self._report.commit(
            batch, merged, str(self._index.last_batch()) if across_files else ""
        )
        return True

    def report(self) -> DataFrame:
        """Return the current `revenue` alongside the value published by the first merge.

        `change` shows whether later files `inserted` the row, `updated` it, or `kept` it unchanged.
        """
        change = (
            F.when(F.isnull("first_revenue"), "inserted")
            .when(F.col("last_merge") > 0, "updated")
            .otherwise("kept")
        )
        active_df = self._report.read().filter(~F.col("entries").eqNullSafe(0))
        return active_df.withColumn("change", change).drop("last_merge", "entries")

    def _new_trips(self, trips_df: DataFrame, batch: int) -> DataFrame | None:
        """Record the new files and return their accepted trips with `sign` set to 1."""
        merged_files = self._files.read(self._report.last_batch())
        incoming_files = trips_df.select("source_file").distinct()
        self._files.write(
            batch, incoming_files.join(merged_files, "source_file", "left_anti")
        )
        new_files = self._files.read_batches([batch])
        if batch and new_files.isEmpty():
            return None
        new_rows = trips_df.join(
            broadcast_if_small(new_files), "source_file", "left_semi"
        )
        return trips.prepare_trips(new_rows, self.rules).withColumn("sign", F.lit(1))

    def _changed_trips(self, trips_df: DataFrame, batch: int) -> DataFrame | None:
        """Update the index and return the accepted trips added (`sign` 1) or removed (-1)."""
        self._index.merge(trips_df)
        changes = self._index.changes().filter(
            F.col("batch") > int(self._report.note() or 0)
        )
        if batch and changes.isEmpty():
            return None
        is_billable = trips.has_accepted_code(self.rules) & F.isnotnull("date")
        sign = F.when(F.col("change") == ADDED, 1).otherwise(-1)
        return (
            trips.enrich_trips(changes, self.rules)
            .filter(is_billable)
            .withColumn("sign", sign)
        )


def split_by_arrival(df: DataFrame, *cutoffs: dt.date) -> list[DataFrame]:
    """Split `df` at the `cutoffs` by each file's earliest arrival date, keeping files intact.

    A file that starts arriving on a cutoff date goes into the later bucket.
    """
    bucket = sum(
        (F.col("received_at").cast("date") >= cutoff).cast("int") for cutoff in cutoffs
    )
    file_buckets = checkpoint(df.groupBy("source_file").agg(F.min(bucket).alias("lot")))
    buckets = [
        file_buckets.filter(F.col("lot").eqNullSafe(i)) for i in range(len(cutoffs))
    ]
    buckets.append(
        file_buckets.filter(F.isnull("lot") | (F.col("lot") == len(cutoffs)))
    )
    return [
        df.join(broadcast_if_small(files), "source_file", "left_semi")
        for files in buckets
    ]
