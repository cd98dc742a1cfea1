"""Match transactions to trips as either side arrives, to detect trips that weren't exported."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger.functions.codes import is_real_id
from laneledger.operators.reconciliation import MAX_TRIP_DURATION, match_trips
from laneledger.operators.transactions import prepare_transactions
from laneledger.runtime import cached, checkpoint, run_concurrently
from laneledger.sinks.incremental import AppendTable, SnapshotTable
from laneledger.streaming.job import StreamingJob

_TRANSACTION_COLUMNS = ["source_file", "row_ord", "trip_id", "trx_time", "date"]
_TRANSACTION_SCHEMA = "source_file string, row_ord bigint, trip_id bigint, trx_time timestamp_ntz, date date"
_TRIP_ENTRY_COLUMNS = ["trip_id", "entry_time", "date"]
_MAX_DAYS_APART = math.ceil(MAX_TRIP_DURATION / dt.timedelta(days=1))


class LiveTripMatching(StreamingJob):
    """Tracks every transaction that references a trip, and whether that trip has arrived.

    Rows can be arbitrarily late, so a stream-stream join would need unbounded state. Instead, both
    sides are stored by date, with an index of the dates each batch covers. A new batch reads only
    its own and adjacent dates from earlier batches, so its cost doesn't grow with history.
    A transaction is written on arrival, and again if a later trip matches it. Transactions that
    match on arrival are stored separately, since no later batch needs them.
    """

    def start(self, transactions_df: DataFrame, trips_df: DataFrame) -> StreamingQuery:
        """Start consuming a stream of lane transactions and a stream of trip rows."""
        prepared_df = prepare_transactions(transactions_df, self.rules).select(
            *_TRANSACTION_COLUMNS
        )
        entries_df = trips_df.withColumn(
            "date", F.col("entry_time").cast("date")
        ).select(*_TRIP_ENTRY_COLUMNS)
        combined_df = prepared_df.unionByName(entries_df, allowMissingColumns=True)
        return self._start(
            combined_df.filter(is_real_id("trip_id") & F.isnotnull("date"))
        )

    def current(self) -> DataFrame:
        """Return each transaction received so far, with its `trip_id` and `matched` flag."""
        last_batch_id = self._dates.last_batch()
        matched_on_arrival_df = self._matched_on_arrival.read(last_batch_id).selectExpr(
            *_TRANSACTION_COLUMNS, "true AS matched"
        )
        latest_results_df = _get_latest_match_results(
            self._verdicts.read(last_batch_id)
        ).select(*_TRANSACTION_COLUMNS, "matched")
        return matched_on_arrival_df.unionByName(latest_results_df)

    @property
    def _entries(self) -> AppendTable:
        schema = "trip_id bigint, entry_time timestamp_ntz, date date"
        return AppendTable(self.output, "trip_entries", schema, by_date=True)

    @property
    def _matched_on_arrival(self) -> AppendTable:
        return AppendTable(
            self.output, "matched_on_arrival", _TRANSACTION_SCHEMA, by_date=True
        )

    @property
    def _verdicts(self) -> AppendTable:
        schema = f"{_TRANSACTION_SCHEMA}, matched boolean, waited boolean"
        return AppendTable(self.output, "transactions", schema, by_date=True)

    @property
    def _dates(self) -> SnapshotTable:
        return SnapshotTable(self.output, "batch_dates", "date date, batch bigint")

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        date_index_df = self._dates.read_before(batch_id)
        with cached(batch_df):
            dates_df = _get_candidate_dates(batch_df)
            overlapping_batches_df = (
                date_index_df.join(dates_df, "date").select("batch").distinct()
            )
            overlapping_batch_ids = [
                row.batch for row in overlapping_batches_df.collect()
            ]
            date_filter = F.col("date").isin(
                [row.date for row in dates_df.collect()]
                if overlapping_batch_ids
                else []
            )

            def read_candidates(table: AppendTable) -> DataFrame:
                return table.read_batches(overlapping_batch_ids).filter(date_filter)

            new_entries_df = batch_df.filter(F.isnotnull("entry_time")).select(
                *_TRIP_ENTRY_COLUMNS
            )
            entries_df = new_entries_df.unionByName(
                read_candidates(self._entries).select(*_TRIP_ENTRY_COLUMNS)
            )
            new_transactions_df = batch_df.filter(F.isnotnull("trx_time")).selectExpr(
                *_TRANSACTION_COLUMNS, "false AS waited"
            )
            unmatched_df = _get_unmatched_transactions(
                read_candidates(self._verdicts)
            ).selectExpr(*_TRANSACTION_COLUMNS, "true AS waited")
            with cached(unmatched_df):
                results_df = match_trips(
                    new_transactions_df.unionByName(unmatched_df), entries_df
                )
                writes = [
                    lambda: self._entries.write(batch_id, new_entries_df),
                    lambda: self._write_verdicts(
                        batch_id, results_df.filter("matched OR NOT waited")
                    ),
                ]
                run_concurrently(self.spark, writes)
        batch_dates_df = dates_df.withColumn("batch", F.lit(batch_id))
        self._dates.commit(batch_id, date_index_df.unionByName(batch_dates_df))

    def _write_verdicts(self, batch_id: int, results_df: DataFrame) -> None:
        matched_on_arrival = F.col("matched") & ~F.col("waited")
        with cached(results_df):
            self._matched_on_arrival.write(
                batch_id, results_df.filter(matched_on_arrival)
            )
            self._verdicts.write(batch_id, results_df.filter(~matched_on_arrival))


def _get_latest_match_results(results_df: DataFrame) -> DataFrame:
    """Drop results superseded by a later match for the same `source_file` and `row_ord`."""
    has_row_key = F.isnotnull("source_file") & F.isnotnull("row_ord")
    matched_later = F.bool_or("waited").over(
        Window.partitionBy("row_ord", "source_file")
    )
    flagged_df = results_df.withColumn(
        "superseded", has_row_key & matched_later & ~F.col("matched")
    )
    return flagged_df.filter("NOT superseded").drop("superseded")


def _get_unmatched_transactions(results_df: DataFrame) -> DataFrame:
    return _get_latest_match_results(results_df).filter("NOT matched")


def _get_candidate_dates(df: DataFrame) -> DataFrame:
    """Return the dates on which these rows or their potential matches can fall."""
    date_range = F.sequence(
        F.date_sub("date", _MAX_DAYS_APART), F.date_add("date", _MAX_DAYS_APART)
    )
    dates_df = (
        df.select("date")
        .distinct()
        .select(F.explode(date_range).alias("date"))
        .distinct()
    )
    return checkpoint(dates_df)
