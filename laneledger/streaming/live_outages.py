"""Maintain a live table of trip outages, which late files can shorten, split or withdraw."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger.operators import trips
from laneledger.operators.alerts import ALERT_SCHEMA, trip_outage_alerts
from laneledger.runtime import checkpoint
from laneledger.sinks.incremental import AppendTable, SnapshotTable
from laneledger.streaming.live_reports import LiveReport


class LiveTripOutages(LiveReport):
    """Outage alerts over all trips received so far, with a per-batch change log.

    An outage is an absence of rows, and any file can change the date range being checked. The job
    therefore merges each batch into stored hourly counts and reruns the check on those counts.
    """

    table_name = "alerts"
    table_schema = ALERT_SCHEMA

    def start(self, trips_df: DataFrame) -> StreamingQuery:
        """Start consuming a stream of trip rows. A file must not be split across batches."""
        self.rules.for_separate_files()
        return self._start(trips_df)

    def changes(self) -> DataFrame:
        """Return the alerts `raised`, `changed` or `withdrawn` per `batch`, for notifications."""
        return self._changes.read(self._table.last_batch())

    @property
    def _counts(self) -> SnapshotTable:
        schema = "date date, hour int, trip_def_id bigint, trips bigint"
        return SnapshotTable(self.output, "trips_by_hour", schema)

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(
            self.output, "alert_changes", f"{ALERT_SCHEMA}, change string"
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._counts.read_before(batch_id)
        new_df = trips.with_trip_measures(trips.prepare_trips(batch_df, self.rules))
        combined_df = new_df.select(*existing_df.columns).unionByName(existing_df)
        self._counts.commit(batch_id, trips.trips_by_hour(combined_df))

        alerts_df = checkpoint(trip_outage_alerts(self._counts.read(), self.rules))
        self._changes.write(
            batch_id, _diff_alerts(self._table.read_before(batch_id), alerts_df)
        )
        self._table.commit(batch_id, alerts_df)


def _diff_alerts(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    join_keys = ["check_name", "series", "start_ts"]
    previous_df = previous_df.withColumnsRenamed(
        {"end_ts": "old_end_ts", "buckets": "old_buckets"}
    )
    change_type = (
        F.when(F.isnull("old_buckets"), "raised")
        .when(F.isnull("buckets"), "withdrawn")
        .otherwise("changed")
    )
    return (
        current_df.join(previous_df, join_keys, "full")
        .filter(~F.col("buckets").eqNullSafe(F.col("old_buckets")))
        .select(
            *join_keys,
            F.coalesce("end_ts", "old_end_ts").alias("end_ts"),
            F.coalesce("buckets", "old_buckets").alias("buckets"),
            change_type.alias("change"),
        )
    )
