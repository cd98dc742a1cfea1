"""Report tables that are updated incrementally as feed rows arrive.

For plain aggregations, Spark's state store holds the running counts and changed rows are upserted.
When rows first need a step that can't be chained with a streaming aggregation, such as
deduplication or quarantining, each batch's subtotals are added to the stored totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laneledger.functions.clock import hour_start
from laneledger.functions.measures import REVENUE_TYPE, totals
from laneledger.operators import plate_reads, transactions, transmittals, trips
from laneledger.sinks.incremental import AppendTable, SnapshotTable, upsert
from laneledger.sources.exports import REJECT_SCHEMA
from laneledger.sources.screening import validate_transmittals
from laneledger.streaming.job import StreamingJob


class LiveReport(StreamingJob):
    """A streaming job that maintains one small report table."""

    table_name: str
    table_schema: str

    def current(self) -> DataFrame:
        """Return the report as of the last committed batch."""
        return self._table.read()

    @property
    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.output, self.table_name, self.table_schema)


class LiveTransmittalSummary(LiveReport):
    """Daily totals sent per type, with a `zero_alert` that a later row can clear."""

    table_name = "transmittal_summary"
    table_schema = "date date, trx_type string, total bigint, zero_alert boolean"

    def start(self, transmittals_df: DataFrame) -> StreamingQuery:
        """Start consuming a stream of transmittal rows with unparsed dates and counts."""
        return self._start(transmittals_df)

    def rejects(self) -> DataFrame:
        """Return the rows quarantined so far for an invalid date or count."""
        return self._rejects.read(self._table.last_batch())

    @property
    def _rejects(self) -> AppendTable:
        return AppendTable(self.output, "rejects", REJECT_SCHEMA)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        records_df, rejects_df = validate_transmittals(batch_df, self.rules)
        summary_df = (
            transmittals.transmittal_summary(records_df, self.rules)
            .unionByName(self._table.read_before(batch_id).drop("zero_alert"))
            .groupBy("date", "trx_type")
            .agg(*totals("total"))
            .withColumn("zero_alert", transmittals.is_zero_day(self.rules))
        )
        self._rejects.write(batch_id, rejects_df.hint("rebalance"))
        self._table.commit(batch_id, summary_df)


class LiveDailyRevenue(LiveReport):
    """Trips, revenue and highest fare per date and direction."""

    table_name = "daily_revenue"
    table_schema = (
        f"date date, direction string, trips bigint, revenue {REVENUE_TYPE}, "
        "highest_fare decimal(12,2)"
    )

    def start(self, trips_df: DataFrame) -> StreamingQuery:
        """Start consuming a stream of trip rows. A file must not be split across batches."""
        self.rules.for_separate_files()
        return self._start(trips_df)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._table.read_before(batch_id)
        new_df = trips.with_trip_measures(trips.prepare_trips(batch_df, self.rules))
        combined_df = new_df.select(*existing_df.columns).unionByName(existing_df)
        self._table.commit(batch_id, trips.roll_up(combined_df, "date", "direction"))


class LiveTagPenetration(LiveReport):
    """Hourly traffic and tag share per direction, flagging hours with `no_tag_reads`."""

    table_name = "tag_penetration"
    table_schema = (
        "hour_start timestamp_ntz, direction string, transactions bigint, tag_share double, "
        "no_tag_reads boolean"
    )

    def start(self, transactions_df: DataFrame) -> StreamingQuery:
        """Start consuming a stream of lane transactions."""
        prepared_df = transactions.prepare_transactions(transactions_df, self.rules)
        hourly_df = transactions.hourly_traffic(
            transactions.with_transaction_measures(prepared_df)
        ).select(
            hour_start().alias("hour_start"),
            "direction",
            "transactions",
            "tag_share",
            (F.col("tag_share") == 0).alias("no_tag_reads"),
        )
        return self._start_aggregation(hourly_df)

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._table.read_before(batch_id)
        self._table.commit(
            batch_id, upsert(existing_df, batch_df, ["hour_start", "direction"])
        )


class LiveOcrAudit(LiveReport):
    """Plate reads per date and direction, with daily and rolling 7-day pass rates."""

    table_name = "ocr_audit"
    table_schema = (
        "date date, direction string, reads bigint, passed bigint, pass_rate double, "
        "pass_rate_7d double"
    )

    def start(self, reads_df: DataFrame) -> StreamingQuery:
        """Start consuming a stream of plate reads."""
        scored_df = plate_reads.prepare_reads(reads_df, self.rules)
        return self._start_aggregation(
            plate_reads.count_reads(scored_df, "date", "direction")
        )

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        # A late-arriving read also changes the rolling 7-day rate of the following six dates.
        counts_df = upsert(
            self._table.read_before(batch_id), batch_df, ["date", "direction"]
        )
        self._table.commit(batch_id, plate_reads.with_pass_rates(counts_df))
