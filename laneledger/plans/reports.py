"""Build the eleven standard reports and two missing-data checks from typed feed records.

Each feed is read once and pre-aggregated into a checkpoint of subtotals, from which all its
reports are rolled up. Inline rejects are extracted from the same checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.operators import alerts, plate_reads, transactions, transmittals, trips
from laneledger.operators.periods import ALL_DAYS, Period
from laneledger.operators.riders import extract_rejects, reject_columns, drop_rejects
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import checkpoint, map_concurrently
from laneledger.sources.feeds import Feed


class FeedReports(NamedTuple):
    """A feed's long-format `reports`, their underlying `subtotals`, and any `rejects`."""

    subtotals: DataFrame
    reports: dict[str, DataFrame]
    rejects: DataFrame | None = None


@dataclass(frozen=True)
class ReportPlan:
    """Report builder for a given set of `rules` and reporting `period`.

    With `legacy`, the trip build rate, plate-read audit and outage check use the logic of past
    submissions, quirks included, so that historical results can be reproduced.
    """

    rules: Rules = DEFAULT_RULES
    period: Period = ALL_DAYS
    legacy: bool = False

    def summarize(self, feed: Feed, records: DataFrame) -> FeedReports:
        """Build one feed's reports from its records."""
        builders = {
            Feed.TRANSMITTALS: self._transmittal_reports,
            Feed.TRIPS: lambda df: self.summarize_trips(
                trips.prepare_trips(df, self.rules)
            ),
            Feed.TRANSACTIONS: self._transaction_reports,
            Feed.PLATE_READS: self._plate_read_reports,
        }
        return builders[feed](records)

    def summarize_all(
        self, records: Mapping[Feed, DataFrame]
    ) -> dict[Feed, FeedReports]:
        """Run `summarize` for several feeds concurrently."""
        spark = next(iter(records.values())).sparkSession
        return map_concurrently(
            spark, lambda feed: self.summarize(feed, records[feed]), records
        )

    def summarize_trips(self, prepared: DataFrame) -> FeedReports:
        """Build the trip reports from trips that are already deduplicated and accepted."""
        subtotals, rejects = self._subtotals(
            trips.condense(trips.with_trip_measures(prepared))
        )
        reports = {
            "trips_by_hour": trips.trips_by_hour(subtotals),
            "trips_by_day": trips.trips_by_day(subtotals),
            "trips_by_payment_type": trips.trips_by_payment_type(subtotals),
            "daily_revenue": trips.daily_revenue(subtotals),
            "highest_fare": trips.highest_fare(subtotals),
            "agency_summary": trips.agency_summary(subtotals),
        }
        return FeedReports(subtotals, reports, rejects)

    def alerts(self, feed: Feed, reports: Mapping[str, DataFrame]) -> DataFrame | None:
        """Return missing-data alerts for a feed's reports, or None if the feed has no check."""
        if feed == Feed.TRANSMITTALS:
            return alerts.zero_day_alerts(reports["transmittal_summary"], self.rules)
        if feed != Feed.TRIPS:
            return None
        if not self.legacy:
            return alerts.trip_outage_alerts(
                reports["trips_by_hour"], self.rules, self.period
            )
        null_ts = F.lit(None).cast("timestamp_ntz")
        null_cols = {
            "start_ts": null_ts,
            "end_ts": null_ts,
            "buckets": F.lit(None).cast("bigint"),
        }
        legacy_alerts = alerts.legacy_trip_outage_alerts(
            reports["trips_by_hour"], self.rules
        )
        return legacy_alerts.drop("zero_pairs").withColumns(null_cols)

    def _subtotals(self, agg_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Checkpoint `agg_df` and return the period's subtotals, plus rejects from any date."""
        if not reject_columns(agg_df):
            return checkpoint(self.period.select(agg_df)), None
        agg_df = checkpoint(agg_df)
        return self.period.select(drop_rejects(agg_df)), extract_rejects(agg_df)

    def _transmittal_reports(self, records: DataFrame) -> FeedReports:
        agg_df = transmittals.condense(records, self.rules).withColumn(
            "date", F.col("trx_date")
        )
        daily, rejects = self._subtotals(agg_df)
        summary = transmittals.counts_to_totals(
            transmittals.unpivot_daily_counts(daily, self.rules)
        )
        return FeedReports(summary, {"transmittal_summary": summary}, rejects)

    def _transaction_reports(self, records: DataFrame) -> FeedReports:
        prepared = transactions.prepare_transactions(records, self.rules)
        agg_df = transactions.pre_aggregate(
            transactions.with_transaction_measures(prepared)
        )
        subtotals, rejects = self._subtotals(agg_df)
        if self.legacy:
            txn_df = self.period.select(drop_rejects(prepared))
            build_rate = transactions.legacy_trip_build_rate(txn_df)
        else:
            build_rate = transactions.trip_build_rate(subtotals)
        reports = {
            "tag_penetration": transactions.tag_penetration(subtotals),
            "axle_report": transactions.axle_report(subtotals),
            "trip_build_rate": build_rate,
        }
        return FeedReports(subtotals, reports, rejects)

    def _plate_read_reports(self, records: DataFrame) -> FeedReports:
        scored = plate_reads.prepare_reads(records, self.rules)
        counts, rejects = self._subtotals(
            plate_reads.count_reads(scored, "date", "direction")
        )
        if self.legacy:
            audit, _ = self._subtotals(
                plate_reads.legacy_ocr_audit(drop_rejects(scored))
            )
        else:
            audit = plate_reads.counts_to_pass_rates(counts)
        return FeedReports(counts, {"ocr_audit": audit}, rejects)


def merge_feed_reports(per_feed: Mapping[Feed, FeedReports]) -> dict[str, DataFrame]:
    """Merge the reports of several feeds into one dict keyed by report name."""
    return {
        name: df for result in per_feed.values() for name, df in result.reports.items()
    }
