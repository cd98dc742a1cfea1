"""Month-end close: metrics, data quality checks and supporting detail for any alerts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.operators import alerts, timeline, transactions, transmittals, trips
from laneledger.operators.month_end import period_summary
from laneledger.operators.periods import Period
from laneledger.operators.sheets import unpivot_reports
from laneledger.plans.reports import FeedReports, ReportPlan, merge_feed_reports
from laneledger.plans.support_files import save_support_files
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import cached, map_concurrently, run_concurrently
from laneledger.sinks.outputs import OutputFolder
from laneledger.sinks.publishing import retire_sheets, save_alerts, save_sheets
from laneledger.sources.feeds import REPORTED_FEEDS, Feed


def close_month(
    records: Mapping[Feed, DataFrame],
    output: OutputFolder,
    period: Period,
    rules: Rules = DEFAULT_RULES,
    *,
    sheet_format: str | None = None,
    support_all_dates: bool = False,
) -> DataFrame:
    """Write the period's month-end outputs to a `yyyy-MM` subfolder and return the saved alerts.

    The outputs are the `summary` per direction, all eleven reports in one `metrics` table, traffic
    by `tag_protocols`, the `alerts` from every check, and `support` files for days with alerts.
    If `sheet_format` is set, the reports are also written as `sheets`; otherwise, existing sheets
    are cleared. Outlier days are excluded from all outputs. Unsent counts are checked if present
    in `records`.
    """
    if period.month is None:
        raise ValueError("The period must name the month to close")
    folder = OutputFolder(output.spark, f"{output.path}/{period.month:%Y-%m}")
    # Cache the month's trips so they are deduplicated once for both reports and support files.
    with cached(
        period.select(trips.prepare_trips(records[Feed.TRIPS], rules))
    ) as accepted:
        plan = ReportPlan(rules, period)
        return _write_month_outputs(
            records, accepted, folder, plan, sheet_format, support_all_dates
        )


def _write_month_outputs(
    records: Mapping[Feed, DataFrame],
    accepted_trips: DataFrame,
    folder: OutputFolder,
    plan: ReportPlan,
    sheet_format: str | None,
    support_all_dates: bool,
) -> DataFrame:
    spark = folder.spark
    rules = plan.rules
    period = plan.period

    def summarize(feed: Feed) -> FeedReports:
        if feed == Feed.TRIPS:
            return plan.summarize_trips(accepted_trips)
        return plan.summarize(feed, records[feed])

    per_feed = map_concurrently(spark, summarize, REPORTED_FEEDS)
    reports = merge_feed_reports(per_feed)
    summary = period_summary(
        *[
            per_feed[feed].subtotals
            for feed in (Feed.TRIPS, Feed.TRANSACTIONS, Feed.PLATE_READS)
        ]
    )
    txn_df = period.select(
        transactions.prepare_transactions(records[Feed.TRANSACTIONS], rules)
    )
    prepared = {Feed.TRIPS: accepted_trips, Feed.TRANSACTIONS: txn_df}
    protocols = transactions.tag_protocol_summary(txn_df)
    writes = [
        partial(folder.save, "summary", summary),
        partial(folder.save, "metrics", unpivot_reports(reports)),
        partial(folder.save, "tag_protocols", protocols),
    ]
    if sheet_format:
        writes.append(partial(save_sheets, folder, reports, rules, sheet_format))
    else:
        writes.append(partial(retire_sheets, folder, reports))
    if Feed.UNSENT not in records:
        writes.append(partial(folder.retire, f"alerts/feed={Feed.UNSENT}"))
    run_concurrently(spark, writes)

    def run_checks(feed: Feed) -> DataFrame:
        if feed == Feed.UNSENT:
            totals = transmittals.unsent_reconciliation(records[feed], rules)
            alert_dfs = [alerts.unsent_alerts(period.select(totals))]
        else:
            alert_dfs = _build_feed_alerts(feed, per_feed[feed], period, rules)
        saved_alerts = save_alerts(
            folder, feed, reduce(DataFrame.unionByName, alert_dfs)
        ).read()
        if feed in prepared:
            save_support_files(
                folder, feed, prepared[feed], saved_alerts, support_all_dates
            )
        return saved_alerts.select(F.lit(feed.value).alias("feed"), "*")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, run_checks, records).values()
    )


def _build_feed_alerts(
    feed: Feed, result: FeedReports, period: Period, rules: Rules
) -> list[DataFrame]:
    missing = period.dates(result.subtotals.sparkSession).join(
        result.subtotals, "date", "left_anti"
    )
    alert_dfs = [alerts.day_alerts(missing, "missing_date", feed.value)]
    if feed == Feed.TRANSMITTALS:
        alert_dfs.append(
            alerts.zero_day_alerts(result.reports["transmittal_summary"], rules)
        )
    elif feed == Feed.TRIPS:
        hourly = result.reports["trips_by_hour"]
        filled_hours = timeline.fill_hours(
            hourly, "trip_def_id", period, rules.trip_hours
        )
        alert_dfs += [
            alerts.volume_alerts(filled_hours, "trip_def_id", "trips", rules),
            alerts.blank_trip_code_alerts(result.reports["trips_by_day"], period),
        ]
    elif feed == Feed.TRANSACTIONS:
        traffic = transactions.hourly_traffic(result.subtotals)
        filled_hours = timeline.fill_hours(
            traffic.drop("tag_share"), "direction", period
        )
        low_days = alerts.low_build_days(
            result.reports["trip_build_rate"], rules.build_rate_floor
        )
        alert_dfs += [
            alerts.volume_alerts(filled_hours, "direction", "transactions", rules),
            alerts.tag_outage_alerts(traffic, rules).drop("transactions"),
            alerts.day_alerts(low_days, "low_build_rate", feed.value),
        ]
    return alert_dfs
