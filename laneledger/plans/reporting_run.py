"""Reporting pipeline that reads a folder of exports and writes reports, alerts and rejects."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators.periods import ALL_DAYS, Period
from laneledger.operators.transactions import flag_unusable_transactions
from laneledger.plans.reports import FeedReports, ReportPlan
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import map_concurrently, own_checkpoints, run_concurrently
from laneledger.sinks import publishing
from laneledger.sinks.outputs import OutputFolder, SavedTable
from laneledger.sources import exports
from laneledger.sources.drop_folder import DropFolder, Exports
from laneledger.sources.feeds import REPORTED_FEEDS, Feed

# Optional feeds, mapped to the reports that are skipped when the feed has no files.
OPTIONAL_FEEDS = {Feed.PLATE_READS: ("ocr_audit",)}


@dataclass
class RunOutputs:
    """Tables saved by a run. Reports and sheet parts are keyed by name, the rest by feed."""

    reports: dict[str, SavedTable] = field(default_factory=dict)
    sheets: dict[str, list[SavedTable]] = field(default_factory=dict)
    alerts: dict[Feed, SavedTable] = field(default_factory=dict)
    rejects: dict[Feed, SavedTable] = field(default_factory=dict)
    time_layouts: dict[Feed, SavedTable] = field(default_factory=dict)


def run_reports(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    rules: Rules = DEFAULT_RULES,
    *,
    feeds: Sequence[Feed] = REPORTED_FEEDS,
    period: Period = ALL_DAYS,
    legacy: bool = False,
    strict: bool = False,
    sheet_format: str | None = None,
) -> RunOutputs:
    """Build reports from the exports of `feeds`, overwriting previous output for those feeds.

    Unreadable files and lines are quarantined; with `strict`, the first one fails the run before
    anything is written. A feed with no files also fails the run, except for plate reads, whose
    report is skipped instead. If `sheet_format` is set, the reports are also saved as pivot tables.

    Each file is parsed once to produce both subtotals and rejects. Time layout inference adds a
    pass before that, and the `legacy` metrics add one after it.

    Existing tables for these feeds that this run doesn't write are cleared. An interrupted run
    can be rerun without cleanup.
    """
    with own_checkpoints(spark):
        files = DropFolder(spark, input_folder, feeds, rules).list_exports()
        exports.require_files(
            files, [feed for feed in feeds if feed not in OPTIONAL_FEEDS]
        )
        plan = ReportPlan(rules, period, legacy)
        output = OutputFolder(spark, output_folder)
        run = _ReportRun(files, plan, output, sheet_format, strict)
        available_feeds = [feed for feed in feeds if files.has(feed)]
        validated = map_concurrently(spark, run.read, available_feeds) if strict else {}

        def process_feed(feed: Feed) -> None:
            if feed in available_feeds:
                run.publish(feed, *(validated.get(feed) or run.read(feed)))
            else:
                run.retire(feed)

        map_concurrently(spark, process_feed, feeds)
    return run.saved


@dataclass(frozen=True)
class _ReportRun:
    files: Exports
    plan: ReportPlan
    output: OutputFolder
    sheet_format: str | None
    strict: bool
    saved: RunOutputs = field(default_factory=RunOutputs)

    def read(self, feed: Feed) -> tuple[FeedReports, DataFrame | None]:
        """Parse a feed and return its reports and rejects, plus any inferred time layouts."""
        inferred_layouts = exports.inferred_time_layouts(
            self.files, feed, self.plan.rules
        )
        parsed = exports.parse_feed(self.files, feed, self.plan.rules, inferred_layouts)
        df = exports.with_inline_rejects(parsed)
        if feed == Feed.TRANSACTIONS:
            df = flag_unusable_transactions(df)
        result = self.plan.summarize(feed, df)
        if self.strict:
            exports.require_no_rejects(result.rejects)
        return result, inferred_layouts

    def publish(
        self, feed: Feed, result: FeedReports, inferred_layouts: DataFrame | None
    ) -> None:
        """Save all outputs for one feed."""
        reports = result.reports

        def save_reports() -> None:
            self.saved.reports.update(publishing.save_reports(self.output, reports))

        def save_sheets() -> None:
            if self.sheet_format:
                self.saved.sheets.update(
                    publishing.save_sheets(
                        self.output, reports, self.plan.rules, self.sheet_format
                    )
                )
            else:
                publishing.retire_sheets(self.output, reports)

        def save_alerts() -> None:
            if (alerts := self.plan.alerts(feed, reports)) is not None:
                self.saved.alerts[feed] = publishing.save_alerts(
                    self.output, feed, alerts
                )

        def save_diagnostics() -> None:
            self.saved.rejects[feed] = publishing.quarantine(
                self.output, feed, result.rejects
            )
            if layouts := publishing.save_time_layouts(
                self.output, feed, inferred_layouts
            ):
                self.saved.time_layouts[feed] = layouts

        run_concurrently(
            self.output.spark,
            [save_reports, save_sheets, save_alerts, save_diagnostics],
        )

    def retire(self, feed: Feed) -> None:
        """Clear previous output for a feed that no longer has any files."""
        publishing.retire_sheets(self.output, OPTIONAL_FEEDS[feed])
        for name in OPTIONAL_FEEDS[feed]:
            self.output.retire(f"reports/{name}")
        self.output.retire(f"rejects/feed={feed}")
        publishing.save_time_layouts(self.output, feed, None)
