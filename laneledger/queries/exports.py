"""Queries and jobs that read a drop folder of raw exports instead of a folder of tables.

With `strict`, a query raises an error on the first file or line that would be quarantined.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.operators.sheets import alerts_as_metrics, unpivot_reports
from laneledger.plans.loading import FeedStore
from laneledger.plans.reporting_run import RunOutputs, run_reports
from laneledger.plans.unsent_report import report_unsent
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import broadcast_if_small, map_concurrently
from laneledger.sinks.outputs import OutputFolder, SavedTable
from laneledger.sinks.publishing import quarantine
from laneledger.sources import exports, inventory
from laneledger.sources.drop_folder import DropFolder, Exports
from laneledger.sources.feeds import REPORTED_FEEDS, Feed, get_file_layout

# The column that identifies the road location (plaza or lane) in each feed.
LOCATION_COLUMNS = {
    Feed.TRANSMITTALS: "plaza",
    Feed.TRIPS: "plaza",
    Feed.TRANSACTIONS: "csc_lane",
    Feed.PLATE_READS: "lane",
}


def scan_feed_files(
    spark: SparkSession, drop_folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each feed's files with their header column count and number of lines below it."""
    return inventory.build_file_inventory(
        DropFolder(spark, drop_folder, rules=rules).list_exports(), rules
    )


def header_drift_audit(
    spark: SparkSession,
    drop_folder: str,
    deliveries: DataFrame | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize the header layouts of each feed's files and any missing required columns."""
    files = DropFolder(spark, drop_folder, rules=rules).list_exports()
    return inventory.summarize_header_layouts(files, rules, deliveries=deliveries)


def scan_plate_read_cells(
    spark: SparkSession, drop_folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read each plate-read cell after the preamble as a string, labeled by its file's header."""
    return exports.read_cells(
        _list_feed_exports(spark, drop_folder, Feed.PLATE_READS, rules),
        Feed.PLATE_READS,
        rules,
    )


def scan_all_trip_columns(
    spark: SparkSession, drop_folder: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Union the trip files as strings, keeping every column that appears in any file."""
    return exports.read_all_columns(
        _list_feed_exports(spark, drop_folder, Feed.TRIPS, rules), Feed.TRIPS, rules
    )


def scan_transmittals(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Read all transmittal cells, labeled by header band and column, and quarantine rejects."""
    files = _list_feed_exports(spark, drop_folder, Feed.TRANSMITTALS, rules)
    rejects = exports.read_feed(files, Feed.TRANSMITTALS, rules).rejects
    _quarantine(OutputFolder.at(spark, output), Feed.TRANSMITTALS, rejects, strict)
    return exports.read_cells(files, Feed.TRANSMITTALS, rules)


def scan_feed(
    spark: SparkSession,
    drop_folder: str,
    feed: Feed,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Read a feed's files as a typed table regardless of header layout, and quarantine rejects."""
    records, rejects = exports.read_feed(
        _list_feed_exports(spark, drop_folder, feed, rules), feed, rules
    )
    _quarantine(OutputFolder.at(spark, output), feed, rejects, strict)
    return records.drop("received_at")


def ingest_rejects(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Quarantine every feed's unreadable files and lines and return the saved rejects."""
    files = DropFolder(spark, drop_folder, rules=rules).list_exports()
    folder = OutputFolder.at(spark, output)

    def quarantine_rejects(feed: Feed) -> DataFrame:
        saved = _quarantine(
            folder, feed, exports.read_feed(files, feed, rules).rejects, strict
        )
        return saved.read().select(F.lit(feed.value).alias("feed"), "*").drop("field")

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, quarantine_rejects, REPORTED_FEEDS).values(),
    )


def transmittal_report_job(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the transmittal reports and return the saved summary, flagging rows with alerts."""
    saved = _run(spark, drop_folder, output, strict, Feed.TRANSMITTALS, rules=rules)
    alerts = (
        saved.alerts[Feed.TRANSMITTALS]
        .read()
        .select(
            F.col("start_ts").cast("date").alias("date"),
            F.col("series").alias("trx_type"),
            "message",
        )
    )
    summary = saved.reports["transmittal_summary"].read()
    return summary.join(alerts, ["date", "trx_type"], "left").select(
        *summary.columns, F.isnotnull("message").alias("zero_alert")
    )


def trip_report_job(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the six trip reports and return their saved metrics in long format."""
    return _read_saved_metrics(
        _run(spark, drop_folder, output, strict, Feed.TRIPS, rules=rules)
    )


def transaction_report_job(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the three transaction reports and return their saved metrics in long format."""
    return _read_saved_metrics(
        _run(spark, drop_folder, output, strict, Feed.TRANSACTIONS, rules=rules)
    )


def ocr_report_job(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the plate-read report and return the saved audit, or no rows if there are no files."""
    saved = _run(spark, drop_folder, output, strict, Feed.PLATE_READS, rules=rules)
    audit = saved.reports.get("ocr_audit")
    if audit is None:
        schema = "date date, direction string, reads bigint, pass_rate double"
        return spark.createDataFrame([], schema)
    return audit.read()


def report_bundle(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the reports for all four feeds and return the saved metrics and alert durations."""
    saved = _run(spark, drop_folder, output, strict, *REPORTED_FEEDS, rules=rules)
    alerts = reduce(
        DataFrame.unionByName, [table.read() for table in saved.alerts.values()]
    )
    return _read_saved_metrics(saved).unionByName(alerts_as_metrics(alerts))


def unsent_report_job(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Run the unsent report and return the saved totals with loaded and rejected line counts."""
    saved = report_unsent(
        spark, drop_folder, OutputFolder.at(spark, output).path, rules, strict=strict
    )
    keys = ("trx_date AS date", "trx_type")
    dfs = [
        saved.summary.read(),
        saved.records.read().selectExpr(*keys, "1 AS loaded"),
        saved.rejects.read().filter("row_ord > 0").selectExpr(*keys, "1 AS rejected"),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("date", "trx_type")
        .agg(
            F.count("loaded").alias("loaded"),
            F.count("rejected").alias("rejected"),
            F.zeroifnull(F.max("total")).alias("total"),
            (F.count_if("flagged") > 0).alias("flagged"),
        )
    )


def load_exports(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the folder into a feed store and return each file's packaging and load results."""
    return _load_feed_store(spark, drop_folder, output, strict, rules).load_report()


def load_with_inferred_times(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load files with inferred timestamp formats and return each row's time and ambiguity flag."""
    store = _load_feed_store(
        spark, drop_folder, output, strict, replace(rules, infer_time_layouts=True)
    )

    def get_event_time(feed: Feed) -> Column:
        return (
            F.col(get_file_layout(feed, rules).dated_by)
            .cast("timestamp_ntz")
            .alias("event_time")
        )

    files = store.time_layouts().select("feed", "source_file", "ambiguous")
    return _stored(store, get_event_time).join(
        broadcast_if_small(files), ["feed", "source_file"], "left"
    )


def load_with_multiline_fields(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load files with line breaks in quoted fields and return each record's plaza or lane."""
    store = _load_feed_store(
        spark, drop_folder, output, strict, replace(rules, multiline_fields=True)
    )
    return _stored(store, lambda feed: F.col(LOCATION_COLUMNS[feed]).alias("place"))


def audit_loaded_times(
    spark: SparkSession,
    drop_folder: str,
    output: str | None = None,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Load the folder into a feed store and return each parsed timestamp with its raw string.

    Use this to verify that the timestamp formats in the rules parse a new export type correctly.
    """
    store = _load_feed_store(spark, drop_folder, output, strict, rules)
    files = DropFolder(spark, drop_folder, rules=rules).list_exports()

    def audit_feed(feed: Feed) -> DataFrame:
        layout = get_file_layout(feed, rules)
        join_keys = ["source_file", "row_ord"]
        raw_times = exports.read_raw_fields(files, layout).selectExpr(
            *join_keys, f"{layout.dated_by} AS time_text"
        )
        event_time = F.col(layout.dated_by).cast("timestamp_ntz").alias("event_time")
        # Force a sort-merge join: Spark estimates the size of the raw lines from the file listing
        # they derive from and would otherwise broadcast them all.
        joined = store.table(feed).join(raw_times.hint("merge"), join_keys, "left")
        return joined.select(
            F.lit(feed.value).alias("feed"), *join_keys, "time_text", event_time
        )

    return reduce(DataFrame.unionByName, map(audit_feed, REPORTED_FEEDS))


def withdrawal_effect(counts_before: DataFrame, store: FeedStore) -> DataFrame:
    """Compare an earlier `row_counts` snapshot with current counts, for each feed and date in it.

    `files_withdrawn` counts the withdrawn files that had rows for that feed and date.
    """
    withdrawn = store.withdrawn_files().withColumn("withdrawn", F.lit(True))
    counts_after = store.row_counts().withColumnRenamed("row_count", "remaining")
    return (
        counts_before.join(withdrawn, ["feed", "source_file"], "left")
        .unionByName(counts_after, allowMissingColumns=True)
        .groupBy("feed", "date")
        .agg(
            F.sum("row_count").alias("rows_before"),
            F.zeroifnull(F.sum("remaining")).alias("rows_after"),
            F.count("withdrawn").alias("files_withdrawn"),
        )
        .filter(F.isnotnull("rows_before"))
    )


def _load_feed_store(
    spark: SparkSession,
    drop_folder: str,
    output: str | None,
    strict: bool,
    rules: Rules,
) -> FeedStore:
    store = FeedStore(spark, OutputFolder.at(spark, output).path, rules)
    store.load_new_files(drop_folder, strict=strict)
    return store


def _stored(store: FeedStore, get_column: Callable[[Feed], Column]) -> DataFrame:
    def select_feed(feed: Feed) -> DataFrame:
        feed_column = F.lit(feed.value).alias("feed")
        return store.table(feed).select(
            feed_column, "source_file", "row_ord", get_column(feed)
        )

    return reduce(DataFrame.unionByName, map(select_feed, REPORTED_FEEDS))


def _list_feed_exports(
    spark: SparkSession, drop_folder: str, feed: Feed, rules: Rules
) -> Exports:
    return DropFolder(spark, drop_folder, [feed], rules).list_exports()


def _quarantine(
    output: OutputFolder, feed: Feed, rejects: DataFrame, strict: bool
) -> SavedTable:
    saved = quarantine(output, feed, rejects)
    if strict:
        exports.require_no_rejects(saved.read())
    return saved


def _run(
    spark: SparkSession,
    drop_folder: str,
    output: str | None,
    strict: bool,
    *feeds: Feed,
    rules: Rules,
) -> RunOutputs:
    output_folder = OutputFolder.at(spark, output).path
    return run_reports(
        spark, drop_folder, output_folder, rules, feeds=feeds, strict=strict
    )


def _read_saved_metrics(saved: RunOutputs) -> DataFrame:
    return unpivot_reports(
        {name: table.read() for name, table in saved.reports.items()}
    )
