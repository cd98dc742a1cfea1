"""Toll-road reports, alerts and audits from a folder of exports."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.operators.periods import Period
from laneledger.plans.loading import FeedStore, StoredTables
from laneledger.plans.month_close import close_month
from laneledger.plans.reporting_run import run_reports
from laneledger.plans.unsent_report import report_unsent
from laneledger.queries.catalog import (
    parse_settings,
    get_query_settings,
    discover_queries,
)
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import build_session
from laneledger.sinks.outputs import FORMATS, OutputFolder
from laneledger.sources.drop_folder import DropFolder
from laneledger.sources.exports import UnreadableExportError
from laneledger.sources.feeds import REPORTED_FEEDS, Feed
from laneledger.sources.inventory import find_duplicate_files, summarize_header_layouts
from laneledger.streaming.folder_watch import FolderWatcher

# Export reader rules that can also be overridden by a dedicated CLI option.
READER_RULE_KEYS = (
    "infer_time_layouts",
    "multiline_fields",
    "wait_until_settled",
    "delivery_manifest",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if its input is unreadable or its output path is in use."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    overrides = {
        name: value
        for name in READER_RULE_KEYS
        if (value := getattr(options, name, None))
    }
    options.rules = replace(options.rules, **overrides)
    if options.command == "query":
        try:
            options.settings = parse_settings(
                discover_queries()[options.name], options.settings
            )
        except ValueError as error:
            parser.error(str(error))
    spark = SparkSession.getActiveSession() or build_session(
        f"laneledger {options.command}"
    )
    try:
        options.run(spark, options)
    except (FileNotFoundError, FileExistsError, UnreadableExportError) as error:
        print(f"laneledger: {error}", file=sys.stderr)
        return 1
    return 0


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = run_reports(
        spark,
        options.exports,
        options.output,
        options.rules,
        feeds=list(dict.fromkeys(options.feed or REPORTED_FEEDS)),
        period=Period(options.month, _load_outlier_dates(spark, options)),
        legacy=options.legacy,
        strict=options.strict,
        sheet_format=options.sheets,
    )
    alert_count = sum(table.read().count() for table in outputs.alerts.values())
    reject_count = sum(table.read().count() for table in outputs.rejects.values())
    print(
        f"{options.output}: {len(outputs.reports)} reports, {alert_count} alerts, {reject_count} rejects"
    )


def _unsent(spark: SparkSession, options: argparse.Namespace) -> None:
    outputs = report_unsent(
        spark, options.exports, options.output, options.rules, options.strict
    )
    alert_count = outputs.alerts.read().count()
    reject_count = outputs.rejects.read().count()
    print(f"{options.output}: {alert_count} alerts, {reject_count} rejects")


def _headers(spark: SparkSession, options: argparse.Namespace) -> None:
    files = DropFolder(
        spark, options.exports, tuple(Feed), options.rules
    ).list_exports()
    layouts_df = summarize_header_layouts(files, options.rules)
    for row in layouts_df.orderBy("feed", "first_seen", "layout").toLocalIterator():
        missing_note = f", lacking {row.missing}" if row.missing else ""
        print(
            f"{row.feed}: {row.files} files since {row.first_seen:%Y-%m-%d}{missing_note}"
        )
        print(f"    {row.layout}")


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    store = FeedStore(spark, options.store, options.rules)
    loaded_count = store.load_new_files(options.exports, strict=options.strict)
    print(f"{options.store}: {loaded_count} new files")


def _status(spark: SparkSession, options: argparse.Namespace) -> None:
    store = FeedStore(spark, options.store, options.rules)
    totals_df = (
        store.delivery_report()
        .groupBy("feed", "state")
        .agg(
            F.count("*").alias("files"),
            F.sum("loaded").alias("rows"),
            F.sum("rejected").alias("rejects"),
        )
    )
    for row in sorted(totals_df.collect()):
        print(
            f"{row.feed}: {row.files} files {row.state}, {row.rows} rows, {row.rejects} rejects"
        )
    ambiguous_df = (
        store.time_layouts().filter("ambiguous").orderBy("feed", "source_file")
    )
    for row in ambiguous_df.toLocalIterator():
        print(
            f"{row.source_file}: read as {row.time_layout}, but the day could come first"
        )


def _withdraw(spark: SparkSession, options: argparse.Namespace) -> None:
    feed_files = [
        (feed.value, name) for name in options.file for feed in Feed if feed in name
    ]
    files_df = spark.createDataFrame(feed_files, "feed string, source_file string")
    if options.copies_in:
        folder = DropFolder(spark, options.copies_in, tuple(Feed), options.rules)
        files_df = files_df.union(find_duplicate_files(folder.list_exports()))
    store = _open_loaded_store(spark, options)
    store.withdraw(files_df)
    print(f"{options.store}: {store.withdrawn_files().count()} files withdrawn so far")


def _open_loaded_store(spark: SparkSession, options: argparse.Namespace) -> FeedStore:
    store = FeedStore(spark, options.store, options.rules)
    if store.is_empty():
        raise FileNotFoundError(f"Nothing has been loaded into {options.store}")
    return store


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    FolderWatcher(
        spark, options.exports, options.store, options.rules, options.every
    ).run()


def _close(spark: SparkSession, options: argparse.Namespace) -> None:
    _open_loaded_store(spark, options)
    tables = StoredTables(spark, options.store, options.rules)
    stored_outliers_df = tables.outlier_days().select("outlier_date")
    alerts_df = close_month(
        tables.records_for(options.month),
        OutputFolder(spark, options.output),
        Period(
            options.month, stored_outliers_df.union(_load_outlier_dates(spark, options))
        ),
        options.rules,
        sheet_format=options.sheets,
        support_all_dates=options.support_all_dates,
    )
    for row in sorted(alerts_df.groupBy("feed", "check_name").count().collect()):
        print(f"{row.feed}: {row['count']} {row.check_name} alerts")


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    output = OutputFolder(spark, options.output)
    if "output" in inspect.signature(query).parameters:
        query = partial(query, output=output.path)
    result_df = query(spark, options.tables, rules=options.rules, **options.settings)
    saved_table = output.save(
        f"results/{options.name}", result_df, file_format=options.format
    )
    print(f"{saved_table.path}: {saved_table.read().count()} rows")


def _load_outlier_dates(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    dates = pa.array(options.outlier_day or [], pa.date32())
    return spark.createDataFrame(pa.table({"outlier_date": dates}))


def _month(text: str) -> dt.date:
    try:
        return dt.datetime.strptime(text, "%Y-%m").date()
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a month such as 2024-03"
        ) from None


def _rules(path: str) -> Rules:
    try:
        return Rules.from_toml(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def _describe(query: Callable) -> str:
    settings = "".join(
        f" [{name}={'FILE.toml' if isinstance(value, Rules) else value}]"
        for name, value in get_query_settings(query).items()
    )
    return f"{query.__name__}{settings}\n    {inspect.getdoc(query).splitlines()[0]}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="laneledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    folder_help = {
        "exports": "folder that holds the export files",
        "store": "folder of the typed feed tables",
        "tables": "a store of loaded exports, or a folder of Parquet feed tables",
        "output": "folder to save the results below",
    }

    def add_command(
        name: str, handler: Callable, help_text: str, *folder_args: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.set_defaults(run=handler)
        for folder in folder_args:
            command_parser.add_argument(folder, help=folder_help[folder])
        return command_parser

    report = add_command(
        "report", _report, "make the reports and alerts", "exports", "output"
    )
    report.add_argument(
        "--feed",
        action="append",
        type=Feed,
        choices=REPORTED_FEEDS,
        help="only this; repeatable",
    )
    report.add_argument(
        "--legacy", action="store_true", help="reproduce past submissions' quirks"
    )

    unsent = add_command(
        "unsent", _unsent, "total the unsent transactions", "exports", "output"
    )
    headers = add_command(
        "headers", _headers, "list the exports' header layouts", "exports"
    )
    load = add_command(
        "load", _load, "load new exports into the typed tables", "exports", "store"
    )
    watch = add_command(
        "watch", _watch, "load exports as they arrive", "exports", "store"
    )
    watch.add_argument(
        "--every", help="keep looking at this interval, such as '5 minutes'"
    )

    status = add_command(
        "status", _status, "show what is stored, awaited or in doubt", "store"
    )

    withdraw = add_command(
        "withdraw", _withdraw, "take loaded exports out for good", "store"
    )
    withdraw.add_argument("file", nargs="*", help="name of an export to withdraw")
    withdraw.add_argument(
        "--copies-in", help="also withdraw this folder's files that repeat another"
    )

    close = add_command(
        "close", _close, "report on and check one loaded month", "store", "output"
    )
    close.add_argument(
        "--support-all-dates",
        action="store_true",
        help="save support files without alerts too",
    )

    query = add_command("query", _query, "run one ready-made query", "tables", "output")
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of those below"
    )
    query.add_argument(
        "--format", choices=FORMATS, default="parquet", help="of the saved result"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        dest="settings",
        metavar="NAME=VALUE",
        help="change one of the settings shown beside the query; repeatable",
    )
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(map(_describe, discover_queries().values()))

    for subparser in (
        report,
        unsent,
        headers,
        load,
        status,
        withdraw,
        watch,
        close,
        query,
    ):
        subparser.add_argument(
            "--rules",
            type=_rules,
            default=DEFAULT_RULES,
            help="TOML file of rules to override",
        )
    for subparser in (report, unsent, load):
        subparser.add_argument(
            "--strict", action="store_true", help="stop instead of quarantining"
        )
    for subparser in (report, unsent, load, watch):
        subparser.add_argument(
            "--infer-time-layouts",
            action="store_true",
            help="work out each file's from its values",
        )
        subparser.add_argument(
            "--multiline-fields",
            action="store_true",
            help="allow line breaks in quoted fields",
        )
        subparser.add_argument(
            "--delivery-manifest",
            metavar="NAME",
            help="the folder's file that names the exports",
        )
    for subparser in (load, watch):
        subparser.add_argument(
            "--wait-until-settled",
            action="store_true",
            help="take a file once it has stopped changing, and again if it changes later",
        )
    for subparser in (report, close):
        subparser.add_argument(
            "--month",
            type=_month,
            required=subparser is close,
            help="month to cover, as 2024-03",
        )
        subparser.add_argument(
            "--outlier-day",
            action="append",
            type=dt.date.fromisoformat,
            help="day to leave out, as 2024-03-12; repeatable",
        )
        subparser.add_argument(
            "--sheets", choices=FORMATS, help="also save the cross-tables"
        )
    return parser
