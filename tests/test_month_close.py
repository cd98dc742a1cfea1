"""Month-end close matches the standalone reports and checks without affecting other months."""

from __future__ import annotations

import datetime as dt

import pytest

from laneledger.operators.periods import Period
from laneledger.plans.month_close import close_month
from laneledger.queries import alerts, audits, feeds, sheets
from laneledger.queries.feeds import DEFAULT_MONTH
from laneledger.sinks.outputs import OutputFolder
from laneledger.sources.tables import FeedTables
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_sql

FEBRUARY = dt.date(2024, 2, 1)


@pytest.fixture(scope="module")
def closed(spark, sample_dir, tmp_path_factory):
    output = tmp_path_factory.mktemp("closed")
    alerts_df = feeds.month_close_alerts(spark, sample_dir, output=str(output))
    return alerts_df.selectExpr("*", "date(start_ts) AS date"), output / "2024-03"


@pytest.fixture(scope="module")
def period(spark, sample_dir):
    return Period(DEFAULT_MONTH, FeedTables(spark, sample_dir).outlier_days())


def test_metrics_and_summary_cover_month_excluding_outlier_days(
    spark, sample_dir, closed
):
    _, folder = closed
    metrics_sql = f"""
        SELECT * FROM ({sheets.CONSOLIDATED_METRICS_SQL})
        ANTI JOIN outlier_days ON date = outlier_date
        WHERE month(date) = 3"""
    for name, sql in [
        ("metrics", metrics_sql),
        ("summary", feeds.MONTH_END_REPORT_SQL),
    ]:
        assert_matches_sql(spark.read.parquet(str(folder / name)), sql, sample_dir)


@pytest.mark.parametrize(
    ("feed", "check_name", "query"),
    [
        ("Transmittal", "zero_day", alerts.zero_day_alerts),
        ("TripTxnDetail", "zero_run", alerts.zero_run_alerts),
        ("TripTxnDetail", "blank_trip_code", alerts.blank_trip_code_alerts),
        ("TrxnDetail", "tag_outage", alerts.tag_outage_alerts),
    ],
)
def test_alerts_match_standalone_checks(
    spark, sample_dir, closed, period, feed, check_name, query
):
    columns = ("series", "start_ts", "buckets")
    expected_df = period.select(
        query(spark, sample_dir).selectExpr("*", "date(start_ts) AS date")
    )
    alerts_df = closed[0].filter(f"feed = '{feed}' AND check_name = '{check_name}'")
    assert (
        collect_sorted_rows(alerts_df, *columns)
        == collect_sorted_rows(expected_df, *columns)
        != []
    )


@pytest.mark.parametrize(
    ("check_name", "query"),
    [
        ("low_build_rate", alerts.trip_build_alerts),
        ("missing_date", audits.missing_feed_dates),
    ],
)
def test_alert_dates_match_standalone_checks(
    spark, sample_dir, closed, period, check_name, query
):
    alerts_df = closed[0].filter(f"check_name = '{check_name}'")
    assert (
        collect_sorted_rows(alerts_df, "date")
        == collect_sorted_rows(period.select(query(spark, sample_dir)), "date")
        != []
    )


def test_support_files_exist_for_alerted_days_only(spark, closed):
    alerts_df, folder = closed
    support_df = spark.read.parquet(str(folder / "support" / "feed=trip_details"))
    series_dates = set(collect_sorted_rows(support_df, "series", "date"))
    assert series_dates
    assert series_dates <= set(collect_sorted_rows(alerts_df, "series", "date"))


def test_empty_month_triggers_missing_date_alerts_for_every_feed(spark, empty_dir):
    alerts_df = feeds.month_close_alerts(spark, empty_dir, FEBRUARY)
    assert collect_sorted_rows(alerts_df.groupBy("check_name").count()) == [
        ("missing_date", 4 * 29)
    ]


def test_month_end_report_overwrites_only_its_own_partition(
    spark, awkward_dir, empty_dir, tmp_path
):
    february_rows = collect_sorted_rows(
        feeds.month_end_report(spark, awkward_dir, FEBRUARY, str(tmp_path))
    )
    for folder in (awkward_dir, empty_dir):
        feeds.month_end_report(spark, folder, DEFAULT_MONTH, str(tmp_path))
    saved_df = spark.read.parquet(str(tmp_path / "month_end"))
    assert (
        collect_sorted_rows(saved_df.filter("month = '2024-02'").drop("month"))
        == february_rows
    )
    assert collect_sorted_rows(
        saved_df.filter("month = '2024-03'"), "direction", "trips"
    ) == [("ALL", 0)]


def test_rerun_without_sheet_format_removes_stale_sheets(
    spark, awkward_dir, empty_dir, tmp_path
):
    output = OutputFolder(spark, str(tmp_path))
    for folder, sheet_format in [(awkward_dir, "csv"), (empty_dir, None)]:
        records = FeedTables(spark, folder).records_for(FEBRUARY)
        close_month(records, output, Period(FEBRUARY), sheet_format=sheet_format)
        assert any(tmp_path.glob("2024-02/sheet*/**/part-*")) == bool(sheet_format)


def test_month_filter_saves_rows_with_all_columns(spark, awkward_dir, tmp_path):
    filtered_df = feeds.filter_report_month(spark, awkward_dir, FEBRUARY, str(tmp_path))
    assert set(collect_sorted_rows(filtered_df, "date")) == {(dt.date(2024, 2, 29),)}
    for (feed,) in set(collect_sorted_rows(filtered_df, "feed")):
        saved_df = spark.read.parquet(str(tmp_path / "months" / feed))
        assert set(saved_df.columns) > set(
            FeedTables(spark, awkward_dir).table(feed).columns
        )


def test_rerun_removes_stale_support_files(spark, sample_dir, empty_dir, tmp_path):
    all_dates_df = alerts.alert_support_rows(
        spark, sample_dir, str(tmp_path), all_dates=True
    )
    assert not all_dates_df.filter("alerts = 0").isEmpty()
    assert_matches_sql(
        all_dates_df.filter("alerts > 0"), alerts.ALERT_SUPPORT_ROWS_SQL, sample_dir
    )
    assert list(tmp_path.glob("support/feed=*/date=*"))

    assert alerts.alert_support_rows(spark, empty_dir, str(tmp_path)).isEmpty()
    assert not list(tmp_path.glob("support/feed=*/date=*"))
