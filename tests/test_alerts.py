"""Tests for outage detection, with expected results computed by hand or by brute force."""

from __future__ import annotations

import datetime as dt
from itertools import product

import pytest

from laneledger.operators import alerts, lanes, outages, timeline, trips
from laneledger.operators.periods import Period
from laneledger.operators.reconciliation import match_trips
from laneledger.rules import Rules
from tests.builders import (
    D1,
    D2,
    D3,
    at,
    build_outlier_days_df,
    collect_sorted_rows,
    table,
    transaction_rows,
    trip_rows,
)

HOURLY_SCHEMA = "date date, hour int, trip_def_id bigint, trips bigint"
DST_START_DATE = dt.date(2024, 3, 10)


def build_hourly_counts(
    spark, series: dict[int, list], start: dt.datetime = at("06:00")
):
    """Build a DataFrame of hourly trip counts from `start`; a None count omits that hour's row."""
    rows = [
        ((ts := start + dt.timedelta(hours=offset)).date(), ts.hour, trip_def_id, count)
        for trip_def_id, counts in series.items()
        for offset, count in enumerate(counts)
        if count is not None
    ]
    return table(spark, HOURLY_SCHEMA, rows)


def test_zero_run_requires_two_consecutive_hours_without_wraparound(spark):
    counts_df = build_hourly_counts(
        spark, {1: [5, 0, 0, 3], 2: [5, None, 0, 3], 3: [5, 0, 3, 0], 4: [0, 5, 3, 0]}
    )
    assert collect_sorted_rows(alerts.trip_outage_alerts(counts_df)) == [
        ("zero_run", series, at("07:00"), at("08:00"), 2) for series in ("1", "2")
    ]
    assert collect_sorted_rows(
        alerts.legacy_trip_outage_alerts(counts_df), "series"
    ) == [("1",), ("2",), ("4",)]


def test_detects_total_outage_missed_by_legacy_check(spark):
    counts_df = build_hourly_counts(
        spark, {1: [5, 5, 5, 5, *[None] * 20, 5, None, None, 3]}
    )
    alerts_df = alerts.trip_outage_alerts(counts_df)
    assert collect_sorted_rows(alerts_df, "start_ts", "buckets") == [
        (at("07:00", D2), 2)
    ]
    assert alerts.legacy_trip_outage_alerts(counts_df).isEmpty()


def test_zero_run_spans_midnight_and_dst_gap(spark):
    previous_day = DST_START_DATE - dt.timedelta(days=1)
    counts_df = build_hourly_counts(
        spark, {1: [1] * 23 + [None] * 4 + [1] * 21}, at("00:00", previous_day)
    )
    assert collect_sorted_rows(
        alerts.trip_outage_alerts(counts_df).drop("check_name", "series")
    ) == [(at("23:00", previous_day), at("02:00", DST_START_DATE), 4)]


def test_rules_configure_expected_hours_and_min_run_length(spark):
    rules = Rules(trip_hours=(3, 4, 5, 6, 7, 8, 9), min_zero_run=3)
    alerts_df = alerts.trip_outage_alerts(
        build_hourly_counts(spark, {1: [5, 5]}), rules
    )
    assert collect_sorted_rows(alerts_df, "start_ts", "buckets") == [(at("03:00"), 3)]


def test_checks_through_month_end_excluding_outlier_days(spark):
    period = Period(D1, build_outlier_days_df(spark, D2, D2, None))
    alerts_df = alerts.trip_outage_alerts(
        build_hourly_counts(spark, {1: [5, 5]}), period=period
    )
    assert [
        start.day for (start,) in collect_sorted_rows(alerts_df, "start_ts")
    ] == list(range(3, 32))


@pytest.mark.parametrize(("hours", "min_run"), [(1, 2), (2, 2), (6, 1), (6, 2), (6, 3)])
def test_legacy_check_counts_zero_windows_with_wraparound(spark, hours, min_run):
    patterns = dict(enumerate(map(list, product([0, 1], repeat=hours))))
    expected = {
        str(trip_def_id): sum(
            not any(counts[(start + offset) % hours] for offset in range(min_run))
            for start in range(hours if hours >= min_run else 0)
        )
        for trip_def_id, counts in patterns.items()
    }
    year_boundary_df = build_hourly_counts(
        spark, patterns, dt.datetime(2023, 12, 31, 21)
    )
    alerts_df = alerts.legacy_trip_outage_alerts(
        year_boundary_df, Rules(min_zero_run=min_run)
    )
    assert dict(collect_sorted_rows(alerts_df, "series", "zero_pairs")) == {
        k: n for k, n in expected.items() if n
    }


def test_marks_only_hours_in_zero_runs_meeting_min_length(spark):
    counts_df = build_hourly_counts(spark, {1: [0, 0, 1, 0, 0, 0, None, 0, 0, 2]})
    marked_df = timeline.mark_zero_runs(counts_df, "trip_def_id", "trips", 3)
    assert collect_sorted_rows(marked_df.filter("in_zero_run"), "hour") == [
        (9,),
        (10,),
        (11,),
    ]


def test_low_volume_hours_are_strictly_below_fraction_of_median(spark):
    counts = [1, 2, 6, 10, 20, 30]
    rows = [(D1 + dt.timedelta(days=n), 6, 1, count) for n, count in enumerate(counts)]
    low_volume_df = alerts.find_low_volume_hours(
        table(spark, HOURLY_SCHEMA, rows), "trip_def_id", "trips", 0.25
    )
    assert collect_sorted_rows(low_volume_df, "trips", "median") == [(1, 8.0)]


def test_daily_sheet_audit_uses_daily_buckets(spark):
    rows = [(D1, 0, 0.5, 0), (D2, None, 0.0, 0), (D3, 4, 0.5, 0)]
    sheet_df = table(spark, "date date, a long, b double, unwatched long", rows)
    alerts_df = alerts.audit_sheet(
        sheet_df.withColumnRenamed("b", "b.1"), ["a", "b.1"], min_run=2
    )
    assert collect_sorted_rows(
        alerts_df, "check_name", "series", "start_ts", "buckets"
    ) == [
        ("zero_cell", "a", at("00:00", D1), 1),
        ("zero_cell", "a", at("00:00", D2), 1),
        ("zero_cell", "b.1", at("00:00", D2), 1),
        ("zero_run", "a", at("00:00", D1), 2),
    ]


def test_outage_loss_uses_mean_of_comparable_hours_excluding_outliers(spark):
    days = {n: D1 + dt.timedelta(days=n) for n in range(-1, 22) if n != 0}
    baseline_trips = [
        {"entry_time": at(hour, day)}
        for day in days.values()
        for hour in ("06:00", "07:00")
    ]
    extra_trips = [{"entry_time": at("06:30", days[7])}] + [
        {"entry_time": at("06:30", days[21])}
    ] * 50
    measures_df = trips.with_trip_measures(
        trips.prepare_trips(trip_rows(spark, *baseline_trips, *extra_trips))
    )
    losses_df = outages.estimate_outage_losses(
        measures_df, build_outlier_days_df(spark, days[21])
    )
    assert collect_sorted_rows(losses_df) == [("101", at("06:00"), 2, 2.5, 2.5)]


def test_loss_estimates_cover_same_hours_as_alerts(spark):
    rules = Rules(trip_hours=(4, 5, 6))
    measures_df = trips.with_trip_measures(trips.prepare_trips(trip_rows(spark, {})))
    losses_df = outages.estimate_outage_losses(
        measures_df, build_outlier_days_df(spark), rules
    )
    assert collect_sorted_rows(losses_df) == [("101", at("04:00"), 2, 0.0, 0.0)]


def test_inactivity_gaps_use_wall_clock_time_with_microsecond_precision(spark):
    times = ["00:30", "02:30", "02:30", "04:29:59.999999", "06:30:00.999998"]
    transactions_df = transaction_rows(
        spark, *[{"trx_time": at(time, DST_START_DATE)} for time in times]
    )
    assert collect_sorted_rows(
        lanes.find_inactivity_gaps(transactions_df), "last_seen", "gap_seconds"
    ) == [
        (at("00:30", DST_START_DATE), 7200),
        (at("04:29:59.999999", DST_START_DATE), 7200),
    ]


def test_transaction_matches_any_trip_entry_within_two_hour_lookback(spark):
    epsilon = dt.timedelta(microseconds=1)
    lookback = dt.timedelta(hours=2)
    entry_times = [
        at(time, DST_START_DATE)
        for time in ("00:10", "01:50", "03:59", "12:00", "23:30")
    ]
    trx_times = [
        entry + offset
        for entry in entry_times
        for offset in (-epsilon, 0 * epsilon, lookback, lookback + epsilon)
    ]
    trx_times += [
        at("00:00", DST_START_DATE) + dt.timedelta(minutes=25 * step)
        for step in range(70)
    ]
    transactions = [(trip_id, time) for trip_id in (1, 2) for time in trx_times]

    matched_df = match_trips(
        table(spark, "trip_id long, trx_time timestamp_ntz", transactions),
        trip_rows(
            spark,
            *[
                {"trip_id": 1, "entry_time": entry}
                for entry in [*entry_times * 2, None]
            ],
        ),
    )
    assert collect_sorted_rows(matched_df) == sorted(
        (
            trip_id,
            time,
            trip_id == 1
            and any(time - lookback <= entry <= time for entry in entry_times),
        )
        for trip_id, time in transactions
    )
