"""Tests for hourly gap detection against a brute-force scan of every calendar hour."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import pytest

from laneledger.operators.gaps import find_empty_runs
from laneledger.operators.periods import Period
from tests.builders import build_outlier_days_df, collect_sorted_rows, table

HOURLY_SCHEMA = "date date, hour int, series bigint, trips bigint"
HOUR = dt.timedelta(hours=1)
ALL_HOURS = tuple(range(24))
NIGHT_AND_NOON = (22, 23, 0, 1, 2, 11, 12, 17)


def hours_from(start: dt.datetime, days: int) -> list[dt.datetime]:
    return [start + offset * HOUR for offset in range(24 * days)]


@pytest.mark.parametrize(
    ("hours", "min_length", "by_month"),
    [
        ((), 2, False),
        (ALL_HOURS, 3, True),
        (NIGHT_AND_NOON, 1, True),
        ((0, 23), 2, False),
    ],
)
def test_empty_runs_match_brute_force_calendar_scan(spark, hours, min_length, by_month):
    rng = random.Random(min_length)
    # Span the Unix epoch to cover both negative and positive hour offsets.
    calendar = hours_from(dt.datetime(1969, 12, 28), 9)
    counts = {
        (ts, series): rng.choice(values)
        for series, (density, values) in enumerate(
            [(1, [0, 1, None]), (0.05, [2]), (0.1, [0])]
        )
        for ts in calendar
        if ts.hour not in (3, 4, 15) and rng.random() < density
    }
    outliers, period = [], Period()
    if by_month:
        calendar = hours_from(dt.datetime(1970, 1, 1), 31)
        outliers = [dt.date(1970, 1, day) for day in (1, 3, 10, 11, 31)]
        period = Period(
            dt.date(1970, 1, 15), build_outlier_days_df(spark, *outliers, None)
        )
    active_hours = set(hours) or {ts.hour for ts, _ in counts}
    monitored_hours = {
        ts for ts in calendar if ts.hour in active_hours and ts.date() not in outliers
    }

    expected = []
    for series in range(3):
        for is_empty, run in groupby(
            calendar, lambda t: t in monitored_hours and not counts.get((t, series))
        ):
            if is_empty and len(run := list(run)) >= min_length:
                expected.append((series, run[0], run[-1], len(run)))

    rows = [
        (ts.date(), ts.hour, series, trips) for (ts, series), trips in counts.items()
    ]
    gaps_df = find_empty_runs(
        table(spark, HOURLY_SCHEMA, rows), "series", "trips", min_length, period, hours
    )
    assert sorted(collect_sorted_rows(gaps_df)) == expected


def test_thousand_year_gap_is_reported_as_single_run(spark):
    start = dt.datetime(1024, 3, 1)
    end = dt.datetime(2024, 3, 1, 23)
    counts = table(
        spark, HOURLY_SCHEMA, [(ts.date(), ts.hour, 1, 5) for ts in (start, end)]
    )
    gaps_df = find_empty_runs(counts, "series", "trips", 2, hours=ALL_HOURS)
    assert collect_sorted_rows(gaps_df) == [
        (1, start + HOUR, end - HOUR, (end - start) // HOUR - 1)
    ]
