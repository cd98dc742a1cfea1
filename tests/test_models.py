"""Tests for approximations and models against exact results, holdout days and injected faults."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import count
from statistics import mean, pvariance

import numpy as np
import pytest

from laneledger.models.forecast import forecast_hourly_volume
from laneledger.models.lane_anomalies import detect_lane_anomalies, find_weak_cameras
from laneledger.models.outlier_days import discover_outlier_days
from laneledger.models.unbuilt_risk import UnbuiltRiskModel
from laneledger.operators.transactions import (
    distinct_trip_estimates,
    prepare_transactions,
)
from laneledger.operators.trips import FARE_QUANTILES, fare_percentiles
from laneledger.queries import inputs, models, transactions, trips
from laneledger.queries.models import DEFAULT_CUTOFF
from laneledger.sources.tables import FeedTables
from tests.builders import (
    D1,
    build_outlier_days_df,
    collect_sorted_rows,
    table,
    transaction_rows,
)


def dates_between(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=n) for n in range((end - start).days + 1)]


def read_outlier_dates(spark, folder: str) -> set[dt.date]:
    return {
        row.outlier_date for row in FeedTables(spark, folder).outlier_days().collect()
    }


def test_approx_distinct_trips_are_within_five_percent(spark, any_dir):
    trip_ids_by_group = defaultdict(list)
    for row in inputs.prepared_transactions(spark, any_dir).where("built").collect():
        trip_ids_by_group["day", row.date, row.direction].append(row.trip_id)
        trip_ids_by_group["month", row.date.replace(day=1), row.direction].append(
            row.trip_id
        )

    estimates = collect_sorted_rows(transactions.approx_distinct_trips(spark, any_dir))
    assert [row[:4] for row in estimates] == sorted(
        (*key, len(ids)) for key, ids in trip_ids_by_group.items()
    )
    for *key, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(trip_ids_by_group[tuple(key)])), rel=0.05, abs=2
        )


def test_approx_distinct_trips_stay_accurate_at_high_cardinality(spark):
    transactions_df = spark.range(1_500_000).selectExpr(
        "id div 3 AS trip_id",
        "true AS built",
        "'NB' AS direction",
        "date'2024-03-01' AS date",
    )
    for row in distinct_trip_estimates(transactions_df).collect():
        assert row.distinct_trips == pytest.approx(500_000, rel=0.03)


def test_fare_percentiles_are_observed_fares_within_rank_tolerance(spark, any_dir):
    fares_by_group = defaultdict(list)
    for row in (
        inputs.prepared_trips(spark, any_dir).where("fare IS NOT NULL").collect()
    ):
        fares_by_group[row.direction, row.hour].append(row.fare)

    result = trips.approx_fare_percentiles(spark, any_dir)
    assert {data_type for name, data_type in result.dtypes[3:]} == {"decimal(12,2)"}
    groups = result.collect()
    assert sorted(row[:3] for row in groups) == sorted(
        (*k, len(v)) for k, v in fares_by_group.items()
    )
    for row in groups:
        fares = fares_by_group[row.direction, row.hour]
        for name, quantile in FARE_QUANTILES.items():
            assert row[name] in fares
            assert mean(fare < row[name] for fare in fares) <= quantile + 0.005
            assert mean(fare <= row[name] for fare in fares) >= quantile - 0.005


def test_fare_percentiles_stay_accurate_when_sketch_is_compressed(spark):
    fares_df = spark.range(0, 400_000, 1, 16).selectExpr(
        "cast(id * 7919 % 400000 / 100 AS decimal(12,2)) AS fare",
        "'NB' AS direction",
        "6 AS hour",
    )
    row = fare_percentiles(fares_df).first()
    for name, quantile in FARE_QUANTILES.items():
        assert float(row[name]) / 4000 == pytest.approx(quantile, abs=0.002)


def brute_force_outliers(counts: Counter) -> list[tuple]:
    groups = defaultdict(dict)
    for direction in {direction for direction, _ in counts}:
        for date in dates_between(min(d for _, d in counts), max(d for _, d in counts)):
            groups[direction, date.weekday() >= 5][date] = Fraction(
                counts[direction, date]
            )
    outliers = []
    for (direction, _), daily_counts in groups.items():
        for iteration in count(1):
            mean_count, variance = mean(daily_counts.values()), pvariance(
                daily_counts.values()
            )
            flagged = [
                date
                for date in daily_counts
                if (daily_counts[date] - mean_count) ** 2 > 9 * variance
            ]
            if not flagged:
                break
            outliers += [
                (direction, date, int(daily_counts.pop(date)), iteration)
                for date in flagged
            ]
    return sorted(outliers)


def test_outlier_days_match_brute_force(spark, any_dir):
    rows = (
        inputs.prepared_transactions(spark, any_dir)
        .select("direction", "date")
        .collect()
    )
    known_outlier_dates = read_outlier_dates(spark, any_dir)
    outliers = brute_force_outliers(Counter(map(tuple, rows)))
    expected = [(*day, day[1] in known_outlier_dates) for day in outliers]
    assert collect_sorted_rows(models.outlier_day_discovery(spark, any_dir)) == expected


@pytest.mark.parametrize(
    ("counts", "passes"),
    [
        ([100, 101] * 15 + [130, 2_000, 900_000_000_000], [1, 2, 3]),
        ([1] * 9 + [999_999_999_999], []),
    ],
    ids=["each extreme hides the next", "exactly three deviations is not more"],
)
def test_outlier_detection_matches_exact_arithmetic(spark, counts, passes):
    weekdays = [
        day for day in dates_between(D1, dt.date(2024, 3, 1)) if day.weekday() < 5
    ]
    rows = [("NB", day, total) for day, total in zip(weekdays, counts, strict=False)]
    daily = table(spark, "direction string, date date, transactions long", rows)
    outliers_df = discover_outlier_days(daily)
    assert collect_sorted_rows(outliers_df) == brute_force_outliers(
        Counter({row[:2]: row[2] for row in rows})
    )
    assert collect_sorted_rows(outliers_df, "found_in_round") == [*zip(passes)]


@pytest.mark.parametrize(("scale", "error_ratio"), [("sf0.001", 1.05), ("sf0.01", 0.8)])
def test_forecast_mse_against_hourly_mean_baseline(
    spark, data_root, scale, error_ratio
):
    folder = str(data_root / scale)
    hourly = transactions.transactions_by_hour(spark, folder).toPandas()
    training_days = set(dates_between(hourly.date.min(), DEFAULT_CUTOFF)[:-1])
    training_days -= read_outlier_dates(spark, folder)
    training = hourly[hourly.date.isin(training_days)]
    baseline = training.groupby(["direction", "hour"]).transactions.sum() / len(
        training_days
    )

    forecasts = models.hourly_volume_forecast(spark, folder).toPandas()
    forecasts = forecasts.join(
        baseline.rename("plain"), on=["direction", "hour"]
    ).merge(hourly, how="left")
    forecasts = forecasts.fillna({"plain": 0, "transactions": 0})
    assert len(forecasts) == training.direction.nunique() * 7 * 24
    assert (forecasts.actual == forecasts.transactions).all()
    assert (forecasts.forecast >= 0).all()
    baseline_mse = mean((forecasts.plain - forecasts.actual) ** 2)
    assert (
        mean((forecasts.forecast - forecasts.actual) ** 2) <= error_ratio * baseline_mse
    )


def test_forecast_training_excludes_outlier_days_and_holdout_week(spark):
    days = dates_between(D1, dt.date(2024, 2, 4))
    rows = [(day, 8, "NB", 30 if day.weekday() >= 5 else 100) for day in days[:28]]
    rows[2] = (days[2], 8, "NB", 9_999)
    rows += [(days[2], 8, "EB", 5), (days[30], 8, "SB", 5), (days[30], 8, "NB", 7_777)]
    hourly = table(
        spark, "date date, hour int, direction string, transactions long", rows
    )

    forecasts = forecast_hourly_volume(
        hourly, build_outlier_days_df(spark, days[2]), days[28]
    )
    assert collect_sorted_rows(forecasts, "direction", "date", "hour", "forecast") == [
        (
            "NB",
            day,
            hour,
            pytest.approx(0 if hour != 8 else 30 if day.weekday() >= 5 else 100),
        )
        for day in days[28:]
        for hour in range(24)
    ]


def test_unbuilt_risk_beats_base_rate_on_holdout_days(spark, sample_dir):
    tolled = (
        inputs.prepared_transactions(spark, sample_dir).where("tolling_hour").toPandas()
    )
    is_holdout = tolled.date >= DEFAULT_CUTOFF
    base_rate = (
        1
        - tolled[
            ~is_holdout & ~tolled.date.isin(read_outlier_dates(spark, sample_dir))
        ].built.mean()
    )

    scored = models.unbuilt_transaction_model(spark, sample_dir).toPandas()
    joined = scored.merge(
        tolled[is_holdout], on=["source_file", "row_ord"], validate="one_to_one"
    )
    assert len(joined) == len(scored) == is_holdout.sum()
    assert (joined.unbuilt != joined.built).all()
    assert mean((joined.risk - joined.unbuilt) ** 2) <= 0.98 * mean(
        (base_rate - joined.unbuilt) ** 2
    )


def test_unbuilt_risk_handles_unseen_categories_and_has_no_label_leakage(spark):
    training_rows = (
        [{}] * 90
        + [{"trx_type": "IMG"}] * 30
        + [{"trx_type": "IMG", "trip_ref": None}] * 30
    )
    model = UnbuiltRiskModel.fit(
        prepare_transactions(transaction_rows(spark, *training_rows))
    )
    unseen_row = {
        "csc_lane": None,
        "trx_type": "NEW",
        "fwd_axles": None,
        "protocol": "NEW",
    }
    test_df = transaction_rows(
        spark, {}, {"trip_ref": None}, {"trx_type": "IMG"}, unseen_row
    )
    scored = model.score(prepare_transactions(test_df))
    tag_risk, unbuilt_tag_risk, image_risk, unseen_risk = [
        risk for _, risk in collect_sorted_rows(scored, "row_ord", "risk")
    ]
    assert tag_risk == unbuilt_tag_risk
    assert 0 < tag_risk < unseen_risk < image_risk < 1


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_model_outputs_are_valid_for_malformed_and_empty_tables(spark, request, folder):
    folder = request.getfixturevalue(folder)
    risks = collect_sorted_rows(models.unbuilt_transaction_model(spark, folder), "risk")
    assert all(0 <= risk <= 1 for (risk,) in risks)
    forecasts = collect_sorted_rows(
        models.hourly_volume_forecast(spark, folder), "forecast"
    )
    assert all(0 <= forecast < 1e6 for (forecast,) in forecasts)
    lane_days = models.lane_anomaly_detection(spark, folder).collect()
    assert len({(day.lane_code, day.date) for day in lane_days}) == len(lane_days)
    assert all(day.flagged == (day.suspects is not None) for day in lane_days)


def test_anomaly_detection_flags_only_injected_lane_faults(spark):
    rng = np.random.default_rng(3)
    days = dates_between(D1, dt.date(2024, 2, 18))
    faults = {("L1", day): "tag_reader" for day in days[10:25]} | {
        ("L2", days[5]): "camera",
        ("L3", days[20]): "lane_controller",
        ("L4", days[-1]): "lane_controller",
    }
    outlier_day_fault = {("L5", days[30]): "tag_reader"}
    unlisted_holiday = days[40]
    rows = []
    for lane_number, base_volume in enumerate(
        [2, 150, 300, 80, 60, 200, *range(5, 400, 20)]
    ):
        for day in days:
            fault = (faults | outlier_day_fault).get((f"L{lane_number}", day))
            volume_factor = (
                0.2 if day == unlisted_holiday else 0.6 if day.weekday() >= 5 else 1
            )
            volume = int(rng.poisson(base_volume * volume_factor))
            tag_reads = int(
                rng.binomial(volume, 0.02 if fault == "tag_reader" else 0.7)
            )
            passed_reads = int(
                rng.binomial(volume - tag_reads, 0.2 if fault == "camera" else 0.85)
            )
            if volume and fault != "lane_controller":
                rows.append(
                    (
                        day,
                        f"L{lane_number}",
                        volume,
                        tag_reads,
                        volume - tag_reads,
                        passed_reads,
                    )
                )
    count_fields = "transactions long, tag_reads long, reads long, passed long"
    schema = f"date date, lane_code string, {count_fields}"

    scored = detect_lane_anomalies(
        table(spark, schema, rows), build_outlier_days_df(spark, days[30])
    )
    flagged = scored.where("flagged").collect()
    assert {(day.lane_code, day.date): day.suspects for day in flagged} == faults


DAILY_READS_SCHEMA = "date date, lane_code string, reads long, passed long"


def test_weak_camera_requires_persistently_low_pass_rate(spark):
    degraded_days_by_lane = {
        "always": range(70),
        "repaired": range(63),
        "lately": range(35, 70),
    }
    degraded_days_by_lane |= {f"sound {number}": () for number in range(20)}
    rows = [
        (D1 + dt.timedelta(day), lane, 100, 10 if day in degraded_days else 95)
        for lane, degraded_days in degraded_days_by_lane.items()
        for day in range(70)
    ]
    weak_cameras_df = find_weak_cameras(table(spark, DAILY_READS_SCHEMA, rows))
    assert collect_sorted_rows(weak_cameras_df, "lane_code", "reads", "pass_rate") == [
        ("always", 7000, 0.1)
    ]


def test_weak_camera_requires_large_and_statistically_significant_shortfall(spark):
    lanes = [
        ("good", 89_000, 72_700),
        ("slightly worse", 10_000, 7_000),
        ("dirty", 997, 300),
        ("too few to tell", 3, 0),
    ]
    weak_cameras_df = find_weak_cameras(
        table(spark, DAILY_READS_SCHEMA, [(D1, *lane) for lane in lanes])
    )
    assert collect_sorted_rows(weak_cameras_df) == [
        ("dirty", 997, 300 / 997, 0.8, pytest.approx(497.6))
    ]


@pytest.mark.parametrize("passed", [0, 50])
def test_no_weak_cameras_when_pass_rates_are_equal(spark, passed):
    lanes = table(spark, DAILY_READS_SCHEMA, [(D1, lane, 50, passed) for lane in "ab"])
    assert find_weak_cameras(lanes).isEmpty()


def test_weak_cameras_match_brute_force(spark, any_dir):
    reads = (
        inputs.scored_reads(spark, any_dir).dropna(subset=["date", "lane"]).collect()
    )
    outcomes = defaultdict(Counter)
    for read in reads:
        outcomes[read.lane][read.passed] += 1
    base_rates = {
        passed: n / len(reads) for passed, n in Counter(r.passed for r in reads).items()
    }

    def is_weak(counts):
        deviance = 2 * sum(
            n * np.log(n / counts.total() / base_rates[key])
            for key, n in counts.items()
        )
        return (
            deviance >= 4**2
            and counts[True] / counts.total() <= 0.75 * base_rates[True]
        )

    def is_persistent(lane):
        lane_reads = [read for read in reads if read.lane == lane]
        outcomes_by_week = defaultdict(list)
        latest_date = max(read.date for read in lane_reads)
        for read in lane_reads:
            outcomes_by_week[(latest_date - read.date).days // 7].append(read.passed)
        is_degraded = {
            week: np.mean(passed) <= 0.75 * base_rates[True]
            for week, passed in outcomes_by_week.items()
        }
        return is_degraded[0] and np.mean([*is_degraded.values()]) >= 0.8

    expected = sorted(
        (lane, n.total())
        for lane, n in outcomes.items()
        if is_weak(n) and is_persistent(lane)
    )
    assert (
        collect_sorted_rows(models.weak_cameras(spark, any_dir), "lane_code", "reads")
        == expected
    )
