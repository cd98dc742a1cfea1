"""Tests for the reports, using small datasets with hand-calculated expected results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from laneledger.operators import plate_reads, transactions, transmittals, trips
from laneledger.operators.alerts import zero_day_alerts
from laneledger.rules import Rules
from laneledger.sources.screening import validate_transmittals, validate_unsent_counts
from tests.builders import (
    D1,
    D2,
    at,
    read_rows,
    collect_sorted_rows,
    table,
    transaction_rows,
    transmittal_rows,
    trip_rows,
)


@pytest.fixture(scope="module")
def trip_feed(spark):
    columns = (
        "source_file",
        "trip_id",
        "entry_time",
        "plaza",
        "filter_type",
        "fare",
        "tag_status",
    )
    rows = [
        ("A", 1, at("06:10"), "NB01", 0, Decimal("1.50"), "V"),
        ("A", 1, at("06:11"), "NB01", 0, Decimal("9.00"), "V"),
        ("A", 2, at("06:20"), "SB01", 50, Decimal("4.00"), "V"),
        ("A", 2, at("06:21"), "SB01", 0, Decimal("5.00"), "V"),
        ("A", 0, at("07:00"), "SB-NB", 71, Decimal("2.00"), "V"),
        ("A", 3, at("07:30"), "ramp", 98, Decimal("0.75"), None),
        ("B", 1, at("06:10"), "NB01", 0, Decimal("1.50"), "Invalid"),
    ]
    return trip_rows(spark, *[dict(zip(columns, row, strict=True)) for row in rows])


@pytest.fixture(scope="module")
def transaction_feed(spark):
    columns = ("trx_time", "lane", "trx_type", "fwd_axles", "trip_ref")
    rows = [
        (at("05:30"), "1", "AVI", 2, "10"),
        (at("06:00"), "1", "AVI", 1, "11"),
        (at("06:10"), "1", "IMG", 9, "12"),
        (at("06:20"), "1", "IMGR", 3, None),
        (at("06:30"), "1", "avi", None, "13"),
        (at("06:40"), "1", "buf", 2, "14"),
        (at("06:50"), None, "AVI", 2, "15"),
        (at("18:59", D2), "1", "HOV", 2, "16"),
        (at("19:00", D2), "1", "IMG", 2, "17"),
    ]
    return transaction_rows(
        spark, *[dict(zip(columns, row, strict=True)) for row in rows]
    )


@pytest.mark.parametrize("condensed", [False, True])
def test_trip_reports(trip_feed, condensed):
    measures_df = trips.with_trip_measures(
        trips.prepare_trips(trip_feed.repartition(3))
    )
    measures_df = trips.condense(measures_df) if condensed else measures_df
    assert collect_sorted_rows(trips.trips_by_hour(measures_df)) == [
        (D1, 6, 101, 2),
        (D1, 7, 101, 1),
    ]
    assert collect_sorted_rows(trips.trips_by_day(measures_df)) == [(D1, 101, 3)]
    assert collect_sorted_rows(trips.trips_by_payment_type(measures_df)) == [
        (D1, 6, "TAG", 2),
        (D1, 7, "TAG", 1),
    ]
    assert collect_sorted_rows(trips.daily_revenue(measures_df)) == [
        (D1, "NA", 0.75),
        (D1, "NB", 5),
    ]
    assert collect_sorted_rows(trips.highest_fare(measures_df)) == [
        (D1, "NA", 0.75),
        (D1, "NB", 2),
    ]
    assert collect_sorted_rows(trips.agency_summary(measures_df)) == [(D1, "AG0", 2)]


@pytest.mark.parametrize(
    ("across_files", "kept"), [(False, [1, 3, 5, 6, 7]), (True, [1, 3, 5, 6])]
)
def test_deduplication_is_idempotent(trip_feed, across_files, kept):
    deduplicated_df = trips.deduplicate_trips(trip_feed, across_files)
    assert collect_sorted_rows(deduplicated_df, "row_ord") == [*zip(kept)]
    assert collect_sorted_rows(
        trips.deduplicate_trips(deduplicated_df, across_files)
    ) == collect_sorted_rows(deduplicated_df)


def test_null_fares_yield_zero_revenue_and_no_highest_fare(spark):
    measures_df = trips.with_trip_measures(
        trips.prepare_trips(trip_rows(spark, {"fare": None, "trip_id": 0}))
    )
    assert collect_sorted_rows(trips.daily_revenue(measures_df)) == [(D1, "NB", 0)]
    assert collect_sorted_rows(trips.highest_fare(measures_df)) == []
    assert collect_sorted_rows(trips.trips_by_day(measures_df)) == [(D1, 101, 0)]


def test_trip_rules_are_configurable(trip_feed):
    rules = Rules(
        trip_filter_codes=(0, 71), directions=("SB", "NB"), dedup_across_files=True
    )
    revenue_df = trips.daily_revenue(
        trips.with_trip_measures(trips.prepare_trips(trip_feed, rules))
    )
    assert collect_sorted_rows(revenue_df) == [(D1, "NB", 1.5), (D1, "SB", 2)]


@pytest.mark.parametrize("condensed", [False, True])
def test_transaction_reports(transaction_feed, condensed):
    measures_df = transactions.with_transaction_measures(
        transactions.prepare_transactions(transaction_feed)
    )
    measures_df = transactions.pre_aggregate(measures_df) if condensed else measures_df
    assert collect_sorted_rows(
        transactions.tag_penetration(measures_df).drop("direction")
    ) == [
        (D1, 5, 1.0),
        (D1, 6, 0.25),
        (D2, 18, 1.0),
        (D2, 19, 0.0),
    ]
    assert collect_sorted_rows(
        transactions.axle_report(measures_df).filter("hour = 6").drop("date", "hour")
    ) == [
        ("class_total", None, "AVI", None, 2),
        ("class_total", None, "IMG", None, 1),
        ("detail", "NB", "AVI", 2, 1),
        ("detail", "NB", "IMG", 6, 1),
        ("detail", "NB", "IMGR", 3, 1),
        ("direction_total", "NB", None, None, 4),
    ]
    assert collect_sorted_rows(transactions.trip_build_rate(measures_df)) == [
        (D1, 4, 3, 0.75),
        (D2, 1, 1, 1.0),
    ]


def test_legacy_build_rate_skips_first_rows_and_divides_by_total_across_dates(
    transaction_feed,
):
    prepared_df = transactions.prepare_transactions(transaction_feed)
    legacy_rate_df = transactions.legacy_trip_build_rate(prepared_df)
    assert collect_sorted_rows(legacy_rate_df) == [(D1, 5, 2, 0.4), (D2, 5, 0, 0.0)]


def test_transaction_rules_are_configurable(transaction_feed):
    rules = Rules(tolling_hours=(4, 20), invalid_types=("img",))
    prepared_df = transactions.prepare_transactions(transaction_feed, rules)
    rate_df = transactions.trip_build_rate(
        transactions.with_transaction_measures(prepared_df)
    )
    assert collect_sorted_rows(rate_df) == [(D1, 5, 4, 0.8), (D2, 1, 1, 1.0)]


def test_transactions_with_null_type_or_time_are_rejected_unless_lane_is_null(spark):
    transactions_df = transaction_rows(
        spark,
        {},
        {"trx_type": None},
        {"trx_time": None},
        {"lane": None, "trx_type": None},
    )
    rejects_df = transactions.unusable_transactions(transactions_df)
    assert collect_sorted_rows(rejects_df, "row_ord", "reason") == [
        (2, "type"),
        (3, "time"),
    ]
    assert collect_sorted_rows(
        transactions.valid_transactions(transactions_df), "row_ord"
    ) == [(1,)]


def test_plate_read_audits(spark):
    columns = ("source_file", "csc", "lane", "trx_time", "confidence_text")
    rows = [
        ("A", "N", "SB1", at("06:00"), "99%"),
        ("A", "Y", "NB1", at("06:00"), "90%"),
        ("A", "Y", "NB1", at("06:00"), "89%"),
        ("A", "Y", "NB1", at("06:00"), "95.5%"),
        ("A", "Y", "SB1", at("06:00", D2), "100%"),
        ("B", "Y", "NB2", at("06:00"), "97%"),
        ("C", "N", "NB1", at("06:00"), "99%"),
        ("D", "Y", "WB1", None, "99%"),
    ]
    reads_df = read_rows(spark, *[dict(zip(columns, row, strict=True)) for row in rows])
    scored_df = plate_reads.prepare_reads(reads_df)
    assert collect_sorted_rows(plate_reads.ocr_audit(scored_df)) == [
        (D1, "NB", 4, 0.5),
        (D2, "SB", 1, 1.0),
    ]
    assert collect_sorted_rows(plate_reads.file_pass_rates(scored_df)) == [
        ("A", D1, "NB", 4, 0.5),
        ("B", D1, "NB", 1, 1.0),
        ("D", None, "WB", 1, 1.0),
    ]
    assert collect_sorted_rows(plate_reads.legacy_ocr_audit(scored_df)) == [
        (D1, "NB", 5, 1.5)
    ]


def test_transmittal_summary_and_zero_day_alert(spark):
    raw_df = transmittal_rows(
        spark,
        {"type1_accept": "1,200", "type1_prev_accept": "30", "type96_unsent": "7"},
        {
            "plaza": "SB01",
            "type1_accept": "800",
            "type90_accept": "5",
            "type90_prev_accept": "1",
        },
        {"trx_date": "Total", "plaza": None, "type1_accept": "2,000"},
        {"type2_accept": "50", "type92_prev_accept": "12.0"},
        {"type2_accept": "50", "trx_date": "02/30/2024"},
    )
    records_df, rejects_df = validate_transmittals(raw_df)
    summary_df = transmittals.transmittal_summary(records_df)

    expected_totals = {"TYPE1": 2030, "TYPE90": 6, "TYPE96": 7}
    assert dict(collect_sorted_rows(summary_df, "trx_type", "total")) == (
        dict.fromkeys(Rules().transmittal_types, 0) | expected_totals
    )
    assert collect_sorted_rows(zero_day_alerts(summary_df)) == [
        ("zero_day", "TYPE2", at("00:00"), at("00:00"), 1)
    ]
    assert collect_sorted_rows(rejects_df, "row_ord", "reason", "field") == [
        (4, "number", "type92_prev_accept"),
        (5, "time", "trx_date"),
    ]
    assert (
        '"type92_prev_accept":"12.0"' in rejects_df.filter("row_ord = 4").first().line
    )


def test_unsent_totals_flag_only_monitored_types_above_threshold(spark):
    fields = "trx_date string, plaza string, trx_type int, unsent string"
    schema = f"source_file string, row_ord long, {fields}"
    batches = [
        (500, "1,000"),
        (500, "-999"),
        (505, "0"),
        (510, "8"),
        (None, "1"),
        (505, "many"),
    ]
    rows = [
        ("A", row_ord, "01/01/2024", "NB01", *batch)
        for row_ord, batch in enumerate(batches, 1)
    ]
    records_df, rejects_df = validate_unsent_counts(table(spark, schema, rows))
    assert collect_sorted_rows(
        transmittals.unsent_reconciliation(records_df).drop("date")
    ) == [
        (500, 1, True),
        (505, 0, False),
        (510, 8, False),
    ]
    assert collect_sorted_rows(rejects_df, "row_ord", "field") == [
        (5, "trx_type"),
        (6, "unsent"),
    ]
