"""Tests for audits, sheets and alerts on small synthetic datasets with hand-computed results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from laneledger.queries import alerts, audits, plate_reads, sheets, transactions
from laneledger.queries.catalog import discover_queries
from laneledger.rules import Rules
from tests import builders
from tests.builders import D1, D2, D3, at, collect_sorted_rows

BUILDERS = {
    "trip_details": builders.trip_rows,
    "lane_transactions": builders.transaction_rows,
    "ocr_reads": builders.read_rows,
    "transmittals": builders.transmittal_rows,
}


@pytest.fixture
def tables(spark, tmp_path):
    """Provide a function that writes rows to named Parquet tables and returns their directory."""

    def write_tables(**rows_by_table: list[dict]) -> str:
        for name, rows in rows_by_table.items():
            BUILDERS[name](spark, *rows).coalesce(1).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


def test_reconciles_transactions_with_trips(spark, tables):
    trip_ref_rows = [{"trip_ref": ref} for ref in ("1", " 1", "2", "3", "0", "--")]
    data_dir = tables(
        trip_details=[{"trip_id": 1}, {"trip_id": 2, "filter_type": 5}, {"trip_id": 0}],
        lane_transactions=[*trip_ref_rows, {"trx_time": at("05:59")}],
    )
    assert collect_sorted_rows(
        audits.trip_transaction_reconciliation(spark, data_dir)
    ) == [
        (D1, "accepted", 2),
        (D1, "missing", 2),
        (D1, "not_accepted", 1),
        (D1, "unbuilt", 1),
    ]


def test_reconciles_plate_images_with_ocr_reads(spark, tables):
    images = [
        {"trx_type": "IMG", "trx_time": at(f"06:0{minute}")} for minute in range(4)
    ]
    reads = [("06:00", "95%"), ("06:00", "10%"), ("06:01", "10%"), ("07:00", "95%")]
    data_dir = tables(
        lane_transactions=[*images, {"trx_time": at("07:00")}],
        ocr_reads=[
            {"lane": "NB01", "trx_time": at(t), "confidence_text": c} for t, c in reads
        ],
    )
    assert [
        row[:5]
        for row in collect_sorted_rows(audits.plate_read_coverage(spark, data_dir))
    ] == [(D1, "NB", 4, 2, 1)]


def test_cross_file_duplicate_trips_overstate_revenue(spark, tables):
    file_trips = [
        ("B", 1, 2),
        ("A", 1, 3),
        ("C", 1, 2),
        ("A", 2, 1),
        ("A", 2, 1),
        ("A", 0, 1),
        ("B", 0, 1),
    ]
    rows = [
        {"source_file": name, "trip_id": trip_id, "fare": Decimal(fare)}
        for name, trip_id, fare in file_trips
    ]
    assert collect_sorted_rows(
        audits.cross_file_duplicate_trips(spark, tables(trip_details=rows))
    ) == [(1, 3, "A", 4, True)]


def test_resent_transactions_require_same_valid_id_time_and_lane(spark, tables):
    rows = [
        {},
        {},
        {"source_file": "B"},
        {"trx_time": at("06:01")},
        {"csc_lane": "NB02"},
    ]
    data_dir = tables(lane_transactions=rows + [{"trx_id": 0}] * 2 + [{"trx_id": None}])
    assert collect_sorted_rows(audits.resent_transactions(spark, data_dir)) == [
        (D1, "NB", 8, 2, 0.25)
    ]


def test_row_accounting_classifies_every_row(spark, tables):
    data_dir = tables(
        trip_details=[
            {},
            {"trip_id": 1},
            {"filter_type": None},
            {"entry_time": None},
            {},
        ],
        lane_transactions=[{"lane": None}, {"trx_type": "buf"}, {"trx_type": None}],
        ocr_reads=[{}, {"csc": "y"}],
        transmittals=[{"plaza": None}, {"type1_accept": "12.0"}],
    )
    assert collect_sorted_rows(
        audits.feed_row_accounting(spark, data_dir).drop("source_file")
    ) == [
        ("lane_transactions", "filtered", 1),
        ("lane_transactions", "non_data", 1),
        ("lane_transactions", "unusable", 1),
        ("ocr_reads", "filtered", 1),
        ("ocr_reads", "kept", 1),
        ("transmittals", "non_data", 1),
        ("transmittals", "unusable", 1),
        ("trip_details", "duplicate", 1),
        ("trip_details", "filtered", 1),
        ("trip_details", "kept", 2),
        ("trip_details", "unusable", 1),
    ]


def test_counts_protocols_by_day_and_month(spark, tables):
    rows = [{"protocol": "PX6"}, {"protocol": "PX6", "trx_time": at("23:00", D2)}, {}]
    data_dir = tables(lane_transactions=[*rows, {"protocol": "PX6", "trx_type": "SPU"}])
    assert collect_sorted_rows(transactions.tag_protocol_summary(spark, data_dir)) == [
        ("day", D1, D1, "PX6", 1),
        ("day", D1, D2, "PX6", 1),
        ("month", D1, None, "PX6", 2),
    ]


def test_scorecard_includes_lanes_from_either_feed(spark, tables):
    night_row = {"trx_time": at("02:00"), "trip_ref": None}
    data_dir = tables(
        lane_transactions=[
            {},
            {"trx_type": "IMG", "trip_ref": "--"},
            night_row,
            night_row,
        ],
        ocr_reads=[{"lane": "SB02"}, {"lane": "SB02", "confidence_text": "89%"}],
    )
    assert collect_sorted_rows(
        transactions.lane_performance_scorecard(spark, data_dir)
    ) == [
        (D1, "NB01", 4, 0.75, 0.5, 0, None),
        (D1, "SB02", 0, None, None, 2, 0.5),
    ]


def test_tag_outage_requires_consecutive_hours_of_untagged_traffic(spark, tables):
    images = [
        {"trx_type": "IMG", "trx_time": at(f"{hour:02}:30")} for hour in (6, 7, 8, 10)
    ]
    assert collect_sorted_rows(
        alerts.tag_outage_alerts(spark, tables(lane_transactions=[{}, *images]))
    ) == [("tag_outage", "NB", at("07:00"), at("08:00"), 2, 2)]


def test_multi_year_outage_produces_single_alert(spark, tables):
    before = dt.datetime(2021, 12, 31, 22)
    after = dt.datetime(2024, 1, 1, 1)
    data_dir = tables(trip_details=[{"entry_time": before}, {"entry_time": after}])
    alerts_df = alerts.zero_run_alerts(
        spark, data_dir, Rules(trip_hours=tuple(range(24)))
    )
    assert collect_sorted_rows(alerts_df, "start_ts", "end_ts", "buckets") == [
        (before.replace(hour=0), before.replace(hour=21), 22),
        (before.replace(hour=23), at("00:00"), 2 * 365 * 24 + 2),
        (at("02:00"), at("23:00"), 22),
    ]


def test_blank_trip_code_alerts_include_dates_without_trips(spark, tables):
    data_dir = tables(
        trip_details=[{}, {"trip_def_id": 102}, {"entry_time": at("06:00", D3)}]
    )
    assert collect_sorted_rows(
        alerts.blank_trip_code_alerts(spark, data_dir), "series", "start_ts"
    ) == [
        ("101", at("00:00", D2)),
        ("102", at("00:00", D2)),
        ("102", at("00:00", D3)),
    ]


def test_audits_reads_with_trip_regardless_of_eligibility(spark, tables):
    rows = [
        {"trip_ref": "7", "csc": "N"},
        {"trip_ref": "0", "confidence_text": "95.5%"},
    ]
    data_dir = tables(ocr_reads=[*rows, {"trip_ref": "Pending"}, {}])
    assert collect_sorted_rows(plate_reads.ocr_audit_with_trip(spark, data_dir)) == [
        (D1, "NB", 2, 0.5)
    ]


def test_toll_rate_and_hourly_trip_sheets(spark, tables):
    later_trip = {
        "plaza": "SB01",
        "trip_def_id": 20,
        "entry_time": at("09:00"),
        "fare": None,
    }
    data_dir = tables(trip_details=[{}, {"fare": Decimal("2.50")}, later_trip])
    (rates_row,) = sheets.toll_rates_wide(spark, data_dir).collect()
    non_null_values = {
        name: value for name, value in rates_row.asDict().items() if value is not None
    }
    assert non_null_values == {
        "date": D1,
        "revenue_nb": 3.5,
        "revenue_sb": 0,
        "highest_nb": 2.5,
    }
    assert collect_sorted_rows(sheets.trips_by_hour_wide(spark, data_dir)) == [
        (D1, 6, 20, 1, 1, None),
        (D1, 6, 101, 1, 2, 2),
        (D1, 9, 20, 2, 1, 1),
        (D1, 9, 101, 2, 2, None),
    ]


def test_tag_penetration_sheet_filters_by_month(spark, tables):
    data_dir = tables(lane_transactions=[{}, {"trx_time": dt.datetime(2024, 2, 9, 7)}])
    sheet_df = sheets.tag_penetration_wide(spark, data_dir, dt.date(2024, 2, 1))
    assert (sheet_df.columns, collect_sorted_rows(sheet_df)) == (
        ["hour", "2024_02_09_NB"],
        [(7, 1.0)],
    )


def test_rule_change_impact_flags_only_affected_metrics(spark, tables):
    data_dir = tables(
        trip_details=[{}], lane_transactions=[{}], ocr_reads=[{}], transmittals=[{}]
    )
    revised_rules = Rules(ocr_threshold=96, monitored_types=("TYPE1", "TYPE2"))
    impact_df = audits.rule_change_impact(spark, data_dir, revised_rules)
    assert collect_sorted_rows(impact_df.filter("changed").drop("changed")) == [
        ("ocr_audit", D1, None, "NB", 1, 0),
        ("zero_day_alerts", D1, None, "TYPE90", 1, None),
    ]


def test_all_catalog_queries_accept_rules():
    assert all(
        "rules" in query.__annotations__ for query in discover_queries().values()
    )
