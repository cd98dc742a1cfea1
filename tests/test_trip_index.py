"""The incremental trip index matches a full deduplication after any sequence of merges and retractions."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from laneledger.operators.trips import deduplicate_trips
from laneledger.plans.loading import FeedStore, StoredTables
from laneledger.plans.revenue_ledger import RevenueLedger
from laneledger.plans.trip_index import Retraction, TripIndex
from laneledger.rules import Rules
from laneledger.sources.feeds import Feed
from tests.builders import (
    D1,
    D2,
    at,
    collect_sorted_rows,
    table,
    build_trip_csv,
    trip_rows,
    write_files,
)
from tests.faults import corrupt_files, stopped_after_writing

CROSS_FILE_DEDUP_RULES = Rules(dedup_across_files=True)
MAY = dt.date(2024, 5, 1)


def test_merges_and_retraction_match_full_deduplication(spark, tmp_path):
    rng = random.Random(1)
    index = TripIndex(spark, str(tmp_path / "index [1]"))
    choices = {
        "source_file": "AaBbéZ",
        "trip_id": [None, 0, -(2**63), 2**63 - 1, *range(0, 40_000, 700)],
        "entry_time": [None, at("06:00"), at("06:00", MAY)],
    }
    records = [
        {column: rng.choice(values) for column, values in choices.items()}
        for _ in range(300)
    ]
    trips_df = trip_rows(spark, *records)

    def filter_by_files(files: str):
        return trips_df.filter(trips_df.source_file.isin(*files))

    for files in ("éa", "bB", "", "AZé"):
        index.merge(filter_by_files(files))
    assert collect_sorted_rows(index.trips()) == collect_sorted_rows(
        deduplicate_trips(trips_df, across_files=True)
    )

    assert (
        index.merge(
            filter_by_files(""),
            Retraction(
                filter_by_files("AB").select("source_file"), filter_by_files("abéZ")
            ),
        )
        == 5
    )
    expected_df = deduplicate_trips(filter_by_files("abéZ"), across_files=True)
    assert collect_sorted_rows(index.trips(MAY)) == collect_sorted_rows(
        expected_df.filter("month(entry_time) = 5")
    )
    added_df, removed_df = (
        index.changes().filter(f"change = '{change}'").select(trips_df.columns)
        for change in ("added", "removed")
    )
    assert collect_sorted_rows(added_df.exceptAll(removed_df)) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("last_write", ["merged_files", "displaced_rows"])
def test_failed_batch_is_retried_without_reading_unrelated_partitions(
    spark, tmp_path, last_write
):
    may_trip = {"trip_id": 90_000, "entry_time": at("06:00", MAY)}
    index = TripIndex(spark, str(tmp_path))
    index.merge(
        trip_rows(spark, {"source_file": "B"}, {"source_file": "B", **may_trip})
    )
    corrupt_files(tmp_path, "first_rows/*/date=2024-01-01/part-*")

    late_df = trip_rows(spark, may_trip, may_trip, {"source_file": "C", **may_trip})
    with stopped_after_writing(last_write):
        index.merge(late_df)
    assert collect_sorted_rows(index.trips(MAY), "source_file") == [("B",)]
    assert [index.merge(late_df), index.merge(late_df)] == [2, 3]
    assert collect_sorted_rows(index.trips(MAY), "source_file") == [("A",)]
    changelog_df = (
        index.changes()
        .filter("batch > 1")
        .select("batch", "change", "source_file", "row_ord")
    )
    assert collect_sorted_rows(changelog_df) == [
        (2, "added", "A", 1),
        (2, "removed", "B", 2),
    ]


def test_store_keeps_index_in_sync_and_monthly_query_reads_only_index(spark, tmp_path):
    path = str(tmp_path / "store")
    store = FeedStore(spark, path, CROSS_FILE_DEDUP_RULES)
    tables = StoredTables(spark, path, CROSS_FILE_DEDUP_RULES)

    def collect_may_source_files() -> list[tuple]:
        trips_df = deduplicate_trips(
            tables.records_for(MAY)[Feed.TRIPS], across_files=True
        )
        return collect_sorted_rows(
            trips_df.filter("month(entry_time) = 5"), "source_file"
        )

    folder = write_files(
        tmp_path / "drop", {"TripTxnDetail b": build_trip_csv("05/01/2024 10:00:00")}
    )
    store.load_new_files(folder)
    write_files(
        tmp_path / "drop", {"TripTxnDetail a": build_trip_csv("04/30/2024 10:00:00")}
    )
    FeedStore(spark, path).load_new_files(folder)
    assert store.trip_index() is None
    assert collect_may_source_files() == []

    store.load_new_files(folder)
    assert collect_sorted_rows(store.trip_index().trips(), "source_file") == [
        ("TripTxnDetail a",)
    ]
    files_to_withdraw = [(Feed.TRIPS, "TripTxnDetail a")]
    store.withdraw(table(spark, "feed string, source_file string", files_to_withdraw))
    corrupt_files(tmp_path, "store/trip_details/*/*/part-*")
    assert collect_may_source_files() == [("TripTxnDetail b",)]


def test_ledger_reverses_fares_of_superseded_rows_after_failed_merge(spark, tmp_path):
    initial_df = trip_rows(
        spark, {"source_file": "B"}, {"source_file": "B", "plaza": "SB"}
    )
    late_df = trip_rows(
        spark, {"fare": Decimal("2.50")}, {"entry_time": at("06:00", D2)}
    )
    ledger = RevenueLedger(spark, str(tmp_path), CROSS_FILE_DEDUP_RULES)
    assert ledger.merge(initial_df)
    with stopped_after_writing("daily_revenue"):
        ledger.merge(late_df)
    assert [ledger.merge(late_df), ledger.merge(late_df)] == [True, False]
    assert collect_sorted_rows(ledger.report()) == [
        (D1, "NB", 2.5, 1, "updated"),
        (D2, "NB", 1, None, "inserted"),
    ]
    with pytest.raises(ValueError, match="across files"):
        RevenueLedger(spark, str(tmp_path)).merge(late_df)
