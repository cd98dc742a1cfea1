"""Tests that incremental jobs process each file exactly once across failures and reruns."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from decimal import Decimal
from unittest import mock

import pytest

from laneledger.operators import trips
from laneledger.plans.loading import FeedStore, StoredTables
from laneledger.plans.revenue_ledger import RevenueLedger
from laneledger.queries.catalog import discover_queries
from laneledger.queries.sheets import publish_sheets
from laneledger.sinks.incremental import AppendTable, TwoPhaseDelete, SnapshotTable
from laneledger.sinks.outputs import OutputFolder
from laneledger.sources.drop_folder import DropFolder
from laneledger.sources.feeds import Feed
from laneledger.sources.inventory import find_duplicate_files
from tests.builders import (
    D1,
    D2,
    D3,
    build_sample_exports,
    at,
    build_outlier_days_df,
    build_plate_read_csv,
    collect_sorted_rows,
    table,
    build_tar_archive,
    build_trip_csv,
    trip_rows,
    write_files,
)
from tests.faults import corrupt_files, stopped_after_writing


def test_files_load_once_and_late_rows_are_partitioned_by_event_date(spark, tmp_path):
    store = FeedStore(spark, str(tmp_path / "store"))
    folder = write_files(tmp_path / "drop", build_sample_exports())
    assert store.load_new_files(folder) == 4

    late_csv = build_trip_csv("01/01/2024 10:00:00", "01/02/2024 10:00:00", "")
    modified_files = {
        "OCR_1.csv": build_plate_read_csv("Y,NB1,01/03/2024 06:00:00,90%,")
    }
    write_files(
        tmp_path / "drop",
        {"TripTxnDetail_2": late_csv, "TripTxnDetail_2 (1)": late_csv} | modified_files,
    )
    assert store.load_new_files(folder, max_files=1) == 2
    assert store.load_new_files(folder) == 0

    assert collect_sorted_rows(store.rows_per_date()) == [
        ("OCR", D1, 1, 2),
        ("Transmittal", D1, 1, 1),
        ("TripTxnDetail", None, 2, 2),
        ("TripTxnDetail", D1, 3, 5),
        ("TripTxnDetail", D2, 2, 2),
        ("TrxnDetail", D1, 1, 3),
    ]
    assert store.rejects().count() == 2
    assert (
        len(list((tmp_path / "store" / "trip_details").glob("*/date=2024-01-02"))) == 2
    )


@pytest.mark.parametrize("last_write", ["trip_details", "loaded_files"])
def test_interrupted_load_is_not_visible_and_retry_leaves_no_partial_data(
    spark, tmp_path, last_write
):
    store = FeedStore(spark, str(tmp_path / "store"))
    text = build_trip_csv("01/01/2024 10:00:00", "?")
    folder = write_files(tmp_path / "drop", {"TripTxnDetail": text})
    with stopped_after_writing(last_write):
        store.load_new_files(folder)
    assert store.rows_per_file().isEmpty()

    write_files(tmp_path / "drop", {"OCR": ""})
    assert store.load_new_files(folder, max_files=1) == 2
    assert collect_sorted_rows(store.rows_per_file().drop("feed")) == [
        ("OCR", 0, 1),
        ("TripTxnDetail", 1, 1),
    ]


def test_corrupt_file_fails_strict_load_and_is_quarantined_otherwise(spark, tmp_path):
    compressed = gzip.compress(
        build_trip_csv("01/01/2024 10:00:00", "?", "01/03/2024 10:00:00").encode()
    )
    contents = {
        "TripTxnDetail.cut": compressed[:-9],
        "TripTxnDetail.csv": compressed,
        "OCR": build_plate_read_csv(),
    }
    folder = write_files(tmp_path / "drop", contents)
    store = FeedStore(spark, str(tmp_path / "store"))
    with pytest.raises(ValueError, match="TripTxnDetail.c"):
        store.load_new_files(folder, strict=True)
    assert store.is_empty()
    store.load_new_files(folder)
    assert collect_sorted_rows(store.load_report().drop("feed")) == [
        ("OCR", "plain", 0, 0, None, None),
        ("TripTxnDetail.csv", "gzip", 2, 1, D1, D3),
        ("TripTxnDetail.cut", "damaged", 0, 1, None, None),
    ]


@pytest.mark.parametrize(
    "last_write", ["withdrawals/0/trip_details", "trip_details/batch"]
)
def test_withdrawn_duplicates_stay_excluded_after_interruption(
    spark, tmp_path, last_write
):
    duplicated_csv = build_trip_csv(
        "01/01/2024 10:00:00", "01/02/2024 10:00:00", "", "?"
    )
    unique_csv = build_trip_csv("01/01/2024 11:00:00", "01/03/2024 10:00:00")
    store = FeedStore(spark, str(tmp_path / "store [1]"))
    folder = write_files(tmp_path / "drop", {"TripTxnDetail z": duplicated_csv})
    os.utime(tmp_path / "drop" / "TripTxnDetail z", (0, 86400))
    store.load_new_files(folder)
    write_files(
        tmp_path / "drop",
        {"TripTxnDetail copy": duplicated_csv, "TripTxnDetail other": unique_csv},
    )
    store.load_new_files(folder)
    unaffected_paths = set(tmp_path.rglob("date=2024-01-03/*")) | set(
        tmp_path.rglob("batch=0/date=*/*")
    )

    duplicates_df = find_duplicate_files(DropFolder(spark, folder).list_exports())
    assert collect_sorted_rows(duplicates_df) == [
        ("TripTxnDetail", "TripTxnDetail copy")
    ]
    with stopped_after_writing(last_write):
        store.withdraw(duplicates_df)
    store.withdraw(
        duplicates_df.union(
            table(spark, "feed string, name string", [("OCR", "OCR later")])
        )
    )
    store.withdraw(duplicates_df)
    store.load_new_files(
        write_files(
            tmp_path / "drop", {"OCR later": build_sample_exports()["OCR_1.csv"]}
        )
    )

    assert collect_sorted_rows(store.rows_per_file().drop("feed")) == [
        ("TripTxnDetail other", 2, 0),
        ("TripTxnDetail z", 3, 1),
    ]
    assert all(path.exists() for path in unaffected_paths)
    assert not list(tmp_path.rglob("withdrawals/**/part-*"))


def test_duplicate_detection_skips_files_with_unique_size_in_their_feed(
    spark, tmp_path
):
    contents = {"OCR a": "one", "OCR b": "one", "OCR c": "three", "TrxnDetail": "three"}
    files = DropFolder(spark, write_files(tmp_path, contents)).list_exports()
    # Truncate these files after listing so that any attempt to read them fails.
    write_files(tmp_path, {"OCR c": "", "TrxnDetail": ""})
    assert collect_sorted_rows(find_duplicate_files(files)) == [("OCR", "OCR b")]


def test_duplicate_detection_handles_empty_compressed_and_same_size_files(
    spark, tmp_path
):
    # The synthetic data includes invalid UTF-8 bytes and two truncated files.
    payload = b"first line\n" * 5 + b"\xff\n"
    contents = {
        "OCR a": payload,
        "OCR b": gzip.compress(payload),
        "OCR c": build_tar_archive(payload),
        "OCR d TrxnDetail": payload,
        "OCR e": payload.replace(b"\xff", b"\xfe"),
        "OCR f": payload.replace(b"\n", b"\r\n"),
        "OCR g": b"",
        "OCR h": gzip.compress(b""),
        **dict.fromkeys(["OCR i", "OCR j"], gzip.compress(payload)[:-9]),
    }
    files = DropFolder(
        spark, write_files(tmp_path, contents), range_bytes=16
    ).list_exports()
    arrivals = [(name, at("06:00")) for name in [*contents, "OCR b"] if name != "OCR h"]
    deliveries = table(spark, "source_file string, received_at timestamp_ntz", arrivals)
    assert collect_sorted_rows(find_duplicate_files(files, deliveries)) == [
        ("OCR", name)
        for name in ("OCR b", "OCR b", "OCR c", "OCR d TrxnDetail", "OCR g")
    ]


def test_delete_finds_emptied_partitions_using_one_row_per_partition(spark, tmp_path):
    schema = "source_file string, date date"
    append_table = AppendTable(
        OutputFolder(spark, str(tmp_path)), "rows", schema, by_date=True
    )
    retained_rows = [(None, D1), *[("A", None)] * 3, *[("A", D1)] * 3]
    df = table(spark, schema, [*retained_rows, ("B", None), ("B", D1), ("B", D2)])
    append_table.write(0, df)
    deletion = TwoPhaseDelete(append_table, "removal")
    deletion.prepare(table(spark, "source_file string, batch bigint", [("B", 0)]))
    subtract = type(df).subtract
    with mock.patch.object(
        type(df), "subtract", autospec=True, side_effect=subtract
    ) as subtract_spy:
        with mock.patch.object(TwoPhaseDelete, "discard"):
            deletion.apply()
    assert collect_sorted_rows(append_table.read(0).drop("batch")) == retained_rows
    assert [partitions.count() for partitions in subtract_spy.call_args.args] == [3, 2]


def test_catalog_queries_run_against_feed_store(spark, tmp_path, set_conf):
    set_conf("spark.sql.session.timeZone", "UTC")
    folder = write_files(tmp_path / "drop", build_sample_exports())
    store = str(tmp_path / "store")
    for name in build_sample_exports():
        os.utime(
            tmp_path / "drop" / name,
            (0, at("01:00", D3).replace(tzinfo=dt.UTC).timestamp()),
        )
    FeedStore(spark, store).load_new_files(folder)

    def run_query(name, *columns):
        return collect_sorted_rows(discover_queries()[name](spark, store), *columns)

    assert run_query("transmittal_trip_reconciliation") == [(D1, 2, 1205, 30, 0, -1203)]
    assert run_query("late_arrival_audit", "days_late", "row_count") == [
        (2, 2),
        (2, 3),
        (2, 3),
    ]
    assert run_query("exclude_outlier_days", "hour") == [(6,), (9,)]
    build_outlier_days_df(spark, D1).write.parquet(f"{store}/outlier_days.parquet")
    assert run_query("exclude_outlier_days") == []


def test_monthly_records_include_first_row_of_trips_starting_in_prior_month(
    spark, tmp_path
):
    contents = {
        "TripTxnDetail_1": build_trip_csv("12/01/2023 10:00:00"),
        "TripTxnDetail_2": build_trip_csv("01/31/2024 23:59:00", "02/01/2024 00:01:00"),
    }
    store = FeedStore(spark, str(tmp_path / "store"))
    store.load_new_files(write_files(tmp_path / "drop", contents), max_files=1)
    tables = StoredTables(spark, str(tmp_path / "store"))
    february_df = tables.records_for(dt.date(2024, 2, 1))[Feed.TRIPS]
    assert collect_sorted_rows(trips.prepare_trips(february_df), "date") == [
        (dt.date(2024, 1, 31),)
    ]


def test_monthly_read_prunes_date_partitions_after_single_batch_load(spark, tmp_path):
    contents = {
        f"May {name}": text.replace("01/01/", "05/01/")
        for name, text in build_sample_exports().items()
    }
    contents["TripTxnDetail_2"] = build_trip_csv(
        "12/31/2023 23:59:00", "01/02/2024 00:01:00"
    )
    contents["TripTxnDetail_3"] = build_trip_csv("", "01/03/2024 00:01:00")
    store = str(tmp_path / "store")
    FeedStore(spark, store).load_new_files(
        write_files(tmp_path / "drop", contents | build_sample_exports())
    )
    corrupt_files(tmp_path, "store/*/batch=0/date=2024-05-01/part-*")
    sizes = publish_sheets(spark, store, str(tmp_path / "out"), month=D1)
    assert collect_sorted_rows(sizes.filter("report = 'daily_revenue'")) == [
        ("daily_revenue", 1, 2, 2)
    ]


@pytest.mark.parametrize("last_write", ["merged_files", "daily_revenue"])
def test_revenue_merge_is_idempotent_across_interruption_and_rerun(
    spark, tmp_path, last_write
):
    initial_df = trip_rows(spark, {}, {"entry_time": at("06:00", D2)})
    late_df = trip_rows(
        spark,
        {"source_file": "B", "entry_time": at("06:00", D2), "fare": None},
        {"source_file": "B", "entry_time": at("06:00", D3), "fare": Decimal("2.50")},
    )
    ledger = RevenueLedger(spark, str(tmp_path))
    assert ledger.merge(initial_df)
    with stopped_after_writing(last_write):
        ledger.merge(late_df)
    assert collect_sorted_rows(ledger.report(), "change") == [("kept",), ("kept",)]

    restarted_ledger = RevenueLedger(spark, str(tmp_path))
    assert restarted_ledger.merge(initial_df.unionByName(late_df))
    assert not restarted_ledger.merge(late_df)
    assert collect_sorted_rows(restarted_ledger.report().drop("direction")) == [
        (D1, 1, 1, "kept"),
        (D2, 1, 1, "updated"),
        (D3, 2.5, None, "inserted"),
    ]


def test_snapshot_table_expires_old_versions_and_rejects_out_of_order_batches(
    spark, tmp_path
):
    totals = SnapshotTable(OutputFolder(spark, str(tmp_path)), "totals", "id bigint")
    for batch in (0, 1, 2, 3, 3, 4):
        totals.commit(
            batch, totals.read_before(batch).union(spark.range(batch, batch + 1))
        )
    assert collect_sorted_rows(totals.read()) == [*zip(range(5))]
    assert len(list((tmp_path / "totals").iterdir())) == totals.versions_kept
    for out_of_order_batch in (0, 3, 6):
        with pytest.raises(ValueError, match="doesn't follow"):
            totals.read_before(out_of_order_batch)
