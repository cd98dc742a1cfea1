"""Streaming results match batch results regardless of arrival order or mid-batch failures."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.clock import hour_start
from laneledger.operators import transactions, trips
from laneledger.queries import alerts, inputs, transmittals
from laneledger.sources.screening import validate_transmittals
from laneledger.sources.tables import FeedTables, read_delivery_stream
from laneledger.streaming import live_reports
from laneledger.streaming.folder_watch import FolderWatcher
from laneledger.streaming.job import MAX_STATE_PARTITIONS
from laneledger.streaming.live_outages import LiveTripOutages
from laneledger.streaming.trip_matching import LiveTripMatching
from tests.awkward_tables import FILES
from tests.builders import (
    D1,
    D2,
    build_sample_exports,
    at,
    build_plate_read_csv,
    collect_sorted_rows,
    transaction_rows,
    transmittal_rows,
    trip_rows,
    write_files,
)
from tests.faults import stopped_after_writing

FILE_BATCHES = [sorted(set(FILES), reverse=True)[start::3] for start in range(3)]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to each of a job's inputs, then restarts the job."""

    def run(job_class, *input_dfs: DataFrame):
        streams = []
        for i, df in enumerate(input_dfs):
            df.write.parquet(str(tmp_path / f"input-{i}"), "append")
            streams.append(
                read_delivery_stream(spark, str(tmp_path / f"input-{i}"), df.schema)
            )
        job = job_class(spark, str(tmp_path / "job"))
        job.start(*streams).awaitTermination()
        return job

    return run


@pytest.fixture
def replay(deliver):
    """Return a function that replays inputs in three batches, crashing the job during the second."""

    def run(job_class, stop_after: str, *input_dfs: DataFrame):
        first_batch, second_batch, third_batch = [
            [df.filter(F.col("source_file").isin(file_batch)) for df in input_dfs]
            for file_batch in FILE_BATCHES
        ]
        job = deliver(job_class, *first_batch)
        rows_before_failure = collect_sorted_rows(job.current())
        with stopped_after_writing(stop_after):
            deliver(job_class, *second_batch)
        assert collect_sorted_rows(job.current()) == rows_before_failure
        return deliver(job_class, *third_batch)

    return run


def test_transmittal_totals(spark, awkward_dir, replay):
    raw_df = FeedTables(spark, awkward_dir).transmittals()
    job = replay(live_reports.LiveTransmittalSummary, "transmittal_summary", raw_df)
    expected_df = transmittals.transmittal_summary(spark, awkward_dir)
    assert collect_sorted_rows(job.current().drop("zero_alert")) == collect_sorted_rows(
        expected_df
    )
    assert collect_sorted_rows(job.rejects().drop("batch")) == collect_sorted_rows(
        validate_transmittals(raw_df).rejects
    )


def test_later_transmittal_clears_zero_alert(spark, deliver):
    def deliver_and_collect_alerts(**counts):
        job = deliver(
            live_reports.LiveTransmittalSummary, transmittal_rows(spark, counts)
        )
        return collect_sorted_rows(job.current().filter("zero_alert"), "trx_type")

    assert deliver_and_collect_alerts(type1_accept="4") == [("TYPE2",), ("TYPE90",)]
    assert deliver_and_collect_alerts(type2_prev_accept="1", type1_accept="-4") == [
        ("TYPE1",),
        ("TYPE90",),
    ]


def test_daily_revenue(spark, awkward_dir, replay):
    trips_df = FeedTables(spark, awkward_dir).trips()
    job = replay(live_reports.LiveDailyRevenue, "daily_revenue", trips_df)
    expected_df = trips.roll_up(
        inputs.trip_tallies(spark, awkward_dir), "date", "direction"
    )
    assert collect_sorted_rows(job.current()) == collect_sorted_rows(expected_df)


def test_tag_penetration(spark, awkward_dir, replay):
    transactions_df = FeedTables(spark, awkward_dir).transactions()
    job = replay(live_reports.LiveTagPenetration, "tag_penetration", transactions_df)
    hourly_df = transactions.hourly_traffic(
        inputs.transaction_tallies(spark, awkward_dir)
    )
    expected_df = hourly_df.select(
        hour_start(), "direction", "transactions", "tag_share"
    )
    assert collect_sorted_rows(job.current()) == [
        (*row, row[-1] == 0) for row in collect_sorted_rows(expected_df)
    ]


def test_state_partitions_are_capped_regardless_of_session_config(
    spark, deliver, set_conf, tmp_path
):
    set_conf("spark.sql.shuffle.partitions", 500)
    deliver(live_reports.LiveTagPenetration, transaction_rows(spark, {}))
    assert (
        len(list(tmp_path.glob("job/progress/state/0/[0-9]*"))) == MAX_STATE_PARTITIONS
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_plate_read_audit(spark, awkward_dir, replay):
    plate_reads_df = FeedTables(spark, awkward_dir).plate_reads()
    job = replay(live_reports.LiveOcrAudit, "ocr_audit", plate_reads_df)
    pass_flags = defaultdict(list)
    for read in (
        inputs.scored_reads(spark, awkward_dir).filter("date IS NOT NULL").collect()
    ):
        pass_flags[read.date, read.direction].append(read.passed)

    def compute_metrics(date, direction):
        daily = pass_flags[date, direction]
        weekly = [
            p
            for n in range(7)
            for p in pass_flags.get((date - dt.timedelta(n), direction), [])
        ]
        return (
            len(daily),
            sum(daily),
            sum(daily) / len(daily),
            sum(weekly) / len(weekly),
        )

    assert collect_sorted_rows(job.current()) == sorted(
        (*key, *compute_metrics(*key)) for key in pass_flags
    )


@pytest.mark.parametrize("job_class", [live_reports.LiveDailyRevenue, LiveTripOutages])
def test_committed_but_unacknowledged_batch_is_counted_exactly_once(
    spark, deliver, job_class
):
    class FailAfterCommitJob(job_class):
        def _commit(self, batch_df, batch_id):
            super()._commit(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

    deliver(job_class, trip_rows(spark, {}, {"entry_time": at("07:00")}))
    next_batch_df = trip_rows(
        spark, {"source_file": "B", "trip_def_id": 7, "entry_time": at("06:00", D2)}
    )
    with pytest.raises(Exception, match="stopped by the test"):
        deliver(FailAfterCommitJob, next_batch_df)
    job = deliver(job_class, next_batch_df.limit(0))
    measure = "trips" if job_class is live_reports.LiveDailyRevenue else "buckets"
    assert collect_sorted_rows(job.current(), measure) == (
        [(1,), (2,)] if measure == "trips" else [(2,), (2,)]
    )


@pytest.mark.parametrize("stop_after", ["trips_by_hour", "alerts"])
def test_trip_outages(spark, awkward_dir, replay, stop_after):
    job = replay(LiveTripOutages, stop_after, FeedTables(spark, awkward_dir).trips())
    assert collect_sorted_rows(job.current()) == collect_sorted_rows(
        alerts.zero_run_alerts(spark, awkward_dir)
    )


def test_late_files_split_and_retract_outage_alert(spark, deliver):
    def deliver_file(file_name, *entry_times):
        trips_df = trip_rows(
            spark,
            *[{"source_file": file_name, "entry_time": time} for time in entry_times],
        )
        return deliver(LiveTripOutages, trips_df)

    deliver_file(
        "A",
        *[at(f"{hour:02}:00") for hour in range(6, 13)],
        at("06:00", D2),
        at("12:00", D2),
    )
    deliver_file("B", at("09:00", D2))
    job = deliver_file("C", at("07:00", D2))
    assert collect_sorted_rows(job.current(), "start_ts", "buckets") == [
        (at("10:00", D2), 2)
    ]
    assert collect_sorted_rows(
        job.changes(), "batch", "start_ts", "buckets", "change"
    ) == [
        (0, at("07:00", D2), 5, "raised"),
        (1, at("07:00", D2), 2, "changed"),
        (1, at("10:00", D2), 2, "raised"),
        (2, at("07:00", D2), 2, "withdrawn"),
    ]


@pytest.mark.parametrize(
    "stop_after", ["matched_on_arrival", "transactions", "batch_dates"]
)
def test_trip_matching(spark, awkward_dir, replay, stop_after):
    tables = FeedTables(spark, awkward_dir)
    job = replay(LiveTripMatching, stop_after, tables.transactions(), tables.trips())
    entries = tables.trips().filter("entry_time IS NOT NULL").collect()

    def is_matched(txn):
        window_start = txn.trx_time - dt.timedelta(hours=2)
        return any(
            entry.trip_id == txn.trip_id
            and window_start <= entry.entry_time <= txn.trx_time
            for entry in entries
        )

    txns = (
        inputs.prepared_transactions(spark, awkward_dir)
        .filter("trip_id != 0")
        .collect()
    )
    expected = sorted(
        (txn.source_file, txn.row_ord, txn.trip_id, is_matched(txn)) for txn in txns
    )
    assert {row[-1] for row in expected} == {True, False}
    assert (
        collect_sorted_rows(
            job.current(), "source_file", "row_ord", "trip_id", "matched"
        )
        == expected
    )


def test_trip_matches_across_midnight_regardless_of_arrival_order(spark, deliver):
    def build_txn(file_name, trip_id):
        return {
            "source_file": file_name,
            "trip_ref": str(trip_id),
            "trx_time": at("00:30", D2),
        }

    def build_entry(trip_id):
        return {"trip_id": trip_id, "entry_time": at("23:00")}

    def run_batch(txns, entries):
        input_dfs = transaction_rows(spark, *txns), trip_rows(spark, *entries)
        job = deliver(LiveTripMatching, *input_dfs)
        return collect_sorted_rows(job.current(), "trip_id", "matched")

    assert run_batch([build_txn("A", 1), build_txn("A", 3)], [build_entry(2)]) == [
        (1, False),
        (3, False),
    ]
    assert run_batch([build_txn("B", 2)], []) == [(1, False), (2, True), (3, False)]
    assert run_batch([], [build_entry(1)]) == [(1, True), (2, True), (3, False)]
    assert run_batch([], [build_entry(1)]) == [(1, True), (2, True), (3, False)]


def test_late_trip_after_backfill_reads_only_adjacent_date_partitions(spark, deliver):
    timestamps = [at("12:00", D1 + dt.timedelta(days)) for days in range(60)]
    txns = [{"trip_ref": str(n), "trx_time": ts} for n, ts in enumerate(timestamps, 1)]
    entries = [{"trip_id": 999, "entry_time": ts} for ts in timestamps]
    job = deliver(
        LiveTripMatching, transaction_rows(spark, *txns), trip_rows(spark, *entries)
    )

    # Corrupt the files in all other date partitions so that reading any of them would fail.
    adjacent_partitions = {f"date={ts.date()}" for ts in timestamps[29:32]}
    part_files = Path(job.output.path).glob("*/batch=0/date=*/part-*")
    backups = {
        path: path.read_bytes()
        for path in part_files
        if path.parent.name not in adjacent_partitions
    }
    assert len(backups) >= 2 * 57
    for path, content in backups.items():
        path.write_bytes(bytes(len(content)))
    late_df = trip_rows(spark, {"trip_id": 31, "entry_time": timestamps[30]})
    job = deliver(LiveTripMatching, transaction_rows(spark), late_df)
    for path, content in backups.items():
        path.write_bytes(content)
    assert collect_sorted_rows(job.current().filter("matched"), "trip_id") == [(31,)]


def test_matched_transactions_are_skipped_by_later_batches_and_scanned_once_for_result(
    spark, deliver
):
    job = deliver(LiveTripMatching, transaction_rows(spark, {}), trip_rows(spark, {}))

    # Corrupt the matched transaction's file so that reading it would fail.
    part_files = Path(job.output.path).glob("*/batch=0/date=*/part-*")
    (matched_file,) = [path for path in part_files if "trip_entries" not in path.parts]
    content = matched_file.read_bytes()
    matched_file.write_bytes(bytes(len(content)))
    next_batch_df = transaction_rows(spark, {"source_file": "B", "trip_ref": "2"})
    job = deliver(LiveTripMatching, next_batch_df, trip_rows(spark))
    matched_file.write_bytes(content)

    assert collect_sorted_rows(job.current(), "source_file", "matched") == [
        ("A", True),
        ("B", False),
    ]
    assert (
        job.current()._jdf.queryExecution().executedPlan().toString().count("FileScan")
        == 2
    )


def test_late_match_updates_all_duplicates_but_not_rows_with_null_keys(spark, deliver):
    txn_keys = [
        ("A", 1, 1),
        ("A", 1, 1),
        ("A", 2, 2),
        ("A", 2, 2),
        ("B", 1, 2),
        ("B", 1, 3),
    ]
    txn_keys += [(None, 1, 1), (None, 1, 2), ("C", None, 1)]
    txns = [
        {"source_file": name, "row_ord": n, "trip_ref": str(ref)}
        for name, n, ref in txn_keys
    ]
    deliver(
        LiveTripMatching,
        transaction_rows(spark, *txns),
        trip_rows(spark, {"trip_id": 3}),
    )
    job = deliver(
        LiveTripMatching, transaction_rows(spark), trip_rows(spark, {"trip_id": 1})
    )
    assert collect_sorted_rows(
        job.current(), "source_file", "row_ord", "trip_id", "matched"
    ) == [
        (None, 1, 1, False),
        (None, 1, 1, True),
        (None, 1, 2, False),
        *[("A", 1, 1, True)] * 2,
        *[("A", 2, 2, False)] * 2,
        ("B", 1, 2, False),
        ("B", 1, 3, True),
        ("C", None, 1, False),
        ("C", None, 1, True),
    ]


def test_folder_watcher_loads_old_and_empty_files_exactly_once(spark, tmp_path):
    folder = write_files(tmp_path / "drop [1]", build_sample_exports())

    def run_watcher(**options):
        job = FolderWatcher(spark, folder, str(tmp_path / "store"), **options)
        job.run()
        return job.store

    assert (
        run_watcher(max_files_per_load=3)
        .loaded_files()
        .select("batch")
        .distinct()
        .count()
        == 2
    )
    write_files(
        tmp_path / "drop [1]",
        {"OCR late (1)+.csv": build_plate_read_csv("Y,NB1,,90%,", "short")},
    )
    os.utime(tmp_path / "drop [1]" / "OCR late (1)+.csv", (0, 86400))
    with stopped_after_writing("ocr_reads"):
        run_watcher()
    run_watcher()
    write_files(
        tmp_path / "drop [1]",
        {"OCR empty.csv": "", ".OCR 06:00.csv": build_plate_read_csv("Y,NB1,,90%,")},
    )

    assert collect_sorted_rows(run_watcher().rows_per_file().drop("feed")) == [
        (".OCR 06:00.csv", 1, 0),
        ("OCR empty.csv", 0, 1),
        ("OCR late (1)+.csv", 1, 1),
        ("OCR_1.csv", 2, 0),
        ("Transmittal_1.csv", 1, 1),
        ("TripTxnDetail_1.csv", 3, 1),
        ("TrxnDetail_1.csv", 3, 0),
    ]
