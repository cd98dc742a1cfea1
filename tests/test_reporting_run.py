"""End-to-end tests from a folder of synthetic exports to saved reports, alerts and rejects."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from laneledger.operators.periods import Period
from laneledger.plans.reporting_run import run_reports
from laneledger.queries import exports as queries
from laneledger.rules import Rules
from laneledger.runtime import shared_folder
from laneledger.sources import drop_folder
from laneledger.sources.exports import MissingFeedError, UnreadableExportError
from laneledger.sources.feeds import Feed
from tests.builders import (
    D1,
    D2,
    TRIP_HEADER,
    build_sample_exports,
    at,
    collect_sorted_rows,
    build_unsent_csv,
    write_files,
)
from tests.faults import stopped_after_writing

MORNING_RULES = Rules(trip_hours=(6, 7, 8, 9))


def without(excluded_name: str) -> dict[str, str]:
    return {
        name: text
        for name, text in build_sample_exports().items()
        if name != excluded_name
    }


def test_rerun_recovers_from_interrupted_run(spark, tmp_path):
    folder = write_files(tmp_path / "drop", build_sample_exports())
    output = tmp_path / "out [1]"
    write_files(output, {"notes.txt": "not the run's own"})
    with stopped_after_writing("reports/trips_by_day"):
        queries.report_bundle(spark, folder, str(output))
    write_files(
        output / "reports" / "trips_by_day" / "_temporary", {"part-0": "half written"}
    )

    metrics_df = (
        queries.report_bundle(spark, folder, str(output))
        .filter("value != 0")
        .drop("date")
    )
    assert collect_sorted_rows(metrics_df) == [
        ("agency_summary", None, "AG0", 1),
        ("axle_report", 6, "AVI", 1),
        ("axle_report", 6, "IMG", 1),
        ("axle_report", 6, "NB", 2),
        ("axle_report", 6, "NB_AVI_2", 1),
        ("axle_report", 6, "NB_IMG_6", 1),
        ("daily_revenue", None, "NB", 1.5),
        ("daily_revenue", None, "SB", 4),
        ("highest_fare", None, "NB", 1.5),
        ("highest_fare", None, "SB", 4),
        ("ocr_audit", None, "NB", 0.5),
        ("tag_penetration", 6, "NB", 0.5),
        ("transmittal_summary", None, "TYPE1", 1230),
        ("transmittal_summary", None, "TYPE90", 5),
        ("trip_build_rate", None, "build_rate", 0.5),
        ("trip_build_rate", None, "built", 1),
        ("trip_build_rate", None, "transactions", 2),
        ("trips_by_day", None, "101", 2),
        ("trips_by_hour", 6, "101", 1),
        ("trips_by_hour", 9, "101", 1),
        ("trips_by_payment_type", 6, "TAG", 1),
        ("trips_by_payment_type", 9, "PLATE", 1),
        ("zero_day_alerts", None, "TYPE2", 1),
    ]
    assert {path.name for path in output.iterdir()} == {
        "notes.txt",
        "reports",
        "alerts",
        "rejects",
    }
    assert not list(output.rglob("_temporary"))


def test_unmanaged_files_are_never_overwritten(spark, tmp_path):
    unmanaged_dir = tmp_path / "out" / "reports" / "ocr_audit"
    write_files(unmanaged_dir, {"signed off.txt": "approved"})
    with pytest.raises(FileExistsError, match="ocr_audit"):
        queries.ocr_report_job(
            spark,
            write_files(tmp_path / "in", build_sample_exports()),
            f"{tmp_path}/out",
        )
    assert [path.name for path in unmanaged_dir.iterdir()] == ["signed off.txt"]


def test_alerts_and_rejects_are_written_to_separate_tables(spark, tmp_path):
    output = tmp_path / "out"
    run_reports(
        spark,
        write_files(tmp_path / "drop", build_sample_exports()),
        str(output),
        MORNING_RULES,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(output / "alerts")), "feed", "start_ts", "message"
    ) == [
        (
            "Transmittal",
            at("00:00"),
            "Series TYPE2 had nothing transmitted on 2024-01-01.",
        ),
        (
            "TripTxnDetail",
            at("07:00"),
            "Series 101 had no traffic for 2 h from 2024-01-01 07:00.",
        ),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(output / "rejects")), "feed", "row_ord", "reason"
    ) == [
        ("Transmittal", 9, "number"),
        ("TripTxnDetail", 5, "number"),
        ("TrxnDetail", 4, "type"),
    ]


@pytest.mark.parametrize("feed", [Feed.TRANSMITTALS, Feed.TRIPS, Feed.TRANSACTIONS])
def test_missing_feed_fails_before_writing_output(spark, tmp_path, feed):
    folder = write_files(tmp_path / "drop", without(f"{feed}_1.csv"))
    with pytest.raises(MissingFeedError, match=f"No {feed} file"):
        run_reports(spark, folder, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_strict_mode_fails_before_writing_output(spark, tmp_path):
    folder = write_files(tmp_path / "drop", build_sample_exports())
    with pytest.raises(UnreadableExportError, match="line 9 of Transmittal_1.csv"):
        run_reports(spark, folder, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_saves_ten_reports_without_plate_reads(spark, tmp_path):
    folder = write_files(tmp_path / "drop", without("OCR_1.csv"))
    result = run_reports(spark, folder, str(tmp_path / "out"))
    assert (
        len(result.reports) == len(list((tmp_path / "out" / "reports").iterdir())) == 10
    )


def test_rerun_without_source_files_clears_ocr_audit(spark, tmp_path):
    output = str(tmp_path / "out")
    first_run_df = queries.ocr_report_job(
        spark, write_files(tmp_path / "with", build_sample_exports()), output
    )
    assert collect_sorted_rows(first_run_df) == [(D1, "NB", 2, 0.5)]
    second_run_df = queries.ocr_report_job(
        spark, write_files(tmp_path / "without", {}), output
    )
    assert second_run_df.dtypes == first_run_df.dtypes
    assert second_run_df.isEmpty()
    assert not list(tmp_path.glob("out/**/part-*"))


def test_single_feed_rerun_overwrites_only_its_own_outputs(spark, tmp_path):
    folder = write_files(tmp_path / "drop", build_sample_exports())
    output = str(tmp_path / "out")
    run_reports(
        spark, folder, output, MORNING_RULES, feeds=[Feed.TRANSMITTALS, Feed.TRIPS]
    )
    february = Period(dt.date(2024, 2, 1))
    run_reports(
        spark, folder, output, MORNING_RULES, feeds=[Feed.TRIPS], period=february
    )
    assert spark.read.parquet(f"{output}/reports/daily_revenue").isEmpty()
    assert collect_sorted_rows(spark.read.parquet(f"{output}/alerts"), "feed") == [
        ("Transmittal",)
    ]


def test_legacy_mode_reproduces_legacy_results(spark, tmp_path):
    file_contents = build_sample_exports()
    file_contents["OCR_2.csv"] = file_contents["OCR_1.csv"]
    file_contents[
        "TripTxnDetail_1.csv"
    ] += "4,01/01/2024 12:00:00,NB01,0,102,TAG,1.00,V,AG0"
    folder = write_files(tmp_path / "drop", file_contents)
    result = run_reports(
        spark, folder, str(tmp_path / "out"), legacy=True, sheet_format="parquet"
    )
    assert collect_sorted_rows(result.sheets["trip_build_rate"][0].read()) == [
        (D1, 2, 0, 0.0)
    ]
    assert collect_sorted_rows(result.sheets["ocr_audit"][0].read()) == [(D1, 1.0)]
    assert collect_sorted_rows(result.alerts[Feed.TRIPS].read()) == [
        ("zero_run", "102", None, None, None, "Series 102 had no traffic.")
    ]


def test_rerun_removes_stale_output(spark, tmp_path):
    output = tmp_path / "out"
    run_reports(
        spark,
        write_files(tmp_path / "first", build_sample_exports()),
        str(output),
        sheet_format="csv",
    )
    assert list(output.glob("sheets/tag_penetration/month=2024-01/part-*"))

    file_contents = {
        name: text.replace("4.00", "7.00")
        for name, text in without("OCR_1.csv").items()
    }
    result = run_reports(
        spark, write_files(tmp_path / "second", file_contents), str(output)
    )
    data_dirs = {
        part_file.parent.relative_to(output).parts
        for part_file in output.rglob("part-*")
    }
    assert {path_parts[0] for path_parts in data_dirs} == {
        "reports",
        "alerts",
        "rejects",
    }
    assert (
        sum(path_parts[0] == "reports" for path_parts in data_dirs)
        == len(result.reports)
        == 10
    )
    assert collect_sorted_rows(result.reports["daily_revenue"].read(), "revenue") == [
        (1.5,),
        (7,),
    ]


def test_run_leaves_no_temporary_copy_of_input(spark, tmp_path):
    def get_temp_file_sizes() -> dict[Path, int]:
        return {
            path: path.stat().st_size
            for path in Path(shared_folder(spark)).rglob("part-*")
        }

    lines = [
        f"{n**3},01/01/2024 06:10:00,NB01,0,101,TAG,1.50,V,AG0"
        for n in range(1, 100_001)
    ]
    folder = write_files(
        tmp_path / "drop", {"TripTxnDetail": "\n".join([TRIP_HEADER, *lines])}
    )
    existing_files = get_temp_file_sizes()
    metrics_df = queries.trip_report_job(spark, folder, str(tmp_path / "out"))
    assert collect_sorted_rows(
        metrics_df.filter("report = 'trips_by_day'"), "value"
    ) == [(100_000,)]
    assert (
        sum(
            size
            for path, size in get_temp_file_sizes().items()
            if path not in existing_files
        )
        < 20_000
    )


@pytest.mark.parametrize("strict", [False, True])
def test_reads_each_file_once_and_cleans_up_checkpoints(
    spark, tmp_path, monkeypatch, strict
):
    read_log, original_read_pieces, file_contents = (
        tmp_path / "reads",
        drop_folder._read_pieces,
        build_sample_exports(),
    )

    def spy_read_pieces(row, file):
        with open(read_log, "a") as log_file:
            log_file.write(row["source_file"] + "\n")
        return original_read_pieces(row, file)

    replacements = (
        {"12.0": "12", "waived": "0", "NB01,,2": "NB01,AVI,2"} if strict else {}
    )
    for invalid, valid in replacements.items():
        file_contents = {
            name: text.replace(invalid, valid) for name, text in file_contents.items()
        }
    monkeypatch.setattr(drop_folder, "_read_pieces", spy_read_pieces)
    existing_checkpoints = set(Path(shared_folder(spark)).rglob("rdd-*"))
    run_reports(
        spark,
        write_files(tmp_path / "drop", file_contents),
        str(tmp_path / "out"),
        strict=strict,
    )
    assert sorted(read_log.read_text().splitlines()) == sorted(file_contents)
    assert set(Path(shared_folder(spark)).rglob("rdd-*")) <= existing_checkpoints


def test_rejects_bypass_deduplication_and_period_filter(spark, tmp_path):
    line_template = "7,{}/01/2024 06:10:00,NB01,0,101,TAG,{},V,AG0"
    lines = [
        TRIP_HEADER,
        *[line_template.format("05", "waived")] * 2,
        line_template.format("01", "2.00"),
    ]
    folder = write_files(tmp_path / "drop", {"TripTxnDetail": "\n".join(lines)})
    result = run_reports(
        spark, folder, str(tmp_path / "out"), feeds=[Feed.TRIPS], period=Period(D1)
    )
    assert collect_sorted_rows(result.reports["daily_revenue"].read()) == [
        (D1, "NB", 2)
    ]
    rejects_df = result.rejects[Feed.TRIPS].read()
    assert collect_sorted_rows(rejects_df, "row_ord", "line") == [
        (2, lines[1]),
        (3, lines[2]),
    ]


def test_single_feed_jobs_return_saved_reports(spark, tmp_path):
    folder = write_files(tmp_path / "drop", build_sample_exports())
    transmittal_report_df = queries.transmittal_report_job(spark, folder)
    assert collect_sorted_rows(
        transmittal_report_df.filter("total > 0 OR zero_alert")
    ) == [
        (D1, "TYPE1", 1230, False),
        (D1, "TYPE2", 0, True),
        (D1, "TYPE90", 5, False),
    ]
    trip_report_df = queries.trip_report_job(
        spark, folder, rules=Rules(trip_filter_codes=(71,))
    )
    assert collect_sorted_rows(trip_report_df) == [
        ("daily_revenue", D1, None, "SB", 4),
        ("highest_fare", D1, None, "SB", 4),
        ("trips_by_day", D1, None, "101", 1),
        ("trips_by_hour", D1, 9, "101", 1),
        ("trips_by_payment_type", D1, 9, "PLATE", 1),
    ]
    assert collect_sorted_rows(
        queries.transaction_report_job(spark, folder).drop("date")
    ) == [
        ("axle_report", 6, "AVI", 1),
        ("axle_report", 6, "IMG", 1),
        ("axle_report", 6, "NB", 2),
        ("axle_report", 6, "NB_AVI_2", 1),
        ("axle_report", 6, "NB_IMG_6", 1),
        ("tag_penetration", 6, "NB", 0.5),
        ("trip_build_rate", None, "build_rate", 0.5),
        ("trip_build_rate", None, "built", 1),
        ("trip_build_rate", None, "transactions", 2),
    ]


def test_unsent_job_summarizes_exports_and_alerts_on_monitored_types(spark, tmp_path):
    valid_lines = [
        '"1,200",01/01/2024,500,A',
        "3,01/01/2024,500,B",
        "0,01/01/2024,505,A",
        "9,01/02/2024,7,A",
    ]
    invalid_lines = ["##,01/02/2024,505,A", "1,02/30/2024,500,A", "1212,Total,,"]
    folder = write_files(
        tmp_path / "drop",
        {"Unsent.csv": build_unsent_csv(*valid_lines, *invalid_lines), "Unsent 2": ""},
    )
    assert collect_sorted_rows(
        queries.unsent_report_job(spark, folder, str(tmp_path / "out"))
    ) == [
        (None, 500, 0, 1, 0, False),
        (D1, 500, 2, 0, 1203, True),
        (D1, 505, 1, 0, 0, False),
        (D2, 7, 1, 0, 9, False),
        (D2, 505, 0, 1, 0, False),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "alerts")), "message"
    ) == [("Series 500 had transactions that were not sent onward on 2024-01-01.",)]
    rejects_df = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    assert collect_sorted_rows(rejects_df, "reason") == [
        ("header",),
        ("number",),
        ("time",),
    ]
