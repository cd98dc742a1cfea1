"""Tests for the CLI and rules file parsing, using synthetic exports."""

from __future__ import annotations

import pytest

from laneledger.cli import main
from laneledger.queries.transmittals import UNSENT_RECONCILIATION_SQL
from laneledger.rules import Rules
from tests.builders import (
    D1,
    D3,
    build_sample_exports,
    build_outlier_days_df,
    build_plate_read_csv,
    collect_sorted_rows,
    build_unsent_csv,
    write_files,
)
from tests.comparison import assert_matches_sql


@pytest.fixture
def folder(spark, tmp_path) -> str:
    return write_files(tmp_path / "drop", build_sample_exports())


def test_report_reads_rules_from_file(folder, tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("ocr_threshold = 80")
    options = [
        "--feed",
        "OCR",
        "--sheets",
        "csv",
        "--rules",
        str(tmp_path / "rules.toml"),
    ]
    assert main(["report", folder, str(tmp_path / "out"), *options]) == 0
    assert "1 reports, 0 alerts, 0 rejects" in capsys.readouterr().out
    (sheet_path,) = tmp_path.glob("out/sheets/ocr_audit/*.csv")
    assert sheet_path.read_text() == "date,NB\n2024-01-01,1.0\n"


def test_close_builds_month_end_report_from_loaded_exports(
    spark, folder, tmp_path, capsys
):
    store_dir = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")
    write_files(
        tmp_path / "drop",
        {"Unsent": build_unsent_csv("4,01/01/2024,505,A", "4,01/03/2024,500,A")},
    )
    assert main(["watch", folder, store_dir]) == main(["load", folder, store_dir]) == 0
    assert "0 new files" in capsys.readouterr().out

    build_outlier_days_df(spark, D3).write.parquet(f"{store_dir}/outlier_days.parquet")
    assert (
        main(
            [
                "close",
                store_dir,
                output_dir,
                "--month",
                "2024-01",
                "--outlier-day",
                "2024-01-02",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "OCR: 28 missing_date alerts" in stdout
    assert "Unsent: 1 unsent alerts" in stdout
    summary_df = spark.read.parquet(f"{output_dir}/2024-01/summary")
    assert collect_sorted_rows(summary_df)[0] == ("ALL", 2, 5.5, 4, 2, 0.5, 0.5, 0.5)


def test_status_shows_pending_files_and_ambiguous_dates(spark, tmp_path, capsys):
    drop_dir = write_files(
        tmp_path / "drop", {"OCR": build_plate_read_csv('Y,"NB\n1",1/3/24 8:05,90%,')}
    )
    store_dir = str(tmp_path / "store")
    options = ["--wait-until-settled", "--infer-time-layouts", "--multiline-fields"]
    for _ in range(2):
        assert (
            main(["load", drop_dir, store_dir, *options])
            == main(["status", store_dir])
            == 0
        )
    assert capsys.readouterr().out.splitlines() == [
        f"{store_dir}: 0 new files",
        "OCR: 1 files pending, 0 rows, 0 rejects",
        f"{store_dir}: 1 new files",
        "OCR: 1 files stored, 1 rows, 0 rejects",
        "OCR: read as M/d/yy H:mm, but the day could come first",
    ]


def test_runs_catalog_query_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["query", awkward_dir, str(tmp_path), "unsent_reconciliation"]) == 0
    result_df = spark.read.parquet(str(tmp_path / "results" / "unsent_reconciliation"))
    assert_matches_sql(result_df, UNSENT_RECONCILIATION_SQL, awkward_dir)
    assert (tmp_path / "rejects" / "feed=Unsent").is_dir()

    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert (
        "lane_silence_gaps\n    Each time that a single lane" in capsys.readouterr().out
    )


def test_set_option_overrides_query_parameters(spark, awkward_dir, tmp_path, capsys):
    command = ["query", awkward_dir, str(tmp_path), "month_end_report", "--set"]
    assert main([*command, "month=2024-02"]) == 0
    assert [path.name for path in (tmp_path / "month_end").iterdir()] == [
        "month=2024-02"
    ]
    for invalid_setting in ("month=soon", "floor=0.5"):
        with pytest.raises(SystemExit):
            main([*command, invalid_setting])
        assert f"doesn't take '{invalid_setting}'" in capsys.readouterr().err


def test_store_queries_reflect_rules_withdrawals_and_unsent_report(
    spark, folder, tmp_path
):
    store_dir = str(tmp_path / "store")
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text("trip_filter_codes = [71]")
    write_files(
        tmp_path / "drop",
        {"TripTxnDetail_2.csv": build_sample_exports()["TripTxnDetail_1.csv"]},
    )
    unsent_dir = write_files(
        tmp_path / "unsent", {"Unsent": build_unsent_csv("4,01/03/2024,500,A")}
    )
    assert (
        main(["load", folder, store_dir])
        == main(["unsent", unsent_dir, store_dir])
        == 0
    )
    assert main(["withdraw", store_dir, "OCR_1.csv", "--copies-in", folder]) == 0

    def run_query(name):
        assert (
            main(["query", store_dir, str(tmp_path), name, "--rules", str(rules_path)])
            == 0
        )
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / "results" / name)))

    assert run_query("daily_revenue") == [(D1, "SB", 4)]
    assert run_query("ocr_audit") == []
    assert run_query("unsent_reconciliation") == [(D3, 500, 4, True)]


def test_headers_command_reports_missing_columns(folder, tmp_path, capsys):
    write_files(
        tmp_path / "drop", {"TripTxnDetail_2": "Trip ID,Entry Time,Plaza,Fare,St,AG"}
    )
    assert main(["headers", folder]) == 0
    assert "lacking Filtertype|TripDefID|Pmnt Type" in capsys.readouterr().out


def test_missing_or_unreadable_input_exits_with_error_message(folder, tmp_path, capsys):
    missing_dir = str(tmp_path / "nowhere")
    output_dir = str(tmp_path / "out")
    for args, message in [
        (["report", missing_dir, output_dir], "There is no folder"),
        (["report", folder, output_dir, "--strict"], "Transmittal_1.csv"),
        (["query", missing_dir, output_dir, "daily_revenue"], "There is no table"),
        (
            ["close", missing_dir, output_dir, "--month", "2024-01"],
            "Nothing has been loaded",
        ),
    ]:
        assert main(args) == 1
        assert message in capsys.readouterr().err


def test_rules_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "rules.toml").write_text(
        'directions = ["IN", "OUT"]\ntolling_hours = [4, 20]'
    )
    expected = Rules(directions=("IN", "OUT"), tolling_hours=(4, 20))
    assert Rules.from_toml(tmp_path / "rules.toml") == expected


@pytest.mark.parametrize(
    "line",
    [
        "ocr_treshold = 80",
        'transmittal_types = ["TYPE7"]',
        'monitored_types = ["TYPE93"]',
        "min_zero_run = 0",
        'directions = "NB"',
        'ocr_threshold = "high"',
        "tolling_hours = [5]",
        'trip_filter_codes = ["71"]',
    ],
)
def test_rejects_invalid_rules(tmp_path, line):
    (tmp_path / "rules.toml").write_text(line)
    with pytest.raises(ValueError):
        Rules.from_toml(tmp_path / "rules.toml")
