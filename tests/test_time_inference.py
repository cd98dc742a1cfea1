"""Tests for per-file timestamp format inference, using synthetic exports."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from laneledger.functions import parsing
from laneledger.plans.loading import FeedStore
from laneledger.plans.reporting_run import run_reports
from laneledger.queries.exports import load_with_inferred_times
from laneledger.rules import Rules
from laneledger.sources import exports
from laneledger.sources.drop_folder import DropFolder
from laneledger.sources.feeds import Feed, get_file_layout
from laneledger.sources.time_votes import detect_time_layouts
from tests.builders import (
    build_plate_read_csv,
    collect_sorted_rows,
    table,
    build_transmittal_csv,
    write_files,
)

TIME_INFERENCE_RULES = Rules(infer_time_layouts=True)
# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000
TIMES = [
    dt.datetime(2024, 3, 10, 2, 30),
    dt.datetime(2024, 5, 31),
    dt.datetime(2024, 6, 1, 12, 5),
]
# Maps the strftime format used to write a file to the expected inferred format.
STRFTIME_TO_SPARK_FORMATS = {
    "%m/%d/%Y %H:%M:%S": "M/d/yyyy H:mm:ss",
    "%d/%m/%Y %H:%M:%S": "d/M/yyyy H:mm:ss",
    "%Y-%m-%d %H:%M:%S.%f": "yyyy-M-d H:mm:ss.S",
    "%Y/%m/%dT%H:%M": "yyyy/M/dTH:mm",
    "%m/%d/%y %I:%M:%S %p": "M/d/yy h:mm:ss a",
    "%d.%m.%y %I:%M%p": "d.M.yy h:mma",
    "%d-%b-%Y %H:%M:%S": "d-MMM-yyyy H:mm:ss",
    "%B %d, %Y %H:%M": "MMM d, yyyy H:mm",
}


def run_time_inference(
    spark, tmp_path, values_by_file: dict[object, list[str]], **options
):
    """Write trip files and return their inferred formats and each row's timestamp (or outcome if null)."""
    file_contents = {
        f"TripTxnDetail {name}": "\n".join(
            ["Entry Time,Fare", *[f'"{time}",1' for time in times]]
        )
        for name, times in values_by_file.items()
    }
    files = DropFolder(
        spark, write_files(tmp_path, file_contents), **options
    ).list_exports()
    formats_df = exports.inferred_time_layouts(files, Feed.TRIPS, TIME_INFERENCE_RULES)
    parsed_df = exports.parse_feed(files, Feed.TRIPS, TIME_INFERENCE_RULES, formats_df)
    rows = collect_sorted_rows(
        parsed_df, "source_file", "row_ord", "entry_time", "outcome"
    )
    return [row[1:] for row in collect_sorted_rows(formats_df)], [
        time or outcome for *_, time, outcome in rows
    ]


def test_formats_are_inferred_per_file_and_usable_as_explicit_formats(spark, tmp_path):
    values_by_file = {
        n: [f"{time:{fmt}}" for time in TIMES]
        for n, fmt in enumerate(STRFTIME_TO_SPARK_FORMATS)
    }
    formats, times = run_time_inference(spark, tmp_path, values_by_file)
    assert formats == [(fmt, 3, False) for fmt in STRFTIME_TO_SPARK_FORMATS.values()]
    assert times == TIMES * len(STRFTIME_TO_SPARK_FORMATS)

    raw_df = table(
        spark,
        ", ".join(f"text{n} string" for n in values_by_file),
        zip(*values_by_file.values()),
    )
    parse_exprs = [
        parsing.parse_time(f"text{n}", fmt)
        for n, fmt in enumerate(STRFTIME_TO_SPARK_FORMATS.values())
    ]
    assert collect_sorted_rows(raw_df.selectExpr(*parse_exprs)) == [
        (time,) * len(STRFTIME_TO_SPARK_FORMATS) for time in TIMES
    ]


def test_format_voting_handles_ties_and_invalid_values(spark, tmp_path):
    def build_ts(month: int, day: int, *time_parts: int) -> dt.datetime:
        return dt.datetime(2024, month, day, *time_parts)

    cases = [
        (
            {"01/03/2024": build_ts(1, 3), "3/3/2024": build_ts(3, 3)},
            ("M/d/yyyy", 2, True),
        ),
        (
            {"03/03/2024": build_ts(3, 3), "": "record", "soon": "time"},
            ("M/d/yyyy", 1, False),
        ),
        ({"13/01/2024": "time", "01/13/2024": build_ts(1, 13)}, ("M/d/yyyy", 1, True)),
        (
            {
                "1/3/24": build_ts(3, 1),
                "29/02/24": build_ts(2, 29),
                "30/02/24": "time",
                "1/3/2024": "time",
            },
            ("d/M/yy", 2, False),
        ),
        (
            {
                "1-MAR-24 12:05:09.25 am": build_ts(3, 1, 0, 5, 9, 250_000),
                "1-Mar-24 13:05:09.2 PM": "time",
            },
            ("d-MMM-yy h:mm:ss.S a", 1, False),
        ),
        (
            dict.fromkeys(
                ["1/1/2024 24:00", "1/1/2024 1:00:60", "1/1/0000", "1-Mrz-24"], "time"
            ),
            (None, 0, False),
        ),
    ]
    formats, times = run_time_inference(
        spark, tmp_path, {n: [*values] for n, (values, _) in enumerate(cases)}
    )
    assert formats == [expected_format for _, expected_format in cases]
    assert times == [time for values, _ in cases for time in values.values()]


def test_empty_duplicate_and_boundary_values(spark, tmp_path):
    valid_values = {
        "2/29/24 12:00:00.9999999 AM": dt.datetime(2024, 2, 29, 0, 0, 0, 999_999),
        "12/31/00 12:5:9.5 pm": dt.datetime(2000, 12, 31, 12, 5, 9, 500_000),
    }
    invalid_times = [
        "0:00:00.0 AM",
        "13:00:00.0 PM",
        "1:00:00.0123456789 AM",
        "1:00:00.0 AM;",
    ]
    invalid_dates = [
        "2/29/23",
        "0/1/24",
        "1/0/24",
        "1/Tue/24",
        "001/1/24",
        "1/1/024",
        " 1/1/24",
    ]
    invalid_values = [
        ";;;;",
        *[f"1/1/24 {t}" for t in invalid_times],
        *[f"{d} 1:00:00.0 AM" for d in invalid_dates],
    ]
    year_first = ["0001-1-1", "1582-10-10", "2024-1-001", "2024-1-1 ", "June-1-1"]
    values_by_file = {
        0: [*valid_values, *valid_values, "", *invalid_values],
        1: ["", ""],
        2: [],
        3: year_first,
    }
    formats, times = run_time_inference(spark, tmp_path, values_by_file)
    undetected_formats = [(None, 0, False)] * 2
    assert formats == [
        ("M/d/yy h:mm:ss.S a", 4, False),
        *undetected_formats,
        ("yyyy-M-d", 2, False),
    ]
    assert times == [
        *[*valid_values.values()] * 2,
        "record",
        *["time"] * len(invalid_values),
        *["record"] * 2,
        dt.datetime(1, 1, 1),
        dt.datetime(1582, 10, 10),
        *["time"] * 3,
    ]


@pytest.mark.parametrize("feed", [Feed.TRIPS, Feed.TRANSACTIONS, Feed.PLATE_READS])
def test_timestamp_regex_runs_once_and_codegen_stays_within_jit_limit(
    spark, tmp_path, set_conf, feed
):
    set_conf("spark.sql.adaptive.enabled", False)
    files = DropFolder(spark, write_files(tmp_path, {feed.value: ""})).list_exports()
    layout = get_file_layout(feed, TIME_INFERENCE_RULES)
    detected_formats_df = detect_time_layouts(
        exports.read_raw_fields(files, layout), layout.dated_by
    )
    selected_formats_df = table(
        spark, "source_file string, time_layout string", [(feed.value, "M/d/yy")]
    )
    for df in (
        detected_formats_df,
        *exports.read_feed(files, feed, TIME_INFERENCE_RULES, selected_formats_df),
    ):
        execution = df._jdf.queryExecution()
        assert execution.executedPlan().toString().count("[AaPp][Mm]") == 1
        generated_code = spark._jvm.PythonSQLUtils.explainString(execution, "codegen")
        method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))
        assert max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def test_single_value_in_last_byte_range_determines_format_for_whole_file(
    spark, tmp_path
):
    values = ["1/3/2024"] * 999 + ["13/3/2024"]
    formats, times = run_time_inference(spark, tmp_path, {0: values}, range_bytes=900)
    assert formats == [("d/M/yyyy", 1000, False)]
    assert {time.month for time in times} == {3}


def test_load_saves_formats_and_includes_footers_in_inference(spark, tmp_path):
    footer = {"Trx Date": "13/03/2024", "Plaza": ""}
    file_contents = {
        "Transmittal": build_transmittal_csv({"Trx Date": "01/03/2024"}, footer),
        "OCR": build_plate_read_csv(
            "Y,NB1,01/03/2024 08:05,90%,", "Y,NB1,13/03/2024 08:05,too,wide,"
        ),
    }
    folder = write_files(tmp_path / "drop", file_contents)
    store_path = str(tmp_path / "store")
    assert collect_sorted_rows(
        load_with_inferred_times(spark, folder, store_path).drop("source_file")
    ) == [
        ("OCR", 6, dt.datetime(2024, 1, 3, 8, 5), True),
        ("Transmittal", 8, dt.datetime(2024, 3, 1), False),
    ]
    assert collect_sorted_rows(
        FeedStore(spark, store_path).time_layouts().drop("source_file")
    ) == [
        ("OCR", "M/d/yyyy H:mm", 1, True),
        ("Transmittal", "d/M/yyyy", 2, False),
    ]


def test_reports_infer_formats_only_when_enabled(spark, tmp_path):
    folder = write_files(
        tmp_path / "drop", {"OCR": build_plate_read_csv("Y,NB1,2024-03-01 08:05,90%,")}
    )
    options = {"output_folder": str(tmp_path / "out"), "feeds": [Feed.PLATE_READS]}
    saved = run_reports(spark, folder, rules=TIME_INFERENCE_RULES, **options)
    assert collect_sorted_rows(saved.reports["ocr_audit"].read(), "date") == [
        (dt.date(2024, 3, 1),)
    ]
    formats_df = saved.time_layouts[Feed.PLATE_READS].read()
    assert collect_sorted_rows(formats_df) == [("OCR", "yyyy-M-d H:mm", 1, False)]
    assert run_reports(spark, folder, **options).reports["ocr_audit"].read().isEmpty()
    assert not list(tmp_path.glob("out/time_layouts/**/part-*"))
