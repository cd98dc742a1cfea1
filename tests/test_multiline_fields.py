"""Tests for quoted fields that contain line breaks, using synthetic exports."""

from __future__ import annotations

import bz2
import gzip
import random

import pytest

from laneledger.plans.reporting_run import run_reports
from laneledger.queries.exports import load_with_multiline_fields
from laneledger.rules import Rules
from laneledger.sources import exports, quoting
from laneledger.sources.drop_folder import RANGE_BYTES, DropFolder
from laneledger.sources.feeds import Feed
from tests.builders import (
    PLATE_READ_HEADER,
    TRIP_HEADER,
    collect_sorted_rows,
    write_files,
)
from tests.ranged_files import write_and_split_file

MULTILINE_RULES = Rules(multiline_fields=True)
TRIP_LINE_TEMPLATE = "{},01/01/2024 06:10:00,{},0,101,TAG,1.50,V,{}"
NOTE = f'NB "east"\r\n\n{TRIP_LINE_TEMPLATE.format(99, "SB", "AG9")}\n'
LINES = [
    TRIP_HEADER,
    TRIP_LINE_TEMPLATE.format(1, '"{}"'.format(NOTE.replace('"', '""')), "AG0"),
    TRIP_LINE_TEMPLATE.format(2, '5" NB', '"A\nG"'),
    "",
    '3,"too\nshort"',
    TRIP_LINE_TEMPLATE.format(4, "NB", '"never closed'),
    TRIP_LINE_TEMPLATE.format(5, "NB", "AG0"),
]
TEXT = "\r\n".join([*LINES, ""])


def parse_records_by_character(text: str, header_line: int) -> list[tuple]:
    records = []
    start = 0
    line_number = 1
    first_line = 1
    state = "field"
    for offset, character in enumerate(text):
        if character == '"' and line_number > header_line and state != "plain":
            state = "quote" if state == "quoted" else "quoted"
        elif state != "quoted":
            state = "field" if character in ",\n" else "plain"
        line_number += character == "\n"
        if character == "\n" and state != "quoted":
            records.append((first_line, text[start:offset].encode(), True))
            start, first_line = offset + 1, line_number
    remainder = [
        (first_line, text[start:].removesuffix("\n").encode(), state != "quoted")
    ]
    return records + remainder * (start < len(text))


@pytest.mark.parametrize("packed", [False, True])
def test_records_match_reference_parser_at_every_range_size(tmp_path, packed):
    rng = random.Random(1)
    for _ in range(120):
        text = "".join(rng.choices('"""a,,\n\n\r', k=rng.randint(0, 45)))
        content = text.encode()
        if packed:
            content = b"".join(
                bz2.compress(content[offset : offset + 9])
                for offset in range(0, len(text), 9)
            )
        for range_bytes in (300, 1000) if packed else (1, 2, 3, 7, 20, 100):
            file, splits = write_and_split_file(
                tmp_path / "export", content, range_bytes, (1, 3)
            )
            for header_line in (1, 3):
                actual = [
                    record
                    for split in splits
                    for record in quoting.iter_complete_records(
                        file.lines(split["start"], split["end"]),
                        file.lines(split["end"], file.size),
                        split["first_line"],
                        header_line in split["quoted_below"],
                        header_line,
                    )
                ]
                assert actual == parse_records_by_character(text, header_line), (
                    text,
                    range_bytes,
                )


def test_oversized_record_is_rejected_once_and_parsing_continues(monkeypatch):
    monkeypatch.setattr(quoting, "MAX_RECORD_BYTES", 5)
    lines = [b'"abc', b"def", b"ghi", b'jk"', b"next"]
    actual = list(quoting.iter_complete_records(lines, [], 2, False, 1))
    assert actual == [(2, b'"abc\ndef', False), (6, b"next", True)]


@pytest.mark.parametrize("range_bytes", [RANGE_BYTES, 16])
def test_records_and_rejects_are_not_split_or_duplicated(spark, tmp_path, range_bytes):
    file_contents = {
        "TripTxnDetail": TEXT,
        "TripTxnDetail.gz": gzip.compress(TEXT.encode()),
        "OCR": f'"A preamble with one quote\n\n\n\n{PLATE_READ_HEADER}\nY,"NB\n1",,90%,',
        "OCR empty": "",
    }
    path = write_files(tmp_path, file_contents)
    files = DropFolder(
        spark, path, rules=MULTILINE_RULES, range_bytes=range_bytes
    ).list_exports()
    records_df, rejects_df = exports.read_feed(files, Feed.TRIPS)
    expected = [(2, 1, NOTE, "AG0"), (6, 2, '5" NB', "A\nG")]
    assert collect_sorted_rows(
        records_df, "row_ord", "trip_id", "plaza", "agency"
    ) == sorted(2 * expected)
    expected = [(9, "width", LINES[4]), (11, "quote", "\r\n".join(LINES[5:]))]
    assert collect_sorted_rows(rejects_df, "row_ord", "reason", "line") == sorted(
        2 * expected
    )
    parsed_df = exports.parse_feed(files, Feed.PLATE_READS)
    assert collect_sorted_rows(parsed_df, "row_ord", "outcome", "lane") == [
        (0, "header", None),
        (6, "record", "NB\n1"),
    ]


def test_multiline_parsing_is_opt_in(spark, tmp_path):
    folder = write_files(tmp_path / "drop", {"TripTxnDetail": TEXT})
    stored_df = load_with_multiline_fields(spark, folder, str(tmp_path / "store"))
    assert collect_sorted_rows(stored_df, "row_ord", "place") == [
        (2, NOTE),
        (6, '5" NB'),
    ]
    result = run_reports(
        spark, folder, str(tmp_path / "out"), MULTILINE_RULES, feeds=[Feed.TRIPS]
    )
    assert collect_sorted_rows(
        result.reports["daily_revenue"].read(), "direction", "revenue"
    ) == [("NB", 3)]
    single_line_result = exports.read_feed(
        DropFolder(spark, folder).list_exports(), Feed.TRIPS
    )
    assert collect_sorted_rows(single_line_result.records, "trip_id") == [
        (2,),
        (4,),
        (5,),
        (99,),
    ]
