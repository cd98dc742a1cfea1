"""Tests for reading exports from a drop folder, using synthetic valid and corrupt files."""

from __future__ import annotations

import bz2
import datetime as dt
import gzip
import lzma
import os
from decimal import Decimal

import pytest

from laneledger.queries import exports as queries
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.sources import exports, inventory
from laneledger.sources.drop_folder import RANGE_BYTES, DropFolder
from laneledger.sources.feeds import Feed
from tests.builders import (
    D1,
    PLATE_READ_HEADER,
    TRANSACTION_HEADER,
    TRIP_HEADER,
    build_sample_exports,
    at,
    build_plate_read_csv,
    collect_sorted_rows,
    transmittal_columns,
    build_transmittal_csv,
    write_files,
    zipped,
)

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
TRIP_LINE = "1,01/01/2024 06:10:00,NB01,0,101,TAG,1.50,V,AG0"
TRIP_VALUES = (1, at("06:10"), "NB01", 0, 101, "TAG", Decimal("1.50"), "V", "AG0")


@pytest.fixture(params=[RANGE_BYTES, 50], ids=["read whole", "read in ranges"])
def folder_with(request, spark, tmp_path):
    """Return a helper that writes and lists files, with byte ranges above and below line length."""

    def write_and_list(contents, rules=DEFAULT_RULES):
        path = write_files(tmp_path / "drop [new]", contents)
        return DropFolder(
            spark, path, rules=rules, range_bytes=request.param
        ).list_exports()

    return write_and_list


def test_parsing_ignores_column_order_quoting_and_line_endings(folder_with):
    def reverse_fields(line):
        return ",".join(reversed(line.split(",")))

    def quote_fields(line):
        return ",".join(f'"{field}"' for field in line.split(","))

    files = folder_with(
        {
            "a TripTxnDetail.csv": f"{TRIP_HEADER}\n{TRIP_LINE}",
            "b TripTxnDetail.txt": (
                f"{BYTE_ORDER_MARK}{quote_fields(TRIP_HEADER)}\r\n\r\n{quote_fields(TRIP_LINE)}\r\n"
            ),
            "c TripTxnDetail": f'Note,{reverse_fields(TRIP_HEADER)},Fare\n"a, b",{reverse_fields(TRIP_LINE)},9\n',
        }
    )
    records, rejects = exports.read_feed(files, Feed.TRIPS)
    assert collect_sorted_rows(
        records, "source_file", "received_at"
    ) == collect_sorted_rows(files.files().drop("form"))
    assert collect_sorted_rows(records.drop("received_at")) == [
        ("a TripTxnDetail.csv", 2, *TRIP_VALUES),
        ("b TripTxnDetail.txt", 3, *TRIP_VALUES),
        ("c TripTxnDetail", 2, *TRIP_VALUES),
    ]
    assert rejects.isEmpty()


def test_missing_columns_and_empty_fields_are_null_and_strings_are_not_trimmed(
    folder_with,
):
    files = folder_with(
        {"TripTxnDetail": 'Plaza,St,Fare,trip id\n NB ,"",,5\nnull, ,,6'}
    )
    records = exports.read_feed(files, Feed.TRIPS).records
    assert collect_sorted_rows(records, "plaza", "tag_status", "fare", "trip_id") == [
        (" NB ", None, None, None),
        ("null", " ", None, None),
    ]


def test_invalid_utf8_bytes_become_replacement_characters(folder_with, tmp_path):
    folder_with({})
    text = "Trip ID,Pmnt Type,Fare\r\n1,Crédit,2.00\r\n2,Péagé,1.00\r\n"
    (tmp_path / "drop [new]" / "TripTxnDetail").write_bytes(text.encode("latin-1"))
    records = exports.read_feed(folder_with({}), Feed.TRIPS).records
    replacement = "\N{REPLACEMENT CHARACTER}"
    assert collect_sorted_rows(records, "payment_type", "fare") == [
        (f"Cr{replacement}dit", 2),
        (f"P{replacement}ag{replacement}", 1),
    ]


def test_malformed_lines_are_rejected_with_first_validation_error(folder_with):
    lines = [
        "1,01/01/2024 06:00:00,1,NB01,AVI,2,7,",
        "1,2,3",
        "void,02/30/2024 06:00:00,1,NB01,AVI,2,7,",
        "2,01/01/2024 06:00:00,1,NB01,AVI,9999999999,7,",
        "End of report,soon,,,,,,",
        TRANSACTION_HEADER,
        " ",
    ]
    files = folder_with({"TrxnDetail": "\r\n".join([TRANSACTION_HEADER, *lines])})
    records, rejects = exports.read_feed(files, Feed.TRANSACTIONS)
    assert collect_sorted_rows(records, "row_ord") == [(2,)]
    assert collect_sorted_rows(rejects, "row_ord", "reason", "field", "line") == [
        (3, "width", None, lines[1]),
        (4, "time", "trx_time", lines[2]),
        (5, "number", "fwd_axles", lines[3]),
        (7, "time", "trx_time", lines[5]),
        (8, "width", None, " "),
    ]


def test_headerless_files_are_rejected_but_appear_in_inventory(folder_with):
    read_line = "Y,NB1,01/01/2024 06:00:00,95%,"
    files = folder_with(
        {
            "OCR empty": "",
            "OCR short": "one\ntwo\n",
            "OCR blank header": f"\n\n\n\n\r\n{PLATE_READ_HEADER}\n{read_line}",
            "OCR header only": build_plate_read_csv(),
            "OCR sound": build_plate_read_csv(read_line, "", read_line, ""),
        }
    )
    records, rejects = exports.read_feed(files, Feed.PLATE_READS)
    assert collect_sorted_rows(records, "source_file", "row_ord") == [
        ("OCR sound", 6),
        ("OCR sound", 8),
    ]
    assert collect_sorted_rows(rejects) == [
        (name, 0, "header", None, None)
        for name in ("OCR blank header", "OCR empty", "OCR short")
    ]
    assert collect_sorted_rows(inventory.build_file_inventory(files).drop("feed")) == [
        ("OCR blank header", None, 2, 7),
        ("OCR empty", None, 0, None),
        ("OCR header only", 5, 0, None),
        ("OCR short", None, 0, None),
        ("OCR sound", 5, 2, 8),
    ]


def test_listing_matches_exact_feed_token_and_preserves_file_names(
    folder_with, tmp_path
):
    text = f"{TRIP_HEADER}\n{TRIP_LINE}"
    names = [
        ".TripTxnDetail.part",
        "TripTxnDetail 06:10 OCR.csv",
        "_TripTxnDetail_b.csv",
    ]
    names.append("é+%20 #[1] {a} ${b} it's \\ TripTxnDetail (2).CSV")
    for subfolder in ("old", "day=1", "TripTxnDetail archive"):
        write_files(tmp_path / "drop [new]" / subfolder, {"TripTxnDetail.csv": text})
    # This symlink loop would fail the listing if it recursed into the subfolder.
    (tmp_path / "drop [new]" / "old" / "loop").symlink_to("loop")
    files = folder_with(dict.fromkeys([*names, "triptxndetail.csv"], text))

    listed_files = collect_sorted_rows(
        inventory.build_file_inventory(files), "feed", "source_file"
    )
    assert listed_files == [
        ("OCR", names[1]),
        *[("TripTxnDetail", name) for name in names],
    ]
    assert collect_sorted_rows(
        exports.read_feed(files, Feed.TRIPS).records, "source_file"
    ) == [*zip(names)]
    complete_files = folder_with({}, Rules(unfinished_prefixes=(".", "_"))).files()
    assert collect_sorted_rows(complete_files, "source_file") == [*zip(names[1::2])]


def test_detects_compression_from_content_and_rejects_only_corrupt_files(folder_with):
    text = "\n".join(
        [TRIP_HEADER, *[f"{number}{TRIP_LINE[1:]}" for number in range(2, 30)]]
    ).encode()
    compressors = {
        "gzip": gzip.compress,
        "bzip2": bz2.compress,
        "xz": lzma.compress,
        "zip": zipped,
    }
    valid = {codec: compress(text) for codec, compress in compressors.items()} | {
        "plain": text
    }
    corrupt = [valid[codec][:-3] for codec in compressors] + [
        valid[codec][:12] for codec in compressors
    ]
    corrupt += [
        valid[codec][:60] + bytes(20) + valid[codec][80:] for codec in compressors
    ]
    corrupt += [zipped(text, text), zipped()]
    invalid_files = {
        f"TripTxnDetail {number:02}.csv": content
        for number, content in enumerate(corrupt)
    }
    files = folder_with(
        {f"TripTxnDetail {codec}.gz": valid[codec] for codec in valid} | invalid_files
    )

    records, rejects = exports.read_feed(files, Feed.TRIPS)
    assert collect_sorted_rows(records, "source_file", "row_ord", "trip_id") == [
        (f"TripTxnDetail {codec}.gz", line, line)
        for codec in sorted(valid)
        for line in range(2, 30)
    ]
    assert collect_sorted_rows(rejects) == [
        (name, 0, "damaged", None, None) for name in invalid_files
    ]
    assert collect_sorted_rows(
        files.files().filter("endswith(source_file, 'gz')"), "form"
    ) == sorted(zip(valid))
    with pytest.raises(ValueError, match="TripTxnDetail 00.csv: damaged file"):
        exports.require_no_rejects(rejects)


def test_timestamp_formats_are_configured_per_feed(folder_with):
    timestamps = ["3/1/2024 6:05:00 PM", "2024-03-01T00:05:09", "03/01/2024 06:05:00"]
    files = folder_with(
        {
            "TripTxnDetail": "\n".join(["Entry Time", *timestamps]),
            "OCR": build_plate_read_csv(*[f"Y,NB1,{ts},90%," for ts in timestamps]),
        }
    )
    rules = Rules(trip_time_layouts=("M/d/yyyy h:mm:ss a", "yyyy-MM-ddTHH:mm:ss"))
    trips = exports.read_feed(files, Feed.TRIPS, rules).records
    assert collect_sorted_rows(trips, "row_ord", "entry_time") == [
        (2, dt.datetime(2024, 3, 1, 18, 5)),
        (3, dt.datetime(2024, 3, 1, 0, 5, 9)),
    ]
    assert collect_sorted_rows(
        exports.read_feed(files, Feed.PLATE_READS, rules).records, "row_ord"
    ) == [(8,)]


def test_read_feed_ignores_files_added_after_listing(folder_with):
    files = folder_with({"TripTxnDetail a": f"{TRIP_HEADER}\n{TRIP_LINE}"})
    folder_with({"TripTxnDetail b": f"{TRIP_HEADER}\n{TRIP_LINE}\nshort"})
    records, rejects = exports.read_feed(files, Feed.TRIPS)
    assert collect_sorted_rows(records, "source_file") == [("TripTxnDetail a",)]
    assert rejects.isEmpty()


def test_large_file_is_split_across_partitions_with_correct_line_numbers(
    spark, tmp_path
):
    line_numbers = range(2, 6000)
    lines = [
        "" if number % 50 == 0 else f"{number}{TRIP_LINE[1:]}"
        for number in line_numbers
    ]
    contents = {
        "TripTxnDetail large": "\r\n".join([TRIP_HEADER, *lines]),
        "TripTxnDetail small": f"{TRIP_HEADER}\n2{TRIP_LINE[1:]}",
    }
    files = DropFolder(
        spark, write_files(tmp_path, contents), range_bytes=20_000
    ).list_exports()
    records = exports.read_feed(files, Feed.TRIPS).records

    expected = [(2, 2)] + [(number, number) for number in line_numbers if number % 50]
    assert collect_sorted_rows(records, "row_ord", "trip_id") == expected
    partition_counts = (
        records.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts.collect()) < len(expected) / 4


def test_duplicate_column_names_are_resolved_within_their_band(folder_with):
    counts = {"TOTAL Accept": "99", "TYPE1 Accept": '"1,200"', "TYPE2 Prev Accept": "3"}
    default_columns = transmittal_columns()
    bands = [band for band, _ in DEFAULT_RULES.transmittal_bands]
    reversed_within_bands = sorted(
        reversed(default_columns), key=lambda column: bands.index(column[0])
    )
    files = folder_with(
        {
            "Transmittal a": build_transmittal_csv(counts),
            "Transmittal b": build_transmittal_csv(
                counts, columns=reversed_within_bands
            ),
        }
    )
    records = exports.read_feed(files, Feed.TRANSMITTALS).records
    columns = (
        "trx_date",
        "type1_accept",
        "type1_prev_accept",
        "type2_accept",
        "type2_prev_accept",
    )
    assert collect_sorted_rows(records, *columns) == [(D1, 1200, 0, 0, 3)] * 2


def test_prev_accept_column_is_optional_and_accept_is_required(folder_with):
    def replace_with_spare(column):
        return [(c[0], "Spare") if c == column else c for c in transmittal_columns()]

    row = {"TYPE2 Spare": "4"}
    files = folder_with(
        {
            "Transmittal a": build_transmittal_csv(
                row, columns=replace_with_spare(("TYPE2", "Prev Accept"))
            ),
            "Transmittal b": build_transmittal_csv(
                row, columns=replace_with_spare(("TYPE2", "Accept"))
            ),
        }
    )
    records, rejects = exports.read_feed(files, Feed.TRANSMITTALS)
    assert collect_sorted_rows(records, "source_file", "type2_prev_accept") == [
        ("Transmittal a", 0)
    ]
    assert collect_sorted_rows(rejects, "source_file", "field") == [
        ("Transmittal b", "type2_accept")
    ]


def test_read_cells_prefixes_column_names_with_band(folder_with):
    bands = (("", 2), ("HEADER1", 3), ("HEADER2", 8))
    rules = Rules(
        bands, transmittal_types=(), monitored_types=(), transmittal_preamble=0
    )
    header = "Trx Date,Plaza,a,b,c,a,b,c,d,e,f,g,h"
    files = folder_with(
        {
            "Transmittal fits": f'{header}\nTotal,,"1,200"{",0" * 10}\ntoo,short',
            "Transmittal too wide": f"{header},i\nx{',0' * 13}",
        }
    )
    cells = collect_sorted_rows(
        exports.read_cells(files, Feed.TRANSMITTALS, rules).drop("source_file")
    )
    assert cells[:3] == [
        (2, 0, "Trx Date", "Total"),
        (2, 1, "Plaza", None),
        (2, 2, "HEADER1_a", "1,200"),
    ]
    assert [cell[2] for cell in cells[3:]] == ["HEADER1_b", "HEADER1_c"] + [
        f"HEADER2_{column}" for column in "abcdefgh"
    ]


@pytest.mark.parametrize("width", [82, 84])
def test_transmittal_with_wrong_column_count_is_rejected_or_fails_strict_scan(
    spark, tmp_path, width
):
    columns = [*transmittal_columns(), ("", "Spare")][:width]
    text = build_transmittal_csv({}, columns=columns)
    folder = write_files(tmp_path / "drop", {"Transmittal odd": text})

    assert queries.scan_transmittals(spark, folder, str(tmp_path / "out")).isEmpty()
    quarantined = spark.read.parquet(str(tmp_path / "out" / "rejects"))
    assert collect_sorted_rows(quarantined, "feed", "row_ord", "reason") == [
        ("Transmittal", 0, "header")
    ]
    with pytest.raises(ValueError, match="Transmittal odd: bad header"):
        queries.scan_transmittals(spark, folder, strict=True)


def test_read_all_columns_merges_schemas_across_files(folder_with):
    files = folder_with(
        {
            "TripTxnDetail a": "Trip ID,Clerk's note\n1,late\n1,late\nshort",
            "TripTxnDetail b": "line,Trip ID,trip id\nx,2,3",
        }
    )
    merged_df = exports.read_all_columns(files, Feed.TRIPS)
    assert merged_df.columns[2:] == ["Clerk_s_note", "Trip_ID", "line_2", "trip_id_2"]
    assert collect_sorted_rows(merged_df) == [
        ("TripTxnDetail a", 2, "late", "1", None, None),
        ("TripTxnDetail a", 3, "late", "1", None, None),
        ("TripTxnDetail b", 2, None, "2", "x", "3"),
    ]


def test_header_drift_audit_ignores_quoting_and_reports_missing_columns(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.session.timeZone", "UTC")
    contents = {
        "TrxnDetail a": "Trip,Lane,,Trx ID,fwd\n",
        "TrxnDetail b": f'{BYTE_ORDER_MARK}"Trip","Lane","","Trx ID","fwd"\r\n1',
        "TrxnDetail c": "",
    }
    folder = write_files(tmp_path, contents)
    for day, name in enumerate(contents, 1):
        os.utime(tmp_path / name, (0, day * 86400))
    assert collect_sorted_rows(queries.header_drift_audit(spark, folder)) == [
        (
            "TrxnDetail",
            "Trip|Lane||Trx ID|fwd",
            2,
            dt.datetime(1970, 1, 2),
            dt.datetime(1970, 1, 3),
            "Trx DateTime|CSC Lane|Trx Typ|Fwd|Protocol",
        )
    ]


def test_rejects_from_all_feeds_are_written_to_one_table(spark, tmp_path):
    folder = write_files(tmp_path / "drop", build_sample_exports())
    output = tmp_path / "out"
    expected = [("Transmittal", 9, "number"), ("TripTxnDetail", 5, "number")]
    columns = ("feed", "row_ord", "reason")
    assert (
        collect_sorted_rows(
            queries.ingest_rejects(spark, folder, str(output)), *columns
        )
        == expected
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(output / "rejects")), *columns)
        == expected
    )
    with pytest.raises(
        ValueError, match="line 5 of TripTxnDetail_1.csv: bad number in fare"
    ):
        queries.scan_feed(spark, folder, Feed.TRIPS, strict=True)
