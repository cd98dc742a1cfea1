"""Compressed and archived exports load fully or not at all. Files and corruption are synthetic."""

from __future__ import annotations

import bz2
import gzip
import lzma
import random
import tarfile

import pytest
import zstandard

from laneledger.sources import bzip2_blocks, exports, unpacking
from laneledger.sources.drop_folder import RANGE_BYTES, DropFolder
from laneledger.sources.export_bytes import DAMAGED
from laneledger.sources.feeds import Feed
from laneledger.sources.inventory import find_duplicate_files
from tests.builders import (
    TRIP_HEADER,
    collect_sorted_rows,
    build_tar_archive,
    write_files,
    zipped,
)
from tests.ranged_files import write_and_split_file

PACKERS = {
    "gzip": gzip.compress,
    "bzip2": lambda text: bz2.compress(text, 1),
    "xz": lambda text: lzma.compress(text, preset=0),
    "zstd": lambda text: zstandard.ZstdCompressor(write_checksum=True).compress(text),
}


def build_trip_export(last_line: int) -> bytes:
    """Build a trip export in which each trip ID equals its line number."""
    line_numbers = range(2, last_line + 1)
    lines = [
        f"{n},01/01/2024 06:10:00,NB{n**2},0,101,TAG,1.50,V,AG0" for n in line_numbers
    ]
    return "\n".join([TRIP_HEADER, *lines]).encode()


def compress_as_streams(codec: str, text: bytes) -> list[bytes]:
    """Compress the text into three streams split mid-line, plus one empty stream."""
    part_size = len(text) // 3
    return [
        *map(
            PACKERS[codec],
            (text[:part_size], text[part_size:-part_size], b"", text[-part_size:]),
        )
    ]


def read(tmp_path, content: bytes, range_bytes: int = RANGE_BYTES) -> bytes | None:
    file, splits = write_and_split_file(tmp_path / "export", content, range_bytes)
    text = b""
    for split in splits:
        split_text = b"".join(file.pieces(split["start"], split["end"]))
        assert not split_text or split["first_line"] == text.count(b"\n") + 1
        text += split_text
    return None if file.form == DAMAGED else text


@pytest.mark.parametrize(
    ("form", "range_bytes"),
    [*[(codec, RANGE_BYTES) for codec in PACKERS], ("bzip2", 700)],
)
def test_corrupt_or_truncated_file_never_returns_partial_data(
    tmp_path, form, range_bytes
):
    text = build_trip_export(8)
    streams = compress_as_streams(form, text)
    compressed = b"".join(streams)
    assert read(tmp_path, compressed, range_bytes) == text
    stream_boundaries = {len(b"".join(streams[:count])) for count in range(4)}
    for offset in range(6, len(compressed)):
        corrupted = (
            compressed[:offset]
            + bytes([compressed[offset] ^ 0x14])
            + compressed[offset + 1 :]
        )
        assert read(tmp_path, corrupted, range_bytes) in (None, text), offset
        assert (
            offset in stream_boundaries
            or read(tmp_path, compressed[:offset], range_bytes) is None
        ), offset
    for trailing_bytes in (b"x", b"\0x", compressed[:3], b"\0" + compressed):
        assert read(tmp_path, compressed + trailing_bytes, range_bytes) is None


def test_corrupt_zip_archive_does_not_raise(tmp_path):
    archive = zipped(text := build_trip_export(5))
    for offset in range(4, len(archive)):
        for mask in (0x01, 0x04, 0xFF):
            corrupted = (
                archive[:offset]
                + bytes([archive[offset] ^ mask])
                + archive[offset + 1 :]
            )
            assert read(tmp_path, corrupted) in (None, text), offset


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 18])
def test_valid_padding_is_skipped_at_any_chunk_size(tmp_path, monkeypatch, chunk_bytes):
    monkeypatch.setattr(unpacking, "CHUNK_BYTES", chunk_bytes)
    text = build_trip_export(40)
    assert (
        read(tmp_path, bytes(8).join(compress_as_streams("xz", text)) + bytes(400))
        == text
    )
    assert (
        read(tmp_path, b"".join(compress_as_streams("gzip", text)) + bytes(13)) == text
    )
    assert read(tmp_path, b"".join(compress_as_streams("bzip2", text))) == text
    assert read(tmp_path, bytes(3).join(compress_as_streams("xz", text))) is None


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1 << 18])
def test_zstd_skippable_frames_are_ignored_unless_truncated(
    tmp_path, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(unpacking, "CHUNK_BYTES", chunk_bytes)
    text = build_trip_export(400)
    skippable_frame = b"\x50\x2a\x4d\x18\x04\0\0\0note"
    assert (
        read(
            tmp_path,
            skippable_frame.join([b"", *compress_as_streams("zstd", text), b""]),
        )
        == text
    )
    assert read(tmp_path, zstandard.compress(text) + skippable_frame[:-1]) is None


def test_highly_compressed_zstd_file_is_read_in_bounded_chunks(tmp_path):
    file, _ = write_and_split_file(
        tmp_path / "export", zstandard.compress(bytes(200 << 20)), RANGE_BYTES
    )
    chunk_sizes = [*map(len, file.chunks(0, file.size))]
    assert sum(chunk_sizes) == 200 << 20
    assert max(chunk_sizes) <= 33 << 20


@pytest.mark.parametrize(
    "dialect", [tarfile.USTAR_FORMAT, tarfile.GNU_FORMAT, tarfile.PAX_FORMAT]
)
@pytest.mark.parametrize("form", ["tar", *PACKERS])
def test_tar_archive_is_read_only_if_it_contains_one_file(tmp_path, form, dialect):
    compress = PACKERS.get(form, bytes)
    text = build_trip_export(6000)
    for range_bytes in (RANGE_BYTES, 9000):
        assert (
            read(
                tmp_path,
                compress(build_tar_archive(text, dialect=dialect)),
                range_bytes,
            )
            == text
        )
    assert read(tmp_path, compress(build_tar_archive(b"", dialect=dialect))) == b""
    assert read(tmp_path, compress(build_tar_archive(dialect=dialect))) is None
    assert (
        read(tmp_path, compress(build_tar_archive(text, text, dialect=dialect))) is None
    )
    assert (
        read(tmp_path, compress(build_tar_archive(text, dialect=dialect)) * 2) is None
    )


def test_multi_file_tar_is_rejected_despite_truncation_or_corrupt_header(tmp_path):
    archive = build_tar_archive(
        build_trip_export(5), build_trip_export(6), dialect=tarfile.USTAR_FORMAT
    )
    second_header_offset = archive.index("exports/é 1".encode())
    for end in range(
        tarfile.BLOCKSIZE, second_header_offset + 3 * tarfile.BLOCKSIZE, 64
    ):
        assert read(tmp_path, archive[:end]) is None, end
    assert (
        read(
            tmp_path,
            archive[:second_header_offset] + b"?" + archive[second_header_offset + 1 :],
        )
        is None
    )


@pytest.mark.parametrize("form", PACKERS)
def test_compressed_tar_is_validated_to_end_of_file(tmp_path, form):
    compressed = PACKERS[form](build_tar_archive(text := build_trip_export(8)))
    for offset in range(6, len(compressed)):
        corrupted = (
            compressed[:offset]
            + bytes([compressed[offset] ^ 0x14])
            + compressed[offset + 1 :]
        )
        assert read(tmp_path, corrupted, 700) in (None, text), offset
        assert read(tmp_path, compressed[:offset], 700) is None, offset


def test_read_feed_loads_valid_archives_and_rejects_truncated_ones(spark, tmp_path):
    archive = build_tar_archive(build_trip_export(1000))
    valid_files = {
        f"TripTxnDetail {codec}": compress(archive)
        for codec, compress in PACKERS.items()
    }
    valid_files["TripTxnDetail bare"] = archive
    path = write_files(tmp_path, valid_files | {"TripTxnDetail cut": archive[:20_000]})
    folder = DropFolder(spark, path, range_bytes=3000)
    records_df, rejects_df = exports.read_feed(folder.list_exports(), Feed.TRIPS)
    counts_df = records_df.filter("row_ord = trip_id").groupBy("source_file").count()
    assert collect_sorted_rows(counts_df) == [
        (name, 999) for name in sorted(valid_files)
    ]
    assert collect_sorted_rows(rejects_df) == [
        ("TripTxnDetail cut", 0, "damaged", None, None)
    ]


@pytest.mark.parametrize("range_bytes", [9_000, 200_000])
def test_bzip2_blocks_are_found_at_any_bit_offset(tmp_path, range_bytes):
    text = (
        build_trip_export(12_000)
        + b"x" * 300_000
        + random.Random(1).randbytes(150_000).hex().encode()
    )
    file, splits = write_and_split_file(
        tmp_path / "export", bz2.compress(text, 1), range_bytes
    )
    assert len(splits) > 3
    assert len({marker.bit % 8 for marker in file.marks(0, file.size)}) > 3
    assert read(tmp_path, bz2.compress(text, 1), range_bytes) == text


def test_valid_file_with_spurious_block_marker_is_read_by_one_task(
    tmp_path, monkeypatch
):
    original_find_marks = bzip2_blocks.find_marks

    def inject_spurious_marker(source, start, end):
        spurious_markers = [bzip2_blocks.BlockMarker(8 * 500 + 3, False, 0)] * (
            start <= 500 < end
        )
        return iter(
            sorted([*original_find_marks(source, start, end), *spurious_markers])
        )

    monkeypatch.setattr(bzip2_blocks, "find_marks", inject_spurious_marker)
    compressed = bz2.compress(text := build_trip_export(5000), 1)
    assert len(write_and_split_file(tmp_path / "export", compressed, 9000)[1]) == 1
    assert read(tmp_path, compressed, 9000) == text


@pytest.mark.parametrize("range_bytes", [RANGE_BYTES, 3000])
def test_corruption_in_any_stream_yields_one_reject_and_no_records(
    spark, tmp_path, range_bytes
):
    text = build_trip_export(1000)
    valid_files = {}
    corrupt_files = {}
    for codec in PACKERS:
        streams = compress_as_streams(codec, text)
        valid_files[f"TripTxnDetail {codec}"] = bytes(4 * (codec == "xz")).join(streams)
        for stream_index in (0, 1, 3):
            corrupt_stream = bytearray(streams[stream_index])
            corrupt_stream[len(corrupt_stream) // 2] ^= 1
            parts = [
                *streams[:stream_index],
                corrupt_stream,
                *streams[stream_index + 1 :],
            ]
            corrupt_files[f"TripTxnDetail {codec} {stream_index}"] = b"".join(parts)
    folder = DropFolder(
        spark,
        write_files(tmp_path, valid_files | corrupt_files),
        range_bytes=range_bytes,
    )
    records_df, rejects_df = exports.read_feed(folder.list_exports(), Feed.TRIPS)
    counts_df = records_df.filter("row_ord = trip_id").groupBy("source_file").count()
    assert collect_sorted_rows(counts_df) == [
        (name, 999) for name in sorted(valid_files)
    ]
    assert collect_sorted_rows(rejects_df) == [
        (name, 0, "damaged", None, None) for name in sorted(corrupt_files)
    ]


def test_parallel_bzip2_decompression_preserves_line_numbers(spark, tmp_path):
    text = build_trip_export(20_000)
    file_contents = {"TripTxnDetail a": bz2.compress(text, 1)}
    folder = DropFolder(
        spark, write_files(tmp_path, file_contents), [Feed.TRIPS], range_bytes=150_000
    )
    records_df = exports.read_feed(folder.list_exports(), Feed.TRIPS).records
    actual_df = records_df.selectExpr(
        "row_ord", "trip_id", "spark_partition_id() AS task"
    )
    line_numbers, trip_ids, partition_ids = zip(*collect_sorted_rows(actual_df))
    assert line_numbers == trip_ids == tuple(range(2, 20_001))
    assert len(set(partition_ids)) > 2
    assert (
        "Exchange"
        not in actual_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("MapIn")[0]
    )

    write_files(tmp_path, {"TripTxnDetail b": text, "TripTxnDetail c": text + b"\n"})
    assert collect_sorted_rows(
        find_duplicate_files(folder.list_exports()), "source_file"
    ) == [("TripTxnDetail b",)]
