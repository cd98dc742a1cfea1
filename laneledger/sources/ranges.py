"""Split an export into byte ranges that tasks can read independently. Each step runs on executors.

A range depends on earlier ranges for its first line number and for whether that line starts inside
quotes. All ranges of a large file are therefore summarized in parallel first, for both initial
quote states. A prefix scan over those small summaries then resolves both values for every range.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import replace

from laneledger.sources import bzip2_blocks
from laneledger.sources.export_bytes import DAMAGED, UNAVAILABLE, ExportFile
from laneledger.sources.quoting import ends_in_quotes
from laneledger.sources.unpacking import BZIP2, PLAIN, CorruptFileError

# Approximate bzip2 compression ratio (uncompressed bytes per compressed byte).
BZIP2_RATIO = 8

LISTED = "source_file string, modified timestamp, size bigint"
_SPAN = f"{LISTED}, form string, start bigint, end bigint, text_bytes bigint"
# A file may belong to several feeds. `quoted_below` lists the header line numbers of the feeds for
# which the range starts inside quotes.
RANGE = f"{_SPAN}, first_line bigint, quoted_below array<int>"
SUMMARIZED = (
    f"{_SPAN}, lines bigint, ends_quoted array<boolean>, "
    "marks array<struct<bit: bigint, is_end: boolean, checksum: bigint>>"
)
SUMMARY = ("start", "end", "text_bytes", "lines", "ends_quoted", "marks")

_OUT_OF_REACH = (FileNotFoundError, PermissionError)


def describe(row: dict, file: ExportFile) -> Iterator[dict]:
    """Fill in a listed file's size and modification time, which stay null if it doesn't exist."""
    file_info = file.look() if row["size"] is None else None
    yield (
        row | {"size": file_info.size, "modified": file_info.mtime}
        if file_info
        else row
    )


def cut(row: dict, file: ExportFile, range_bytes: int) -> Iterator[dict]:
    """Split a listed file into ranges. Multiple ranges still need to be summarized and linked.

    A file is marked `UNAVAILABLE` if it is missing, access is denied or its size has changed. Any
    other storage error is raised so that the task is retried.
    """
    file_info = file.look()
    if file_info is None or row["size"] not in (None, file_info.size):
        yield _build_whole_file_range(row, replace(file, form=UNAVAILABLE))
        return
    row = row | {"size": file_info.size, "modified": row["modified"] or file_info.mtime}
    try:
        file = replace(file, size=file_info.size, form=file.sniff())
        split_size = _stored_bytes_per_range(file, range_bytes)
    except _OUT_OF_REACH:
        file, split_size = replace(file, form=UNAVAILABLE), file.size
    if file.size <= split_size:
        yield _build_whole_file_range(row, file)
        return
    for start in range(0, file.size, split_size):
        yield row | {
            "form": file.form,
            "start": start,
            "end": min(start + split_size, file.size),
        }


def summarize(row: dict, file: ExportFile, with_quotes: bool) -> Iterator[dict]:
    """Summarize one range of a large file. `lines` is null if the range can't be read."""
    start, end = row["start"], row["end"]
    if file.form == PLAIN and end == file.size:
        yield row | {
            "text_bytes": end - start,
            "lines": 0,
            "ends_quoted": [False, False],
        }
        return
    text_bytes, line_count, ends_quoted, markers = 0, 0, [False, True], []
    try:
        for chunk in file.pieces(start, end):
            text_bytes, line_count = text_bytes + len(chunk), line_count + chunk.count(
                b"\n"
            )
            if with_quotes:
                ends_quoted = [ends_in_quotes(chunk, state) for state in ends_quoted]
        if file.form == BZIP2:
            markers = file.marks(start, end)
    except (CorruptFileError, *_OUT_OF_REACH):
        line_count = None
    summary = {
        "text_bytes": text_bytes,
        "lines": line_count,
        "ends_quoted": ends_quoted,
    }
    yield row | summary | {"marks": markers}


def link(row: dict, file: ExportFile, header_lines: Collection[int]) -> Iterator[dict]:
    """Resolve each range's first line and quote state from a large file's ordered `summaries`.

    Quote state is tracked for each of `header_lines`, starting on the line after that header.
    """
    summaries = row.pop("summaries")
    all_valid = all(summary["lines"] is not None for summary in summaries)
    if file.form == BZIP2:
        markers = (
            bzip2_blocks.BlockMarker(**marker)
            for summary in summaries
            for marker in summary["marks"]
        )
        all_valid = all_valid and bzip2_blocks.checksums_match(markers)
    if not all_valid:
        yield _build_whole_file_range(
            row, file if file.form == BZIP2 else replace(file, form=UNAVAILABLE)
        )
        return
    first_line, quoted_below = 1, []
    for summary in summaries:
        file_range = (
            row | summary | {"first_line": first_line, "quoted_below": quoted_below}
        )
        yield file_range
        quoted_below = [
            line
            for line in header_lines
            if _range_ends_in_quotes(file_range, file, line)
        ]
        first_line += summary["lines"]


def _stored_bytes_per_range(file: ExportFile, range_bytes: int) -> int:
    if file.form == PLAIN:
        return range_bytes
    split_size = range_bytes // BZIP2_RATIO + 1
    return (
        split_size
        if file.form == BZIP2 and split_size < file.size and not file.holds_tar()
        else file.size
    )


def _range_ends_in_quotes(file_range: dict, file: ExportFile, header_line: int) -> bool:
    in_quotes = header_line in file_range["quoted_below"]
    if file_range["first_line"] > header_line:
        return file_range["ends_quoted"][in_quotes]
    # Rescan the range, since its summary doesn't distinguish preamble and header lines from data.
    for line_no, line in enumerate(
        file.lines(file_range["start"], file_range["end"]), file_range["first_line"]
    ):
        in_quotes = line_no > header_line and ends_in_quotes(line, in_quotes)
    return in_quotes


def _build_whole_file_range(row: dict, file: ExportFile) -> dict:
    """Build a single range covering the whole file.

    Compressed files and archives are read in full to detect corruption before any data is used.
    """
    file_format, text_bytes = file.form, file.size
    if file_format != PLAIN:
        try:
            text_bytes = sum(map(len, file.chunks(0, file.size)))
        except CorruptFileError:
            file_format, text_bytes = DAMAGED, 0
        except _OUT_OF_REACH:
            file_format, text_bytes = UNAVAILABLE, 0
    span = {"size": file.size, "start": 0, "end": file.size, "text_bytes": text_bytes}
    return row | span | {"form": file_format, "first_line": 1, "quoted_below": []}
