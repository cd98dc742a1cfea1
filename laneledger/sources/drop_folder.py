"""Read a folder of exports as numbered lines, each paired with its file's header.

Spark's file readers can't skip a preamble or number lines. They also ignore empty files and certain
file names, and choose a codec by extension. This module instead tracks files in a DataFrame and has
tasks list, inspect and split them into byte ranges. Per-range line counts determine line numbers,
so any task can read any range. Tasks only fetch bytes; Spark expressions split lines and fields.

All files follow the same code path, regardless of name or size. File names are never collected to
the driver, and no intermediate copy of the text is made.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laneledger import filesystem
from laneledger.functions.parsing import split_fields
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import (
    checkpoint,
    repartition_across_cores,
    with_columns_no_pushdown,
)
from laneledger.sources import listing, ranges
from laneledger.sources.export_bytes import PIECE_BYTES, UNAVAILABLE, ExportFile
from laneledger.sources.feeds import (
    REPORTED_FEEDS,
    Feed,
    Field,
    Layout,
    get_file_layout,
)
from laneledger.sources.listing import ManifestCheckpoint
from laneledger.sources.quoting import Record, iter_complete_records
from laneledger.sources.unpacking import PLAIN

RANGE_BYTES = 64 << 20
# Estimated cost of opening a file, in bytes read, and the minimum input size that justifies a task.
OPENING_BYTES = 4 << 10
LEAST_TASK_BYTES = 4 << 20

_OF_FILE = "source_file string, modified timestamp, form string, time_layout string, header binary"
_PIECE = f"{_OF_FILE}, first_line bigint, text binary"
_RECORDS = (
    f"{_OF_FILE}, records array<struct<row_ord: bigint, text: binary, closed: boolean>>"
)
_RECEIVED_AT = "cast(modified AS timestamp_ntz) AS received_at"
_PER_FILE = (
    "source_file",
    "received_at",
    "form",
    "time_layout",
    "headings",
    "width",
    "positions",
)

FileProcessor = Callable[[dict, ExportFile], Iterable[dict]]


@dataclass(frozen=True)
class DropFolder:
    """A landing folder for feed exports. Subfolders are not scanned."""

    spark: SparkSession
    path: str
    feeds: Sequence[Feed] = REPORTED_FEEDS
    rules: Rules = DEFAULT_RULES
    range_bytes: int = RANGE_BYTES

    def list_exports(self) -> Exports:
        """List the files currently in the folder and prepare them for reading."""
        return self.examine(self.list_files())

    def list_files(self) -> DataFrame:
        """List each `source_file` in the folder, or in its manifest if one is configured.

        Export files are not opened, and `size` and `modified` may be null; see `describe`.
        """
        if self.rules.delivery_manifest:
            return self.announced(ManifestCheckpoint(), self.bookmark())
        return self.watch(self.spark.range(1, numPartitions=1))

    def watch(self, trigger_df: DataFrame) -> DataFrame:
        """Emit `list_files` rows from a paginated folder listing for each batch of `trigger_df`."""
        if not filesystem.exists(self.spark, self.path):
            raise FileNotFoundError(f"There is no folder {self.path}")
        fs, folder = filesystem.resolve_arrow_path(self.spark, self.path)
        is_export = self._name_test()
        arrow_schema = to_arrow_schema(StructType.fromDDL(ranges.LISTED))

        def list_folder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _ in batches:
                files = listing.walk(fs, folder)
                export_files = (row for row in files if is_export(row["source_file"]))
                for page in batched(export_files, listing.NAMES_PER_PAGE):
                    yield pa.RecordBatch.from_pylist(page, arrow_schema)

        return trigger_df.mapInArrow(list_folder, ranges.LISTED)

    def bookmark(self, limit: int | None = None) -> ManifestCheckpoint:
        """Return a checkpoint after the manifest's last newline-terminated line."""
        fs, folder = filesystem.resolve_arrow_path(self.spark, self.path)
        return ManifestCheckpoint.at_end(
            fs, f"{folder}/{self.rules.delivery_manifest}", limit
        )

    def announced(
        self, since: ManifestCheckpoint, until: ManifestCheckpoint
    ) -> DataFrame:
        """Return `list_files` rows for the manifest entries between two checkpoints.

        Reads from the beginning if the manifest was replaced after `since`.
        """
        start = max(since.offset - 1, 0) if self.bookmark(since.offset) == since else 0
        step = self.range_bytes
        is_export = self._name_test()

        def read_manifest_range(row: dict, manifest: ExportFile) -> Iterator[dict]:
            for line in manifest.lines(row["id"], min(row["id"] + step, manifest.size)):
                if is_export(
                    name := line.removesuffix(b"\r").decode("utf-8-sig", "replace")
                ):
                    yield {"source_file": name}

        offsets_df = self.spark.range(
            start, until.offset, step, (until.offset - start) // step + 1
        )
        manifest_ranges_df = offsets_df.withColumns(
            {
                "source_file": F.lit(self.rules.delivery_manifest),
                "size": F.lit(until.offset),
            }
        )
        return self.map_files(
            manifest_ranges_df, read_manifest_range, ranges.LISTED
        ).distinct()

    def describe(self, files_df: DataFrame) -> DataFrame:
        """Populate `size` and `modified` in `list_files` rows. Only missing files keep nulls."""
        return self.map_files(
            repartition_across_cores(files_df, "source_file"),
            ranges.describe,
            ranges.LISTED,
        )

    def examine(self, files_df: DataFrame) -> Exports:
        """Split files from `list_files` into byte ranges, each with its starting line number."""
        split_file = partial(ranges.cut, range_bytes=self.range_bytes)
        ranges_df = checkpoint(
            self.map_files(
                repartition_across_cores(files_df, "source_file"),
                split_file,
                ranges.RANGE,
            )
        )
        volumes = self._volumes(ranges_df)
        if volumes.later_ranges:
            linked_df = self._link(ranges_df.where(~_is_whole_file()))
            ranges_df = checkpoint(ranges_df.where(_is_whole_file()).union(linked_df))
            volumes = self._volumes(ranges_df)
        return Exports(self, ranges_df, volumes)

    def map_files(
        self, rows: DataFrame, processor: FileProcessor, schema: str
    ) -> DataFrame:
        """Flat-map `processor` over each row and its `source_file` on the executors.

        Results with a large text payload should report its size in bytes as `weight`.
        """
        fs, folder = filesystem.resolve_arrow_path(self.spark, self.path)
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                path = f"{folder}/{row['source_file']}"
                file = ExportFile(fs, path, row["size"] or 0, row.get("form", PLAIN))
                for result in processor(row, file):
                    buffer.append(result)
                    buffered_bytes += OPENING_BYTES + result.get("weight", 0)
                    if buffered_bytes >= 4 * PIECE_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

        return rows.mapInArrow(process_partition, schema)

    def _link(self, ranges_df: DataFrame) -> DataFrame:
        multiline = self.rules.multiline_fields
        header_lines = {
            get_file_layout(feed, self.rules).header_line
            for feed in self.feeds
            if multiline
        }
        summarize = partial(ranges.summarize, with_quotes=multiline)
        summaries_df = (
            self.map_files(
                repartition_across_cores(ranges_df, "source_file", "start"),
                summarize,
                ranges.SUMMARIZED,
            )
            .groupBy("source_file", "modified", "size", "form")
            .agg(
                F.sort_array(F.collect_list(F.struct(*ranges.SUMMARY))).alias(
                    "summaries"
                )
            )
        )
        link_ranges = partial(ranges.link, header_lines=header_lines)
        return self.map_files(
            repartition_across_cores(summaries_df, "source_file"),
            link_ranges,
            ranges.RANGE,
        )

    def _name_test(self) -> Callable[[str], bool]:
        tokens = [str(feed) for feed in self.feeds]
        manifest = self.rules.delivery_manifest
        temp_prefixes = tuple(self.rules.unfinished_prefixes)

        def is_export(name: str) -> bool:
            is_excluded = (
                name.startswith(temp_prefixes) or name == manifest or "/" in name
            )
            return not is_excluded and any(token in name for token in tokens)

        return is_export

    def _volumes(self, ranges_df: DataFrame) -> Row:
        def build_feed_stats(feed: Feed) -> Column:
            in_feed = F.col("source_file").contains(feed.value)
            is_oversized = _is_whole_file() & (F.col("text_bytes") > self.range_bytes)
            return F.struct(
                F.count_if(in_feed).alias("ranges"),
                F.zeroifnull(F.sum(F.when(in_feed, F.col("text_bytes")))).alias("size"),
                F.bool_or(in_feed & is_oversized).alias("has_long_uncut_file"),
            ).alias(feed.value)

        later_ranges = F.count_if(F.col("start") > 0).alias("later_ranges")
        available = F.count_if((F.col("start") == 0) & (F.col("form") != UNAVAILABLE))
        return ranges_df.agg(
            *map(build_feed_stats, Feed), later_ranges, available.alias("available")
        ).first()


@dataclass(frozen=True)
class Exports:
    """A snapshot of files in a drop folder, with their byte `ranges` and per-feed size statistics."""

    folder: DropFolder
    ranges: DataFrame
    volumes: Row

    def has(self, feed: Feed) -> bool:
        """Return whether the feed has at least one file, including empty files."""
        return self.volumes[feed.value].ranges > 0

    def available(self) -> Exports:
        """Exclude files that were missing, locked or still being written when inspected."""
        return replace(self, ranges=self.ranges.where(F.col("form") != UNAVAILABLE))

    def without(self, files_df: DataFrame) -> Exports:
        """Exclude each `source_file` in `files_df` so that it is not read."""
        return replace(
            self, ranges=self.ranges.join(files_df, "source_file", "left_anti")
        )

    def with_time_layouts(self, files_df: DataFrame) -> Exports:
        """Join in the `time_layout` of each `source_file` so that its lines include it."""
        layouts_df = files_df.select("source_file", "time_layout")
        return replace(self, ranges=self.ranges.join(layouts_df, "source_file", "left"))

    def files(self) -> DataFrame:
        """Return each `source_file`, its modification time as `received_at`, and its `form`."""
        return self.versions().selectExpr("source_file", _RECEIVED_AT, "form")

    def versions(self) -> DataFrame:
        """Return each `source_file` with its `modified`, stored `size` and `form` at inspection."""
        return self.ranges.where("start = 0").select(
            "source_file", "modified", "size", "form"
        )

    def headers(self, layout: Layout) -> DataFrame:
        """Return `source_file` and `headings` for each of the feed's files that has a header."""
        first_ranges = replace(self, ranges=self.ranges.where("start = 0"))
        headers_df = _with_parsed_header(
            first_ranges._read(layout, lambda row, _: [row], _OF_FILE), layout
        )
        return headers_df.where("headings IS NOT NULL").select(
            "source_file", "headings"
        )

    def lines(self, layout: Layout) -> DataFrame:
        """Read a feed's non-empty lines from the header onward, plus a sentinel line 0 per file.

        Besides `source_file`, `row_ord` (the line number) and `line`, each row includes its file's
        `received_at`, `form`, `time_layout`, `headings`, `width` (the column count) and `positions`
        (the zero-based header index of each layout field, or null if the file lacks it).
        `headings` and `width` are null if the file's header is missing or empty.

        If `multiline_fields` is enabled, a multiline record is returned as one row with the number
        of its first line. `closed` is false if the record has an unterminated quote.
        """
        if self.folder.rules.multiline_fields:
            read_records = partial(_read_records, header_line=layout.header_line)
            lines_df = (
                _with_parsed_header(self._read(layout, read_records, _RECORDS), layout)
                .selectExpr(*_PER_FILE, "inline(records)")
                .selectExpr(*_PER_FILE, "row_ord", "string(text) AS line", "closed")
            )
        else:
            explode_lines = r"posexplode(split(string(text), '\n')) AS (at, line)"
            lines_df = (
                _with_parsed_header(self.pieces(layout), layout)
                .selectExpr(*_PER_FILE, "first_line", explode_lines)
                .selectExpr(
                    *_PER_FILE, "first_line + at AS row_ord", "line", "true AS closed"
                )
            )
        strip_cr = (
            r"if(endswith(line, '\r'), left(line, length(line) - 1), line) AS line"
        )
        is_content = rf"row_ord >= {layout.header_line} AND line NOT IN ('', '\r')"
        return lines_df.where(f"row_ord = 0 OR {is_content}").selectExpr(
            *_PER_FILE, "row_ord", strip_cr, "closed"
        )

    def pieces(self, layout: Layout) -> DataFrame:
        """Read a feed's `text` in line-aligned chunks, prepending an empty line 0 to each file."""
        return self._read(layout, _read_pieces, _PIECE)

    def _read(self, layout: Layout, processor: FileProcessor, schema: str) -> DataFrame:
        header_line = layout.header_line

        def process_with_header(row: dict, file: ExportFile) -> Iterable[dict]:
            return processor(row | {"header": file.line(header_line)}, file)

        volume = self.volumes[layout.feed.value]
        num_cores = self.folder.spark.sparkContext.defaultParallelism
        max_useful_tasks = (
            volume.size + OPENING_BYTES * volume.ranges
        ) // LEAST_TASK_BYTES + 1
        num_partitions = max(
            math.ceil(volume.size / self.folder.range_bytes),
            min(num_cores, max_useful_tasks),
        )
        ranges_df = self.ranges.where(F.col("source_file").contains(layout.feed.value))
        result_df = self.folder.map_files(
            ranges_df.repartition(num_partitions), process_with_header, schema
        )
        # An unsplittable file is decompressed by a single task; repartition to parse in parallel.
        return (
            result_df.repartition(num_partitions)
            if volume.has_long_uncut_file
            else result_df
        )


def _is_whole_file() -> Column:
    return (F.col("start") == 0) & (F.col("end") == F.col("size"))


def _read_pieces(row: dict, file: ExportFile) -> Iterator[dict]:
    chunks = file.pieces(row["start"], row["end"])
    line_number = row["first_line"]
    if row["start"] == 0:
        chunks = chain([b"\n" + next(chunks, b"")], chunks)
        line_number = 0
    for chunk in chunks:
        yield row | {"first_line": line_number, "text": chunk, "weight": len(chunk)}
        line_number += chunk.count(b"\n")


def _read_records(row: dict, file: ExportFile, header_line: int) -> Iterator[dict]:
    range_lines = file.lines(row["start"], row["end"])
    lookahead = file.lines(row["end"], file.size)
    in_quotes = header_line in row["quoted_below"]
    buffer = [Record(0, b"", True)] if row["start"] == 0 else []
    buffered_bytes = 0
    for record in iter_complete_records(
        range_lines, lookahead, row["first_line"], in_quotes, header_line
    ):
        buffer.append(record)
        if (buffered_bytes := buffered_bytes + len(record.text) + 1) >= PIECE_BYTES:
            yield row | {"records": buffer, "weight": buffered_bytes}
            buffer, buffered_bytes = [], 0
    yield row | {"records": buffer, "weight": buffered_bytes}


def _with_parsed_header(chunks_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the file's `header` into `headings`, `width` and `positions` once per chunk."""
    byte_order_mark = r"\A\x{FEFF}|" if layout.header_line == 1 else ""
    clean_header = (
        rf"nullif(regexp_replace(string(header), r'{byte_order_mark}\r\z', ''), '')"
    )
    positions = ", ".join(_field_position_sql(field, layout) for field in layout.fields)
    parsed_df = with_columns_no_pushdown(
        chunks_df.selectExpr("*", f"{clean_header} AS bare", _RECEIVED_AT),
        {"headings": split_fields("bare")},
    )
    return parsed_df.selectExpr(
        "*", "array_size(headings) AS width", f"array({positions}) AS positions"
    )


def _field_position_sql(field: Field, layout: Layout) -> str:
    """Build SQL for the index of the field's first matching heading, within its band if any."""
    start, headings_expr = 0, "headings"
    if field.band is not None:
        start = layout.bands.index(field.band)
        headings_expr = (
            f"slice(headings, {start + 1}, {layout.bands.count(field.band)})"
        )
    return f"int(nullif(array_position({headings_expr}, {_sql_literal(field.heading)}), 0) + {start - 1})"


def _sql_literal(text: str) -> str:
    """Quote text as a SQL literal. `$` is escaped to prevent Spark variable substitution."""
    return "'" + re.sub(r"['\\$]", lambda match: rf"\u{ord(match[0]):04x}", text) + "'"
