"""Parse export files into typed records and quarantined rejects."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.naming import build_label_column_map
from laneledger.functions.parsing import split_fields
from laneledger.operators.riders import REJECT_COLUMN
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import checkpoint, with_columns_no_pushdown
from laneledger.sources.drop_folder import Exports
from laneledger.sources.export_bytes import DAMAGED, UNAVAILABLE
from laneledger.sources.feeds import Feed, Field, Layout, get_file_layout
from laneledger.sources.screening import (
    NON_DATA,
    RECORD,
    ValidationResult,
    validate_rows,
)
from laneledger.sources.time_votes import detect_time_layouts

BAD_HEADER = "header"
BAD_QUOTE = "quote"
BAD_WIDTH = "width"
REJECT_SCHEMA = (
    "source_file string, row_ord bigint, reason string, field string, line string"
)

_LINEAGE_COLUMNS = ("source_file", "row_ord", "received_at")
_LINE_COLUMNS = ("form", "time_layout", "line", "closed")


class MissingFeedError(FileNotFoundError):
    """Raised when a required feed has no files."""


class UnreadableExportError(ValueError):
    """Raised in strict mode for a file or line that would otherwise be quarantined."""


def read_feed(
    exports: Exports,
    feed: Feed,
    rules: Rules = DEFAULT_RULES,
    time_layouts_df: DataFrame | None = None,
) -> ValidationResult:
    """Read a feed's files into typed records and rejects, matching columns by heading.

    Columns that the feed doesn't use are ignored; missing columns and empty fields become null.
    Lines are rejected for an unterminated `quote`, a wrong `width`, or an invalid `time` or
    `number`. A file that is `damaged`, is `unavailable` or lacks a valid `header` produces a single
    reject with that reason and `row_ord` 0. Pass `time_layouts_df` to reuse an existing result of
    `inferred_time_layouts`.

    Records and rejects each scan the files separately, so the full dataset is never materialized.
    """
    parsed_df = parse_feed(exports, feed, rules, time_layouts_df)
    return ValidationResult(select_valid_records(parsed_df), select_rejects(parsed_df))


def inferred_time_layouts(
    exports: Exports, feed: Feed, rules: Rules
) -> DataFrame | None:
    """Infer each file's `time_layout` and `ambiguous` flag, or return None if inference is off.

    Every line with the same field count as its header gets a vote. Requires an extra file scan.
    """
    if not rules.infer_time_layouts:
        return None
    layout = get_file_layout(feed, rules)
    detected_df = detect_time_layouts(read_raw_fields(exports, layout), layout.dated_by)
    files_df = (
        exports.files()
        .filter(F.col("source_file").contains(feed.value))
        .select("source_file")
    )
    defaults = {"votes": 0, "ambiguous": False}
    return checkpoint(
        files_df.join(detected_df, "source_file", "left").fillna(defaults)
    )


def parse_feed(
    exports: Exports,
    feed: Feed,
    rules: Rules = DEFAULT_RULES,
    time_layouts_df: DataFrame | None = None,
) -> DataFrame:
    """Return a typed row with a validation `outcome` for each data line and each rejected file."""
    layout = get_file_layout(feed, rules)
    if rules.infer_time_layouts:
        exports = exports.with_time_layouts(
            time_layouts_df or inferred_time_layouts(exports, feed, rules)
        )
    row_filter = (
        f"if({_has_valid_header(layout)}, row_ord > {layout.header_line}, row_ord = 0)"
    )
    outcome = f"""CASE
        WHEN row_ord = 0 THEN if(form IN ('{DAMAGED}', '{UNAVAILABLE}'), form, '{BAD_HEADER}')
        WHEN NOT closed THEN '{BAD_QUOTE}'
        WHEN NOT fits_header THEN '{BAD_WIDTH}'
        ELSE outcome END"""
    return validate_rows(
        _extract_raw_fields(exports.lines(layout).filter(row_filter), layout), layout
    ).selectExpr(
        *_LINEAGE_COLUMNS,
        *[field.name for field in layout.fields],
        f"{outcome} AS outcome",
        "if(fits_header AND row_ord > 0, field, NULL) AS field",
        "if(row_ord > 0, line, NULL) AS line",
    )


def select_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from `parse_feed` output."""
    return parsed_df.filter(f"outcome = '{RECORD}'").drop("outcome", "field", "line")


def select_rejects(parsed_df: DataFrame, *fields: str) -> DataFrame:
    """Return the rejected files and lines from `parse_feed` output, plus the given `fields`."""
    return parsed_df.filter(f"outcome NOT IN ('{RECORD}', '{NON_DATA}')").selectExpr(
        "source_file", "row_ord", "outcome AS reason", "field", "line", *fields
    )


def with_inline_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return `parse_feed` records and rejects together. `REJECT_COLUMN` is null for valid rows."""
    reject_expr = "struct(source_file, row_ord, outcome AS reason, field, line)"
    tagged_df = parsed_df.withColumn(
        REJECT_COLUMN, F.expr(f"if(outcome = '{RECORD}', NULL, {reject_expr})")
    )
    return tagged_df.filter(f"outcome != '{NON_DATA}'").drop("outcome", "field", "line")


def read_raw_fields(exports: Exports, layout: Layout) -> DataFrame:
    """Read the layout's fields as unquoted strings from lines matching the header's field count."""
    raw_df = _extract_raw_fields(_read_data_lines(exports, layout), layout).filter(
        "fits_header"
    )
    return raw_df.select(
        "source_file", "row_ord", *[field.name for field in layout.fields]
    )


def read_cells(exports: Exports, feed: Feed, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Read a feed as one row per string `cell`, with its zero-based `field_no` and `column_name`.

    The column name is the file's heading, prefixed with its band if any. Headings repeat in every
    band, so the prefix is needed to distinguish `TYPE1_Accept` from `TYPE2_Accept`. Lines whose
    field count differs from the header's, and banded files with the wrong column count, are skipped.
    """
    layout = get_file_layout(feed, rules)
    lines_df = _read_data_lines(exports, layout)
    cells_df = (
        with_columns_no_pushdown(lines_df, {"cells": split_fields("line")})
        .filter(F.size("cells") == F.col("width"))
        .select("*", F.posexplode("cells").alias("field_no", "cell"))
    )
    column_name = F.get("headings", F.col("field_no"))
    if layout.bands:
        prefixes = F.lit([f"{band}_" if band else "" for band in layout.bands])
        column_name = F.concat(F.get(prefixes, F.col("field_no")), column_name)
    return cells_df.select(
        "source_file",
        "row_ord",
        "field_no",
        column_name.alias("column_name"),
        F.nullif("cell", F.lit("")).alias("cell"),
    )


def read_all_columns(
    exports: Exports, feed: Feed, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Read an unbanded feed as strings, using the union of the columns in all of its files.

    Includes columns that the declared layout ignores. Columns missing from a file are null, and
    lines whose field count differs from the header's are skipped.
    """
    layout = get_file_layout(feed, rules)
    if layout.bands:
        raise ValueError(f"{feed} headings repeat in every band; use read_cells")
    headings_df = (
        exports.headers(layout)
        .select(F.explode("headings").alias("heading"))
        .distinct()
    )
    headings = [row.heading for row in headings_df.orderBy("heading").collect()]
    column_map = build_label_column_map(
        headings, (*_LINEAGE_COLUMNS, *_LINE_COLUMNS, "fits_header")
    )
    layout = replace(layout, fields=tuple(Field(*item) for item in column_map.items()))
    return read_raw_fields(exports, layout)


def require_files(exports: Exports, feeds: Iterable[Feed]) -> None:
    """Raise `MissingFeedError` if any of the feeds has no files."""
    missing = [feed for feed in feeds if not exports.has(feed)]
    if missing:
        raise MissingFeedError(
            f"No {' or '.join(missing)} file in {exports.folder.path}"
        )


def require_no_rejects(rejects_df: DataFrame) -> None:
    """Raise `UnreadableExportError` for the first reject, if any."""
    reject = rejects_df.orderBy("source_file", "row_ord").first()
    if reject:
        line_prefix = f"line {reject.row_ord} of " if reject.row_ord else ""
        field_suffix = f" in {reject.field}" if reject.field else ""
        is_unreadable = reject.reason in (DAMAGED, UNAVAILABLE)
        detail = (
            f"{reject.reason} file"
            if is_unreadable
            else f"bad {reject.reason}{field_suffix}"
        )
        raise UnreadableExportError(
            f"Cannot read {line_prefix}{reject.source_file}: {detail}"
        )


def _has_valid_header(layout: Layout) -> str:
    """Build a SQL predicate requiring a header, with the expected column count if banded."""
    return f"width <=> {len(layout.bands)}" if layout.bands else "width IS NOT NULL"


def _read_data_lines(exports: Exports, layout: Layout) -> DataFrame:
    return exports.lines(layout).filter(
        f"{_has_valid_header(layout)} AND row_ord > {layout.header_line}"
    )


def _extract_raw_fields(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Split each line into one string column per layout field."""
    field_exprs = [
        f"{_cell_expr(field, i)} AS `{field.name}`"
        for i, field in enumerate(layout.fields)
    ]
    return lines_df.selectExpr("*", f"{split_fields('line')} AS cells").selectExpr(
        *_LINEAGE_COLUMNS,
        *_LINE_COLUMNS,
        "closed AND size(cells) = width AS fits_header",
        *field_exprs,
    )


def _cell_expr(field: Field, index: int) -> str:
    value_expr = f"nullif(get(cells, positions[{index}]), '')"
    if field.if_absent is None:
        return value_expr
    return f"if(positions[{index}] IS NULL, '{field.if_absent}', {value_expr})"
