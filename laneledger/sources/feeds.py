"""File layout and schema definitions for each export feed."""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum, StrEnum

from laneledger.rules import Rules


class Feed(StrEnum):
    """An export type. A file belongs to every feed whose token appears in its name."""

    TRANSMITTALS = "Transmittal"
    TRIPS = "TripTxnDetail"
    TRANSACTIONS = "TrxnDetail"
    PLATE_READS = "OCR"
    UNSENT = "Unsent"


# Input feeds for the standard reports.
REPORTED_FEEDS = (Feed.TRANSMITTALS, Feed.TRIPS, Feed.TRANSACTIONS, Feed.PLATE_READS)


class FieldType(Enum):
    """A field's source format and target Spark type."""

    TEXT = "text", "string"
    CODE = "integer", "int"
    ID = "integer", "bigint"
    COUNT = "integer with thousands separators", "bigint"
    AMOUNT = "money", "decimal(12,2)"
    DATE = "date", "date"
    TIME = "date and time", "timestamp_ntz"

    @property
    def data_type(self) -> str:
        """The Spark type of the field's values."""
        return self.value[1]


@dataclass(frozen=True)
class Field:
    """A mapping from a source column heading to a typed output column.

    `band` restricts the heading lookup to one band (column group). `if_absent` is the default raw
    value for files that lack the column. A line is rejected if a `required` field is empty.
    """

    name: str
    heading: str
    kind: FieldType = FieldType.TEXT
    band: str | None = None
    required: bool = False
    if_absent: str | None = None


@dataclass(frozen=True)
class Layout:
    """The header position in a feed's files and the fields to read from them.

    A line with an empty `data_marker` field is a footer or note rather than a record. `bands` gives
    the band of every column; a banded file must have exactly that many columns. If `time_layouts`
    is empty, the timestamp format is inferred per file.
    """

    feed: Feed
    preamble_lines: int
    fields: tuple[Field, ...]
    dated_by: str
    time_layouts: tuple[str, ...]
    data_marker: str | None = None
    bands: tuple[str, ...] = ()

    @property
    def header_line(self) -> int:
        """The one-based line number of the header."""
        return self.preamble_lines + 1

    @property
    def headings(self) -> list[str]:
        """The distinct source column headings to read."""
        return list(dict.fromkeys(field.heading for field in self.fields))

    @property
    def schema(self) -> str:
        """The DDL schema of the feed's typed table."""
        columns = ", ".join(
            f"{field.name} {field.kind.data_type}" for field in self.fields
        )
        return (
            f"source_file string, row_ord bigint, received_at timestamp_ntz, {columns}"
        )


TRIP_FIELDS = (
    Field("trip_id", "Trip ID", FieldType.ID),
    Field("entry_time", "Entry Time", FieldType.TIME),
    Field("plaza", "Plaza"),
    Field("filter_type", "Filtertype", FieldType.CODE),
    Field("trip_def_id", "TripDefID", FieldType.ID),
    Field("payment_type", "Pmnt Type"),
    Field("fare", "Fare", FieldType.AMOUNT),
    Field("tag_status", "St"),
    Field("agency", "AG"),
)

TRANSACTION_FIELDS = (
    Field("trx_id", "Trx ID", FieldType.ID),
    Field("trx_time", "Trx DateTime", FieldType.TIME),
    Field("lane", "Lane"),
    Field("csc_lane", "CSC Lane"),
    Field("trx_type", "Trx Typ"),
    Field("fwd_axles", "Fwd", FieldType.CODE),
    Field("trip_ref", "Trip"),
    Field("protocol", "Protocol"),
)

PLATE_READ_FIELDS = (
    Field("csc", "CSC"),
    Field("lane", "Lane"),
    Field("trx_time", "Trx DateTime", FieldType.TIME),
    Field("confidence_text", "OCR Cnfd"),
    Field("trip_ref", "Trip ID"),
)

UNSENT_FIELDS = (
    Field("trx_date", "Trx Date", FieldType.DATE, required=True),
    Field("plaza", "Plaza"),
    Field("trx_type", "Trx Type", FieldType.CODE, required=True),
    Field("unsent", "Unsent", FieldType.COUNT, required=True),
)


def get_file_layout(feed: Feed, rules: Rules) -> Layout:
    """Return the layout of a feed's files under the given rules."""
    layout = get_table_layout(feed, rules)
    return replace(layout, time_layouts=()) if rules.infer_time_layouts else layout


def get_table_layout(feed: Feed, rules: Rules) -> Layout:
    """Return the layout of a feed supplied as a table of strings. Time formats are never inferred."""
    match feed := Feed(feed):
        case Feed.TRIPS:
            time_formats = rules.trip_time_layouts
            return Layout(
                feed, rules.trip_preamble, TRIP_FIELDS, "entry_time", time_formats
            )
        case Feed.TRANSACTIONS:
            preamble = rules.transaction_preamble
            time_formats = rules.transaction_time_layouts
            return Layout(
                feed, preamble, TRANSACTION_FIELDS, "trx_time", time_formats, "lane"
            )
        case Feed.PLATE_READS:
            time_formats = rules.ocr_time_layouts
            return Layout(
                feed, rules.ocr_preamble, PLATE_READ_FIELDS, "trx_time", time_formats
            )
        case Feed.UNSENT:
            time_formats = rules.unsent_time_layouts
            return Layout(
                feed,
                rules.unsent_preamble,
                UNSENT_FIELDS,
                "trx_date",
                time_formats,
                "plaza",
            )
        case Feed.TRANSMITTALS:
            preamble = rules.transmittal_preamble
            time_formats = rules.transmittal_time_layouts
            bands = tuple(
                band for band, width in rules.transmittal_bands for _ in range(width)
            )
            fields = _build_transmittal_fields(rules)
            return Layout(
                feed, preamble, fields, "trx_date", time_formats, "plaza", bands
            )


def _build_transmittal_fields(rules: Rules) -> tuple[Field, ...]:
    def build_count_field(
        band: str, heading: str, if_absent: str | None = None
    ) -> Field:
        name = f"{band} {heading}".lower().replace(" ", "_")
        return Field(
            name, heading, FieldType.COUNT, band, required=True, if_absent=if_absent
        )

    fields = [
        Field("trx_date", "Trx Date", FieldType.DATE, band="", required=True),
        Field("plaza", "Plaza", band=""),
    ]
    for band in rules.transmittal_types:
        if band in rules.unsent_types:
            fields.append(build_count_field(band, "Unsent"))
        else:
            fields += [
                build_count_field(band, "Accept"),
                build_count_field(band, "Prev Accept", if_absent="0"),
            ]
    return tuple(fields)
