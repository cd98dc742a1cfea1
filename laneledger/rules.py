"""Business rules and export format settings, passed to every job as a single argument."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields, replace
from pathlib import Path
from typing import get_args, get_type_hints

from laneledger.functions.parsing import validate_layouts

NO_DIRECTION = "NA"


@dataclass(frozen=True)
class Rules:
    """Configuration for classifying trips, tag reads and outages, and for parsing exports."""

    # Column bands of a transmittal export from left to right, as (name, number of columns).
    transmittal_bands: tuple[tuple[str, int], ...] = (
        ("", 3),
        ("TOTAL", 8),
        ("TYPE1", 8),
        ("TYPE2", 8),
        ("TYPE93", 8),
        ("TYPE99", 8),
        ("TYPE94", 1),
        ("TYPE96", 1),
        ("TYPE97", 6),
        ("TYPE92", 8),
        ("TYPE90", 8),
        ("TYPE95", 8),
        ("TYPE98", 8),
    )
    # Transaction types of the transmittal summary, in sheet order.
    transmittal_types: tuple[str, ...] = (
        "TYPE1",
        "TYPE2",
        "TYPE90",
        "TYPE95",
        "TYPE98",
        "TYPE99",
        "TYPE97",
        "TYPE96",
        "TYPE92",
    )
    # Types whose band contains a single count of unsent trips instead of accepted trips.
    unsent_types: tuple[str, ...] = ("TYPE96",)
    # Types that must have at least one transmission on every date.
    monitored_types: tuple[str, ...] = ("TYPE1", "TYPE2", "TYPE90")
    # Unsent transaction types that are flagged when the daily total exceeds the limit.
    watched_unsent_codes: tuple[int, ...] = (500, 505)
    unsent_limit: int = 0

    # Disposition codes that mark a trip as billable.
    trip_filter_codes: tuple[int, ...] = (0, 71, 73, 96, 98)
    # A tag status containing any of these letters (case-insensitive) is a valid or motorcycle tag.
    valid_tag_letters: tuple[str, ...] = ("v", "m")
    # Whether to deduplicate trips across overlapping exports instead of only within each file.
    dedup_across_files: bool = False

    # Directions of travel; a code that matches several resolves to the first one listed here.
    directions: tuple[str, ...] = ("NB", "SB", "EB", "WB")
    # Transaction types that are tag reads, and those that are not vehicle passages.
    tag_types: tuple[str, ...] = ("HOV", "AVI")
    invalid_types: tuple[str, ...] = ("BUF", "UNK", "SPU")
    # Start and end of the tolling hours, both exclusive.
    tolling_hours: tuple[int, int] = (5, 19)
    # Minimum and maximum axle counts that the axle report distinguishes.
    axle_range: tuple[int, int] = (2, 6)
    # Minimum confidence score for a plate read to pass.
    ocr_threshold: int = 90

    # Minimum number of consecutive zero-volume hours that counts as an outage.
    min_zero_run: int = 2
    # Hours of the day in which trips are expected; if empty, every hour with an observed trip.
    trip_hours: tuple[int, ...] = ()
    # An hour is flagged as low volume below this fraction of the median for that hour of the day.
    low_volume_share: float = 0.25
    # Alert when the daily fraction of transactions built into trips is below this threshold.
    build_rate_floor: float = 0.85
    # Tag readers are considered down when an hour's tag share is at or below this threshold.
    tag_share_floor: float = 0.0

    # Number of lines before the header in each export type.
    transmittal_preamble: int = 6
    trip_preamble: int = 0
    transaction_preamble: int = 0
    ocr_preamble: int = 4
    unsent_preamble: int = 6
    # Accepted datetime patterns (layouts) per feed; the first match is used. A layout consists of
    # separators and yyyy, MM, dd, HH, mm, ss. M, d and H need no leading zero, and hh or h with a
    # is a 12-hour clock with AM/PM. yy is a year from 2000, MMM an English month name, and S
    # fractional seconds of any length. Dates are parsed with the layout's date part.
    transmittal_time_layouts: tuple[str, ...] = ("MM/dd/yyyy",)
    trip_time_layouts: tuple[str, ...] = ("MM/dd/yyyy HH:mm:ss",)
    transaction_time_layouts: tuple[str, ...] = ("MM/dd/yyyy HH:mm:ss",)
    ocr_time_layouts: tuple[str, ...] = ("MM/dd/yyyy HH:mm:ss",)
    unsent_time_layouts: tuple[str, ...] = ("MM/dd/yyyy",)
    # Files with one of these name prefixes are still being delivered and are skipped.
    unfinished_prefixes: tuple[str, ...] = ()
    # Whether to infer each file's time layout from its values instead of using the lists above.
    infer_time_layouts: bool = False
    # Whether quoted fields may contain line breaks. Otherwise every line is a record.
    multiline_fields: bool = False
    # Whether to ingest a file only once it is unchanged since the previous load, and reload it if
    # it changes. Otherwise a file is loaded as soon as it is discovered and never reloaded.
    wait_until_settled: bool = False
    # Manifest text file in the landing folder; each export's name is appended on delivery. If
    # set, the folder is never listed and each load reads only the new manifest lines.
    delivery_manifest: str = ""

    def __post_init__(self) -> None:
        for name, expected in get_type_hints(Rules).items():
            if not _fits(getattr(self, name), expected):
                type_label = expected if get_args(expected) else expected.__name__
                raise ValueError(f"{name} must be of type {type_label}")
        missing_bands = set(self.transmittal_types) - {
            band for band, _ in self.transmittal_bands
        }
        if missing_bands:
            raise ValueError(
                f"Transmittal types without a band: {sorted(missing_bands)}"
            )
        unreported_types = set(self.monitored_types) - set(self.transmittal_types)
        if unreported_types:
            raise ValueError(
                f"Monitored types that are not reported: {sorted(unreported_types)}"
            )
        if self.min_zero_run < 1:
            raise ValueError("min_zero_run must be at least 1")
        for name in _time_layout_rule_names():
            validate_layouts(getattr(self, name))

    @property
    def reported_directions(self) -> tuple[str, ...]:
        """All possible values of a `direction` column."""
        return (*self.directions, NO_DIRECTION)

    def with_time_layouts(self, *layouts: str) -> Rules:
        """Return a copy of these rules in which every feed accepts only `layouts`."""
        return replace(self, **dict.fromkeys(_time_layout_rule_names(), layouts))

    def for_separate_files(self) -> Rules:
        """Validate and return these rules for a job that processes each trip file independently."""
        if self.dedup_across_files:
            raise ValueError(
                "This job works file by file, so it can't deduplicate across files"
            )
        return self

    @classmethod
    def from_toml(cls, path: str | Path) -> Rules:
        """Load rules from a TOML file whose top-level keys override the defaults."""
        settings = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = settings.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(f"Unknown rules in {path}: {sorted(unknown_keys)}")
        return cls(**{name: _frozen(value) for name, value in settings.items()})


def _time_layout_rule_names() -> list[str]:
    tuple_fields = [
        field.name for field in fields(Rules) if isinstance(field.default, tuple)
    ]
    return [name for name in tuple_fields if name.endswith("_time_layouts")]


def _fits(value: object, expected: type) -> bool:
    type_args = get_args(expected)
    if not type_args:
        return isinstance(value, int | float if expected is float else expected)
    if not isinstance(value, tuple | list):
        return False
    if type_args[-1] is Ellipsis:
        type_args = type_args[:1] * len(value)
    return len(value) == len(type_args) and all(map(_fits, value, type_args))


def _frozen(value: object) -> object:
    return tuple(map(_frozen, value)) if isinstance(value, list) else value


DEFAULT_RULES = Rules()
