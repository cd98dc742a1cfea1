"""Strict parsers for export fields. Malformed values yield null instead of raising an error.

Each cast is guarded by a regex, because Spark's casts are more lenient than the export format and
incur the cost of an exception for every value they reject.

The functions take and return Spark SQL expression strings. A feed has up to nineteen fields to
parse, and SQL strings need one JVM call where `Column` operations would need thousands.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

_INTEGER = " *[+-]?[0-9]+ *"
_AMOUNT = r" *[+-]?(?:[0-9]+(?:\.[0-9]{0,2})?|\.[0-9]{1,2}) *"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = '"[^"]*+(?:""[^"]*+)*+"'

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

# Maps each layout token to its datetime unit and the regex that matches it.
_LAYOUT_TOKENS = {
    "yyyy": ("year", "(?!0000)[0-9]{4}"),
    "yy": ("year", "[0-9]{2}"),
    "MMM": ("month", "[A-Za-z]{3,9}"),
    "MM": ("month", "[0-9]{2}"),
    "M": ("month", "[0-9]{1,2}"),
    "dd": ("day", "[0-9]{2}"),
    "d": ("day", "[0-9]{1,2}"),
    "HH": ("hour", "[0-9]{2}"),
    "H": ("hour", "[0-9]{1,2}"),
    "hh": ("hour", "0[1-9]|1[0-2]"),
    "h": ("hour", "0?[1-9]|1[0-2]"),
    "mm": ("minute", "[0-9]{2}"),
    "ss": ("second", "[0-9]{2}"),
    "SSS": ("fraction", "[0-9]{3}"),
    "S": ("fraction", "[0-9]{1,9}"),
    "a": ("half", "[AP]M"),
}
_LAYOUT_TOKEN_PATTERN = re.compile(f"({'|'.join(_LAYOUT_TOKENS)})")
_ISO_DATE = ("year", "-", "month", "-", "day")
_ISO_TIME = (*_ISO_DATE, " ", "hour", ":", "minute", ":", "second")


def split_fields(line: str) -> str:
    """Split a CSV line into unquoted, untrimmed fields; empty fields become empty strings.

    A double-quoted field may contain commas and escaped (doubled) quotes. Other quotes are literal.
    """
    raw_fields = (
        rf"regexp_extract_all(concat({line}, ','), r'\G({_QUOTED}|[^,]*+),', 1)"
    )
    is_quoted = f"""startswith(field, '"') AND {_full_match("field", _QUOTED)}"""
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    fields = f"transform({raw_fields}, field -> if({is_quoted}, {unquoted}, field))"
    return f"""if(contains({line}, '"'), {fields}, split({line}, ','))"""


def parse_integer(text: str, data_type: str = "bigint") -> str:
    """Parse ASCII digits with an optional sign and surrounding spaces; null on overflow."""
    return f"if({_full_match(text, _INTEGER)}, try_cast({text} AS {data_type}), NULL)"


def parse_count(text: str) -> str:
    """Parse an integer with optional thousands separators, such as `1,200`."""
    return parse_integer(f"replace({text}, ',')")


def parse_percent(text: str) -> str:
    """Parse an integer percentage with an optional percent sign, such as `93%`."""
    return parse_integer(f"replace({text}, '%')")


def parse_amount(text: str) -> str:
    """Parse a plain monetary amount with at most two decimal places."""
    return f"if({_full_match(text, _AMOUNT)}, try_cast({text} AS decimal(12,2)), NULL)"


def parse_date(text: str, *layouts: str) -> str:
    """Parse a valid date that exactly matches the date part of a layout, such as `MM/dd/yyyy`."""
    date_parts = dict.fromkeys(map(date_part, validate_layouts(layouts)))
    return _coalesce(
        [
            f"try_cast({_reformat_datetime(text, part, _ISO_DATE)} AS date)"
            for part in date_parts
        ]
    )


def parse_time(text: str, *layouts: str) -> str:
    """Parse a valid timestamp that exactly matches a layout, with no time zone conversion."""

    def parse_with_layout(layout: str) -> str:
        template = (*_ISO_TIME, ".", "fraction") if "S" in layout else _ISO_TIME
        timestamp = (
            f"try_cast({_reformat_datetime(text, layout, template)} AS timestamp_ntz)"
        )
        if "a" not in layout:
            return timestamp
        hour_offset = (
            f"if(contains({text}, 'PM'), 12, 0) - if(hour({timestamp}) = 12, 12, 0)"
        )
        return f"{timestamp} + make_dt_interval(0, {hour_offset})"

    return _coalesce(
        [parse_with_layout(layout) for layout in validate_layouts(layouts)]
    )


def month_number(month_name: str) -> str:
    """Convert an English month name or its three-letter abbreviation to the month number."""
    month_lookup = {
        name: n for n, month in enumerate(MONTH_NAMES, 1) for name in (month[:3], month)
    }
    entries = ", ".join(f"'{name}', {number}" for name, number in month_lookup.items())
    return f"try_element_at(map({entries}), lower({month_name}))"


def date_part(layout: str) -> str:
    """Return `layout` without its time of day."""
    return re.search("[yMd].*[yMd]", layout)[0]


def validate_layouts(layouts: Sequence[str]) -> Sequence[str]:
    """Validate and return `layouts`: at least one, each with a full date and no repeated unit."""
    for layout in layouts or [""]:
        units = [
            _LAYOUT_TOKENS[token][0] for token in _LAYOUT_TOKEN_PATTERN.findall(layout)
        ]
        is_complete = {"year", "month", "day"} <= set(units) and ("h" in layout) == (
            "a" in layout
        )
        has_invalid_chars = re.search(
            "[^-/.,:_ T]", _LAYOUT_TOKEN_PATTERN.sub("", layout)
        )
        if not is_complete or len(set(units)) < len(units) or has_invalid_chars:
            raise ValueError(
                f"{layout!r} must be made of yyyy, MM, dd and optionally a time of day"
            )
    return layouts


def _coalesce(exprs: Sequence[str]) -> str:
    return f"coalesce({', '.join(exprs)})"


def _full_match(text: str, pattern: str) -> str:
    return rf"rlike({text}, r'\A{pattern}\z')"


def _reformat_datetime(text: str, layout: str, template: Sequence[str]) -> str:
    """Reformat `text` from `layout` to `template`, defaulting missing units to 00."""
    tokens = _LAYOUT_TOKEN_PATTERN.findall(layout)
    pattern = "".join(
        f"({_LAYOUT_TOKENS[part][1]})" if part in _LAYOUT_TOKENS else re.escape(part)
        for part in _LAYOUT_TOKEN_PATTERN.split(layout)
    )
    # When every token is fixed-width, `substr` is much faster than matching the regex again.
    if all(len(token) > 1 and token != "MMM" for token in tokens):
        exprs = [
            f"substr({text}, {layout.index(token) + 1}, {len(token)})"
            for token in tokens
        ]
    else:
        exprs = [
            rf"regexp_extract({text}, r'\A{pattern}\z', {n + 1})"
            for n in range(len(tokens))
        ]
    unit_exprs = {
        _LAYOUT_TOKENS[token][0]: expr
        for token, expr in zip(tokens, exprs, strict=True)
    }
    if "yy" in tokens:
        unit_exprs["year"] = f"concat('20', {unit_exprs['year']})"
    if "MMM" in tokens:
        unit_exprs["month"] = f"string({month_number(unit_exprs['month'])})"
    parts = [
        unit_exprs.get(part, "'00'") if part.isalpha() else f"'{part}'"
        for part in template
    ]
    return f"if({_full_match(text, pattern)}, concat({', '.join(parts)}), NULL)"
