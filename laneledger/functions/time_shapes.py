"""Spark SQL expressions for parsing dates and timestamps whose layout is unknown.

Most of a layout can be inferred from a single value: the separators, the year length, whether the
month is a name, and the time components. Only the date *order* can be ambiguous. An order is named
after its leading unit: y for year-month-day, M for month-day-year, and d for day-month-year.
Layouts use the same syntax as in `Rules`, with leading zeros optional. Since a layout starts with
the letter of its order, it can be passed wherever an order is expected.

The parts of a value are first extracted into columns that the other expressions reference.
Inlining them at each use would make the generated code too large for the JVM to compile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.parsing import month_number

DAY_FIRST = "'d'"

_DATE = (
    r"([0-9]{1,4}|[A-Za-z]{3,9})([-/. ])([0-9]{1,2}|[A-Za-z]{3,9})(\2|, )([0-9]{1,4})"
)
# Only the hours from 1 to 12 may be followed by AM or PM.
_HOUR = r"0?[1-9]|1[0-2]|[0-9]{1,2}(?=:[0-9:.]+\z)"
_MINUTES_SECONDS = r":[0-5]?[0-9](?::[0-5]?[0-9](?:\.[0-9]{1,9})?)?"
_TIME_OF_DAY = rf"([ T])({_HOUR})({_MINUTES_SECONDS})( ?[AaPp][Mm])?"
_DATETIME_PATTERN = rf"\A{_DATE}(?:{_TIME_OF_DAY})?\z"
_PARTS = "first mark middle next_mark last gap hour past_hour half".split()


def split_time(text: str) -> str:
    """Split a date or timestamp string into an array of parts, all empty if it doesn't match."""
    group_refs = ";".join(f"${index}" for index in range(1, len(_PARTS) + 1))
    # Split on a single literal character; any other delimiter would compile a regex per value.
    return rf"split(regexp_replace({text}, r'{_DATETIME_PATTERN}|\A(?s:.*)', '{group_refs}'), ';')"


def with_time_parts(df: DataFrame, text: str) -> DataFrame:
    """Add a column for each part of `text`, from `part_first` to `part_half`."""
    columns = [
        f"element_at(parts, {index}) AS part_{name}"
        for index, name in enumerate(_PARTS, 1)
    ]
    return df.selectExpr("*", f"{split_time(text)} AS parts").selectExpr("*", *columns)


def with_date_units(parts_df: DataFrame, order: str) -> DataFrame:
    """Set `part_year`, `part_month` and `part_day` according to the given date order."""
    names = ("part_year", "part_month", "part_day")
    return parts_df.withColumns(
        dict(zip(names, map(F.expr, _get_date_units(order)), strict=True))
    )


def default_date_order() -> str:
    """Return the date order assumed for a value unless other values in its file contradict it."""
    return "if(length(part_first) > 2 AND rlike(part_first, '[0-9]'), 'y', 'M')"


def infer_layout_for_order(order: str) -> str:
    """Infer a value's layout for `order`. The date unit columns must use the same order."""
    year_token = "repeat('y', length(part_year))"
    month_token = "if(length(part_month) > 2, 'MMM', 'M')"
    year_first = f"startswith({order}, 'y')"
    month_first = f"startswith({order}, 'M')"
    return f"""concat(
        CASE WHEN {year_first} THEN {year_token} WHEN {month_first} THEN {month_token} ELSE 'd' END, part_mark,
        if({month_first}, 'd', {month_token}), part_next_mark, if({year_first}, 'd', {year_token}), part_gap,
        CASE WHEN part_hour = '' THEN '' WHEN part_half = '' THEN 'H:mm' ELSE 'h:mm' END,
        if(length(part_past_hour) <= 3, '', if(contains(part_past_hour, '.'), ':ss.S', ':ss')),
        substr(' a', 4 - length(part_half)))"""


def parse_time_from_parts() -> str:
    """Build a `timestamp_ntz` from the date unit and time part columns; null if invalid."""
    year = """CASE WHEN length(part_year) IN (2, 4) AND part_year != '0000'
        THEN lpad(part_year, 4, '20') END"""
    # Reject months above 12 (a day in the month position) early; a failed cast costs far more.
    month = f"""CASE WHEN length(part_month) > 2 THEN string({month_number("part_month")})
        WHEN lpad(part_month, 2, '0') <= '12' THEN part_month END"""
    pm_offset = "if(contains(upper(part_half), 'P'), 12, 0)"
    hour = f"if(part_half = '', part_hour, string(int(part_hour) % 12 + {pm_offset}))"
    time_of_day = f"{hour}, part_past_hour"
    return f"try_cast(concat({year}, '-', {month}, '-', part_day, ' ', {time_of_day}) AS timestamp_ntz)"


def parse_time_with_layout(layout: str) -> str:
    """Parse a `timestamp_ntz` using a layout from `infer_layout_for_order`; null on mismatch."""
    return f"if({infer_layout_for_order(layout)} = {layout}, {parse_time_from_parts()}, NULL)"


def _get_date_units(order: str) -> tuple[str, str, str]:
    """Return expressions for the year, month and day strings, given the date order."""
    year_first = f"startswith({order}, 'y')"
    month_first = f"startswith({order}, 'M')"
    return (
        f"if({year_first}, part_first, part_last)",
        f"if({month_first}, part_first, part_middle)",
        f"if({year_first}, part_last, if({month_first}, part_middle, part_first))",
    )
