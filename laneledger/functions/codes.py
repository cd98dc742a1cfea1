"""Column expressions that classify and validate the codes in toll records."""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from laneledger.rules import NO_DIRECTION, Rules

IMAGE_CLASS = "IMG"
TAG_CLASS = "AVI"


def direction(code_col: str, rules: Rules) -> Column:
    """Return the highest-priority direction in a plaza or lane code, or `NA` if none matches."""
    matches = [
        F.when(F.col(code_col).contains(name), name) for name in rules.directions
    ]
    return F.coalesce(*matches, F.lit(NO_DIRECTION))


def is_counted(id_col: str) -> Column:
    """Return whether a record counts as a vehicle: null ids count, but placeholder id 0 doesn't."""
    return ~F.col(id_col).eqNullSafe(0)


def is_real_id(id_col: str) -> Column:
    """Return whether an id is neither null nor 0, and so identifies a record across files."""
    return F.col(id_col).isNotNull() & (F.col(id_col) != 0)


def is_valid_tag(status_col: str, rules: Rules) -> Column:
    """Return whether a tag status contains any of the valid letters, ignoring case."""
    letters = [
        to_case(letter)
        for letter in rules.valid_tag_letters
        for to_case in (str.upper, str.lower)
    ]
    has_valid_letter = reduce(
        or_, map(F.col(status_col).contains, letters), F.lit(False)
    )
    return F.isnotnull(status_col) & has_valid_letter


def is_invalid_type(type_col: str, rules: Rules) -> Column:
    """Return whether the untrimmed transaction type is invalid, ignoring case; nulls propagate."""
    invalid_pattern = "|".join(map(re.escape, rules.invalid_types)) or "(?!)"
    # Most rows have one of a few common types, and equality checks are far cheaper than a regex.
    common_types = (*rules.tag_types, IMAGE_CLASS)
    valid_types = [
        name
        for name in common_types
        if not re.fullmatch(invalid_pattern, name, re.IGNORECASE)
    ]
    return ~F.col(type_col).isin(valid_types) & F.col(type_col).rlike(
        rf"(?iu)\A(?:{invalid_pattern})\z"
    )


def read_class(type_col: str) -> Column:
    """Return the transaction type for plate image reads, and the tag class for all others."""
    return F.when(F.col(type_col).contains(IMAGE_CLASS), F.col(type_col)).otherwise(
        TAG_CLASS
    )


def axle_class(axles_col: str, rules: Rules) -> Column:
    """Clamp the axle count to the reporting range, preserving nulls."""
    min_axles, max_axles = rules.axle_range
    axles = F.col(axles_col)
    return F.when(
        axles.isNotNull(),
        F.least(F.greatest(axles, F.lit(min_axles)), F.lit(max_axles)),
    )
