"""Record boundary detection for exports whose quoted fields may contain line breaks.

A quote opens a quoted field only as the field's first character, and the next quote that isn't
doubled closes it. The only state carried between lines is whether a quoted field is still open.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from typing import NamedTuple

# Longer records are assumed to come from an unbalanced quote, and are truncated and rejected.
MAX_RECORD_BYTES = 64 << 20

_QUOTED_FIELD = rb'(?<![^,\n])"[^"]*+(?:""[^"]*+)*+"'
_PLAIN_QUOTE = rb'(?<=[^,\n])"'
_ALL_CLOSED = re.compile(
    rb'[^"]*+(?:(?:%s|%s)[^"]*+)*+' % (_QUOTED_FIELD, _PLAIN_QUOTE)
)


class Record(NamedTuple):
    """A record's starting line number, its text, and whether all its quotes are closed."""

    row_ord: int
    text: bytes
    closed: bool


def ends_in_quotes(lines: bytes, starts_in_quotes: bool) -> bool:
    """Return whether a quoted field is still open after the given complete lines."""
    if b'"' not in lines:
        return starts_in_quotes
    return _ALL_CLOSED.fullmatch(b'"' * starts_in_quotes + lines) is None


def iter_complete_records(
    range_lines: Iterable[bytes],
    next_lines: Iterable[bytes],
    first_line: int,
    in_quotes: bool,
    header_line: int,
) -> Iterator[Record]:
    """Yield the records that start in `range_lines`. The last may continue into `next_lines`.

    If the range starts `in_quotes`, its leading lines belong to a record from an earlier range.
    Lines up to and including the header are never merged.
    """
    start_line, buffer = None, bytearray()
    lines = chain(zip(range_lines, repeat(True)), zip(next_lines, repeat(False)))
    for line_no, (line, in_range) in enumerate(lines, first_line):
        if not (in_range or start_line):
            return
        is_continuation = in_quotes
        in_quotes = line_no > header_line and ends_in_quotes(line, in_quotes)
        if not (is_continuation or in_quotes):
            yield Record(line_no, line, True)
        elif not is_continuation:
            start_line, buffer = line_no, bytearray(line)
        elif start_line:
            within_limit = len(buffer) < MAX_RECORD_BYTES
            buffer += b"\n" + line if within_limit else b""
            if not in_quotes:
                yield Record(start_line, bytes(buffer), within_limit)
                start_line = None
    if start_line:
        yield Record(start_line, bytes(buffer), False)
