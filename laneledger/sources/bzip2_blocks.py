"""Decompress byte ranges of a bzip2 file so that large files can be split across tasks.

A bzip2 stream is a sequence of independent blocks. Each block, and the stream footer, starts with a
48-bit marker and a checksum, which need not be byte-aligned. A block belongs to the range in which
its marker starts and is decompressed as a standalone stream.

A block must end exactly at the next marker, and a footer exactly at the next stream, so the entire
file is validated. Compressed data can match a marker by chance, which also raises
`CorruptFileError`. Only a sequential read from the start can confirm that the file is corrupt.
"""

from __future__ import annotations

import bz2
import re
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from typing import NamedTuple

from pyarrow import NativeFile

from laneledger.sources.unpacking import CHUNK_BYTES, CorruptFileError

# bzip2 magic numbers: the digits of pi and sqrt(pi).
_BLOCK_MARK = 0x314159265359
_END_MARK = 0x177245385090
_MARK_BITS, _CHECKSUM_BITS = 48, 32
_HEADER = b"BZh9"
# Maximum number of bytes spanned by a marker and its checksum.
_SPAN = 11
# A block holds 900,000 symbols of at most 20 bits.
_MAX_BLOCK_BYTES = 3 << 20


class BlockMarker(NamedTuple):
    """The bit offset and stored checksum of a block or end-of-stream marker."""

    bit: int
    is_end: bool
    checksum: int


def find_marks(stored: NativeFile, start: int, end: int) -> Iterator[BlockMarker]:
    """Yield the markers that start in the byte range [`start`, `end`), in order."""
    for offset in range(start, end, CHUNK_BYTES):
        length = min(CHUNK_BYTES, end - offset)
        buffer = stored.read_at(length + _SPAN, offset).ljust(length + _SPAN, b"\0")
        for marker in sorted(_find_markers(buffer, length)):
            yield marker._replace(bit=8 * offset + marker.bit)


def decompress_range(
    stored: NativeFile, start: int, end: int, size: int
) -> Iterator[bytes]:
    """Decompress each block that starts in the given byte range. `size` is the file size."""
    marks = find_marks(stored, start, min(end + _MAX_BLOCK_BYTES, size))
    for marker, next_marker in pairwise(chain(marks, [None])):
        if marker.bit >= 8 * end:
            return
        if marker.is_end:
            _validate_stream_boundary(stored, marker, next_marker, size)
        elif next_marker is None or next_marker.bit - marker.bit > 8 * _MAX_BLOCK_BYTES:
            raise CorruptFileError("A block has no end")
        else:
            yield _decompress_block(stored, marker, next_marker.bit)


def checksums_match(marks: Iterable[BlockMarker]) -> bool:
    """Check that the markers form a complete file and each stream checksum matches its blocks."""
    combined_crc, last_marker = 0, None
    for marker in marks:
        if last_marker is None and marker.bit != 8 * len(_HEADER):
            return False
        if marker.is_end and marker.checksum != combined_crc:
            return False
        rotated = (combined_crc << 1 | combined_crc >> _CHECKSUM_BITS - 1) % (
            1 << _CHECKSUM_BITS
        )
        combined_crc = 0 if marker.is_end else rotated ^ marker.checksum
        last_marker = marker
    return last_marker is not None and last_marker.is_end


def _find_markers(buffer: bytes, length: int) -> Iterator[BlockMarker]:
    """Find markers by searching for the five whole bytes that are fixed at each bit alignment."""
    for magic in (_BLOCK_MARK, _END_MARK):
        for shift in range(8):
            pattern = (magic << 8 - shift).to_bytes(7)[1:6]
            pos = -1
            while 0 <= (pos := buffer.find(pattern, pos + 2) - 1) < length:
                bits = _read_bits(
                    buffer[pos : pos + _SPAN], shift, _MARK_BITS + _CHECKSUM_BITS
                )
                candidate, checksum = divmod(bits, 1 << _CHECKSUM_BITS)
                if candidate == magic:
                    yield BlockMarker(8 * pos + shift, magic == _END_MARK, checksum)


def _read_bits(data: bytes, bit_offset: int, count: int) -> int:
    return int.from_bytes(data) >> 8 * len(data) - bit_offset - count & (1 << count) - 1


def _decompress_block(stored: NativeFile, marker: BlockMarker, end_bit: int) -> bytes:
    (offset, bit_offset), count = divmod(marker.bit, 8), end_bit - marker.bit
    block = _read_bits(
        stored.read_at((bit_offset + count + 7) // 8, offset), bit_offset, count
    )
    payload = (block << _MARK_BITS | _END_MARK) << _CHECKSUM_BITS | marker.checksum
    count += _MARK_BITS + _CHECKSUM_BITS
    try:
        return bz2.decompress(
            _HEADER + (payload << -count % 8).to_bytes((count + 7) // 8)
        )
    except (OSError, ValueError) as exc:
        raise CorruptFileError("A block can't be unpacked") from exc


def _validate_stream_boundary(
    stored: NativeFile, end: BlockMarker, next_marker: BlockMarker | None, size: int
) -> None:
    """Require a stream to be followed by EOF or by the next stream's header and first marker."""
    stream_end = (end.bit + _MARK_BITS + _CHECKSUM_BITS + 7) // 8
    if next_marker is None and stream_end == size:
        return
    is_adjacent = next_marker is not None and next_marker.bit == 8 * (
        stream_end + len(_HEADER)
    )
    if not (
        is_adjacent
        and re.fullmatch(rb"BZh[1-9]", stored.read_at(len(_HEADER), stream_end))
    ):
        raise CorruptFileError("There are stray bytes after a stream")
