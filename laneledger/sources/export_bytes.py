"""Executor-side access to export files: format detection and line-aligned reads."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyarrow.fs import FileInfo, FileSystem

from laneledger.sources import bzip2_blocks
from laneledger.sources.unpacking import (
    CHUNK_BYTES,
    PLAIN,
    SIGNATURE_BYTES,
    detect_file_format,
    holds_tar,
    unpack,
)

# `form` values for permanently and temporarily unreadable files, respectively.
DAMAGED, UNAVAILABLE = "damaged", "unavailable"
PIECE_BYTES = 1 << 20


@dataclass(frozen=True)
class ExportFile:
    """An export file with the `size` and format (`form`) recorded when it was inspected.

    Offsets refer to the bytes as stored. Plain text and bzip2 are splittable; archives and other
    formats must be read in full. A line belongs to the range containing the preceding newline.
    """

    store: FileSystem
    path: str
    size: int = 0
    form: str = PLAIN

    def look(self) -> FileInfo | None:
        """Return the file's current metadata, or None if it is missing or access is denied."""
        try:
            file_info = self.store.get_file_info(self.path)
        except PermissionError:
            return None
        return file_info if file_info.is_file else None

    def sniff(self) -> str:
        """Detect the file format from its magic bytes."""
        with self.store.open_input_file(self.path) as raw_file:
            return detect_file_format(raw_file.read(SIGNATURE_BYTES))

    def holds_tar(self) -> bool:
        """Return whether the decompressed content is a tar archive."""
        with self.store.open_input_file(self.path) as raw_file:
            return holds_tar(self.form, raw_file)

    def marks(self, start: int, end: int) -> list[bzip2_blocks.BlockMarker]:
        """Return the block markers in a byte range of a bzip2 file."""
        with self.store.open_input_file(self.path) as raw_file:
            return list(bzip2_blocks.find_marks(raw_file, start, end))

    def chunks(self, start: int, end: int) -> Iterator[bytes]:
        """Yield a range's decompressed bytes in chunks that may split lines.

        Raises `CorruptFileError` when corrupt data is reached.
        """
        if self.form in (DAMAGED, UNAVAILABLE) or start >= end:
            return
        with self.store.open_input_file(self.path) as raw_file:
            if raw_file.size() < self.size:
                raise FileNotFoundError(
                    f"{self.path} is no longer the file that was examined"
                )
            if self.form == PLAIN:
                for offset in range(start, end, CHUNK_BYTES):
                    yield raw_file.read_at(min(CHUNK_BYTES, end - offset), offset)
            elif (start, end) == (0, self.size):
                yield from unpack(self.form, raw_file)
            else:
                yield from bzip2_blocks.decompress_range(
                    raw_file, start, end, self.size
                )

    def pieces(self, start: int, end: int, least: int = PIECE_BYTES) -> Iterator[bytes]:
        """Yield a range in line-aligned chunks, flushing once `least` bytes are buffered."""
        buffer, is_aligned = bytearray(), start == 0
        for chunk in self.chunks(start, end):
            if not is_aligned:
                _, newline, chunk = chunk.partition(b"\n")
                is_aligned = bool(newline)
            buffer += chunk
            if len(buffer) >= least and b"\n" in chunk:
                split_at = buffer.rindex(b"\n") + 1
                yield bytes(buffer[:split_at])
                del buffer[:split_at]
        for chunk in self.chunks(end, self.size) if is_aligned else ():
            remainder, newline, _ = chunk.partition(b"\n")
            buffer += remainder + newline
            if newline:
                break
        if buffer:
            yield bytes(buffer)

    def lines(self, start: int, end: int) -> Iterator[bytes]:
        """Yield each line in a range without its trailing newline."""
        for chunk in self.pieces(start, end, least=1):
            yield from chunk.removesuffix(b"\n").split(b"\n")

    def line(self, line_number: int) -> bytes | None:
        """Return the line at the one-based `line_number`, or None if there is no such line."""
        return next(islice(self.lines(0, self.size), line_number - 1, None), None)
