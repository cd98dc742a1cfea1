"""List the files in a drop folder without holding all their names in memory.

Locally mounted folders are scanned one page at a time, for names only. On other file systems,
PyArrow returns the full listing at once, so large folders should use a manifest: a text file to
which the sender appends each export's name. Tasks read the manifest in byte ranges, resuming from
the previous load's checkpoint.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem

NAMES_PER_PAGE = 10_000
# An upper bound on file name length, and enough bytes to detect that a manifest was replaced.
_TAIL_BYTES = 4096


def walk(fs: FileSystem, folder: str) -> Iterator[dict]:
    """Yield each `source_file` directly in a folder, with size and mtime if the listing has them."""
    if isinstance(fs, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (
                {"source_file": entry.name} for entry in entries if entry.is_file()
            )
        return
    for entry in fs.get_file_info(FileSelector(folder)):
        if entry.is_file:
            yield {
                "source_file": entry.base_name,
                "modified": entry.mtime,
                "size": entry.size,
            }


@dataclass(frozen=True)
class ManifestCheckpoint:
    """A line-aligned byte offset in a manifest, with a checksum of the bytes just before it."""

    offset: int = 0
    checksum: int = 0

    @classmethod
    def parse(cls, serialized: str) -> ManifestCheckpoint:
        """Parse a checkpoint serialized with `str`. An empty string means the manifest's start."""
        return cls(*map(int, serialized.split("-"))) if serialized else cls()

    @classmethod
    def at_end(
        cls, fs: FileSystem, path: str, limit: int | None = None
    ) -> ManifestCheckpoint:
        """Return the checkpoint after the last complete line, within `limit` bytes if given."""
        with fs.open_input_file(path) as manifest:

            def read_tail(offset: int) -> bytes:
                return manifest.read_at(
                    min(offset, _TAIL_BYTES), max(offset - _TAIL_BYTES, 0)
                )

            end = manifest.size() if limit is None else min(limit, manifest.size())
            end -= len(read_tail(end).rpartition(b"\n")[2])
            return cls(end, zlib.crc32(read_tail(end)))

    def __str__(self) -> str:
        return f"{self.offset}-{self.checksum}"
