"""Decompress a file one stream at a time, validating every byte.

Parallel compressors write multi-stream files. The standard library's file readers silently treat a
corrupt later stream as trailing garbage, which would load a partial file as if it were complete.
Here, any byte that isn't part of a valid stream or valid padding is treated as corruption.

A tar archive, compressed or not, is read by extracting its single file. If it were read as text,
the tar header would merge with the export's first column name, and that column would be all null.
"""

from __future__ import annotations

import bz2
import io
import lzma
import re
import tarfile
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import BinaryIO

import zstandard

PLAIN = "plain"
GZIP = "gzip"
BZIP2 = "bzip2"
XZ = "xz"
ZSTD = "zstd"
ZIP = "zip"
TAR = "tar"
CHUNK_BYTES = 1 << 18
SIGNATURE_BYTES = tarfile.BLOCKSIZE

# Magic bytes for each compression and archive format.
_SIGNATURES = {
    GZIP: rb"\x1f\x8b",
    BZIP2: rb"BZh[1-9]",
    XZ: rb"\xfd7zXZ\x00",
    ZSTD: rb"\x28\xb5\x2f\xfd|[\x50-\x5f]\x2a\x4d\x18",
    ZIP: rb"PK(\x03\x04|\x05\x06)",
    TAR: rb"(?s).{257}ustar(\x0000|  \x00)",
}
_XZ_PADDING_UNIT = 4
# Four bytes of zstd can expand to 128 KB, so an input slice of this size yields at most 32 MB.
_ZSTD_SIP_BYTES = 1 << 10
_CODEC_ERRORS = (lzma.LZMAError, zlib.error, zstandard.ZstdError)


class CorruptFileError(ValueError):
    """A compressed file or archive is truncated, fails an integrity check, or has extra bytes."""


def detect_file_format(header: bytes) -> str:
    """Detect a file's compression or archive format from its leading bytes."""
    return next(
        (
            form
            for form, signature in _SIGNATURES.items()
            if re.match(signature, header)
        ),
        PLAIN,
    )


def unpack(form: str, fileobj: BinaryIO) -> Iterator[bytes]:
    """Return decompressed content in bounded chunks. Corruption is only raised once reached."""
    is_tar, content = _decompress_content(form, fileobj)
    return _read_single_tar_member(content) if is_tar else content


def holds_tar(form: str, fileobj: BinaryIO) -> bool:
    """Return whether the decompressed file is a tar archive, or False if its start is corrupt."""
    try:
        return _decompress_content(form, fileobj)[0]
    except CorruptFileError:
        return False


def _decompress_content(form: str, fileobj: BinaryIO) -> tuple[bool, Iterator[bytes]]:
    """Decompress a file's outer format and return `(is_tar, chunks)` for its content."""
    if form == TAR:
        return True, iter(partial(fileobj.read, CHUNK_BYTES), b"")
    chunks = (
        _read_single_zip_member(fileobj)
        if form == ZIP
        else _decompress_streams(form, fileobj)
    )
    header = b""
    while len(header) < SIGNATURE_BYTES and (chunk := next(chunks, None)) is not None:
        header += chunk
    return bool(re.match(_SIGNATURES[TAR], header)), chain([header], chunks)


class _GzipDecompressor:
    """Decompressor for one gzip member, with the same interface as those for bzip2 and xz."""

    def __init__(self) -> None:
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self.eof = False
        self.needs_input = True
        self.unused_data = b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        output = self._inflater.decompress(
            self._inflater.unconsumed_tail + data, max_length
        )
        self.eof, self.unused_data = self._inflater.eof, self._inflater.unused_data
        self.needs_input = len(output) < max_length
        return output


class _ZstdDecompressor:
    """Decompressor for one zstd frame, with the same interface as those for bzip2 and xz.

    `zstandard` accepts no output size limit, so input is fed in small slices.
    """

    def __init__(self) -> None:
        self._frame = zstandard.ZstdDecompressor().decompressobj()
        self._unread = bytearray()
        self.eof = False
        self.needs_input = True
        self.unused_data = b""

    def decompress(self, data: bytes, max_length: int) -> bytes:
        self._unread += data
        output = bytearray()
        while self._unread and len(output) < max_length and not self._frame.eof:
            output += self._frame.decompress(self._unread[:_ZSTD_SIP_BYTES])
            del self._unread[:_ZSTD_SIP_BYTES]
        self.eof, self.needs_input = self._frame.eof, not self._unread
        if self.eof:
            self.unused_data = self._frame.unused_data + self._unread
        return bytes(output)


_DECOMPRESSORS = {
    GZIP: _GzipDecompressor,
    BZIP2: bz2.BZ2Decompressor,
    XZ: partial(lzma.LZMADecompressor, lzma.FORMAT_XZ),
    ZSTD: _ZstdDecompressor,
}


def _decompress_streams(form: str, fileobj: BinaryIO) -> Iterator[bytes]:
    buffer = fileobj.read(CHUNK_BYTES)
    while buffer:
        decompressor = _DECOMPRESSORS[form]()
        while not decompressor.eof:
            if decompressor.needs_input and not (
                buffer := buffer or fileobj.read(CHUNK_BYTES)
            ):
                raise CorruptFileError("The file ends within a stream")
            try:
                output, buffer = decompressor.decompress(buffer, CHUNK_BYTES), b""
            except (OSError, *_CODEC_ERRORS) as exc:
                raise CorruptFileError("A stream can't be unpacked") from exc
            yield output
        buffer = _skip_padding(
            form, decompressor.unused_data or fileobj.read(CHUNK_BYTES), fileobj
        )


def _skip_padding(form: str, buffer: bytes, fileobj: BinaryIO) -> bytes:
    """Skip zero padding after a stream: 4-byte multiples for xz, or any amount at EOF for gzip."""
    padding_size = 0
    while buffer.startswith(b"\0"):
        remaining = buffer.lstrip(b"\0")
        padding_size += len(buffer) - len(remaining)
        buffer = remaining or fileobj.read(CHUNK_BYTES)
    valid_by_format = {XZ: padding_size % _XZ_PADDING_UNIT == 0, GZIP: not buffer}
    if padding_size and not valid_by_format.get(form):
        raise CorruptFileError("There are stray bytes after a stream")
    return buffer


def _read_single_zip_member(fileobj: BinaryIO) -> Iterator[bytes]:
    try:
        archive = zipfile.ZipFile(_ClampedSeekFile(fileobj))
        (member,) = [entry for entry in archive.infolist() if not entry.is_dir()]
        yield from iter(partial(archive.open(member).read, CHUNK_BYTES), b"")
    except (
        EOFError,
        RuntimeError,
        ValueError,
        zipfile.BadZipFile,
        *_CODEC_ERRORS,
    ) as exc:
        raise CorruptFileError(
            "An archive must hold one sound file, which isn't locked"
        ) from exc
    except OSError as os_error:
        if str(os_error) != "Invalid data stream":
            raise
        raise CorruptFileError("The archive's file can't be unpacked") from os_error


def _read_single_tar_member(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Read a tar archive's single file. Only directories and zero padding may follow it."""
    reader, file_count = _ChunkReader(chunks), 0
    try:
        archive = tarfile.open(fileobj=reader, mode="r|")
        for entry in archive:
            if entry.isdir():
                continue
            if (file_count := file_count + 1) > 1 or not entry.isfile():
                raise CorruptFileError("An archive must hold one file, and no link")
            yield from iter(partial(archive.extractfile(entry).read, CHUNK_BYTES), b"")
    except (tarfile.TarError, ValueError) as exc:
        raise CorruptFileError("The archive can't be unpacked") from exc
    # Drain the input: tarfile treats a corrupt later header as the end of the archive, and stops
    # before the outer format's checksums are verified.
    while reader.read(CHUNK_BYTES):
        pass
    if not (
        file_count
        and reader.filled_to <= archive.offset <= reader.taken - tarfile.BLOCKSIZE
    ):
        raise CorruptFileError(
            "The archive is empty, cut short or followed by stray bytes"
        )


class _ChunkReader:
    """File-like reader over an iterator of chunks.

    `taken` counts the bytes consumed, and `filled_to` is the offset where trailing zeros begin.
    """

    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks, self._held = chunks, bytearray()
        self.taken = self.filled_to = 0

    def read(self, count: int) -> bytes:
        while (
            len(self._held) < count and (chunk := next(self._chunks, None)) is not None
        ):
            if unpadded_size := len(chunk.rstrip(b"\0")):
                self.filled_to = self.taken + unpadded_size
            self.taken += len(chunk)
            self._held += chunk
        data = bytes(self._held[:count])
        del self._held[:count]
        return data


class _ClampedSeekFile:
    """File wrapper that clamps seeks to the file's bounds, as corrupt archives have bad offsets."""

    def __init__(self, fileobj: BinaryIO) -> None:
        self._stored = fileobj
        self._size = fileobj.seek(0, io.SEEK_END)
        self.tell = fileobj.tell
        self.seekable = fileobj.seekable

    def read(self, count: int = -1) -> bytes:
        remaining = self._size - self.tell()
        return self._stored.read(remaining if count < 0 else min(count, remaining))

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origin = {io.SEEK_SET: 0, io.SEEK_CUR: self.tell(), io.SEEK_END: self._size}[
            whence
        ]
        return self._stored.seek(max(0, min(origin + offset, self._size)))
