"""Fault injection helpers that simulate a crash after a write or corrupt selected files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from laneledger.sinks.outputs import OutputFolder


def corrupt_files(directory: Path, pattern: str) -> None:
    """Corrupt the files matching `pattern` so that any attempt to read them fails the test."""
    files = list(directory.glob(pattern))
    assert files
    for path in files:
        path.write_text("not a table")


@contextmanager
def stopped_after_writing(table: str) -> Iterator[None]:
    """Inject and expect a job failure after `table` is written but before it is committed."""
    original_save = OutputFolder.save

    def save_then_fail(output_folder, name, *args, **kwargs):
        result = original_save(output_folder, name, *args, **kwargs)
        if name.startswith(table):
            raise RuntimeError("stopped by the test")
        return result

    with (
        mock.patch.object(OutputFolder, "save", save_then_fail),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield
