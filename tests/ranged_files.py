"""Cutting one file into linked ranges within the test's own process, as tasks would."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

from pyarrow.fs import LocalFileSystem

from laneledger.sources import ranges
from laneledger.sources.export_bytes import ExportFile


def write_and_split_file(
    path: Path, content: bytes, range_bytes: int, header_lines: tuple[int, ...] = ()
) -> tuple[ExportFile, list[dict]]:
    """Write a file, and return it as it was found, with its ranges."""
    path.write_bytes(content)
    file = ExportFile(LocalFileSystem(), str(path), len(content))
    spans = list(ranges.cut({"size": None, "modified": None}, file, range_bytes))
    if len(spans) > 1:
        file = replace(file, form=spans[0]["form"])
        summaries = [
            next(ranges.summarize(span, file, bool(header_lines))) for span in spans
        ]
        for summary in summaries:
            summary["marks"] = [mark._asdict() for mark in summary.get("marks") or ()]
        spans = list(ranges.link({"summaries": summaries}, file, header_lines))
    return replace(file, form=spans[0]["form"]), spans
