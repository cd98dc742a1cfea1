"""Tests for loading synthetic files that are removed, modified or listed in a manifest."""

from __future__ import annotations

import os
from itertools import islice
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem

from laneledger.plans.loading import FeedStore
from laneledger.rules import Rules
from laneledger.runtime import checkpoint
from laneledger.sinks import keyed_log
from laneledger.sources import exports, listing, ranges
from laneledger.sources.drop_folder import DropFolder
from laneledger.sources.export_bytes import ExportFile
from laneledger.sources.feeds import Feed
from laneledger.sources.listing import ManifestCheckpoint
from laneledger.streaming.folder_watch import FolderWatcher
from tests.builders import collect_sorted_rows, build_trip_csv, write_files
from tests.faults import corrupt_files, stopped_after_writing

WAIT_UNTIL_SETTLED_RULES = Rules(wait_until_settled=True)
MANIFEST_RULES = Rules(delivery_manifest="delivered.txt")
FIRST = "01/01/2024 10:00:00"
SECOND = "01/02/2024 10:00:00"
A, B, C = (f"TripTxnDetail {letter}" for letter in "abc")


def states(store: FeedStore) -> list[tuple]:
    return collect_sorted_rows(store.delivery_report().drop("feed"))


def append_to_manifest(drop_dir: Path, text: str) -> None:
    with open(drop_dir / MANIFEST_RULES.delivery_manifest, "a", newline="") as manifest:
        manifest.write(text)


def test_file_removed_or_modified_after_listing_is_retried_on_next_load(
    spark, tmp_path
):
    drop_dir = tmp_path / "drop"
    store = FeedStore(spark, str(tmp_path / "store"))
    folder = DropFolder(
        spark, write_files(drop_dir, dict.fromkeys([A, B, C], build_trip_csv(FIRST)))
    )
    listing_df = checkpoint(folder.describe(folder.list_files()))
    (drop_dir / A).rename(tmp_path / A)
    write_files(drop_dir, {B: build_trip_csv(FIRST, SECOND)})

    rejects_df = exports.read_feed(folder.examine(listing_df), Feed.TRIPS).rejects
    assert collect_sorted_rows(rejects_df, "source_file", "reason") == [
        (A, "unavailable"),
        (B, "unavailable"),
    ]
    assert store.load(folder, listing_df, max_files=2, strict=True) == 1
    assert states(store) == [(C, "stored", 1, 0)]
    (tmp_path / A).rename(drop_dir / A)
    assert store.load_new_files(folder.path) == 2
    assert states(store) == [
        (A, "stored", 1, 0),
        (B, "stored", 2, 0),
        (C, "stored", 1, 0),
    ]


def test_file_removed_during_read_does_not_block_other_files(
    spark, tmp_path, monkeypatch
):
    drop_dir = tmp_path / "drop"
    original_examine = DropFolder.examine

    def examine_then_remove_file(folder, files_df):
        result = original_examine(folder, files_df)
        if (drop_dir / A).exists():
            (drop_dir / A).rename(tmp_path / A)
        return result

    monkeypatch.setattr(DropFolder, "examine", examine_then_remove_file)
    store = FeedStore(spark, str(tmp_path / "store"))
    assert (
        store.load_new_files(
            write_files(drop_dir, dict.fromkeys([A, B], build_trip_csv(FIRST)))
        )
        == 1
    )
    assert states(store) == [(B, "stored", 1, 0)]


def test_permission_error_marks_file_unavailable_not_corrupt(tmp_path, monkeypatch):
    def raise_permission_error(file):
        raise PermissionError(file.path)

    monkeypatch.setattr(ExportFile, "sniff", raise_permission_error)
    file = ExportFile(LocalFileSystem(), f"{write_files(tmp_path, {A: 'text'})}/{A}")
    (byte_range,) = ranges.cut({"size": None, "modified": None}, file, 100)
    assert byte_range["form"] == "unavailable"


def test_files_are_loaded_and_replaced_only_once_stable(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    store = FeedStore(spark, str(tmp_path / "store"), WAIT_UNTIL_SETTLED_RULES)

    def write_and_load(file_contents: dict[str, str]) -> list[tuple]:
        store.load_new_files(write_files(drop_dir, file_contents))
        return [row[1:] for row in states(store)]

    assert (
        write_and_load(
            {A: build_trip_csv(SECOND), B: build_trip_csv(FIRST, "?"), C: ""}
        )
        == [("pending", 0, 0)] * 3
    )
    (drop_dir / C).rename(tmp_path / C)
    assert write_and_load({}) == [("stored", 1, 0), ("stored", 1, 1), ("absent", 0, 0)]
    unaffected_paths = set(tmp_path.glob("store/trip_details/*/date=2024-01-02/*"))
    (tmp_path / C).rename(drop_dir / C)
    updated_files = {B: build_trip_csv(SECOND, SECOND, "")}
    assert write_and_load(updated_files) == [
        ("stored", 1, 0),
        ("pending", 1, 1),
        ("pending", 0, 0),
    ]
    assert write_and_load({}) == [("stored", 1, 0), ("stored", 3, 0), ("stored", 0, 1)]

    assert collect_sorted_rows(store.loaded_files(), "source_file", "batch") == [
        (A, 0),
        (B, 1),
        (C, 1),
    ]
    assert unaffected_paths and all(path.exists() for path in unaffected_paths)
    assert spark.read.parquet(str(tmp_path / "store" / "trip_details")).count() == 4
    assert store.load_new_files(str(drop_dir)) == 0


@pytest.mark.parametrize(
    ("last_write", "then"),
    [("loaded_files/batch=1", (1, 1)), ("trip_details/batch=0", (2, 0))],
)
def test_interrupted_file_replacement_is_atomic(spark, tmp_path, last_write, then):
    drop_dir = tmp_path / "drop"
    store = FeedStore(spark, str(tmp_path / "store"), MANIFEST_RULES)
    write_files(drop_dir, {A: build_trip_csv(FIRST, "?")})
    append_to_manifest(drop_dir, f"{A}\n")
    store.load_new_files(str(drop_dir))
    write_files(drop_dir, {A: build_trip_csv(FIRST, SECOND)})
    append_to_manifest(drop_dir, f"{A}\n")
    with stopped_after_writing(last_write):
        store.load_new_files(str(drop_dir))
    assert collect_sorted_rows(store.rows_per_file(), "loaded", "rejected") == [then]
    store.load_new_files(str(drop_dir))
    assert states(store) == [(A, "stored", 2, 0)]
    assert not list(tmp_path.glob("store/replacements/**/part-*"))


def test_uncommitted_replacement_preserves_existing_rows(spark, tmp_path):
    drop_dir = tmp_path / "drop"
    store_dir = str(tmp_path / "store")
    FeedStore(spark, store_dir).load_new_files(
        write_files(drop_dir, {A: build_trip_csv(FIRST)})
    )
    os.utime(drop_dir / A, (0, 86400))
    append_to_manifest(drop_dir, f"{A}\n")
    with stopped_after_writing("loaded_files/batch=1"):
        FeedStore(spark, store_dir, MANIFEST_RULES).load_new_files(str(drop_dir))
    FeedStore(spark, store_dir).load_new_files(
        write_files(drop_dir, {B: build_trip_csv(FIRST)})
    )
    assert states(FeedStore(spark, store_dir)) == [
        (A, "stored", 1, 0),
        (B, "stored", 1, 0),
    ]


def test_watcher_inspects_only_new_manifest_entries(spark, tmp_path, monkeypatch):
    drop_dir = tmp_path / "drop"
    call_log = tmp_path / "looked at"
    original_describe = ranges.describe

    def describe_spy(row, file):
        with open(call_log, "a") as log_file:
            log_file.write(row["source_file"] + "\n")
        return original_describe(row, file)

    def run_watcher(manifest_text: str) -> list[str]:
        append_to_manifest(drop_dir, manifest_text)
        call_log.write_text("")
        FolderWatcher(
            spark, str(drop_dir), str(tmp_path / "store"), MANIFEST_RULES
        ).run()
        return sorted(call_log.read_text().splitlines())

    monkeypatch.setattr(ranges, "describe", describe_spy)
    monkeypatch.delattr(DropFolder, "watch")
    write_files(
        drop_dir,
        dict.fromkeys([A, C, "TripTxnDetail unannounced"], build_trip_csv(FIRST)),
    )
    assert run_watcher(f"{A}\r\nnotes.txt\n../{A}\n{A}\n{B}\n{C[:-1]}") == [A, B]
    write_files(drop_dir, {B: build_trip_csv(FIRST, SECOND)})
    assert run_watcher(f"{C[-1]}\n") == [B, C]
    assert run_watcher("") == []
    store = FeedStore(spark, str(tmp_path / "store"))
    assert states(store) == [
        (A, "stored", 1, 0),
        (B, "stored", 2, 0),
        (C, "stored", 1, 0),
    ]


def test_manifest_entry_lookup_does_not_scan_earlier_batches(
    spark, tmp_path, monkeypatch
):
    drop_dir = tmp_path / "drop"
    store = FeedStore(spark, str(tmp_path / "store"), MANIFEST_RULES)
    monkeypatch.setattr(keyed_log, "FAN_IN", 2)
    write_files(drop_dir, dict.fromkeys([A, B], build_trip_csv(FIRST)))
    append_to_manifest(drop_dir, f"{A}\n{B}\n")
    assert store.load_new_files(str(drop_dir), max_files=1) == 2
    append_to_manifest(drop_dir, f"{A}\n")
    assert store.load_new_files(str(drop_dir)) == 0

    corrupt_files(tmp_path, "store/loaded_files/*/part-*")
    write_files(drop_dir, {B: build_trip_csv(FIRST, SECOND), C: build_trip_csv(SECOND)})
    append_to_manifest(drop_dir, f"{A}\n{B}\n{C}\n")
    assert store.load_new_files(str(drop_dir)) == 2
    assert collect_sorted_rows(store.rows_per_file(), "source_file", "loaded") == [
        (A, 1),
        (B, 2),
        (C, 1),
    ]


def test_manifest_is_read_in_byte_ranges_and_reread_when_replaced(spark, tmp_path):
    names = [f"OCR é {number:03}" for number in range(60)]
    folder = DropFolder(spark, str(tmp_path), rules=MANIFEST_RULES, range_bytes=110)
    append_to_manifest(tmp_path, "\n".join([*names[:20], ""]))
    start_checkpoint = ManifestCheckpoint.parse(str(folder.bookmark()))
    append_to_manifest(tmp_path, "\n".join([*names[20:], ""]))
    assert collect_sorted_rows(
        folder.announced(start_checkpoint, folder.bookmark()), "source_file"
    ) == [*zip(names[20:])]
    write_files(
        tmp_path, {MANIFEST_RULES.delivery_manifest: "\n".join([*names[::-1], ""])}
    )
    assert collect_sorted_rows(
        folder.announced(start_checkpoint, folder.bookmark()), "source_file"
    ) == [*zip(names)]


def test_local_directory_is_listed_lazily(tmp_path, monkeypatch):
    write_files(tmp_path, dict.fromkeys(map(str, range(50)), "text"))
    entries = os.scandir(tmp_path)
    monkeypatch.setattr(listing.os, "scandir", lambda path: entries)
    local_listing = listing.walk(LocalFileSystem(), str(tmp_path))
    assert (len(list(islice(local_listing, 10))), len(list(entries))) == (10, 40)
    subtree_listing = listing.walk(
        SubTreeFileSystem(str(tmp_path), LocalFileSystem()), ""
    )
    assert [row["size"] for row in subtree_listing] == [4] * 50
