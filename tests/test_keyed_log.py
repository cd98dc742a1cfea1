"""Tests for KeyedLog lookups on synthetic keys: results against a dict, and file pruning."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from laneledger import filesystem
from laneledger.sinks import keyed_log
from laneledger.sinks.keyed_log import KeyedLog
from laneledger.sinks.outputs import OutputFolder
from tests.builders import collect_sorted_rows, table
from tests.faults import corrupt_files


@pytest.fixture
def log(spark, tmp_path, monkeypatch) -> KeyedLog:
    monkeypatch.setattr(keyed_log, "FAN_IN", 3)
    monkeypatch.setattr(keyed_log, "ROWS_PER_BUCKET", 50)
    output = OutputFolder(spark, str(tmp_path / "store [1]"))
    return KeyedLog(output, "log", "name string, size long", key="name")


def append(log: KeyedLog, batch: int, names: list[str], committed: bool = True) -> None:
    """Write a batch without running a Spark job, setting `size` to ten times the batch number."""
    (folder := Path(log.output.path, log.name, f"batch={batch}")).mkdir(parents=True)
    schema = pa.schema({"name": pa.string(), "size": pa.int64()})
    pq.write_table(
        pa.table([names, [10 * batch] * len(names)], schema=schema), folder / "part-0"
    )
    if committed:
        log.commit(batch)


def find(log: KeyedLog, *names: str | None):
    return log.find(table(log.output.spark, "name string", [*zip(names)]))


def test_next_batch_uses_logarithmic_number_of_commit_checks(log, monkeypatch):
    for batch in range(70):
        assert (log.next_batch(), log.last_batch()) == (
            batch,
            batch - 1 if batch else None,
        )
        append(log, batch, [])
    append(log, 70, [], committed=False)
    calls, is_committed = [], KeyedLog.is_committed
    monkeypatch.setattr(
        KeyedLog, "is_committed", lambda *args: calls.append(1) or is_committed(*args)
    )
    assert log.next_batch() == 70
    assert len(calls) <= 14


def test_lookup_returns_latest_committed_row_per_key_before_and_after_merge(log):
    rng = random.Random(3)
    latest_by_key = {}
    names = [f"é {number}" for number in range(200)]
    assert find(log, "a").isEmpty()
    for batch in range(13):
        append(
            log,
            batch,
            batch_names := rng.sample(names, rng.randint(0, 40) * (batch > 2)),
        )
        latest_by_key |= {name: (name, 10 * batch, batch) for name in batch_names}
        if batch in (2, 6, 12):
            log.merge()
        if batch in (2, 8):
            assert collect_sorted_rows(find(log, *names)) == sorted(
                latest_by_key.values()
            )
    append(log, 13, names, committed=False)
    assert collect_sorted_rows(find(log, *names, *names, None, "unknown")) == sorted(
        latest_by_key.values()
    )
    assert find(log).isEmpty()


def test_lookup_scan_size_stays_bounded_as_log_grows(log):
    for batch in range(27):
        append(log, batch, [f"{batch}/{number}" for number in range(100)])
        if batch in (2, 26):
            log.merge()
            corrupt_files(Path(log.output.path), "log/*/part-*")
            result = find(log, "1/7", "unknown")
            assert collect_sorted_rows(result) == [("1/7", 10, 1)]
            assert len(result.inputFiles()) <= 2
    bucket_files = Path(log.output.path).glob("log_index/*/*/bucket=*/part-*")
    assert max(pq.read_metadata(path).num_rows for path in bucket_files) < 100


def test_interrupted_merge_is_ignored_and_can_be_retried(log, monkeypatch):
    def raise_error(*_):
        raise RuntimeError("stopped by the test")

    for batch in range(3):
        append(log, batch, ["a", str(batch)])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="by the test"
    ):
        patch.setattr(filesystem, "touch", raise_error)
        log.merge()
    corrupt_files(Path(log.output.path), "log_index/*/*/bucket=*/part-*")
    assert collect_sorted_rows(find(log, "a", "0")) == [("0", 0, 0), ("a", 20, 2)]
    log.merge()
    corrupt_files(Path(log.output.path), "log/*/part-*")
    assert collect_sorted_rows(find(log, "a", "0")) == [("0", 0, 0), ("a", 20, 2)]
