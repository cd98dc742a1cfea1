"""Parquet tables with idempotent writes of numbered batches.

Neither table type modifies files in place, so an interrupted job can safely retry its batch.
Each table expects one writer at a time.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laneledger import filesystem
from laneledger.runtime import checkpoint
from laneledger.sinks.outputs import OutputFolder

_COMMIT_MARKER_PREFIX = "_committed_"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class AppendTable:
    """A table partitioned by batch (`batch=N`). Rewriting a batch overwrites its partition."""

    output: OutputFolder
    name: str
    schema: str
    by_date: bool = False

    def write(self, batch: int, rows: DataFrame) -> None:
        """Write the rows of one batch."""
        self.output.save(
            self._folder(batch), _conform_to_schema(rows, self.schema), self.by_date
        )

    def has(self, batch: int) -> bool:
        """Return whether the batch's partition exists, even if only partially written."""
        return self.output.has(self._folder(batch))

    def commit(self, batch: int, note: str = "") -> None:
        """Mark a batch as committed, for this table and any tables written along with it."""
        _write_commit_marker(self.output, self._folder(batch), batch, note)

    def is_committed(self, batch: int) -> bool:
        """Return whether the batch has a commit marker, without listing other batches."""
        folder = f"{self.output.path}/{self._folder(batch)}"
        return bool(
            filesystem.list_matching_names(
                self.output.spark, folder, f"{_COMMIT_MARKER_PREFIX}*"
            )
        )

    def note(self) -> str:
        """Return the latest batch's commit note, such as a source offset."""
        return _latest_commit_note(self.output, self.name)

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return self.output.has(self.name)

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return max(_read_commit_markers(self.output, self.name), default=None)

    def next_batch(self) -> int:
        """Return the batch ID that follows the latest commit."""
        return max(_read_commit_markers(self.output, self.name), default=-1) + 1

    def read(self, max_batch: int | None) -> DataFrame:
        """Read batches through `max_batch`, including the `batch` column; None returns no rows."""
        schema = f"{self.schema}, batch bigint"
        if max_batch is None or not self.exists():
            return _empty_dataframe(self.output.spark, schema)
        path = filesystem.literal_path(f"{self.output.path}/{self.name}")
        return (
            self.output.spark.read.schema(schema)
            .parquet(path)
            .filter(F.col("batch") <= max_batch)
        )

    def read_batches(self, batches: Collection[int]) -> DataFrame:
        """Read the given fully written batches without listing other partitions."""
        return self.read_numbered(batches).drop("batch")

    def read_numbered(self, batches: Collection[int]) -> DataFrame:
        """Read the same rows as `read_batches`, including the `batch` column."""
        return self._read_only([self._folder(batch) for batch in batches])

    def read_folders(self, partition_keys: DataFrame) -> DataFrame:
        """Read only the partitions matching `partition_keys` on `batch` and, if present, `date`.

        Partition values are collected to the driver, which must list those folders for any scan.
        Other partitions are not listed.
        """
        if "date" not in partition_keys.columns:
            batches = [
                row.batch for row in partition_keys.select("batch").distinct().collect()
            ]
            return self._read_only(
                [self._folder(batch) for batch in batches if self.has(batch)]
            )
        partitions = partition_keys.select("batch", "date").distinct().collect()
        return self._read_only(
            [
                f"{self._folder(batch)}/date={date or _NULL_PARTITION}"
                for batch, date in partitions
            ]
        )

    def _read_only(self, folders: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not folders:
            return _empty_dataframe(self.output.spark, schema)
        paths = [
            f"{filesystem.literal_path(self.output.path)}/{folder}"
            for folder in folders
        ]
        reader = self.output.spark.read.option(
            "basePath", f"{self.output.path}/{self.name}"
        )
        return reader.schema(schema).parquet(*paths)

    def _folder(self, batch: int) -> str:
        return f"{self.name}/batch={batch}"


@dataclass(frozen=True)
class TwoPhaseDelete:
    """Deletes rows from an `AppendTable` in two phases, each safe to interrupt and retry.

    `prepare` stages the affected partition paths and their retained rows under `name`.
    `apply` overwrites those partitions from the staged data, then discards it.
    """

    table: AppendTable
    name: str

    def prepare(self, deletes: DataFrame) -> None:
        """Stage the deletion of rows that match `deletes` on all its columns, including `batch`.

        Only those batches are scanned, and only partitions with a match are read in full.
        """
        table, output = self.table, self.table.output
        matches = table.read_folders(deletes).join(
            deletes, deletes.columns, "left_semi"
        )
        partitions = checkpoint(matches.select(self._keys).distinct())
        existing_rows = table.read_folders(partitions)
        output.save(
            f"{self.name}/kept",
            existing_rows.join(deletes, deletes.columns, "left_anti"),
        )
        output.save(
            f"{self.name}/folders", partitions.select(self._path().alias("folder"))
        )
        _write_commit_marker(output, f"{self.name}/folders", 0)

    def apply(self) -> None:
        """Apply the staged deletion, if any."""
        output = self.table.output
        if not _read_commit_markers(output, self.name):
            return
        staging_path = filesystem.literal_path(f"{output.path}/{self.name}")
        retained_rows, affected_partitions = (
            output.spark.read.parquet(f"{staging_path}/{name}")
            for name in ("kept", "folders")
        )
        writer = retained_rows.hint("rebalance", *self._keys).write.partitionBy(
            self._keys
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            f"{output.path}/{self.table.name}", "overwrite"
        )
        rewritten = retained_rows.select(self._keys).distinct().select(self._path())
        for (empty_partition,) in affected_partitions.subtract(
            rewritten
        ).toLocalIterator():
            output.retire(f"{self.table.name}/{empty_partition}")
        self.discard()

    def discard(self) -> None:
        """Discard the staged data."""
        for name in ("folders", "kept"):
            self.table.output.retire(f"{self.name}/{name}")

    @property
    def _keys(self) -> list[str]:
        return ["batch", "date"] if self.table.by_date else ["batch"]

    def _path(self) -> Column:
        """Return each row's partition path, relative to the table root."""
        values = [
            F.nvl(F.col(key).cast("string"), F.lit(_NULL_PARTITION))
            for key in self._keys
        ]
        return F.format_string("/".join(f"{key}=%s" for key in self._keys), *values)


@dataclass(frozen=True)
class SnapshotTable:
    """A small, report-sized table that each batch fully rewrites from the previous version.

    Versions rotate through a fixed set of folders. A version is only visible once its commit
    marker exists, so readers and retried batches always find the previous version intact.
    """

    output: OutputFolder
    name: str
    schema: str
    versions_kept: int = 3

    def last_batch(self) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return max(_read_commit_markers(self.output, self.name), default=None)

    def next_batch(self) -> int:
        """Return the batch ID that follows the latest commit."""
        return max(_read_commit_markers(self.output, self.name), default=-1) + 1

    def note(self) -> str:
        """Return the latest batch's commit note, such as a source offset."""
        return _latest_commit_note(self.output, self.name)

    def read(self) -> DataFrame:
        """Read the latest committed version, or an empty DataFrame before the first commit."""
        return self._version(self.last_batch())

    def read_before(self, batch: int) -> DataFrame:
        """Read the version immediately preceding `batch`."""
        committed = sorted(_read_commit_markers(self.output, self.name))
        is_contiguous = batch - 1 in committed if batch else True
        if not is_contiguous or max(committed, default=batch) > batch:
            raise ValueError(
                f"Batch {batch} doesn't follow batches {committed} of {self.name}: "
                "the table and its job's progress must be kept together"
            )
        return self._version(batch - 1 if batch else None)

    def commit(self, batch: int, rows: DataFrame, note: str = "") -> None:
        """Write and commit `rows` as the snapshot for `batch`."""
        self.output.save(self._slot(batch), _conform_to_schema(rows, self.schema))
        _write_commit_marker(self.output, self._slot(batch), batch, note)

    def _slot(self, batch: int) -> str:
        return f"{self.name}/version-{batch % self.versions_kept}"

    def _version(self, batch: int | None) -> DataFrame:
        if batch is None:
            return _empty_dataframe(self.output.spark, self.schema)
        path = filesystem.literal_path(f"{self.output.path}/{self._slot(batch)}")
        return self.output.spark.read.schema(self.schema).parquet(path)


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `target` with `updates` merged in, replacing rows on `keys` and inserting the rest.

    `updates` is evaluated only once, as required for stateful streaming aggregation output.
    """
    combined = updates.withColumn("newer", F.lit(1)).unionByName(
        target.select(*updates.columns, F.lit(0).alias("newer"))
    )
    value_cols = [name for name in updates.columns if name not in keys]
    return combined.groupBy(*keys).agg(
        *[F.max_by(name, "newer").alias(name) for name in value_cols]
    )


def _write_commit_marker(
    output: OutputFolder, folder: str, batch: int, note: str = ""
) -> None:
    """Create an empty marker file with the note in its name, so both are committed atomically."""
    name = f"{_COMMIT_MARKER_PREFIX}{batch}_{note}".removesuffix("_")
    filesystem.touch(output.spark, f"{output.path}/{folder}/{name}")


def _read_commit_markers(output: OutputFolder, table: str) -> dict[int, str]:
    markers = filesystem.list_matching_names(
        output.spark, f"{output.path}/{table}", f"*/{_COMMIT_MARKER_PREFIX}*"
    )
    parts = [
        marker.removeprefix(_COMMIT_MARKER_PREFIX).partition("_") for marker in markers
    ]
    return {int(batch): note for batch, _, note in parts}


def _latest_commit_note(output: OutputFolder, table: str) -> str:
    return max(_read_commit_markers(output, table).items(), default=(0, ""))[1]


def _conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    return rows.to(StructType.fromDDL(schema))


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in fields]
    )
