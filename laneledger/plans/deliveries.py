"""Track the files each load found in the drop folder, so the next can tell which are stable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.sinks.incremental import SnapshotTable
from laneledger.sinks.outputs import OutputFolder
from laneledger.sources.listing import ManifestCheckpoint

STORED = "stored"
PENDING = "pending"
ABSENT = "absent"
# A file is considered unchanged if all of these columns match.
FILE_VERSION_COLUMNS = ["source_file", "size", "modified"]


class DeliveryLog:
    """Log of the size, modification time and `state` of each file checked by the last load.

    A file is `stored` if the listed version is in the tables, `absent` if it wasn't found, and
    `pending` otherwise. The log is written after the data, so a load interrupted between the two
    writes compares against the same log on retry and skips only what it had already committed.
    """

    def __init__(self, output: OutputFolder) -> None:
        schema = "source_file string, size bigint, modified timestamp, state string"
        self._table = SnapshotTable(output, "deliveries", schema)

    def states(self) -> DataFrame:
        """Return each `source_file` with its `state`."""
        return self._table.read().select("source_file", "state")

    def waiting(self) -> DataFrame:
        """Return each pending or absent `source_file`, which needs to be checked again."""
        return self.states().filter(F.col("state") != STORED).select("source_file")

    def bookmark(self) -> ManifestCheckpoint:
        """Return the checkpoint marking how much of the folder's manifest has been processed."""
        return ManifestCheckpoint.parse(self._table.note())

    def compare(self, listing: DataFrame, whole_folder: bool) -> DataFrame:
        """Add `settled` to `listing`: whether the file exists and is unchanged since the last load.

        If `whole_folder` is true, logged files missing from the listing are added with a null size.
        """
        previous = self._table.read().select(
            "source_file", F.struct(*FILE_VERSION_COLUMNS).alias("earlier")
        )
        joined = listing.join(
            previous, "source_file", "full" if whole_folder else "left"
        )
        is_stable = F.isnotnull("size") & F.struct(*FILE_VERSION_COLUMNS).eqNullSafe(
            F.col("earlier")
        )
        return joined.select(*FILE_VERSION_COLUMNS, is_stable.alias("settled"))

    def record(
        self,
        compared_files: DataFrame,
        loaded_files: DataFrame,
        checkpoint: ManifestCheckpoint,
    ) -> None:
        """Commit the states of `compared_files`, based on the versions now in `loaded_files`."""
        loaded_versions = loaded_files.select(
            *FILE_VERSION_COLUMNS, F.lit(True).alias("held")
        )
        state = (
            F.when(F.isnull("size"), ABSENT)
            .when(F.col("settled") & F.col("held"), STORED)
            .otherwise(PENDING)
        )
        file_states = compared_files.join(
            loaded_versions, FILE_VERSION_COLUMNS, "left"
        ).withColumn("state", state)
        self._table.commit(
            self._table.next_batch(), file_states.hint("rebalance"), str(checkpoint)
        )
