"""Watch a drop folder and load each export into its feed's table as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from laneledger.plans.loading import MAX_FILES_PER_LOAD, FeedStore
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.sources.drop_folder import DropFolder
from laneledger.sources.feeds import Feed
from laneledger.streaming.job import StreamingJob


class FolderWatcher(StreamingJob):
    """Appends incoming exports to the typed tables and the quarantine of a `FeedStore`.

    Each trigger lists the folder once and the store loads any files it hasn't ingested yet, so
    unreadable files are retried. Files are read by path as in any other load, which splits large
    files across tasks. The stream itself is stateless.

    If the rules specify a manifest, the folder isn't listed. Each trigger checks only new manifest
    lines and pending files, regardless of how many other files the folder contains.
    """

    def __init__(
        self,
        spark: SparkSession,
        drop_folder: str,
        store_folder: str,
        rules: Rules = DEFAULT_RULES,
        every: str | None = None,
        max_files_per_load: int = MAX_FILES_PER_LOAD,
    ) -> None:
        super().__init__(spark, store_folder, rules, every)
        self.store = FeedStore(spark, store_folder, rules)
        self._folder = DropFolder(spark, drop_folder, tuple(Feed), rules)
        self._max_files = max_files_per_load

    def start(self) -> StreamingQuery:
        """Start the query. A backlog is committed in batches of `max_files_per_load` files."""
        ticks_df = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        ).select("value")
        return self._start(
            ticks_df if self.rules.delivery_manifest else self._folder.watch(ticks_df)
        )

    def run(self) -> None:
        """Start the query and block until it terminates."""
        self.start().awaitTermination()

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.rules.delivery_manifest:
            self.store.load_new_files(self._folder.path, self._max_files)
        else:
            self.store.load(self._folder, batch_df, self._max_files)
