"""Exactly-once ingestion of export files into typed tables, with support for file withdrawal."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.operators.periods import in_month
from laneledger.plans.deliveries import STORED, FILE_VERSION_COLUMNS, DeliveryLog
from laneledger.plans.trip_index import Retraction, TripIndex
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import (
    broadcast_if_small,
    checkpoint,
    map_concurrently,
    own_checkpoints,
    run_concurrently,
)
from laneledger.sinks.incremental import AppendTable, TwoPhaseDelete
from laneledger.sinks.keyed_log import KeyedLog
from laneledger.sinks.outputs import OutputFolder
from laneledger.sources.drop_folder import DropFolder, Exports
from laneledger.sources.exports import (
    REJECT_SCHEMA,
    inferred_time_layouts,
    read_feed,
    require_no_rejects,
)
from laneledger.sources.feeds import Feed, get_file_layout
from laneledger.sources.listing import ManifestCheckpoint
from laneledger.sources.tables import OUTLIER_DAYS_SCHEMA, TABLE_NAMES, FeedTables
from laneledger.sources.time_votes import TIME_LAYOUT_SCHEMA

# Commit a backlog in batches of this many files, so an interruption loses at most one batch.
MAX_FILES_PER_LOAD = 50_000

_FILE_SCHEMA = "source_file string, form string, size bigint, modified timestamp"


class FeedStore:
    """One typed table per feed, partitioned by batch and date, plus rejects and a file log.

    A load writes its rows first, then commits with a single marker. Readers see only committed
    batches, and the next load overwrites an interrupted one, so no row is lost or duplicated.
    Files are identified by name, so a renamed copy counts as a new file. Missing or temporarily
    unreadable files are deferred to the next load.

    If the rules wait for files to settle or specify a manifest, the store also tracks file size
    and modification time. A changed file then replaces its previous rows and rejects in the same
    commit. With a manifest, loaded file names are indexed, so the cost of a load depends on its own
    files rather than on the load history. If the rules deduplicate trips across files, the store
    also maintains a `trip_index`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.rules = rules
        self._output = output = OutputFolder(spark, folder)
        self._files = KeyedLog(output, "loaded_files", _FILE_SCHEMA, key="source_file")
        self._replaced = AppendTable(
            output, "replaced_files", "source_file string, loaded_in long"
        )
        self._withdrawn = AppendTable(
            output, "withdrawn_files", "feed string, source_file string"
        )
        self._trip_dates = AppendTable(
            output, "trip_file_dates", "source_file string, date date"
        )
        self._deliveries = DeliveryLog(output)
        self._index = TripIndex(spark, f"{folder}/trip_index")

    def is_empty(self) -> bool:
        """Return True if no batch has been committed to this store."""
        return self._files.last_batch() is None

    def table(self, feed: Feed) -> DataFrame:
        """Return a feed's records with a `date` column that supports partition pruning."""
        return self._current(self._records(feed)).drop("batch")

    def trips_around(self, month: dt.date) -> DataFrame:
        """Return a superset of the trip rows from every file that has a row in `month`.

        Each load records the dates in its trip files, so only the relevant partitions are read. A
        store created without this metadata requires a full scan.
        """
        if not self._trip_dates.has(0):
            return self.table(Feed.TRIPS)
        file_dates = self._current(self._trip_dates)
        month_files = file_dates.filter(in_month(month)).select("source_file")
        partitions = file_dates.join(month_files, "source_file", "left_semi")
        return self._unreplaced(
            self._records(Feed.TRIPS).read_folders(partitions)
        ).drop("batch")

    def trip_index(self) -> TripIndex | None:
        """Return the index of each trip's first row across files, or None if missing or stale."""
        return self._index if self._index.note() == self._progress() else None

    def rejects(self) -> DataFrame:
        """Return the rejected files and lines for every `feed`."""
        return _union_all_feeds(lambda feed: self._current(self._rejects(feed))).drop(
            "batch"
        )

    def time_layouts(self) -> DataFrame:
        """Return any inferred `time_layout` per feed and file, with `votes` and `ambiguous`."""
        return _union_all_feeds(
            lambda feed: self._current(self._time_layouts(feed))
        ).drop("batch")

    def row_counts(self) -> DataFrame:
        """Return the stored `row_count` per `feed`, `source_file` and `date`."""
        keys_df = _union_all_feeds(
            lambda feed: self.table(feed).select("source_file", "date")
        )
        return keys_df.groupBy(keys_df.columns).agg(F.count("*").alias("row_count"))

    def rows_per_date(self) -> DataFrame:
        """Return the stored `row_count` and number of source `files` per feed and date."""
        per_date = self.row_counts().groupBy("feed", "date")
        return per_date.agg(
            F.count("*").alias("files"), F.sum("row_count").alias("row_count")
        )

    def rows_per_file(self) -> DataFrame:
        """Count `loaded` and `rejected` rows per feed and file, omitting files with neither."""
        return self._outcomes().drop("first_date", "last_date")

    def load_report(self) -> DataFrame:
        """Return the `form`, row and reject counts, and date range per loaded file and feed."""
        return self._with_outcomes(self.loaded_files().select("source_file", "form"))

    def delivery_report(self) -> DataFrame:
        """Return the current `state`, `loaded` and `rejected` counts per known file and feed."""
        loaded = self.loaded_files().select("source_file")
        states = (
            self._deliveries.states().join(loaded, "source_file", "full").fillna(STORED)
        )
        return self._with_outcomes(states).drop("first_date", "last_date")

    def loaded_files(self) -> DataFrame:
        """Return each loaded `source_file` with its metadata at load time and its `batch` ID."""
        return self._current(self._files)

    def withdrawn_files(self) -> DataFrame:
        """Return the `feed` and `source_file` of each withdrawn file."""
        return self._withdrawn.read(self._withdrawn.last_batch()).drop("batch")

    def load_new_files(
        self,
        drop_folder: str,
        max_files: int = MAX_FILES_PER_LOAD,
        strict: bool = False,
    ) -> int:
        """Load the folder's new files, at most `max_files` per commit, and return the file count.

        With `strict`, any file or line that would be quarantined fails its batch before the commit.
        """
        folder = DropFolder(self.spark, drop_folder, tuple(Feed), self.rules)
        if not self.rules.delivery_manifest:
            return self.load(folder, folder.list_files(), max_files, strict)
        since = self._deliveries.bookmark()
        until = folder.bookmark()
        pending = self._deliveries.waiting()
        with self._writing():
            if since == until and pending.isEmpty():
                return 0
            self._files.merge()
            listing = folder.announced(since, until).unionByName(
                pending, allowMissingColumns=True
            )
            return self._load_tracked(
                folder, listing.distinct(), max_files, strict, until
            )

    def load(
        self,
        folder: DropFolder,
        listing: DataFrame,
        max_files: int = MAX_FILES_PER_LOAD,
        strict: bool = False,
    ) -> int:
        """Load new files from a caller-supplied listing. See `load_new_files`."""
        with self._writing():
            if self.rules.wait_until_settled:
                return self._load_tracked(folder, listing, max_files, strict)
            if not self.is_empty():
                listing = listing.join(self.loaded_files(), "source_file", "left_anti")
            return self._load_in_lots(folder, listing, max_files, strict)

    def withdraw(self, files: DataFrame) -> None:
        """Permanently remove each `source_file` from its `feed`, including its rows and rejects.

        Only the affected batch and date partitions are rewritten. The rows to retain are staged
        first, then a single marker commits the withdrawal. If it is interrupted after the commit,
        the next withdrawal or load completes it. Withdrawing a file is idempotent.
        """
        with self._writing():
            new = checkpoint(
                files.select("feed", "source_file").subtract(self.withdrawn_files())
            )
            if not new.isEmpty():
                batch = self._withdrawn.next_batch()
                self._withdrawn.write(batch, new.hint("rebalance"))
                loaded = self.loaded_files().select("source_file", "batch")
                self._prepare_removals(
                    f"withdrawals/{batch}", new.join(loaded, "source_file")
                )
                self._withdrawn.commit(batch)
                self._finish_removals()

    @contextmanager
    def _writing(self) -> Iterator[None]:
        """Apply an interrupted job's committed deletes on entry; update the trip index on exit."""
        with own_checkpoints(self.spark):
            self._finish_removals()
            yield
            if self.rules.dedup_across_files and not (
                self.is_empty() or self.trip_index()
            ):
                self._update_index()

    def _load_tracked(
        self,
        folder: DropFolder,
        listing: DataFrame,
        max_files: int,
        strict: bool,
        bookmark: ManifestCheckpoint | None = None,
    ) -> int:
        """Load settled files, skipping versions that are already loaded."""
        files = self._deliveries.compare(
            folder.describe(listing), whole_folder=bookmark is None
        )
        if not self.rules.wait_until_settled:
            files = files.withColumn("settled", F.isnotnull("size"))
        files = checkpoint(files)
        file_names = broadcast_if_small(files.select("source_file"))

        def find_loaded_files() -> DataFrame:
            if bookmark is not None:
                return self._files.find(file_names)
            return self.loaded_files().join(file_names, "source_file", "left_semi")

        already_loaded = checkpoint(find_loaded_files())
        to_load = files.filter("settled").join(
            already_loaded, FILE_VERSION_COLUMNS, "left_anti"
        )
        loaded_count = self._load_in_lots(
            folder, to_load, max_files, strict, already_loaded
        )
        self._deliveries.record(
            files, find_loaded_files(), bookmark or self._deliveries.bookmark()
        )
        return loaded_count

    def _load_in_lots(
        self,
        folder: DropFolder,
        files: DataFrame,
        max_files: int,
        strict: bool,
        already_loaded: DataFrame | None = None,
    ) -> int:
        files, loaded_count = checkpoint(files), 0
        for remaining in range(files.count(), 0, -max_files):
            chunk = files
            if remaining > max_files:
                chunk = checkpoint(files.orderBy("source_file").limit(max_files))
                files = files.filter(
                    F.col("source_file") > chunk.agg(F.max("source_file")).first()[0]
                )
            loaded_count += self._commit_load(
                folder.examine(chunk).available(), strict, already_loaded
            )
        return loaded_count

    def _commit_load(
        self, exports: Exports, strict: bool, already_loaded: DataFrame | None
    ) -> int:
        """Load one batch and return its file count. If files disappear, retry without them."""
        if not exports.volumes.available:
            return 0
        batch = self._files.next_batch()
        try:
            self._write_load(batch, exports, strict, already_loaded)
        except Exception:
            remaining = exports.folder.examine(
                exports.versions().drop("form")
            ).available()
            if remaining.volumes.available == exports.volumes.available:
                raise
            return self._commit_load(remaining, strict, already_loaded)
        self._files.commit(batch)
        self._finish_removals()
        return exports.volumes.available

    def _write_load(
        self,
        batch: int,
        exports: Exports,
        strict: bool,
        already_loaded: DataFrame | None,
    ) -> None:
        if already_loaded is not None or self._replaced.has(batch):
            self._prepare_replacement(
                batch, exports, already_loaded or self.loaded_files()
            )
        writes = [partial(self._write, exports, feed, batch, strict) for feed in Feed]
        writes.append(
            partial(self._files.write, batch, exports.versions().hint("rebalance"))
        )
        run_concurrently(self.spark, writes)
        self._note_trip_dates(batch)

    def _prepare_replacement(
        self, batch: int, exports: Exports, already_loaded: DataFrame
    ) -> None:
        """Stage deletes for only the previously loaded versions of these files."""
        stale = checkpoint(
            already_loaded.join(exports.files(), "source_file", "left_semi")
        )
        if self._replaced.has(batch) or not stale.isEmpty():
            self._replaced.write(batch, stale.withColumnRenamed("batch", "loaded_in"))
            delete_keys = stale.select(_explode_file_feeds(), "source_file", "batch")
            self._prepare_removals(f"replacements/{batch}", delete_keys)

    def _write(self, exports: Exports, feed: Feed, batch: int, strict: bool) -> None:
        table = self._records(feed)
        quarantine = self._rejects(feed)
        layouts = self._time_layouts(feed)
        # A feed with no new files is written only to overwrite an interrupted load's output.
        if not (
            exports.has(feed) or any(t.has(batch) for t in (table, quarantine, layouts))
        ):
            return
        if self._withdrawn.last_batch() is not None:
            exports = exports.without(
                self.withdrawn_files().filter(F.col("feed") == feed.value)
            )
        inferred_layouts = inferred_time_layouts(exports, feed, self.rules)
        records, rejects = read_feed(exports, feed, self.rules, inferred_layouts)
        date = F.col(get_file_layout(feed, self.rules).dated_by).cast("date")
        outputs = {table: records.withColumn("date", date), quarantine: rejects}
        if inferred_layouts or layouts.has(batch):
            outputs[layouts] = inferred_layouts or layouts.read(None)
        map_concurrently(
            self.spark, lambda target: target.write(batch, outputs[target]), outputs
        )
        if strict:
            require_no_rejects(quarantine.read_batches([batch]))

    def _note_trip_dates(self, batch: int) -> None:
        trips = self._records(Feed.TRIPS)
        batch_df = trips.read_batches([batch] if trips.has(batch) else [])
        file_dates = batch_df.select("source_file", "date").distinct()
        self._trip_dates.write(batch, file_dates.hint("rebalance"))

    def _prepare_removals(self, name: str, delete_keys: DataFrame) -> None:
        """Stage deletes for the rows and rejects in each `feed` that match `delete_keys`."""
        feeds = [
            Feed(r.feed)
            for r in delete_keys.select("feed").distinct().head(len(Feed) + 1)
        ]
        tasks = []
        for feed in Feed:
            if feed in feeds:
                keys = broadcast_if_small(
                    delete_keys.filter(F.col("feed") == feed.value).drop("feed")
                )
                tasks += [
                    partial(delete.prepare, keys)
                    for delete in self._removals(feed, name)
                ]
            else:
                tasks += [delete.discard for delete in self._removals(feed, name)]
        run_concurrently(self.spark, tasks)

    def _finish_removals(self) -> None:
        commit_logs = {"withdrawals": self._withdrawn, "replacements": self._files}
        for kind, table in commit_logs.items():
            if self._output.has(name := f"{kind}/{table.last_batch()}"):
                deletes = [
                    delete for feed in Feed for delete in self._removals(feed, name)
                ]
                run_concurrently(self.spark, [delete.apply for delete in deletes])

    def _removals(self, feed: Feed, name: str) -> list[TwoPhaseDelete]:
        tables = (self._records(feed), self._rejects(feed))
        return [TwoPhaseDelete(table, f"{name}/{table.name}") for table in tables]

    def _progress(self) -> str:
        return f"{self._files.next_batch()}-{self._withdrawn.next_batch()}"

    def _update_index(self) -> None:
        """Merge the loads and withdrawals committed since the last index update."""
        next_load, next_withdrawal = map(int, (self._index.note() or "0-0").split("-"))
        trips_df = self._current(self._records(Feed.TRIPS))
        retraction = None
        if next_load:
            replaced = self._replaced.read(self._files.last_batch()).filter(
                F.col("batch") >= next_load
            )
            withdrawn = self._withdrawn.read(self._withdrawn.last_batch()).filter(
                (F.col("batch") >= next_withdrawal)
                & (F.col("feed") == Feed.TRIPS.value)
            )
            removed_files = replaced.select("source_file").union(
                withdrawn.select("source_file")
            )
            removed_files = removed_files.filter(
                F.col("source_file").contains(Feed.TRIPS.value)
            )
            retraction = (
                None if removed_files.isEmpty() else Retraction(removed_files, trips_df)
            )
        self._index.merge(
            trips_df.filter(F.col("batch") >= next_load), retraction, self._progress()
        )

    def _current(self, table: AppendTable) -> DataFrame:
        return self._unreplaced(table.read(self._files.last_batch()))

    def _unreplaced(self, df: DataFrame) -> DataFrame:
        """Filter out rows superseded by a committed load, even before they are deleted."""
        if not self._replaced.exists():
            return df
        replaced = self._replaced.read(self._files.last_batch())
        stale = replaced.selectExpr("source_file", "loaded_in AS batch")
        return df.join(stale, stale.columns, "left_anti").select(df.columns)

    def _with_outcomes(self, files: DataFrame) -> DataFrame:
        per_feed = files.select(_explode_file_feeds(), "*")
        load_stats = per_feed.join(self._outcomes(), ["feed", "source_file"], "left")
        return load_stats.fillna(0, ["loaded", "rejected"])

    def _outcomes(self) -> DataFrame:
        rejects = self.rejects().select("feed", "source_file", "reason")
        return (
            self.row_counts()
            .unionByName(rejects, allowMissingColumns=True)
            .groupBy("feed", "source_file")
            .agg(
                F.zeroifnull(F.sum("row_count")).alias("loaded"),
                F.count("reason").alias("rejected"),
                F.min("date").alias("first_date"),
                F.max("date").alias("last_date"),
            )
        )

    def _records(self, feed: Feed) -> AppendTable:
        schema = f"{get_file_layout(feed, self.rules).schema}, date date"
        return AppendTable(self._output, TABLE_NAMES[feed], schema, by_date=True)

    def _rejects(self, feed: Feed) -> AppendTable:
        return AppendTable(self._output, f"rejects/feed={feed}", REJECT_SCHEMA)

    def _time_layouts(self, feed: Feed) -> AppendTable:
        return AppendTable(
            self._output, f"time_layouts/feed={feed}", TIME_LAYOUT_SCHEMA
        )


class StoredTables(FeedTables):
    """Adapter that exposes a `FeedStore` folder as feed tables for the built-in queries.

    The outlier days and any unsent counts saved by the unsent report are read from the same
    folder. If the outlier table is missing, no day is treated as an outlier.
    """

    def transmittals(self) -> DataFrame:
        """Return the loaded transmittal rows, with dates and counts converted back to strings."""
        return self._as_text(Feed.TRANSMITTALS, self.records(Feed.TRANSMITTALS))

    def unsent_counts(self) -> DataFrame:
        """Return the loaded unsent batches, with dates and counts converted back to strings."""
        return self._as_text(Feed.UNSENT, self.records(Feed.UNSENT))

    def outlier_days(self) -> DataFrame:
        """Return the store's outlier days, or an empty DataFrame if the table is missing."""
        if self.has("outlier_days"):
            return super().outlier_days()
        return self.spark.createDataFrame([], OUTLIER_DAYS_SCHEMA)

    def records(self, feed: Feed, month: dt.date | None = None) -> DataFrame:
        """Return a feed's loaded records, reading only the partitions for `month` if given."""
        if feed == Feed.UNSENT and self.has(TABLE_NAMES[feed]):
            return super().records(feed, month)
        df = self._store().table(feed)
        return (df.filter(in_month(month)) if month else df).drop("date")

    def _trips_around(self, month: dt.date) -> DataFrame:
        return self._store().trips_around(month).drop("date")

    def _contenders(self, month: dt.date) -> DataFrame:
        index = self._store().trip_index()
        return index.trips(month) if index else self.trips()

    def _store(self) -> FeedStore:
        return FeedStore(self.spark, self.folder, self.rules)


def _explode_file_feeds() -> Column:
    tokens = F.lit([feed.value for feed in Feed])
    return F.explode(
        F.filter(tokens, lambda token: F.contains("source_file", token))
    ).alias("feed")


def _union_all_feeds(get_df: Callable[[Feed], DataFrame]) -> DataFrame:
    feed_dfs = [
        get_df(feed).select(F.lit(feed.value).alias("feed"), "*") for feed in Feed
    ]
    return reduce(DataFrame.unionByName, feed_dfs)
