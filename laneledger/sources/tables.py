"""Read feeds that are already split into columns and stored as one Parquet table each."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from laneledger import filesystem
from laneledger.functions.parsing import date_part
from laneledger.operators.periods import in_month
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import broadcast_if_small
from laneledger.sources.feeds import Feed, get_table_layout
from laneledger.sources.screening import validate_transmittals, validate_unsent_counts

TABLE_NAMES = {
    Feed.TRANSMITTALS: "transmittals",
    Feed.TRIPS: "trip_details",
    Feed.TRANSACTIONS: "lane_transactions",
    Feed.PLATE_READS: "ocr_reads",
    Feed.UNSENT: "unsent_counts",
}
OUTLIER_DAYS_SCHEMA = "outlier_date date, reason string"


@dataclass(frozen=True)
class FeedTables:
    """Reader for a folder of tables named `<table>.parquet`.

    In each feed's table, `source_file` and `row_ord` identify a row and its position in the
    export, and `received_at` is the export's arrival time.
    """

    spark: SparkSession
    folder: str
    rules: Rules = DEFAULT_RULES

    def trips(self) -> DataFrame:
        """Return one row per trip passage, so a trip can repeat within a file."""
        return self.records(Feed.TRIPS)

    def transactions(self) -> DataFrame:
        """Return one row per vehicle passing through a lane."""
        return self.records(Feed.TRANSACTIONS)

    def plate_reads(self) -> DataFrame:
        """Return one row per OCR read of a plate image."""
        return self.records(Feed.PLATE_READS)

    def transmittals(self) -> DataFrame:
        """Return one row per transmitted batch of trips, with counts as unparsed strings."""
        return self.table(TABLE_NAMES[Feed.TRANSMITTALS])

    def unsent_counts(self) -> DataFrame:
        """Return one row per batch of unsent transactions, with date and count as strings."""
        df = self.table(TABLE_NAMES[Feed.UNSENT])
        return df if _has_raw_schema(df) else self._as_text(Feed.UNSENT, df)

    def outlier_days(self) -> DataFrame:
        """Return the manually maintained list of days excluded from calculations."""
        return self.table("outlier_days", OUTLIER_DAYS_SCHEMA)

    def records(self, feed: Feed, month: dt.date | None = None) -> DataFrame:
        """Return a feed's valid, typed rows, optionally filtered to one `month`.

        A missing unsent counts table is treated as empty.
        """
        layout = get_table_layout(feed, self.rules)
        name = TABLE_NAMES[feed]
        if feed == Feed.TRANSMITTALS:
            df = validate_transmittals(self.table(name), self.rules).records
        elif feed != Feed.UNSENT:
            df = self.table(name, layout.schema)
        elif not self.has(name):
            df = self.spark.createDataFrame([], layout.schema)
        elif _has_raw_schema(df := self.table(name)):
            df = validate_unsent_counts(df, self.rules).records
        return df.filter(in_month(month, layout.dated_by)) if month else df

    def records_for(self, month: dt.date) -> dict[Feed, DataFrame]:
        """Return the records from each feed that one month's reports depend on.

        Deduplication keeps a trip's first row, which may have a different date. Trips therefore
        include every file that overlaps the month in full, or come from `_contenders` when
        deduplicating across files.
        """
        records = {feed: self.records(feed, month) for feed in Feed}
        if self.rules.dedup_across_files:
            return records | {Feed.TRIPS: self._contenders(month)}
        files_df = broadcast_if_small(
            records[Feed.TRIPS].select("source_file").distinct()
        )
        return records | {
            Feed.TRIPS: self._trips_around(month).join(
                files_df, "source_file", "left_semi"
            )
        }

    def has(self, name: str) -> bool:
        """Return whether the named table exists in the folder."""
        return filesystem.exists(self.spark, f"{self.folder}/{name}.parquet")

    def table(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table from the folder. An explicit schema avoids a schema inference job."""
        path = f"{self.folder}/{name}.parquet"
        if not self.has(name):
            raise FileNotFoundError(f"There is no table {path}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(filesystem.literal_path(path))

    def _trips_around(self, month: dt.date) -> DataFrame:
        """Return at least all trip rows from every file that has a row in `month`."""
        return self.trips()

    def _contenders(self, month: dt.date) -> DataFrame:
        """Return the candidate rows needed to deduplicate the trips of `month` across files."""
        return self.trips()

    def _as_text(self, feed: Feed, df: DataFrame) -> DataFrame:
        layout = get_table_layout(feed, self.rules)
        string_cols = {
            field.name: F.col(field.name).cast("string") for field in layout.fields
        }
        string_cols[layout.dated_by] = F.date_format(
            layout.dated_by, date_part(layout.time_layouts[0])
        )
        return df.withColumns(string_cols)


def _has_raw_schema(unsent_df: DataFrame) -> bool:
    return unsent_df.schema["trx_date"].dataType == StringType()


def read_delivery_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Stream rows from Parquet files delivered to `folder` or any of its subfolders.

    Batch size isn't capped, so a delivery's files land in one micro-batch if moved in together.
    """
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", filesystem.ANY_FILE_AGE)
        .parquet(filesystem.literal_path(folder))
    )
