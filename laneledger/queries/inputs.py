"""Load cleaned feeds from a table directory as the shared inputs for most queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.operators import plate_reads, transactions, trips
from laneledger.plans.loading import FeedStore, StoredTables
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.sources.feeds import REPORTED_FEEDS, Feed
from laneledger.sources.tables import TABLE_NAMES, FeedTables


def feed_tables(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> FeedTables:
    """Return a reader for `data_dir`, which may hold plain Parquet tables or a feed store."""
    reader_cls = FeedTables if FeedStore(spark, data_dir).is_empty() else StoredTables
    return reader_cls(spark, data_dir, rules)


def prepared_trips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the accepted trips."""
    return trips.prepare_trips(feed_tables(spark, data_dir, rules).trips(), rules)


def trip_tallies(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the report measures for each accepted trip."""
    return trips.with_trip_measures(prepared_trips(spark, data_dir, rules))


def prepared_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return valid transactions with their classification columns."""
    return transactions.prepare_transactions(
        feed_tables(spark, data_dir, rules).transactions(), rules
    )


def transaction_tallies(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the report measures for each valid transaction."""
    return transactions.with_transaction_measures(
        prepared_transactions(spark, data_dir, rules)
    )


def scored_reads(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return eligible plate reads with their confidence scores."""
    return plate_reads.prepare_reads(
        feed_tables(spark, data_dir, rules).plate_reads(), rules
    )


def typed_transmittals(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transmittal rows with a non-null plaza, a valid date and valid counts."""
    return feed_tables(spark, data_dir, rules).records(Feed.TRANSMITTALS)


def feed_records(
    spark: SparkSession,
    data_dir: str,
    rules: Rules = DEFAULT_RULES,
    month: dt.date | None = None,
) -> dict[Feed, DataFrame]:
    """Return typed records for all four feeds, limited to those needed for `month` if given."""
    tables = feed_tables(spark, data_dir, rules)
    if month:
        records = tables.records_for(month)
        return {feed: records[feed] for feed in REPORTED_FEEDS}
    return {feed: tables.records(feed) for feed in REPORTED_FEEDS}


def union_feeds(feed_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union per-feed DataFrames, prepending a `feed` column with the source table name."""
    labeled_dfs = [
        df.select(F.lit(TABLE_NAMES[feed]).alias("feed"), "*")
        for feed, df in feed_dfs.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)
