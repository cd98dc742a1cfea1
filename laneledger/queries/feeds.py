"""Queries that apply the same transformation to multiple feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.functions import codes
from laneledger.functions.clock import date_and_hour
from laneledger.functions.parsing import parse_date
from laneledger.operators.month_end import period_summary
from laneledger.operators.periods import Period, in_month
from laneledger.operators.plate_reads import count_reads, prepare_reads
from laneledger.operators.transactions import (
    filter_data_rows,
    prepare_transactions,
    with_transaction_measures,
)
from laneledger.operators.trips import (
    deduplicate_trips,
    prepare_trips,
    with_trip_measures,
)
from laneledger.plans.month_close import close_month
from laneledger.queries import inputs, sql_parts
from laneledger.queries.sql_parts import PLATE_READS, TRANSACTIONS, TRIPS
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import map_concurrently
from laneledger.sinks.outputs import OutputFolder
from laneledger.sources.feeds import REPORTED_FEEDS, Feed, get_file_layout
from laneledger.sources.screening import NON_DATA, validate_rows
from laneledger.sources.tables import TABLE_NAMES

DEFAULT_MONTH = dt.date(2024, 3, 1)

_ROW = ("source_file", "row_ord")


def drop_metadata_rows(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return transmittal and transaction data rows, identified by a non-null plaza or lane."""
    tables = inputs.feed_tables(spark, data_dir, rules)
    validated_df = validate_rows(
        tables.transmittals(), get_file_layout(Feed.TRANSMITTALS, rules)
    )
    transmittals_df = validated_df.filter(F.col("outcome") != NON_DATA)
    transactions_df = filter_data_rows(tables.transactions())
    return inputs.union_feeds(
        {
            Feed.TRANSMITTALS: transmittals_df.selectExpr(*_ROW, "plaza AS location"),
            Feed.TRANSACTIONS: transactions_df.selectExpr(*_ROW, "lane AS location"),
        }
    )


DROP_METADATA_ROWS_SQL = """
SELECT 'transmittals' AS feed, source_file, row_ord, plaza AS location
FROM transmittals WHERE plaza IS NOT NULL
UNION ALL SELECT 'lane_transactions', source_file, row_ord, lane
FROM lane_transactions WHERE lane IS NOT NULL"""


def _vehicle_observations(
    spark: SparkSession, data_dir: str, rules: Rules
) -> DataFrame:
    """Return the timestamp and location code of each trip row, transaction and plate read."""
    tables = inputs.feed_tables(spark, data_dir, rules)
    feed_dfs = {
        Feed.TRIPS: tables.trips().select(*_ROW, "entry_time", "plaza"),
        Feed.TRANSACTIONS: tables.transactions().select(*_ROW, "trx_time", "csc_lane"),
        Feed.PLATE_READS: tables.plate_reads().select(*_ROW, "trx_time", "lane"),
    }
    columns = (*_ROW, "seen_at", "code")
    return inputs.union_feeds(
        {feed: df.toDF(*columns) for feed, df in feed_dfs.items()}
    )


_SIGHTINGS = """
sightings AS (
    SELECT 'trip_details' AS feed, source_file, row_ord, entry_time AS seen_at, plaza AS code
    FROM trip_details
    UNION ALL SELECT 'lane_transactions', source_file, row_ord, trx_time, csc_lane
    FROM lane_transactions
    UNION ALL SELECT 'ocr_reads', source_file, row_ord, trx_time, lane FROM ocr_reads)"""


def derive_time_buckets(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Derive the wall-clock date and hour of each trip row, transaction and plate read."""
    return (
        _vehicle_observations(spark, data_dir, rules)
        .drop("code")
        .withColumns(date_and_hour("seen_at"))
    )


DERIVE_TIME_BUCKETS_SQL = f"""WITH {_SIGHTINGS}
SELECT * EXCLUDE (code), seen_at::DATE AS date, hour(seen_at)::INT AS hour FROM sightings"""


def derive_direction(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the derived direction and row count for each feed's plaza or lane codes.

    A high-volume code mapped to `NA` is either misspelled or has a direction not in the rules.
    """
    code_counts_df = (
        _vehicle_observations(spark, data_dir, rules)
        .groupBy("feed", "code")
        .agg(F.count("*").alias("row_count"))
    )
    return code_counts_df.withColumn("direction", codes.direction("code", rules))


DERIVE_DIRECTION_SQL = f"""WITH {_SIGHTINGS}
SELECT feed, code, count(*) AS row_count, {sql_parts.direction("code")} AS direction
FROM sightings GROUP BY feed, code"""


def filter_report_month(
    spark: SparkSession,
    data_dir: str,
    month: dt.date = DEFAULT_MONTH,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save each feed's rows for `month` from all source files and return their keys and dates.

    Trips are deduplicated first, so a trip belongs to the month of its first row.
    """
    tables = inputs.feed_tables(spark, data_dir, rules)
    folder = OutputFolder.at(spark, output)
    records = tables.records_for(month)
    deduplicated_trips_df = deduplicate_trips(
        records[Feed.TRIPS], rules.dedup_across_files
    )
    dfs_and_date_cols = {
        Feed.TRANSMITTALS: (
            tables.transmittals().filter(F.isnotnull("plaza")),
            F.expr(parse_date("trx_date", *rules.transmittal_time_layouts)),
        ),
        Feed.TRIPS: (deduplicated_trips_df, F.col("entry_time")),
        Feed.TRANSACTIONS: (
            filter_data_rows(records[Feed.TRANSACTIONS]),
            F.col("trx_time"),
        ),
        Feed.PLATE_READS: (records[Feed.PLATE_READS], F.col("trx_time")),
    }

    def save_feed(feed: Feed) -> DataFrame:
        df, date_col = dfs_and_date_cols[feed]
        month_df = df.withColumn("date", date_col.cast("date")).filter(in_month(month))
        saved_table = folder.save(
            f"months/{TABLE_NAMES[feed]}/month={month:%Y-%m}", month_df
        )
        return saved_table.read().select(*_ROW, "date")

    return inputs.union_feeds(map_concurrently(spark, save_feed, REPORTED_FEEDS))


FILTER_REPORT_MONTH_SQL = f"""WITH {TRIPS}
SELECT * FROM (
    SELECT 'trip_details' AS feed, source_file, row_ord, entry_time::DATE AS date FROM first_rows
    UNION ALL SELECT 'lane_transactions', source_file, row_ord, trx_time::DATE
    FROM lane_transactions WHERE lane IS NOT NULL
    UNION ALL SELECT 'ocr_reads', source_file, row_ord, trx_time::DATE FROM ocr_reads
    UNION ALL SELECT 'transmittals', source_file, row_ord, {sql_parts.date("trx_date")}
    FROM transmittals WHERE plaza IS NOT NULL)
WHERE strftime(date, '%Y-%m') = '2024-03'"""


def month_end_report(
    spark: SparkSession,
    data_dir: str,
    month: dt.date = DEFAULT_MONTH,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save and return a month's summary per direction, overwriting only that month's partition."""
    tables = inputs.feed_tables(spark, data_dir, rules)
    records = tables.records_for(month)
    summary_df = period_summary(
        with_trip_measures(prepare_trips(records[Feed.TRIPS], rules)),
        with_transaction_measures(
            prepare_transactions(records[Feed.TRANSACTIONS], rules)
        ),
        count_reads(
            prepare_reads(records[Feed.PLATE_READS], rules), "date", "direction"
        ),
        Period(month, tables.outlier_days()),
    )
    return (
        OutputFolder.at(spark, output)
        .save(f"month_end/month={month:%Y-%m}", summary_df)
        .read()
    )


MONTH_END_REPORT_SQL = f"""WITH {TRIPS}, {TRANSACTIONS}, {PLATE_READS},
all_feeds AS (
    SELECT date, direction, counted, fare FROM trips
    UNION ALL BY NAME
    SELECT date, direction, tag_read, CASE WHEN tolling_hour THEN built END AS built FROM passages
    UNION ALL BY NAME SELECT date, direction, passed FROM eligible)
SELECT coalesce(direction, 'ALL') AS direction, count(*) FILTER (counted) AS trips,
       coalesce(sum(fare), 0)::DECIMAL(22,2) AS revenue, max(fare) AS highest_fare,
       count(tag_read) AS transactions, avg(tag_read::INT) AS tag_share,
       avg(built::INT) AS build_rate, avg(passed::INT) AS ocr_pass_rate
FROM all_feeds ANTI JOIN outlier_days ON date = outlier_date
WHERE strftime(date, '%Y-%m') = '2024-03' GROUP BY ROLLUP (direction)"""


def month_close_alerts(
    spark: SparkSession,
    data_dir: str,
    month: dt.date = DEFAULT_MONTH,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save a month's metrics and supporting files, and return the alerts from all checks."""
    tables = inputs.feed_tables(spark, data_dir, rules)
    period = Period(month, tables.outlier_days())
    return close_month(
        tables.records_for(month), OutputFolder.at(spark, output), period, rules
    )
