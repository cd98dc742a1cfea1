"""Cleaning and reporting queries for the lane-transaction feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import lanes, transactions
from laneledger.queries.inputs import (
    feed_tables,
    prepared_transactions,
    scored_reads,
    transaction_tallies,
)
from laneledger.queries.sql_parts import PLATE_READS, TRANSACTIONS
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.sinks.outputs import OutputFolder
from laneledger.sinks.publishing import quarantine
from laneledger.sources.feeds import Feed

_ROW = ("source_file", "row_ord", "trx_id")


def filter_valid_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the raw rows that represent valid vehicle transactions."""
    raw_df = feed_tables(spark, data_dir, rules).transactions().drop("received_at")
    return transactions.valid_transactions(raw_df, rules)


FILTER_VALID_TRANSACTIONS_SQL = f"""WITH {TRANSACTIONS}
SELECT source_file, row_ord, trx_id, trx_time, lane, csc_lane, trx_type, fwd_axles, trip_ref,
       protocol FROM passages"""


def filter_tolling_hours(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return valid transactions that occurred during tolling hours."""
    tolled_df = prepared_transactions(spark, data_dir, rules).filter("tolling_hour")
    return tolled_df.select(*_ROW, "trx_time", "csc_lane")


FILTER_TOLLING_HOURS_SQL = f"""WITH {TRANSACTIONS}
SELECT source_file, row_ord, trx_id, trx_time, csc_lane FROM passages WHERE tolling_hour"""


def classify_vehicles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each valid transaction's read class and axle class alongside the raw values."""
    prepared_df = prepared_transactions(spark, data_dir, rules)
    return prepared_df.select(*_ROW, "trx_type", "read_class", "fwd_axles", "axles")


CLASSIFY_VEHICLES_SQL = f"""WITH {TRANSACTIONS}
SELECT source_file, row_ord, trx_id, trx_type, read_class, fwd_axles, axles FROM passages"""


def flag_built_trips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag whether each valid transaction was built into a trip, and include the trip ID."""
    return prepared_transactions(spark, data_dir, rules).select(
        *_ROW, "trip_ref", "trip_id", "built"
    )


FLAG_BUILT_TRIPS_SQL = f"""WITH {TRANSACTIONS}
SELECT source_file, row_ord, trx_id, trip_ref, trip_id, built FROM passages"""


def prepare_transactions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return cleaned, valid transactions and quarantine rows missing a type or timestamp."""
    raw_df = feed_tables(spark, data_dir, rules).transactions()
    rejected_df = transactions.unusable_transactions(raw_df)
    quarantine(OutputFolder.at(spark, output), Feed.TRANSACTIONS, rejected_df)
    return transactions.prepare_transactions(raw_df, rules).select(
        *_ROW,
        "csc_lane",
        "date",
        "hour",
        "direction",
        "tag_read",
        "read_class",
        "axles",
        "built",
        "tolling_hour",
    )


PREPARE_TRANSACTIONS_SQL = f"""WITH {TRANSACTIONS}
SELECT source_file, row_ord, trx_id, csc_lane, date, hour, direction, tag_read, read_class, axles,
       built, tolling_hour FROM passages"""


def transactions_by_hour(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count valid transactions per date, hour and direction."""
    return transactions.transactions_by_hour(
        transaction_tallies(spark, data_dir, rules)
    )


TRANSACTIONS_BY_HOUR_SQL = f"""WITH {TRANSACTIONS}
SELECT date, hour, direction, count(*) AS transactions FROM passages GROUP BY ALL"""


def tag_penetration(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the share of transactions read by tag per date, hour and direction."""
    return transactions.tag_penetration(transaction_tallies(spark, data_dir, rules))


TAG_PENETRATION_SQL = f"""WITH {TRANSACTIONS}
SELECT date, hour, direction, avg(tag_read::INT) AS tag_share FROM passages GROUP BY ALL"""


def axle_report(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count vehicles by hour, direction, read class and axles, with class and direction totals."""
    return transactions.axle_report(transaction_tallies(spark, data_dir, rules))


AXLE_REPORT_SQL = f"""WITH {TRANSACTIONS},
levels AS (
    SELECT date, hour, 'detail' AS level, direction, read_class, axles, trx_id
    FROM passages WHERE axles IS NOT NULL
    UNION ALL SELECT date, hour, 'class_total', NULL, read_class, NULL, trx_id
    FROM passages WHERE read_class IN ('IMG', 'AVI')
    UNION ALL SELECT date, hour, 'direction_total', direction, NULL, NULL, trx_id FROM passages)
SELECT * EXCLUDE (trx_id), count(*) FILTER (trx_id IS DISTINCT FROM 0) AS transactions
FROM levels GROUP BY ALL"""


def trip_build_rate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the daily share of tolling-hour transactions that were built into trips."""
    return transactions.trip_build_rate(transaction_tallies(spark, data_dir, rules))


TRIP_BUILD_RATE_SQL = f"""WITH {TRANSACTIONS}
SELECT date, count(*) AS transactions, count(trip_id) AS built,
       count(trip_id) / count(*) AS build_rate
FROM passages WHERE tolling_hour GROUP BY date"""


def legacy_trip_build_rate(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the trip build rate, preserving legacy quirks to match past submissions."""
    return transactions.legacy_trip_build_rate(
        prepared_transactions(spark, data_dir, rules)
    )


LEGACY_TRIP_BUILD_RATE_SQL = f"""WITH {TRANSACTIONS},
placed AS (
    SELECT date, trip_id, count(*) OVER () AS transactions,
           row_number() OVER (PARTITION BY date ORDER BY source_file, row_ord) AS place
    FROM passages WHERE tolling_hour)
SELECT date, transactions, count(trip_id) FILTER (place > 1) AS built,
       built / transactions AS build_rate
FROM placed GROUP BY date, transactions"""


def tag_protocol_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count daily and monthly transactions per tag protocol."""
    return transactions.tag_protocol_summary(
        prepared_transactions(spark, data_dir, rules)
    )


TAG_PROTOCOL_SUMMARY_SQL = f"""WITH {TRANSACTIONS},
tagged AS (SELECT *, date_trunc('month', date)::DATE AS month FROM passages WHERE protocol NOTNULL)
SELECT 'day' AS level, month, date, protocol, count(*) AS transactions FROM tagged GROUP BY ALL
UNION ALL SELECT 'month', month, NULL, protocol, count(*) FROM tagged GROUP BY month, protocol"""


def approx_distinct_trips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate daily and monthly distinct trip counts per direction from the transactions."""
    return transactions.distinct_trip_estimates(
        prepared_transactions(spark, data_dir, rules)
    )


def lane_performance_scorecard(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute tag share, trip build rate and OCR pass rate per lane and day."""
    daily_df = lanes.lane_days(
        transaction_tallies(spark, data_dir, rules),
        scored_reads(spark, data_dir, rules),
    )
    return lanes.scorecard(daily_df)


LANE_PERFORMANCE_SCORECARD_SQL = f"""WITH {TRANSACTIONS}, {PLATE_READS},
both_feeds AS (
    SELECT date, csc_lane AS lane_code, tag_read, CASE WHEN tolling_hour THEN built END AS built
    FROM passages
    UNION ALL BY NAME SELECT date, lane AS lane_code, passed FROM eligible WHERE date NOTNULL)
SELECT date, lane_code, count(tag_read) AS transactions, avg(tag_read::INT) AS tag_share,
       avg(built::INT) AS build_rate, count(passed) AS reads, avg(passed::INT) AS ocr_pass_rate
FROM both_feeds WHERE lane_code IS NOT NULL GROUP BY ALL"""


def lane_silence_gaps(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Each time that a single lane saw no vehicle for two hours or more."""
    return lanes.find_inactivity_gaps(filter_valid_transactions(spark, data_dir, rules))


LANE_SILENCE_GAPS_SQL = f"""WITH {TRANSACTIONS}
SELECT csc_lane, lag(trx_time) OVER (PARTITION BY csc_lane ORDER BY trx_time) AS last_seen,
       trx_time AS next_seen, (epoch_us(next_seen) - epoch_us(last_seen)) // 1000000 AS gap_seconds
FROM (SELECT DISTINCT csc_lane, trx_time FROM passages WHERE csc_lane IS NOT NULL)
QUALIFY gap_seconds >= 7200"""
