"""Queries that audit feed completeness and reconcile the feeds against each other."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.operators import completeness, overlaps, reconciliation
from laneledger.operators.plate_reads import score_reads
from laneledger.operators.transmittals import daily_counts
from laneledger.plans.rule_changes import compare_metrics, restate
from laneledger.queries import alerts, inputs, sheets
from laneledger.queries.sql_parts import (
    PLATE_READS,
    TRANSACTIONS,
    TRANSMITTALS,
    TRIPS,
    direction,
    series_dates,
)
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import run_concurrently
from laneledger.sinks.outputs import OutputFolder
from laneledger.sources.feeds import Feed, get_file_layout


def feed_row_accounting(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each file's rows included in the reports, and its excluded rows by reason."""
    tables = inputs.feed_tables(spark, data_dir, rules)
    return inputs.union_feeds(
        {
            Feed.TRANSMITTALS: completeness.transmittal_outcomes(
                tables.transmittals(), rules
            ),
            Feed.TRIPS: completeness.trip_outcomes(tables.trips(), rules),
            Feed.TRANSACTIONS: completeness.transaction_outcomes(
                tables.transactions(), rules
            ),
            Feed.PLATE_READS: completeness.plate_read_outcomes(tables.plate_reads()),
        }
    )


FEED_ROW_ACCOUNTING_SQL = f"""WITH {TRANSMITTALS},
outcomes AS (
    SELECT 'trip_details' AS feed, source_file, CASE
        WHEN row_ord > min(row_ord) OVER (PARTITION BY source_file, trip_id) THEN 'duplicate'
        WHEN filter_type IS NULL OR filter_type NOT IN (0, 71, 73, 96, 98) THEN 'filtered'
        WHEN entry_time IS NULL THEN 'unusable' ELSE 'kept' END AS outcome
    FROM trip_details
    UNION ALL SELECT 'lane_transactions', source_file, CASE
        WHEN lane IS NULL THEN 'non_data'
        WHEN upper(trx_type) IN ('BUF', 'UNK', 'SPU') THEN 'filtered'
        WHEN trx_type IS NULL OR trx_time IS NULL THEN 'unusable' ELSE 'kept' END
    FROM lane_transactions
    UNION ALL SELECT 'ocr_reads', source_file, CASE
        WHEN csc IS DISTINCT FROM 'Y' THEN 'filtered'
        WHEN trx_time IS NULL THEN 'unusable' ELSE 'kept' END
    FROM ocr_reads
    UNION ALL SELECT 'transmittals', source_file, CASE
        WHEN plaza IS NULL THEN 'non_data' WHEN date IS NULL THEN 'unusable' ELSE 'kept' END
    FROM transmittals
    LEFT JOIN (SELECT DISTINCT source_file, row_ord, date FROM sent) USING (source_file, row_ord))
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL"""


def late_arrival_audit(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Track each date's completeness as late files arrive, to show when a month can be closed."""
    tables = inputs.feed_tables(spark, data_dir, rules)
    return inputs.union_feeds(
        {
            Feed.TRIPS: completeness.arrival_curve(tables.trips(), "entry_time"),
            Feed.TRANSACTIONS: completeness.arrival_curve(
                tables.transactions(), "trx_time"
            ),
            Feed.PLATE_READS: completeness.arrival_curve(
                tables.plate_reads(), "trx_time"
            ),
        }
    )


_DATED_ROWS = """
dated AS (
    SELECT 'trip_details' AS feed, entry_time::DATE AS date, received_at FROM trip_details
    UNION ALL SELECT 'lane_transactions', trx_time::DATE, received_at FROM lane_transactions
    UNION ALL SELECT 'ocr_reads', trx_time::DATE, received_at FROM ocr_reads)"""

LATE_ARRIVAL_AUDIT_SQL = f"""WITH {_DATED_ROWS}
SELECT feed, date, days_late, count(*) AS row_count, complete_share
FROM (SELECT feed, date, (received_at::DATE - date)::INT AS days_late,
             cume_dist() OVER (PARTITION BY feed, date ORDER BY days_late) AS complete_share
      FROM dated WHERE date IS NOT NULL)
GROUP BY ALL"""


def missing_feed_dates(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find dates for which a feed has no rows, so the export must be requested again."""
    dates_by_feed = {
        feed: df.select(
            F.col(get_file_layout(feed, rules).dated_by).cast("date").alias("date")
        )
        for feed, df in inputs.feed_records(spark, data_dir, rules).items()
    }
    return completeness.missing_dates(inputs.union_feeds(dates_by_feed))


MISSING_FEED_DATES_SQL = f"""WITH {_DATED_ROWS}, {TRANSMITTALS},
present AS (
    SELECT feed AS series, date FROM dated WHERE date IS NOT NULL
    UNION SELECT 'transmittals', date FROM sent)
SELECT series AS feed, date FROM ({series_dates("present")} EXCEPT SELECT * FROM present)"""


def trip_transaction_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count tolled transactions per date by whether their trip exists and was accepted."""
    return reconciliation.reconcile_transactions(
        inputs.prepared_transactions(spark, data_dir, rules),
        inputs.feed_tables(spark, data_dir, rules).trips(),
        rules,
    )


TRIP_TRANSACTION_RECONCILIATION_SQL = f"""WITH {TRIPS}, {TRANSACTIONS}
SELECT date, status, count(*) AS transactions
FROM (SELECT date, CASE
          WHEN NOT built THEN 'unbuilt'
          WHEN trip_id <> 0 AND trip_id IN (SELECT trip_id FROM trips) THEN 'accepted'
          WHEN trip_id <> 0 AND trip_id IN (SELECT trip_id FROM trip_details) THEN 'not_accepted'
          ELSE 'missing' END AS status
      FROM passages WHERE tolling_hour)
GROUP BY ALL"""


def transmittal_trip_reconciliation(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile daily accepted trips with transmitted counts to detect backlogs and lost files."""
    transmitted = daily_counts(inputs.typed_transmittals(spark, data_dir, rules), rules)
    return reconciliation.reconcile_transmittals(
        inputs.trip_tallies(spark, data_dir, rules), transmitted, rules
    )


TRANSMITTAL_TRIP_RECONCILIATION_SQL = f"""WITH {TRIPS}, {TRANSMITTALS},
figures AS (
    SELECT date, counted::INT AS trip FROM trips
    UNION ALL BY NAME SELECT date, accepted, prev_accepted FROM sent WHERE trx_type <> 'TYPE96'
    UNION ALL BY NAME SELECT date, accepted AS held FROM sent WHERE trx_type = 'TYPE96')
SELECT date, sum(trip)::BIGINT AS trips, sum(accepted)::BIGINT AS sent,
       sum(prev_accepted)::BIGINT AS sent_earlier, sum(held)::BIGINT AS unsent,
       sum(coalesce(trip, -accepted, -held))::BIGINT AS difference
FROM figures GROUP BY date"""


def plate_read_coverage(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count plate images with any read and with a high-confidence read, per date and direction."""
    reads = score_reads(inputs.feed_tables(spark, data_dir, rules).plate_reads(), rules)
    transactions = inputs.prepared_transactions(spark, data_dir, rules)
    return reconciliation.reconcile_plate_reads(transactions, reads)


PLATE_READ_COVERAGE_SQL = f"""WITH {TRANSACTIONS}, {PLATE_READS}
SELECT date, direction, count(*) AS images, count(best) AS read,
       count(*) FILTER (best >= 90) AS read_confidently
FROM (SELECT *, (SELECT max(score) FROM scored
                 WHERE scored.lane = csc_lane AND scored.trx_time = passages.trx_time) AS best
      FROM passages WHERE contains(trx_type, 'IMG'))
GROUP BY ALL"""


def cross_file_duplicate_trips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find trips double-counted in reports due to overlapping exports, with their excess fares."""
    return overlaps.cross_file_duplicates(
        inputs.feed_tables(spark, data_dir, rules).trips(), rules
    )


CROSS_FILE_DUPLICATE_TRIPS_SQL = f"""WITH {TRIPS}
SELECT trip_id, count(*) AS files, first_file,
       coalesce(sum(fare) FILTER (source_file <> first_file), 0)::DECIMAL(22,2) AS excess_fare,
       count(DISTINCT fare) > 1 AS fares_differ
FROM (SELECT *, min(source_file) OVER (PARTITION BY trip_id) AS first_file FROM trips)
WHERE trip_id <> 0 GROUP BY trip_id, first_file HAVING files > 1"""


def overlapping_export_groups(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group trip exports that share trips and so must be checked or reloaded together."""
    return overlaps.group_overlapping_files(
        inputs.feed_tables(spark, data_dir, rules).trips()
    )


OVERLAPPING_EXPORT_GROUPS_SQL = """WITH RECURSIVE
held AS (SELECT DISTINCT trip_id, source_file FROM trip_details WHERE trip_id <> 0),
links AS (SELECT DISTINCT a.source_file AS here, b.source_file AS there
          FROM held a JOIN held b USING (trip_id)),
reach AS (
    SELECT source_file, source_file AS reached FROM trip_details
    UNION SELECT source_file, there FROM reach JOIN links ON reached = here)
SELECT source_file, min(reached) AS group_file, count(*) AS group_size FROM reach GROUP BY ALL"""


def resent_transactions(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how much resent transactions inflate traffic counts per date and direction."""
    return overlaps.resent_transactions(
        inputs.prepared_transactions(spark, data_dir, rules)
    )


RESENT_TRANSACTIONS_SQL = f"""WITH {TRANSACTIONS}
SELECT date, direction, count(*) AS transactions,
       count(*) FILTER (trx_id <> 0)
           - count(DISTINCT (trx_id, trx_time, csc_lane)) FILTER (trx_id <> 0) AS resent,
       resent / transactions AS resent_share
FROM passages GROUP BY date, direction"""


# Example rule revision, typical of a contract change.
REVISED_RULES = replace(
    DEFAULT_RULES,
    trip_filter_codes=(0, 50, 71, 73),
    directions=("SB", "NB", "WB", "EB"),
    tag_types=("AVI",),
    invalid_types=("BUF", "UNK", "SPU", "MAN"),
    tolling_hours=(4, 19),
    ocr_threshold=85,
    monitored_types=("TYPE1", "TYPE2", "TYPE95"),
    min_zero_run=3,
)


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    revised: Rules = REVISED_RULES,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save a comparison of all metrics and missing-data alerts under current and `revised` rules.

    Only the `rule_change_impact` table is written, so published reports are unaffected.
    """
    tasks = [
        partial(restate, inputs.feed_records(spark, data_dir, rule_set), rule_set)
        for rule_set in (rules, revised)
    ]
    comparison = compare_metrics(*run_concurrently(spark, tasks))
    return OutputFolder.at(spark, output).save("rule_change_impact", comparison).read()


_STATED = f"""
SELECT * FROM ({sheets.CONSOLIDATED_METRICS_SQL})
UNION ALL SELECT 'zero_day_alerts', start_ts::DATE, NULL, series, buckets
FROM ({alerts.ZERO_DAY_ALERTS_SQL})
UNION ALL SELECT 'zero_run_alerts', start_ts::DATE, hour(start_ts)::INT, series, buckets
FROM ({alerts.ZERO_RUN_ALERTS_SQL})"""

# Text substitutions that apply the example revision to the SQL above.
_REVISIONS = {
    "(0, 71, 73, 96, 98)": "(0, 50, 71, 73)",
    **{
        direction(column): direction(column, "SB NB WB EB")
        for column in ("plaza", "csc_lane", "lane")
    },
    "('AVI', 'HOV')": "('AVI')",
    "'SPU')": "'SPU', 'MAN')",
    "BETWEEN 6 AND 18": "BETWEEN 5 AND 18",
    "score >= 90": "score >= 85",
    "'TYPE2', 'TYPE90')": "'TYPE2', 'TYPE95')",
}
_RESTATED = reduce(
    lambda sql, change: sql.replace(*change), _REVISIONS.items(), _STATED
)

RULE_CHANGE_IMPACT_SQL = f"""
SELECT report, date, hour, series, max(value) FILTER (NOT revised) AS default_value,
       max(value) FILTER (revised) AS revised_value,
       coalesce(abs(default_value - revised_value) > 1e-9, true) AS changed
FROM (SELECT *, false AS revised FROM ({_STATED})
      UNION ALL SELECT *, true FROM ({_RESTATED}) WHERE report <> 'zero_run_alerts' OR value >= 3)
GROUP BY report, date, hour, series"""
