"""Queries that detect missing data and outages and estimate the resulting losses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from laneledger.functions.codes import IMAGE_CLASS, TAG_CLASS
from laneledger.operators import alerts, sheets, timeline
from laneledger.operators.outages import estimate_outage_losses
from laneledger.operators.periods import Period
from laneledger.operators.transactions import hourly_traffic
from laneledger.plans.support_files import save_support_files
from laneledger.queries import transactions, transmittals, trips
from laneledger.queries.inputs import (
    feed_tables,
    prepared_transactions,
    prepared_trips,
    union_feeds,
    transaction_tallies,
    trip_tallies,
)
from laneledger.queries.sql_parts import (
    TRANSACTIONS,
    TRIP_HOURS,
    TRIPS,
    hour_grid,
    hour_runs,
)
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import map_concurrently
from laneledger.sinks.outputs import OutputFolder
from laneledger.sinks.publishing import save_alerts
from laneledger.sources.feeds import Feed


def zero_day_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find dates on which nothing was transmitted for a monitored transaction type."""
    return alerts.zero_day_alerts(
        transmittals.transmittal_summary(spark, data_dir, rules), rules
    )


ZERO_DAY_ALERTS_SQL = f"""
SELECT 'zero_day' AS check_name, trx_type AS series, date::TIMESTAMP AS start_ts,
       date::TIMESTAMP AS end_ts, 1::BIGINT AS buckets
FROM ({transmittals.TRANSMITTAL_SUMMARY_SQL})
WHERE total = 0 AND trx_type IN ('TYPE1', 'TYPE2', 'TYPE90')"""


def zero_run_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find runs of two or more consecutive hours with no trips for a trip definition."""
    return alerts.trip_outage_alerts(trips.trips_by_hour(spark, data_dir, rules), rules)


ZERO_RUN_ALERTS_SQL = f"""WITH {TRIP_HOURS}
{hour_runs("trip_hours WHERE n = 0", "zero_run", 2)}"""


def legacy_zero_run_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the trip definitions flagged by the legacy outage check, preserving its quirks."""
    return alerts.legacy_trip_outage_alerts(
        trips.trips_by_hour(spark, data_dir, rules), rules
    )


LEGACY_ZERO_RUN_ALERTS_SQL = f"""WITH {TRIP_HOURS},
seen AS (SELECT * FROM trip_hours SEMI JOIN trip_counts USING (date, hour)),
pairs AS (
    SELECT series, n, coalesce(lead(n) OVER in_order, first(n) OVER in_order) AS next_n,
           count(*) OVER (PARTITION BY series) AS entries
    FROM seen WINDOW in_order AS (PARTITION BY series ORDER BY ts))
SELECT 'zero_run' AS check_name, series::VARCHAR AS series, count(*) AS zero_pairs
FROM pairs WHERE n = 0 AND next_n = 0 AND entries >= 2 GROUP BY series"""


def exclude_outlier_days(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return zero-filled hourly trip counts, excluding outlier days and flagging outage hours."""
    period = Period(outlier_days=feed_tables(spark, data_dir, rules).outlier_days())
    hourly = timeline.fill_hours(
        trips.trips_by_hour(spark, data_dir, rules), "trip_def_id", period
    )
    flagged = timeline.mark_zero_runs(
        hourly, "trip_def_id", "trips", rules.min_zero_run
    )
    return flagged.select("date", "hour", "trip_def_id", "trips", "in_zero_run")


EXCLUDE_OUTLIER_DAYS_SQL = f"""WITH {TRIP_HOURS},
kept AS (SELECT * FROM trip_hours ANTI JOIN outlier_days ON date = outlier_date)
SELECT date, hour, series AS trip_def_id, n AS trips,
       n = 0 AND EXISTS (
           SELECT 1 FROM kept near WHERE near.series = kept.series AND near.n = 0
           AND near.ts IN (kept.ts - INTERVAL 1 HOUR, kept.ts + INTERVAL 1 HOUR)) AS in_zero_run
FROM kept"""


def blank_trip_code_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find dates on which a trip definition's total is blank."""
    return alerts.blank_trip_code_alerts(trips.trips_by_day(spark, data_dir, rules))


BLANK_TRIP_CODE_ALERTS_SQL = f"""WITH {TRIP_HOURS}
SELECT 'blank_trip_code' AS check_name, series::VARCHAR AS series, date::TIMESTAMP AS start_ts,
       date::TIMESTAMP AS end_ts, 1::BIGINT AS buckets
FROM trip_hours GROUP BY series, date HAVING sum(n) = 0"""


def low_trip_volume_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find hours when a trip definition's volume is below 25% of its median for that hour."""
    hourly = timeline.fill_hours(
        trips.trips_by_hour(spark, data_dir, rules), "trip_def_id"
    )
    low_hours = alerts.find_low_volume_hours(
        hourly, "trip_def_id", "trips", rules.low_volume_share
    )
    return low_hours.withColumnRenamed("median", "median_trips")


LOW_TRIP_VOLUME_ALERTS_SQL = f"""WITH {TRIP_HOURS}
SELECT series AS trip_def_id, date, hour, n AS trips,
       median(n) OVER (PARTITION BY series, hour) AS median_trips
FROM trip_hours QUALIFY n * 4 < median_trips"""


def transaction_volume_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find consecutive hours with no transactions, and low-volume hours, per direction."""
    hourly = timeline.fill_hours(
        transactions.transactions_by_hour(spark, data_dir, rules), "direction"
    )
    return alerts.volume_alerts(hourly, "direction", "transactions", rules)


TRANSACTION_VOLUME_ALERTS_SQL = f"""WITH {TRANSACTIONS},
counts AS (SELECT direction AS series, date, hour, count(*) AS n FROM passages GROUP BY ALL),
filled AS ({hour_grid("counts")})
{hour_runs("filled WHERE n = 0", "zero_run", 2)}
UNION ALL SELECT 'low_volume', series, ts, ts, 1
FROM filled QUALIFY n * 4 < median(n) OVER (PARTITION BY series, hour)"""


def tag_outage_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find runs of consecutive hours in which a direction had traffic but no tag reads."""
    return alerts.tag_outage_alerts(
        hourly_traffic(transaction_tallies(spark, data_dir, rules)), rules
    )


TAG_OUTAGE_ALERTS_SQL = f"""WITH {TRANSACTIONS},
dead AS (
    SELECT direction AS series, date_trunc('hour', trx_time) AS ts, count(*) AS n
    FROM passages GROUP BY ALL HAVING NOT bool_or(tag_read))
{hour_runs("dead", "tag_outage", 2, ", sum(n)::BIGINT AS transactions")}"""


def trip_build_alerts(
    spark: SparkSession,
    data_dir: str,
    floor: float | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find dates on which too few tolled transactions became trips; `floor` overrides the rules."""
    floor = rules.build_rate_floor if floor is None else floor
    return alerts.low_build_days(
        transactions.trip_build_rate(spark, data_dir, rules), floor
    )


TRIP_BUILD_ALERTS_SQL = f"""
SELECT * FROM ({transactions.TRIP_BUILD_RATE_SQL}) WHERE built * 100 < transactions * 85"""


def audit_axle_totals(
    spark: SparkSession, data_dir: str, min_run: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find empty cells in the axle sheet's totals, and empty runs of at least `min_run` hours."""
    sheet = sheets.axle_totals_sheet(
        transactions.axle_report(spark, data_dir, rules), rules
    )
    total_columns = map(
        sheets.total_column, (IMAGE_CLASS, TAG_CLASS, *rules.directions)
    )
    return alerts.audit_sheet(sheet, list(total_columns), min_run)


AUDIT_AXLE_TOTALS_SQL = f"""WITH {TRANSACTIONS},
empty AS (
    SELECT 'total_' || lower(label) AS series, date_trunc('hour', trx_time) AS ts
    FROM (SELECT *, unnest(['IMG', 'AVI', 'NB', 'SB', 'EB', 'WB']) AS label FROM passages)
    GROUP BY ALL
    HAVING NOT bool_or(label IN (read_class, direction) AND trx_id IS DISTINCT FROM 0))
{hour_runs("empty", "zero_run", 3)}
UNION ALL SELECT 'zero_cell', series, ts, ts, 1 FROM empty"""


def outage_revenue_loss(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate trips and revenue lost per outage, using the same hours in normal weeks."""
    return estimate_outage_losses(
        trip_tallies(spark, data_dir, rules),
        feed_tables(spark, data_dir, rules).outlier_days(),
        rules,
    )


_LOSSES = """, coalesce(sum(usual_trips), 0) AS lost_trips,
coalesce(sum(usual_revenue), 0) AS lost_revenue"""

OUTAGE_REVENUE_LOSS_SQL = f"""WITH {TRIP_HOURS},
peers AS (
    SELECT series, isodow(date) AS weekday, hour, avg(n) AS usual_trips,
           avg(revenue)::DOUBLE AS usual_revenue
    FROM trip_counts ANTI JOIN outlier_days ON date = outlier_date WHERE n > 0 GROUP BY ALL),
empty AS (
    SELECT * FROM (SELECT *, isodow(date) AS weekday FROM trip_hours WHERE n = 0)
    LEFT JOIN peers USING (series, weekday, hour))
SELECT * EXCLUDE (check_name, end_ts) FROM ({hour_runs("empty", "zero_run", 2, _LOSSES)})"""


def alert_support_rows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    all_dates: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save the supporting detail rows for outage alerts and list the saved rows."""
    folder = OutputFolder.at(spark, output)
    checks = {
        Feed.TRIPS: (prepared_trips, zero_run_alerts),
        Feed.TRANSACTIONS: (prepared_transactions, transaction_volume_alerts),
    }

    def save_support_rows(feed: Feed) -> DataFrame:
        details, feed_alerts = (query(spark, data_dir, rules) for query in checks[feed])
        saved = save_support_files(folder, feed, details, feed_alerts, all_dates)
        return saved.read().select("source_file", "row_ord", "series", "date", "alerts")

    return union_feeds(map_concurrently(spark, save_support_rows, checks))


ALERT_SUPPORT_ROWS_SQL = f"""WITH {TRIPS}, {TRANSACTIONS},
details AS (
    SELECT 'trip_details' AS feed, source_file, row_ord, trip_def_id::VARCHAR AS series, date
    FROM trips
    UNION ALL SELECT 'lane_transactions', source_file, row_ord, direction, date FROM passages),
raised AS (
    SELECT 'trip_details' AS feed, * FROM ({ZERO_RUN_ALERTS_SQL})
    UNION ALL SELECT 'lane_transactions', * FROM ({TRANSACTION_VOLUME_ALERTS_SQL}))
SELECT details.*, count(*) AS alerts FROM details JOIN raised USING (feed, series)
WHERE date BETWEEN start_ts::DATE AND end_ts::DATE GROUP BY ALL"""


def publish_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save the results of both missing-data checks to the `alerts` table and read it back."""
    folder = OutputFolder.at(spark, output)
    checks = {Feed.TRANSMITTALS: zero_day_alerts, Feed.TRIPS: zero_run_alerts}

    def publish(feed: Feed) -> DataFrame:
        return save_alerts(folder, feed, checks[feed](spark, data_dir, rules)).read()

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, publish, checks).values()
    )


PUBLISH_ALERTS_SQL = f"""
SELECT *, format('Series {{}} had nothing transmitted on {{}}.', series, start_ts::DATE) AS message
FROM ({ZERO_DAY_ALERTS_SQL})
UNION ALL SELECT *, format('Series {{}} had no traffic for {{}} h from {{}}.', series, buckets,
                           strftime(start_ts, '%Y-%m-%d %H:%M'))
FROM ({ZERO_RUN_ALERTS_SQL})"""
