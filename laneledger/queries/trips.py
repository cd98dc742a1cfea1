"""Cleaning and reporting queries for the trip feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from laneledger.operators import trips
from laneledger.plans.revenue_ledger import RevenueLedger, split_by_arrival
from laneledger.plans.trip_index import TripIndex
from laneledger.queries.inputs import feed_tables, prepared_trips, trip_tallies
from laneledger.queries.sql_parts import TRIPS
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.sinks.outputs import OutputFolder

DEFAULT_FIRST_PUBLISHED = dt.date(2024, 3, 15)
DEFAULT_FIRST_BILLING = dt.date(2024, 3, 4)


def dedup_trips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Deduplicate trips within each export, keeping each trip's first row unchanged."""
    return trips.deduplicate_trips(
        feed_tables(spark, data_dir, rules).trips().drop("received_at")
    )


DEDUP_TRIPS_SQL = f"WITH {TRIPS} SELECT * EXCLUDE (received_at) FROM first_rows"


def dedup_trips_global(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep each trip's first row across all exports, so overlapping exports don't double-bill."""
    rows = feed_tables(spark, data_dir, rules).trips().drop("received_at")
    return trips.deduplicate_trips(rows, across_files=True)


DEDUP_TRIPS_GLOBAL_SQL = f"""{DEDUP_TRIPS_SQL}
QUALIFY coalesce(trip_id, 0) = 0 OR source_file = min(source_file) OVER (PARTITION BY trip_id)"""


def trip_index_log(
    spark: SparkSession,
    data_dir: str,
    first_billing: dt.date = DEFAULT_FIRST_BILLING,
    days_between: int = 14,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Index trips in batches split at three billing dates; return the additions and reversals.

    The second batch is replayed at the end to simulate a retried delivery, and logs no changes.
    """
    index = TripIndex(spark, OutputFolder.at(spark, output).path)
    billing_dates = [
        first_billing + dt.timedelta(days_between * cycle) for cycle in range(3)
    ]
    batches = split_by_arrival(
        feed_tables(spark, data_dir, rules).trips(), *billing_dates
    )
    for batch in (*batches, batches[1]):
        index.merge(batch)
    trip_cols = ("trip_id", "entry_time", "filter_type", "fare")
    return index.changes().selectExpr(
        "int(batch)", "change", "source_file", "row_ord", *trip_cols
    )


TRIP_INDEX_LOG_SQL = f"""
WITH arrivals AS (
    SELECT source_file, 1 + len([day FOR day IN ['2024-03-04', '2024-03-18', '2024-04-01']
                                 IF day::TIMESTAMP <= arrived]) AS arrives_in
    FROM (SELECT source_file, min(received_at) AS arrived FROM trip_details GROUP BY ALL)),
held AS (
    SELECT batch::INT AS batch, source_file, row_ord, trip_id, entry_time, filter_type, fare
    FROM ({DEDUP_TRIPS_SQL}) JOIN arrivals USING (source_file)
    JOIN range(1, 6) AS batches (batch) ON batch >= arrives_in
    QUALIFY coalesce(trip_id, 0) = 0
         OR source_file = min(source_file) OVER (PARTITION BY batch, trip_id)),
held_before AS (SELECT * REPLACE (batch + 1 AS batch) FROM held WHERE batch < 5)
SELECT batch, 'added' AS change, * EXCLUDE (batch) FROM (FROM held EXCEPT FROM held_before)
UNION ALL SELECT batch, 'removed', * EXCLUDE (batch) FROM (FROM held_before EXCEPT FROM held)"""


def filter_accepted_trips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return billable trips as exported, including those with a missing timestamp."""
    return trips.accepted_trips(
        feed_tables(spark, data_dir, rules).trips().drop("received_at"), rules
    )


FILTER_ACCEPTED_TRIPS_SQL = (
    f"{DEDUP_TRIPS_SQL} WHERE filter_type IN (0, 71, 73, 96, 98)"
)


def prepare_trips(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the cleaned table of accepted trips used by every trip report."""
    return prepared_trips(spark, data_dir, rules).select(
        "source_file",
        "row_ord",
        "trip_id",
        "date",
        "hour",
        "direction",
        "trip_def_id",
        "payment_type",
        "fare",
        "agency",
        "valid_tag",
    )


PREPARE_TRIPS_SQL = f"""WITH {TRIPS}
SELECT source_file, row_ord, trip_id, date, hour, direction, trip_def_id, payment_type, fare,
       agency, valid_tag FROM trips"""


def filter_valid_tags(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return accepted trips with a valid or motorcycle tag, for settlement with its agency."""
    tagged_trips = prepared_trips(spark, data_dir, rules).filter("valid_tag")
    return tagged_trips.select(
        "source_file", "row_ord", "trip_id", "date", "tag_status", "agency", "fare"
    )


FILTER_VALID_TAGS_SQL = f"""WITH {TRIPS}
SELECT source_file, row_ord, trip_id, date, tag_status, agency, fare FROM trips WHERE valid_tag"""


def trips_by_hour(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count accepted trips by date, hour and trip definition."""
    return trips.trips_by_hour(trip_tallies(spark, data_dir, rules))


TRIPS_BY_HOUR_SQL = f"""WITH {TRIPS}
SELECT date, hour, trip_def_id, count(*) FILTER (counted) AS trips
FROM trips WHERE trip_def_id IS NOT NULL GROUP BY ALL"""


def trips_by_day(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count accepted trips by date and trip definition."""
    return trips.trips_by_day(trip_tallies(spark, data_dir, rules))


TRIPS_BY_DAY_SQL = f"""WITH {TRIPS}
SELECT date, trip_def_id, count(*) FILTER (counted) AS trips
FROM trips WHERE trip_def_id IS NOT NULL GROUP BY ALL"""


def trips_by_payment_type(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count accepted trips by date, hour and payment type."""
    return trips.trips_by_payment_type(trip_tallies(spark, data_dir, rules))


TRIPS_BY_PAYMENT_TYPE_SQL = f"""WITH {TRIPS}
SELECT date, hour, payment_type, count(*) FILTER (counted) AS trips
FROM trips WHERE payment_type IS NOT NULL GROUP BY ALL"""


def daily_revenue(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum the fares of accepted trips by date and direction."""
    return trips.daily_revenue(trip_tallies(spark, data_dir, rules))


DAILY_REVENUE_SQL = f"""WITH {TRIPS}
SELECT date, direction, coalesce(sum(fare), 0)::DECIMAL(22,2) AS revenue FROM trips GROUP BY ALL"""


def daily_revenue_upsert(
    spark: SparkSession,
    data_dir: str,
    first_published: dt.date = DEFAULT_FIRST_PUBLISHED,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Store daily revenue as of `first_published`, then upsert late-arriving files.

    The result shows which totals the late files changed. They are merged twice to simulate a
    retried delivery, but are only counted once.
    """
    ledger = RevenueLedger(spark, OutputFolder.at(spark, output).path, rules)
    early, late = split_by_arrival(
        feed_tables(spark, data_dir, rules).trips(), first_published
    )
    for batch in (early, late, late):
        ledger.merge(batch)
    return ledger.report()


DAILY_REVENUE_UPSERT_SQL = f"""WITH {TRIPS},
arrivals AS (SELECT source_file, min(received_at) < '2024-03-15' AS early
             FROM trip_details GROUP BY source_file)
SELECT date, direction, coalesce(sum(fare), 0)::DECIMAL(22,2) AS revenue,
       (sum(coalesce(fare, 0)) FILTER (early))::DECIMAL(22,2) AS first_revenue,
       CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated'
            ELSE 'inserted' END AS change
FROM trips JOIN arrivals USING (source_file) GROUP BY date, direction"""


def highest_fare(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the highest fare by date and direction."""
    return trips.highest_fare(trip_tallies(spark, data_dir, rules))


HIGHEST_FARE_SQL = f"""WITH {TRIPS}
SELECT date, direction, max(fare) AS highest_fare FROM trips WHERE fare IS NOT NULL GROUP BY ALL"""


def agency_summary(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count trips with a valid or motorcycle tag by date and issuing agency."""
    return trips.agency_summary(trip_tallies(spark, data_dir, rules))


AGENCY_SUMMARY_SQL = f"""WITH {TRIPS}
SELECT date, agency, count(*) FILTER (counted) AS trips
FROM trips WHERE valid_tag AND agency IS NOT NULL GROUP BY ALL"""


def approx_fare_percentiles(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile fare by direction and hour of day."""
    return trips.fare_percentiles(prepared_trips(spark, data_dir, rules))
