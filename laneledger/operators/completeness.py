"""Feed completeness metrics: why rows are excluded from reports, and how late data arrives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.codes import is_invalid_type
from laneledger.functions.measures import totals
from laneledger.operators import timeline
from laneledger.operators.plate_reads import is_eligible
from laneledger.operators.trips import has_accepted_code
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.sources import screening
from laneledger.sources.feeds import Feed, get_file_layout

KEPT = "kept"
DUPLICATE = "duplicate"
NON_DATA = "non_data"
FILTERED = "filtered"
UNUSABLE = "unusable"


def trip_outcomes(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count rows per file and `outcome`: duplicate, non-billable, missing timestamp, or kept."""
    per_trip = trips.groupBy("trip_id", "source_file").agg(
        F.count("*").alias("rows"),
        F.min_by(has_accepted_code(rules.for_separate_files()), "row_ord").alias(
            "billable"
        ),
        F.min_by(F.isnotnull("entry_time"), "row_ord").alias("timed"),
    )
    is_billable = F.col("billable")
    has_entry_time = F.col("timed")
    per_file = per_trip.groupBy("source_file").agg(
        F.sum(F.col("rows") - 1).alias(DUPLICATE),
        F.count_if(~is_billable).alias(FILTERED),
        F.count_if(is_billable & ~has_entry_time).alias(UNUSABLE),
        F.count_if(is_billable & has_entry_time).alias(KEPT),
    )
    outcomes = per_file.unpivot("source_file", None, "outcome", "row_count")
    return outcomes.filter(F.col("row_count") > 0)


def transaction_outcomes(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows per file and outcome: missing lane, invalid type, incomplete, or kept."""
    outcome = (
        F.when(F.isnull("lane"), NON_DATA)
        .when(is_invalid_type("trx_type", rules), FILTERED)
        .when(F.isnull("trx_type") | F.isnull("trx_time"), UNUSABLE)
    )
    return _count_outcomes(transactions, outcome)


def plate_read_outcomes(reads: DataFrame) -> DataFrame:
    """Count rows per file and outcome: ineligible, missing timestamp, or kept."""
    outcome = F.when(~is_eligible(), FILTERED).when(F.isnull("trx_time"), UNUSABLE)
    return _count_outcomes(reads, outcome)


def transmittal_outcomes(
    raw_transmittals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count rows per file and outcome: missing plaza, invalid date or count, or kept."""
    layout = get_file_layout(Feed.TRANSMITTALS, rules)
    validated_df = screening.validate_rows(raw_transmittals, layout)
    status = F.col("outcome")
    is_record = status == screening.RECORD
    is_non_data = status == screening.NON_DATA
    outcome = F.when(is_non_data, NON_DATA).when(~is_record, UNUSABLE)
    return _count_outcomes(validated_df, outcome)


def arrival_curve(df: DataFrame, event_time_col: str) -> DataFrame:
    """Return `row_count` per date and `days_late`, with the cumulative `complete_share`."""
    event_date = F.col(event_time_col).cast("date")
    arrivals = (
        df.filter(F.isnotnull(event_time_col))
        .groupBy(
            event_date.alias("date"),
            F.datediff(F.col("received_at").cast("date"), event_date).alias(
                "days_late"
            ),
        )
        .agg(F.count("*").alias("row_count"))
    )
    date_window = Window.partitionBy("date")
    running_total = F.sum("row_count").over(date_window.orderBy("days_late"))
    return arrivals.withColumn(
        "complete_share", running_total / F.sum("row_count").over(date_window)
    )


def missing_dates(feed_dates: DataFrame) -> DataFrame:
    """Return each `feed` and `date` with no rows, within the overall date range of all feeds.

    The zero-total check can't detect these because it only sees dates present in a feed.
    """
    dated_df = feed_dates.filter(F.isnotnull("date")).withColumn("rows", F.lit(1))
    filled_df = timeline.fill_days(
        dated_df.groupBy("feed", "date").agg(*totals("rows")), "feed"
    )
    return filled_df.filter(F.col("rows") == 0).select("feed", "date")


def _count_outcomes(df: DataFrame, drop_reason: Column) -> DataFrame:
    outcome = drop_reason.otherwise(KEPT).alias("outcome")
    return df.groupBy("source_file", outcome).agg(F.count("*").alias("row_count"))
