"""Per-lane metrics for tracing anomalous totals to the equipment responsible."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import seconds_between, time_slot
from laneledger.operators import plate_reads, transactions

MIN_INACTIVITY_GAP = dt.timedelta(hours=2)


def lane_days(transaction_counts: DataFrame, scored_reads: DataFrame) -> DataFrame:
    """Return transaction and plate-read counts for each `lane_code` and date in either feed."""
    keys = ["date", "lane_code"]

    def with_lane_code(df: DataFrame, lane_col: str) -> DataFrame:
        return df.filter(F.isnotnull(lane_col)).withColumn("lane_code", F.col(lane_col))

    traffic = transactions.roll_up(
        with_lane_code(transaction_counts, "csc_lane"), *keys
    )
    reads = plate_reads.count_reads(with_lane_code(scored_reads, "lane"), *keys)
    return traffic.join(reads, keys, "full").fillna(0)


def scorecard(daily_lane_counts: DataFrame) -> DataFrame:
    """Compute tag share, trip build rate and OCR pass rate per lane and day (null if no data)."""
    return daily_lane_counts.select(
        "date",
        "lane_code",
        "transactions",
        F.try_divide("tag_reads", "transactions").alias("tag_share"),
        F.try_divide("tolled_built", "tolled").alias("build_rate"),
        "reads",
        plate_reads.pass_rate().alias("ocr_pass_rate"),
    )


def find_inactivity_gaps(
    valid_transactions: DataFrame, min_gap: dt.timedelta = MIN_INACTIVITY_GAP
) -> DataFrame:
    """Find gaps of at least `min_gap` between consecutive transactions in each lane.

    Such a gap can't fit inside a time slot of length `min_gap`, so only each slot's min and max
    timestamps are shuffled and sorted, regardless of lane volume.
    """
    slot_bounds = (
        valid_transactions.filter(F.isnotnull("csc_lane"))
        .groupBy("csc_lane", time_slot(F.col("trx_time"), min_gap).alias("slot"))
        .agg(F.min("trx_time").alias("next_seen"), F.max("trx_time").alias("latest"))
    )
    last_seen = F.lag("latest").over(Window.partitionBy("csc_lane").orderBy("slot"))
    return (
        slot_bounds.select("csc_lane", last_seen.alias("last_seen"), "next_seen")
        .withColumn(
            "gap_seconds", seconds_between(F.col("last_seen"), F.col("next_seen"))
        )
        .filter(F.col("gap_seconds") >= int(min_gap.total_seconds()))
    )
