"""Cross-feed reconciliation to find records present in one feed but missing from another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import time_slot
from laneledger.functions.codes import TAG_CLASS, is_real_id
from laneledger.functions.measures import totals
from laneledger.operators.hot_keys import salted_left_join
from laneledger.operators.trips import deduplicate_trips, has_accepted_code
from laneledger.rules import DEFAULT_RULES, Rules

MAX_TRIP_DURATION = dt.timedelta(hours=2)


def reconcile_transactions(
    prepared_transactions: DataFrame, trips: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count tolled transactions by date and the `status` of the trip they reference.

    The status is `unbuilt` if there is no trip id, `accepted` if any file accepts the trip,
    `not_accepted` if it is in the trip feed but never accepted, and `missing` if it is not in the
    feed. Both sides are pre-aggregated by trip, or by trip and date, to avoid join skew.
    """
    billable = has_accepted_code(rules) & F.isnotnull("entry_time")
    trips_with_id = trips.filter(is_real_id("trip_id")).withColumn("accepted", billable)
    trip_acceptance = (
        deduplicate_trips(trips_with_id, rules.dedup_across_files)
        .groupBy("trip_id")
        .agg(F.bool_or("accepted").alias("accepted"))
    )
    transaction_counts = (
        prepared_transactions.filter("tolling_hour")
        .groupBy("trip_id", "date")
        .agg(F.count("*").alias("transactions"))
    )
    status = (
        F.when(F.isnull("trip_id"), "unbuilt")
        .when(F.isnull("accepted"), "missing")
        .when(F.col("accepted"), "accepted")
        .otherwise("not_accepted")
    )
    return (
        transaction_counts.join(trip_acceptance, "trip_id", "left")
        .groupBy("date", status.alias("status"))
        .agg(*totals("transactions"))
    )


def reconcile_transmittals(
    trip_measures: DataFrame, daily_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare daily accepted trips with the sent and unsent counts from the transmittals.

    A feed's columns are null on dates where it has no rows. A positive `difference` is a backlog
    of trips not covered by any transmittal; a negative one suggests a missing trip export.
    """
    is_unsent = F.col("trx_type").isin(*rules.unsent_types)
    transmittal_totals = daily_counts.groupBy("date").agg(
        F.sum(F.when(~is_unsent, F.col("accepted"))).alias("sent"),
        F.sum(F.when(~is_unsent, F.col("prev_accepted"))).alias("sent_earlier"),
        F.sum(F.when(is_unsent, F.col("accepted"))).alias("unsent"),
    )
    difference = F.zeroifnull("trips") - F.zeroifnull("sent") - F.zeroifnull("unsent")
    return (
        trip_measures.groupBy("date")
        .agg(*totals("trips"))
        .join(transmittal_totals, "date", "full")
        .withColumn("difference", difference)
    )


def reconcile_plate_reads(
    prepared_transactions: DataFrame, scored_reads: DataFrame
) -> DataFrame:
    """Count plate `images`, and those `read` or `read_confidently`, per date and direction.

    The plate-read audit only covers exported reads, so missing reads would inflate its results.
    Reads are matched to images on lane code and time. The feeds are unioned and aggregated rather
    than joined, so duplicates on either side cannot cause fan-out.
    """
    match_keys = ["trx_time", "lane_code", "date", "direction"]
    images = prepared_transactions.filter(F.col("read_class") != TAG_CLASS).withColumns(
        {"lane_code": F.col("csc_lane"), "images": F.lit(1)}
    )
    reads = scored_reads.filter(F.isnotnull("lane")).withColumn(
        "lane_code", F.col("lane")
    )
    image_counts = (
        images.select(*match_keys, "images")
        .unionByName(reads.select(*match_keys, "passed"), allowMissingColumns=True)
        .groupBy(*match_keys)
        .agg(F.count("images").alias("images"), F.bool_or("passed").alias("passed"))
        .filter(F.col("images") > 0)
    )

    def count_images_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("images")).otherwise(0))

    return image_counts.groupBy("date", "direction").agg(
        *totals("images"),
        count_images_if(F.isnotnull("passed")).alias("read"),
        count_images_if(F.col("passed")).alias("read_confidently"),
    )


def match_trips(
    transactions: DataFrame,
    trips: DataFrame,
    max_duration: dt.timedelta = MAX_TRIP_DURATION,
) -> DataFrame:
    """Add `matched`: whether the trip has an entry at or within `max_duration` before `trx_time`.

    Time is bucketed into slots of `max_duration`, so only two entries per trip need checking: the
    earliest in the transaction's slot and the latest before that slot. Each transaction therefore
    joins to at most one row, regardless of how many duplicates its trip has.
    """
    slot = time_slot(F.col("entry_time"), max_duration)
    entry_bounds = trips.groupBy("trip_id", slot.alias("slot")).agg(
        F.min("entry_time").alias("earliest"), F.max("entry_time").alias("latest")
    )
    trip_window = Window.partitionBy("trip_id").orderBy("slot")
    with_neighbours = entry_bounds.withColumns(
        {
            "latest_before": F.lag("latest").over(trip_window),
            "next_is_entered": F.lead("slot")
            .over(trip_window)
            .eqNullSafe(F.col("slot") + 1),
        }
    )
    current_slot = F.struct("slot", "earliest", "latest_before")
    next_slot = F.struct(
        (F.col("slot") + 1).alias("slot"),
        F.lit(None).cast("timestamp_ntz").alias("earliest"),
        F.col("latest").alias("latest_before"),
    )
    candidate_slots = F.when(F.col("next_is_entered"), F.array(current_slot)).otherwise(
        F.array(current_slot, next_slot)
    )
    time = F.col("trx_time")
    in_range = (F.col("earliest") <= time) | (
        F.col("latest_before") >= time - max_duration
    )
    joined = salted_left_join(
        transactions.withColumn("slot", time_slot(time, max_duration)),
        with_neighbours.select("trip_id", F.inline(candidate_slots)),
        ["trip_id", "slot"],
    )
    return joined.select(
        *transactions.columns, F.coalesce(in_range, F.lit(False)).alias("matched")
    )
