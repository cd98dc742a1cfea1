"""Clean the lane-transaction feed and build the tag, axle and trip-building reports.

As with trips, the reports use additive measures, either per transaction or from `pre_aggregate`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions import codes
from laneledger.functions.clock import date_and_hour
from laneledger.functions.measures import indicator, safe_ratio, totals
from laneledger.functions.parsing import parse_integer
from laneledger.operators.riders import (
    REJECT_COLUMN,
    filter_preserving_rejects,
    extract_rejects,
    reject_columns,
)
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import checkpoint

MEASURES = ("transactions", "vehicles", "tag_reads", "tolled", "tolled_built")


def filter_data_rows(transactions: DataFrame) -> DataFrame:
    """Drop export footers and notes, identified by a null lane."""
    return filter_preserving_rejects(transactions, F.isnotnull("lane"))


def valid_transactions(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return data rows with a timestamp and a transaction type that represents a vehicle."""
    is_valid = F.isnotnull("trx_time") & ~codes.is_invalid_type("trx_type", rules)
    return filter_preserving_rejects(filter_data_rows(transactions), is_valid)


def unusable_transactions(transactions: DataFrame) -> DataFrame:
    """Return data rows missing a type or timestamp as rejects to be quarantined."""
    return extract_rejects(flag_unusable_transactions(filter_data_rows(transactions)))


def flag_unusable_transactions(transactions: DataFrame) -> DataFrame:
    """Flag data rows missing a type or timestamp as rejects, preserving existing rejects."""
    missing_type = F.isnull("trx_type")
    reject_struct = F.struct(
        "source_file",
        "row_ord",
        F.when(missing_type, "type").otherwise("time").alias("reason"),
        F.when(missing_type, "trx_type").otherwise("trx_time").alias("field"),
        F.to_json(F.struct(*transactions.drop(REJECT_COLUMN).columns)).alias("line"),
    )
    new_reject = F.when(missing_type | F.isnull("trx_time"), reject_struct)
    return transactions.withColumn(
        REJECT_COLUMN, F.coalesce(*reject_columns(transactions), new_reject)
    )


def prepare_transactions(
    transactions: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter to valid transactions and derive time, direction, read class, axle and trip columns.

    A transaction is `built` into a trip if its `trip_ref` is an integer, which becomes `trip_id`.
    """
    after_hour, before_hour = rules.tolling_hours
    return (
        valid_transactions(transactions, rules)
        .withColumns(
            {
                **date_and_hour("trx_time"),
                "direction": codes.direction("csc_lane", rules),
                "tag_read": F.col("trx_type").isin(*rules.tag_types),
                "read_class": codes.read_class("trx_type"),
                "axles": codes.axle_class("fwd_axles", rules),
                "trip_id": F.expr(parse_integer("trip_ref")),
            }
        )
        .withColumns(
            {
                "built": F.isnotnull("trip_id"),
                "tolling_hour": (F.col("hour") > after_hour)
                & (F.col("hour") < before_hour),
            }
        )
    )


def with_transaction_measures(prepared_df: DataFrame) -> DataFrame:
    """Add the additive measure columns to prepared transactions.

    `vehicles` excludes id 0, `tolled` counts only transactions in tolling hours, and
    `tolled_built` counts the tolled transactions that were built into trips.
    """
    return prepared_df.withColumns(
        {
            "transactions": F.lit(1).cast("bigint"),
            "vehicles": indicator(codes.is_counted("trx_id")),
            "tag_reads": indicator("tag_read"),
            "tolled": indicator("tolling_hour"),
            "tolled_built": indicator(F.col("tolling_hour") & F.col("built")),
        }
    )


def roll_up(measures_df: DataFrame, *keys: str) -> DataFrame:
    """Sum all measures, grouped by `keys`."""
    return measures_df.groupBy(*keys, *reject_columns(measures_df)).agg(
        *totals(*MEASURES)
    )


def pre_aggregate(measures_df: DataFrame) -> DataFrame:
    """Aggregate to the coarsest grain that supports the tag, axle and trip-building reports."""
    return roll_up(measures_df, "date", "hour", "direction", "read_class", "axles")


def hourly_traffic(measures_df: DataFrame) -> DataFrame:
    """Compute `transactions` and `tag_share` per date, hour and direction, tolled or not."""
    return measures_df.groupBy("date", "hour", "direction").agg(
        *totals("transactions"),
        safe_ratio("tag_reads", "transactions").alias("tag_share"),
    )


def transactions_by_hour(measures_df: DataFrame) -> DataFrame:
    """Count transactions per date, hour and direction."""
    return hourly_traffic(measures_df).drop("tag_share")


def tag_penetration(measures_df: DataFrame) -> DataFrame:
    """Compute the share of traffic read by tag per date, hour and direction."""
    return hourly_traffic(measures_df).drop("transactions")


def axle_report(measures_df: DataFrame) -> DataFrame:
    """Count vehicles per hour at three levels: `detail`, `class_total` and `direction_total`.

    Vehicles with unknown axles appear only in the totals. Only the plain image and tag classes get
    a class total, so a class such as `IMGR` appears only in the detail and direction totals.
    """
    hourly_keys = ["date", "hour"]
    detail_keys = [*hourly_keys, "direction", "read_class", "axles"]
    level = (
        F.when(F.grouping("direction") == 1, "class_total")
        .when(F.grouping("read_class") == 1, "direction_total")
        .otherwise("detail")
    )
    # Pre-aggregate so the grouping sets expand subtotals rather than individual transactions.
    vehicle_counts = (
        pre_aggregate(measures_df)
        .groupingSets(
            [detail_keys, [*hourly_keys, "read_class"], [*hourly_keys, "direction"]],
            *detail_keys,
        )
        .agg(level.alias("level"), F.sum("vehicles").alias("transactions"))
    )
    has_class_total = F.col("read_class").isin(codes.IMAGE_CLASS, codes.TAG_CLASS)
    is_reported = (
        F.when(F.col("level") == "detail", F.isnotnull("axles"))
        .when(F.col("level") == "class_total", has_class_total)
        .otherwise(True)
    )
    return vehicle_counts.filter(is_reported).select(
        *hourly_keys, "level", "direction", "read_class", "axles", "transactions"
    )


def trip_build_rate(measures_df: DataFrame) -> DataFrame:
    """Compute daily tolled transactions, the number built into trips, and the build rate."""
    return (
        measures_df.filter(F.col("tolled") > 0)
        .groupBy("date")
        .agg(
            F.sum("tolled").alias("transactions"),
            F.sum("tolled_built").alias("built"),
            safe_ratio("tolled_built", "tolled").alias("build_rate"),
        )
    )


def legacy_trip_build_rate(prepared_df: DataFrame) -> DataFrame:
    """Reproduce the trip build rate used in past submissions, which is understated in two ways.

    Each date's denominator is the transaction count across all dates, and each date's first
    transaction, ordered by file name and then line, is never counted as built.
    """
    per_file = (
        prepared_df.filter("tolling_hour")
        .groupBy("date", "source_file")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if("built").alias("built"),
            F.min_by(indicator("built"), "row_ord").alias("first_built"),
        )
    )
    per_date = checkpoint(
        per_file.groupBy("date").agg(
            *totals("transactions"),
            (F.sum("built") - F.min_by("first_built", "source_file")).alias("built"),
        )
    )
    return per_date.withColumn(
        "transactions", per_date.agg(F.sum("transactions")).scalar()
    ).withColumn("build_rate", F.col("built") / F.col("transactions"))


def tag_protocol_summary(prepared_df: DataFrame) -> DataFrame:
    """Count transactions per tag protocol by `day` and `month`; month rows have a null date."""
    daily_counts = (
        prepared_df.filter(F.isnotnull("protocol"))
        .groupBy("date", "protocol")
        .agg(F.count("*").alias("transactions"))
        .withColumn("month", F.trunc("date", "month"))
    )
    keys = ["month", "date", "protocol"]
    level = F.when(F.grouping("date") == 1, "month").otherwise("day")
    return (
        daily_counts.groupingSets([keys, ["month", "protocol"]], *keys)
        .agg(level.alias("level"), *totals("transactions"))
        .select("level", *keys, "transactions")
    )


def distinct_trip_estimates(prepared_df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count built transactions and estimate distinct trips per direction, by day and by month.

    Each group uses a HyperLogLog sketch with 2**`sketch_bits` registers (0.8% standard error by
    default). Monthly estimates merge the daily sketches, so the data is scanned only once.
    """
    daily_sketches = (
        prepared_df.filter("built")
        .groupBy("date", "direction")
        .agg(
            F.count("*").alias("built"),
            F.hll_sketch_agg("trip_id", sketch_bits).alias("trips"),
        )
    )
    periods = F.create_map(
        F.lit("day"), "date", F.lit("month"), F.trunc("date", "month")
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("level", "period"))
        .groupBy("level", "period", "direction")
        .agg(
            *totals("built"),
            F.hll_sketch_estimate(F.hll_union_agg("trips")).alias("distinct_trips"),
        )
    )
