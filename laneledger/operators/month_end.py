"""Reporting period summary: traffic, revenue and service levels per direction."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.measures import sum_money, safe_ratio
from laneledger.operators import transactions, trips
from laneledger.operators.periods import ALL_DAYS, Period

ALL_DIRECTIONS = "ALL"


def period_summary(
    trip_aggregates: DataFrame,
    transaction_counts: DataFrame,
    daily_reads: DataFrame,
    period: Period = ALL_DAYS,
) -> DataFrame:
    """Return one row per direction in any feed, plus an `ALL` total row that is always present.

    Ratios are computed from totals over the whole period. With no data, counts and revenue are 0,
    while the highest fare and the ratios are null.
    """
    keys = ("date", "direction")
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    daily_df = reduce(
        union_by_name,
        [
            trips.roll_up(trip_aggregates, *keys),
            transactions.roll_up(transaction_counts, *keys),
            daily_reads.select(*keys, "reads", "passed"),
        ],
    )
    rollup_direction = F.explode(F.array("direction", F.lit(ALL_DIRECTIONS)))
    total_placeholder = daily_df.sparkSession.range(1).select(
        F.lit(ALL_DIRECTIONS).alias("direction")
    )
    return (
        union_by_name(
            period.select(daily_df).withColumn("direction", rollup_direction),
            total_placeholder,
        )
        .groupBy("direction")
        .agg(
            F.zeroifnull(F.sum("trips")).alias("trips"),
            sum_money("revenue").alias("revenue"),
            F.max("highest_fare").alias("highest_fare"),
            F.zeroifnull(F.sum("transactions")).alias("transactions"),
            safe_ratio("tag_reads", "transactions").alias("tag_share"),
            safe_ratio("tolled_built", "tolled").alias("build_rate"),
            safe_ratio("passed", "reads").alias("ocr_pass_rate"),
        )
    )
