"""Clean the trip feed and build the traffic, payment, revenue and agency reports.

The reports use re-aggregatable measures (`with_trip_measures`), so they give the same results on
per-trip rows as on rows pre-aggregated by `condense`. All six can therefore share a single scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import codes
from laneledger.functions.clock import date_and_hour
from laneledger.functions.measures import sum_money, indicator, totals
from laneledger.operators.riders import filter_preserving_rejects, reject_columns
from laneledger.rules import DEFAULT_RULES, Rules

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def deduplicate_trips(trips: DataFrame, across_files: bool = False) -> DataFrame:
    """Keep each trip's first row per file, or with `across_files` its first in file name order.

    Null ids form one group per file, as does id 0; neither identifies a trip across files. Spark
    applies the rank limit both before and after the shuffle, so at most one row per trip is
    shuffled from each input partition.
    """
    # Put the id first in the key because numbers sort much faster than file names.
    if across_files:
        fallback_key = F.when(~codes.is_real_id("trip_id"), F.col("source_file"))
        keys = ["trip_id", fallback_key]
        order = ["source_file", "row_ord"]
    else:
        keys = ["trip_id", "source_file"]
        order = ["row_ord"]
    trip_window = Window.partitionBy(*keys, *reject_columns(trips)).orderBy(*order)
    ranked = trips.withColumn("occurrence", F.row_number().over(trip_window))
    return ranked.filter(F.col("occurrence") == 1).drop("occurrence")


def has_accepted_code(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate matching billable dispositions; a null disposition is not billable."""
    return F.col("filter_type").isNotNull() & F.col("filter_type").isin(
        *rules.trip_filter_codes
    )


def accepted_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate trips, then keep those with a billable disposition.

    Order matters: a trip whose first row isn't billable is dropped even if a later row is.
    """
    return filter_preserving_rejects(
        deduplicate_trips(trips, rules.dedup_across_files), has_accepted_code(rules)
    )


def enrich_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the derived columns `date`, `hour`, `direction` and `valid_tag`."""
    return trips.withColumns(
        {
            **date_and_hour("entry_time"),
            "direction": codes.direction("plaza", rules),
            "valid_tag": codes.is_valid_tag("tag_status", rules),
        }
    )


def prepare_trips(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return accepted trips that have an entry time, with the columns added by `enrich_trips`."""
    # Enrich first so the shuffle moves the compact derived values instead of the raw text.
    return filter_preserving_rejects(
        accepted_trips(enrich_trips(trips, rules), rules), F.isnotnull("date")
    )


def with_trip_measures(prepared_df: DataFrame) -> DataFrame:
    """Select the report dimensions and the `trips`, `revenue` and `highest_fare` measures.

    A trip with id 0 isn't counted, but its fare is. `agency` is null unless the tag is valid.
    """
    return prepared_df.select(
        "date",
        "hour",
        "direction",
        "trip_def_id",
        "payment_type",
        F.when(F.col("valid_tag"), F.col("agency")).alias("agency"),
        indicator(codes.is_counted("trip_id")).alias("trips"),
        F.col("fare").alias("revenue"),
        F.col("fare").alias("highest_fare"),
        *reject_columns(prepared_df),
    )


def roll_up(measures_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `trips`, `revenue` and `highest_fare`, grouped by `keys`."""
    return measures_df.groupBy(*keys, *reject_columns(measures_df)).agg(
        *totals("trips"),
        sum_money("revenue").alias("revenue"),
        F.max("highest_fare").alias("highest_fare"),
    )


def condense(measures_df: DataFrame) -> DataFrame:
    """Pre-aggregate to the coarsest grain that supports every trip report."""
    return roll_up(
        measures_df,
        "date",
        "hour",
        "direction",
        "trip_def_id",
        "payment_type",
        "agency",
    )


def trips_by_hour(measures_df: DataFrame) -> DataFrame:
    """Count trips per date, hour and trip definition."""
    return _count(measures_df, "date", "hour", "trip_def_id")


def trips_by_day(measures_df: DataFrame) -> DataFrame:
    """Count trips per date and trip definition."""
    return _count(measures_df, "date", "trip_def_id")


def trips_by_payment_type(measures_df: DataFrame) -> DataFrame:
    """Count trips per date, hour and payment type."""
    return _count(measures_df, "date", "hour", "payment_type")


def agency_summary(measures_df: DataFrame) -> DataFrame:
    """Count trips with a valid or motorcycle tag per date and issuing agency."""
    return _count(measures_df, "date", "agency")


def daily_fares(measures_df: DataFrame) -> DataFrame:
    """Compute revenue and highest fare per date and direction; 0 and null if all fares are null."""
    return roll_up(measures_df, "date", "direction").drop("trips")


def daily_revenue(measures_df: DataFrame) -> DataFrame:
    """Sum fares, including refunds, per date and direction."""
    return daily_fares(measures_df).drop("highest_fare")


def highest_fare(measures_df: DataFrame) -> DataFrame:
    """Return the maximum fare per date and direction, omitting groups with no fares."""
    return daily_fares(measures_df).drop("revenue").filter(F.isnotnull("highest_fare"))


def fare_percentiles(prepared_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate fare percentiles per direction and hour of day, in bounded memory.

    Each percentile is an actual fare, with a relative rank error of at most 1/`accuracy`.
    """
    quantiles = F.percentile_approx("fare", list(FARE_QUANTILES.values()), accuracy)
    return (
        prepared_df.filter(F.isnotnull("fare"))
        .groupBy("direction", "hour")
        .agg(
            F.count("*").alias("fares"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(FARE_QUANTILES)
            ],
        )
    )


def _count(measures_df: DataFrame, *keys: str) -> DataFrame:
    return (
        measures_df.filter(F.isnotnull(keys[-1])).groupBy(*keys).agg(*totals("trips"))
    )
