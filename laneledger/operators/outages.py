"""Alert impact analysis: estimated revenue loss and supporting detail rows for analysts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.measures import totals
from laneledger.operators import timeline, trips
from laneledger.operators.periods import mark_outlier_days
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import broadcast_if_small


def estimate_outage_losses(
    trip_aggregates: DataFrame, outlier_days: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the trips and revenue lost in each outage of a trip definition.

    The baseline for an empty hour is the mean of the definition's hours with trips on the same
    weekday and hour of day, excluding outlier days. Hours with no baseline contribute 0.
    """
    with_definition_df = trip_aggregates.filter(F.isnotnull("trip_def_id"))
    hourly_df = trips.roll_up(with_definition_df, "date", "hour", "trip_def_id").drop(
        "highest_fare"
    )
    filled_df = timeline.fill_hours(hourly_df, "trip_def_id", hours=rules.trip_hours)
    flagged_df = mark_outlier_days(filled_df, outlier_days)

    is_baseline = (F.col("trips") > 0) & ~F.col("listed")
    hour_of_week_window = Window.partitionBy("trip_def_id", F.weekday("date"), "hour")

    def compute_baseline(measure_col: str) -> Column:
        total = (
            F.sum(F.when(is_baseline, F.col(measure_col)))
            .over(hour_of_week_window)
            .cast("double")
        )
        mean = F.try_divide(total, F.count_if(is_baseline).over(hour_of_week_window))
        return F.coalesce(mean, F.lit(0.0))

    empty_hours = flagged_df.withColumns(
        {
            "lost_trips": compute_baseline("trips"),
            "lost_revenue": compute_baseline("revenue"),
        }
    ).filter(F.col("trips") == 0)
    loss_aggs = totals("lost_trips", "lost_revenue")
    return timeline.find_consecutive_runs(
        empty_hours, "trip_def_id", rules.min_zero_run, *loss_aggs
    ).select(
        F.col("trip_def_id").cast("string").alias("series"),
        "start_ts",
        "buckets",
        "lost_trips",
        "lost_revenue",
    )


def support_rows(
    details: DataFrame, series_col: str, alerts: DataFrame, all_dates: bool = False
) -> DataFrame:
    """Return the detail rows whose series and date match an alert, with an `alerts` count.

    `series_col` is the column of `details` that joins to the alert's series. With `all_dates`,
    unmatched rows are also kept, with a count of 0.
    """
    dates = F.sequence(F.col("start_ts").cast("date"), F.col("end_ts").cast("date"))
    alert_counts = (
        alerts.select("series", F.explode(dates).alias("date"))
        .groupBy("series", "date")
        .agg(F.count("*").alias("alerts"))
    )
    return (
        details.withColumn("series", F.col(series_col).cast("string"))
        .join(
            broadcast_if_small(alert_counts),
            ["series", "date"],
            "left" if all_dates else "inner",
        )
        .select(
            *details.columns, "series", F.coalesce("alerts", F.lit(0)).alias("alerts")
        )
    )
