"""Forecast hourly traffic per direction from its weekly seasonality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import is_weekend
from laneledger.operators.periods import mark_outlier_days
from laneledger.runtime import checkpoint


def forecast_hourly_volume(
    transactions_by_hour: DataFrame,
    outlier_days: DataFrame,
    start_date: dt.date,
    horizon_days: int = 7,
) -> DataFrame:
    """Return hourly `forecast` and `actual` counts for `horizon_days` days from `start_date`.

    The model trains on earlier dates, excluding outlier days and treating missing hours as 0. It
    starts from each direction's hour-of-day mean and refines it in two steps: by weekday or
    weekend, then by day of week. Finer means have fewer samples, so each step is weighted by how
    much it improves leave-one-out predictions on the training days. This gives low-volume roads a
    smooth forecast and high-volume roads a detailed one, with no hyperparameters to tune.
    """
    hourly_grid = _build_hourly_grid(
        checkpoint(transactions_by_hour), outlier_days, start_date, horizon_days
    )
    direction_window = Window.partitionBy("direction")
    observed = F.col("seen")

    def leave_one_out_mean(*keys: Column) -> Column:
        window = Window.partitionBy("direction", "hour", *keys)
        n_other_days = F.count(observed).over(window) - observed.isNotNull().cast("int")
        return F.try_divide(
            F.sum(observed).over(window) - F.zeroifnull(observed), n_other_days
        )

    def fit_adjustment(coarse_col: str, fine_col: str) -> Column:
        delta = F.col(fine_col) - F.col(coarse_col)
        coefficient = F.try_divide(
            F.sum(delta * (observed - F.col(coarse_col))).over(direction_window),
            F.sum(F.when(observed.isNotNull(), delta * delta)).over(direction_window),
        )
        # Round so that the result doesn't depend on floating-point summation order.
        weight = F.least(F.greatest(F.round(coefficient, 4), F.lit(0.0)), F.lit(1.0))
        return F.zeroifnull(weight * delta)

    forecast = (
        F.col("by_hour")
        + fit_adjustment("by_hour", "by_day_type")
        + fit_adjustment("by_day_type", "by_day")
    )
    return (
        hourly_grid.withColumns(
            {
                "by_hour": leave_one_out_mean(),
                "by_day_type": leave_one_out_mean(is_weekend()),
                "by_day": leave_one_out_mean(F.weekday("date")),
            }
        )
        .withColumns(
            {
                "forecast": F.greatest(forecast, F.lit(0.0)),
                "trained_on": F.sum(observed).over(direction_window),
            }
        )
        .filter((F.col("date") >= start_date) & (F.col("trained_on") > 0))
        .select("direction", "date", "hour", "actual", "forecast")
    )


def _build_hourly_grid(
    counts: DataFrame, outlier_days: DataFrame, start_date: dt.date, horizon_days: int
) -> DataFrame:
    """Build a row per direction and hour through the horizon. `seen` holds the training counts."""
    grid_start = F.least(counts.agg(F.min("date")).scalar(), F.lit(start_date))
    grid_end = F.lit(start_date + dt.timedelta(days=horizon_days - 1))
    hourly_grid = (
        counts.select("direction")
        .distinct()
        .withColumn("date", F.explode(F.sequence(grid_start, grid_end)))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .join(counts, ["direction", "date", "hour"], "left")
        .withColumn("actual", F.zeroifnull("transactions"))
    )
    in_training = (F.col("date") < start_date) & ~F.col("listed")
    return mark_outlier_days(hourly_grid, outlier_days).withColumn(
        "seen", F.when(in_training, F.col("actual"))
    )
