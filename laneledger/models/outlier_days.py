"""Detect days with abnormal traffic as candidates for exclusion from calculations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import is_weekend
from laneledger.functions.measures import totals
from laneledger.operators import timeline
from laneledger.runtime import checkpoint


def discover_outlier_days(
    transaction_counts: DataFrame, threshold: int = 3
) -> DataFrame:
    """Return each direction's dates with traffic over `threshold` standard deviations from the mean.

    Weekdays and weekends are evaluated separately, and missing dates count as 0. One extreme day
    inflates the standard deviation and masks milder outliers, so flagged days are excluded and the
    test repeats until it finds no more (sigma clipping). `found_in_round` records the iteration
    that flagged each day.
    """
    daily = transaction_counts.groupBy("direction", "date").agg(*totals("transactions"))
    days = timeline.fill_days(daily, "direction").withColumns(
        {"weekend": is_weekend(), "found_in_round": F.lit(None).cast("int")}
    )

    # |x - mean| > k * sd, rearranged to use exact integer arithmetic.
    window = Window.partitionBy("direction", "weekend")
    value = F.when(F.isnull("found_in_round"), F.col("transactions")).cast(
        "decimal(13,0)"
    )
    n_days = F.count(value).over(window).cast("decimal(7,0)")
    total = F.sum(value).over(window)
    sum_squares = F.sum(value * value).over(window)
    scaled_diff = n_days * value - total
    is_outlier = scaled_diff * scaled_diff > threshold**2 * (
        n_days * sum_squares - total * total
    )

    for iteration in count(1):
        found_in_round = F.coalesce("found_in_round", F.when(is_outlier, iteration))
        days = checkpoint(days.withColumn("found_in_round", found_in_round))
        if days.filter(F.col("found_in_round") == iteration).isEmpty():
            return days.filter(F.isnotnull("found_in_round")).drop("weekend")
