"""Time series operations on report rows: gap filling, consecutive-run detection and indexing.

These functions take aggregated rows, at most one per series and hour. A series therefore has no
more than 8,784 rows a year regardless of traffic volume, which bounds every window partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import date_and_hour, hour_number, hour_start
from laneledger.functions.measures import totals
from laneledger.operators.periods import ALL_DAYS, Period, month_dates
from laneledger.runtime import checkpoint, repartition_across_cores

_DAYS_PER_TASK = 366


def fill_days(
    counts: DataFrame, series_col: str, period: Period = ALL_DAYS
) -> DataFrame:
    """Fill in missing dates for each series, setting their measures to 0.

    The date range is the period's month if set, otherwise the earliest to latest date in `counts`.
    """
    counts = checkpoint(counts)
    return _zero_fill(_build_date_spine(counts, series_col, period), counts)


def fill_hours(
    counts: DataFrame,
    series_col: str,
    period: Period = ALL_DAYS,
    hours: Sequence[int] = (),
) -> DataFrame:
    """Zero-fill missing active hours for each series, over the same date range as `fill_days`.

    Active hours are given by `hours`, defaulting to every hour of day that appears in any series.
    This avoids reporting nightly gaps for a feed that is idle overnight.
    """
    counts = checkpoint(counts)
    active_hours = (
        F.lit(sorted(set(hours)))
        if hours
        else counts.agg(F.collect_set("hour")).scalar()
    )
    spine = _build_date_spine(counts, series_col, period).withColumn(
        "hour", F.explode(active_hours)
    )
    return _zero_fill(spine, counts)


def bucket_start(df: DataFrame) -> Column:
    """Return the start of each row's hour if `df` has an `hour` column, otherwise of its day."""
    return hour_start() if "hour" in df.columns else F.col("date").cast("timestamp_ntz")


def find_consecutive_runs(
    df: DataFrame, series_col: str, min_length: int, *measures: Column
) -> DataFrame:
    """Find runs of at least `min_length` consecutive hours or days per series (gaps and islands).

    Each run has `start_ts` and `end_ts` (the start times of its first and last buckets), a
    `buckets` count, and any additional aggregates passed in `measures`.
    """
    bucket = hour_number() if "hour" in df.columns else F.unix_date("date")
    series_window = Window.partitionBy(series_col).orderBy(bucket)
    return (
        df.withColumn("run", bucket - F.row_number().over(series_window))
        .groupBy(series_col, "run")
        .agg(
            F.min(bucket_start(df)).alias("start_ts"),
            F.max(bucket_start(df)).alias("end_ts"),
            F.count("*").alias("buckets"),
            *measures,
        )
        .filter(F.col("buckets") >= min_length)
        .drop("run")
    )


def find_calendar_runs(hours: DataFrame, series_col: str, min_length: int) -> DataFrame:
    """Find consecutive runs in an hourly spine, which one outlier date can extend by centuries.

    Runs are found per series and year, and only those touching a year boundary are then merged.
    """
    yearly_runs = find_consecutive_runs(
        hours.withColumn("part", F.struct(series_col, F.year("date"))), "part", 1
    )
    start = F.col("start_ts").cast("string")
    end = F.col("end_ts").cast("string")
    at_boundary = start.endswith("-01-01 00:00:00") | end.endswith("-12-31 23:00:00")
    segments = yearly_runs.withColumns(
        {
            series_col: F.col("part")[series_col],
            "alone": F.when(~at_boundary, start),
            **date_and_hour("end_ts"),
        }
    )
    cumulative_buckets = F.sum("buckets").over(
        Window.partitionBy(series_col, "alone").orderBy("start_ts")
    )
    return (
        segments.withColumn("run", hour_number() - cumulative_buckets)
        .groupBy(series_col, "alone", "run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *totals("buckets"),
        )
        .filter(F.col("buckets") >= min_length)
        .drop("alone", "run")
    )


def mark_zero_runs(
    hours: DataFrame, series_col: str, measure: str, min_length: int
) -> DataFrame:
    """Add `in_zero_run`: whether the row is in a run of at least `min_length` zero-valued hours."""
    is_zero = F.col(measure) == 0
    # The hour number minus the running zero count stays constant only within an unbroken run.
    cumulative_zeros = F.count_if(is_zero).over(
        Window.partitionBy(series_col).orderBy("date", "hour")
    )
    run_length = F.count_if(is_zero).over(Window.partitionBy(series_col, "run"))
    return (
        hours.withColumn("run", hour_number() - cumulative_zeros)
        .withColumn("in_zero_run", is_zero & (run_length >= min_length))
        .drop("run")
    )


def with_hour_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add `index_col`, the 1-based dense rank of each row's date and hour.

    Hours are ranked within each year, then offset by the hour counts of prior years from a
    per-year lookup. This avoids an unpartitioned window over the whole table.
    """
    hours = df.select("date", "hour").distinct().withColumn("year", F.year("date"))
    year_counts = (
        hours.groupBy("year").count().agg(F.collect_list(F.struct("year", "count")))
    )
    year_offset = F.aggregate(
        F.filter("per_year", lambda entry: entry["year"] < F.col("year")),
        F.lit(0).cast("bigint"),
        lambda acc, entry: acc + entry["count"],
    )
    rank_in_year = F.row_number().over(
        Window.partitionBy("year").orderBy("date", "hour")
    )
    indexed = hours.withColumns(
        {"per_year": year_counts.scalar(), index_col: rank_in_year}
    ).select("date", "hour", (year_offset + F.col(index_col)).alias(index_col))
    return df.join(indexed, ["date", "hour"])


def _build_date_spine(counts: DataFrame, series_col: str, period: Period) -> DataFrame:
    distinct_series = counts.select(series_col).distinct()
    if period.month is not None:
        spine = repartition_across_cores(distinct_series, series_col).withColumn(
            "date", F.explode(month_dates(period.month))
        )
        return period.select(spine)
    date_range = counts.agg(F.array(F.min("date"), F.max("date"))).scalar()
    min_date = F.col("span")[0]
    max_date = F.col("span")[1]
    chunks = distinct_series.withColumn("span", date_range).withColumn(
        "since",
        F.explode(F.sequence(min_date, max_date, F.lit(dt.timedelta(_DAYS_PER_TASK)))),
    )
    end_offset = F.least(F.datediff(max_date, "since"), F.lit(_DAYS_PER_TASK - 1))
    dates = F.explode(F.sequence("since", F.date_add("since", end_offset))).alias(
        "date"
    )
    return period.select(
        repartition_across_cores(chunks, series_col, "since").select(series_col, dates)
    )


def _zero_fill(spine: DataFrame, counts: DataFrame) -> DataFrame:
    measures = [name for name in counts.columns if name not in spine.columns]
    return spine.join(counts, spine.columns, "left").fillna(0, measures)
