"""Gap detection from the intervals between nonzero hours, without generating a calendar.

A *span* is an inclusive range of epoch hours from `first` to `last`. The gap between two nonzero
hours of a series is one row regardless of length, so a bad date centuries in the past adds just
one row to the only sort. Spans are then clipped to the monitored days and hours.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.clock import hour_number, start_of_hour_number
from laneledger.operators.periods import ALL_DAYS, Period
from laneledger.runtime import checkpoint


def find_empty_runs(
    counts: DataFrame,
    series_col: str,
    measure_col: str,
    min_length: int,
    period: Period = ALL_DAYS,
    hours: Sequence[int] = (),
) -> DataFrame:
    """Find runs of at least `min_length` monitored hours where `measure_col` is 0 or missing.

    `counts` has at most one row per series, `date` and `hour`. The monitored hours are those that
    `timeline.fill_hours` would fill. Output columns match `timeline.find_consecutive_runs`.
    """
    counts = checkpoint(counts)
    length = F.col("last") - F.col("first") + 1
    meets_min_length = length >= max(min_length, 1)

    spans = _gaps_between_nonzero_hours(counts, series_col, measure_col)
    spans = spans.withColumn("watched", _monitoring_window(counts, period, hours))
    spans = _clip_spans(spans, F.col("watched.first"), F.col("watched.last"))
    if period.outlier_days is not None:
        spans = _exclude_outlier_days(
            spans.filter(meets_min_length), period.outlier_days
        )
    runs = _clip_to_shifts(
        spans.filter(meets_min_length), F.col("watched.shifts")
    ).filter(meets_min_length)
    return runs.select(
        series_col,
        start_of_hour_number(F.col("first")).alias("start_ts"),
        start_of_hour_number(F.col("last")).alias("end_ts"),
        length.alias("buckets"),
    )


def _span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _midnight_epoch_hour(date: Column) -> Column:
    return F.unix_date(date).cast("bigint") * 24


def _clip_spans(spans: DataFrame, first: Column, last: Column) -> DataFrame:
    """Intersect `spans` with [`first`, `last`]. A null endpoint in either means unbounded."""
    return spans.withColumns(
        {"first": F.greatest("first", first), "last": F.least("last", last)}
    )


def _gaps_between_nonzero_hours(
    counts: DataFrame, series_col: str, measure_col: str
) -> DataFrame:
    """Return the spans around each series' nonzero hours. The outermost ends are unbounded."""
    series_window = Window.partitionBy(series_col).orderBy("date", "hour")
    nonzero_hour = F.when(F.col(measure_col) != 0, hour_number())
    boundaries_df = counts.select(
        series_col,
        nonzero_hour.alias("busy"),
        F.max(nonzero_hour)
        .over(series_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("previous"),
        F.lead(F.lit(False), 1, True).over(series_window).alias("is_last"),
    )
    gap_before = F.when(
        F.isnotnull("busy"), _span(F.col("previous") + 1, F.col("busy") - 1)
    )
    gap_after = F.when(
        F.col("is_last"), _span(F.nvl("busy", "previous") + 1, F.lit(None))
    )
    spans = boundaries_df.select(
        series_col, F.explode(F.array(gap_before, gap_after)).alias("span")
    )
    return spans.filter(F.isnotnull("span")).select(series_col, "span.*")


def _monitoring_window(
    counts: DataFrame, period: Period, hours: Sequence[int]
) -> Column:
    """Return the span of monitored dates, with `shifts`: contiguous ranges of daily active hours.

    A shift that crosses midnight has an end hour above 23. With 24-hour monitoring there are none.
    """
    start_date = F.min("date")
    end_date = F.max("date")
    if period.month is not None:
        start_date = F.lit(period.month.replace(day=1))
        end_date = F.last_day(F.lit(period.month))
    active_hours = F.lit(sorted(set(hours))) if hours else F.collect_set("hour")
    bounds_df = counts.agg(
        _span(
            _midnight_epoch_hour(start_date), _midnight_epoch_hour(end_date) + 23
        ).alias("dates"),
        active_hours.alias("active"),
    )

    def is_inactive(hour: Column) -> Column:
        return ~F.array_contains("active", hour % 24)

    def build_shift(start: Column) -> Column:
        return _span(
            start, F.array_min(F.filter(F.sequence(start, start + 23), is_inactive)) - 1
        )

    shifts = F.transform(
        F.filter("active", lambda hour: is_inactive(hour + 23)), build_shift
    )
    return bounds_df.select(F.col("dates").withField("shifts", shifts)).scalar()


def _exclude_outlier_days(spans: DataFrame, outlier_days: DataFrame) -> DataFrame:
    """Split `spans` around outlier days. Some of the resulting spans may be empty."""
    outlier_starts = outlier_days.agg(
        F.sort_array(F.collect_set(_midnight_epoch_hour(F.col("outlier_date"))))
    )
    overlapping = F.filter(
        "listed", lambda start: start.between(F.col("first") - 23, F.col("last"))
    )
    span_starts = F.concat(
        F.array("first"), F.transform(overlapping, lambda start: start + 24)
    )
    span_ends = F.concat(
        F.transform(overlapping, lambda start: start - 1), F.array("last")
    )
    other_cols = spans.drop("first", "last").columns
    split_spans = F.inline(F.zip_with(span_starts, span_ends, _span))
    return spans.withColumn("listed", outlier_starts.scalar()).select(
        *other_cols, split_spans
    )


def _clip_to_shifts(spans: DataFrame, shifts: Column) -> DataFrame:
    """Intersect `spans` with each daily shift, or leave them unclipped if `shifts` is empty."""
    days = F.sequence(F.floor(F.col("first") / 24) - 1, F.floor(F.col("last") / 24))
    daily_spans = spans.withColumn("shift", F.explode_outer(shifts)).withColumn(
        "day", F.explode_outer(F.when(F.isnotnull("shift"), days))
    )
    midnight = F.col("day") * 24
    return _clip_spans(
        daily_spans, midnight + F.col("shift.first"), midnight + F.col("shift.last")
    )
