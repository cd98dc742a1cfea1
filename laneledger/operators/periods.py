"""Date filters for reporting periods."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def in_month(month: dt.date, date_col: str = "date") -> Column:
    """Return whether a date or wall-clock timestamp is in the same calendar month as `month`."""
    first_day = F.lit(month.replace(day=1))
    return (F.col(date_col) >= first_day) & (
        F.col(date_col) < F.add_months(first_day, 1)
    )


def month_dates(month: dt.date) -> Column:
    """Return an array of all dates in the calendar month containing `month`."""
    return F.sequence(F.lit(month.replace(day=1)), F.last_day(F.lit(month)))


def is_outlier_day(outlier_days: DataFrame) -> Column:
    """Return whether a row's `date` matches any `outlier_date`.

    The distinct dates are aggregated into one array, whose size is bounded by the calendar.
    Unlike a join on date, this never shuffles the input rows.
    """
    outlier_dates = outlier_days.agg(F.collect_set("outlier_date")).scalar()
    return F.isnotnull("date") & F.array_contains(outlier_dates, F.col("date"))


def without_outlier_days(df: DataFrame, outlier_days: DataFrame) -> DataFrame:
    """Drop rows that fall on outlier days."""
    return df.filter(~is_outlier_day(outlier_days))


def mark_outlier_days(df: DataFrame, outlier_days: DataFrame) -> DataFrame:
    """Add a boolean `listed` column that flags rows on outlier days."""
    return df.withColumn("listed", is_outlier_day(outlier_days))


@dataclass(frozen=True)
class Period:
    """A reporting period: one `month` or all dates, excluding any `outlier_days`."""

    month: dt.date | None = None
    outlier_days: DataFrame | None = None

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `date` is in this period."""
        if self.month is not None:
            df = df.filter(in_month(self.month))
        if self.outlier_days is not None:
            df = without_outlier_days(df, self.outlier_days)
        return df

    def dates(self, spark: SparkSession) -> DataFrame:
        """Return one row per `date` in this period. Requires `month` to be set."""
        return self.select(
            spark.range(1).select(F.explode(month_dates(self.month)).alias("date"))
        )


ALL_DAYS = Period()
