"""Wall-clock arithmetic independent of the session time zone and daylight saving time (DST).

`date_trunc`, `timestampdiff` and `unix_timestamp` interpret a `timestamp_ntz` in the session time
zone, which shifts times that fall in a DST gap. These expressions avoid all three.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_and_hour(timestamp_col: str) -> dict[str, Column]:
    """Derive the `date` and `hour` grouping columns for reports from a timestamp column."""
    return {"date": F.col(timestamp_col).cast("date"), "hour": F.hour(timestamp_col)}


def hour_start(date_col: str = "date", hour_col: str = "hour") -> Column:
    """Return the start timestamp of the given date and hour."""
    return F.col(date_col).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.col(hour_col)
    )


def hour_number(date_col: str = "date", hour_col: str = "hour") -> Column:
    """Return hours since the Unix epoch, an index that stays consecutive across midnight."""
    return F.unix_date(date_col).cast("bigint") * 24 + F.col(hour_col)


def start_of_hour_number(epoch_hour: Column) -> Column:
    """Convert an `hour_number` back to the start timestamp of that hour."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        hours=epoch_hour.cast("int")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from `start` to `end` in whole seconds."""
    return (end - start).cast("bigint")


def time_slot(timestamp: Column, duration: dt.timedelta) -> Column:
    """Return the index of the time bucket containing `timestamp`; `duration` must be whole seconds."""
    slot_seconds, remainder = divmod(duration, dt.timedelta(seconds=1))
    if slot_seconds < 1 or remainder:
        raise ValueError(
            f"A time slot must last a whole number of seconds, not {duration}"
        )
    elapsed_seconds = seconds_between(
        F.lit("0001-01-01").cast("timestamp_ntz"), timestamp
    )
    return F.floor(elapsed_seconds / slot_seconds)


def is_weekend(date_col: str = "date") -> Column:
    """Return whether a date is a Saturday or a Sunday."""
    return F.weekday(date_col) >= 5
