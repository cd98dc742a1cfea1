"""Checks for missing data and outages.

Each alert identifies a check and a `series`, and covers a number of hourly or daily `buckets`.
`start_ts` and `end_ts` are the start times of the first and last bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.measures import totals
from laneledger.operators import gaps, timeline
from laneledger.operators.periods import ALL_DAYS, Period
from laneledger.operators.transmittals import is_zero_day
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import checkpoint

ALERT_SCHEMA = "check_name string, series string, start_ts timestamp_ntz, end_ts timestamp_ntz, buckets bigint"

# Sentence fragment for each check, used to build operator-facing alert messages.
ALERT_DESCRIPTIONS = {
    "zero_day": "had nothing transmitted",
    "blank_trip_code": "had no trips all day",
    "missing_date": "has no rows",
    "low_build_rate": "had too few transactions built into trips",
    "unsent": "had transactions that were not sent onward",
    "zero_run": "had no traffic",
    "zero_cell": "was empty",
    "low_volume": "ran far below its usual volume",
    "tag_outage": "had traffic but no tag reads",
}
_DAILY_CHECKS = (
    "zero_day",
    "blank_trip_code",
    "missing_date",
    "low_build_rate",
    "unsent",
)


def zero_day_alerts(
    transmittal_summary: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Alert on dates where a monitored type's total is 0. Dates with no rows produce no alert."""
    return _single_bucket_alerts(
        transmittal_summary.filter(is_zero_day(rules)), "zero_day", "trx_type"
    )


def unsent_alerts(unsent_reconciliation: DataFrame) -> DataFrame:
    """Alert on dates where a monitored type's unsent transaction count exceeds the limit."""
    return _single_bucket_alerts(
        unsent_reconciliation.filter("flagged"), "unsent", "trx_type"
    )


def blank_trip_code_alerts(
    trips_by_day: DataFrame, period: Period = ALL_DAYS
) -> DataFrame:
    """Alert on dates where a trip definition has no trips, including dates with no data at all."""
    filled_df = timeline.fill_days(trips_by_day, "trip_def_id", period)
    return _single_bucket_alerts(
        filled_df.filter(F.col("trips") == 0), "blank_trip_code", "trip_def_id"
    )


def find_zero_runs(
    hourly_df: DataFrame, series_col: str, measure_col: str, min_length: int
) -> DataFrame:
    """Alert on runs of at least `min_length` zero-valued hours in zero-filled series."""
    runs = timeline.find_calendar_runs(
        hourly_df.filter(F.col(measure_col) == 0), series_col, min_length
    )
    return _spans_to_alerts(runs, "zero_run", series_col)


def find_low_volume_hours(
    hourly_df: DataFrame, series_col: str, measure_col: str, min_ratio: float
) -> DataFrame:
    """Return hours of zero-filled series below `min_ratio` times their hour-of-day `median`."""
    median = F.median(measure_col).over(Window.partitionBy(series_col, "hour"))
    return hourly_df.withColumn("median", median).filter(
        F.col(measure_col) < min_ratio * F.col("median")
    )


def trip_outage_alerts(
    trips_by_hour: DataFrame, rules: Rules = DEFAULT_RULES, period: Period = ALL_DAYS
) -> DataFrame:
    """Alert on runs of active hours where a trip definition has no trips.

    Runs are measured in clock hours, so an outage affecting all definitions is also detected.
    """
    runs = gaps.find_empty_runs(
        trips_by_hour,
        "trip_def_id",
        "trips",
        rules.min_zero_run,
        period,
        rules.trip_hours,
    )
    return _spans_to_alerts(runs, "zero_run", "trip_def_id")


def volume_alerts(
    hourly_df: DataFrame,
    series_col: str,
    measure_col: str,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return `zero_run` and `low_volume` alerts for zero-filled hourly series."""
    low_volume_df = find_low_volume_hours(
        hourly_df, series_col, measure_col, rules.low_volume_share
    )
    return find_zero_runs(
        hourly_df, series_col, measure_col, rules.min_zero_run
    ).unionByName(_single_bucket_alerts(low_volume_df, "low_volume", series_col))


def tag_outage_alerts(
    hourly_traffic: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Alert on runs of hours where a direction has traffic but tag share at or below the floor."""
    outage_hours = hourly_traffic.filter(F.col("tag_share") <= rules.tag_share_floor)
    runs = timeline.find_consecutive_runs(
        outage_hours, "direction", rules.min_zero_run, *totals("transactions")
    )
    return _spans_to_alerts(runs, "tag_outage", "direction", "transactions")


def low_build_days(trip_build_rate: DataFrame, min_rate: float) -> DataFrame:
    """Return dates where the share of tolled transactions built into trips is below `min_rate`."""
    return trip_build_rate.filter(F.col("build_rate") < min_rate)


def day_alerts(flagged_days: DataFrame, check_name: str, series_name: str) -> DataFrame:
    """Create an alert for each flagged `date`, using `series_name` as the literal series value."""
    return _single_bucket_alerts(
        flagged_days.select("date", F.lit(series_name).alias("series")),
        check_name,
        "series",
    )


def audit_sheet(sheet: DataFrame, columns: Sequence[str], min_run: int) -> DataFrame:
    """Alert on empty cells (`zero_cell`) and runs of them in the given pivot table columns.

    A cell is empty if it is null or 0. Runs are measured at the table's grain: `date`, or `date`
    and `hour`. Only existing rows are audited, so a missing row ends a run.
    """
    keys = [key for key in ("date", "hour") if key in sheet.columns]
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in columns]
    cells = sheet.unpivot(keys, quoted_cols, "column", "cell")
    empty_cells = checkpoint(cells.filter(F.coalesce("cell", F.lit(0)) == 0))
    return _single_bucket_alerts(empty_cells, "zero_cell", "column").unionByName(
        _spans_to_alerts(
            timeline.find_consecutive_runs(empty_cells, "column", min_run),
            "zero_run",
            "column",
        )
    )


def legacy_trip_outage_alerts(
    trips_by_hour: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the trip definitions flagged by the legacy outage check, with their match counts.

    The legacy check considers only hours where some definition had a trip, and treats them as a
    circular sequence. It therefore pairs hours across gaps, wraps from last to first, and misses
    total outages. `zero_pairs` counts the positions where `min_zero_run` empty hours begin.
    """
    indexed_df = checkpoint(
        timeline.with_hour_index(checkpoint(trips_by_hour), "place")
    )
    cycle_length = indexed_df.agg(F.max("place")).scalar()
    has_trips = F.col("trips") > 0
    trip_def_window = Window.partitionBy("trip_def_id").orderBy("place")
    next_index = F.coalesce(
        F.lead("place").over(trip_def_window),
        F.first("place").over(trip_def_window) + F.col("ring_size"),
    )
    gap_counts = (
        indexed_df.filter(has_trips)
        .withColumn("ring_size", cycle_length)
        .withColumn("starts", next_index - F.col("place") - rules.min_zero_run)
        .filter(F.col("starts") > 0)
        .groupBy("trip_def_id")
        .agg(F.sum("starts").alias("zero_pairs"))
    )
    all_zero_counts = (
        indexed_df.groupBy("trip_def_id")
        .agg(F.bool_or(has_trips).alias("busy"))
        .filter(~F.col("busy"))
        .select("trip_def_id", cycle_length.alias("zero_pairs"))
        .filter(F.col("zero_pairs") >= rules.min_zero_run)
    )
    return gap_counts.unionByName(all_zero_counts).select(
        F.lit("zero_run").alias("check_name"),
        F.col("trip_def_id").cast("string").alias("series"),
        "zero_pairs",
    )


def with_messages(alerts: DataFrame) -> DataFrame:
    """Add an operator-facing `message` giving each alert's series, description and time."""
    description_map = F.create_map(
        *[F.lit(text) for entry in ALERT_DESCRIPTIONS.items() for text in entry]
    )
    description = F.coalesce(
        F.try_element_at(description_map, F.col("check_name")), F.lit("failed a check")
    )
    start_text = F.col("start_ts").cast("string")
    time_text = F.when(
        F.col("check_name").isin(*_DAILY_CHECKS),
        F.concat(F.lit("on "), start_text.substr(1, 10)),
    ).otherwise(
        F.concat(F.lit("for "), "buckets", F.lit(" h from "), start_text.substr(1, 16))
    )
    message = F.concat_ws(" ", F.lit("Series"), "series", description, time_text)
    return alerts.withColumn("message", F.concat(message, F.lit(".")))


def _spans_to_alerts(
    spans: DataFrame, check_name: str, series_col: str, *extra_cols: str
) -> DataFrame:
    return spans.select(
        F.lit(check_name).alias("check_name"),
        F.col(series_col).cast("string").alias("series"),
        "start_ts",
        "end_ts",
        "buckets",
        *extra_cols,
    )


def _single_bucket_alerts(df: DataFrame, check_name: str, series_col: str) -> DataFrame:
    start_ts = timeline.bucket_start(df)
    span_cols = {
        "start_ts": start_ts,
        "end_ts": start_ts,
        "buckets": F.lit(1).cast("bigint"),
    }
    return _spans_to_alerts(df.withColumns(span_cols), check_name, series_col)
