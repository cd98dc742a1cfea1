"""Queries that pivot reports into sheets and publish them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.filesystem import literal_path
from laneledger.operators import crosstab, sheets, timeline
from laneledger.operators.periods import Period
from laneledger.operators.transactions import (
    prepare_transactions,
    tag_penetration,
    with_transaction_measures,
)
from laneledger.operators.trips import daily_fares
from laneledger.plans.reports import ReportPlan, merge_feed_reports
from laneledger.queries import inputs, plate_reads, transactions, transmittals, trips
from laneledger.queries.sql_parts import TRANSMITTAL_TYPES, TRIP_HOURS, TRIPS
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import checkpoint, map_concurrently
from laneledger.sinks.outputs import OutputFolder
from laneledger.sinks.publishing import save_sheets
from laneledger.sources.feeds import Feed

_DIRECTIONS = ("NB", "SB", "EB", "WB", "NA")


def transmittal_summary_wide(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot the transmittal summary to one row per date and one column per type."""
    return sheets.transmittal_sheet(
        transmittals.transmittal_summary(spark, data_dir, rules), rules
    )


_TYPE_COLUMNS = ", ".join(
    f"max(total) FILTER (trx_type = 'TYPE{code}') AS type{code}"
    for code in TRANSMITTAL_TYPES
)
TRANSMITTAL_SUMMARY_WIDE_SQL = f"""
SELECT date, {_TYPE_COLUMNS} FROM ({transmittals.TRANSMITTAL_SUMMARY_SQL}) GROUP BY date"""


def toll_rates_wide(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the daily toll rates sheet, with revenue and highest fare pivoted by direction."""
    return sheets.toll_rates_sheet(
        daily_fares(inputs.trip_tallies(spark, data_dir, rules)), rules
    )


_RATE_COLUMNS = ", ".join(
    f"({agg_expr} FILTER (direction = '{direction}'))::{data_type} AS {prefix}_{direction.lower()}"
    for prefix, agg_expr, data_type in (
        ("revenue", "sum(coalesce(fare, 0))", "DECIMAL(22,2)"),
        ("highest", "max(fare)", "DECIMAL(12,2)"),
    )
    for direction in _DIRECTIONS
)
TOLL_RATES_WIDE_SQL = (
    f"WITH {TRIPS} SELECT date, {_RATE_COLUMNS} FROM trips GROUP BY date"
)


def payment_type_sheet(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return hourly trip counts sorted by time, with a column per unnormalized payment type."""
    return _sorted_sheet(
        "trips_by_payment_type", trips.trips_by_payment_type(spark, data_dir, rules)
    )


def tag_penetration_wide(
    spark: SparkSession,
    data_dir: str,
    month: dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Pivot tag penetration to rows by month and hour, and columns by day and direction.

    If `month` is given, return only that month, with rows by hour and columns by date and
    direction.
    """
    records_df = inputs.feed_tables(spark, data_dir, rules).records(
        Feed.TRANSACTIONS, month
    )
    report_df = tag_penetration(
        with_transaction_measures(prepare_transactions(records_df, rules))
    )
    if month:
        return _sorted_sheet("tag_penetration", report_df)
    return sheets.monthly_tag_sheets(checkpoint(report_df)).orderBy("month", "hour")


def axle_report_wide(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot hourly counts by observed direction, read class and axle count, and append totals."""
    report_df = checkpoint(transactions.axle_report(spark, data_dir, rules))
    detail_df = sheets.pivot_report(
        "axle_report", report_df.filter(F.col("level") == "detail"), rules
    )
    join_keys = ["date", "hour"]
    return detail_df.join(
        sheets.axle_totals_sheet(report_df, rules), join_keys, "right"
    ).orderBy(*join_keys)


def _sorted_sheet(name: str, report_df: DataFrame) -> DataFrame:
    return sheets.pivot_report(name, checkpoint(report_df)).orderBy(
        *sheets.PIVOT_SPECS[name].rows
    )


def trips_by_hour_wide(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save hourly trip counts pivoted by trip definition and return one row per saved cell."""
    reports = {"trips_by_hour": checkpoint(trips.trips_by_hour(spark, data_dir, rules))}
    sheet_df = save_sheets(OutputFolder.at(spark, output), reports, rules)[
        "trips_by_hour"
    ][0].read()
    return crosstab.table_cells(timeline.with_hour_index(sheet_df, "row_no")).select(
        "date",
        "hour",
        F.col("label").cast("bigint").alias("trip_def_id"),
        "row_no",
        "column_no",
        F.col("value").cast("bigint").alias("trips"),
    )


TRIPS_BY_HOUR_WIDE_SQL = f"""WITH {TRIP_HOURS}
SELECT date, hour, series AS trip_def_id, dense_rank() OVER (ORDER BY ts) AS row_no,
       dense_rank() OVER (ORDER BY series) AS column_no, trip_counts.n AS trips
FROM (SELECT * FROM trip_hours SEMI JOIN trip_counts USING (date, hour))
LEFT JOIN trip_counts USING (series, date, hour)"""


def consolidated_metrics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Unpivot all eleven reports into a long-format `metrics` table, save it and read it back."""
    reports = merge_feed_reports(
        ReportPlan(rules).summarize_all(inputs.feed_records(spark, data_dir, rules))
    )
    return (
        OutputFolder.at(spark, output)
        .save("metrics", sheets.unpivot_reports(reports))
        .read()
    )


def _metrics_sql(
    report_name: str, sql: str, hour: str, series_expr: str, value_expr: str
) -> str:
    return f"""
    SELECT '{report_name}' AS report, date, {hour}::INT AS hour, {series_expr}::VARCHAR AS series,
           {value_expr}::DOUBLE AS value FROM ({sql})"""


TRIP_METRICS_SQL = " UNION ALL ".join(
    _metrics_sql(*spec)
    for spec in (
        ("trips_by_hour", trips.TRIPS_BY_HOUR_SQL, "hour", "trip_def_id", "trips"),
        ("trips_by_day", trips.TRIPS_BY_DAY_SQL, "NULL", "trip_def_id", "trips"),
        (
            "trips_by_payment_type",
            trips.TRIPS_BY_PAYMENT_TYPE_SQL,
            "hour",
            "payment_type",
            "trips",
        ),
        ("daily_revenue", trips.DAILY_REVENUE_SQL, "NULL", "direction", "revenue"),
        ("highest_fare", trips.HIGHEST_FARE_SQL, "NULL", "direction", "highest_fare"),
        ("agency_summary", trips.AGENCY_SUMMARY_SQL, "NULL", "agency", "trips"),
    )
)

TRANSACTION_METRICS_SQL = " UNION ALL ".join(
    [
        _metrics_sql(
            "tag_penetration",
            transactions.TAG_PENETRATION_SQL,
            "hour",
            "direction",
            "tag_share",
        ),
        _metrics_sql(
            "axle_report",
            transactions.AXLE_REPORT_SQL,
            "hour",
            "concat_ws('_', direction, read_class, axles)",
            "transactions",
        ),
        _metrics_sql(
            "trip_build_rate",
            transactions.TRIP_BUILD_RATE_SQL,
            "NULL",
            "unnest(['transactions', 'built', 'build_rate'])",
            "unnest([transactions, built, build_rate])",
        ),
    ]
)

CONSOLIDATED_METRICS_SQL = f"""
{_metrics_sql("transmittal_summary", transmittals.TRANSMITTAL_SUMMARY_SQL, "NULL", "trx_type", "total")}
UNION ALL {TRIP_METRICS_SQL}
UNION ALL {TRANSACTION_METRICS_SQL}
UNION ALL {_metrics_sql("ocr_audit", plate_reads.OCR_AUDIT_SQL, "NULL", "direction", "pass_rate")}"""


def publish_sheets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    month: dt.date | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Save the eleven reports as pivot tables, for all dates or `month`, and return their sizes."""
    plan = ReportPlan(rules, Period(month))
    reports = merge_feed_reports(
        plan.summarize_all(inputs.feed_records(spark, data_dir, rules, month))
    )
    saved_sheets = save_sheets(OutputFolder.at(spark, output), reports, rules)

    def get_sheet_size(name: str) -> DataFrame:
        part_dfs = [
            spark.read.parquet(literal_path(part.path)) for part in saved_sheets[name]
        ]
        return crosstab.table_size(*part_dfs).select(F.lit(name).alias("report"), "*")

    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, get_sheet_size, saved_sheets).values(),
    )


PUBLISH_SHEETS_SQL = f"""
WITH placed AS (
    SELECT report, value,
           (CASE WHEN report <> 'tag_penetration' THEN date END, hour) AS sheet_row,
           (CASE WHEN report = 'tag_penetration' THEN date END, series) AS sheet_column
    FROM ({CONSOLIDATED_METRICS_SQL}))
SELECT report, count(DISTINCT sheet_row) AS row_count,
       count(DISTINCT sheet_column) AS value_columns, count(value) AS filled_cells
FROM (SELECT unnest({list(sheets.PIVOT_SPECS)}) AS report) LEFT JOIN placed USING (report)
GROUP BY report"""
