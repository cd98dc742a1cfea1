"""Presentation layouts for reports: pivoted sheets and a single long-format metrics table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.codes import IMAGE_CLASS, TAG_CLASS
from laneledger.functions.naming import LABEL_KEY
from laneledger.operators.crosstab import cross_table, cross_table_pages
from laneledger.rules import DEFAULT_RULES, Rules


class PivotSpec(NamedTuple):
    """The report columns to use as a pivot table's row keys, column labels and values.

    If `labels` is empty, the output has one column per measure.
    """

    rows: tuple[str, ...]
    labels: tuple[str, ...]
    measures: tuple[str, ...]


_DAILY, _HOURLY = ("date",), ("date", "hour")

PIVOT_SPECS = {
    "transmittal_summary": PivotSpec(_DAILY, ("trx_type",), ("total",)),
    "trips_by_hour": PivotSpec(_HOURLY, ("trip_def_id",), ("trips",)),
    "trips_by_day": PivotSpec(_DAILY, ("trip_def_id",), ("trips",)),
    "trips_by_payment_type": PivotSpec(_HOURLY, ("payment_type",), ("trips",)),
    "daily_revenue": PivotSpec(_DAILY, ("direction",), ("revenue",)),
    "highest_fare": PivotSpec(_DAILY, ("direction",), ("highest_fare",)),
    "agency_summary": PivotSpec(_DAILY, ("agency",), ("trips",)),
    "tag_penetration": PivotSpec(("hour",), ("date", "direction"), ("tag_share",)),
    "axle_report": PivotSpec(
        _HOURLY, ("direction", "read_class", "axles"), ("transactions",)
    ),
    "trip_build_rate": PivotSpec(_DAILY, (), ("transactions", "built", "build_rate")),
    "ocr_audit": PivotSpec(_DAILY, ("direction",), ("pass_rate",)),
}


def pivot_report(
    name: str, report: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot the named report, including only rows and columns that have a value."""
    spec = PIVOT_SPECS[name]
    if spec.labels:
        order = _column_order(name, rules)
        return cross_table(
            report, spec.rows, _label(spec.labels), spec.measures[0], order
        )
    measures = () if report.isEmpty() else spec.measures
    labelled_columns = [
        F.col(name).alias(name, metadata={LABEL_KEY: name}) for name in measures
    ]
    return report.select(*spec.rows, *labelled_columns)


def sheet_pages(
    name: str, report: DataFrame, max_columns: int, rules: Rules = DEFAULT_RULES
) -> Iterator[DataFrame]:
    """Paginate `pivot_report` output left to right, with at most `max_columns` labels per page."""
    spec = PIVOT_SPECS[name]
    if not spec.labels:
        return iter([pivot_report(name, report, rules)])
    label = _label(spec.labels)
    order = _column_order(name, rules)
    return cross_table_pages(
        report, spec.rows, label, spec.measures[0], order, max_columns
    )


def monthly_tag_sheets(tag_penetration: DataFrame) -> DataFrame:
    """Pivot tag penetration with months stacked, so the column count is bounded as history grows.

    The output has one row per `month` and `hour`, and one column per day of month and direction.
    """
    with_date_parts = tag_penetration.withColumns(
        {"month": F.trunc("date", "month"), "day": F.date_format("date", "'day_'dd")}
    )
    pivot_keys = ("day", "direction")
    return cross_table(
        with_date_parts, ("month", "hour"), _label(pivot_keys), "tag_share", pivot_keys
    )


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union the reports into rows of `report`, `date`, `hour`, `series`, `value`."""

    def unpivot_report(name: str, report: DataFrame) -> DataFrame:
        spec = PIVOT_SPECS[name]
        labels = tuple(key for key in spec.labels if key != "date")
        metrics = [
            F.struct(
                (_label(labels) if labels else F.lit(measure)).alias("series"),
                F.col(measure).cast("double").alias("value"),
            )
            for measure in spec.measures
        ]
        hour = F.col("hour") if "hour" in report.columns else F.lit(None).cast("int")
        return report.select(
            F.lit(name).alias("report"),
            "date",
            hour.alias("hour"),
            F.inline(F.array(*metrics)),
        )

    return reduce(
        DataFrame.unionByName, [unpivot_report(*entry) for entry in reports.items()]
    )


def alerts_as_metrics(alerts: DataFrame) -> DataFrame:
    """Convert missing-data alerts to the `unpivot_reports` schema.

    `date` is the alert's start date and `value` is its length in buckets.
    """
    return alerts.select(
        F.concat("check_name", F.lit("_alerts")).alias("report"),
        F.col("start_ts").cast("date").alias("date"),
        F.when(F.col("check_name") == "zero_run", F.hour("start_ts")).alias("hour"),
        "series",
        F.col("buckets").cast("double").alias("value"),
    )


def transmittal_sheet(summary: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot to one row per date and one column per reported type, with lowercase column names."""
    sheet = (
        summary.groupBy("date")
        .pivot("trx_type", list(rules.transmittal_types))
        .sum("total")
    )
    return sheet.toDF(*[name.lower() for name in sheet.columns])


def toll_rates_sheet(daily_fares: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pivot to one row per date, with revenue by direction and then highest fare by direction."""
    return daily_fares.groupBy("date").agg(
        *[
            F.max(F.when(F.col("direction") == direction, F.col(measure))).alias(
                f"{prefix}_{direction.lower()}"
            )
            for prefix, measure in (("revenue", "revenue"), ("highest", "highest_fare"))
            for direction in rules.reported_directions
        ]
    )


def total_column(class_or_direction: str) -> str:
    """Return the `axle_totals_sheet` column name for a read class or direction."""
    return f"total_{class_or_direction.lower()}"


def axle_totals_sheet(
    axle_report: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pivot hourly totals for both read classes and every direction, even those without data."""
    pivot_values = [IMAGE_CLASS, TAG_CLASS, *rules.reported_directions]
    return (
        axle_report.filter(F.col("level") != "detail")
        .withColumn("of", F.coalesce("read_class", "direction"))
        .groupBy(*_HOURLY)
        .pivot("of", pivot_values)
        .sum("transactions")
        .toDF(*_HOURLY, *map(total_column, pivot_values))
    )


def _label(keys: tuple[str, ...]) -> Column:
    return F.concat_ws("_", *[F.col(key).cast("string") for key in keys])


def _column_order(name: str, rules: Rules) -> list[Column | str]:
    if name == "transmittal_summary":
        return [
            F.array_position(F.lit(list(rules.transmittal_types)), F.col("trx_type"))
        ]
    if name == "axle_report":
        levels = F.lit(["detail", "class_total", "direction_total"])
        is_tag_total = (F.col("level") == "class_total") & (
            F.col("read_class") == TAG_CLASS
        )
        return [
            F.array_position(levels, F.col("level")),
            is_tag_total,
            *PIVOT_SPECS[name].labels,
        ]
    return list(PIVOT_SPECS[name].labels)
