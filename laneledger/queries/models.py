"""Queries that fit models for traffic forecasting and anomaly detection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger.models.forecast import forecast_hourly_volume
from laneledger.models.lane_anomalies import detect_lane_anomalies, find_weak_cameras
from laneledger.models.outlier_days import discover_outlier_days
from laneledger.models.unbuilt_risk import UnbuiltRiskModel
from laneledger.operators.lanes import lane_days
from laneledger.operators.periods import mark_outlier_days, without_outlier_days
from laneledger.operators.plate_reads import count_reads
from laneledger.queries import inputs
from laneledger.queries.transactions import transactions_by_hour
from laneledger.rules import DEFAULT_RULES, Rules

DEFAULT_CUTOFF = dt.date(2024, 4, 1)


def outlier_day_discovery(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect outlier traffic days per direction, marking those already exempt as `listed`."""
    outliers_df = discover_outlier_days(
        inputs.transaction_tallies(spark, data_dir, rules)
    )
    return mark_outlier_days(
        outliers_df, inputs.feed_tables(spark, data_dir, rules).outlier_days()
    )


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return forecast and actual hourly volume per direction for the week starting at `cutoff`."""
    outlier_days_df = inputs.feed_tables(spark, data_dir, rules).outlier_days()
    return forecast_hourly_volume(
        transactions_by_hour(spark, data_dir, rules), outlier_days_df, cutoff
    )


def unbuilt_transaction_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: dt.date = DEFAULT_CUTOFF,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the `risk` that each tolled transaction is not built into a trip.

    The model trains on non-outlier days before `cutoff` and scores transactions on or after it.
    """
    tolled_df = inputs.prepared_transactions(spark, data_dir, rules).filter(
        "tolling_hour"
    )
    train_df = tolled_df.filter(F.col("date") < cutoff)
    outlier_days_df = inputs.feed_tables(spark, data_dir, rules).outlier_days()
    model = UnbuiltRiskModel.fit(without_outlier_days(train_df, outlier_days_df))
    scored_df = model.score(tolled_df.filter(F.col("date") >= cutoff))
    return scored_df.select(
        "source_file", "row_ord", (~F.col("built")).alias("unbuilt"), "risk"
    )


def lane_anomaly_detection(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score each lane's daily metrics against its own baseline and flag likely faults."""
    measures_df = inputs.transaction_tallies(spark, data_dir, rules)
    daily_df = lane_days(measures_df, inputs.scored_reads(spark, data_dir, rules))
    return detect_lane_anomalies(
        daily_df, inputs.feed_tables(spark, data_dir, rules).outlier_days()
    )


def weak_cameras(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return lanes with consistently low OCR pass rates and their shortfall in passing reads."""
    reads_df = inputs.scored_reads(spark, data_dir, rules).withColumnRenamed(
        "lane", "lane_code"
    )
    valid_df = reads_df.filter(F.isnotnull("lane_code") & F.isnotnull("date"))
    return find_weak_cameras(count_reads(valid_df, "lane_code", "date"))
