"""Impact analysis of business rule changes on previously reported metrics and alerts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.operators.sheets import alerts_as_metrics, unpivot_reports
from laneledger.plans.reports import ReportPlan, merge_feed_reports
from laneledger.rules import Rules
from laneledger.sources.feeds import Feed

# Differences within this tolerance are treated as rounding error.
TOLERANCE = 1e-9


def restate(records: Mapping[Feed, DataFrame], rules: Rules) -> DataFrame:
    """Recompute all standard reports and missing-data alerts under `rules` as one metrics table."""
    plan = ReportPlan(rules)
    reports = merge_feed_reports(plan.summarize_all(records))
    alerts = [df for feed in records if (df := plan.alerts(feed, reports)) is not None]
    return reduce(
        DataFrame.unionByName, map(alerts_as_metrics, alerts), unpivot_reports(reports)
    )


def compare_metrics(default_df: DataFrame, revised_df: DataFrame) -> DataFrame:
    """Return each metric's default and revised values (null if missing) and a `changed` flag."""
    combined = default_df.withColumnRenamed("value", "default_value").unionByName(
        revised_df.withColumnRenamed("value", "revised_value"), allowMissingColumns=True
    )
    agg_exprs = [F.max(name).alias(name) for name in ("default_value", "revised_value")]
    exceeds_tolerance = (
        F.abs(F.col("default_value") - F.col("revised_value")) > TOLERANCE
    )
    comparison = combined.groupBy("report", "date", "hour", "series").agg(*agg_exprs)
    return comparison.withColumn("changed", F.coalesce(exceeds_tolerance, F.lit(True)))
