"""Plate read scoring and OCR confidence audits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions import codes
from laneledger.functions.clock import date_and_hour
from laneledger.functions.measures import totals
from laneledger.functions.parsing import parse_integer, parse_percent
from laneledger.operators.riders import filter_preserving_rejects, reject_columns
from laneledger.rules import DEFAULT_RULES, Rules

ELIGIBLE_FLAG = "Y"


def is_eligible() -> Column:
    """Return whether a read is eligible for audit: `csc` must match `ELIGIBLE_FLAG` exactly."""
    return F.col("csc").eqNullSafe(ELIGIBLE_FLAG)


def score_reads(reads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add `date`, `hour`, `direction`, `score` and `passed`.

    A confidence that isn't an integer percentage, such as `95.5%` or `--`, scores 0.
    """
    return reads.withColumns(
        {
            **date_and_hour("trx_time"),
            "direction": codes.direction("lane", rules),
            "score": F.zeroifnull(F.expr(parse_percent("confidence_text"))),
        }
    ).withColumn("passed", F.col("score") >= rules.ocr_threshold)


def prepare_reads(reads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to eligible reads and score them."""
    return score_reads(filter_preserving_rejects(reads, is_eligible()), rules)


def prepare_trip_reads(reads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to reads that belong to a trip, regardless of eligibility, and score them."""
    return score_reads(reads.filter(f"{parse_integer('trip_ref')} IS NOT NULL"), rules)


def count_reads(scored_reads: DataFrame, *keys: str) -> DataFrame:
    """Count total `reads` and `passed` reads by `keys`, excluding reads with no timestamp."""
    return (
        filter_preserving_rejects(scored_reads, F.isnotnull("date"))
        .groupBy(*keys, *reject_columns(scored_reads))
        .agg(F.count("*").alias("reads"), F.count_if("passed").alias("passed"))
    )


def pass_rate() -> Column:
    """Return the pass rate for `count_reads` output, or null if there are no reads."""
    return F.try_divide("passed", "reads")


def counts_to_pass_rates(counts: DataFrame) -> DataFrame:
    """Replace the `passed` count with `pass_rate`."""
    return counts.withColumn("pass_rate", pass_rate()).drop("passed")


def ocr_audit(scored_reads: DataFrame) -> DataFrame:
    """Return the read count and pass rate per date and direction, aggregated across all files."""
    return counts_to_pass_rates(count_reads(scored_reads, "date", "direction"))


def with_pass_rates(daily_counts: DataFrame) -> DataFrame:
    """Add the daily `pass_rate` and rolling `pass_rate_7d` to counts per date and direction."""
    rolling_window = (
        Window.partitionBy("direction").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    rolling_rate = F.sum("passed").over(rolling_window) / F.sum("reads").over(
        rolling_window
    )
    return daily_counts.withColumns(
        {"pass_rate": pass_rate(), "pass_rate_7d": rolling_rate}
    )


def file_pass_rates(scored_reads: DataFrame) -> DataFrame:
    """Return each file's read count and pass rate, with its first read's date and direction."""
    # Grouping by direction keeps the aggregates numeric, so the full scan uses hash aggregation.
    direction_counts = scored_reads.groupBy("source_file", "direction").agg(
        F.min("row_ord").alias("row_ord"),
        F.min_by("date", "row_ord").alias("date"),
        F.count("*").alias("reads"),
        F.count_if("passed").alias("passed"),
    )
    file_counts = direction_counts.groupBy("source_file").agg(
        F.min_by("date", "row_ord").alias("date"),
        F.min_by("direction", "row_ord").alias("direction"),
        *totals("reads", "passed"),
    )
    return counts_to_pass_rates(file_counts)


def legacy_ocr_audit(scored_reads: DataFrame) -> DataFrame:
    """Reproduce the audit used in past submissions, which sums per-file rates and can exceed 1."""
    file_rates = file_pass_rates(scored_reads).filter(F.isnotnull("date"))
    return file_rates.groupBy("date", "direction").agg(*totals("reads", "pass_rate"))
