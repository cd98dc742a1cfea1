"""Detect failing tag readers, cameras and lane controllers from each lane's own history."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laneledger.functions.measures import safe_ratio, totals
from laneledger.operators.periods import mark_outlier_days
from laneledger.runtime import checkpoint, repartition_across_cores

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_DEVIATIONS_PER_MAD = 1.4826


class _Signal(NamedTuple):
    """A rate that is stable in a healthy lane, and the equipment whose failure lowers it."""

    name: str
    part: str
    whole: str
    equipment: str


_SIGNALS = (
    _Signal("volume", "transactions", "network_transactions", "lane_controller"),
    _Signal("tag", "tag_reads", "transactions", "tag_reader"),
    _Signal("ocr", "passed", "reads", "camera"),
)


def detect_lane_anomalies(
    lane_days: DataFrame,
    outlier_days: DataFrame,
    threshold: float = 4.0,
    min_drop: float = 0.25,
) -> DataFrame:
    """Score each lane on every day since it first appeared, including days it had no traffic.

    Three rates are monitored: the lane's share of network traffic (which controls for weekends and
    holidays), its tag share and its plate pass rate. Each baseline is fitted on the lane's
    non-outlier days, then refitted without anomalous days so that a long-running fault doesn't
    become the baseline.

    A score is the signed distance from the baseline in standard deviations. It accounts for
    sampling noise in small counts and for per-lane overdispersion. A day is `flagged`, with the
    equipment to inspect in `suspects`, if a rate is below its baseline by both `threshold` standard
    deviations and the fraction `min_drop`. Outlier days are scored but never flagged.
    """

    def is_low(signal: _Signal, statistic: str) -> Column:
        expected = F.col(f"{signal.name}_normal") * F.col(signal.whole)
        meets_min_drop = F.col(signal.part) <= (1 - min_drop) * expected
        return meets_min_drop & (
            F.zeroifnull(f"{signal.name}_{statistic}") <= -threshold
        )

    not_outlier = ~F.col("listed")
    days = _fit_baselines(
        _fill_missing_days(checkpoint(lane_days), outlier_days),
        lambda signal: not_outlier,
    )
    days = _score_residuals(
        _fit_baselines(days, lambda signal: not_outlier & ~is_low(signal, "residual"))
    )
    suspects = F.concat_ws(
        ",",
        *[
            F.when(not_outlier & is_low(signal, "score"), signal.equipment)
            for signal in _SIGNALS
        ],
    )
    return days.select(
        "date",
        "lane_code",
        "transactions",
        (F.col("volume_normal") * F.col("network_transactions")).alias(
            "expected_transactions"
        ),
        "volume_score",
        F.try_divide("tag_reads", "transactions").alias("tag_share"),
        F.col("tag_normal").alias("normal_tag_share"),
        "tag_score",
        "reads",
        F.try_divide("passed", "reads").alias("ocr_pass_rate"),
        F.col("ocr_normal").alias("normal_ocr_pass_rate"),
        "ocr_score",
        F.col("listed").alias("outlier_day"),
        (suspects != "").alias("flagged"),
        F.nullif(suspects, F.lit("")).alias("suspects"),
    )


def find_weak_cameras(
    daily_reads: DataFrame,
    threshold: float = 4.0,
    min_drop: float = 0.25,
    min_weak_week_ratio: float = 0.8,
) -> DataFrame:
    """Return lanes whose plate pass rate is consistently far below the network rate.

    A camera that has always been dirty never deviates from its own baseline, so it can only be
    found by comparison with the network. `daily_reads` holds `reads` and `passed` counts per lane
    and date; `threshold` and `min_drop` work as in `detect_lane_anomalies`. The lane must also
    underperform in its last seven days and in at least `min_weak_week_ratio` of its weeks, which
    excludes repaired and recently failed cameras. `reads_lost` ranks lanes by the expected gain
    from a repair.
    """
    days = checkpoint(daily_reads)
    reads = F.col("reads")
    passed = F.col("passed")
    network_rate = F.col("network_pass_rate")
    is_weak = passed <= (1 - min_drop) * network_rate * reads
    age_days = F.datediff(F.max("date").over(Window.partitionBy("lane_code")), "date")
    return (
        days.withColumn("weeks_ago", F.floor(age_days / 7))
        .groupBy("lane_code", "weeks_ago")
        .agg(*totals("reads", "passed"))
        .withColumn(
            "network_pass_rate", days.agg(safe_ratio("passed", "reads")).scalar()
        )
        .groupBy("lane_code", "network_pass_rate")
        .agg(
            *totals("reads", "passed"),
            F.min_by(is_weak, "weeks_ago").alias("still_weak"),
            F.avg(is_weak.cast("int")).alias("weak_weeks"),
        )
        .filter(
            is_weak & F.col("still_weak") & (F.col("weak_weeks") >= min_weak_week_ratio)
        )
        .filter(_deviance_residual(passed, reads, network_rate) <= -threshold)
        .select(
            "lane_code",
            "reads",
            (passed / reads).alias("pass_rate"),
            "network_pass_rate",
            (network_rate * reads - passed).alias("reads_lost"),
        )
    )


def _fill_missing_days(lane_days: DataFrame, outlier_days: DataFrame) -> DataFrame:
    """Zero-fill each lane's missing dates since its first, using the dates with network traffic."""
    network = lane_days.groupBy("date").agg(
        F.sum("transactions").alias("network_transactions")
    )
    daily_totals_array = network.agg(F.collect_list(F.struct("*"))).scalar()
    days = (
        repartition_across_cores(lane_days, "lane_code")
        .groupBy("lane_code")
        .agg(F.min("date").alias("since"))
        .select("*", F.inline(daily_totals_array))
        .filter(F.col("date") >= F.col("since"))
        .join(lane_days, ["lane_code", "date"], "left")
        .fillna(0)
    )
    return mark_outlier_days(days, outlier_days)


def _fit_baselines(
    days: DataFrame, is_training_day: Callable[[_Signal], Column]
) -> DataFrame:
    """Add each signal's training flag (`_learned`), baseline rate (`_normal`) and `_residual`."""
    training_flags, baselines, residuals = {}, {}, {}
    for signal in _SIGNALS:
        name, numerator, denominator = (
            signal.name,
            F.col(signal.part),
            F.col(signal.whole),
        )
        training_flags[f"{name}_learned"] = is_training_day(signal)
        # Additive smoothing (0.5 per outcome) keeps rates away from 0 and 1 for low-volume lanes.
        successes, trials = (
            _aggregate_training_days(F.sum, count, signal)
            for count in (numerator, denominator)
        )
        baselines[f"{name}_normal"] = (successes + 0.5) / (trials + 1)
        residuals[f"{name}_residual"] = _deviance_residual(
            numerator, denominator, F.col(f"{name}_normal")
        )
    return (
        days.withColumns(training_flags).withColumns(baselines).withColumns(residuals)
    )


def _score_residuals(days: DataFrame) -> DataFrame:
    """Add each `_score`: the residual over the lane's robust standard deviation (at least 1)."""
    scores = {}
    for signal in _SIGNALS:
        residual = F.col(f"{signal.name}_residual")
        robust_std = _DEVIATIONS_PER_MAD * _aggregate_training_days(
            F.median, F.abs(residual), signal
        )
        scores[f"{signal.name}_score"] = residual / F.greatest(robust_std, F.lit(1.0))
    return days.withColumns(scores)


def _aggregate_training_days(
    aggregate: Callable, value: Column, signal: _Signal
) -> Column:
    """Aggregate over a lane's training days. The window has one row per date at any volume."""
    training_value = F.when(F.col(f"{signal.name}_learned"), value)
    return aggregate(training_value).over(Window.partitionBy("lane_code"))


def _deviance_residual(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial deviance residual, which is roughly normal even for few trials."""

    def term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
            0.0
        )

    expected = trials * rate
    deviance = 2 * (
        term(successes, expected) + term(trials - successes, trials - expected)
    )
    residual = F.signum(successes - expected) * F.sqrt(F.greatest(deviance, F.lit(0.0)))
    return F.when(trials > 0, residual)
