"""Model the risk that a transaction is not built into a trip, to locate revenue leakage."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.runtime import broadcast_if_small, checkpoint

# Feature groupings, from coarse to fine. The first level pools rare spellings of a transaction
# type, and rare axle counts, with the common ones.
_FEATURE_LEVELS = {
    "kind": "trx_type RLIKE '(?i)IMG', protocol IS NULL, axles > 2",
    "reading": "trx_type, protocol, axles",
    "lane": "csc_lane",
}


@dataclass(frozen=True)
class UnbuiltRiskModel:
    """An additive model of the log-odds that a transaction is left unbuilt.

    Starting from the log-odds of `base_rate`, each level adds the effect of the transaction's
    group. Groups unseen in training have no effect, and null is treated as a regular category.
    """

    base_rate: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, transactions: DataFrame, prior_weight: int = 100) -> UnbuiltRiskModel:
        """Fit the model on prepared transactions, which are scanned once and counted per group.

        Each level is fitted to the residual of the previous levels. A group's observed rate is
        smoothed with `prior_weight` pseudo-observations at the rate predicted so far, which shrinks
        low-volume lanes toward the average while barely affecting high-volume ones.
        """
        group_counts = checkpoint(
            transactions.groupBy("csc_lane", "trx_type", "protocol", "axles").agg(
                F.count("*").alias("rows"), F.count_if(~F.col("built")).alias("unbuilt")
            )
        )
        n_rows, n_unbuilt = (
            group_counts.agg(F.sum("rows"), F.sum("unbuilt")).fillna(0).first()
        )
        base_rate = (n_unbuilt + 0.5) / (n_rows + 1)

        expected = F.sum(F.col("rows") * _probability("log_odds")) / F.sum("rows")
        smoothed = (F.sum("unbuilt") + prior_weight * expected) / (
            F.sum("rows") + prior_weight
        )
        # Round so that the result doesn't depend on floating-point summation order.
        effect = F.round(_log_odds(smoothed) - _log_odds(expected), 6).alias("effect")

        effects = {}
        group_counts = group_counts.withColumn("log_odds", _log_odds(F.lit(base_rate)))
        for level in _FEATURE_LEVELS:
            effects[level] = broadcast_if_small(
                group_counts.groupBy(_group_key(level)).agg(effect)
            )
            group_counts = _add_effects(group_counts, level, effects[level])
        return cls(base_rate, effects)

    def score(self, transactions: DataFrame) -> DataFrame:
        """Add each prepared transaction's `risk` of not being built into a trip."""
        scored = transactions.withColumn("log_odds", _log_odds(F.lit(self.base_rate)))
        for level, effects in self.effects.items():
            scored = _add_effects(scored, level, effects)
        return scored.select(
            *transactions.columns, _probability("log_odds").alias("risk")
        )


def _group_key(level: str) -> Column:
    """Hash a level's feature values into a fixed-width join key to keep its effects table narrow."""
    return F.expr(f"xxhash64({_FEATURE_LEVELS[level]})").alias("group")


def _add_effects(df: DataFrame, level: str, effects: DataFrame) -> DataFrame:
    return (
        df.withColumn("group", _group_key(level))
        .join(effects, "group", "left")
        .withColumn("log_odds", F.col("log_odds") + F.zeroifnull("effect"))
        .drop("group", "effect")
    )


def _log_odds(probability: Column) -> Column:
    return F.log(F.try_divide(probability, 1 - probability))


def _probability(log_odds_col: str) -> Column:
    return 1 / (1 + F.exp(-F.col(log_odds_col)))
