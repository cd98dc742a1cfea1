"""Daily totals of transmitted trips and unsent transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.measures import totals
from laneledger.operators.riders import reject_columns
from laneledger.rules import DEFAULT_RULES, Rules


def unpivot_type_counts(
    transmittals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot each parsed transmittal to `accepted` and `prev_accepted` per reported `trx_type`.

    For unsent types, `accepted` holds the unsent count and `prev_accepted` is 0.
    """
    return transmittals.select(
        "source_file",
        "row_ord",
        F.col("trx_date").alias("date"),
        "plaza",
        _explode_type_counts(rules),
    ).select(
        "source_file",
        "row_ord",
        "trx_type",
        "date",
        "plaza",
        "accepted",
        "prev_accepted",
    )


def condense(transmittals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pre-aggregate the reported counts by `trx_date`, across all plazas and files."""
    count_columns = [
        name for pair in _count_columns(rules).values() for name in pair if name
    ]
    return transmittals.groupBy("trx_date", *reject_columns(transmittals)).agg(
        *totals(*count_columns)
    )


def daily_counts(transmittals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum `accepted` and `prev_accepted` per date and type, across all plazas and files."""
    # Aggregate before unpivoting so only one wide row per date is exploded into nine.
    return unpivot_daily_counts(condense(transmittals, rules), rules)


def unpivot_daily_counts(
    aggregated_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Unpivot pre-aggregated transmittals to the `daily_counts` schema."""
    return aggregated_df.select(
        F.col("trx_date").alias("date"), _explode_type_counts(rules)
    )


def transmittal_summary(
    transmittals: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the `total` sent per date and type, including trips accepted from earlier batches."""
    return counts_to_totals(daily_counts(transmittals, rules))


def counts_to_totals(counts: DataFrame) -> DataFrame:
    """Build the `transmittal_summary` from the output of `daily_counts`."""
    total = F.col("accepted") + F.col("prev_accepted")
    return counts.select("date", "trx_type", total.alias("total"))


def is_zero_day(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate matching summary rows with a monitored type and a zero total."""
    return F.col("trx_type").isin(*rules.monitored_types) & (F.col("total") == 0)


def unsent_reconciliation(
    unsent_counts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum unsent counts per date and type, setting `flagged` for watched types above the limit."""
    is_watched = F.col("trx_type").isin(*rules.watched_unsent_codes)
    return (
        unsent_counts.groupBy(F.col("trx_date").alias("date"), "trx_type")
        .agg(F.sum("unsent").alias("total"))
        .withColumn("flagged", is_watched & (F.col("total") > rules.unsent_limit))
    )


def _count_columns(rules: Rules) -> dict[str, tuple[str, str | None]]:
    """Map each type to its count columns for the current batch and for previous batches, if any."""
    return {
        trx_type: (
            (f"{trx_type.lower()}_unsent", None)
            if trx_type in rules.unsent_types
            else (f"{trx_type.lower()}_accept", f"{trx_type.lower()}_prev_accept")
        )
        for trx_type in rules.transmittal_types
    }


def _explode_type_counts(rules: Rules) -> Column:
    type_structs = [
        F.struct(
            F.lit(trx_type).alias("trx_type"),
            F.col(current_col).alias("accepted"),
            (F.col(prev_col) if prev_col else F.lit(0).cast("bigint")).alias(
                "prev_accepted"
            ),
        )
        for trx_type, (current_col, prev_col) in _count_columns(rules).items()
    ]
    return F.inline(F.array(*type_structs))
