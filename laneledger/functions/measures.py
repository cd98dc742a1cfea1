"""Aggregates over additive measures, which give the same result on detail rows and on subtotals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE_TYPE = "decimal(22,2)"


def indicator(condition: Column | str) -> Column:
    """Cast a non-null boolean condition to 1 (true) or 0 (false)."""
    return (F.col(condition) if isinstance(condition, str) else condition).cast(
        "bigint"
    )


def totals(*measures: str) -> list[Column]:
    """Return the sum of each measure, aliased to its original column name."""
    return [F.sum(measure).alias(measure) for measure in measures]


def sum_money(amount_col: str) -> Column:
    """Return the exact decimal sum of an amount column, or 0 if all values are null."""
    return F.coalesce(F.sum(amount_col), F.lit(0)).cast(REVENUE_TYPE)


def safe_ratio(numerator_col: str, denominator_col: str) -> Column:
    """Return the ratio of two column sums, or null if the denominator sums to 0."""
    return F.try_divide(F.sum(numerator_col), F.sum(denominator_col))
