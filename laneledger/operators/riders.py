"""Helpers that preserve rejected rows through aggregation, so one pass yields totals and rejects.

A DataFrame may include `REJECT_COLUMN`, which is null for valid records. Rows where it is set
bypass every filter and are grouped separately. The aggregated output therefore still contains the
rejects, which are split out afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REJECT_COLUMN = "reject"


def reject_columns(df: DataFrame) -> list[str]:
    """Return the extra columns, if any, to select or group by in order to preserve rejects."""
    return [REJECT_COLUMN] if REJECT_COLUMN in df.columns else []


def filter_preserving_rejects(df: DataFrame, condition: Column) -> DataFrame:
    """Filter valid records by `condition`, keeping all rejected rows."""
    return df.filter(
        F.isnotnull(REJECT_COLUMN) | condition if reject_columns(df) else condition
    )


def drop_rejects(df: DataFrame) -> DataFrame:
    """Drop rejected rows and the reject column, leaving valid records or their aggregates."""
    return (
        df.filter(F.isnull(REJECT_COLUMN)).drop(REJECT_COLUMN)
        if reject_columns(df)
        else df
    )


def extract_rejects(df: DataFrame) -> DataFrame | None:
    """Return the flattened rejects, or None if `df` has no reject column."""
    return (
        df.filter(F.isnotnull(REJECT_COLUMN)).select(f"{REJECT_COLUMN}.*")
        if reject_columns(df)
        else None
    )
