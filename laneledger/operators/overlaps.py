"""Duplicate records in exports: how much they inflate totals, and which files overlap."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.codes import is_real_id
from laneledger.functions.measures import REVENUE_TYPE, sum_money, totals
from laneledger.operators.components import connected_components
from laneledger.operators.trips import prepare_trips
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import broadcast_if_small, checkpoint


def cross_file_duplicates(trips: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return trips accepted in multiple files, with the excess fare beyond the first file's."""
    per_file_rules = replace(rules, dedup_across_files=False)
    first_fare = F.zeroifnull(F.min_by("fare", "source_file"))
    return (
        prepare_trips(trips.filter(is_real_id("trip_id")), per_file_rules)
        .groupBy("trip_id")
        .agg(
            F.count("*").alias("files"),
            F.min("source_file").alias("first_file"),
            (sum_money("fare") - first_fare).cast(REVENUE_TYPE).alias("excess_fare"),
            (~F.min("fare").eqNullSafe(F.max("fare"))).alias("fares_differ"),
        )
        .filter(F.col("files") > 1)
    )


def group_overlapping_files(records: DataFrame, id_col: str = "trip_id") -> DataFrame:
    """Group files that share a record, directly or transitively.

    Each `source_file` gets a `group_file` (the group's first file by name) and a `group_size`.
    Edges connect a record's files only to its first file, so n files need n - 1 edges, not n^2.
    """
    valid_id = F.when(is_real_id(id_col), F.col(id_col)).alias(id_col)
    id_file_pairs = checkpoint(records.select(valid_id, "source_file").distinct())
    valid_pairs = id_file_pairs.filter(F.isnotnull(id_col))
    shared_ids = (
        valid_pairs.groupBy(id_col)
        .agg(F.min("source_file").alias("lower"), F.max("source_file").alias("last"))
        .filter(F.col("lower") != F.col("last"))
        .drop("last")
    )
    edges = (
        valid_pairs.join(broadcast_if_small(shared_ids), id_col)
        .filter(F.col("source_file") != F.col("lower"))
        .select(F.col("source_file").alias("node"), "lower")
    )
    roots = connected_components(edges).toDF("source_file", "group_file")
    group_sizes = roots.groupBy("group_file").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return (
        id_file_pairs.select("source_file")
        .distinct()
        .join(roots, "source_file", "left")
        .withColumn("group_file", F.coalesce("group_file", "source_file"))
        .join(broadcast_if_small(group_sizes), "group_file", "left")
        .select(
            "source_file",
            "group_file",
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def resent_transactions(prepared_transactions: DataFrame) -> DataFrame:
    """Count total `transactions` and `resent` duplicates per date and direction.

    The traffic reports do not deduplicate. Rows are duplicates if they share a valid ID, timestamp
    and lane; all but one of them count as resent.
    """
    counts_by_key = prepared_transactions.groupBy(
        "trx_id", "trx_time", "csc_lane", "date", "direction"
    ).agg(F.count("*").alias("transactions"))
    resent_count = F.when(is_real_id("trx_id"), F.col("transactions") - 1).otherwise(0)
    return (
        counts_by_key.withColumn("resent", resent_count)
        .groupBy("date", "direction")
        .agg(*totals("transactions", "resent"))
        .withColumn("resent_share", F.col("resent") / F.col("transactions"))
    )
