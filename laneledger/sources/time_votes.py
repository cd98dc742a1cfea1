"""Infer each file's time layout by counting how many of its values each candidate can parse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions.time_shapes import (
    DAY_FIRST,
    infer_layout_for_order,
    parse_time_from_parts,
    default_date_order,
    with_date_units,
    with_time_parts,
)

TIME_LAYOUT_SCHEMA = (
    "source_file string, time_layout string, votes bigint, ambiguous boolean"
)


def detect_time_layouts(raw_df: DataFrame, column: str) -> DataFrame:
    """Return the `time_layout` that parses the most values (`votes`) in each `source_file`.

    Day-first is chosen only if it has more votes than the default date order. If the two tie but
    parse any value differently, the file is `ambiguous`. Other ties go to the layout that sorts
    first. Files with no parseable value are omitted. Votes are aggregated map-side, so only counts
    are shuffled.
    """
    parts_df = with_time_parts(raw_df.select("source_file", column), column)
    parts_df = parts_df.selectExpr("*", f"{default_date_order()} AS usual_order")
    default_order_df = with_date_units(parts_df, "usual_order").selectExpr(
        "*",
        f"{infer_layout_for_order('usual_order')} AS usual_layout",
        f"{parse_time_from_parts()} AS usual",
    )
    parsed_df = with_date_units(default_order_df, DAY_FIRST).selectExpr(
        "*",
        f"if(usual_order = 'y', NULL, {infer_layout_for_order(DAY_FIRST)}) AS other_layout",
        f"if(usual_order = 'y', NULL, {parse_time_from_parts()}) AS other",
    )
    default_votes = F.count("usual")
    day_first_votes = F.count("other")
    equal_count = F.count_if(F.col("usual") == F.col("other"))
    candidates_df = parsed_df.groupBy(
        "source_file", "usual_layout", "other_layout"
    ).agg(
        F.struct(
            (-F.greatest(default_votes, day_first_votes)).alias("rank"),
            (day_first_votes > default_votes).alias("is_day_first"),
            F.when(day_first_votes > default_votes, F.col("other_layout"))
            .otherwise(F.col("usual_layout"))
            .alias("time_layout"),
            ((default_votes == day_first_votes) & (equal_count < default_votes)).alias(
                "ambiguous"
            ),
        ).alias("candidate")
    )
    best_layouts_df = candidates_df.groupBy("source_file").agg(
        F.min("candidate").alias("winner")
    )
    return best_layouts_df.filter("winner.rank < 0").selectExpr(
        "source_file", "winner.time_layout", "-winner.rank AS votes", "winner.ambiguous"
    )
