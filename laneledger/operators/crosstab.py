"""Pivot tables (cross-tables) with columns derived dynamically from the labels in the data."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.naming import LABEL_KEY, build_label_column_map


def cross_table(
    df: DataFrame,
    row_keys: Sequence[str],
    label: Column,
    value_col: str,
    column_order: Sequence[Column | str],
) -> DataFrame:
    """Pivot `df` to one row per distinct `row_keys` and one column per distinct string `label`.

    Each column gets a sanitized, unique name and stores its original label in its metadata; see
    `column_labels`. `df` is read twice, so it should be cheap to compute or checkpointed.
    """
    return next(
        cross_table_pages(df, row_keys, label, value_col, column_order, sys.maxsize)
    )


def cross_table_pages(
    df: DataFrame,
    row_keys: Sequence[str],
    label: Column,
    value_col: str,
    column_order: Sequence[Column | str],
    max_columns: int,
) -> Iterator[DataFrame]:
    """Yield the `cross_table` in column order, in pages of at most `max_columns` value columns.

    Labels must be collected to the driver to build the schema, but are read one page at a time.
    Each page contains only the rows with a value in it. At least one page is always yielded.
    """
    labelled_df = df.withColumn("label", label)
    sort_keys_df = labelled_df.groupBy("label").agg(
        F.min(F.struct(*column_order)).alias("place")
    )
    label_iter = (
        sort_keys_df.orderBy("place", "label").select("label").toLocalIterator()
    )
    pages = iter(lambda: [row.label for row in islice(label_iter, max_columns)], [])
    if (first_page := next(pages, None)) is None:
        yield df.select(*row_keys)
        return
    for page in chain([first_page], pages):
        labels = build_label_column_map(page, taken=row_keys)
        page_df = (
            labelled_df
            if len(first_page) < max_columns
            else labelled_df.filter(F.col("label").isin(*page))
        )
        table = (
            page_df.groupBy(*row_keys)
            .pivot("label", page)
            .agg(F.first(value_col))
            .toDF(*row_keys, *labels)
        )
        yield table.select(
            *row_keys,
            *[
                table[name].alias(name, metadata={LABEL_KEY: labels[name]})
                for name in labels
            ],
        )


def column_labels(table: DataFrame) -> dict[str, str]:
    """Map a pivot table's value column names to their original labels, in column order."""
    return {
        f.name: f.metadata[LABEL_KEY] for f in table.schema if LABEL_KEY in f.metadata
    }


def table_cells(table: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, including nulls: 1-based `column_no`, `label` and `value`."""
    labels = column_labels(table)
    keys = [name for name in table.columns if name not in labels]
    cells = table.select(
        *keys, F.posexplode(value_array(table)).alias("place", "value")
    )
    return cells.select(
        *keys,
        (F.col("place") + 1).cast("bigint").alias("column_no"),
        F.get(F.lit(list(labels.values())), F.col("place"))
        .cast("string")
        .alias("label"),
        "value",
    )


def value_array(table: DataFrame) -> Column:
    """Combine a pivot table's value columns into a single array column."""
    return F.expr(f"array({', '.join(f'`{name}`' for name in column_labels(table))})")


def table_size(*pages: DataFrame) -> DataFrame:
    """Return one row with a pivot table's `row_count`, `value_columns` and non-null `filled_cells`.

    The table may be split column-wise into `pages` that share the same keys.
    """
    keys = [name for name in pages[0].columns if name not in column_labels(pages[0])]
    non_null_counts = [
        page.select(*keys, F.size(F.array_compact(value_array(page))).alias("filled"))
        for page in pages
    ]
    num_columns = sum(len(column_labels(page)) for page in pages)
    return reduce(DataFrame.union, non_null_counts).agg(
        F.count_distinct(F.struct(*keys)).alias("row_count"),
        F.lit(num_columns).cast("bigint").alias("value_columns"),
        F.zeroifnull(F.sum("filled")).alias("filled_cells"),
    )
