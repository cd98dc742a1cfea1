"""Shared helpers for document operators: normalising input and joining results back to it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.runtime import broadcast_if_small

ASCII_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with the same id."""
    return F.xxhash64(text_or_empty()).alias("text_key")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, dropping rows with a null id and treating null text as empty."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    return valid_docs.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose id is non-null and not in `excluded`."""
    excluded_ids = broadcast_if_small(excluded.select("doc_id"))
    valid_docs = docs.filter(F.col("doc_id").isNotNull()).alias("docs")
    return valid_docs.join(
        excluded_ids.alias("ids"),
        F.col("docs.doc_id") == F.col("ids.doc_id"),
        "left_anti",
    )


def apply_findings(
    docs: DataFrame, findings: DataFrame, edit: Callable[[Column], Column]
) -> DataFrame:
    """Add the fields of the struct `edit(finding)` to `docs`, overwriting same-named columns.

    `findings` has `doc_id`, `text_key` and `finding`, and must be unique on the first two.
    Unmatched documents get a null finding.
    """
    temp_name = "_" * (1 + max(map(len, docs.columns)))
    temp_col = F.col(temp_name)
    joined = docs.filter(F.col("doc_id").isNotNull()).join(
        findings.select(F.struct("doc_id", "text_key", "finding").alias(temp_name)),
        (F.col("doc_id") == temp_col["doc_id"]) & (text_key() == temp_col["text_key"]),
        "left",
    )
    # The explode stops Spark from inlining the edit into downstream filters on its output.
    edited = joined.withColumn(temp_name, F.explode(F.array(edit(temp_col["finding"]))))
    field_names = edited.schema[temp_name].dataType.names
    return edited.withColumns({name: temp_col[name] for name in field_names}).drop(
        temp_name
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, making Spark evaluate `value` once instead of per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column) -> Column:
    """Compute an integer array's prefix sums by recursive doubling, which scales to long arrays."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda total, i: total + F.zeroifnull(F.get(sums, i - stride))
        )

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        return F.aggregate(levels, array.cast("array<int>"), add_shifted)

    return let(values, scan)
