"""Parse a feed's string fields into typed columns and quarantine invalid rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.functions import parsing, time_shapes
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import with_columns_no_pushdown
from laneledger.sources.feeds import Feed, Field, FieldType, Layout, get_table_layout

RECORD = "record"
NON_DATA = "non_data"
BAD_TIME = "time"
BAD_NUMBER = "number"


class ValidationResult(NamedTuple):
    """A feed's typed `records` and its `rejects`.

    Each reject has a `source_file`, `row_ord` and `reason`, the invalid `field` if there is one,
    and the raw row in `line`.
    """

    records: DataFrame
    rejects: DataFrame


def validate_rows(raw_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the layout's string columns and add an `outcome` to every row.

    A row with a null data marker is a footer or a note, regardless of its other values. Otherwise
    an invalid time takes precedence over an invalid number, and `field` names the first invalid
    column. If the layout has no time layouts, each row supplies its own in `time_layout`.
    """
    fields = layout.fields
    data_marker = layout.data_marker
    if not layout.time_layouts:
        parts_df = time_shapes.with_time_parts(raw_df, layout.dated_by)
        raw_df = time_shapes.with_date_units(parts_df, "time_layout")
    time_fields = [
        field for field in fields if field.kind in (FieldType.DATE, FieldType.TIME)
    ]
    numeric_fields = [
        field
        for field in fields
        if field.kind is not FieldType.TEXT and field not in time_fields
    ]
    parse_exprs = [
        f"{_parse_field_expr(field, layout)} AS typed_{field.name}" for field in fields
    ]
    invalid_cases = " ".join(
        f"WHEN {_is_invalid_expr(field)} THEN '{field.name}'"
        for field in time_fields + numeric_fields
    )
    typed_df = with_columns_no_pushdown(
        raw_df.selectExpr("*", *parse_exprs),
        {field.name: f"typed_{field.name}" for field in fields}
        | {"field": f"CASE {invalid_cases} END"},
    )
    time_field_names = ", ".join(f"'{field.name}'" for field in time_fields)
    outcome_expr = f"""CASE
        WHEN {f"{data_marker} IS NULL" if data_marker else "false"} THEN '{NON_DATA}'
        WHEN field IS NULL THEN '{RECORD}'
        WHEN field IN ({time_field_names}) THEN '{BAD_TIME}'
        ELSE '{BAD_NUMBER}' END"""
    return typed_df.selectExpr("*", f"{outcome_expr} AS outcome")


def validate_transmittals(
    transmittals_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> ValidationResult:
    """Parse raw transmittals, rejecting rows with any invalid date or reported count."""
    return _validate_table(transmittals_df, get_table_layout(Feed.TRANSMITTALS, rules))


def validate_unsent_counts(
    unsent_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> ValidationResult:
    """Parse raw unsent batches, rejecting rows without a valid date, type and count."""
    raw_df = unsent_df.withColumn("trx_type", F.col("trx_type").cast("string"))
    return _validate_table(raw_df, get_table_layout(Feed.UNSENT, rules))


def _validate_table(raw_df: DataFrame, layout: Layout) -> ValidationResult:
    validated_df = validate_rows(raw_df.withColumn("arrived", F.struct("*")), layout)
    records_df = validated_df.filter(F.col("outcome") == RECORD)
    rejects_df = validated_df.filter(F.col("outcome").isin(BAD_TIME, BAD_NUMBER))
    return ValidationResult(
        records_df.select(
            "source_file", "row_ord", *[field.name for field in layout.fields]
        ),
        rejects_df.select(
            "source_file",
            "row_ord",
            F.col("outcome").alias("reason"),
            "field",
            F.to_json("arrived").alias("line"),
        ),
    )


def _parse_field_expr(field: Field, layout: Layout) -> str:
    column = field.name
    match field.kind:
        case FieldType.TEXT:
            return column
        case FieldType.CODE | FieldType.ID:
            return parsing.parse_integer(column, field.kind.data_type)
        case FieldType.COUNT:
            return parsing.parse_count(column)
        case FieldType.AMOUNT:
            return parsing.parse_amount(column)
        case FieldType.DATE | FieldType.TIME if not layout.time_layouts:
            time_expr = time_shapes.parse_time_with_layout("time_layout")
            return f"cast({time_expr} AS {field.kind.data_type})"
        case FieldType.DATE:
            return parsing.parse_date(column, *layout.time_layouts)
        case FieldType.TIME:
            return parsing.parse_time(column, *layout.time_layouts)


def _is_invalid_expr(field: Field) -> str:
    is_null_expr = f"typed_{field.name} IS NULL"
    return (
        is_null_expr
        if field.required
        else f"{is_null_expr} AND {field.name} IS NOT NULL"
    )
