"""Tests for parsing export text into typed values. The malformed values are synthetic."""

from __future__ import annotations

import csv
import datetime as dt
import io
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laneledger.functions import parsing
from tests.builders import table


def evaluate_expression(spark, expression: str, inputs) -> dict:
    df = table(spark, "text string", [(text,) for text in inputs]).repartition(1)
    return dict(map(tuple, df.selectExpr("text", expression).collect()))


def assert_parse_results(
    spark, expression: str, valid_cases: dict, invalid_inputs: list
) -> None:
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    assert evaluate_expression(spark, expression, expected) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_integer_requires_ascii_digits_within_range(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "7": 7,
        " 007 ": 7,
        "+8": 8,
        "-0": 0,
        str(-(2**63)): -(2**63),
        "0" * 30 + "1": 1,
    }
    invalid_inputs = [
        "",
        " ",
        "-",
        "12.0",
        "1e3",
        "1 2",
        "1,2",
        "7\n",
        "\t7",
        "٣",
        "7L",
        str(2**63),
    ]
    assert_parse_results(
        spark, parsing.parse_integer("text"), valid_cases, invalid_inputs
    )
    assert_parse_results(
        spark,
        parsing.parse_integer("text", "int"),
        {str(2**31 - 1): 2**31 - 1},
        [str(2**31)],
    )


def test_counts_strip_only_commas_and_percentages_only_percent_signs(spark):
    assert_parse_results(
        spark,
        parsing.parse_count("text"),
        {"1,200": 1200, " -1,,2 ": -12},
        ["12.0", ",", "9%"],
    )
    percentages = {"93%": 93, " 93 %": 93, "93": 93}
    assert_parse_results(
        spark, parsing.parse_percent("text"), percentages, ["95.5%", "1,0"]
    )


def test_amounts_are_never_rounded(spark):
    valid_cases = {
        "2.95": Decimal("2.95"),
        "-3": Decimal("-3.00"),
        ".5": Decimal("0.50"),
    }
    invalid_inputs = ["2.955", "$2.95", "1e2", "waived", ".", "10000000000.00"]
    assert_parse_results(
        spark, parsing.parse_amount("text"), valid_cases, invalid_inputs
    )


def test_parse_time_rejects_invalid_values_and_preserves_local_time(spark):
    valid_cases = {
        "03/10/2024 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
        "02/29/2024 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
    }
    invalid_inputs = [
        "02/29/2023 00:00:00",
        "13/01/2024 00:00:00",
        "03/10/2024 24:00:00",
        "03/10/2024 23:59:60",
        "03/10/0000 02:30:00",
        "3/10/2024 02:30:00",
        "03/10/2024 02:30:00 ",
        "03/10/2024",
    ]
    assert_parse_results(
        spark,
        parsing.parse_time("text", "MM/dd/yyyy HH:mm:ss"),
        valid_cases,
        invalid_inputs,
    )


def test_parses_custom_fixed_width_datetime_formats(spark):
    timestamps = {"10.03.2024 02:30": dt.datetime(2024, 3, 10, 2, 30)}
    assert_parse_results(
        spark,
        parsing.parse_time("text", "dd.MM.yyyy HH:mm"),
        timestamps,
        ["10-03-2024 02:30"],
    )
    assert_parse_results(
        spark,
        parsing.parse_date("text", "yyyyMMdd"),
        {"20240310": dt.date(2024, 3, 10)},
        [],
    )


def test_parses_mixed_unpadded_and_twelve_hour_formats(spark):
    formats = ("M/d/yyyy h:mm:ss a", "M/d/yyyy H:mm")
    valid_cases = {
        "3/10/2024 12:05:09 AM": dt.datetime(2024, 3, 10, 0, 5, 9),
        "3/10/2024 2:30:00 AM": dt.datetime(2024, 3, 10, 2, 30),
        "03/10/2024 12:00:00 PM": dt.datetime(2024, 3, 10, 12),
        "3/10/2024 1:00:00 PM": dt.datetime(2024, 3, 10, 13),
        "12/1/2024 23:59": dt.datetime(2024, 12, 1, 23, 59),
    }
    invalid_inputs = [
        "3/1/2024 0:05:09 AM",
        "3/1/2024 13:00:00 PM",
        "2/30/2024 8:05",
        "3/1/2024 24:00",
    ]
    assert_parse_results(
        spark, parsing.parse_time("text", *formats), valid_cases, invalid_inputs
    )
    dates = {"3/1/2024": dt.date(2024, 3, 1)}
    assert_parse_results(
        spark,
        parsing.parse_date("text", *formats),
        dates,
        ["3/1/2024 8:05", "13/1/2024"],
    )


def test_parses_two_digit_years_month_names_and_fractional_seconds(spark):
    formats = ("dd-MMM-yy HH:mm:ss.S", "yyMMdd HHmmss.SSS")
    timestamp = dt.datetime(2099, 3, 1, 8, 5, 9, 250_000)
    valid_cases = dict.fromkeys(
        ["01-Mar-99 08:05:09.25", "990301 080509.250"], timestamp
    )
    invalid_inputs = ["01-Mrz-99 08:05:09.25", "01-Mar-99 08:05:09", "990301 080509.25"]
    assert_parse_results(
        spark, parsing.parse_time("text", *formats), valid_cases, invalid_inputs
    )


@pytest.mark.parametrize(
    "layout", ["M/yyyy", "MM/dd/y", "MM/dd/yyyy hh:mm", "MM'dd'yyyy"]
)
def test_incomplete_formats_raise_value_error(layout):
    with pytest.raises(ValueError, match="must be made of"):
        parsing.parse_time("text", layout)


FIELDS = st.lists(
    st.text(alphabet='a ,"\\é\u2028\U0001f697', max_size=6), min_size=1, max_size=6
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(FIELDS, min_size=20, max_size=40),
    quoting=st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
)
def test_split_fields_round_trips_csv_quoting(spark, records, quoting):
    def to_csv_line(fields):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        return buffer.getvalue()

    assert_parse_results(
        spark,
        parsing.split_fields("text"),
        {to_csv_line(fields): fields for fields in records},
        [],
    )


def test_malformed_quotes_are_treated_as_literals(spark):
    cases = {
        'a"b,c""d': ['a"b', 'c""d'],
        '"open,x': ['"open', "x"],
        '"a"b",': ['"a"b"', ""],
    }
    assert_parse_results(spark, parsing.split_fields("text"), cases, [])


def test_long_quoted_field_is_not_truncated(spark):
    comment = 'said ""no"", twice; ' * 100_000
    cases = {f'1,"{comment}",2': ["1", comment.replace('""', '"'), "2"]}
    assert_parse_results(spark, parsing.split_fields("text"), cases, [])
