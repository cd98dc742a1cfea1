"""Pivot tables contain exactly their report's cells, in order, with recoverable column labels."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from laneledger.operators import crosstab, sheets
from laneledger.queries import sheets as sheet_queries
from laneledger.queries import transactions, trips
from laneledger.rules import DEFAULT_RULES
from laneledger.sinks.outputs import OutputFolder
from laneledger.sinks.publishing import save_sheets
from tests.builders import D1, D2, collect_sorted_rows, table

AGENCIES = ["", "AG01", "AG01 ", "AG01_2", "AGÉ9", "a.`b`, c", "ag01", "date", "null"]


@pytest.fixture
def agency_report(spark):
    rows = [(D2, agency, i) for i, agency in enumerate(AGENCIES)] + [(D1, "ag01", 50)]
    return {
        "agency_summary": table(spark, "date date, agency string, trips long", rows)
    }


def collect_non_null_cells(sheet_df) -> list[tuple]:
    return collect_sorted_rows(
        crosstab.table_cells(sheet_df).drop("column_no").filter("value IS NOT NULL")
    )


def test_save_preserves_near_duplicate_labels(spark, tmp_path, agency_report):
    save_sheets(OutputFolder(spark, str(tmp_path)), agency_report)
    saved_df = spark.read.parquet(str(tmp_path / "sheets" / "agency_summary"))
    assert list(crosstab.column_labels(saved_df).values()) == AGENCIES
    assert collect_non_null_cells(saved_df) == collect_sorted_rows(
        agency_report["agency_summary"]
    )
    assert collect_sorted_rows(crosstab.table_size(saved_df)) == [(2, 9, 10)]


def test_csv_sheets_are_saved_with_label_mapping(spark, tmp_path, agency_report):
    saved = save_sheets(
        OutputFolder(spark, str(tmp_path)), agency_report, file_format="csv"
    )
    sheet_df = saved["agency_summary"][0].read()
    labels_df = spark.read.csv(
        str(tmp_path / "sheet_labels" / "agency_summary"), header=True
    )
    assert dict(collect_sorted_rows(labels_df.fillna(""))) == dict(
        zip(sheet_df.columns[1:], AGENCIES, strict=True)
    )
    assert collect_non_null_cells(sheet_df) == collect_sorted_rows(
        agency_report["agency_summary"]
    )


def test_pivot_keeps_all_labels_beyond_pivot_max_values(agency_report, set_conf):
    set_conf("spark.sql.pivotMaxValues", len(AGENCIES) - 1)
    sheet_df = sheets.pivot_report("agency_summary", agency_report["agency_summary"])
    assert list(crosstab.column_labels(sheet_df).values()) == AGENCIES


def test_multi_year_tag_shares_are_partitioned_by_month_without_data_loss(
    spark, tmp_path
):
    report_df = spark.range(2010).selectExpr(
        "date_add(date'2020-01-01', int(id)) AS date",
        "int(id % 3) AS hour",
        "explode(array('NB', 'SB', 'EB', 'WB', 'NA')) AS direction",
        "id / 2010 AS tag_share",
    )
    saved = save_sheets(
        OutputFolder(spark, str(tmp_path)), {"tag_penetration": report_df}
    )
    partition_dfs = [partition.read() for partition in saved["tag_penetration"]]
    assert (
        len(partition_dfs)
        == len(list(tmp_path.glob("sheets/tag_penetration/month=*")))
        == 67
    )
    assert collect_sorted_rows(crosstab.table_size(*partition_dfs)) == [
        (3, 10_050, 10_050)
    ]


def test_published_sheets_have_ordered_rows_and_columns(spark, tmp_path, sample_dir):
    sheet_queries.publish_sheets(spark, sample_dir, str(tmp_path))
    folders = {path.name: path for path in (tmp_path / "sheets").iterdir()}
    folders["tag_penetration"] /= "month=2024-03"
    saved = {name: pq.read_table(folder) for name, folder in folders.items()}
    assert saved.keys() == sheets.PIVOT_SPECS.keys()
    for name, sheet in saved.items():
        keys = [
            tuple(row.values())
            for row in sheet.select(sheets.PIVOT_SPECS[name].rows).to_pylist()
        ]
        assert keys == sorted(set(keys))
    assert saved["transmittal_summary"].column_names == [
        "date",
        *DEFAULT_RULES.transmittal_types,
    ]
    assert saved["axle_report"].column_names[-7:] == [
        "IMG",
        "AVI",
        "EB",
        "NA",
        "NB",
        "SB",
        "WB",
    ]


def test_unpivoted_payment_sheet_matches_report(spark, any_dir):
    sheet_df = sheet_queries.payment_type_sheet(spark, any_dir)
    assert collect_non_null_cells(sheet_df) == collect_sorted_rows(
        trips.trips_by_payment_type(spark, any_dir)
    )


def test_unpivoted_tag_sheet_matches_report(spark, any_dir):
    report_rows = collect_sorted_rows(transactions.tag_penetration(spark, any_dir))
    assert collect_non_null_cells(
        sheet_queries.tag_penetration_wide(spark, any_dir)
    ) == sorted(
        (date.replace(day=1), hour, f"day_{date:%d}_{direction}", share)
        for date, hour, direction, share in report_rows
    )


def test_ten_year_tag_sheet_has_same_column_count_as_one_month(spark):
    report_df = spark.range(2 * 3653).selectExpr(
        "date_add(date'2020-01-01', int(id div 2)) AS date",
        "6 AS hour",
        "if(id % 2 = 0, 'NB', 'SB') AS direction",
        "id / 1e4 AS tag_share",
    )
    size_df = crosstab.table_size(sheets.monthly_tag_sheets(report_df))
    assert collect_sorted_rows(size_df) == [(120, 62, 2 * 3653)]


def test_wide_sheet_is_paginated_without_data_loss(spark, tmp_path):
    cells = [(D2 if i % 3 else D1, f"AG{i}", i) for i in range(5)]
    reports = {
        "agency_summary": table(spark, "date date, agency string, trips long", cells)
    }
    pages = save_sheets(OutputFolder(spark, str(tmp_path)), reports, max_columns=2)[
        "agency_summary"
    ]
    assert [page.path.rpartition("/")[2] for page in pages] == [
        "page=1",
        "page=2",
        "page=3",
    ]
    cells_by_page = [collect_non_null_cells(page.read()) for page in pages]
    assert cells_by_page == [sorted(cells[:2]), sorted(cells[2:4]), cells[4:]]


def test_unpivoted_axle_sheet_matches_report(spark, any_dir):
    sheet_df = sheet_queries.axle_report_wide(spark, any_dir)
    labels = crosstab.column_labels(sheet_df)
    value_columns = sheet_df.columns[2:]
    cells = {
        (row.date, row.hour, labels.get(column, column)): value
        for row in sheet_df.collect()
        for column, value in zip(value_columns, row[2:], strict=True)
        if value is not None
    }

    def build_label(row):
        if row.level == "detail":
            return f"{row.direction}_{row.read_class}_{row.axles}"
        return f"total_{(row.read_class or row.direction).lower()}"

    report_rows = transactions.axle_report(spark, any_dir).collect()
    assert cells == {
        (row.date, row.hour, build_label(row)): row.transactions for row in report_rows
    }
