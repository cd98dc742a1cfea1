"""Write reports, sheets, alerts and rejects to their locations in an output folder."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laneledger.operators.alerts import with_messages
from laneledger.operators.crosstab import column_labels
from laneledger.operators.periods import in_month
from laneledger.operators.sheets import PIVOT_SPECS, sheet_pages
from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import checkpoint, map_concurrently, run_concurrently
from laneledger.sinks.outputs import OutputFolder, SavedTable

MAX_SHEET_COLUMNS = 2000


def save_reports(
    output: OutputFolder, reports: Mapping[str, DataFrame]
) -> dict[str, SavedTable]:
    """Save each report in long format as `reports/<name>`."""
    return map_concurrently(
        output.spark,
        lambda name: output.save(f"reports/{name}", reports[name]),
        reports,
    )


def save_sheets(
    output: OutputFolder,
    reports: Mapping[str, DataFrame],
    rules: Rules = DEFAULT_RULES,
    file_format: str = "parquet",
    max_columns: int = MAX_SHEET_COLUMNS,
) -> dict[str, list[SavedTable]]:
    """Save each report as the pivot table `sheets/<name>`, sorted by its row keys.

    Sheets pivoted on date are partitioned as `sheets/<name>/month=yyyy-MM` so they stay small
    enough to open. Sheets with more than `max_columns` labels are paginated into `page=1`,
    `page=2` and so on. Parquet stores each column's exact label in its schema. CSV can't, so its
    labels are saved at the same relative path under `sheet_labels`.
    """

    def save_page(name: str, path: str, page: DataFrame) -> SavedTable:
        sheet = page.orderBy(*PIVOT_SPECS[name].rows)
        if file_format != "parquet":
            output.save(
                f"sheet_labels/{path}", _build_legend(sheet), file_format=file_format
            )
        return output.save(f"sheets/{path}", sheet, file_format=file_format)

    def save_partition(name: str, path: str, cells: DataFrame) -> list[SavedTable]:
        pages = sheet_pages(name, cells, max_columns, rules)
        if len(first_two := list(islice(pages, 2))) == 1:
            return [save_page(name, path, *first_two)]
        numbered_pages = enumerate(chain(first_two, pages), 1)
        return [
            save_page(name, f"{path}/page={number}", page)
            for number, page in numbered_pages
        ]

    def save_sheet(name: str) -> list[SavedTable]:
        retire_sheets(output, [name])
        report, partitions = reports[name], {}
        if "date" in PIVOT_SPECS[name].labels:
            report = checkpoint(report)
            for (month,) in sorted(
                report.select(F.trunc("date", "month")).distinct().collect()
            ):
                partitions[f"{name}/month={month:%Y-%m}"] = report.filter(
                    in_month(month)
                )
        jobs = [
            partial(save_partition, name, *p)
            for p in (partitions or {name: report}).items()
        ]
        return list(chain.from_iterable(run_concurrently(output.spark, jobs)))

    return map_concurrently(output.spark, save_sheet, reports)


def retire_sheets(output: OutputFolder, names: Iterable[str]) -> None:
    """Truncate any existing sheets and label tables for the named reports."""
    for name in names:
        output.retire(f"sheets/{name}")
        output.retire(f"sheet_labels/{name}")


def save_alerts(output: OutputFolder, feed: str, alerts: DataFrame) -> SavedTable:
    """Overwrite the feed's partition of the `alerts` table, adding a message to each alert."""
    return output.save(f"alerts/feed={feed}", with_messages(alerts))


def quarantine(output: OutputFolder, feed: str, rejects: DataFrame) -> SavedTable:
    """Overwrite the feed's partition of the `rejects` table."""
    return output.save(f"rejects/feed={feed}", rejects.hint("rebalance"))


def save_time_layouts(
    output: OutputFolder, feed: str, layouts: DataFrame | None
) -> SavedTable | None:
    """Overwrite the feed's `time_layouts` partition, or truncate it if no layouts were inferred."""
    name = f"time_layouts/feed={feed}"
    return (
        output.retire(name)
        if layouts is None
        else output.save(name, layouts.hint("rebalance"))
    )


def _build_legend(sheet: DataFrame) -> DataFrame:
    labels = column_labels(sheet)
    legend = {"column": list(labels), "label": list(labels.values())}
    table = pa.table(legend, pa.schema([(name, pa.string()) for name in legend]))
    return sheet.sparkSession.createDataFrame(table).hint("rebalance")
