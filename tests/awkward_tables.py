"""Small random feed tables of synthetic test data, including many malformed values."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from laneledger.rules import DEFAULT_RULES
from laneledger.sources.feeds import Feed, get_file_layout

TIME = pa.timestamp("us")

FILES = ["hot.csv"] * 5 + [
    "Z.csv",
    "a.csv",
    "a (1).csv",
    "é.csv",
    "\U0001f697.csv",
    "\uff5a.csv",
]
CODES = [
    "R1-NB01",
    "R1-NB01",
    "R1-SB02",
    "SB-NB",
    "WB EB",
    " WB ",
    "r1-nb01",
    "RAMP",
    "",
    None,
]
TRIP_REFS = [
    "",
    "--",
    "0",
    "-1",
    " 7 ",
    "+8",
    "007",
    "12.0",
    "9\t",
    "٣",
    "1e3",
    str(2**63),
    None,
]
TYPES = [
    "AVI",
    "AVI",
    "HOV",
    "IMG",
    "IMG",
    "IMGR",
    "V-IMG",
    "avi",
    "Buf",
    "SPU",
    "BUF ",
    "",
    None,
]
CONFIDENCES = [
    "90%",
    "89%",
    "100%",
    " 93 %",
    "93",
    "%9%5",
    "95.5%",
    "-95%",
    "500%",
    "--",
    "",
    None,
]
DATES = ["02/29/2024", "03/01/2024", "03/10/2024", "03/31/2024", "04/01/2024"]
BAD_DATES = [
    "02/30/2024",
    "3/1/2024",
    " 03/01/2024",
    "03/01/2024 00:00",
    "Total",
    "",
    None,
]
COUNTS = ["0"] * 40 + ["1,200", " 17 ", "-17", "+5", "1,,2"]
BAD_COUNTS = ["12.0", "#####", "", " ", "1 2", None]
# Dates around a leap day, a daylight saving time transition and a month boundary.
DAYS = [
    dt.datetime(2024, *day)
    for day in [(2, 29), (3, 1), (3, 9), (3, 10), (3, 31), (4, 1)]
]


def write_edge_case_tables(output_dir: Path, rows: int, seed: int = 7) -> str:
    """Write every feed table to `output_dir`, scaled by `rows`, and return the directory path."""
    rng = random.Random(seed)

    def choice_column(values, data_type=None):
        return lambda: rng.choice(values), data_type or pa.string()

    def dirty_column(valid_values, invalid_values, invalid_rate):
        return (
            lambda: rng.choice(
                invalid_values if rng.random() < invalid_rate else valid_values
            ),
            pa.string(),
        )

    def random_timestamp():
        offset = dt.timedelta(
            hours=rng.choice([0, 1, 2, 2, 3, 5, 6, 7, 18, 19, 23]),
            microseconds=rng.choice(
                [0, 1, 3_599_999_999, rng.randrange(3_600_000_000)]
            ),
        )
        return None if rng.random() < 0.05 else rng.choice(DAYS) + offset

    def random_record_id():
        return rng.choice(
            [None, 0, 7, 7, 7, -1, 2**63 - 1, *rng.sample(range(1, 300), 9)]
        )

    def random_trip_ref():
        return rng.choice([rng.choice(TRIP_REFS), str(rng.randrange(400))])

    def write_feed_table(table_name, num_rows, column_specs):
        metadata_columns = {
            "source_file": pa.array(
                [rng.choice(FILES) for _ in range(num_rows)], pa.string()
            ),
            "row_ord": pa.array(rng.sample(range(num_rows), num_rows), pa.int64()),
            "received_at": pa.array([rng.choice(DAYS) for _ in range(num_rows)], TIME),
        }
        is_late = [
            name in ("Z.csv", "é.csv")
            for name in metadata_columns["source_file"].to_pylist()
        ]
        metadata_columns["received_at"] = pc.if_else(
            pa.array(is_late, pa.bool_()),
            pa.scalar(DAYS[-1], TIME),
            metadata_columns["received_at"],
        )
        data_columns = {
            column: pa.array([generate_value() for _ in range(num_rows)], data_type)
            for column, (generate_value, data_type) in column_specs.items()
        }
        pq.write_table(
            pa.table(metadata_columns | data_columns),
            output_dir / f"{table_name}.parquet",
        )

    fares = [None, *map(Decimal, ["0.00", "1.50", "2.25", "-3.10", "9999999999.99"])]
    write_feed_table(
        "trip_details",
        rows,
        {
            "trip_id": (random_record_id, pa.int64()),
            "entry_time": (random_timestamp, TIME),
            "plaza": choice_column(CODES),
            "filter_type": choice_column(
                [0, 0, 0, 71, 73, 96, 98, 50, None], pa.int32()
            ),
            "trip_def_id": choice_column(
                [101] * 12 + [9, 9, 1000, -4, None], pa.int64()
            ),
            "payment_type": choice_column(
                ["TAG", "tag", "TAG ", "Crédit, `a.b`", "date", "", "null", None]
            ),
            "fare": choice_column(fares, pa.decimal128(12, 2)),
            "tag_status": choice_column(["V", "m", "Invalid", "Stolen", "I", "", None]),
            "agency": choice_column(
                ["AG01", "ag01", "AG01 ", "AGÉ9", "AGE9", "label", "", None]
            ),
        },
    )
    write_feed_table(
        "lane_transactions",
        rows,
        {
            "trx_id": (random_record_id, pa.int64()),
            "trx_time": (random_timestamp, TIME),
            "lane": choice_column(["1", "1", "2", "2", "", None]),
            "csc_lane": choice_column(CODES),
            "trx_type": choice_column(TYPES),
            "fwd_axles": choice_column([-1, 0, 2, 3, 6, 99, None], pa.int32()),
            "trip_ref": (random_trip_ref, pa.string()),
            "protocol": choice_column(["PX6", "px6", "PX6 ", "", None]),
        },
    )
    write_feed_table(
        "ocr_reads",
        rows,
        {
            "csc": choice_column(["Y", "Y", "Y", "N", "y", "Y ", None]),
            "lane": choice_column(CODES),
            "trx_time": (random_timestamp, TIME),
            "confidence_text": choice_column(CONFIDENCES),
            "trip_ref": (random_trip_ref, pa.string()),
        },
    )
    key_specs = {
        "trx_date": dirty_column(DATES, BAD_DATES, 0.3),
        "plaza": choice_column(CODES),
    }
    count_specs = {
        field.name: dirty_column(COUNTS, BAD_COUNTS, 0.02)
        for field in get_file_layout(Feed.TRANSMITTALS, DEFAULT_RULES).fields
    }
    write_feed_table(
        "transmittals",
        rows // 10,
        count_specs | key_specs | {"total_accept": choice_column(BAD_COUNTS)},
    )
    unsent_specs = {
        "trx_type": choice_column([500, 505, 510, None], pa.int32()),
        "unsent": dirty_column(COUNTS, BAD_COUNTS, 0.2),
    }
    write_feed_table("unsent_counts", rows // 3, key_specs | unsent_specs)

    outlier_dates = (
        [dt.date(2024, 3, 9), dt.date(2024, 3, 9), dt.date(2020, 1, 1), None]
        if rows
        else []
    )
    outlier_days = {
        "outlier_date": pa.array(outlier_dates, pa.date32()),
        "reason": pa.nulls(len(outlier_dates), pa.string()),
    }
    pq.write_table(pa.table(outlier_days), output_dir / "outlier_days.parquet")
    return str(output_dir)
