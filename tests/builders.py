"""Builders for small synthetic feed tables and export files used in tests."""

from __future__ import annotations

import datetime as dt
import io
import tarfile
import zipfile
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from laneledger.rules import DEFAULT_RULES
from laneledger.sources.feeds import Feed, get_file_layout

D1, D2, D3 = (dt.date(2024, 1, day) for day in (1, 2, 3))

TRIP_HEADER = "Trip ID,Entry Time,Plaza,Filtertype,TripDefID,Pmnt Type,Fare,St,AG"
TRANSACTION_HEADER = "Trx ID,Trx DateTime,Lane,CSC Lane,Trx Typ,Fwd,Trip,Protocol"
PLATE_READ_HEADER = "CSC,Lane,Trx DateTime,OCR Cnfd,Trip ID"


def at(time_str: str, day: dt.date = D1) -> dt.datetime:
    """Return a naive datetime for a time such as `06:10` on `day`."""
    return dt.datetime.combine(day, dt.time.fromisoformat(time_str))


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    spark_schema = StructType.fromDDL(schema)
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _build_feed_df(spark: SparkSession, feed: Feed, defaults: dict, rows) -> DataFrame:
    records = [
        {"source_file": "A", "row_ord": n, **defaults, **row}
        for n, row in enumerate(rows, 1)
    ]
    return table(spark, get_file_layout(feed, DEFAULT_RULES).schema, records)


def trip_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of trips in file order. Rows default to billable trips."""
    defaults = {
        "entry_time": at("06:00"),
        "plaza": "NB01",
        "filter_type": 0,
        "trip_def_id": 101,
        "payment_type": "TAG",
        "fare": Decimal("1.00"),
        "tag_status": "V",
        "agency": "AG0",
    }
    rows_with_ids = [{"trip_id": trip_id, **row} for trip_id, row in enumerate(rows, 1)]
    return _build_feed_df(spark, Feed.TRIPS, defaults, rows_with_ids)


def transaction_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build lane transactions in file order. Rows default to tag reads linked to a trip."""
    defaults = {
        "trx_id": 1,
        "trx_time": at("06:00"),
        "lane": "1",
        "csc_lane": "NB01",
        "trx_type": "AVI",
        "fwd_axles": 2,
        "trip_ref": "1",
    }
    return _build_feed_df(spark, Feed.TRANSACTIONS, defaults, rows)


def read_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build plate reads in file order. Rows default to eligible, high-confidence reads."""
    defaults = {
        "csc": "Y",
        "lane": "NB1",
        "trx_time": at("06:00"),
        "confidence_text": "95%",
    }
    return _build_feed_df(spark, Feed.PLATE_READS, defaults, rows)


def transmittal_rows(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of transmittals with string fields. Counts default to 0."""
    names = [
        field.name for field in get_file_layout(Feed.TRANSMITTALS, DEFAULT_RULES).fields
    ]
    defaults = dict.fromkeys(names, "0") | {"trx_date": "01/01/2024", "plaza": "NB01"}
    schema = "source_file string, row_ord bigint, " + ", ".join(
        f"{name} string" for name in names
    )
    records = [
        {"source_file": "A", "row_ord": n, **defaults, **row}
        for n, row in enumerate(rows, 1)
    ]
    return table(spark, schema, records)


def build_outlier_days_df(spark: SparkSession, *days: dt.date | None) -> DataFrame:
    """Build a DataFrame of outlier dates."""
    return table(spark, "outlier_date date", [(day,) for day in days])


def transmittal_columns() -> list[tuple[str, str]]:
    """Return the (band, header) pair for each column of a transmittal export."""
    leading_headers = {"": ["Trx Date", "Plaza"], "TYPE94": [], "TYPE96": ["Unsent"]}
    columns = []
    for band, width in DEFAULT_RULES.transmittal_bands:
        headers = leading_headers.get(band, ["Accept", "Prev Accept"])
        placeholders = [f"Other{index}" for index in range(1, width - len(headers) + 1)]
        columns += [(band, header) for header in headers + placeholders]
    return columns


def build_transmittal_csv(
    *rows: dict, columns: list[tuple[str, str]] | None = None
) -> str:
    """Build a transmittal CSV. Each row maps `BAND Header` to a value; counts default to 0."""
    columns = columns or transmittal_columns()
    lines = ["Transmittal counts", "", "", 'Plazas: all, "final" run', "", ",,,TOTAL"]
    lines.append(",".join(header for _, header in columns))
    for row in rows:
        cells = {"Trx Date": "01/01/2024", "Plaza": "NB01", **row}
        lines.append(
            ",".join(cells.get(" ".join(column).strip(), "0") for column in columns)
        )
    return "\n".join(lines)


def build_trip_csv(*entry_times: str) -> str:
    """Build a trip CSV with one row per entry time, all with trip ID 1."""
    lines = [f"1,{time},NB01,0,101,TAG,1.00,V,AG0" for time in entry_times]
    return "\n".join([TRIP_HEADER, *lines])


def build_plate_read_csv(*lines: str) -> str:
    """Build a plate-read CSV from the given data lines."""
    return "\n".join(["Plate read confidence", "", "", "", PLATE_READ_HEADER, *lines])


def build_unsent_csv(*lines: str) -> str:
    """Build an unsent-reconciliation CSV from the given data lines."""
    return "\n".join(
        ["Unsent", "", "", "", "", "", "Unsent,Trx Date,Trx Type,Plaza", *lines]
    )


def zipped(*contents: bytes) -> bytes:
    """Build a ZIP archive with one file per item in `contents`."""
    with zipfile.ZipFile(buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED) as archive:
        for index, content in enumerate(contents):
            archive.writestr(f"{index}.csv", content)
    return buffer.getvalue()


def build_tar_archive(*contents: bytes, dialect: int = tarfile.PAX_FORMAT) -> bytes:
    """Build a tar archive of a directory with one file per item in `contents`."""
    with tarfile.open(
        fileobj=(buffer := io.BytesIO()), mode="w", format=dialect
    ) as archive:
        dir_entry = tarfile.TarInfo("exports")
        dir_entry.type = tarfile.DIRTYPE
        archive.addfile(dir_entry)
        for index, content in enumerate(contents):
            entry = tarfile.TarInfo(f"exports/é {index}.csv")
            entry.size = len(content)
            archive.addfile(entry, io.BytesIO(content))
    return buffer.getvalue()


def write_files(output_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write `files` (name to content) to `output_dir` verbatim and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(output_dir)


def build_sample_exports() -> dict[str, str]:
    """Build one small export per feed, covering an outage, a zero total and three invalid rows."""
    return {
        "Transmittal_1.csv": build_transmittal_csv(
            {
                "TYPE1 Accept": '"1,200"',
                "TYPE1 Prev Accept": "30",
                "TYPE90 Accept": "5",
            },
            {"TYPE1 Accept": "12.0"},
        ),
        "TripTxnDetail_1.csv": f"""{TRIP_HEADER}
1,01/01/2024 06:10:00,NB01,0,101,TAG,1.50,V,AG0
1,01/01/2024 06:11:00,NB01,0,101,TAG,9.00,V,AG0
2,01/01/2024 09:00:00,SB01,71,101,PLATE,4.00,,
3,01/01/2024 09:30:00,SB01,0,101,TAG,waived,V,AG0
""",
        "TrxnDetail_1.csv": f"""{TRANSACTION_HEADER}
1,01/01/2024 06:10:00,1,NB01,AVI,2,1,PX6
2,01/01/2024 06:20:00,1,NB01,IMG,9,--,
3,01/01/2024 06:30:00,1,NB01,,2,1,
End of report,,,,,,,
""",
        "OCR_1.csv": build_plate_read_csv(
            "Y,NB1,01/01/2024 06:20:00,90%,", "Y,NB1,01/01/2024 06:21:00,89%,"
        ),
    }
