"""Test corpus queries against their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from laneledger.llm import queries, queries_sql
from tests.comparison import assert_matches_sql, open_tables
from tests.llm.samples import EDGE_CASE_TEXTS, SCHEMA, generate_prose

FOOTERS = [
    f"{generate_prose(n, 30)}\n{' ' * n}{'MIT_License' if n % 2 else 'mit_LICENSE'}\r"
    for n in range(11)
]
ACCENTED = [f"{generate_prose(n, 9)}\n{'É' if n < 10 else 'é'} A" for n in range(12)]
REPEATS = [
    " ".join([generate_prose(1, 8)] * 3),
    "general public general public license apache\nlicense " * 900,
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    texts = (
        [*EDGE_CASE_TEXTS * 10, *FOOTERS, *ACCENTED, *REPEATS]
        if request.param == "odd"
        else []
    )
    data_dir = tmp_path_factory.mktemp(request.param)
    pq.write_table(
        pa.table([range(len(texts)), texts], schema=SCHEMA),
        data_dir / "documents.parquet",
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.license_scan, queries_sql.LICENSE_PHRASES_SQL),
        (queries.line_dedup, queries_sql.LINE_DEDUP_SQL),
        (queries.quality_verdicts, queries_sql.QUALITY_COUNTS_SQL),
    ],
    ids=["licenses", "lines", "quality"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with open_tables(folder) as connection:
        columns = connection.sql(sql).columns
    assert_matches_sql(query(spark, folder).select(columns), sql, folder)
