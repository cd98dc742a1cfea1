"""Compare each built-in query that has a SQL equivalent against its DuckDB result."""

from __future__ import annotations

import inspect

import pytest

from laneledger.queries.catalog import discover_queries
from laneledger.runtime import map_concurrently
from tests.comparison import assert_matches_sql

# These are covered by brute-force, round-trip or holdout tests instead.
WITHOUT_SQL = {
    "approx_distinct_trips",
    "approx_fare_percentiles",
    "axle_report_wide",
    "hourly_volume_forecast",
    "lane_anomaly_detection",
    "month_close_alerts",
    "outlier_day_discovery",
    "payment_type_sheet",
    "tag_penetration_wide",
    "unbuilt_transaction_model",
    "weak_cameras",
}


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if name not in WITHOUT_SQL]
)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    query = discover_queries()[name]
    sql = getattr(inspect.getmodule(query), f"{name.upper()}_SQL")

    def assert_results_match(folder: str) -> None:
        try:
            assert_matches_sql(query(spark, folder), sql, folder)
        except Exception as exc:
            exc.add_note(f"On the tables in {folder}")
            raise

    map_concurrently(spark, assert_results_match, [sample_dir, awkward_dir, empty_dir])
