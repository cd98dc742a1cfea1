"""Tests for Spark execution: shuffle counts, scan pruning, skew handling and shared checkpoints."""

from __future__ import annotations

import datetime as dt
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame

from laneledger import runtime
from laneledger.operators.reconciliation import match_trips
from laneledger.operators.timeline import fill_days
from laneledger.operators.trips import deduplicate_trips
from laneledger.plans.loading import FeedStore
from laneledger.queries import (
    alerts,
    audits,
    exports,
    inputs,
    plate_reads,
    transactions,
    transmittals,
    trips,
)
from laneledger.rules import DEFAULT_RULES
from laneledger.sources.drop_folder import DropFolder
from laneledger.sources.exports import read_feed
from laneledger.sources.feeds import Feed
from laneledger.sources.tables import read_delivery_stream
from laneledger.streaming.job import StreamingJob
from tests.builders import (
    D1,
    build_sample_exports,
    collect_sorted_rows,
    build_trip_csv,
    write_files,
)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan")[0]
    )


@pytest.mark.parametrize(
    ("query", "shuffles", "columns"),
    [
        (trips.daily_revenue, 2, 7),
        (trips.trips_by_hour, 2, 6),
        (trips.dedup_trips_global, 1, 11),
        (transactions.tag_penetration, 1, 4),
        (transactions.trip_build_rate, 1, 4),
        (transactions.axle_report, 2, 6),
        (transactions.lane_silence_gaps, 2, 4),
        (transactions.approx_distinct_trips, 2, 5),
        (plate_reads.ocr_audit, 1, 4),
        (transmittals.transmittal_summary, 1, 19),
        (alerts.tag_outage_alerts, 2, 4),
        (audits.cross_file_duplicate_trips, 2, 6),
    ],
)
def test_report_uses_single_scan_with_column_pruning(
    spark, awkward_dir, query, shuffles, columns
):
    plan = get_final_plan(query(spark, awkward_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert [len(scan.split(",")) for scan in scans] == [columns]
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_duplicate_trips_are_dropped_before_shuffle(spark, awkward_dir):
    post_shuffle, pre_shuffle = get_final_plan(
        trips.dedup_trips(spark, awkward_dir)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle
    assert "WindowGroupLimit" in post_shuffle


def test_fill_days_distributes_series_across_partitions(spark):
    counts_df = spark.range(0, 500, 1, 1).selectExpr(
        "id AS series", "date_add(date'2024-01-01', int(id % 30)) AS date", "1 AS trips"
    )
    partition_ids_df = (
        fill_days(counts_df, "series").selectExpr("spark_partition_id()").distinct()
    )
    assert partition_ids_df.count() > spark.sparkContext.defaultParallelism / 2


def test_exports_are_parsed_once_without_shuffle(spark, tmp_path):
    files = DropFolder(
        spark, write_files(tmp_path, build_sample_exports())
    ).list_exports()
    plan = get_final_plan(
        read_feed(files, Feed.TRIPS).records.filter("fare > 0 AND plaza != ''")
    )
    assert "Exchange" not in plan.split("MapInArrow")[0]
    assert "TripTxnDetail_1.csv" not in plan
    assert plan.count("split(line#") == plan.count("RLIKE(entry_time#") == 1


def test_loaded_timestamp_audit_avoids_broadcast(spark, tmp_path):
    # Synthetic entry times: two timestamp formats, an empty field and an invalid date.
    expected_times = {
        "3/1/2024 12:05:09 AM": dt.datetime(2024, 3, 1, 0, 5, 9),
        "2024-03-02T18:05:09": dt.datetime(2024, 3, 2, 18, 5, 9),
        "": None,
    }
    raw_times = [*expected_times, "2/30/2024 1:00:00 PM"] * 50
    file_names = ["TripTxnDetail_1.csv", "TripTxnDetail_2.csv"]
    drop_dir = write_files(
        tmp_path / "drop", dict.fromkeys(file_names, build_trip_csv(*raw_times))
    )
    rules = DEFAULT_RULES.with_time_layouts("M/d/yyyy h:mm:ss a", "yyyy-MM-ddTHH:mm:ss")
    audit_df = exports.audit_loaded_times(
        spark, drop_dir, str(tmp_path / "store"), rules=rules
    )
    assert collect_sorted_rows(audit_df) == [
        (Feed.TRIPS.value, name, line_number, text or None, expected_times[text])
        for name in file_names
        for line_number, text in enumerate(raw_times, 2)
        if text in expected_times
    ]
    assert "Broadcast" not in get_final_plan(audit_df)


def test_month_filter_prunes_partitions_and_filters_files_before_shuffle(
    spark, tmp_path
):
    file_contents = build_sample_exports()
    file_contents |= {
        f"May {name}": text.replace("01/01/2024", "05/01/2024")
        for name, text in file_contents.items()
    }
    FeedStore(spark, str(tmp_path / "store")).load_new_files(
        write_files(tmp_path / "drop", file_contents)
    )
    feed_dfs = inputs.feed_tables(spark, str(tmp_path / "store")).records_for(D1)
    for feed in (Feed.TRANSMITTALS, Feed.TRANSACTIONS, Feed.PLATE_READS):
        assert re.search(
            r"PartitionFilters: \[[^\]]*date#", get_final_plan(feed_dfs[feed])
        )
    assert set(collect_sorted_rows(feed_dfs[Feed.TRIPS], "source_file")) == {
        ("TripTxnDetail_1.csv",)
    }
    plan = get_final_plan(deduplicate_trips(feed_dfs[Feed.TRIPS]))
    assert "LeftSemi" in plan.split("Exchange hashpartitioning(trip_id")[1]


@pytest.fixture
def small_skew_limits(set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")


def measure_max_task_share(ids_df: DataFrame) -> float:
    """Match transactions skewed to one trip ID and return the largest partition's share of rows."""
    time_expr = (
        "timestamp_ntz'2024-01-01 06:00:00' + make_dt_interval(0, 0, 0, id / 100)"
    )
    transactions_df = ids_df.selectExpr(
        "id", "if(id < 500, id, 7) AS trip_id", f"{time_expr} AS trx_time"
    )
    trips_df = transactions_df.selectExpr(
        "int(trip_id) AS trip_id", "trx_time AS entry_time"
    )
    matched_df = match_trips(transactions_df, trips_df).selectExpr(
        "spark_partition_id() AS task", "matched"
    )
    counts = [
        row["count"]
        for row in matched_df.filter("matched").groupBy("task").count().collect()
    ]
    assert sum(counts) == ids_df.count()
    return max(counts) / sum(counts)


def test_skewed_trip_id_is_split_across_tasks_in_batch_and_streaming(
    spark, tmp_path, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.enabled", False)
    ids_df = spark.range(0, 60_000, 1, 8)
    shares = [measure_max_task_share(ids_df)]

    class SkewMeasurementJob(StreamingJob):
        def _commit(self, batch_df, batch_id):
            shares.append(measure_max_task_share(batch_df))

    ids_df.write.parquet(str(tmp_path / "input"))
    stream_df = read_delivery_stream(spark, str(tmp_path / "input"), ids_df.schema)
    SkewMeasurementJob(spark, str(tmp_path / "job"))._start(
        stream_df
    ).awaitTermination()
    assert [share < 1 / 3 for share in shares] == [True, True]


def test_lookup_is_broadcast_only_within_row_limit(spark, small_skew_limits):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS place", "if(id < 500, id, 7) AS id"
    )
    lookup_df = spark.range(1000).groupBy("id").count()
    assert "Broadcast" in get_final_plan(
        skewed_df.join(runtime.broadcast_if_small(lookup_df, 1000), "id")
    )
    assert "skew=true" in get_final_plan(
        skewed_df.join(runtime.broadcast_if_small(lookup_df, 999), "id")
    )


@pytest.mark.parametrize(
    "query", [alerts.zero_run_alerts, audits.overlapping_export_groups]
)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, awkward_dir, query
):
    result_df = query(spark, awkward_dir)
    expected = collect_sorted_rows(result_df)
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert collect_sorted_rows(result_df) == expected != []


def mock_cluster_session(
    conf: dict[str, str], checkpoint_dirs: list[str]
) -> SimpleNamespace:
    """Return a mock cluster session that records `setCheckpointDir` paths in `checkpoint_dirs`."""
    sc = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_cluster_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    session = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert runtime.scratch_folder(session, "lines").startswith(
        "hdfs:///shared/laneledger/lines-"
    )
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(mock_cluster_session({}, []))


def test_concurrent_jobs_preserve_result_order_and_inherit_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        job_groups = runtime.map_concurrently(
            spark, lambda key: key + sc.getLocalProperty("spark.jobGroup.id"), "ba"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert list(job_groups.items()) == [("b", "bnightly"), ("a", "anightly")]
