"""Spark session settings and execution utilities shared by the jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laneledger import filesystem

K = TypeVar("K")
T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 500_000
MAX_PARALLEL_JOBS = 8
# Adaptive query execution (AQE) coalesces small partitions but can't add any, so start high.
CLUSTER_SHUFFLE_PARTITIONS = 8192

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce overhead: every load or micro-batch plans the same hundreds of expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_shared_folder_lock = threading.Lock()
_created_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "checkpoints_made", default=None
)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession tuned for these jobs. They also run on any existing session."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if (
        not _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set("spark.sql.shuffle.partitions", CLUSTER_SHUFFLE_PARTITIONS)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def capped_setting(spark: SparkSession, name: str, most: int) -> Iterator[None]:
    """Cap a numeric session setting at `most`, restoring the original value on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, min(int(original_value), most))
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder for checkpoints and intermediate tables, accessible to all executors.

    The path comes from `spark.checkpoint.dir`. Only a local-mode session may leave it unset, in
    which case a temporary folder is created and deleted when the process exits.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder:
            if not _is_local(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            folder = _create_temp_folder()
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _create_temp_folder() -> str:
    temp_folder = tempfile.mkdtemp(prefix="laneledger-")
    atexit.register(shutil.rmtree, temp_folder, ignore_errors=True)
    return temp_folder


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/laneledger/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder under the shared folder and delete it on exit."""
    folder = scratch_folder(spark, "working")
    fs, path = filesystem.resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder so the data survives executor loss."""
    shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (folders := _created_checkpoints.get()) is not None:
        folders.append(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed


@contextmanager
def own_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Delete checkpoints created within the block on exit, regardless of session settings.

    Spark only cleans up checkpoints if configured to, and only after they are garbage collected.
    Any data needed after the block must be written to a table inside it.
    """
    folders = []
    token = _created_checkpoints.set(folders)
    try:
        yield
    finally:
        _created_checkpoints.reset(token)
        for folder in folders:
            fs, path = filesystem.resolve_hadoop_path(spark, folder)
            fs.delete(path, True)


def materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to a new Parquet table at `path` and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.literal_path(path)
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across multiple outputs, and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Broadcast a lookup table if it has at most `max_rows` rows. Assumes narrow rows.

    Larger tables fall back to a shuffle join. Checkpointing makes the shuffle feed the join
    directly, which AQE requires in order to split skewed partitions on the other side.
    """
    lookup = checkpoint(lookup)
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition `rows` by `keys` across all cores before a step with a high per-row cost.

    AQE sizes partitions by the step's input and would otherwise coalesce it into a single task.
    """
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)


def with_columns_no_pushdown(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add columns from expensive SQL expressions, preventing re-evaluation by later filters.

    Predicate pushdown inlines projected expressions into the filter. Spark can't push such a
    filter below a generator, so the columns are emitted through a single-element array.
    """
    struct_args = ", ".join(f"'{name}', {expr}" for name, expr in columns.items())
    passthrough_cols = [f"`{name}`" for name in rows.columns if name not in columns]
    return rows.selectExpr(
        *passthrough_cols, f"inline(array(named_struct({struct_args})))"
    )


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so small jobs don't leave executors idle.

    Results are returned in input order. All jobs finish before any error is raised.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[K], T], keys: Collection[K]
) -> dict[K, T]:
    """Run `job` concurrently for each of `keys` and return the results by key."""
    return dict(
        zip(
            keys,
            run_concurrently(spark, [partial(job, key) for key in keys]),
            strict=True,
        )
    )
