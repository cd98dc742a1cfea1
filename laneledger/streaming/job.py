"""Base class for streaming jobs, handling query startup and the table and checkpoint folder."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from laneledger.rules import DEFAULT_RULES, Rules
from laneledger.runtime import capped_setting
from laneledger.sinks.outputs import OutputFolder

MAX_STATE_PARTITIONS = 8

_start_lock = threading.Lock()


class StreamingJob(ABC):
    """A streaming query whose micro-batches are committed to tables in `folder`.

    When restarted on the same folder, a job resumes from its checkpoint. Spark replays the
    in-flight batch, which is safe because every commit is idempotent.

    With a trigger interval such as `every="5 minutes"`, a job keeps running. Otherwise it
    processes the available data and stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: Rules = DEFAULT_RULES,
        every: str | None = None,
    ) -> None:
        self.spark = spark
        self.output = OutputFolder(spark, folder)
        self.rules = rules
        self.every = every

    @abstractmethod
    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def _start(
        self, stream_df: DataFrame, output_mode: str = "append"
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(self._commit)
            .option("checkpointLocation", f"{self.output.path}/progress")
            .trigger(**trigger)
            .start()
        )

    def _start_aggregation(self, aggregated_df: DataFrame) -> StreamingQuery:
        """Start a stateful aggregation in update mode, so batches contain only changed rows.

        A query copies the session config at startup and keeps one state store per shuffle
        partition. The state is small, so partitions are capped: a large cluster may set thousands.
        """
        conf_key = "spark.sql.shuffle.partitions"
        with _start_lock, capped_setting(
            aggregated_df.sparkSession, conf_key, MAX_STATE_PARTITIONS
        ):
            return self._start(aggregated_df, "update")
